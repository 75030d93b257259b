"""Reference SQL (DuckDB dialect) for the price queries in ``prices.py``.

Required days are found on the dense (portfolio, security, day) grid here,
the direct reading of the rule; the Spark plan sweeps holding intervals.
"""

from ledgerlens.plans.holdings_sql import _USABLE

PRICE_CACHE_CURRENT = """
WITH c AS (SELECT isin, date, CASE WHEN isnan(close) THEN NULL ELSE close END AS close, written_at FROM price_cache),
ranked AS (SELECT *, row_number() OVER (PARTITION BY isin, date
                                        ORDER BY written_at DESC, (close IS NOT NULL) DESC, close DESC) AS rn FROM c)
SELECT isin, date, close, close IS NULL AS is_tombstone FROM ranked WHERE rn = 1
"""

_MAJOR = """
q AS (SELECT provider, symbol, date,
             CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
             CASE WHEN isnan(adjusted_close) THEN NULL ELSE adjusted_close END AS adjusted_close,
             currency, fetched_at FROM quotes),
qr AS (SELECT *, row_number() OVER (PARTITION BY provider, symbol, date
                                    ORDER BY fetched_at DESC, close DESC NULLS LAST,
                                             adjusted_close DESC NULLS LAST, currency DESC NULLS LAST) AS rn FROM q),
kept AS (SELECT * FROM qr WHERE rn = 1),
ser AS (SELECT provider, symbol, count(adjusted_close) > 0 AS has_adj FROM kept GROUP BY 1, 2),
val AS (SELECT k.provider, k.symbol, k.date,
               CASE WHEN k.provider = 'secondary' AND s.has_adj THEN k.adjusted_close ELSE k.close END AS value,
               coalesce(k.currency, 'GBP') AS cur
        FROM kept k JOIN ser s USING (provider, symbol)),
mu AS (SELECT provider, symbol, date,
              CASE WHEN cur IN ('GBp', 'GBX') THEN value / 100 ELSE value END AS price,
              CASE WHEN cur IN ('GBp', 'GBX') THEN 'GBP' ELSE cur END AS currency
       FROM val),
rates AS (SELECT currency, date, max(rate) AS rate FROM fx_rates
          WHERE rate IS NOT NULL AND NOT isnan(rate) GROUP BY 1, 2)
"""

QUOTES_MAJOR_UNITS = "WITH " + _MAJOR + """
SELECT provider, symbol, date, price, currency FROM mu
"""


def _convert(src: str, keys: str) -> str:
    """Conversion of the rows of CTE ``src`` (columns keys, date, price, currency), series = keys."""
    return f"""
spans AS (SELECT {keys}, currency, min(date) AS lo, max(date) AS hi FROM {src} WHERE currency <> 'GBP'
          GROUP BY ALL),
cov AS (SELECT {keys}, currency FROM spans s
        WHERE EXISTS (SELECT 1 FROM rates r WHERE r.currency = s.currency AND r.date BETWEEN s.lo AND s.hi)),
cj AS (SELECT x.*, r.rate, cov.currency IS NOT NULL AS has_rate
       FROM {src} x LEFT JOIN rates r USING (currency, date) LEFT JOIN cov USING ({keys}, currency)),
cf AS (SELECT *, coalesce(
          last_value(rate IGNORE NULLS) OVER (PARTITION BY {keys}, currency ORDER BY date
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
          first_value(rate IGNORE NULLS) OVER (PARTITION BY {keys}, currency ORDER BY date
                                               ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS r2
       FROM cj),
conv AS (SELECT *, CASE WHEN currency <> 'GBP' AND has_rate THEN price * r2 ELSE price END AS price_gbp,
                currency <> 'GBP' AND has_rate AS converted
         FROM cf)
"""


CONVERT_QUOTES_TO_GBP = "WITH " + _MAJOR + "," + _convert("mu", "provider, symbol") + """
SELECT provider, symbol, date, price_gbp, converted FROM conv
"""

RESOLVE_SYMBOLS = """
SELECT isin, hits[1].code || '.' || hits[1].exchange AS symbol, coalesce(hits[1].currency, 'GBP') AS currency
FROM listings WHERE len(hits) > 0
"""

_REQUIRED = _USABLE + """,
day_sum AS (SELECT portfolio_id, isin, date, sum(CAST(shares AS DECIMAL(38,10))) AS traded FROM usable GROUP BY 1, 2, 3),
pfirst AS (SELECT portfolio_id, isin, min(date) AS first_date FROM usable GROUP BY 1, 2),
pgrid AS (SELECT portfolio_id, isin,
                 CAST(unnest(generate_series(first_date, DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS date
          FROM pfirst),
pos AS (SELECT g.portfolio_id, g.isin, g.date,
               sum(coalesce(s.traded, 0)) OVER (PARTITION BY g.portfolio_id, g.isin ORDER BY g.date
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pos
        FROM pgrid g LEFT JOIN day_sum s USING (portfolio_id, isin, date)),
req AS (SELECT portfolio_id, isin, date FROM pos WHERE pos > 1e-6
        UNION SELECT portfolio_id, isin, date FROM day_sum WHERE traded <> 0),
required AS (SELECT isin, date, count(DISTINCT portfolio_id) AS portfolios FROM req GROUP BY 1, 2),
missing AS (SELECT r.isin, r.date FROM required r
            WHERE NOT EXISTS (SELECT 1 FROM price_cache c WHERE c.isin = r.isin AND c.date = r.date)),
mflag AS (SELECT isin, date,
                 CASE WHEN date - lag(date) OVER (PARTITION BY isin ORDER BY date) <= 7 THEN 0 ELSE 1 END AS new_block
          FROM missing),
mnum AS (SELECT isin, date, sum(new_block) OVER (PARTITION BY isin ORDER BY date
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b
         FROM mflag),
blocks AS (SELECT isin, min(date) AS block_start, max(date) AS block_end, count(*) AS days FROM mnum GROUP BY isin, b)
"""

REQUIRED_PRICE_DATES = "WITH " + _REQUIRED + """
SELECT isin, date, portfolios FROM required
"""

MISSING_PRICE_DATES = "WITH " + _REQUIRED + """
SELECT isin, date FROM missing
"""

PRICE_FETCH_BLOCKS = "WITH " + _REQUIRED + """
SELECT isin, block_start, block_end, days FROM blocks
"""

_BACKFILL = _REQUIRED + "," + _MAJOR + """,
tick AS (SELECT isin, ticker FROM (
           SELECT isin, ticker, row_number() OVER (PARTITION BY isin ORDER BY portfolio_id, row_seq) AS rn
           FROM trades WHERE isin IS NOT NULL AND ticker IS NOT NULL) WHERE rn = 1),
sym AS (SELECT isin, hits[1].code || '.' || hits[1].exchange AS symbol FROM listings WHERE len(hits) > 0),
bd AS (SELECT isin, block_start, CAST(unnest(generate_series(block_start, block_end, INTERVAL 1 DAY)) AS DATE) AS date
       FROM blocks),
prim AS (SELECT bd.isin, bd.block_start, bd.date, m.price, m.currency, 'primary' AS provider
         FROM bd JOIN tick USING (isin)
         JOIN mu m ON m.provider = 'primary' AND m.symbol = tick.ticker AND m.date = bd.date),
sec AS (SELECT bd.isin, bd.block_start, bd.date, m.price, m.currency, 'secondary' AS provider
        FROM bd JOIN sym USING (isin)
        JOIN mu m ON m.provider = 'secondary' AND m.symbol = sym.symbol AND m.date = bd.date),
chosen AS (SELECT * FROM prim
           UNION ALL
           SELECT * FROM sec s WHERE NOT EXISTS (
             SELECT 1 FROM prim p WHERE p.isin = s.isin AND p.block_start = s.block_start)),
""" + _convert("chosen", "isin, block_start") + """,
fetched AS (SELECT isin, date, price_gbp AS price, provider FROM conv),
dead AS (SELECT m.isin, m.date, CAST(NULL AS DOUBLE) AS close FROM missing m
         WHERE NOT EXISTS (SELECT 1 FROM fetched f WHERE f.isin = m.isin AND f.date = m.date))
"""

BACKFILL_QUOTES = "WITH " + _BACKFILL + """
SELECT isin, date, price, provider FROM fetched
"""

PRICE_TOMBSTONES = "WITH " + _BACKFILL + """
SELECT isin, date, close FROM dead
"""

PRICE_CACHE_UPSERT = "WITH " + _BACKFILL + """,
cur AS (SELECT isin, date, close FROM (
          SELECT isin, date, CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
                 row_number() OVER (PARTITION BY isin, date ORDER BY written_at DESC,
                                    (close IS NOT NULL AND NOT isnan(close)) DESC, close DESC) AS rn
          FROM price_cache) WHERE rn = 1),
allrows AS (SELECT isin, date, price AS close, 2 AS gen FROM fetched
            UNION ALL SELECT isin, date, close, 1 FROM dead
            UNION ALL SELECT isin, date, close, 0 FROM cur),
ranked AS (SELECT *, row_number() OVER (PARTITION BY isin, date ORDER BY gen DESC) AS rk FROM allrows)
SELECT isin, date, close FROM ranked WHERE rk = 1
"""

SECONDARY_PRICE_REQUESTS = "WITH " + _REQUIRED + """,
found AS (SELECT DISTINCT isin, searched_at, CAST(timezone('UTC', searched_at) AS DATE) AS day,
                 hits[1].code || '.' || hits[1].exchange AS symbol, coalesce(hits[1].currency, 'GBP') AS currency
          FROM listing_searches WHERE len(hits) > 0 AND hits[1].code IS NOT NULL AND hits[1].exchange IS NOT NULL),
asked AS (
  SELECT m.isin, m.b, m.date, f.symbol, f.currency,
         row_number() OVER (PARTITION BY m.isin, m.date
                            ORDER BY f.day <= m.date DESC, CASE WHEN f.day <= m.date THEN f.searched_at END DESC, f.searched_at) AS rn
  FROM mnum m JOIN found f USING (isin)),
flagged AS (
  SELECT *, coalesce((symbol, currency) <> lag((symbol, currency)) OVER (PARTITION BY isin, b ORDER BY date), false) AS changed
  FROM asked WHERE rn = 1),
runs AS (SELECT *, count(*) FILTER (WHERE changed) OVER (PARTITION BY isin, b ORDER BY date) AS run FROM flagged)
SELECT isin, min(date) AS request_start, max(date) AS request_end, any_value(symbol) AS symbol, any_value(currency) AS currency, count(*) AS days
FROM runs GROUP BY isin, b, run
"""

PROVIDER_PRICE_GAPS = "WITH " + _MAJOR + "," + _convert("mu", "provider, symbol") + """,
tick AS (SELECT isin, arg_min(ticker, (portfolio_id, row_seq)) AS ticker FROM trades
         WHERE isin IS NOT NULL AND ticker IS NOT NULL GROUP BY 1),
sym AS (SELECT isin, hits[1].code || '.' || hits[1].exchange AS symbol FROM listings WHERE len(hits) > 0),
ratios AS (
  SELECT isin, ticker, sym.symbol, s.price_gbp / p.price_gbp AS ratio
  FROM tick JOIN sym USING (isin)
  JOIN conv p ON p.provider = 'primary' AND p.symbol = ticker AND p.price_gbp > 0
  JOIN conv s ON s.provider = 'secondary' AND s.symbol = sym.symbol AND s.date = p.date AND s.price_gbp > 0)
SELECT isin, ticker, symbol, count(*) AS days, median(ratio) AS median_ratio, min(ratio) AS min_ratio, max(ratio) AS max_ratio
FROM ratios GROUP BY 1, 2, 3
"""
