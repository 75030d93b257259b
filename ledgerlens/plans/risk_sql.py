"""Reference SQL (DuckDB dialect) for the risk queries in ``risk.py``.

Correlation here is the plain self-join of returns on (portfolio, date).
"""

from ledgerlens.plans.holdings_sql import _HISTORY, _NAMES

_RETURNS = """
t AS (SELECT DISTINCT portfolio_id, row_seq, ticker, shares FROM trades
      WHERE ticker IS NOT NULL AND shares IS NOT NULL AND NOT isnan(shares)),
tick AS (SELECT portfolio_id, ticker FROM t GROUP BY 1, 2 HAVING sum(CAST(CAST(shares AS VARCHAR) AS DECIMAL(38,20))) > 0),
q AS (SELECT symbol, date, CASE WHEN isnan(close) THEN NULL ELSE close END AS close, fetched_at
      FROM quotes WHERE provider = 'primary'),
bars AS (SELECT symbol, date, close AS p FROM (
           SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC, close DESC NULLS LAST) AS rn
           FROM q)
         WHERE rn = 1 AND date BETWEEN DATE '2025-12-31' - 365 AND DATE '2025-12-31'),
held AS (SELECT tk.portfolio_id, tk.ticker, b.date, b.p FROM tick tk JOIN bars b ON b.symbol = tk.ticker),
d AS (SELECT DISTINCT portfolio_id, date FROM held),
price_grid AS (SELECT tk.portfolio_id, tk.ticker, d.date, h.p
         FROM tick tk JOIN d USING (portfolio_id) LEFT JOIN held h USING (portfolio_id, ticker, date)),
ret AS (SELECT portfolio_id, ticker, date,
               CASE WHEN p > 0 AND lag(p) OVER w > 0 THEN ln(p) - ln(lag(p) OVER w) END AS r,
               row_number() OVER w AS k
        FROM price_grid WINDOW w AS (PARTITION BY portfolio_id, ticker ORDER BY date)),
rets AS (SELECT portfolio_id, ticker, date, r FROM ret WHERE k > 1),
full_days AS (SELECT portfolio_id, date FROM rets GROUP BY 1, 2 HAVING count(r) = count(*)),
kept AS (SELECT r.* FROM rets r JOIN full_days USING (portfolio_id, date)),
corrs AS (
  SELECT a.portfolio_id, a.ticker AS ticker_a, b.ticker AS ticker_b,
         CASE WHEN count(*) < 2 OR stddev_samp(a.r) = 0 OR stddev_samp(b.r) = 0 THEN NULL
              ELSE corr(a.r, b.r) END AS corr
  FROM kept a JOIN kept b ON a.portfolio_id = b.portfolio_id AND a.date = b.date AND a.ticker <> b.ticker
  GROUP BY 1, 2, 3),
vols AS (SELECT portfolio_id, ticker, sqrt(var_samp(r) * 252) AS vol FROM kept GROUP BY 1, 2)
"""

DAILY_LOG_RETURNS = "WITH " + _RETURNS + """
SELECT portfolio_id, ticker, date, r FROM rets
"""

COMPLETE_RETURN_DAYS = "WITH " + _RETURNS + """
SELECT portfolio_id, ticker, date, r FROM kept
"""

RETURN_CORRELATION = "WITH " + _RETURNS + """
SELECT portfolio_id, ticker_a, ticker_b, corr FROM corrs
"""

ANNUALIZED_VOLATILITY = "WITH " + _RETURNS + """
SELECT portfolio_id, ticker, vol FROM vols
"""

RISK_MATRIX = "WITH " + _RETURNS + """
SELECT portfolio_id, ticker_a, ticker_b, corr * 100 AS value FROM corrs
UNION ALL
SELECT portfolio_id, ticker, ticker, vol * 100 FROM vols
"""

REBASED_PRICE_HISTORY = "WITH " + _RETURNS + """,
names AS (SELECT portfolio_id, ticker, full_name AS name FROM (
            SELECT portfolio_id, ticker, full_name,
                   row_number() OVER (PARTITION BY portfolio_id, ticker ORDER BY row_seq DESC) AS rn
            FROM trades WHERE ticker IS NOT NULL) WHERE rn = 1),
firsts AS (SELECT *, first_value(CASE WHEN p <> 0 THEN p END IGNORE NULLS) OVER (
                       PARTITION BY portfolio_id, ticker ORDER BY date
                       ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS f
           FROM price_grid)
SELECT g.portfolio_id, g.ticker, n.name, g.date, g.p AS price,
       CASE WHEN g.f IS NULL THEN g.p ELSE g.p / g.f * 100 END AS rebased
FROM firsts g LEFT JOIN names n USING (portfolio_id, ticker)
"""

RISK_CONTRIBUTIONS = "WITH RECURSIVE " + _HISTORY + "," + _NAMES + "," + _RETURNS + """,
money AS (SELECT h.portfolio_id, s.ticker, sum(h.valuation) AS value
          FROM hist h JOIN sec_names s USING (portfolio_id, isin) WHERE h.date = DATE '2025-12-31' GROUP BY 1, 2),
shares AS (SELECT portfolio_id, ticker, coalesce(value, 0) AS value, sum(coalesce(value, 0)) OVER (PARTITION BY portfolio_id) AS total
           FROM (SELECT DISTINCT portfolio_id, ticker FROM kept) LEFT JOIN money USING (portfolio_id, ticker)),
weights AS (SELECT portfolio_id, ticker, value, CASE WHEN total >= 0.01 THEN value / total END AS weight FROM shares),
together AS (SELECT portfolio_id, date, sum(weight * r) AS r FROM kept JOIN weights USING (portfolio_id, ticker) GROUP BY 1, 2),
vola AS (SELECT portfolio_id, sqrt(252 * var_samp(r)) AS volatility FROM together GROUP BY 1),
cov AS (SELECT k.portfolio_id, k.ticker, covar_samp(k.r, t.r) AS c FROM kept k JOIN together t USING (portfolio_id, date) GROUP BY 1, 2)
SELECT portfolio_id, ticker, value, weight,
       CASE WHEN volatility < 1e-9 THEN 0 ELSE 252 * weight * c / volatility END AS contribution, volatility
FROM weights JOIN vola USING (portfolio_id) JOIN cov USING (portfolio_id, ticker)
"""
