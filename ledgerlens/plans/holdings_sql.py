"""Reference SQL (DuckDB dialect) for the holdings queries in ``holdings.py``.

The cost fold is a recursive walk over each (portfolio, security)'s trades in
(date, row_seq) order, the plainest statement of the rule; share counts are
summed as exact decimals like the Spark plans do.
"""

_USABLE = """
trows AS (
  SELECT DISTINCT portfolio_id, row_seq, date, isin, ticker, full_name,
         CASE WHEN isnan(shares) THEN NULL ELSE shares END AS shares,
         CASE WHEN isnan(price) THEN NULL ELSE price END AS price
  FROM trades),
usable AS (
  SELECT * FROM trows
  WHERE isin IS NOT NULL AND shares IS NOT NULL AND NOT (shares > 0 AND price IS NULL))
"""

_FOLD = _USABLE + """,
ordered AS (SELECT *, row_number() OVER (PARTITION BY portfolio_id, isin ORDER BY date, row_seq) AS k FROM usable),
fold AS (
  SELECT portfolio_id, isin, k, row_seq, date,
         CASE WHEN shares > 0 THEN shares ELSE 0.0 END AS held,
         CASE WHEN shares > 0 THEN price ELSE 0.0 END AS avg_cost
  FROM ordered WHERE k = 1
  UNION ALL
  SELECT o.portfolio_id, o.isin, o.k, o.row_seq, o.date,
         CASE WHEN o.shares > 0 THEN f.held + o.shares
              WHEN f.held + o.shares <= 1e-6 THEN 0.0 ELSE f.held + o.shares END,
         CASE WHEN o.shares > 0 THEN (f.held * f.avg_cost + o.shares * o.price) / (f.held + o.shares)
              WHEN f.held + o.shares <= 1e-6 THEN 0.0 ELSE f.avg_cost END
  FROM fold f JOIN ordered o ON o.portfolio_id = f.portfolio_id AND o.isin = f.isin AND o.k = f.k + 1),
basis AS (SELECT portfolio_id, isin, row_seq, date, held, avg_cost, held * avg_cost AS invested FROM fold)
"""

_HISTORY = _FOLD + """,
cache_ranked AS (
  SELECT isin, date, CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         row_number() OVER (PARTITION BY isin, date ORDER BY written_at DESC,
                            (close IS NOT NULL AND NOT isnan(close)) DESC, close DESC) AS rn
  FROM price_cache),
cache_nn AS (SELECT isin, date, close FROM cache_ranked WHERE rn = 1 AND close IS NOT NULL),
pair_first AS (SELECT portfolio_id, isin, min(date) AS first_date FROM usable GROUP BY 1, 2),
grid AS (SELECT portfolio_id, isin, first_date,
                CAST(unnest(generate_series(first_date, DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS date
         FROM pair_first),
day_last AS (
  SELECT portfolio_id, isin, date, price AS last_price,
         row_number() OVER (PARTITION BY portfolio_id, isin, date ORDER BY row_seq DESC) AS rn
  FROM usable),
day_inv AS (
  SELECT portfolio_id, isin, date, invested,
         row_number() OVER (PARTITION BY portfolio_id, isin, date ORDER BY row_seq DESC) AS rn
  FROM basis),
day_sum AS (SELECT portfolio_id, isin, date, sum(CAST(shares AS DECIMAL(38,10))) AS traded FROM usable GROUP BY 1, 2, 3),
g1 AS (
  SELECT g.portfolio_id, g.isin, g.first_date, g.date,
         sum(coalesce(s.traded, 0)) OVER w AS shares,
         last_value(i.invested IGNORE NULLS) OVER w AS invested,
         max(s.date) OVER w AS last_trade_day
  FROM grid g
  LEFT JOIN day_sum s USING (portfolio_id, isin, date)
  LEFT JOIN (SELECT * FROM day_inv WHERE rn = 1) i USING (portfolio_id, isin, date)
  WINDOW w AS (PARTITION BY g.portfolio_id, g.isin ORDER BY g.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
g2 AS (
  SELECT g1.*, c.date AS cached_at, c.close AS cached_close, dl.last_price
  FROM g1
  ASOF LEFT JOIN cache_nn c ON g1.isin = c.isin AND g1.date >= c.date
  LEFT JOIN (SELECT * FROM day_last WHERE rn = 1) dl
    ON dl.portfolio_id = g1.portfolio_id AND dl.isin = g1.isin AND dl.date = g1.last_trade_day),
g3 AS (
  SELECT *, coalesce(CASE WHEN cached_at >= first_date THEN cached_close END, last_price) AS p FROM g2),
history AS (
  SELECT portfolio_id, isin, date, CAST(shares AS DOUBLE) AS shares, coalesce(invested, 0.0) AS invested,
         first_value(p IGNORE NULLS) OVER (PARTITION BY portfolio_id, isin ORDER BY date
                                           ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS price
  FROM g3),
hist AS (
  SELECT portfolio_id, isin, date, shares, invested, price, shares * price AS valuation,
         shares * price - invested AS unrealized
  FROM history),
htot AS (
  SELECT portfolio_id, date, sum(invested) AS balance, coalesce(sum(valuation), 0) AS valuation,
         row_number() OVER (PARTITION BY portfolio_id ORDER BY date) AS transaction_number
  FROM hist GROUP BY 1, 2)
"""

_NAMES = """
names AS (
  SELECT portfolio_id, isin,
         (SELECT t2.full_name FROM trades t2 WHERE t2.portfolio_id = t.portfolio_id AND t2.isin = t.isin
            AND t2.full_name IS NOT NULL ORDER BY t2.row_seq LIMIT 1) AS isin_name,
         (SELECT t2.ticker FROM trades t2 WHERE t2.portfolio_id = t.portfolio_id AND t2.isin = t.isin
            AND t2.ticker IS NOT NULL ORDER BY t2.row_seq LIMIT 1) AS ticker
  FROM (SELECT DISTINCT portfolio_id, isin FROM trades WHERE isin IS NOT NULL) t),
tnames AS (
  SELECT portfolio_id, ticker, full_name AS ticker_name FROM (
    SELECT portfolio_id, ticker, full_name,
           row_number() OVER (PARTITION BY portfolio_id, ticker ORDER BY row_seq DESC) AS rn
    FROM trades WHERE ticker IS NOT NULL) WHERE rn = 1),
sec_names AS (SELECT n.portfolio_id, n.isin, n.isin_name, n.ticker, tn.ticker_name
              FROM names n LEFT JOIN tnames tn USING (portfolio_id, ticker))
"""

TRADES_REJECTS = "WITH " + _USABLE + """
SELECT portfolio_id, row_seq, 'null_isin' AS reason FROM trows WHERE isin IS NULL
UNION ALL SELECT portfolio_id, row_seq, 'null_shares' FROM trows WHERE shares IS NULL
UNION ALL SELECT portfolio_id, row_seq, 'null_buy_price' FROM trows WHERE shares > 0 AND price IS NULL
"""

AVERAGE_COST_BASIS = "WITH RECURSIVE " + _FOLD + """
SELECT portfolio_id, isin, row_seq, date, held, avg_cost, invested FROM basis
"""

DAILY_POSITIONS = "WITH " + _USABLE + """,
pfirst AS (SELECT portfolio_id, min(date) AS first_date FROM usable GROUP BY 1),
pairs AS (SELECT DISTINCT u.portfolio_id, u.isin, p.first_date FROM usable u JOIN pfirst p USING (portfolio_id)),
grid AS (SELECT portfolio_id, isin,
                CAST(unnest(generate_series(first_date, DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS date
         FROM pairs),
day_sum AS (SELECT portfolio_id, isin, date, sum(CAST(shares AS DECIMAL(38,10))) AS traded FROM usable GROUP BY 1, 2, 3)
SELECT g.portfolio_id, g.isin, g.date,
       CAST(sum(coalesce(s.traded, 0)) OVER (PARTITION BY g.portfolio_id, g.isin ORDER BY g.date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS shares,
       CAST(coalesce(s.traded, 0) AS DOUBLE) AS traded
FROM grid g LEFT JOIN day_sum s USING (portfolio_id, isin, date)
"""

SECURITY_NAMES = "WITH " + _NAMES + """
SELECT portfolio_id, isin, isin_name, ticker, ticker_name FROM sec_names
"""

ACTIVE_TICKERS = """
WITH t AS (SELECT DISTINCT portfolio_id, row_seq, ticker, shares FROM trades
           WHERE ticker IS NOT NULL AND shares IS NOT NULL AND NOT isnan(shares))
SELECT portfolio_id, ticker, CAST(sum(CAST(CAST(shares AS VARCHAR) AS DECIMAL(38,20))) AS DOUBLE) AS net_shares
FROM t GROUP BY 1, 2 HAVING sum(CAST(CAST(shares AS VARCHAR) AS DECIMAL(38,20))) > 0
"""

HOLDINGS_VALUATION_HISTORY = "WITH RECURSIVE " + _HISTORY + """
SELECT portfolio_id, isin, date, shares, invested, price, valuation, unrealized FROM hist
"""

HOLDINGS_DAILY_TOTALS = "WITH RECURSIVE " + _HISTORY + """
SELECT portfolio_id, date, balance, valuation, transaction_number FROM htot
"""

HOLDINGS_SNAPSHOT = "WITH RECURSIVE " + _HISTORY + "," + _NAMES + """,
day AS (SELECT portfolio_id, max(date) AS date FROM hist WHERE date <= DATE '2024-06-15' GROUP BY 1)
SELECT h.portfolio_id, h.date, h.isin, n.isin_name AS name, h.invested, h.unrealized, h.unrealized >= 0 AS is_gain
FROM hist h JOIN day USING (portfolio_id, date)
LEFT JOIN sec_names n USING (portfolio_id, isin)
WHERE h.invested > 0
"""

PNL_SERIES = "WITH RECURSIVE " + _HISTORY + "," + _NAMES + """
SELECT h.portfolio_id, h.date, h.isin, n.isin_name AS name, h.unrealized
FROM hist h LEFT JOIN sec_names n USING (portfolio_id, isin)
WHERE h.date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
"""

_WITH_HOLDINGS = _HISTORY + """,
listed0 AS (SELECT DISTINCT portfolio_id, account_id FROM accounts),
led AS (
  SELECT portfolio_id, account_id, row_seq, date, transaction_number,
         CASE WHEN isnan(balance) THEN NULL ELSE balance END AS balance
  FROM ledger WHERE date IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY portfolio_id, account_id, date
                               ORDER BY transaction_number DESC NULLS LAST, row_seq) AS rn
  FROM led),
win0 AS (SELECT r.portfolio_id, r.account_id, r.date, r.balance
         FROM ranked r JOIN listed0 l USING (portfolio_id, account_id) WHERE r.rn = 1),
listed AS (SELECT * FROM listed0 UNION SELECT DISTINCT portfolio_id, 'Holdings' FROM htot),
win AS (SELECT * FROM win0 UNION ALL SELECT portfolio_id, 'Holdings', date, balance FROM htot),
bounds AS (SELECT portfolio_id, min(date) AS first_date, max(date) AS last_date FROM win GROUP BY 1),
cal AS (SELECT portfolio_id, CAST(unnest(generate_series(first_date, last_date, INTERVAL 1 DAY)) AS DATE) AS date
        FROM bounds),
acct_grid AS (SELECT l.portfolio_id, l.account_id, c.date FROM listed l JOIN cal c USING (portfolio_id)),
daily AS (
  SELECT g.portfolio_id, g.account_id, g.date,
         coalesce(last_value(w.balance IGNORE NULLS) OVER (
             PARTITION BY g.portfolio_id, g.account_id ORDER BY g.date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS balance
  FROM acct_grid g LEFT JOIN win w USING (portfolio_id, account_id, date)),
totals AS (SELECT portfolio_id, date, sum(balance) AS total,
                  coalesce(sum(balance) FILTER (WHERE account_id = 'Holdings'), 0) AS holdings
           FROM daily GROUP BY 1, 2)
"""

NET_WORTH_WITH_HOLDINGS = "WITH RECURSIVE " + _WITH_HOLDINGS + """
SELECT portfolio_id, date, holdings, total FROM totals
"""

_SUMMARY = _WITH_HOLDINGS + """,
registry AS (
  SELECT portfolio_id, account_id, arg_max(status, account_seq) AS status
  FROM (SELECT DISTINCT * FROM accounts) GROUP BY 1, 2),
last_day AS (
  SELECT d.portfolio_id, sum(d.balance) AS total,
         -coalesce(sum(d.balance) FILTER (WHERE d.balance < 0), 0) AS credit,
         count(*) FILTER (WHERE d.balance > 0) AS positive_accounts,
         count(*) FILTER (WHERE d.balance < 0) AS negative_accounts
  FROM daily d JOIN bounds b ON d.portfolio_id = b.portfolio_id AND d.date = b.last_date GROUP BY 1),
acct_counts AS (
  SELECT portfolio_id, count(*) FILTER (WHERE coalesce(status = 'Active', false)) AS active,
         count(*) FILTER (WHERE NOT coalesce(status = 'Active', false)) AS closed
  FROM registry GROUP BY 1),
hold_info AS (
  SELECT portfolio_id, count(*) AS hdays, arg_max(valuation - balance, date) AS unrealized_gain FROM htot GROUP BY 1),
used_rows AS (
  SELECT portfolio_id, count(DISTINCT row_seq) AS n FROM led JOIN listed0 USING (portfolio_id, account_id) GROUP BY 1),
year_ago AS (
  SELECT b.portfolio_id, t.total AS then_total FROM bounds b
  JOIN totals t ON t.portfolio_id = b.portfolio_id
   AND t.date = greatest(b.first_date, CAST(b.last_date - INTERVAL 12 MONTH AS DATE))),
summary AS (
  SELECT b.portfolio_id, l.total, l.credit, l.positive_accounts, l.negative_accounts,
         coalesce(a.active, 0) + CASE WHEN h.hdays IS NULL THEN 0 ELSE 1 END AS active_accounts,
         coalesce(a.closed, 0) AS closed_accounts,
         coalesce(u.n, 0) + coalesce(h.hdays, 0) AS ledger_rows,
         l.total - y.then_total AS year_change,
         h.unrealized_gain
  FROM bounds b
  LEFT JOIN last_day l USING (portfolio_id)
  LEFT JOIN acct_counts a USING (portfolio_id)
  LEFT JOIN hold_info h USING (portfolio_id)
  LEFT JOIN used_rows u USING (portfolio_id)
  LEFT JOIN year_ago y USING (portfolio_id))
"""

PORTFOLIO_SUMMARY = "WITH RECURSIVE " + _SUMMARY + """
SELECT portfolio_id, total, credit, positive_accounts, negative_accounts, active_accounts, closed_accounts,
       ledger_rows, year_change, unrealized_gain
FROM summary
"""

_FMT = """
CASE WHEN {x} IS NULL THEN NULL ELSE
  {prefix}(CASE WHEN round_even({x}, 0) < 0 THEN '-' ELSE '' END ||
  format('{{:,}}', CAST(abs(round_even({x}, 0)) AS BIGINT))) END
"""


def _fmt(x: str, pound: bool) -> str:
    prefix = "'£' || " if pound else ""
    return _FMT.format(x=x, prefix=prefix)


SUMMARY_DISPLAY = "WITH RECURSIVE " + _SUMMARY + f"""
SELECT portfolio_id, {_fmt('total', True)} AS total_text, {_fmt('year_change', False)} AS delta_text,
       {_fmt('credit', True)} AS credit_text, {_fmt('unrealized_gain', True)} AS gain_text
FROM summary
"""

ALLOCATION_TREE = "WITH RECURSIVE " + _WITH_HOLDINGS + "," + _NAMES + """,
registry AS (
  SELECT portfolio_id, account_id, arg_max(bank, account_seq) AS bank
  FROM (SELECT DISTINCT * FROM accounts) GROUP BY 1, 2),
reg2 AS (SELECT *, CASE WHEN bank IS NULL OR regexp_full_match(bank, '\\s*') THEN 'Other' ELSE bank END AS bank_label
         FROM registry),
me AS (SELECT portfolio_id, account_id, last_day(date) AS month_end, arg_max(balance, date) AS balance
       FROM daily GROUP BY 1, 2, 3),
label AS (SELECT portfolio_id, max(month_end) AS month_end FROM me WHERE month_end <= DATE '2024-06-15' GROUP BY 1),
at_label AS (SELECT me.* FROM me JOIN label USING (portfolio_id, month_end) WHERE balance > 0),
leaves AS (
  SELECT a.portfolio_id, a.month_end, r.bank_label || '_' || a.account_id AS id, a.account_id AS label,
         r.bank_label AS parent, a.balance AS value, CAST(NULL AS BOOLEAN) AS is_gain
  FROM at_label a JOIN reg2 r USING (portfolio_id, account_id) WHERE a.account_id <> 'Holdings'),
banks AS (
  SELECT portfolio_id, month_end, parent AS id, parent AS label, '' AS parent, sum(value) AS value,
         CAST(NULL AS BOOLEAN) AS is_gain
  FROM leaves GROUP BY portfolio_id, month_end, parent),
sec AS (
  SELECT a.portfolio_id, a.month_end, 'Holdings_' || h.isin AS id, n.isin_name AS label, 'Holdings' AS parent,
         h.invested AS value, h.unrealized >= 0 AS is_gain
  FROM at_label a JOIN hist h ON h.portfolio_id = a.portfolio_id AND h.date = a.month_end
  LEFT JOIN sec_names n ON n.portfolio_id = h.portfolio_id AND n.isin = h.isin
  WHERE a.account_id = 'Holdings' AND h.invested > 0),
hnode AS (
  SELECT portfolio_id, month_end, 'Holdings' AS id, 'Holdings' AS label, '' AS parent, sum(value) AS value,
         CAST(NULL AS BOOLEAN) AS is_gain
  FROM sec GROUP BY 1, 2 HAVING sum(value) > 0)
SELECT * FROM leaves UNION ALL SELECT * FROM banks UNION ALL SELECT * FROM sec UNION ALL SELECT * FROM hnode
"""

SECURITY_EXPOSURE = "WITH RECURSIVE " + _HISTORY + """
SELECT isin, count(*) FILTER (WHERE shares > 1e-6) AS holders, count(*) FILTER (WHERE shares < -1e-6) AS short_holders,
       sum(shares) AS shares, sum(invested) AS invested, coalesce(sum(valuation), 0) AS valuation
FROM hist WHERE date = DATE '2025-12-31' GROUP BY 1
"""

HELD_SECURITIES_COUNT_APPROX = "WITH " + _USABLE + """,
months AS (SELECT last_day(CAST(m AS DATE)) AS month_end
           FROM unnest(generate_series(DATE '2019-01-01', DATE '2025-12-01', INTERVAL 1 MONTH)) t(m)),
pos AS (
  SELECT m.month_end, u.portfolio_id, u.isin, sum(CAST(u.shares AS DECIMAL(38,10))) AS shares
  FROM months m JOIN usable u ON u.date <= m.month_end GROUP BY 1, 2, 3)
SELECT m.month_end, CAST(count(DISTINCT p.isin) AS BIGINT) AS held
FROM months m LEFT JOIN pos p ON p.month_end = m.month_end AND p.shares > 1e-6
GROUP BY 1
"""

ANNUAL_INVESTMENT_PERFORMANCE = "WITH RECURSIVE " + _HISTORY + """,
flows AS (
  SELECT u.portfolio_id, u.date, u.shares * coalesce(u.price, h.price, 0) AS amount
  FROM usable u LEFT JOIN hist h USING (portfolio_id, isin, date) WHERE u.date <= DATE '2025-12-31'),
years AS (
  SELECT portfolio_id, first_date, CAST(unnest(generate_series(year(first_date), 2025)) AS INTEGER) AS year
  FROM (SELECT portfolio_id, min(date) AS first_date FROM flows GROUP BY 1)),
spans AS (SELECT *, make_date(year, 12, 31) AS last, greatest(first_date, make_date(year - 1, 12, 31)) AS start FROM years),
sums AS (
  SELECT s.portfolio_id, s.year, s.last - s.start AS days, t.valuation AS closing,
         coalesce(lag(t.valuation) OVER (PARTITION BY s.portfolio_id ORDER BY s.year), 0) AS opening,
         coalesce((SELECT sum(amount) FROM flows f WHERE f.portfolio_id = s.portfolio_id AND year(f.date) = s.year), 0) AS net,
         coalesce((SELECT sum(amount * (s.last - f.date)) FROM flows f WHERE f.portfolio_id = s.portfolio_id AND year(f.date) = s.year), 0) AS money_days
  FROM spans s JOIN htot t ON t.portfolio_id = s.portfolio_id AND t.date = s.last),
rated AS (SELECT *, closing - opening - net AS gain, CASE WHEN days > 0 THEN opening + money_days / days END AS divisor FROM sums)
SELECT portfolio_id, year, round(opening, 6) AS opening, round(net, 6) AS net_invested, round(closing, 6) AS closing,
       round(gain, 6) AS gain, CASE WHEN divisor >= 0.01 THEN gain / divisor END AS rate
FROM rated
"""

INVESTMENT_DRAWDOWNS = "WITH RECURSIVE " + _HISTORY + """,
lagged AS (SELECT portfolio_id, date, price, lag(shares) OVER w AS held, lag(price) OVER w AS before
           FROM hist WINDOW w AS (PARTITION BY portfolio_id, isin ORDER BY date)),
worth AS (SELECT portfolio_id, date, sum(held * price) FILTER (WHERE held > 1e-6 AND before IS NOT NULL) AS now,
                 sum(held * before) FILTER (WHERE held > 1e-6 AND price IS NOT NULL) AS before
          FROM lagged GROUP BY 1, 2),
grown AS (SELECT portfolio_id, date, round(product(CASE WHEN before >= 0.01 THEN now / before ELSE 1 END)
                                           OVER (PARTITION BY portfolio_id ORDER BY date), 6) AS idx FROM worth),
peaks AS (SELECT *, max(idx) OVER (PARTITION BY portfolio_id ORDER BY date) AS peak FROM grown),
falls AS (SELECT portfolio_id, min(date) AS first_date, arg_max(idx, date) - 1 AS growth, min(idx / peak - 1) AS drawdown FROM peaks GROUP BY 1),
troughs AS (SELECT f.*, (SELECT min(p.date) FROM peaks p WHERE p.portfolio_id = f.portfolio_id AND p.idx / p.peak - 1 = f.drawdown) AS trough FROM falls f),
tops AS (SELECT t.*, p.peak FROM troughs t JOIN peaks p ON p.portfolio_id = t.portfolio_id AND p.date = t.trough)
SELECT portfolio_id, first_date, growth, drawdown,
       CASE WHEN drawdown < 0 THEN (SELECT min(g.date) FROM grown g WHERE g.portfolio_id = t.portfolio_id AND g.idx = t.peak) END AS peak_date,
       CASE WHEN drawdown < 0 THEN trough END AS trough_date,
       CASE WHEN drawdown < 0 THEN (SELECT min(g.date) FROM grown g WHERE g.portfolio_id = t.portfolio_id AND g.date > t.trough AND g.idx >= t.peak) END AS recovery_date
FROM tops t
"""
