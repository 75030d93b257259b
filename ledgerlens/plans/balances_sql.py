"""Reference SQL (DuckDB dialect) for the balance queries.

Each constant is a plain, dense statement of what the matching query in
``balances.py`` returns, written against views named after the tables
(``accounts``, ``ledger``, ``fx_rates``).  The tests run both and compare the
results; the SQL builds the full account x day grid the Spark plans avoid.
"""

_WINNERS = """
listed AS (SELECT DISTINCT portfolio_id, account_id FROM accounts),
led AS (
  SELECT portfolio_id, account_id, row_seq, date, transaction_number,
         CASE WHEN isnan(balance) THEN NULL ELSE balance END AS balance
  FROM ledger WHERE date IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY portfolio_id, account_id, date
                               ORDER BY transaction_number DESC NULLS LAST, row_seq) AS rn
  FROM led),
win AS (SELECT r.portfolio_id, r.account_id, r.date, r.balance
        FROM ranked r JOIN listed l USING (portfolio_id, account_id) WHERE r.rn = 1),
bounds AS (SELECT portfolio_id, min(date) AS first_date, max(date) AS last_date FROM win GROUP BY 1)
"""

_DAILY = _WINNERS + """,
cal AS (SELECT portfolio_id, CAST(unnest(generate_series(first_date, last_date, INTERVAL 1 DAY)) AS DATE) AS date
        FROM bounds),
grid AS (SELECT l.portfolio_id, l.account_id, c.date FROM listed l JOIN cal c USING (portfolio_id)),
daily AS (
  SELECT g.portfolio_id, g.account_id, g.date,
         coalesce(last_value(w.balance IGNORE NULLS) OVER (
             PARTITION BY g.portfolio_id, g.account_id ORDER BY g.date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS balance
  FROM grid g LEFT JOIN win w USING (portfolio_id, account_id, date)),
totals AS (SELECT portfolio_id, date, sum(balance) AS total FROM daily GROUP BY 1, 2)
"""

_REGISTRY = """
registry AS (
  SELECT portfolio_id, account_id, min(account_seq) AS account_seq,
         arg_max(bank, account_seq) AS bank,
         arg_max(account_number, account_seq) AS account_number,
         arg_max(type, account_seq) AS type,
         arg_max(currency, account_seq) AS currency,
         arg_max(status, account_seq) AS status
  FROM (SELECT DISTINCT * FROM accounts) GROUP BY 1, 2),
registry2 AS (
  SELECT *, CASE WHEN bank IS NULL OR regexp_full_match(bank, '\\s*') THEN 'Other' ELSE bank END AS bank_label,
         coalesce(status = 'Active', false) AS is_active
  FROM registry)
"""

END_OF_DAY_BALANCES = """
WITH led AS (
  SELECT DISTINCT portfolio_id, account_id, row_seq, date, transaction_number,
         CASE WHEN isnan(balance) THEN NULL ELSE balance END AS balance
  FROM ledger WHERE date IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY portfolio_id, account_id, date
                               ORDER BY transaction_number DESC NULLS LAST, row_seq) AS rn,
         count(*) OVER (PARTITION BY portfolio_id, account_id, date) AS rows
  FROM led)
SELECT portfolio_id, account_id, date, transaction_number, balance, row_seq, rows FROM ranked WHERE rn = 1
"""

PORTFOLIO_DATE_BOUNDS = "WITH " + _WINNERS + """,
per_acct AS (SELECT portfolio_id, account_id, min(date) AS lo, max(date) AS hi FROM win GROUP BY 1, 2)
SELECT l.portfolio_id, min(p.lo) AS first_date, max(p.hi) AS last_date,
       count(*) AS listed_accounts, count(p.lo) AS accounts_with_rows,
       CAST(max(p.hi) - min(p.lo) + 1 AS INTEGER) AS days
FROM listed l LEFT JOIN per_acct p USING (portfolio_id, account_id)
GROUP BY l.portfolio_id
"""

ACCOUNT_REGISTRY = "WITH " + _REGISTRY + """
SELECT portfolio_id, account_id, account_seq, bank, account_number, type, currency, status,
       bank_label, is_active, account_id || ' (' || bank_label || ')' AS label
FROM registry2
"""

DAILY_ACCOUNT_BALANCES = "WITH " + _DAILY + """
SELECT portfolio_id, account_id, date, balance FROM daily
"""

DAILY_NET_WORTH = "WITH " + _DAILY + """
SELECT portfolio_id, date, total FROM totals
"""

_MONTHLY = _DAILY + """,
month_tot AS (
  SELECT portfolio_id, year(date) AS year, month(date) AS month, arg_max(total, date) AS monthly_total
  FROM totals GROUP BY 1, 2, 3),
changes AS (
  SELECT portfolio_id, year, month, monthly_total,
         monthly_total - lag(monthly_total) OVER (PARTITION BY portfolio_id ORDER BY year, month) AS monthly_diff,
         row_number() OVER (PARTITION BY portfolio_id ORDER BY year, month) AS k
  FROM month_tot)
"""

MONTHLY_NET_WORTH_CHANGE = "WITH " + _MONTHLY + """
SELECT portfolio_id, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, monthly_total, monthly_diff
FROM changes WHERE k > 1
"""

DAILY_BALANCES_FROM_START = "WITH " + _WINNERS + """,
days AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2025-06-30', INTERVAL 1 DAY)) AS DATE) AS date),
grid AS (SELECT l.portfolio_id, l.account_id, d.date FROM listed l, days d),
ev AS (SELECT * FROM win WHERE balance IS NOT NULL AND date <= DATE '2025-06-30')
SELECT g.portfolio_id, g.account_id, g.date,
  (SELECT e.balance FROM ev e WHERE e.portfolio_id = g.portfolio_id AND e.account_id = g.account_id
     AND e.date <= g.date AND e.date >= DATE '2024-01-01' ORDER BY e.date DESC LIMIT 1) AS balance,
  (SELECT e.balance FROM ev e WHERE e.portfolio_id = g.portfolio_id AND e.account_id = g.account_id
     AND e.date <= g.date ORDER BY e.date DESC LIMIT 1) AS balance_carried
FROM grid g
"""

MONTH_END_BALANCES = "WITH " + _DAILY + """,
sliced AS (SELECT * FROM daily WHERE date BETWEEN DATE '2020-11-01' AND DATE '2025-10-31'),
acct AS (SELECT portfolio_id, account_id, last_day(date) AS month_end, arg_max(balance, date) AS balance
         FROM sliced GROUP BY 1, 2, 3),
tot AS (SELECT portfolio_id, last_day(date) AS month_end, arg_max(total, date) AS balance
        FROM totals WHERE date BETWEEN DATE '2020-11-01' AND DATE '2025-10-31' GROUP BY 1, 2)
SELECT portfolio_id, account_id, month_end, balance FROM acct
UNION ALL
SELECT portfolio_id, NULL AS account_id, month_end, balance FROM tot
"""

_MONTH_END_ALL = _DAILY + """,
me_acct AS (SELECT portfolio_id, account_id, last_day(date) AS month_end, arg_max(balance, date) AS balance
            FROM daily GROUP BY 1, 2, 3),
me_tot AS (SELECT portfolio_id, last_day(date) AS month_end, arg_max(total, date) AS total
           FROM totals GROUP BY 1, 2)
"""

MONTH_END_SNAPSHOT = "WITH " + _MONTH_END_ALL + """,
label AS (SELECT portfolio_id, max(month_end) AS month_end FROM me_tot WHERE month_end <= DATE '2024-06-15' GROUP BY 1)
SELECT a.portfolio_id, a.month_end, a.account_id, a.balance
FROM me_acct a JOIN label l USING (portfolio_id, month_end) WHERE a.balance > 0
"""

BALANCE_STATEMENT = "WITH " + _DAILY + "," + _REGISTRY + """
SELECT d.portfolio_id, d.date, d.account_id, d.balance
FROM daily d JOIN registry2 r USING (portfolio_id, account_id)
WHERE r.is_active AND d.date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
ORDER BY d.date DESC
"""

LATEST_BALANCES = "WITH " + _DAILY + """,
latest AS (SELECT portfolio_id, date, total,
                  CAST(row_number() OVER (PARTITION BY portfolio_id ORDER BY date DESC) AS INTEGER) AS rank
           FROM totals)
SELECT * FROM latest WHERE rank <= 3
"""

REPORTING_PERIODS = "WITH " + _MONTHLY + """
SELECT portfolio_id, last_day(make_date(CAST(year AS BIGINT), CAST(month AS BIGINT), 1)) AS month_end,
       CAST(year AS INTEGER) AS year, k > 1 AS has_change
FROM changes ORDER BY portfolio_id, month_end DESC
"""

LEDGER_VIOLATIONS = """
WITH rows AS (SELECT DISTINCT portfolio_id, account_id, row_seq, date FROM ledger),
listed AS (SELECT DISTINCT portfolio_id, account_id FROM accounts)
SELECT portfolio_id, account_id, row_seq, 'null_date' AS reason FROM rows WHERE date IS NULL
UNION ALL
SELECT r.portfolio_id, r.account_id, r.row_seq, 'unlisted_account' FROM rows r
WHERE NOT EXISTS (SELECT 1 FROM listed l WHERE l.portfolio_id = r.portfolio_id AND l.account_id = r.account_id)
UNION ALL
SELECT l.portfolio_id, l.account_id, NULL, 'no_rows' FROM listed l
WHERE NOT EXISTS (SELECT 1 FROM rows r WHERE r.portfolio_id = l.portfolio_id AND r.account_id = l.account_id
                  AND r.date IS NOT NULL)
"""

ROLLING_BALANCES = "WITH " + _DAILY + """,
series AS (SELECT portfolio_id, account_id, date, balance FROM daily
           UNION ALL SELECT portfolio_id, NULL, date, total FROM totals),
m AS (SELECT portfolio_id, account_id, date,
             avg(balance) OVER (PARTITION BY portfolio_id, account_id ORDER BY date
                                RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS mean
      FROM series)
SELECT portfolio_id, account_id, date, mean,
       CASE WHEN mean > 0 THEN mean ELSE 0 END AS positive,
       CASE WHEN mean < 0 THEN mean ELSE 0 END AS negative
FROM m
"""

REPORT_ROLLING_TOTAL = "WITH " + _WINNERS + """,
days AS (SELECT CAST(unnest(generate_series(DATE '2020-11-01', DATE '2025-10-31', INTERVAL 1 DAY)) AS DATE) AS date),
grid AS (SELECT l.portfolio_id, l.account_id, d.date FROM listed l, days d),
inr AS (SELECT * FROM win WHERE date BETWEEN DATE '2020-11-01' AND DATE '2025-10-31'),
daily AS (
  SELECT g.portfolio_id, g.account_id, g.date,
         coalesce(last_value(w.balance IGNORE NULLS) OVER (
             PARTITION BY g.portfolio_id, g.account_id ORDER BY g.date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS balance
  FROM grid g LEFT JOIN inr w USING (portfolio_id, account_id, date)),
totals AS (SELECT portfolio_id, date, sum(balance) AS total FROM daily GROUP BY 1, 2)
SELECT portfolio_id, date, total,
       avg(total) OVER (PARTITION BY portfolio_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS mean14
FROM totals
"""

ACTIVE_CHART_RANGE = "WITH " + _DAILY + """,
m AS (SELECT portfolio_id, account_id, date,
             avg(balance) OVER (PARTITION BY portfolio_id, account_id ORDER BY date
                                ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS mean
      FROM daily),
per AS (SELECT portfolio_id, account_id, min(date) AS first_day, max(date) AS end_date,
               min(date) FILTER (WHERE mean <> 0) AS first_nonzero
        FROM m GROUP BY 1, 2)
SELECT portfolio_id, account_id,
       greatest(CAST(end_date - INTERVAL 60 MONTH AS DATE), coalesce(first_nonzero, first_day)) AS start_date,
       end_date
FROM per
"""

STACKED_MONTH_OFFSETS = "WITH " + _DAILY + "," + _REGISTRY + """,
sliced AS (SELECT * FROM daily WHERE date BETWEEN DATE '2020-11-01' AND DATE '2025-10-31'),
acct AS (SELECT portfolio_id, account_id, last_day(date) AS month_end, arg_max(balance, date) AS balance
         FROM sliced GROUP BY 1, 2, 3),
parts AS (SELECT a.portfolio_id, a.month_end, a.account_id, r.bank_label, r.account_seq,
                 CASE WHEN balance > 0 THEN balance ELSE 0 END AS positive,
                 CASE WHEN balance < 0 THEN balance ELSE 0 END AS negative
          FROM acct a JOIN registry2 r USING (portfolio_id, account_id))
SELECT portfolio_id, month_end, account_id, bank_label, positive, negative,
       coalesce(sum(positive) OVER (PARTITION BY portfolio_id, month_end ORDER BY account_seq
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS positive_offset,
       coalesce(sum(negative) OVER (PARTITION BY portfolio_id, month_end ORDER BY account_seq
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS negative_offset
FROM parts
"""

MONTHLY_CHANGE_BARS = "WITH " + _MONTHLY + """
SELECT portfolio_id, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
       strftime(make_date(CAST(year AS BIGINT), CAST(month AS BIGINT), 1), '%b %Y') AS label,
       make_date(CAST(year AS BIGINT), CAST(month AS BIGINT), 15) AS mid_month,
       monthly_diff, monthly_diff >= 0 AS is_gain
FROM changes WHERE k > 1 AND year = 2024
"""

BALANCES_BY_CURRENCY = "WITH " + _DAILY + "," + _REGISTRY + """
SELECT d.portfolio_id, r.currency, sum(d.balance) AS balance, count(*) AS accounts
FROM daily d JOIN bounds b ON d.portfolio_id = b.portfolio_id AND d.date = b.last_date
JOIN registry2 r ON r.portfolio_id = d.portfolio_id AND r.account_id = d.account_id
GROUP BY 1, 2
"""

BANK_EXPOSURE_MONTHLY = "WITH " + _MONTH_END_ALL + "," + _REGISTRY + """
SELECT r.bank_label, a.month_end,
       coalesce(sum(a.balance) FILTER (WHERE a.balance > 0), 0) AS positive,
       coalesce(sum(a.balance) FILTER (WHERE a.balance < 0), 0) AS negative,
       count(*) AS accounts, count(DISTINCT a.portfolio_id) AS portfolios
FROM me_acct a JOIN registry2 r USING (portfolio_id, account_id)
GROUP BY 1, 2
"""

NET_WORTH_GBP = "WITH " + _DAILY + "," + _REGISTRY + """,
rates AS (SELECT date, max(rate) AS rate FROM fx_rates WHERE currency = 'MXN' AND rate IS NOT NULL
          AND NOT isnan(rate) GROUP BY 1),
days AS (SELECT DISTINCT date FROM totals),
day_rate AS (
  SELECT d.date, coalesce(
      (SELECT r.rate FROM rates r WHERE r.date <= d.date ORDER BY r.date DESC LIMIT 1),
      (SELECT r.rate FROM rates r WHERE r.date > d.date ORDER BY r.date LIMIT 1)) AS rate
  FROM days d),
split AS (
  SELECT d.portfolio_id, d.date,
         sum(CASE WHEN r.currency = 'MXN' THEN d.balance ELSE 0 END) AS mxn,
         sum(CASE WHEN r.currency = 'MXN' THEN 0 ELSE d.balance END) AS home
  FROM daily d JOIN registry2 r USING (portfolio_id, account_id) GROUP BY 1, 2)
SELECT s.portfolio_id, s.date, s.mxn * dr.rate + s.home AS total_gbp,
       CASE WHEN s.mxn * dr.rate + s.home = 0 THEN NULL ELSE s.mxn * dr.rate / (s.mxn * dr.rate + s.home) END AS mxn_share
FROM split s JOIN day_rate dr USING (date)
"""

LATE_OBSERVATION_REPORT = """
WITH rows AS (SELECT DISTINCT portfolio_id, account_id, row_seq, date,
                     CAST(timezone('UTC', entered_at) AS DATE) AS entered_day
              FROM ledger WHERE date IS NOT NULL),
lagged AS (SELECT portfolio_id, account_id, CAST(entered_day - date AS INTEGER) AS lag FROM rows)
SELECT portfolio_id, account_id, count(*) AS rows, count(*) FILTER (WHERE lag > 7) AS late_rows,
       max(lag) AS max_lag, count(*) FILTER (WHERE lag > 7) / count(*) AS late_share
FROM lagged GROUP BY 1, 2
"""

# Every month-end report is made from the rows that were known at its own cut-off.
NET_WORTH_RESTATEMENTS = "WITH " + _WINNERS + """,
months AS (
  SELECT portfolio_id, last_day(m) AS month_end, least(last_day(m), last_date) AS day
  FROM (SELECT *, CAST(unnest(generate_series(date_trunc('month', first_date), last_date, INTERVAL 1 MONTH)) AS DATE) AS m FROM bounds)),
known AS (
  SELECT m.portfolio_id, m.month_end, l.account_id, l.date,
         CASE WHEN isnan(l.balance) THEN NULL ELSE l.balance END AS balance,
         row_number() OVER (PARTITION BY m.portfolio_id, m.month_end, l.account_id, l.date
                            ORDER BY l.transaction_number DESC NULLS LAST, l.row_seq) AS rn
  FROM months m JOIN listed a ON a.portfolio_id = m.portfolio_id
  JOIN ledger l ON l.portfolio_id = a.portfolio_id AND l.account_id = a.account_id AND l.date <= m.day
   AND CAST(timezone('UTC', l.entered_at) AS DATE) <= m.month_end + 7),
first_balances AS (SELECT portfolio_id, month_end, account_id, arg_max(balance, date) FILTER (WHERE balance IS NOT NULL) AS balance
                   FROM known WHERE rn = 1 GROUP BY ALL),
final_balances AS (SELECT m.portfolio_id, m.month_end, w.account_id, arg_max(w.balance, w.date) FILTER (WHERE w.balance IS NOT NULL) AS balance
                   FROM months m JOIN win w ON w.portfolio_id = m.portfolio_id AND w.date <= m.day GROUP BY ALL),
both_balances AS (
  SELECT m.portfolio_id, m.month_end, coalesce(a.balance, 0) AS first, coalesce(b.balance, 0) AS final
  FROM months m JOIN listed l ON l.portfolio_id = m.portfolio_id
  LEFT JOIN first_balances a ON (a.portfolio_id, a.month_end, a.account_id) = (m.portfolio_id, m.month_end, l.account_id)
  LEFT JOIN final_balances b ON (b.portfolio_id, b.month_end, b.account_id) = (m.portfolio_id, m.month_end, l.account_id))
SELECT portfolio_id, month_end, sum(first) AS first_total, sum(final) AS final_total,
       round(sum(final) - sum(first), 6) AS revision, count(*) FILTER (WHERE first <> final) AS accounts_revised
FROM both_balances GROUP BY 1, 2
"""
