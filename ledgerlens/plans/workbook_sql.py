"""Reference SQL (DuckDB dialect) for the workbook-ingest queries in ``workbook.py``."""

_HEADERS = r"""
cells AS (SELECT DISTINCT ON (book_id, sheet, row_num, col_num) * FROM workbook_cells),
h0 AS (SELECT book_id, sheet, col_num, value AS raw,
              lower(regexp_replace(value, '[^0-9a-zA-Z]+', '_', 'g')) AS s
       FROM cells WHERE row_num = 0),
h1 AS (SELECT *, regexp_replace(s, '^_+|_+$', '', 'g') AS s2 FROM h0),
h2 AS (SELECT book_id, sheet, col_num, raw,
              CASE WHEN regexp_matches(s2, '^[0-9]') THEN 'col_' || s2 ELSE s2 END AS name FROM h1),
headers AS (SELECT *, CASE WHEN name = '' THEN 'empty'
                           WHEN count(*) OVER (PARTITION BY book_id, sheet, name) > 1 THEN 'repeated' END AS problem
            FROM h2),
rejected AS (SELECT DISTINCT book_id, sheet FROM headers WHERE problem IS NOT NULL),
body AS (SELECT c.*, h.name FROM cells c
         LEFT JOIN headers h ON h.book_id = c.book_id AND h.sheet = c.sheet AND h.col_num = c.col_num
         WHERE c.row_num > 0 AND NOT EXISTS (SELECT 1 FROM rejected r WHERE r.book_id = c.book_id AND r.sheet = c.sheet)),
acc_rows AS (SELECT book_id, row_num,
                    max(value) FILTER (WHERE name = 'account_id') AS account_id,
                    max(value) FILTER (WHERE name = 'bank') AS bank,
                    max(value) FILTER (WHERE name = 'account_number') AS account_number,
                    max(value) FILTER (WHERE name = 'type') AS type,
                    max(value) FILTER (WHERE name = 'currency') AS currency,
                    max(value) FILTER (WHERE name = 'status') AS status
             FROM body WHERE sheet = 'Accounts' GROUP BY 1, 2),
acc_ranked AS (SELECT *, row_number() OVER (PARTITION BY book_id, account_id ORDER BY row_num DESC) AS rn,
                      min(row_num) OVER (PARTITION BY book_id, account_id) AS first_row
               FROM acc_rows WHERE account_id IS NOT NULL),
accounts_load AS (SELECT book_id, account_id, CAST(first_row AS BIGINT) AS account_seq, bank, account_number, type,
                         currency, status FROM acc_ranked WHERE rn = 1),
ledger_rows AS (
  SELECT b.book_id, b.sheet, b.row_num,
         max(value) FILTER (WHERE name = 'date') AS d, max(kind) FILTER (WHERE name = 'date') AS dk,
         max(value) FILTER (WHERE name = 'transaction_number') AS tn,
         max(value) FILTER (WHERE name = 'balance') AS bal
  FROM body b JOIN accounts_load a ON a.book_id = b.book_id AND a.account_id = b.sheet
  GROUP BY 1, 2, 3),
"""


def _day(v: str, k: str) -> str:
    return rf"""CASE
  WHEN {k} = 'date' THEN try_strptime(substr(trim({v}), 1, 10), '%Y-%m-%d')::DATE
  WHEN {k} = 'text' AND regexp_full_match(trim({v}), '([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{4}})')
    THEN try_strptime(trim({v}), '%d/%m/%Y')::DATE
  WHEN {k} = 'text' AND regexp_full_match(trim({v}),
       '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})([T ][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}(\.[0-9]+)?)?)?(Z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)?')
    THEN try_strptime(substr(trim({v}), 1, 10), '%Y-%m-%d')::DATE
END"""


def _num(v: str) -> str:
    return rf"CASE WHEN regexp_full_match(trim({v}), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim({v}) AS DOUBLE) END"


HEADER_NAMES = "WITH " + _HEADERS.rstrip().rstrip(",") + """
SELECT book_id, sheet, CAST(col_num AS INTEGER) AS col_num, raw, name, problem FROM headers
"""

WORKBOOK_ACCOUNTS_LOAD = "WITH " + _HEADERS.rstrip().rstrip(",") + """
SELECT * FROM accounts_load
"""

WORKBOOK_LEDGER_LOAD = "WITH " + _HEADERS + f"""
typed AS (SELECT book_id, sheet AS account_id, CAST(row_num AS INTEGER) AS row_num, {_day('d', 'dk')} AS date,
                 {_num('tn')} AS transaction_number, {_num('bal')} AS balance, tn, bal
          FROM ledger_rows)
SELECT book_id, account_id, row_num, date, transaction_number, balance,
       date IS NOT NULL AND (tn IS NULL OR transaction_number IS NOT NULL) AND (bal IS NULL OR balance IS NOT NULL) AS valid
FROM typed
"""

WORKBOOK_TRADES_LOAD = "WITH " + _HEADERS + f"""
trade_rows AS (
  SELECT book_id, row_num,
         max(value) FILTER (WHERE name = 'date') AS d, max(kind) FILTER (WHERE name = 'date') AS dk,
         max(value) FILTER (WHERE name = 'isin') AS isin, max(value) FILTER (WHERE name = 'ticker') AS ticker,
         max(value) FILTER (WHERE name = 'full_name') AS full_name,
         max(value) FILTER (WHERE name = 'shares') AS sh, max(value) FILTER (WHERE name = 'price') AS pr
  FROM body WHERE sheet = 'Holdings' GROUP BY 1, 2),
typed AS (SELECT book_id, CAST(row_num AS INTEGER) AS row_num, {_day('d', 'dk')} AS date, isin, ticker, full_name,
                 {_num('sh')} AS shares, {_num('pr')} AS price FROM trade_rows)
SELECT *, coalesce(date IS NOT NULL AND isin IS NOT NULL AND shares IS NOT NULL
                   AND NOT (shares > 0 AND price IS NULL), false) AS valid
FROM typed
"""

WORKBOOK_VALIDATION_REPORT = "WITH " + _HEADERS + f"""
listed AS (SELECT book_id, account_id AS sheet FROM accounts_load),
bad_header AS (
  SELECT DISTINCT r.book_id, r.sheet FROM rejected r
  WHERE r.sheet IN ('Accounts', 'Holdings')
     OR EXISTS (SELECT 1 FROM listed l WHERE l.book_id = r.book_id AND l.sheet = r.sheet)),
missing AS (SELECT l.* FROM listed l
            WHERE NOT EXISTS (SELECT 1 FROM workbook_cells c WHERE c.book_id = l.book_id AND c.sheet = l.sheet)),
bad_date AS (SELECT book_id, sheet, row_num FROM ledger_rows WHERE {_day('d', 'dk')} IS NULL),
bad_number AS (
  SELECT b.book_id, b.sheet, b.row_num, b.name AS header FROM body b
  JOIN listed l ON l.book_id = b.book_id AND l.sheet = b.sheet
  WHERE b.name IN ('transaction_number', 'balance') AND {_num('b.value')} IS NULL)
SELECT book_id, sheet, 0 AS row_num, CAST(NULL AS VARCHAR) AS header, 'bad_header' AS reason FROM bad_header
UNION ALL SELECT book_id, sheet, NULL, NULL, 'missing_sheet' FROM missing
UNION ALL SELECT book_id, sheet, CAST(row_num AS INTEGER), 'date', 'bad_date' FROM bad_date
UNION ALL SELECT book_id, sheet, CAST(row_num AS INTEGER), header, 'bad_number' FROM bad_number
"""
