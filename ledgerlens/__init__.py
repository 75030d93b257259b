"""ledgerlens: account-ledger and portfolio analytics as Spark DataFrame jobs.

Every operator is a function from DataFrames to a DataFrame and works on many
portfolios at once; ``portfolio_id`` is an implicit key of every group, window
and join on portfolio data.

Subpackages:

* ``sources``   - table readers, workbook-cell loaders and table writers.
* ``functions`` - Column expressions (snake-case headers, lenient parsing, money text).
* ``operators`` - the DataFrame operators (balances, holdings, prices, reports, risk).
* ``plans``     - named end-to-end queries ``(spark, root) -> DataFrame`` and jobs that write tables.
* ``streaming`` - Structured Streaming jobs and the incremental nightly refresh.
"""

from ledgerlens.session import build_session, checkpoint_root

__all__ = ["build_session", "checkpoint_root"]
