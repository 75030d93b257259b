"""Nightly incremental refresh of the daily balances table.

Only portfolios that changed since the previous run are recomputed: those
with a ledger row entered after the stored high-water mark of ``entered_at``,
and those whose account rows differ from the stored per-portfolio account
fingerprints.  The other portfolios keep their stored rows.

A balance is stored once for all days that it lasts (``date`` to ``until``), and read as
one row per day.  Portfolios are stored in buckets, and a run writes only the buckets of those it
recomputed.  Commit order makes the job restartable: the fingerprints are
written first as a new version, then the balances with the new high-water mark
and the fingerprint version they belong to.  A run stopped before that leaves
the previous state in force, and the rerun recomputes the same portfolios and
writes the same table; one stopped while buckets are replaced is finished by
the next (see ``sources.parts``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import balances as bal
from ledgerlens.operators.series import P, span_days
from ledgerlens.session import reuse
from ledgerlens.sources.parts import PartTable
from ledgerlens.sources.versioned import VersionedTable

A = "account_id"
BUCKETS = 64
ACCOUNT_COLUMNS = ["account_id", "account_seq", "bank", "account_number", "type", "currency", "status"]


def account_fingerprints(accounts: DataFrame) -> DataFrame:
    """Per portfolio, an order-independent fingerprint of its distinct account rows."""
    rows = accounts.select(P, *ACCOUNT_COLUMNS).distinct()
    h = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in ACCOUNT_COLUMNS])
    return rows.groupBy(P).agg(
        F.sum(h.cast("decimal(38,0)")).cast("string").alias("fingerprint"),
        F.count(F.lit(1)).alias("accounts"),
    )


def changed_portfolios(ledger: DataFrame, new_prints: DataFrame, old_prints: DataFrame | None, mark) -> DataFrame | None:
    """Portfolios to recompute, or None when every portfolio must be (no previous state)."""
    if old_prints is None or mark is None:
        return None
    by_rows = ledger.where(F.col("entered_at") > F.lit(mark)).select(P)
    o = old_prints.select(P, F.col("fingerprint").alias("_old"), F.col("accounts").alias("_old_n"))
    n = new_prints.select(P, F.col("fingerprint").alias("_new"), F.col("accounts").alias("_new_n"))
    diff = o.join(n, P, "full_outer").where(
        ~F.col("_old").eqNullSafe(F.col("_new")) | ~F.col("_old_n").eqNullSafe(F.col("_new_n"))
    )
    return by_rows.unionByName(diff.select(P)).distinct()


def _balances_table(spark: SparkSession, state_root: str) -> PartTable:
    return PartTable(spark, f"{state_root.rstrip('/')}/daily_balances", F.pmod(F.xxhash64(P), F.lit(BUCKETS)))


def refresh_daily_balances(spark: SparkSession, ledger: DataFrame, accounts: DataFrame, state_root: str) -> int:
    """Bring the stored daily balances up to date; returns the number of the refresh."""
    balances = _balances_table(spark, state_root)
    prints = VersionedTable(spark, f"{state_root.rstrip('/')}/account_fingerprints")
    old, meta = balances.read(), balances.metadata()
    mark = meta.get("high_water") if meta else None
    old_prints = prints.read(meta["fingerprints_version"]) if meta else None
    new_prints = account_fingerprints(accounts)
    new_mark = ledger.agg(F.max("entered_at")).first()[0]

    changed = changed_portfolios(ledger, new_prints, old_prints, mark)
    if changed is None:
        led, acc, changed = ledger, accounts, accounts.select(P).distinct()
    else:
        changed = reuse(changed)
        led = ledger.join(changed, P, "left_semi")
        acc = accounts.join(changed, P, "left_semi")
    winners = bal.listed_winners(led, acc)
    rows = bal.balance_spans(winners, bal.listed_accounts(acc), bal.date_bounds(winners))
    buckets = balances.parts_of(changed)
    if old is not None:
        rows = rows.unionByName(balances.read(buckets).join(changed, P, "left_anti"))
    return balances.replace(
        rows.repartition(P).sortWithinPartitions(P, A, "date"),
        buckets,
        metadata={"high_water": new_mark, "fingerprints_version": prints.write(new_prints)},
    )


def current_daily_balances(spark: SparkSession, state_root: str) -> DataFrame | None:
    """The stored balances, one row per account and day."""
    spans = _balances_table(spark, state_root).read()
    return None if spans is None else span_days(spans, [P, A, "balance"]).select(P, A, "date", "balance")
