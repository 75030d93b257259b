"""The cost calculation against a plain loop."""

import datetime as dt

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerlens.operators import holdings as hold
from ledgerlens.operators.cost_scan import CostRun, HoldingRun

EPS = 1e-6

trade = st.tuples(
    st.integers(min_value=0, max_value=6),  # day offset (several trades may share a day)
    st.sampled_from([10.0, 5.5, 2.0, 0.125, -1.0, -2.5, -7.0, -40.0, 0.0]),
    st.sampled_from([1.0, 12.5, 99.99, 3.0]),
)
pair = st.lists(trade, min_size=1, max_size=14)


def sequential(rows):
    """The rule written as a loop over (date, row_seq) order."""
    held = avg = 0.0
    out = {}
    for day, seq, shares, price in sorted(rows, key=lambda r: (r[0], r[1])):
        if shares > 0:
            avg = (held * avg + shares * price) / (held + shares)
            held += shares
        else:
            held += shares
            if held <= EPS:
                held = avg = 0.0
        out[seq] = (held, avg, held * avg)
    return out


def exits_exactly(rows):
    """Append a sale of exactly the running holding, so exact exits are exercised."""
    total = sum(s for _, s, _ in rows)
    return rows + [(7, -total, 5.0)] if total > 0 else rows


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(pair, min_size=1, max_size=6), st.booleans())
def test_fold_matches_sequential(spark, pairs, close_out):
    rows, seq = [], 0
    base = dt.date(2024, 1, 1)
    for p, trades in enumerate(pairs):
        if close_out:
            trades = exits_exactly(trades)
        for day, shares, price in trades:
            seq += 1
            rows.append((1, seq, base + dt.timedelta(days=day), f"XS{p:010d}", shares, price))
    df = spark.createDataFrame(rows, "portfolio_id bigint, row_seq bigint, date date, isin string, shares double, price double")
    want = {}
    for p in range(len(pairs)):
        mine = [(r[2], r[1], r[4], r[5]) for r in rows if r[3] == f"XS{p:010d}"]
        want.update(sequential(mine))
    got = {r["row_seq"]: (r["held"], r["avg_cost"], r["invested"]) for r in hold.average_cost_basis(df).collect()}
    assert got == want


def test_many_rounds_and_small_remainders(spark):
    """200 rounds that never close the position, and exits that each leave 8e-7 shares."""
    day = dt.date(2024, 1, 1)
    rounds = [(1, 0, day, "XS0000000001", 1.0, 10.0)]
    for _ in range(200):
        rounds += [(1, 0, day, "XS0000000001", 99.0, 12.0), (1, 0, day, "XS0000000001", -99.0, 12.0)]
    exits = [(1, 0, day, "XS0000000002", shares, 11.0) for _ in range(3) for shares in (5.0, -4.9999992)]
    rows = [(p, n, *rest) for n, (p, _, *rest) in enumerate(rounds + exits)]
    df = spark.createDataFrame(rows, "portfolio_id bigint, row_seq bigint, date date, isin string, shares double, price double")
    got = {r["row_seq"]: (r["held"], r["avg_cost"], r["invested"]) for r in hold.average_cost_basis(df).collect()}
    want = {}
    for isin in ("XS0000000001", "XS0000000002"):
        want |= sequential([(r[2], r[1], r[4], r[5]) for r in rows if r[3] == isin])
    assert got == want
    assert [got[len(rounds) + k][0] for k in (1, 3, 5)] == [0.0, 0.0, 0.0]


moves = st.lists(st.tuples(st.sampled_from([10.0, 5.5, 0.125, -1.0, -2.5, -7.0, -40.0, 0.0]), st.sampled_from([1.0, 12.5, 99.99])), min_size=1, max_size=30)


@settings(max_examples=1500, deadline=None)
@given(moves, st.sampled_from([0.0, 0.125, 1.0, 3.5, 7.0, 12.0, 300.0]), st.sampled_from([0.0, 5.0]))
def test_summary_of_a_run(trades, held, cost):
    """What a run does to any holding and cost equals the walk that starts from them."""
    cost = cost if held else 0.0
    holding, costs = HoldingRun(), CostRun(held)
    walked = (held, cost)
    for shares, price in trades:
        holding.trade(shares, price)
        costs.trade(shares, price)
        before, average = walked
        after = before + shares
        if shares > 0:
            average = (before * average + shares * price) / after
        walked = (0.0, 0.0) if shares <= 0 and after <= EPS else (after, average)
    least, moved, rest = holding.summary()
    kept, added = costs.summary()
    assert (held + moved if held > least else rest) == pytest.approx(walked[0], abs=1e-9)
    assert kept * cost + added == pytest.approx(walked[1], rel=1e-9, abs=1e-9)


def test_large_pairs_are_spread_over_months(spark):
    """Results differ from those of one walk by rounding only, for large and small pairs alike."""
    random, rows = np.random.default_rng(8), []
    for pair, count in enumerate((900, 700, 12)):
        for _ in range(count):
            shares = float(random.choice([10.0, 3.3, 0.1, -2.2, -5.0, -30.0], p=[0.25, 0.2, 0.1, 0.2, 0.2, 0.05]))
            date = dt.date(2023, 1, 1) + dt.timedelta(days=int(random.integers(0, 700)))
            rows.append((1, len(rows), date, f"XS{pair:010d}", shares, float(random.integers(1, 500)) / 7 if shares > 0 else None))
    df = spark.createDataFrame(rows, "portfolio_id bigint, row_seq bigint, date date, isin string, shares double, price double").repartition(4)
    want = {}
    for pair in range(3):
        want |= sequential([(r[2], r[1], r[4], r[5]) for r in rows if r[3] == f"XS{pair:010d}"])
    spread = hold.average_cost_basis(df, extra=("shares",), many_trades=50)
    assert spread.columns == [*hold.average_cost_basis(df).columns, "shares"]
    got = {r["row_seq"]: (r["held"], r["avg_cost"], r["invested"]) for r in spread.collect()}
    assert got.keys() == want.keys()
    for seq, state in want.items():
        assert got[seq] == pytest.approx(state, rel=1e-9, abs=1e-7)
