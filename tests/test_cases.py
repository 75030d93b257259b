"""Hand-derived cases: small tables built here, expected values worked out by hand."""

import math

import pytest

from ledgerlens.operators import holdings as hold
from ledgerlens.operators import prices as px
from ledgerlens.operators.series import date_blocks
from ledgerlens.plans import balances, holdings, prices, risk
from tables import d, ts, write_tables

P, A = "portfolio_id", "account_id"
T0 = ts("2024-03-01 00:00:00")


def rows_by(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


# Case A: three accounts, same-day rows, a null number, a null balance, a tie.
CASE_A = {
    "accounts": [
        (1, "A", 1, "Alpha", None, "Current", "GBP", "Active"),
        (1, "B", 2, "Alpha", None, "Savings", "GBP", "Active"),
        (1, "C", 3, None, None, "Current", "MXN", "Closed"),
    ],
    "ledger": [
        (1, "A", 1, d("2024-01-30"), 1.0, 100.0, T0),
        (1, "A", 2, d("2024-01-30"), 2.0, 150.0, T0),
        (1, "A", 3, d("2024-01-30"), None, 999.0, T0),
        (1, "A", 4, d("2024-02-01"), 3.0, 170.0, T0),
        (1, "A", 5, d("2024-02-01"), 4.0, None, T0),
        (1, "A", 6, d("2024-02-02"), 5.0, 200.0, T0),
        (1, "B", 7, d("2024-01-31"), 1.0, -40.0, T0),
        (1, "C", 8, d("2024-02-01"), 1.0, 10.0, T0),
        (1, "C", 9, d("2024-02-01"), 1.0, 20.0, T0),
    ],
}


@pytest.fixture(scope="module")
def case_a(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("case_a")), CASE_A)


def test_daily_balances_and_total(spark, case_a):
    daily = rows_by(balances.daily_account_balances(spark, case_a), A, "date")
    expect = {
        "A": [150, 150, 150, 200],
        "B": [0, -40, -40, -40],
        "C": [0, 0, 10, 10],
    }
    days = [d("2024-01-30"), d("2024-01-31"), d("2024-02-01"), d("2024-02-02")]
    for acct, values in expect.items():
        assert [daily[(acct, day)]["balance"] for day in days] == values
    totals = rows_by(balances.daily_net_worth(spark, case_a), "date")
    assert [totals[(day,)]["total"] for day in days] == [150, 110, 120, 170]


def test_rolling_total(spark, case_a):
    roll = rows_by(balances.rolling_balances(spark, case_a), A, "date")
    got = [roll[(None, day)]["mean"] for day in [d("2024-01-30"), d("2024-01-31"), d("2024-02-01"), d("2024-02-02")]]
    assert got == pytest.approx([150, 130, 126.666667, 137.5], abs=1e-6)


def test_explicit_start_loses_opening_balance(spark, case_a):
    out = rows_by(balances.daily_balances_from_start(spark, case_a, "2024-01-31", "2024-02-02"), A, "date")
    a = [out[("A", day)] for day in [d("2024-01-31"), d("2024-02-01"), d("2024-02-02")]]
    assert [r["balance"] for r in a] == [None, None, 200]
    assert [r["balance_carried"] for r in a] == [150, 150, 200]


def test_month_ends_and_change(spark, case_a):
    me = rows_by(balances.month_end_balances(spark, case_a, "2024-01-01", "2024-12-31"), A, "month_end")
    assert me[(None, d("2024-01-31"))]["balance"] == 110
    assert me[(None, d("2024-02-29"))]["balance"] == 170
    change = balances.monthly_net_worth_change(spark, case_a).collect()
    assert [(r["year"], r["month"], r["monthly_diff"]) for r in change] == [(2024, 2, 60.0)]


def test_summary(spark, case_a):
    s = holdings.portfolio_summary(spark, case_a).first()
    assert (s["total"], s["credit"], s["positive_accounts"], s["negative_accounts"]) == (170, 40, 2, 1)
    assert (s["active_accounts"], s["closed_accounts"], s["ledger_rows"]) == (2, 1, 9)
    assert s["year_change"] == 20
    assert s["unrealized_gain"] is None
    text = holdings.summary_display(spark, case_a).first()
    assert (text["total_text"], text["delta_text"], text["credit_text"]) == ("£170", "20", "£40")


def test_stacked_offsets(spark, case_a):
    out = rows_by(balances.stacked_month_offsets(spark, case_a), "month_end", A)
    feb = [out[(d("2024-02-29"), a)] for a in "ABC"]
    assert [r["positive_offset"] for r in feb] == [0, 200, 200]
    assert [r["negative_offset"] for r in feb] == [0, 0, -40]


def test_allocation_tree(spark, case_a):
    tree = rows_by(holdings.allocation_tree(spark, case_a, "2024-06-15"), "id")
    assert {k[0]: (r["parent"], r["value"]) for k, r in tree.items()} == {
        "Alpha_A": ("Alpha", 200.0),
        "Alpha": ("", 200.0),
        "Other_C": ("Other", 10.0),
        "Other": ("", 10.0),
    }
    mid = rows_by(holdings.allocation_tree(spark, case_a, "2024-02-15"), "id")
    assert {k[0]: r["value"] for k, r in mid.items()} == {"Alpha_A": 150.0, "Alpha": 150.0}
    assert holdings.allocation_tree(spark, case_a, "2024-01-15").count() == 0


def test_violations_and_registry(spark, case_a):
    assert balances.ledger_violations(spark, case_a).count() == 0
    reg = rows_by(balances.account_registry(spark, case_a), A)
    assert reg[("C",)]["bank_label"] == "Other" and reg[("C",)]["label"] == "C (Other)"
    assert not reg[("C",)]["is_active"]


# Case B: one security; an oversold position; a stale cached price beats a newer trade price.
CASE_B = {
    "trades": [
        (1, 1, d("2024-01-01"), "XS0000000001", "XX.L", "Example Fund", 10.0, 10.0),
        (1, 2, d("2024-01-02"), "XS0000000001", "XX.L", "Example Fund", 10.0, 20.0),
        (1, 3, d("2024-01-03"), "XS0000000001", "XX.L", "Example Fund", -5.0, 30.0),
        (1, 4, d("2024-01-04"), "XS0000000001", "XX.L", "Example Fund", -20.0, 30.0),
        (1, 5, d("2024-01-05"), "XS0000000001", "XX.L", "Example Fund", 10.0, 40.0),
    ],
    "price_cache": [
        ("XS0000000001", d("2023-12-29"), 9.0, T0),
        ("XS0000000001", d("2024-01-03"), 25.0, T0),
        ("XS0000000001", d("2024-01-04"), None, T0),
    ],
}


@pytest.fixture(scope="module")
def case_b(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("case_b")), CASE_B)


def test_cost_fold(spark, case_b):
    basis = sorted(holdings.average_cost_basis(spark, case_b).collect(), key=lambda r: r["row_seq"])
    assert [r["held"] for r in basis] == [10, 20, 15, 0, 10]
    assert [r["invested"] for r in basis] == pytest.approx([100, 300, 225, 0, 400])


def test_valuation_history(spark, case_b):
    hist = sorted(holdings.holdings_valuation_history(spark, case_b, "2024-01-06").collect(), key=lambda r: r["date"])
    assert [r["shares"] for r in hist] == [10, 20, 15, -5, 5, 5]
    assert [r["price"] for r in hist] == [10, 20, 25, 25, 25, 25]
    assert [r["valuation"] for r in hist] == [100, 400, 375, -125, 125, 125]
    assert [r["unrealized"] for r in hist] == pytest.approx([0, 100, 150, -125, -275, -275])


def test_required_missing_and_blocks(spark, case_b):
    from ledgerlens.sources.tables import read_price_cache, read_trades

    usable = hold.usable_trades(read_trades(spark, case_b))
    req = px.required_dates(usable, "2024-01-06")
    assert sorted(r["date"].day for r in req.collect()) == [1, 2, 3, 4, 5, 6]
    missing = px.missing_dates(req, read_price_cache(spark, case_b))
    assert sorted(r["date"].day for r in missing.collect()) == [1, 2, 5, 6]
    blocks = px.fetch_blocks(missing).collect()
    assert [(b["block_start"].day, b["block_end"].day, b["days"]) for b in blocks] == [(1, 6, 4)]


def test_holdings_enter_net_worth_at_cost(spark, case_b):
    nw = rows_by(holdings.net_worth_with_holdings(spark, case_b), "date")
    last = max(nw)
    assert nw[last]["holdings"] == pytest.approx(400)
    assert nw[last]["total"] == pytest.approx(400)
    summary = holdings.portfolio_summary(spark, case_b).first()
    assert summary["unrealized_gain"] == pytest.approx(-275)


# Case C: price maintenance.
def test_gap_blocks(spark):
    dates = spark.createDataFrame([("X", d("2024-01-01")), ("X", d("2024-01-08")), ("X", d("2024-01-16"))], "isin string, date date")
    blocks = sorted((b["block_start"].day, b["block_end"].day) for b in date_blocks(dates, ["isin"], 7).collect())
    assert blocks == [(1, 8), (16, 16)]


def test_pence(spark):
    bars = spark.createDataFrame(
        [("primary", s, d("2024-01-02"), 250.0, None, c) for s, c in [("A", "GBp"), ("B", "GBX"), ("C", "GBP"), ("D", "gbp")]],
        "provider string, symbol string, date date, close double, adjusted_close double, currency string",
    )
    out = {r["symbol"]: r["price"] for r in px.major_units(bars).collect()}
    assert out == {"A": 2.5, "B": 2.5, "C": 250.0, "D": 250.0}


def test_fx_fill_along_series_dates(spark):
    prices_df = spark.createDataFrame(
        [("primary", "U", d(x), 10.0, "USD") for x in ("2024-01-02", "2024-01-03", "2024-01-05")],
        "provider string, symbol string, date date, price double, currency string",
    )
    rates = spark.createDataFrame([("USD", d("2024-01-03"), 0.8), ("USD", d("2024-01-04"), 0.9)], "currency string, date date, rate double")
    out = px.convert_to_home(prices_df, rates, ["provider", "symbol"]).orderBy("date").collect()
    assert [r["price_gbp"] for r in out] == pytest.approx([8, 8, 8])
    assert all(r["converted"] for r in out)
    none = px.convert_to_home(prices_df, rates.limit(0), ["provider", "symbol"]).orderBy("date").collect()
    assert [r["price_gbp"] for r in none] == [10, 10, 10] and not any(r["converted"] for r in none)


def _refresh_case(spark, folder, with_primary: bool):
    quotes = [("secondary", "ABC.LSE", d(x), 5.0, None, "GBP", T0) for x in ("2024-01-01", "2024-01-02", "2024-01-03")]
    if with_primary:
        quotes.append(("primary", "XX.L", d("2024-01-02"), 4.0, None, "GBP", T0))
    tables = {
        "trades": [
            (1, 1, d("2024-01-01"), "XS0000000001", "XX.L", "Example Fund", 10.0, 10.0),
            (1, 2, d("2024-01-03"), "XS0000000001", "XX.L", "Example Fund", -10.0, 12.0),
        ],
        "quotes": quotes,
        "listings": [("XS0000000001", T0, [("ABC", "LSE", None)])],
        "price_cache": [("XS0000000001", d("2023-06-01"), 25.0, T0)],
    }
    return write_tables(spark, folder, tables)


def test_primary_first_then_tombstones(spark, tmp_path):
    root = _refresh_case(spark, str(tmp_path / "with"), True)
    fetched = prices.RefreshInputs(spark, root, as_of="2024-01-03").fetched().collect()
    assert [(r["date"].day, r["provider"], r["price"]) for r in fetched] == [(2, "primary", 4.0)]
    dead = prices.RefreshInputs(spark, root, as_of="2024-01-03").tombstones().collect()
    assert sorted(r["date"].day for r in dead) == [1, 3]


def test_secondary_when_primary_has_nothing(spark, tmp_path):
    root = _refresh_case(spark, str(tmp_path / "without"), False)
    fetched = prices.RefreshInputs(spark, root, as_of="2024-01-03").fetched().collect()
    assert sorted((r["date"].day, r["provider"]) for r in fetched) == [(1, "secondary"), (2, "secondary"), (3, "secondary")]


def test_upsert_new_wins(spark):
    cur = spark.createDataFrame([("X", d("2024-01-02"), 25.0)], "isin string, date date, close double")
    fetched = spark.createDataFrame([("X", d("2024-01-02"), 26.0, "primary")], "isin string, date date, price double, provider string")
    dead = spark.createDataFrame([], "isin string, date date, close double")
    assert px.upsert(cur, fetched, dead).first()["close"] == 26.0


# Case D: risk over six consecutive trading days.
@pytest.fixture(scope="module")
def case_d(spark, tmp_path_factory):
    days = ["2025-06-02", "2025-06-03", "2025-06-04", "2025-06-05", "2025-06-06", "2025-06-09"]
    x = [100, 200, 100, 200, 400, 200]
    y = [50, 100, None, 100, 50, 100]
    quotes = [("primary", "X", d(day), float(v), None, "GBP", T0) for day, v in zip(days, x)]
    quotes += [("primary", "Y", d(day), None if v is None else float(v), None, "GBP", T0) for day, v in zip(days, y)]
    trades = [
        (1, 1, d("2025-01-02"), "XS0000000001", "X", "Fund X", 5.0, 1.0),
        (1, 2, d("2025-01-02"), "XS0000000002", "Y", "Fund Y", 5.0, 1.0),
    ]
    return write_tables(spark, str(tmp_path_factory.mktemp("case_d")), {"quotes": quotes, "trades": trades})


def test_complete_days_and_risk(spark, case_d):
    kept = risk.complete_return_days(spark, case_d).collect()
    assert sorted({r["date"].day for r in kept}) == [3, 6, 9]
    ln2 = math.log(2)
    x = [r["r"] / ln2 for r in sorted((r for r in kept if r["ticker"] == "X"), key=lambda r: r["date"])]
    assert x == pytest.approx([1, 1, -1])
    m = rows_by(risk.risk_matrix(spark, case_d), "ticker_a", "ticker_b")
    assert m[("X", "Y")]["value"] == pytest.approx(-50)
    assert m[("X", "X")]["value"] == pytest.approx(1270.559769, abs=1e-5)


def test_contributions_add_up_to_the_volatility(spark, case_d):
    """Both holdings cost 5 pounds at the last trade price, so each return counts half."""
    rows = rows_by(risk.risk_contributions(spark, case_d), "ticker")
    assert {r["weight"] for r in rows.values()} == {0.5}
    kept = rows_by(risk.complete_return_days(spark, case_d), "ticker", "date")
    together = [(kept["X", day]["r"] + kept["Y", day]["r"]) / 2 for day in sorted({day for _, day in kept})]
    mean = sum(together) / len(together)
    volatility = math.sqrt(252 * sum((r - mean) ** 2 for r in together) / (len(together) - 1))
    assert sum(r["contribution"] for r in rows.values()) == pytest.approx(volatility)
    assert all(r["volatility"] == pytest.approx(volatility) for r in rows.values())


def test_rebase(spark):
    from ledgerlens.operators.risk import rebase

    grid = spark.createDataFrame(
        [(1, "T", d(f"2025-01-0{i + 1}"), p) for i, p in enumerate([None, 0.0, 50.0, 75.0])]
        + [(1, "Z", d(f"2025-01-0{i + 1}"), 0.0) for i in range(2)],
        "portfolio_id bigint, ticker string, date date, p double",
    )
    out = {(r["ticker"], r["date"].day): r["rebased"] for r in rebase(grid).collect()}
    assert [out[("T", i)] for i in (1, 2, 3, 4)] == [None, 0, 100, 150]
    assert [out[("Z", i)] for i in (1, 2)] == [0, 0]


def test_year_over_year_options(spark, case_a):
    from ledgerlens.operators import balances as bal
    from ledgerlens.sources.tables import read_accounts, read_ledger

    ledger, accounts = read_ledger(spark, case_a), read_accounts(spark, case_a)
    winners = bal.listed_winners(ledger, accounts)
    bounds = bal.date_bounds(winners)
    assert bal.year_over_year(winners, bounds).first()["change"] == 20
    assert bal.year_over_year(winners, bounds, double_count=True).first()["change"] == -130


def test_normalize_columns(spark):
    from ledgerlens.functions.text import normalize_columns

    df = spark.createDataFrame([(1, 2.0)], "`Account ID` int, `Balance (£)` double")
    assert normalize_columns(df).columns == ["account_id", "balance"]
    with pytest.raises(ValueError):
        normalize_columns(spark.createDataFrame([(1,)], "`£` int"))
    with pytest.raises(ValueError):
        normalize_columns(spark.createDataFrame([(1, 2)], "`Account-ID` int, `account id` int"))


def test_absent_price_cache_is_empty(spark, tmp_path):
    from ledgerlens.sources.tables import read_price_cache

    assert read_price_cache(spark, str(tmp_path)).count() == 0


def test_shares_held_after_each_trade(spark, case_b):
    from ledgerlens.sources.tables import read_trades

    states = hold.average_cost_basis(hold.usable_trades(read_trades(spark, case_b)))
    assert sorted(r["held"] for r in states.collect()) == [0, 10, 10, 15, 20]


def test_rolling_balances_see_rows_that_land_later(spark, tmp_path):
    """Rows are made up for the test; the second file is written without Spark."""
    import pyarrow.parquet as pq

    from ledgerlens.plans import balances

    row = (1, "CUR-1", 1, d("2024-01-01"), 1.0, 5.0, ts("2024-01-01"))
    accounts = [(1, "CUR-1", 1, "B", "1", "Current", "GBP", "Active")]
    root = write_tables(spark, str(tmp_path), {"ledger": [row], "accounts": accounts})
    balances.rolling_balances(spark, root).count()
    part = next(tmp_path.glob("ledger.parquet/part-*"))
    later = pq.read_table(part).to_pylist()[0] | {"row_seq": 2, "date": d("2024-01-02"), "balance": 50.0}
    import pyarrow as pa

    pq.write_table(pa.Table.from_pylist([later], schema=pq.read_schema(part)), tmp_path / "ledger.parquet" / "later.parquet")
    for query in (balances.rolling_balances, balances.daily_account_balances):
        days = {r["date"]: r["balance"] for r in query(spark, root).collect() if "balance" in r}
        assert not days or days[d("2024-01-02")] == 50.0
    assert balances.rolling_balances(spark, root).agg({"date": "max"}).first()[0] == d("2024-01-02")
