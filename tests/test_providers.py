"""Price requests under past symbols, and both providers compared, worked out by hand."""

from ledgerlens.operators import prices as px
from ledgerlens.plans import prices
from tables import SCHEMAS, d, ts, write_tables

T0 = ts("2024-03-01 00:00:00+00:00")


def missing(spark, *days):
    return spark.createDataFrame([("X", d(f"2024-{day}")) for day in days], "isin string, date date")


def search(day, code, currency="GBP", isin="X"):
    return (isin, ts(f"2024-{day}+00:00"), [(code, "L", currency)] if code else [])


def requests(spark, days, searches):
    found = px.symbol_requests(missing(spark, *days), spark.createDataFrame(searches, SCHEMAS["listing_searches"])).orderBy("request_start")
    return [(str(r["request_start"])[5:], str(r["request_end"])[5:], r["symbol"], r["currency"], r["days"]) for r in found.collect()]


def test_each_day_is_asked_under_the_symbol_it_had(spark):
    searches = [
        search("01-05 23:59", "B"), search("01-03 08:00", "A"), search("01-05 10:00", "C"), search("01-07 00:00", "B", "EUR"),
        search("01-06 00:00", None), ("X", T0, [(None, "L", "GBP")]), search("01-01 00:00", "Z", isin="Y"),
    ]
    days = ["01-01", "01-03", "01-04", "01-05", "01-06", "01-07", "01-20", "01-21"]
    want = [
        ("01-01", "01-04", "A.L", "GBP", 3),  # before any search, the earliest one counts
        ("01-05", "01-06", "B.L", "GBP", 2),  # the day's last search
        ("01-07", "01-07", "B.L", "EUR", 1),  # another currency
        ("01-20", "01-21", "B.L", "EUR", 2),  # another block
    ]
    assert requests(spark, days, searches) == want
    assert requests(spark, days, searches * 2) == want
    assert requests(spark, days, searches[4:]) == []


def gaps(spark, folder, secondary, currency="GBP"):
    """The primary quotes 2 pounds on five days; the secondary what is given."""
    days = ["02", "03", "04", "05", "08"]
    quotes = [("primary", "T", d(f"2024-01-{day}"), 200.0, None, "GBp", T0) for day in days]
    quotes += [("secondary", "A.L", d(f"2024-01-{day}"), price, None, currency, T0) for day, price in zip(days, secondary)]
    tables = {
        "trades": [(1, 1, d("2024-01-01"), "X", "T", None, 1.0, 1.0), (1, 2, d("2024-01-01"), "Y", "T", None, 1.0, 1.0)],
        "listings": [("X", T0, [("A", "L", None)])],
        "quotes": quotes * 2,
    }
    return [tuple(r) for r in prices.provider_price_gaps(spark, write_tables(spark, folder, tables)).collect()]


def test_median_of_odd_and_even_numbers_of_days(spark, tmp_path):
    assert gaps(spark, str(tmp_path / "odd"), [2.0, 4.0, 3.0]) == [("X", "T", "A.L", 3, 1.5, 1.0, 2.0)]
    assert gaps(spark, str(tmp_path / "even"), [2.0, 4.0, 3.0, 8.0, 0.0]) == [("X", "T", "A.L", 4, 1.75, 1.0, 4.0)]


def test_pence_taken_for_pounds(spark, tmp_path):
    assert gaps(spark, str(tmp_path / "pence"), [200.0, 200.0]) == [("X", "T", "A.L", 2, 100.0, 100.0, 100.0)]
    assert gaps(spark, str(tmp_path / "right"), [200.0, 200.0], "GBX") == [("X", "T", "A.L", 2, 1.0, 1.0, 1.0)]
    assert gaps(spark, str(tmp_path / "none"), [None, -1.0]) == []
