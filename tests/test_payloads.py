"""Landed vendor payloads to quotes and listings, and on through the price queries."""

import datetime as dt
import json

from ledgerlens.operators import prices as px
from ledgerlens.sources.payloads import load_quote_responses, read_quote_payloads, read_search_payloads


def test_quote_payloads(spark, tmp_path):
    # Vendor responses made up for the test, including a broken and an empty body.
    lines = [
        {"provider": "secondary", "symbol": "ABC.LSE", "currency": "GBX", "fetched_at": "2024-01-05T10:00:00",
         "body": json.dumps([{"date": "2024-01-02", "close": 250.0, "adjusted_close": 240.0},
                             {"date": "2024-01-03", "close": 260.0}])},
        {"provider": "primary", "symbol": "ABC.L", "currency": "GBp", "fetched_at": "2024-01-05T10:00:00",
         "body": json.dumps([{"date": "2024-01-02", "close": 251.0}])},
        {"provider": "primary", "symbol": "BAD", "currency": "GBP", "fetched_at": "2024-01-05T10:00:00", "body": "{not json"},
        {"provider": "primary", "symbol": "EMPTY", "currency": "GBP", "fetched_at": "2024-01-05T10:00:00", "body": "[]"},
    ]
    path = tmp_path / "fetches.json"
    path.write_text("\n".join(json.dumps(x) for x in lines))
    quotes = read_quote_payloads(spark, str(path))
    assert quotes.count() == 3
    prices = {(r["symbol"], str(r["date"])): r["price"] for r in px.major_units(px.latest_bars(quotes)).collect()}
    # The secondary series has an adjusted close, so it is used for the whole series.
    assert prices == {("ABC.LSE", "2024-01-02"): 2.4, ("ABC.LSE", "2024-01-03"): None, ("ABC.L", "2024-01-02"): 2.51}


def test_search_payloads(spark, tmp_path):
    # Search responses made up for the test.
    lines = [
        {"isin": "XS0000000001", "searched_at": "2024-01-05T10:00:00",
         "body": json.dumps([{"Code": "ABC", "Exchange": "LSE", "Currency": None}, {"Code": "ABD", "Exchange": "XETRA", "Currency": "EUR"}])},
        {"isin": "XS0000000002", "searched_at": "2024-01-05T10:00:00", "body": "[]"},
    ]
    path = tmp_path / "searches.json"
    path.write_text("\n".join(json.dumps(x) for x in lines))
    resolved = px.resolve_symbols(read_search_payloads(spark, str(path))).collect()
    assert [(r["isin"], r["symbol"], r["currency"]) for r in resolved] == [("XS0000000001", "ABC.LSE", "GBP")]


def test_incomplete_responses_are_kept_apart(spark, tmp_path):
    """The bodies are made up: a whole one twice, one that breaks off, an empty list, none, and a bar without prices."""
    whole = '[{"date":"2024-01-02","close":0.1},{"date":"2024-01-03","adjusted_close":3}]'
    bodies = [whole, whole, whole[:-1], "[]", None, '[{"date":"2024-01-04"}]', "[{"]
    rows = [("primary", "A", None, dt.datetime(2024, 1, 5), body) for body in bodies]
    fetches = spark.createDataFrame(rows, "provider string, symbol string, currency string, fetched_at timestamp, body string")
    found = load_quote_responses(fetches, str(tmp_path / "unreadable"))
    assert sorted((r["date"].day, r["close"], r["adjusted_close"]) for r in found.collect()) == [(2, 0.1, None), (3, None, 3.0), (4, None, None)]
    kept = spark.read.parquet(str(tmp_path / "unreadable")).collect()
    assert sorted((r["provider"], r["symbol"], r["body"] or "") for r in kept) == [("primary", "A", ""), ("primary", "A", "[{"), ("primary", "A", whole[:-1])]
