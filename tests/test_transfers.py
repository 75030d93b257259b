"""Income, spending and transfers: a case worked out by hand, and a plain loop over daily balances."""

import calendar
import random
from collections import defaultdict

import pytest

from ledgerlens.plans import balances
from tables import d, write_tables

NAMES = ("income", "spending", "transferred", "opened", "revalued")


def account(name, kind="Current", portfolio=1):
    return (portfolio, name, 1, None, None, kind, "GBP", "Active")


def found(spark, root):
    rows = balances.monthly_income_and_spending(spark, root).collect()
    assert len({(r["portfolio_id"], r["month_end"]) for r in rows}) == len(rows)
    return {(r["portfolio_id"], r["month_end"]): tuple(r[name] for name in NAMES) for r in rows}


def by_loop(spark, root):
    """Every outflow looks through all inflows of its portfolio."""
    days = defaultdict(dict)
    for r in balances.daily_account_balances(spark, root).collect():
        days[r["portfolio_id"], r["account_id"]][r["date"]] = r["balance"]
    kinds = {(r["portfolio_id"], r["account_id"]): r["type"] for r in balances.account_registry(spark, root).collect()}
    first = {}
    for r in balances.end_of_day_balances(spark, root).where("balance is not null").collect():
        key = r["portfolio_id"], r["account_id"]
        first[key] = min(first.get(key, r["date"]), r["date"])
    moves, sums = defaultdict(list), {}
    for key, series in days.items():
        before = 0.0
        for day in sorted(series):
            month = day.replace(day=calendar.monthrange(day.year, day.month)[1])
            sums.setdefault((key[0], month), dict.fromkeys(NAMES, 0.0))
            moves[key[0]].append([day, key[1], round(series[day] - before, 2), False, month])
            before = series[day]
    for portfolio, rows in moves.items():
        rows.sort(key=lambda m: m[:2])
        inflows = [m for m in rows if m[2] > 0]
        for out in (m for m in rows if m[2] < 0):
            near = [m for m in inflows if not m[3] and m[2] == -out[2] and m[1] != out[1] and abs((m[0] - out[0]).days) <= 3]
            if near:
                chosen = min(near, key=lambda m: (abs((m[0] - out[0]).days), m[0], m[1]))
                out[3] = chosen[3] = True
        for day, name, amount, paired, month in rows:
            total, key = sums[portfolio, month], (portfolio, name)
            if paired:
                total["transferred"] += max(amount, 0)
            elif first.get(key) == day:
                total["opened"] += amount
            elif kinds[key] == "Investment":
                total["revalued"] += amount
            else:
                total["income" if amount > 0 else "spending"] += abs(amount)
    return {key: tuple(pytest.approx(total[name], abs=0.006) for name in NAMES) for key, total in sums.items()}


def test_by_hand(spark, tmp_path):
    def row(name, seq, date, balance):
        return (1, name, seq, d(date), 1.0, balance, None)

    ledger = [
        row("A", 1, "2024-01-01", 1000.0), row("A", 2, "2024-01-30", 800.0), row("A", 3, "2024-03-02", 750.5),
        row("B", 4, "2024-02-02", 200.0),  # opened with the 200 that left A three days before
        row("I", 5, "2024-01-05", 70.0), row("I", 6, "2024-03-01", 60.0), row("A", 7, "2024-03-20", 760.5),
    ]
    root = write_tables(spark, str(tmp_path), {"accounts": [account("A"), account("B"), account("I", "Investment")], "ledger": ledger})
    assert found(spark, root) == {
        (1, d("2024-01-31")): (0.0, 0.0, 0.0, 1070.0, 0.0),
        (1, d("2024-02-29")): (0.0, 0.0, 200.0, 0.0, 0.0),
        (1, d("2024-03-31")): (10.0, 49.5, 0.0, 0.0, -10.0),
    }


def test_crowded_days_match_a_plain_loop(spark, tmp_path):
    """Many equal amounts on neighbouring days, so that the order of choice matters."""
    chance, ledger, accounts = random.Random(5), [], []
    for portfolio in (1, 2):
        for name in "abcdef":
            accounts.append(account(name, "Investment" if name == "f" else "Current", portfolio))
            balance = 0.0
            for day in range(1, 31):
                if chance.random() < 0.5:
                    balance += chance.choice((-20.0, -10.0, 10.0, 20.0))
                    ledger.append((portfolio, name, len(ledger), d(f"2024-04-{day:02}"), 1.0, balance, None))
    root = write_tables(spark, str(tmp_path), {"accounts": accounts, "ledger": ledger})
    rows = found(spark, root)
    assert rows == by_loop(spark, root)
    assert all(row[2] > 0 for row in rows.values())


def test_stored_tables_match_a_plain_loop(spark, data_dir):
    root = f"{data_dir}/odd"
    rows = found(spark, root)
    assert rows and rows == by_loop(spark, root)
    last, net = {}, defaultdict(float)
    for r in balances.daily_net_worth(spark, root).collect():
        last[r["portfolio_id"]] = max(last.get(r["portfolio_id"], (r["date"], 0.0)), (r["date"], r["total"]))
    for (portfolio, _), (income, spending, _, opened, revalued) in rows.items():
        net[portfolio] += opened + revalued + income - spending
    assert net == {portfolio: pytest.approx(total, abs=0.5) for portfolio, (_, total) in last.items()}


def test_empty_tables(spark, tmp_path):
    assert found(spark, write_tables(spark, str(tmp_path), {})) == {}
