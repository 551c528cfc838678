"""Recurring payments on small made-up ledgers."""

from __future__ import annotations

import datetime
import random
from decimal import Decimal

from ledgerlens.operators.recurring import recurring_payments


def series(spark, *payments: tuple[int, int, str], account: str = "Gym") -> list[tuple]:
    rows = [("asha", account, datetime.date(year, month, 5), Decimal(amount)) for year, month, amount in payments]
    found = recurring_payments(spark.createDataFrame(
        rows, "username string, account_name string, date date, amount decimal(18,2)")).collect()
    return [(r.account, r.months, str(r.first_month), str(r.last_month), str(r.amount)) for r in found]


def test_series_runs_over_the_new_year_and_allows_ten_percent(spark):
    assert series(spark, (2024, 11, "90"), (2024, 12, "100"), (2024, 12, "100"), (2025, 1, "110"), (2025, 3, "100")) == [
        ("gym", 3, "2024-11-01", "2025-01-01", "100.00")]


def test_a_cent_beyond_ten_percent_or_a_missing_month_ends_a_series(spark):
    assert series(spark, (2025, 1, "89.99"), (2025, 2, "100"), (2025, 3, "100")) == []
    assert series(spark, (2025, 1, "100"), (2025, 2, "100"), (2025, 4, "100")) == []


def test_ties_go_to_the_later_series_then_the_smaller_amount(spark):
    early = [(2025, m, "500") for m in (1, 2, 3)]
    late = [(2025, m, a) for m in (5, 6, 7) for a in ("101", "100")]
    assert series(spark, *early, *late) == [("gym", 3, "2025-05-01", "2025-07-01", "100.00")]
    assert series(spark, *early, account="  ") == []


def test_series_match_comparing_all_amounts(spark):
    pick = random.Random(4)
    paid = {(f"shop{k}", month, round(10 * 1.02 ** pick.randrange(60))) for k in range(12) for month in range(1, 13) for _ in range(pick.randrange(9))}
    rows = [("asha", account, datetime.date(2025, month, 3), Decimal(amount)) for account, month, amount in paid]
    found = recurring_payments(spark.createDataFrame(rows, "username string, account_name string, date date, amount decimal(18,2)")).collect()
    want = {}
    for account, _, amount in paid:
        months = {m for a, m, other in paid if a == account and abs(other - amount) * 10 <= amount}
        for first in months:
            last = first
            while last + 1 in months:
                last += 1
            if last - first >= 2:
                want[account] = max(want.get(account, (0,)), (last - first + 1, last, -amount))
    assert {r.account: (r.months, r.last_month.month, -int(r.amount)) for r in found} == want and len(want) > 5
