"""Suggested budgets on invented monthly spend, worked out by hand."""

from __future__ import annotations

import datetime
from decimal import Decimal

from ledgerlens.operators.reports import budget_suggestions


def test_median_of_the_six_months_before_the_latest(spark):
    month = lambda number: datetime.date(2025, number, 1)
    rows = [("asha", "Food", month(m), Decimal(amount)) for m, amount in ((1, "9999"), (2, "100"), (5, "200.50"), (8, "7000"))]
    rows += [("asha", "Refunds", month(7), Decimal("-30")), ("ravi", "Food", month(3), Decimal("10"))]
    found = budget_suggestions(spark.createDataFrame(
        rows, "username string, category string, month_start date, spend decimal(18,2)")).collect()
    assert {tuple(r) for r in found} == {
        ("asha", "Food", month(8), 2, Decimal("151.00")), ("asha", "Refunds", month(8), 1, Decimal("0.00"))}
