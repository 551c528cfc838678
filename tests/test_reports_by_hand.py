"""Reports on small made-up inputs, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.operators import budgets as B
from ledgerlens.operators import reports as R
from ledgerlens.plans.ledger_reports import transaction_report
from ledgerlens.sources.warehouse import Warehouse
from tests.test_books import TABLES

BUDGETS = "username string, year int, month int, category string, budget decimal(18,2)"


def spend(spark, *rows: tuple[int, str, str]):
    return spark.createDataFrame(
        [("asha", 2025, month, dt.date(2025, month, 3), category, Decimal(amount)) for month, category, amount in rows],
        "username string, year int, month int, date date, category string, amount decimal(18,2)")


def test_only_the_current_month_can_be_edited(spark):
    tagged = spend(spark, (5, "Food", "10"), (6, "Food", "20"), (6, "Rent", "5"), (7, "Food", "1"), (6, "Income", "99"))
    budgets = spark.createDataFrame([("asha", 2025, 6, "Food", Decimal(300)), ("asha", 2025, 6, "Toys", Decimal(9))], BUDGETS)
    rows = B.budget_template(tagged, budgets, F.lit(dt.date(2025, 6, 30))).collect()
    assert {(r.month, r.category, int(r.budget), r.period_status, r.editable) for r in rows} == {
        (5, "Food", 0, "previous", False), (6, "Food", 300, "current", True), (6, "Rent", 0, "current", True),
        (7, "Food", 0, "future", False)}


def test_overspend_needs_a_set_budget_and_a_whole_rupee_more(spark):
    tagged = spend(spark, (6, "Food", "100.90"), (6, "Rent", "70"), (6, "Toys", "90"), (6, "Pets", "50"))
    budgets = spark.createDataFrame(
        [("asha", 2025, 6, c, Decimal(b)) for c, b in (("Food", 100), ("Rent", 50), ("Toys", 70), ("Pets", 0))], BUDGETS)
    rows = B.overspend_alerts(B.budget_overview(tagged, budgets)).collect()
    assert {(r.category, r.overspend, r.spend_rank) for r in rows} == {("Rent", 20, 1), ("Toys", 20, 2)}


def test_quality_counts_every_special_line(spark):
    line = ("asha", "date,Account Name", "2025-01-01", "Shop", "x", "5", "Expense", None, "Cash", "food")
    old, odd = ("asha", "date", *line[2:]), (*line[:2], "2025-02-31", "Shop", "x", "1,000", "Expense", None, "Cash", "")
    lines = spark.createDataFrame([line, line, old, odd, (*line[:5], " ", *line[6:])],
                                  "username string, file_header string, date string, account_name string, description string, "
                                  "amount string, direction string, entry_category string, payment_method string, tags string")
    assert tuple(R.ledger_quality_report(lines).first()) == ("asha", 5, 1, 1, 1, 1, 2)


def test_transaction_report_of_one_month(spark):
    folder = tempfile.mkdtemp()
    for name in ("ledger_lines", "tag_rules", "tag_assignments"):
        schema, rows = TABLES[name]
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    wh = Warehouse(spark, tempfile.mkdtemp())
    rows = transaction_report(spark, folder, 2025, 6, wh).collect()
    assert {(r.line_id, r.tags) for r in rows} == {(1, "milk, bread"), (2, "bread"), (3, "salary")}
    assert transaction_report(spark, folder, 2025, 5, wh).count() == 0
