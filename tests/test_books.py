"""The books on small made-up tables, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import tempfile

from ledgerlens.plans.books import BOOKS, refresh_books
from ledgerlens.sources.warehouse import Warehouse

NOON = dt.datetime(2025, 6, 15, 12)
CELLS = ", ".join(f"c{i} string" for i in range(7))
TABLES = {
    "ledger_lines": (
        "line_id long, username string, file_path string, file_header string, line_no long, date string, account_name string, "
        "description string, amount string, direction string, entry_category string, payment_method string, tags string",
        [(1, "asha", "f", "h", 1, "2025-06-01", "Shop", "x", "100", "Expense", None, "Cash", "milk, bread"),
         (2, "asha", "f", "h", 2, "2025-06-02", "Shop", "x", "40.5", "Expense", None, "Cash", None),
         (3, "asha", "f", "h", 3, "2025-06-03", "Work", "x", "900", "Income", None, "Cash", "salary"),
         (4, "asha", "f", "h", 4, None, "Shop", "x", "7", "Expense", None, "Cash", "milk")]),
    "manual_entries": (
        "entry_id long, username string, submitted_at timestamp, date string, account_name string, description string, "
        "amount string, direction string, payment_method string, tags string",
        [(1, "asha", NOON, "2025-06-04", "Shop", "x", "10", "Expense", "Cash", "milk")] * 2
        + [(2, "asha", NOON, "2025-06-04", "Shop", "x", "0", "Expense", "Cash", "milk")]),
    "stmt_cells": (
        f"cell_id long, upload_id long, username string, file_name string, row_no long, {CELLS}",
        [(1, 1, "asha", "f", 0, "Txn Date", *[None] * 6),
         (2, 1, "asha", "f", 1, "2025-06-05", None, "oat milk", None, "30", None, None),
         (3, 1, "asha", "f", 2, "2025-06-06", None, "a toy", None, "5", None, None)]),
    "stmt_workbooks": ("workbook_id long, username string, file_name string, content binary", [(1, "asha", "f", b"no workbook")]),
    "tag_rules": ("rule_seq long, tag string, category string",
                  [(1, "milk", "Food"), (2, "bread", "Food"), (3, "salary", "Income")]),
    "tag_assignments": (
        "assignment_id long, username string, account_name string, new_tags string, year int, month int, submitted_at timestamp",
        [(1, "asha", "Shop", "bread", 2025, None, NOON), (2, "asha", "Shop", "toy", 2025, 7, NOON)]),
    "budget_lines": ("line_id long, username string, file_path string, line_no long, category string, budget string",
                     [(1, "asha", "asha/2025_June_budget.csv", 1, "Food", "500")]),
    "budget_submissions": (
        "submission_id long, username string, year int, month int, category string, budget_text string, submitted_at timestamp",
        [(1, "asha", 2025, 6, "Food", "150", NOON)]),
}


def test_every_source_counts_once_against_the_saved_budget(spark):
    folder = tempfile.mkdtemp()
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    wh = Warehouse(spark, tempfile.mkdtemp())
    for _ in range(2):  # a rerun gives the same books
        got = {r.category: r for r in refresh_books(spark, folder, wh).collect()}
        # Food: 100 twice (two tags, one line), 40.5 tagged by its account, 10 typed in, 30 from the bank.
        food, other = got["Food"], got["Uncategorized"]
        assert (food.lines, food.spent, int(food.budget), food.remaining, food.status) == (4, 280, 150, -130, "Exceeding Budget")
        assert (other.lines, other.spent, int(other.budget)) == (1, 5, 0) and len(got) == 2
        assert spark.read.parquet(wh.latest_snapshot(BOOKS)).count() == 7
    toy = spark.read.parquet(wh.latest_snapshot(BOOKS)).where("txn_id = 'upload:1:2'").first()
    assert toy.tags == "toy"
    portfolio = spark.read.parquet(wh.latest_snapshot("portfolio_overview")).first()
    assert (int(portfolio.income), float(portfolio.spend)) == (900, 292.5)
