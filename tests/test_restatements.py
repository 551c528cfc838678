"""Stored reports that follow the ledger, and the account book, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import glob
import tempfile

from pyspark.sql import functions as F
from ledgerlens.operators.tagging import resolve_tag_rules
from ledgerlens.operators.history import spend_at_month_close
from ledgerlens.plans import book_jobs
from ledgerlens.sources.warehouse import Warehouse
from tests.test_books import TABLES


def write_tables(spark, **changed) -> str:
    folder = tempfile.mkdtemp()
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(changed.get(name, rows), schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df):
    return sorted((tuple(sorted(r.asDict().items())) for r in df.collect()), key=repr)


def test_pages_of_users_and_accounts(spark):
    lines = [(k, user, "f", "h", k % 5, f"2025-01-{k % 9 + 1:02d}" if k % 11 else None, account, "x", str(k), None, None, None, None)
             for k in range(60) for user, account in [(("asha", "ravi")[k % 4 == 0], ("Shop", "shop", None)[k % 3])]]
    folder = write_tables(spark, ledger_lines=lines)
    wh = Warehouse(spark, tempfile.mkdtemp())
    book = book_jobs.account_book(spark, folder, 7, wh)
    for user in ("asha", "ravi"):
        own = sorted((r for r in lines if r[1] == user and r[5]), key=lambda r: (r[5], r[4], r[0]))
        assert [r.line_id for r in book.where(F.col("username") == user).orderBy("position").collect()] == [r[0] for r in own]
        assert [r.line_id for r in book_jobs.read_page(wh, user, 2).collect()] == [r[0] for r in own[7:14]]
        shop = [r[0] for r in own if r[6] == "Shop"]
        assert [r.line_id for r in book_jobs.read_page(wh, user, 1, "Shop").collect()] == shop[:7]
    assert book_jobs.read_page(wh, "asha", 99).count() == 0


def test_later_tags_and_entries_leave_the_closed_month_alone(spark):
    def at(month, day):
        return dt.datetime(2025, month, day)

    ledger = spark.createDataFrame(
        [(1, "asha", 2025, 1, at(1, 5).date(), 10, "Shop", None, None), (2, "asha", 2025, 1, at(1, 6).date(), 5, "Shop", None, at(2, 1)),
         (3, "asha", 2025, 1, at(1, 7).date(), 2, "Shop", "milk", at(1, 31))],
        "line_id int, username string, year int, month int, date date, amount int, account_name string, tags string, recorded_at timestamp")
    assignments = spark.createDataFrame(
        [(1, "asha", "Shop", "milk", 2025, None, at(1, 31)), (2, "asha", "Shop", "toy", 2025, 1, at(2, 1))],
        "assignment_id int, username string, account_name string, new_tags string, year int, month int, submitted_at timestamp")
    rules = spark.createDataFrame([("milk", "Food", 1), ("toy", "Fun", 2)], "tag_key string, category string, first_seq int")
    found = {r.category: (int(r.spend_at_close), int(r.spend_now), int(r.change)) for r in spend_at_month_close(ledger, assignments, rules).collect()}
    assert found == {"Food": (12, 2, -10), "Fun": (0, 15, 15)}
