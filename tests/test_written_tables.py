"""Jobs that write: small inputs, made up here, with results worked out by hand."""

from __future__ import annotations

import datetime
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from ledgerlens.operators.budgets import BUDGET_INPUT
from ledgerlens.operators.tagging import resolve_tag_rules
from ledgerlens.plans.ledger_reports import extend_dictionary
from ledgerlens.sources.warehouse import Warehouse
from ledgerlens.sources.workbooks import _decode_batches

ASSIGNMENTS = ("assignment_id long, username string, account_name string, new_tags string, year int, month int, "
               "submitted_at timestamp")


def assigned(number: int, tags: str, day: int) -> tuple:
    return number, "asha", "Shop", tags, 2025, 1, datetime.datetime(2025, 1, day)


def test_late_assignments_add_each_keyword_once(spark):
    wh = Warehouse(spark, tempfile.mkdtemp())
    rules = spark.createDataFrame([(1, "food", "Food")], "rule_seq long, tag string, category string")
    first = spark.createDataFrame([assigned(2, "pets, Food", 20)], ASSIGNMENTS)
    extend_dictionary(wh, rules, first).count()
    later = first.union(spark.createDataFrame([assigned(3, "toys", 5)], ASSIGNMENTS))  # dated before the first
    stored = {(r.rule_seq, r.tag, r.category) for r in extend_dictionary(wh, rules, later).collect()}
    assert stored == {(1, "food", "Food"), (2, "pets", "Uncategorized"), (3, "toys", "Uncategorized")}


def test_dictionary_follows_its_source(spark):
    wh = Warehouse(spark, tempfile.mkdtemp())
    schema = "rule_seq long, tag string, category string"
    assignments = spark.createDataFrame([assigned(1, "pets, rent", 20)], ASSIGNMENTS)
    (wh.spark.createDataFrame([(9, "lost")], "position long, tag string")
     .write.parquet(wh.path("registered_tags/v=0")))  # an interrupted first write: never committed
    (Path(wh.root) / "registered_tags/v=0/_SUCCESS").unlink()

    def dictionary(*rules):
        found = extend_dictionary(wh, spark.createDataFrame(list(rules), schema), assignments)
        return {r.tag_key: r.category for r in resolve_tag_rules(found).collect()}

    assert dictionary((1, "food", "Food")) == {"food": "Food", "pets": "Uncategorized", "rent": "Uncategorized"}
    changed = dictionary((1, "food", "Groceries"), (2, "Rent", "Home"))
    assert changed == {"food": "Groceries", "pets": "Uncategorized", "rent": "Home"}
    assert dictionary((2, "Rent", "Home")) == {"pets": "Uncategorized", "rent": "Home"}
    assert spark.read.parquet(wh.latest_snapshot("registered_tags")).count() == 2  # each keyword once


def test_budget_text_may_not_end_in_a_line_break(spark):
    rows = spark.createDataFrame([("500",), ("500\n",), (".5",), ("1.2.3",)], "text string")
    assert [r[0] for r in rows.select(F.col("text").rlike(BUDGET_INPUT)).collect()] == [True, False, True, False]


def test_damaged_workbook_becomes_an_error_row():
    import io
    import zipfile

    import pyarrow as pa

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as file:
        file.writestr("xl/workbook.xml", "<workbook>" + "x" * 500)
    damaged = bytearray(buffer.getvalue())
    damaged[45:60] = b"\xff" * 15  # corrupted on purpose
    files = pa.RecordBatch.from_pydict(
        {"upload_id": [1, 2, 3], "username": ["asha"] * 3, "file_name": ["f.xlsx"] * 3, "content": [bytes(damaged), b"", None]})
    rows = pa.Table.from_batches(_decode_batches(iter([files])))
    assert rows["upload_id"].to_pylist() == [1, 2, 3] and rows["error"].null_count == 0
