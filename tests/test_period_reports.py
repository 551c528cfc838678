"""What the transactions page writes for many users, on made-up rows."""

from __future__ import annotations

import glob
import tempfile

from pyspark.sql import functions as F

from ledgerlens.plans import ledger_reports
from ledgerlens.sources.tables import RAW_COLUMNS
from ledgerlens.sources.warehouse import Warehouse


def test_report_lines_of_many_users_share_files(spark):
    folder = tempfile.mkdtemp()
    values = {"date": "2025-01-05", "account_name": "Shop", "description": "buns", "amount": "5", "direction": "Expense"}
    lines = spark.range(60).select(*[
        F.col("id").alias(name) if name in ("line_id", "line_no") else F.concat(F.lit("user"), F.col("id")).alias(name)
        if name == "username" else F.lit(values.get(name)).cast("string").alias(name) for name in RAW_COLUMNS["ledger_lines"]])
    lines.write.parquet(f"{folder}/ledger_lines.parquet")
    spark.createDataFrame([(1, "food", "Food")], "rule_seq long, tag string, category string").write.parquet(f"{folder}/tag_rules.parquet")
    spark.createDataFrame([], "assignment_id long, username string, account_name string, new_tags string, year int, month int, "
                              "submitted_at timestamp").write.parquet(f"{folder}/tag_assignments.parquet")
    wh = Warehouse(spark, tempfile.mkdtemp())
    assert ledger_reports.transaction_report(spark, folder, warehouse=wh).count() == 60
    written = wh.latest_snapshot("period_report_lines")
    assert spark.read.parquet(written).select("username").distinct().count() == 60
    assert len(glob.glob(f"{written}/**/*.parquet", recursive=True)) <= 8
