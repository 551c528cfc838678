"""Yearly reports that follow the ledger: only years with new rows are computed again.

Reports are never changed in place.  A run writes the years it computed into a
folder of its own, and a small snapshot then says which folder holds the
current report of each year; until that snapshot is complete, readers see the
earlier reports.  The ledger only grows, so its number of rows in a year tells
whether that year's reports are up to date, also after an interrupted run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators import reports as R
from ledgerlens.operators.budgets import total
from ledgerlens.operators.tagging import categorize
from ledgerlens.plans import common
from ledgerlens.plans.books import arrivals, captured_lines
from ledgerlens.plans.sinks import append_to_ledger, read_ledger
from ledgerlens.sources.warehouse import Warehouse

REPORTED_YEARS = "reported_years"
REPORTED_SCHEMA = "year int, lines long, rules decimal(38,0), folder string"
REPORTS = {
    "yearly_summary": lambda monthly: R.yearly_summary(R.by_line(monthly)),
    "yearly_category_totals": R.yearly_category_totals,
    # Which year is a user's latest depends on the other years, so it is added on reading.
    "yearly_totals": lambda monthly: R.yearly_totals(R.by_line(monthly)).drop("latest"),
}


def _reported(wh: Warehouse) -> DataFrame:
    stored = wh.read_snapshot(REPORTED_YEARS, REPORTED_SCHEMA)
    return wh.spark.createDataFrame([], REPORTED_SCHEMA) if stored is None else stored


def update_yearly_reports(wh: Warehouse, resolved: DataFrame) -> list[int]:
    """Bring the stored yearly reports up to date with the ledger table; returns the years computed.

    A year is computed if its number of ledger rows, or the dictionary, has
    changed since it was last reported.
    """
    ledger = read_ledger(wh).where(F.col("date").isNotNull())
    rules = resolved.agg(F.coalesce(F.sum(F.xxhash64("tag_key", "category").cast("decimal(38,0)")), F.lit(0)).cast("decimal(38,0)").alias("rules"))
    counts = ledger.groupBy("year").agg(F.count(F.lit(1)).alias("lines")).withColumn("rules", rules.scalar())
    reported = _reported(wh)
    changed = counts.join(reported, ["year", "lines", "rules"], "left_anti").collect()
    if not changed:
        return []
    years = sorted(row.year for row in changed)
    pieces = categorize(
        ledger.where(F.col("year").isin(years)).withColumns({"line_id": F.col("txn_id"), "month": F.month("date")}),
        resolved, "username", "year", "month", "date", "amount")
    monthly = wh.stage(R.monthly_grain(pieces))
    folder = f"yearly_reports/{uuid.uuid4().hex}"
    for name, report in REPORTS.items():
        (report(monthly).withColumn("in_year", F.col("year"))
         .write.partitionBy("in_year").parquet(wh.path(f"{folder}/{name}")))
    now = wh.spark.createDataFrame([(row.year, row.lines, row.rules, folder) for row in changed], REPORTED_SCHEMA)
    wh.write_snapshot(reported.where(~F.col("year").isin(years)).union(now), REPORTED_YEARS)
    return years


def read_yearly_report(wh: Warehouse, name: str) -> DataFrame:
    """The stored report ``name`` (a key of ``REPORTS``) of all years."""
    paths = [wh.path(f"{row.folder}/{name}/in_year={row.year}") for row in _reported(wh).collect()]
    if not paths:
        raise ValueError("no yearly reports have been stored yet")
    report = wh.spark.read.parquet(*paths)
    if name == "yearly_totals":
        report = report.withColumn("latest", F.col("year") == F.max("year").over(Window.partitionBy("username")))
    return report


def restate_reports(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Append typed-in and imported transactions to a reported ledger and bring its yearly reports up to date.

    Returns the months that got rows, with their total before and after.  Rows
    are appended by key, so a rerun adds none and returns the same months.
    """
    wh = warehouse or Warehouse.for_inputs(spark, data_dir)
    resolved = common.resolved_rules(spark, data_dir)
    lines = captured_lines(spark, data_dir)
    append_to_ledger(wh, lines)
    update_yearly_reports(wh, resolved)
    new = wh.stage(arrivals(spark, data_dir, resolved))
    append_to_ledger(wh, new)
    update_yearly_reports(wh, resolved)

    month = ["username", "year", F.month("date").alias("month")]
    added = R.dated(new).groupBy(*month).agg(F.count(F.lit(1)).alias("lines_added"), total().alias("added"))
    before = R.dated(lines).groupBy(*month).agg(total().alias("total_before"))
    total_before = F.coalesce("total_before", F.lit(0)).cast("decimal(18,2)")
    return added.join(before, ["username", "year", "month"], "left").select(
        "username", "year", "month", "lines_added", total_before.alias("total_before"),
        (total_before + F.col("added")).cast("decimal(18,2)").alias("total_after"))
