"""The books: one ledger from every source, and the reports on it.

Captured ledger lines, typed-in transactions, statement uploads and workbook
files are rebuilt into one ledger as a new snapshot, so a rerun or another
order of reading gives the same books.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import budgets as B
from ledgerlens.operators import history
from ledgerlens.operators import reports as R
from ledgerlens.operators import statements as S
from ledgerlens.operators.double_records import pair_payments
from ledgerlens.operators.entries import validate_entries
from ledgerlens.operators.tagging import categorize, resolve_tag_rules
from ledgerlens.plans import common
from ledgerlens.plans.budget_jobs import BUDGETS
from ledgerlens.plans.ledger_reports import deliver_portfolio, deliver_yearly, extend_dictionary
from ledgerlens.plans.sinks import as_ledger_rows
from ledgerlens.plans.statement_jobs import workbook_outcomes
from ledgerlens.sources.tables import read_table
from ledgerlens.sources.warehouse import Warehouse

BOOKS = "books"


def arrivals(spark: SparkSession, data_dir: str, resolved: DataFrame) -> DataFrame:
    """Accepted rows of typed-in entries, statement uploads and workbooks in the shape of the ledger table."""
    entries = validate_entries(read_table(spark, data_dir, "manual_entries"), resolved)
    uploads = S.statement_outcomes(S.classify_rows(common.cells(spark, data_dir)), resolved)
    workbooks = workbook_outcomes(read_table(spark, data_dir, "stmt_workbooks"), resolved)
    sources = [
        ("entry", "manual", entries.where(F.col("status") == "accepted"), ["entry_id"]),
        ("upload", "statement", S.statement_ledger_rows(uploads), ["upload_id", "row_no"]),
        ("workbook", "statement", S.statement_ledger_rows(workbooks), ["upload_id", "row_no"]),
    ]
    return reduce(DataFrame.unionByName, [
        as_ledger_rows(rows, F.concat_ws(":", F.lit(prefix), *key), origin) for prefix, origin, rows, key in sources])


def captured_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured ledger lines in the shape of the ledger table."""
    return as_ledger_rows(common.ledger(spark, data_dir), F.concat_ws(":", F.lit("line"), "line_id"), "ledger_file")


def refresh_books(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Rebuild the books and report spend against the saved budgets.

    Stores the extended dictionary, the combined ledger with account tags
    backfilled, the saved budgets and the tables of the yearly and portfolio
    pages.  The ledger is written once and read once: every report adds up
    its monthly sums.  Returns one row per user, month and spend category.
    """
    wh = warehouse or Warehouse.for_inputs(spark, data_dir)
    assignments = read_table(spark, data_dir, "tag_assignments")
    resolved = resolve_tag_rules(extend_dictionary(wh, common.rules(spark, data_dir), assignments))
    combined = wh.stage(captured_lines(spark, data_dir).unionByName(arrivals(spark, data_dir, resolved))).withColumn("month", F.month("date"))
    books = wh.keep(R.backfill_account_tags(combined, assignments), BOOKS, ("year",))

    # Only a line with several tags can hold a category twice, so only those are counted by identity.
    several = F.when(F.col("tags").contains(","), F.col("txn_id"))
    pieces = categorize(
        books.withColumns({"line_id": F.col("txn_id"), "several": several}), resolved,
        "username", "year", "month", "date", "amount", "several")
    lines = F.count(F.when(F.col("several").isNull(), True)) + F.countDistinct("several")
    monthly = wh.stage(R.monthly_grain(pieces, lines.alias("lines")))

    deliver_yearly(monthly, wh)
    deliver_portfolio(monthly, wh)
    saved = wh.keep(B.apply_budget_submissions(
        monthly, common.budgets(spark, data_dir), read_table(spark, data_dir, "budget_submissions")), BUDGETS)
    return B.budget_overview(monthly, saved, "lines").select(
        *B.BUDGET_KEY, "lines", "spent", "budget", "remaining", "status")


def spend_at_month_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's spend per category when the month closed, and today after late entries and late tags."""
    resolved = common.resolved_rules(spark, data_dir)
    columns = ["line_id", "username", "date", "amount", "account_name", "tags"]
    entries = validate_entries(read_table(spark, data_dir, "manual_entries"), resolved).where(F.col("status") == "accepted")
    ledger = common.ledger(spark, data_dir).select(*columns, F.lit(None).cast("timestamp").alias("recorded_at")).union(
        entries.withColumn("line_id", F.col("entry_id")).select(*columns, "submitted_at"))
    ledger = ledger.withColumns({"year": F.year("date"), "month": F.month("date")})
    return history.spend_at_month_close(ledger, read_table(spark, data_dir, "tag_assignments"), resolved)


def payments_recorded_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed-in transactions that an uploaded statement holds as well, each with its bank row.

    Uploads that repeat an earlier one are left out.
    """
    entries = validate_entries(read_table(spark, data_dir, "manual_entries"), common.resolved_rules(spark, data_dir))
    cells = common.cells(spark, data_dir)
    again = S.duplicate_statement_uploads(cells).where(F.col("upload_id") != F.col("first_upload_id"))
    booked = S.statement_transactions(cells).where(F.col("status") == "accepted").join(again, "upload_id", "left_anti")
    return pair_payments(entries.where(F.col("status") == "accepted"), booked)
