"""Access to the raw capture tables, one Parquet dataset per table.

Every reader names the columns it needs so that the Parquet scan reads only
those (``ReadSchema`` in the plan), and leaves filtering to the caller so
predicates are pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns that jobs use of each raw table, in stored order.
RAW_COLUMNS: dict[str, tuple[str, ...]] = {
    "ledger_lines": (
        "line_id", "username", "file_path", "file_header", "line_no", "date",
        "account_name", "description", "amount", "direction", "entry_category",
        "payment_method", "tags",
    ),
    "stmt_cells": (
        "cell_id", "upload_id", "username", "file_name", "row_no",
        "c0", "c1", "c2", "c3", "c4", "c5", "c6",
    ),
    "tag_rules": ("rule_seq", "tag", "category"),
    "budget_lines": ("line_id", "username", "file_path", "line_no", "category", "budget"),
    "budget_submissions": (
        "submission_id", "username", "year", "month", "category", "budget_text", "submitted_at",
    ),
    "tag_assignments": (
        "assignment_id", "username", "account_name", "new_tags", "year", "month", "submitted_at",
    ),
    "manual_entries": (
        "entry_id", "username", "submitted_at", "date", "account_name", "description",
        "amount", "direction", "payment_method", "tags",
    ),
    "app_users": ("username", "registered_at"),
    "user_signups": ("signup_id", "username", "requested_at"),
    "stmt_workbooks": ("workbook_id", "username", "file_name", "content"),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a raw table under a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """Read a raw table; only ``columns`` (default: all known columns) are scanned.

    A missing table raises, so a job never runs silently on absent input.
    """
    cols = list(columns) or list(RAW_COLUMNS[name])
    return spark.read.parquet(table_path(data_dir, name)).select(*cols)
