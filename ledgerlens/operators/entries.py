"""Transactions typed into the add-transaction form.

A client retry re-sends an identical row, so entries are first reduced to
one row per ``entry_id``.  Validation names the first failed check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import empty_to_null, parse_iso_date, parse_whole_number
from ledgerlens.operators.tagging import entry_category

# Pick-list values of the form, exactly as offered.
DIRECTIONS = ("Income", "Expense")
PAYMENT_METHODS = ("Cash", "UPI", "Credit Card", "Debit Card", "Bank Transfer")

ENTRY_COLUMNS = (
    "entry_id", "username", "status", "reject_reason", "date", "account_name", "description",
    "amount", "direction", "entry_category", "payment_method", "tags",
)


def validate_entries(entries: DataFrame, resolved: DataFrame) -> DataFrame:
    """One row per entry with status, first reject reason and ledger columns.

    Keeps ``submitted_at`` for audits and streaming.
    """
    unique = entries.dropDuplicates(["entry_id"])
    amount = parse_whole_number("amount")
    date = parse_iso_date("date")
    reason = (
        F.when(F.coalesce(F.col("account_name"), F.lit("")) == F.lit(""), F.lit("account"))
        .when(amount.isNull() | (amount == 0), F.lit("amount"))
        .when(date.isNull(), F.lit("date"))
        .when(F.coalesce(F.col("description"), F.lit("")) == F.lit(""), F.lit("description"))
        .when(~F.coalesce(F.col("direction").isin(*DIRECTIONS), F.lit(False)), F.lit("direction"))
        .when(~F.coalesce(F.col("payment_method").isin(*PAYMENT_METHODS), F.lit(False)),
              F.lit("payment_method"))
    )
    checked = unique.select(
        "entry_id", "username", "submitted_at",
        F.when(reason.isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        reason.alias("reject_reason"),
        date.alias("date"),
        "account_name", "description",
        amount.alias("amount"),
        "direction", "payment_method",
        empty_to_null("tags").alias("tags"),
    )
    return entry_category(checked, "tags", resolved)


def manual_entry_audit(validated: DataFrame) -> DataFrame:
    return (
        validated.where(F.col("status") == F.lit("rejected"))
        .groupBy("username", "reject_reason")
        .agg(
            F.count("*").alias("entries"),
            F.min("submitted_at").alias("first_submitted"),
            F.max("submitted_at").alias("last_submitted"),
        )
    )
