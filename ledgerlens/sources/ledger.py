"""The typed ledger.

Ledger CSV files come in two layouts (with and without an ``Account Name``
column).  Each captured line is already bound to columns by its file's
header, so typing is a pure projection: dates and amounts are parsed
leniently, empty text becomes null, and nothing else changes.  Identical lines
are all kept -- the ledger is a bag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import empty_to_null, parse_iso_date_prefix, parse_plain_decimal
from ledgerlens.sources.tables import read_table

TEXT_COLUMNS = (
    "account_name", "description", "direction", "entry_category", "payment_method", "tags",
)

LEDGER_COLUMNS = (
    "line_id", "username", "year", "month", "date", "account_name", "description",
    "amount", "direction", "entry_category", "payment_method", "tags",
)


def type_ledger_lines(lines: DataFrame, *keep: str) -> DataFrame:
    """Raw ledger lines -> typed ledger rows, one per line; ``keep`` names further columns to keep."""
    date = parse_iso_date_prefix("date")
    return lines.select(
        F.col("line_id"),
        F.col("username"),
        F.year(date).alias("year"),
        F.month(date).alias("month"),
        date.alias("date"),
        *[empty_to_null(c).alias(c) for c in TEXT_COLUMNS[:2]],
        parse_plain_decimal("amount").alias("amount"),
        *[empty_to_null(c).alias(c) for c in TEXT_COLUMNS[2:]],
        *keep,
    )


def typed_ledger(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    """Read ``ledger_lines`` and type it, keeping the columns ``keep`` as well."""
    raw = read_table(
        spark, data_dir, "ledger_lines",
        "line_id", "username", "date", "account_name", "description", "amount",
        "direction", "entry_category", "payment_method", "tags", *keep,
    )
    return type_ledger_lines(raw, *keep)
