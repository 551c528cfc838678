"""Display labels for amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.text import _col

RUPEE = "₹"


def format_rupees(c: Column | str) -> Column:
    """'₹' + two decimals with commas every three digits; '₹-1,234.50' if negative."""
    x = _col(c)
    return F.when(
        x.isNotNull(),
        F.concat(
            F.lit(RUPEE),
            F.when(x < 0, F.lit("-")).otherwise(F.lit("")),
            F.format_number(F.abs(x), 2),
        ),
    )


def format_indian_rupees(c: Column | str) -> Column:
    """'₹' + whole rupees (halves to even) in Indian grouping: ₹12,34,567."""
    rounded = F.bround(_col(c), 0)
    digits = F.abs(rounded).cast("decimal(38,0)").cast("string")
    grouped = F.regexp_replace(digits, r"(\d)(?=(\d\d)*\d{3}$)", "$1,")
    return F.when(
        rounded.isNotNull(),
        F.concat(F.lit(RUPEE), F.when(rounded < 0, F.lit("-")).otherwise(F.lit("")), grouped),
    )


def format_amount_text(c: Column | str) -> Column:
    """Exactly two decimals, no grouping; '' when null."""
    return F.coalesce(_col(c).cast("decimal(18,2)").cast("string"), F.lit(""))
