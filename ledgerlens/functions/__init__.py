"""Column expressions shared by every job.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none calls back into Python.
"""

from ledgerlens.functions.text import (
    WHITESPACE,
    empty_to_null,
    is_blank,
    normalize_tag,
    strip_whitespace,
)
from ledgerlens.functions.numbers import (
    parse_grouped_decimal,
    parse_plain_decimal,
    parse_whole_number,
    truncate_whole,
)
from ledgerlens.functions.dates import (
    month_name,
    month_start,
    parse_iso_date,
    parse_iso_date_prefix,
    parse_statement_date,
    period_status,
)
from ledgerlens.functions.formatting import (
    format_amount_text,
    format_indian_rupees,
    format_rupees,
)

__all__ = [
    "WHITESPACE",
    "empty_to_null",
    "is_blank",
    "normalize_tag",
    "strip_whitespace",
    "parse_grouped_decimal",
    "parse_plain_decimal",
    "parse_whole_number",
    "truncate_whole",
    "month_name",
    "month_start",
    "parse_iso_date",
    "parse_iso_date_prefix",
    "parse_statement_date",
    "period_status",
    "format_amount_text",
    "format_indian_rupees",
    "format_rupees",
]
