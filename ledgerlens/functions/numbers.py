"""Number parsing that never raises under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.text import _col, strip_whitespace

AMOUNT_TYPE = "decimal(18,2)"

# A plain decimal: optional sign, digits with an optional fraction, or a bare
# fraction such as ".5".  No exponent, no grouping commas.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# A whole number with an optional sign.
WHOLE_NUMBER = r"^[+-]?[0-9]+$"


def parse_plain_decimal(c: Column | str) -> Column:
    """Text as a plain decimal amount, surrounding whitespace ignored; else null."""
    s = strip_whitespace(_col(c))
    return F.when(s.rlike(PLAIN_DECIMAL), s.try_cast(AMOUNT_TYPE))


def parse_whole_number(c: Column | str) -> Column:
    """Text as a whole number (as an amount), surrounding whitespace ignored."""
    s = strip_whitespace(_col(c))
    return F.when(s.rlike(WHOLE_NUMBER), s.try_cast(AMOUNT_TYPE))


def parse_grouped_decimal(c: Column | str) -> Column:
    """Bank-statement amounts: grouping commas dropped, then a plain decimal."""
    return parse_plain_decimal(F.regexp_replace(_col(c), ",", ""))


def truncate_whole(c: Column | str) -> Column:
    """Truncate toward zero to a whole number, kept as an amount."""
    return _col(c).cast("long").cast(AMOUNT_TYPE)
