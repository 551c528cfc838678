"""Text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace, the same set Python's str.isspace() accepts: ASCII
# controls \t \n \v \f \r, the separators \x1c-\x1f, NEL, and every Unicode
# space, line or paragraph separator.
WHITESPACE = r"[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]"
NOT_WHITESPACE = WHITESPACE.replace("[", "[^", 1)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (tabs included)."""
    return F.regexp_replace(_col(c), rf"^{WHITESPACE}+|{WHITESPACE}+$", "")


def normalize_tag(c: Column | str) -> Column:
    """A tag as the dictionary compares it: stripped, then lower-cased."""
    return F.lower(strip_whitespace(c))


def empty_to_null(c: Column | str) -> Column:
    """'' becomes null; every other value, blanks included, is kept."""
    return F.nullif(_col(c), F.lit(""))


def is_blank(c: Column | str) -> Column:
    """True for null, empty and whitespace-only text."""
    c = _col(c)
    return c.isNull() | ~c.rlike(NOT_WHITESPACE)
