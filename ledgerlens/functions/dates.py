"""Date parsing and calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.text import _col

# Year 0000 is excluded: it has no representation as a calendar date in most
# consumers of the output.
ISO_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
ISO_DATE_TIME = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$"
DAY_MONTH_YEAR = r"^[0-9]{1,2} [A-Za-z]{3} [0-9]{4}$"
DIGITS = r"^[0-9]{1,9}$"
# Spreadsheet serial day numbers count from this day (1900 date system).
SERIAL_EPOCH = "1899-12-30"
# The serial number of 9999-12-31, the last representable date.
LAST_SERIAL = 2958465


def parse_iso_date(c: Column | str) -> Column:
    """Exactly yyyy-MM-dd and a real calendar date, else null."""
    s = _col(c)
    return F.when(s.rlike(ISO_DATE), s.try_cast("date"))


def parse_iso_date_prefix(c: Column | str) -> Column:
    """The first ten characters read as yyyy-MM-dd; null unless a real date."""
    return parse_iso_date(F.substring(_col(c), 1, 10))


def parse_statement_date(c: Column | str) -> Column:
    """A bank-statement date cell.

    Accepts yyyy-MM-dd optionally followed by a time, ``d MMM yyyy`` with an
    English month abbreviation, or a bare spreadsheet serial day number.
    Anything else, including impossible days such as 31 Feb, is null.
    """
    s = _col(c)
    serial = s.try_cast("int")
    return (
        F.when(s.rlike(ISO_DATE_TIME), parse_iso_date(F.substring(s, 1, 10)))
        .when(s.rlike(DAY_MONTH_YEAR), F.try_to_date(s, "d MMM yyyy"))
        .when(
            s.rlike(DIGITS) & (serial <= F.lit(LAST_SERIAL)),
            F.date_add(F.lit(SERIAL_EPOCH).cast("date"), serial),
        )
    )


def month_name(month: Column | str) -> Column:
    """English full month name for a month number 1-12."""
    m = _col(month)
    return F.date_format(F.make_date(F.lit(2000), m, F.lit(1)), "MMMM")


def month_start(d: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(d), "month")


def period_status(year: Column | str, month: Column | str, as_of: Column) -> Column:
    """'current', 'previous' or 'future' for a (year, month) against a date."""
    this = F.make_date(_col(year), _col(month), F.lit(1))
    now = F.trunc(as_of, "month")
    return (
        F.when(this == now, F.lit("current"))
        .when(this < now, F.lit("previous"))
        .when(this > now, F.lit("future"))
    )
