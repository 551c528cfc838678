"""Every user's transactions in date order, in numbered pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.ordering import index_in_order


def _numbered(lines: DataFrame, keys: list[str], to: str) -> DataFrame:
    """Number the lines of each of ``keys`` from 1 by date and place in the file.

    The whole table is numbered in order, over all tasks, and each group's
    first number taken off, so no task needs all lines of a user.
    """
    ordered = index_in_order(lines, [*keys, "date", "line_no", "line_id"], "_index")
    starts = ordered.groupBy(*keys).agg(F.min("_index").alias("_start"))
    same = [F.col(f"o.{key}").eqNullSafe(F.col(f"s.{key}")) for key in keys]
    return ordered.alias("o").join(starts.alias("s"), same).select(
        *[F.col(f"o.{name}") for name in lines.columns], (F.col("_index") - F.col("_start") + 1).alias(to))


def number_pages(ledger: DataFrame, page_size: int = 50) -> DataFrame:
    """Dated lines of ``ledger`` (with ``line_no``) with their place and page.

    ``position`` and ``page`` count among all lines of the user,
    ``account_position`` and ``account_page`` among those with exactly the same
    account name; the latter are null without one.
    """
    placed = _numbered(ledger.where(F.col("date").isNotNull()), ["username"], "position")
    placed = _numbered(placed, ["username", "account_name"], "account_position")

    def page(position: str):
        return F.ceil(F.col(position) / page_size).cast("long")

    named = F.col("account_name").isNotNull()
    return placed.withColumns({
        "page": page("position"),
        "account_position": F.when(named, F.col("account_position")),
        "account_page": F.when(named, page("account_position")),
    })
