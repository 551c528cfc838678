"""Figures as they stood at an earlier time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import is_blank
from ledgerlens.operators.budgets import total
from ledgerlens.operators.tagging import categorize, spend_only


def before_close(moment: Column | str, year: Column | str = "year", month: Column | str = "month") -> Column:
    """Whether ``moment`` lies before the end of the given calendar month (session time zone)."""
    return F.year(moment) * 12 + F.month(moment) <= F.col(year).cast("long") * 12 + F.col(month)


def tags_then_and_now(ledger: DataFrame, assignments: DataFrame) -> DataFrame:
    """``ledger`` with the tags of each line when its month closed (``tags_then``) and today (``tags``).

    Untagged lines take the latest tags assigned to their account for their
    month or year, for ``tags_then`` among the assignments made by the month's
    close.  Both are found in one join: an assignment is laid out over the
    months that it covers, and each account and month keeps the latest of all
    and the latest in time.
    """
    covered = F.when(F.col("month").isNull(), F.sequence(F.lit(1), F.lit(12))).otherwise(F.array("month"))
    made = F.struct("submitted_at", "assignment_id", "new_tags")
    latest = (
        assignments.where(~is_blank("new_tags") & (F.col("month").isNull() | F.col("month").between(1, 12)))
        .withColumn("month", F.explode(covered))
        .groupBy("username", "account_name", "year", "month")
        .agg(F.max(F.when(before_close("submitted_at"), made))["new_tags"].alias("tags_then"), F.max(made)["new_tags"].alias("tags"))
    )
    # An untagged line without account or date finds no assignment.
    open_line = F.col("tags").isNull() & F.col("account_name").isNotNull() & F.col("year").isNotNull()
    filled = ledger.where(open_line).drop("tags").join(latest, ["username", "account_name", "year", "month"], "left")
    return ledger.where(~open_line).withColumn("tags_then", F.col("tags")).unionByName(filled)


def spend_at_month_close(ledger: DataFrame, assignments: DataFrame, resolved: DataFrame) -> DataFrame:
    """Spend per user, month and category when the month closed and today.

    ``ledger`` has ``recorded_at`` beside the ledger's columns, null for lines
    known all along.  A line that was the same at both times is split into its
    tags only once.
    """
    dated = ledger.where(F.col("date").isNotNull())
    known = F.coalesce(before_close("recorded_at"), F.lit(True))
    lines = tags_then_and_now(dated.withColumn("known", known), assignments)

    def state(tags: str, then: bool, now: bool) -> Column:
        return F.struct(F.col(tags).alias("tags"), F.lit(then).alias("then"), F.lit(now).alias("now"))

    states = (
        F.when(~F.col("known"), F.array(state("tags", False, True)))
        .when(F.col("tags").eqNullSafe(F.col("tags_then")), F.array(state("tags", True, True)))
        .otherwise(F.array(state("tags_then", True, False), state("tags", False, True)))
    )
    keys = ["username", "year", "month"]
    laid_out = lines.select("line_id", *keys, "amount", F.explode(states).alias("state")).select("line_id", *keys, "amount", "state.*")
    spend = spend_only(categorize(laid_out, resolved, *keys, "amount", "then", "now")).groupBy(*keys, "category").agg(
        total(F.when(F.col("then"), F.col("amount"))).alias("spend_at_close"),
        total(F.when(F.col("now"), F.col("amount"))).alias("spend_now"))
    return spend.withColumn("change", (F.col("spend_now") - F.col("spend_at_close")).cast("decimal(18,2)"))
