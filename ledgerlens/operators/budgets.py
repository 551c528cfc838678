"""Budget against actual spend.

Spend is decided by tag category: every piece whose category is not exactly
'Income' is spend, whatever the line's stored direction says.  Spend is
summed per (user, year, month, category) *before* it meets the budget table,
so the join only sees aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import period_status
from ledgerlens.operators.tagging import spend_only

MONTH_KEY = ["username", "year", "month"]
BUDGET_KEY = ["username", "year", "month", "category"]
NOT_SET = "Budget is not set"
WITHIN = "Within Budget"
EXCEEDING = "Exceeding Budget"
# Budget text typed on the budget page: digits with at most one dot, at
# least one digit.  Signs, exponents, commas and spaces are rejected.
BUDGET_INPUT = r"^([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def total(c: Column | str = "amount") -> Column:
    """Sum where nulls add nothing and an all-null group is 0."""
    return F.coalesce(F.sum(c), F.lit(0)).cast("decimal(18,2)")


def dated_spend(tagged: DataFrame) -> DataFrame:
    return spend_only(tagged).where(F.col("date").isNotNull())


def monthly_category_spend(tagged: DataFrame, *more: Column) -> DataFrame:
    """Untruncated spend per (username, year, month, category), with ``more`` aggregates."""
    return dated_spend(tagged).groupBy(*BUDGET_KEY).agg(total().alias("spend"), *more)


def budget_overview(tagged: DataFrame, budgets: DataFrame, *counts: str) -> DataFrame:
    """Spend against budget for every user-month-category with spend, with the
    sums of the columns ``counts``."""
    spent = monthly_category_spend(tagged, *[F.sum(c).alias(c) for c in counts]).select(
        *BUDGET_KEY, *counts, F.col("spend").cast("long").alias("spent")
    )
    joined = spent.join(budgets.select(*BUDGET_KEY, "budget"), BUDGET_KEY, "left")
    budget = F.coalesce(F.col("budget"), F.lit(0)).cast("decimal(18,2)")
    whole_budget = budget.cast("long")
    remaining = (whole_budget - F.col("spent")).cast("long")
    return joined.select(
        *BUDGET_KEY,
        *counts,
        "spent",
        budget.alias("budget"),
        F.when(budget == 0, F.lit(NOT_SET)).otherwise(whole_budget.cast("string")).alias("budget_label"),
        remaining.alias("remaining"),
        F.when(remaining >= 0, F.lit(WITHIN)).otherwise(F.lit(EXCEEDING)).alias("status"),
    )


def budget_usage_slices(overview: DataFrame) -> DataFrame:
    """Two chart values per overview row: spent, and remaining floored at 0."""
    return overview.select(
        *BUDGET_KEY,
        F.inline(F.array(
            F.struct(F.lit("Spent").alias("slice"), F.col("spent").alias("value")),
            F.struct(F.lit("Remaining").alias("slice"),
                     F.greatest(F.col("remaining"), F.lit(0)).cast("long").alias("value")),
        )),
    )


def budgets_without_spend(tagged: DataFrame, budgets: DataFrame) -> DataFrame:
    """Budgets whose exact key has no spend row."""
    keys = dated_spend(tagged).select(*BUDGET_KEY).distinct()
    return budgets.join(keys, BUDGET_KEY, "left_anti").select(*BUDGET_KEY, "budget")


def overspend_alerts(overview: DataFrame) -> DataFrame:
    """Overview rows with a set budget that is exceeded, ranked per user-month."""
    over = overview.where((F.col("budget") != 0) & (F.col("status") == F.lit(EXCEEDING)))
    overspend = (F.col("spent") - F.col("budget").cast("long")).cast("long")
    rank = F.row_number().over(
        Window.partitionBy(*MONTH_KEY).orderBy(F.col("overspend").desc(), F.col("category"))
    )
    return over.withColumn("overspend", overspend).select(
        *BUDGET_KEY, "spent", "budget", "overspend", rank.cast("int").alias("spend_rank")
    )


def yearly_budget_adherence(overview: DataFrame) -> DataFrame:
    return overview.groupBy("username", "year", "category").agg(
        F.count("*").alias("months"),
        F.count(F.when(F.col("status") == F.lit(EXCEEDING), True)).alias("months_exceeding"),
        F.count(F.when(F.col("budget") == 0, True)).alias("months_unset"),
        F.sum("spent").cast("long").alias("spent"),
        F.sum(F.col("budget").cast("long")).cast("long").alias("budget"),
    )


def budget_template(tagged: DataFrame, budgets: DataFrame, as_of: Column) -> DataFrame:
    """Spend categories of every user-month with their current budget and
    whether the month may still be edited (only the month of ``as_of``)."""
    keys = dated_spend(tagged).select(*BUDGET_KEY).distinct()
    status = period_status("year", "month", as_of)
    return keys.join(budgets.select(*BUDGET_KEY, "budget"), BUDGET_KEY, "left").select(
        *BUDGET_KEY,
        F.coalesce(F.col("budget"), F.lit(0)).cast("decimal(18,2)").alias("budget"),
        status.alias("period_status"),
        (status == F.lit("current")).alias("editable"),
    )


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / F.lit(86400)).cast("int"))


def apply_budget_submissions(
    tagged: DataFrame, budgets: DataFrame, submissions: DataFrame
) -> DataFrame:
    """The whole budget set after applying budget-page submissions.

    Only submissions for the calendar month in which they were made count.
    Each edited user-month is replaced by one row per spend category of that
    month, valued by the latest valid submission, else the existing budget,
    else 0; categories without spend are dropped.  Other months are kept.
    """
    day = utc_date("submitted_at")
    counted = submissions.where(
        (F.col("year") == F.year(day)) & (F.col("month") == F.month(day))
    )
    edited = counted.select(*MONTH_KEY).distinct()
    text = F.col("budget_text")
    latest_valid = (
        counted.where(text.rlike(BUDGET_INPUT))
        .groupBy(*BUDGET_KEY)
        .agg(F.max_by(text, F.struct("submitted_at", "submission_id")).alias("typed"))
    )
    spend_keys = dated_spend(tagged).select(*BUDGET_KEY).distinct().join(edited, MONTH_KEY, "left_semi")
    replaced = (
        spend_keys.join(latest_valid, BUDGET_KEY, "left")
        .join(budgets.select(*BUDGET_KEY, F.col("budget").alias("existing")), BUDGET_KEY, "left")
        .select(
            *BUDGET_KEY,
            F.coalesce(
                F.col("typed").try_cast("decimal(18,2)"), F.col("existing"), F.lit(0)
            ).cast("decimal(18,2)").alias("budget"),
        )
    )
    kept = budgets.join(edited, MONTH_KEY, "left_anti").select(*BUDGET_KEY, "budget")
    return kept.unionByName(replaced)
