"""Period reports over the typed ledger and its tag pieces.

Two inputs feed the reports: the typed ledger (one row per line, used for
totals that add income and expense together) and the tag pieces of
``tagging.categorize`` (one row per tag piece, used wherever a category is
involved -- a line with n tags counts n times there).

Every aggregate is a ``groupBy`` with partial (map-side) aggregation; window
functions only ever run over already-aggregated rows (at most a few hundred
months or categories per user), never over raw ledger lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import (
    empty_to_null,
    format_indian_rupees,
    format_rupees,
    is_blank,
    month_name,
    month_start,
    parse_iso_date_prefix,
    parse_plain_decimal,
)
from ledgerlens.operators.budgets import total
from ledgerlens.operators.tagging import INCOME, spend_only

# ---------------------------------------------------------------- totals


def dated(df: DataFrame) -> DataFrame:
    return df.where(F.col("date").isNotNull())


def yearly_totals(ledger: DataFrame) -> DataFrame:
    """Total of all dated lines per user and year; ``latest`` marks the
    user's largest year."""
    per_year = dated(ledger).groupBy("username", "year").agg(total().alias("total_amount"))
    latest = F.col("year") == F.max("year").over(Window.partitionBy("username"))
    return per_year.select(
        "username", "year", "total_amount",
        format_rupees("total_amount").alias("label"),
        latest.alias("latest"),
    )


def yearly_summary(ledger: DataFrame) -> DataFrame:
    """Twelve monthly totals per user and year with an Indian-grouped label."""
    monthly = dated(ledger).groupBy("username", "year", "month").agg(total().alias("total"))
    years = monthly.groupBy("username", "year").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "total"))).alias("totals"))
    padded = years.select("username", "year", "totals", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    amount = F.coalesce(F.col("totals")[F.col("month")], F.lit(0)).cast("decimal(18,2)")
    return padded.select(
        "username", "year", "month",
        month_name("month").alias("month_name"),
        amount.alias("total_amount"),
        format_indian_rupees(amount).alias("total_label"),
    )


def yearly_category_totals(tagged: DataFrame) -> DataFrame:
    return (
        dated(tagged).groupBy("username", "year", "category").agg(total().alias("total"))
        .withColumn("label", format_rupees("total"))
    )


def category_totals_by_month(tagged: DataFrame) -> DataFrame:
    """Category totals per user-month with each category's share of them."""
    totals = dated(tagged).groupBy("username", "year", "month", "category").agg(total().alias("total"))
    month_sum = F.sum("total").over(Window.partitionBy("username", "year", "month"))
    return totals.withColumn(
        "share", F.try_divide(F.col("total"), month_sum).cast("double")
    )


def period_category_totals(tagged: DataFrame) -> DataFrame:
    """Category totals with shares over whatever period ``tagged`` covers."""
    totals = tagged.groupBy("username", "category").agg(total().alias("total"))
    user_sum = F.sum("total").over(Window.partitionBy("username"))
    return totals.withColumn("share", F.try_divide(F.col("total"), user_sum).cast("double"))


# ------------------------------------------------------------- portfolio


def portfolio_overview(tagged: DataFrame) -> DataFrame:
    """All-time income, spend and savings per user, decided by category."""
    is_income = F.col("category") == F.lit(INCOME)
    sums = tagged.groupBy("username").agg(
        F.coalesce(F.sum(F.when(is_income, F.col("amount"))), F.lit(0)).cast("decimal(18,2)").alias("income"),
        F.coalesce(F.sum(F.when(~is_income, F.col("amount"))), F.lit(0)).cast("decimal(18,2)").alias("spend"),
    )
    savings = (F.col("income") - F.col("spend")).cast("decimal(18,2)")
    return sums.select(
        "username", "income", "spend", savings.alias("savings"),
        format_rupees("income").alias("income_label"),
        format_rupees("spend").alias("spend_label"),
        format_rupees(savings).alias("savings_label"),
    )


def spending_distribution(tagged: DataFrame) -> DataFrame:
    spend = spend_only(tagged).groupBy("username", "category").agg(total().alias("spend"))
    user_total = F.sum("spend").over(Window.partitionBy("username"))
    return spend.withColumn("share", F.try_divide(F.col("spend"), user_total).cast("double"))


def spending_trend(tagged: DataFrame) -> DataFrame:
    return (
        dated(spend_only(tagged))
        .groupBy("username", month_start("date").alias("month_start"))
        .agg(total().alias("spend"))
    )


def savings_trend(tagged: DataFrame) -> DataFrame:
    signed = F.when(F.col("category") == F.lit(INCOME), F.col("amount")).otherwise(-F.col("amount"))
    return (
        dated(tagged)
        .groupBy("username", month_start("date").alias("month_start"))
        .agg(F.coalesce(F.sum(signed), F.lit(0)).cast("decimal(18,2)").alias("savings"))
    )


def spending_breakdown(tagged: DataFrame) -> DataFrame:
    return (
        dated(spend_only(tagged))
        .groupBy("username", "category", month_start("date").alias("month_start"))
        .agg(total().alias("spend"))
    )


def budget_suggestions(breakdown: DataFrame, months: int = 6) -> DataFrame:
    """A budget per user and category: the median of its monthly spend.

    Looks at the calendar months just before the user's latest month with
    spend, which may still be running; months without spend in a category
    don't count.  The median is rounded up to a whole rupee and never negative.
    """
    latest = breakdown.groupBy("username").agg(F.max("month_start").alias("budget_month"))
    recent = breakdown.join(latest, "username").where(
        (F.col("month_start") < F.col("budget_month"))
        & (F.col("month_start") >= F.add_months("budget_month", -months)))
    found = recent.groupBy("username", "category", "budget_month").agg(
        F.count(F.lit(1)).alias("months"), F.array_sort(F.collect_list("spend")).alias("spends"))
    n = F.size("spends")
    middle = F.get("spends", F.floor((n - 1) / 2).cast("int")) + F.get("spends", F.floor(n / 2).cast("int"))
    return found.select(
        "username", "category", "budget_month", "months",
        F.greatest(F.ceil(middle / 2), F.lit(0)).cast("decimal(18,2)").alias("suggested_budget"))


def monthly_grain(tagged: DataFrame, *more: Column) -> DataFrame:
    """Tag pieces summed per user, month and category.

    ``amount`` adds every piece, ``line_amount`` each line once, and ``date``
    is the month's first day; so the reports above, which only add amounts by
    month, year or category, give the same results on this small table.
    ``more`` are further aggregates of the pieces.
    """
    return tagged.groupBy("username", "year", "month", month_start("date").alias("date"), "category").agg(
        total().alias("amount"), total(F.when(F.col("piece_no") == 0, F.col("amount"))).alias("line_amount"),
        *more)


def by_line(monthly: DataFrame) -> DataFrame:
    """The monthly table with each line counted once, for totals over lines."""
    return monthly.select("username", "year", "month", "date", F.col("line_amount").alias("amount"))


def month_over_month_spend_change(trend: DataFrame) -> DataFrame:
    """Each month's spend against the calendar month just before it."""
    prev = trend.select(
        "username",
        F.add_months("month_start", 1).alias("month_start"),
        F.col("spend").alias("prev"),
    )
    joined = trend.join(prev, ["username", "month_start"], "left")
    prev_spend = F.coalesce(F.col("prev"), F.lit(0)).cast("decimal(18,2)")
    change = (F.col("spend") - prev_spend).cast("decimal(18,2)")
    return joined.select(
        "username", "month_start", "spend",
        prev_spend.alias("prev_spend"),
        change.alias("change"),
        F.when(prev_spend != 0, (change / prev_spend).cast("double")).alias("change_ratio"),
    )


def cumulative_savings(trend: DataFrame) -> DataFrame:
    """Running total of monthly savings per user."""
    w = (Window.partitionBy("username").orderBy("month_start")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return trend.select(
        "username", "month_start", "savings",
        F.sum("savings").over(w).cast("decimal(18,2)").alias("cumulative"),
    )


# ---------------------------------------------------- periods and accounts


def available_periods(ledger: DataFrame) -> DataFrame:
    periods = dated(ledger).select("username", "year", "month").distinct()
    latest = F.col("year") == F.max("year").over(Window.partitionBy("username"))
    return periods.select(
        "username", "year", "month", month_name("month").alias("month_name"),
        latest.alias("default_year"),
    )


def latest_years(ledger: DataFrame) -> DataFrame:
    """Each user's largest dated year (the default period of the reports)."""
    return dated(ledger).groupBy("username").agg(F.max("year").alias("year"))


def untagged_accounts(ledger: DataFrame) -> DataFrame:
    rows = dated(ledger).where(F.col("tags").isNull() & F.col("account_name").isNotNull())
    return rows.groupBy("username", "year", "month", "account_name").agg(
        F.count("*").alias("untagged_lines"), total().alias("amount")
    )


def top_accounts_by_spend(spend_pieces: DataFrame, k: int = 5, salts: int = 32) -> DataFrame:
    """The k accounts with the largest spend per user and year.

    ``spend_pieces`` are dated spend pieces carrying ``account_name``.  Ranking
    is two-phase: accounts are first ranked within hash buckets of the
    account name, keeping k per bucket, then the candidates (at most
    k * ``salts`` per user-year) are ranked again, so a user-year with very
    many accounts is never sorted in one task.
    """
    per_account = (
        spend_pieces.where(F.col("account_name").isNotNull())
        .groupBy("username", "year", "account_name").agg(total().alias("spend"))
    )
    order = [F.col("spend").desc(), F.col("account_name")]
    bucket = F.pmod(F.xxhash64("account_name"), F.lit(salts))
    candidates = (
        per_account.withColumn("_bucket", bucket)
        .withColumn("_r", F.row_number().over(Window.partitionBy("username", "year", "_bucket").orderBy(*order)))
        .where(F.col("_r") <= k)
        .drop("_bucket", "_r")
    )
    rank = F.row_number().over(Window.partitionBy("username", "year").orderBy(*order))
    return (
        candidates.withColumn("spend_rank", rank.cast("int"))
        .where(F.col("spend_rank") <= k)
        .select("username", "year", "spend_rank", "account_name", "spend")
    )


def unusual_spend_lines(tagged: DataFrame, min_lines: int = 10, sigmas: float = 3.0) -> DataFrame:
    """Spend pieces far above their user's usual amount in that category."""
    pairs = (
        spend_only(tagged).where(F.col("amount").isNotNull())
        .select("line_id", "username", "category", "amount").distinct()
    )
    stats = (
        pairs.groupBy("username", "category")
        .agg(
            F.count("*").alias("n"),
            F.avg(F.col("amount").cast("double")).alias("mean"),
            F.stddev_samp(F.col("amount").cast("double")).alias("stddev"),
        )
        .where((F.col("n") >= min_lines) & (F.col("stddev") > 0))
        .drop("n")
    )
    joined = pairs.join(stats, ["username", "category"])
    value = F.col("amount").cast("double")
    return joined.where(value > F.col("mean") + F.lit(sigmas) * F.col("stddev")).select(
        "line_id", "username", "category", "amount", "mean", "stddev",
        ((value - F.col("mean")) / F.col("stddev")).alias("z"),
    )


# ------------------------------------------------------------ backfill


def backfill_account_tags(ledger: DataFrame, assignments: DataFrame) -> DataFrame:
    """Give untagged lines the latest tags assigned to their account and period.

    Assignments are first reduced to one row per (user, account, year) that
    holds the latest one of each month and of the whole year (month 0), so a
    line meets at most one row.  Only untagged lines with an account take part
    in the join; all others pass by it.  Adds ``backfilled``.
    """
    real_month = F.col("month").isNull() | F.col("month").between(1, 12)
    latest = assignments.where(~is_blank("new_tags") & real_month).groupBy(
        "username", "account_name", "year", F.coalesce("month", F.lit(0)).alias("month")
    ).agg(F.max(F.struct("submitted_at", "assignment_id", "new_tags")).alias("last"))
    by_year = latest.groupBy("username", "account_name", "year").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "last"))).alias("_assigned"))
    open_line = F.col("tags").isNull() & F.col("account_name").isNotNull() & F.col("year").isNotNull()
    assigned = F.greatest(F.col("_assigned")[F.col("month")], F.col("_assigned")[F.lit(0)])["new_tags"]
    filled = (
        ledger.where(open_line).join(by_year, ["username", "account_name", "year"], "left")
        .withColumn("tags", assigned).drop("_assigned").select(*ledger.columns)
        .withColumn("backfilled", F.col("tags").isNotNull())
    )
    return ledger.where(~open_line).withColumn("backfilled", F.lit(False)).unionByName(filled)


# ------------------------------------------------------------- listings

LISTING_COLUMNS = (
    "line_id", "username", "date", "account_name", "description", "amount_inr",
    "direction", "entry_category", "payment_method", "tags",
)


def transaction_listing(ledger: DataFrame) -> DataFrame:
    """Ledger rows as listed and exported: amount as ``amount_inr``, null tags ''."""
    return ledger.select(
        "line_id", "username", "date", "account_name", "description",
        F.col("amount").alias("amount_inr"),
        "direction", "entry_category", "payment_method",
        F.coalesce(F.col("tags"), F.lit("")).alias("tags"),
    )


def select_period(ledger: DataFrame, year: int | None = None, month: int | None = None) -> DataFrame:
    """Dated lines of ``year`` (and ``month``); with no year, each user's
    latest year -- the reports' default period."""
    rows = dated(ledger)
    if year is None:
        rows = rows.join(latest_years(ledger), ["username", "year"], "left_semi")
    else:
        rows = rows.where(F.col("year") == F.lit(year))
    if month is not None:
        rows = rows.where(F.col("month") == F.lit(month))
    return rows


def for_user(df: DataFrame, username: str) -> DataFrame:
    """Scope any per-user result to one user (exact name)."""
    return df.where(F.col("username") == F.lit(username))


def for_account(ledger: DataFrame, account_name: str) -> DataFrame:
    """Lines of one account, matched exactly (case and spaces count)."""
    return ledger.where(F.col("account_name") == F.lit(account_name))


def report_lines(ledger: DataFrame) -> DataFrame:
    """Printable report lines."""
    return ledger.select(
        "line_id", "username",
        F.concat(F.lit("Transaction Report for "), F.col("username")).alias("title"),
        F.coalesce(F.date_format("date", "yyyy-MM-dd"), F.lit("")).alias("date_text"),
        "account_name",
        F.coalesce(F.substring("description", 1, 55), F.lit("")).alias("description_text"),
        F.coalesce(F.col("amount").cast("string"), F.lit("")).alias("amount_text"),
        "direction", "payment_method",
    )


# -------------------------------------------------------------- quality

CONTENT_COLUMNS = (
    "date", "account_name", "description", "amount", "direction",
    "entry_category", "payment_method", "tags",
)


def ledger_quality_report(lines: DataFrame) -> DataFrame:
    """Per user, counts of lines that reports drop or treat specially.

    ``lines`` are the raw captured lines.  Identical contents are grouped
    first, which gives the repeats, and every other count is a sum over those
    groups; so the lines are read once and no task needs all of one user's.
    """
    contents = lines.groupBy("username", *CONTENT_COLUMNS).agg(
        F.count("*").alias("n"),
        F.count(F.when(~F.col("file_header").contains("Account Name"), True)).alias("legacy"),
    )

    def lines_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0)).cast("long")

    return contents.groupBy("username").agg(
        F.sum("n").cast("long").alias("lines"),
        lines_where(parse_iso_date_prefix("date").isNull()).alias("undated"),
        lines_where(~is_blank("amount") & parse_plain_decimal("amount").isNull()).alias("bad_amount"),
        lines_where(empty_to_null("tags").isNull()).alias("untagged"),
        F.sum("legacy").cast("long").alias("legacy"),
        F.sum(F.col("n") - 1).cast("long").alias("repeated"),
    )


def user_ledger_profile(
    typed: DataFrame, cells: DataFrame, entries: DataFrame, users: DataFrame
) -> DataFrame:
    """One activity row per username seen in any source.

    Each source is aggregated per user on its own, then the per-user rows
    are stacked and combined -- no join between the large inputs.
    """
    zero = F.lit(0).cast("long")
    none_date = F.lit(None).cast("date")
    ledger_part = typed.groupBy("username").agg(
        F.count("*").alias("lines"), F.min("date").alias("first_date"), F.max("date").alias("last_date"),
    ).select("username", "lines", "first_date", "last_date",
             zero.alias("uploads"), zero.alias("entries"), F.lit(False).alias("listed"))
    upload_part = cells.select("username", "upload_id").distinct().groupBy("username").agg(
        F.count("*").alias("uploads")
    ).select("username", zero.alias("lines"), none_date.alias("first_date"), none_date.alias("last_date"),
             "uploads", zero.alias("entries"), F.lit(False).alias("listed"))
    entry_part = entries.select("username", "entry_id").distinct().groupBy("username").agg(
        F.count("*").alias("entries")
    ).select("username", zero.alias("lines"), none_date.alias("first_date"), none_date.alias("last_date"),
             zero.alias("uploads"), "entries", F.lit(False).alias("listed"))
    user_part = users.select("username").distinct().select(
        "username", zero.alias("lines"), none_date.alias("first_date"), none_date.alias("last_date"),
        zero.alias("uploads"), zero.alias("entries"), F.lit(True).alias("listed"),
    )
    stacked = ledger_part.unionByName(upload_part).unionByName(entry_part).unionByName(user_part)
    return stacked.groupBy("username").agg(
        F.sum("lines").cast("long").alias("lines"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("uploads").cast("long").alias("uploads"),
        F.sum("entries").cast("long").alias("entries"),
        F.bool_or("listed").alias("listed"),
    )


def unmapped_tags(tagged: DataFrame, resolved: DataFrame) -> DataFrame:
    """Tags used in the ledger that no rule maps."""
    keys = resolved.select(F.col("tag_key").alias("tag"))
    used = tagged.where(F.col("tag").isNotNull() & (F.col("tag") != F.lit("")))
    return used.join(keys, "tag", "left_anti").groupBy("tag").agg(
        F.count("*").alias("lines"),
        F.countDistinct("username").alias("users"),
        total().alias("amount"),
    )


# ------------------------------------------------------------- sketches


def approx_distinct_accounts(ledger: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct account names per user (1% error)."""
    return ledger.groupBy("username").agg(
        F.approx_count_distinct("account_name", rsd=rsd).cast("long").alias("accounts")
    )


def approx_spend_percentiles(tagged: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of spend piece amounts."""
    values = spend_only(tagged).where(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    return values.groupBy("username", "category").agg(
        F.count("*").alias("n"), q.alias("q")
    ).select(
        "username", "category", "n",
        F.col("q")[0].cast("decimal(18,2)").alias("p50"),
        F.col("q")[1].cast("decimal(18,2)").alias("p90"),
    )
