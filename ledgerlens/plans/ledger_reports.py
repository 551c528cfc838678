"""Jobs over the typed ledger: loading, categorising and reporting."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators import classify, recurring, subtotals
from ledgerlens.operators import reports as R
from ledgerlens.operators.tagging import (
    INCOME, UNCATEGORIZED, categorize, new_rules_from_assignments, resolve_tag_rules, spend_only,
)
from ledgerlens.plans import common
from ledgerlens.plans.sinks import (
    append_to_ledger,
    as_ledger_rows,
    read_many_csv_folders,
    write_partitioned_csv,
)
from ledgerlens.sources.ledger import LEDGER_COLUMNS
from ledgerlens.sources.tables import read_table
from ledgerlens.sources.warehouse import Warehouse


def _warehouse(spark: SparkSession, data_dir: str, warehouse: Warehouse | None) -> Warehouse:
    return warehouse or Warehouse.for_inputs(spark, data_dir)


# ------------------------------------------------------------------ load


def load_ledger(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Type every captured ledger line and append it to the ledger table.

    The append is keyed by line identity, so rerunning after an interrupted
    run writes only the missing lines.  Returns the typed lines.
    """
    wh = _warehouse(spark, data_dir, warehouse)
    typed = wh.stage(common.ledger(spark, data_dir))
    append_to_ledger(wh, as_ledger_rows(typed, F.concat(F.lit("line:"), F.col("line_id")), "ledger_file"))
    return typed.select(*LEDGER_COLUMNS)


def categorize_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per tag piece of every ledger line, with its category."""
    return common.tagged(spark, data_dir).select(
        "line_id", "piece_no", "username", "year", "month", "date", "amount", "tag", "category"
    )


# ---------------------------------------------------------------- yearly


def yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.yearly_totals(common.ledger(spark, data_dir))


def yearly_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.yearly_category_totals(common.tagged(spark, data_dir))


def deliver_yearly(monthly: DataFrame, wh: Warehouse) -> DataFrame:
    """Write the three tables of the yearly page; returns the monthly totals.

    ``monthly`` is the ledger at the grain of ``reports.monthly_grain``.
    """
    wh.write_snapshot(R.yearly_category_totals(monthly), "yearly_category_totals")
    wh.write_snapshot(R.yearly_totals(R.by_line(monthly)), "yearly_totals")
    return wh.keep(R.yearly_summary(R.by_line(monthly)), "yearly_summary")


def deliver_portfolio(monthly: DataFrame, wh: Warehouse) -> DataFrame:
    """Write the headline sums and the four charts' data of the portfolio
    page; returns the sums."""
    wh.write_snapshot(R.spending_distribution(monthly), "spending_distribution")
    wh.write_snapshot(R.spending_trend(monthly), "spending_trend")
    wh.write_snapshot(R.savings_trend(monthly), "savings_trend")
    wh.write_snapshot(R.spending_breakdown(monthly), "spending_breakdown")
    return wh.keep(R.portfolio_overview(monthly), "portfolio_overview")


def yearly_summary(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Padded monthly totals per user-year; the category and yearly totals of
    the same years are written beside them from one pass over the ledger."""
    wh = _warehouse(spark, data_dir, warehouse)
    return deliver_yearly(wh.stage(R.monthly_grain(common.tagged(spark, data_dir))), wh)


# ------------------------------------------------------------- portfolio


def portfolio_overview(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """All-time income, spend and savings; the charts' data is written beside
    them from one pass over the ledger."""
    wh = _warehouse(spark, data_dir, warehouse)
    return deliver_portfolio(wh.stage(R.monthly_grain(common.tagged(spark, data_dir))), wh)


def spending_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.spending_distribution(common.tagged(spark, data_dir, "username", "amount"))


def spending_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.spending_trend(common.tagged(spark, data_dir, "username", "date", "amount"))


def savings_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.savings_trend(common.tagged(spark, data_dir, "username", "date", "amount"))


def spending_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.spending_breakdown(common.tagged(spark, data_dir, "username", "date", "amount"))


def spend_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend by period, category and payment method with all subtotals, for a dashboard."""
    return subtotals.spend_cube(common.ledger(spark, data_dir), common.resolved_rules(spark, data_dir))


def budget_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """A suggested budget per user and category from the last six months' spend."""
    return R.budget_suggestions(spending_breakdown(spark, data_dir))


def month_over_month_spend_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.month_over_month_spend_change(spending_trend(spark, data_dir))


def cumulative_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.cumulative_savings(savings_trend(spark, data_dir))


def category_totals_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly category totals and shares, on the ledger after tag backfill."""
    return R.category_totals_by_month(common.tagged(spark, data_dir, source=backfilled_ledger(spark, data_dir)))


# ------------------------------------------------------ periods, accounts


def available_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.available_periods(common.ledger(spark, data_dir))


def untagged_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.untagged_accounts(common.ledger(spark, data_dir))


def top_accounts_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    pieces = common.tagged(spark, data_dir, "username", "year", "date", "amount", "account_name")
    return R.top_accounts_by_spend(spend_only(pieces).where(F.col("date").isNotNull()))


def unusual_spend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.unusual_spend_lines(common.tagged(spark, data_dir, "username", "amount"))


def unmapped_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.unmapped_tags(
        common.tagged(spark, data_dir, "username", "amount"), common.resolved_rules(spark, data_dir)
    )


def approx_distinct_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_distinct_accounts(common.ledger(spark, data_dir))


def approx_spend_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_spend_percentiles(common.tagged(spark, data_dir, "username", "amount"))


def ledger_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(
        spark, data_dir, "ledger_lines",
        "username", "file_header", "date", "account_name", "description", "amount",
        "direction", "entry_category", "payment_method", "tags",
    )
    return R.ledger_quality_report(lines)


def user_ledger_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.user_ledger_profile(
        common.ledger(spark, data_dir),
        read_table(spark, data_dir, "stmt_cells", "username", "upload_id"),
        read_table(spark, data_dir, "manual_entries", "username", "entry_id"),
        read_table(spark, data_dir, "app_users", "username"),
    )


# -------------------------------------------------------------- backfill


def backfilled_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed ledger with account tags backfilled (adds ``backfilled``)."""
    return R.backfill_account_tags(
        common.ledger(spark, data_dir), read_table(spark, data_dir, "tag_assignments")
    )


BACKFILLED_LEDGER = "ledger_backfilled"


def backfill_account_tags(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Backfill account tags and write the updated ledger as a new snapshot."""
    wh = _warehouse(spark, data_dir, warehouse)
    updated = backfilled_ledger(spark, data_dir)
    updated = updated.select(*LEDGER_COLUMNS, "backfilled")
    path = wh.write_snapshot(updated, BACKFILLED_LEDGER, ("year",))
    written = spark.read.schema(updated.schema).parquet(path)
    return written.select("line_id", "username", "tags", "backfilled")


REGISTERED_TAGS = "registered_tags"
REGISTERED_SCHEMA = "position long, tag string"


def extended_rules(rules: DataFrame, registered: DataFrame) -> DataFrame:
    """``rules`` followed by the registered keywords that they lack, as Uncategorized rules."""
    known = resolve_tag_rules(rules).select("tag_key")
    last = rules.agg(F.coalesce(F.max("rule_seq"), F.lit(0)).alias("last")).scalar()
    more = registered.join(known, F.lower("tag") == F.col("tag_key"), "left_anti")
    return rules.select("rule_seq", "tag", "category").union(
        more.select((last + F.col("position")).cast("long"), "tag", F.lit(UNCATEGORIZED)))


def extend_dictionary(wh: Warehouse, rules: DataFrame, assignments: DataFrame) -> DataFrame:
    """The dictionary: ``rules`` and all keywords registered from assignments.

    Registered keywords are stored on their own, each once, in order of
    registration; ``rules`` is read anew at every call, so its changes take
    effect at once, and a keyword it takes up follows it from then on.
    """
    stored = wh.read_snapshot(REGISTERED_TAGS, REGISTERED_SCHEMA)
    if stored is None:
        stored = wh.spark.createDataFrame([], REGISTERED_SCHEMA)
    known = rules.select(F.lit(0).alias("rule_seq"), "tag", "category").union(
        stored.select("position", "tag", F.lit(UNCATEGORIZED)))
    new = wh.stage(new_rules_from_assignments(assignments, known).select(F.col("rule_seq").alias("position"), "tag"))
    if not new.isEmpty():
        stored = wh.keep(stored.union(new), REGISTERED_TAGS)
    return extended_rules(rules, stored)


def register_new_tags(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """New Uncategorized rules for assigned keywords the dictionary lacks,
    which are also stored in the warehouse's dictionary."""
    wh = _warehouse(spark, data_dir, warehouse)
    rules = common.rules(spark, data_dir)
    assignments = read_table(spark, data_dir, "tag_assignments")
    extend_dictionary(wh, rules, assignments)
    return new_rules_from_assignments(assignments, rules)


# ------------------------------------------------------------- listings

LISTING_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("account_name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("amount_inr", T.DecimalType(18, 2)),
    T.StructField("direction", T.StringType()),
    T.StructField("entry_category", T.StringType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("tags", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
])
LISTING_FOLDERS = ["username", "year", "month"]
EXPORT_COLUMNS = (
    "username", "year", "month", "line_id", "date", "account_name", "description", "amount_inr",
    "direction", "entry_category", "payment_method", "tags",
)


def _run_folder(wh: Warehouse, name: str) -> str:
    return wh.path(f"{name}/run={time.time_ns():020d}-{uuid.uuid4().hex[:8]}")


def period_listings(ledger: DataFrame) -> DataFrame:
    """Listing rows of every dated line, with year and month."""
    return R.dated(ledger).select(
        "username", "year", "month", "line_id", "date", "account_name", "description",
        F.col("amount").alias("amount_inr"), "direction", "entry_category", "payment_method",
        F.coalesce(F.col("tags"), F.lit("")).alias("tags"),
    )


def write_listings(listings: DataFrame, path: str) -> None:
    """Write listings as CSV, one folder per user, year and month."""
    write_partitioned_csv(listings.select(*LISTING_SCHEMA.names), path, LISTING_FOLDERS)


def export_listings(spark: SparkSession, listings: DataFrame, path: str) -> DataFrame:
    """Write listings as CSV folders and return the rows read back from them."""
    write_listings(listings, path)
    back = read_many_csv_folders(spark, path, LISTING_SCHEMA, LISTING_FOLDERS)
    # CSV cannot tell an empty field from a missing one; listing tags are
    # never null (untagged is ''), so an empty field reads back as ''.
    return back.withColumn("tags", F.coalesce(F.col("tags"), F.lit(""))).select(*EXPORT_COLUMNS)


def export_period_listings(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Export every user's dated listing (tags backfilled) as CSV folders and
    return what the files hold."""
    wh = _warehouse(spark, data_dir, warehouse)
    listings = period_listings(backfilled_ledger(spark, data_dir))
    return export_listings(spark, listings, _run_folder(wh, "exports/listings"))


def report_lines(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Printable report lines for every ledger line, written per user."""
    wh = _warehouse(spark, data_dir, warehouse)
    lines = R.report_lines(common.ledger(spark, data_dir))
    path = wh.write_snapshot(lines.hint("rebalance", "username"), "report_lines", ("username",))
    return spark.read.schema(lines.schema).parquet(path).select(*lines.columns)


def transaction_report(
    spark: SparkSession,
    data_dir: str,
    year: int | None = None,
    month: int | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """The transactions page for a period, for every user at once.

    With no ``year`` each user's latest year is used; with no ``month``, the
    whole year.  Besides returning the listing it writes the backfilled
    ledger snapshot, registers new keywords, and writes the period's category
    totals with shares, the CSV export and the report lines.
    """
    wh = _warehouse(spark, data_dir, warehouse)
    assignments = read_table(spark, data_dir, "tag_assignments")
    updated = R.backfill_account_tags(common.ledger(spark, data_dir), assignments)
    updated = updated.select(*LEDGER_COLUMNS, "backfilled")
    snapshot = wh.write_snapshot(updated, BACKFILLED_LEDGER, ("year",))
    ledger = spark.read.schema(updated.schema).parquet(snapshot).select(*LEDGER_COLUMNS)
    extend_dictionary(wh, common.rules(spark, data_dir), assignments)

    period = wh.stage(R.select_period(ledger, year, month))  # read by all that follows
    tagged = categorize(period, common.resolved_rules(spark, data_dir), "username", "amount")
    wh.write_snapshot(R.period_category_totals(tagged), "period_category_totals")
    write_listings(period_listings(period), _run_folder(wh, "exports/period"))
    # In order of users, not in a folder each: creating many small files would take most of the time.
    wh.write_snapshot(R.report_lines(period).repartitionByRange("username").sortWithinPartitions("username"), "period_report_lines")
    return R.transaction_listing(period)


# ---------------------------------------------------------- suggestions


def _labelled_lines(ledger: DataFrame, resolved: DataFrame) -> DataFrame:
    pieces = categorize(ledger, resolved, "description", "account_name")
    return classify.line_labels(pieces, "description", "account_name")


def learn_category_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggested category for every untagged line, from a naive Bayes model
    trained on lines with exactly one known category (null if there is none)."""
    ledger = common.ledger(spark, data_dir)
    labelled = _labelled_lines(ledger, common.resolved_rules(spark, data_dir)).where(~classify.held_out())
    untagged = ledger.where(F.col("tags").isNull()).select("line_id", "username", "description", "account_name")
    if labelled.isEmpty():
        return untagged.select("line_id", "username", F.lit(None).cast("string").alias("predicted_category"))
    return classify.predict(untagged, classify.train(labelled)).select(
        "line_id", "username", F.col("predicted").alias("predicted_category"))


def category_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy on held-out lines of the suggestion model and of the most
    frequent category of the line's account."""
    labelled = _labelled_lines(common.ledger(spark, data_dir), common.resolved_rules(spark, data_dir))
    training = labelled.where(~classify.held_out())
    evaluation = classify.predict(labelled.where(classify.held_out()), classify.train(training))
    return classify.accuracy_against_guess(evaluation, training)


def suggest_rule_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """A category for keywords that the dictionary lacks or leaves Uncategorized."""
    return classify.suggest_rule_categories(common.tagged(spark, data_dir, "username", "account_name"))


def recurring_payments(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Accounts that a user pays every month with a similar amount."""
    wh = _warehouse(spark, data_dir, warehouse)
    tagged = common.tagged(spark, data_dir, "username", "date", "amount", "account_name")
    payable = R.dated(tagged).where((F.col("amount") > 0) & F.col("account_name").isNotNull())
    # A line with any income tag is no payment, so its pieces are looked at together.
    lines = payable.groupBy("line_id", "username", "date", "amount", "account_name").agg(
        F.bool_or(F.col("category") == F.lit(INCOME)).alias("income"))
    payments = lines.where(~F.col("income")).select("username", "account_name", "date", "amount")
    return recurring.recurring_payments(wh.stage(payments))
