"""Spend by period, category and payment method with all subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.budgets import total
from ledgerlens.operators.dealing import deal
from ledgerlens.operators.tagging import categorize, spend_only

PERIODS = (["year", "month"], ["year"], [])


def spend_cube(ledger: DataFrame, resolved: DataFrame) -> DataFrame:
    """Per user: spend and lines of every month, year and all time, by category, by method, by both and in all.

    A line with several tags adds its amount once a tag, but counts as one
    line, in a category as in all of them.  So pieces of such lines are brought
    together first, one of them standing for the line; all others are summed
    as they are.  Every subtotal is then made in one pass over the monthly sums.
    Those of a user's year lie together for it, so each task adds up most subtotals
    before they are shuffled, and are dealt over all tasks, so none holds many.
    """
    keep = ("username", "year", "month", "amount", "payment_method", "several")
    pieces = spend_only(categorize(ledger.withColumn("several", F.coalesce(F.col("tags").contains(","), F.lit(False))), resolved, *keep))
    cell = ["username", "year", "month", "category", "payment_method"]
    one = F.lit(1).cast("long")
    single = pieces.where(~F.col("several")).select(*cell, "amount", one.alias("in_category"), one.alias("in_all"))
    first = F.row_number().over(Window.partitionBy("line_id").orderBy("category")) == 1
    several = pieces.where("several").groupBy("line_id", *cell).agg(total().alias("amount")).select(
        *cell, "amount", one.alias("in_category"), first.cast("long").alias("in_all"))
    monthly = single.unionByName(several).groupBy(*cell).agg(
        total().alias("amount"), F.sum("in_category").alias("in_category"), F.sum("in_all").alias("in_all"))

    sets = [
        ["username", *period, *category, *method]
        for period in PERIODS for category in (["category"], []) for method in (["payment_method"], [])
    ]
    cube = deal(monthly, "username", "year").groupingSets(sets, *cell).agg(
        total().alias("spend"), F.sum("in_category").alias("in_category"), F.sum("in_all").alias("in_all"),
        *[(F.grouping(name) == 1).alias(f"all_{name}") for name in cell[1:]])
    period = F.when(F.col("all_year"), "all").when(F.col("all_month"), "year").otherwise("month")
    return cube.where(F.col("all_year") | F.col("year").isNotNull()).select(
        "username", period.alias("period"), "year", "month", F.col("all_category").alias("all_categories"), "category",
        F.col("all_payment_method").alias("all_methods"), "payment_method", "spend",
        F.when(F.col("all_category"), F.col("in_all")).otherwise(F.col("in_category")).alias("lines"))
