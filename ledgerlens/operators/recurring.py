"""Accounts that a user pays every month with a similar amount."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import strip_whitespace
from ledgerlens.operators.dealing import deal

ACCOUNT = ["username", "account"]


def recurring_payments(lines: DataFrame, min_months: int = 3, tolerance_percent: int = 10) -> DataFrame:
    """The longest series of consecutive months with a similar payment.

    ``lines`` hold username, account_name, date and a positive amount.  An
    amount's series takes every month with a line of that user and account
    within ``tolerance_percent`` of the amount.  Ties go to the later series,
    then to the smaller amount.

    Each distinct amount is set against the months in which about as much was
    paid, not against the other amounts: within a month sorted by amount, the
    nearest paid amounts below and above decide whether the month belongs to the
    series.  "About as much" means steps of a logarithmic scale, as wide as the
    tolerance; similar amounts are at most one step apart.
    """
    paid = lines.select(
        "username", F.lower(strip_whitespace("account_name")).alias("account"), "amount",
        (F.year("date") * 12 + F.month("date") - 1).alias("month"),
    ).where(F.col("account") != "").distinct()
    width = -math.log(max(1 - tolerance_percent / 100, 1e-18)) * 1.001
    step = F.floor(F.log(F.col("amount").cast("double")) / width)
    near = F.explode(F.array(step - 1, step, step + 1))
    months = deal(paid.select(*ACCOUNT, "month", near.alias("step")), *ACCOUNT, "step").groupBy(*ACCOUNT, "step").agg(
        F.collect_set("month").alias("months")).where(F.size("months") >= min_months)
    candidates = paid.select(*ACCOUNT, "amount", step.alias("step")).distinct().join(months, [*ACCOUNT, "step"]).select(
        *ACCOUNT, "amount", F.explode("months").alias("month"), F.lit(None).cast("decimal(18,2)").alias("paid"))
    grid = deal(candidates.unionByName(paid.withColumn("paid", F.col("amount"))), *ACCOUNT, "month")

    # Rows of the same amount count as below and above each other.
    by_month = Window.partitionBy(*ACCOUNT, "month").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    below = F.max("paid").over(by_month.orderBy("amount"))
    above = F.min("paid").over(by_month.orderBy(F.col("amount").desc()))
    allowed = F.col("amount") * tolerance_percent
    similar = ((F.col("amount") - below) * 100 <= allowed) | ((above - F.col("amount")) * 100 <= allowed)
    held = deal(grid.withColumn("similar", similar).where("paid IS NULL AND similar"), *ACCOUNT, "amount")

    in_order = Window.partitionBy(*ACCOUNT, "amount").orderBy("month")
    series = held.withColumn("start", F.col("month") - F.row_number().over(in_order)).groupBy(
        *ACCOUNT, "amount", "start"
    ).agg(F.count("*").alias("months"), F.min("month").alias("first"), F.max("month").alias("last"))
    best = series.where(F.col("months") >= min_months).groupBy(*ACCOUNT).agg(
        F.max(F.struct("months", "last", (-F.col("amount")).alias("smaller"), "first", "amount")).alias("s"))

    def first_day(month: Column) -> Column:
        return F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1))

    return best.select(
        *ACCOUNT, F.col("s.months").alias("months"), first_day(F.col("s.first")).alias("first_month"),
        first_day(F.col("s.last")).alias("last_month"), F.col("s.amount").alias("amount"))
