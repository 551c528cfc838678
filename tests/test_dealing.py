"""Steps that make many rows of each they read don't run on merged partitions."""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.operators.recurring import recurring_payments
from ledgerlens.operators.subtotals import spend_cube
from ledgerlens.operators.tagging import resolve_tag_rules


def dealt_by(frame, capsys) -> list[str]:
    """The keys of all shuffles whose partitions Spark leaves as they are."""
    capsys.readouterr()
    frame.explain()
    shuffles = [line for line in capsys.readouterr().out.splitlines() if "REPARTITION_BY_NUM" in line]
    return [", ".join(part.split("#")[0].strip() for part in line.split("hashpartitioning(")[1].split(",")[:-1] if "#" in part)
            for line in shuffles]


def test_subtotals_are_made_of_dealt_monthly_sums(spark, capsys):
    ledger = spark.range(40).select(
        F.col("id").alias("line_id"), F.concat(F.lit("user"), F.col("id") % 5).alias("username"), F.lit(2025).alias("year"),
        F.lit(6).alias("month"), F.lit(1).cast("decimal(18,2)").alias("amount"), F.lit("UPI").alias("payment_method"),
        F.lit("food").alias("tags"))
    rules = resolve_tag_rules(spark.createDataFrame([(1, "food", "Food")], "rule_seq long, tag string, category string"))
    cube = spend_cube(ledger, rules)
    assert dealt_by(cube, capsys) == ["username, year"]
    assert {(r.spend, r.lines) for r in cube.collect()} == {(Decimal(8), 8)} and cube.count() == 5 * 12


def test_similar_payments_are_compared_in_dealt_months(spark, capsys):
    rows = [("asha", "Gym", datetime.date(2025, month, 5), Decimal(100)) for month in (1, 2, 3)]
    found = recurring_payments(spark.createDataFrame(rows, "username string, account_name string, date date, amount decimal(18,2)"))
    assert {"username, account, month", "username, account, amount"} <= set(dealt_by(found, capsys))
    assert [r.months for r in found.collect()] == [3]
