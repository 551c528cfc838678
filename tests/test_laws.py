"""Laws between queries, sketch accuracy, and runs over the odd tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import  ledger_reports


def test_twelve_months_add_up_to_the_year(spark, sf001):
    months = ledger_reports.yearly_summary(spark, sf001).groupBy("username", "year").agg(F.sum("total_amount").alias("m"))
    years = ledger_reports.yearly_totals(spark, sf001)
    bad = months.join(years, ["username", "year"]).where(F.col("m") != F.col("total_amount"))
    assert bad.count() == 0


def test_distribution_adds_up_to_portfolio_spend(spark, sf001):
    dist = ledger_reports.spending_distribution(spark, sf001).groupBy("username").agg(F.sum("spend").alias("s"))
    port = ledger_reports.portfolio_overview(spark, sf001)
    assert dist.join(port, "username").where(F.col("s") != F.col("spend")).count() == 0


def test_breakdown_adds_up_to_trend(spark, sf001):
    br = ledger_reports.spending_breakdown(spark, sf001).groupBy("username", "month_start").agg(F.sum("spend").alias("s"))
    tr = ledger_reports.spending_trend(spark, sf001)
    assert br.join(tr, ["username", "month_start"], "full").where(~F.col("s").eqNullSafe(F.col("spend"))).count() == 0


def test_approx_distinct_accounts_within_ten_percent(spark, sf001):
    est = ledger_reports.approx_distinct_accounts(spark, sf001)
    exact = ledger_reports.common.ledger(spark, sf001).groupBy("username").agg(
        F.countDistinct("account_name").alias("exact"))
    rows = est.join(exact, "username").collect()
    assert rows and all(abs(r.accounts - r.exact) <= 0.1 * r.exact for r in rows)


def test_approx_percentiles_rank_within_one_percent(spark, sf001):
    got = ledger_reports.approx_spend_percentiles(spark, sf001)
    values = ledger_reports.common.tagged(spark, sf001, "username", "amount").where(
        (F.col("category") != "Income") & F.col("amount").isNotNull())
    ranks = values.join(got, ["username", "category"]).groupBy("username", "category", "n", "p50", "p90").agg(
        F.count(F.when(F.col("amount") < F.col("p50"), True)).alias("below50"),
        F.count(F.when(F.col("amount") <= F.col("p50"), True)).alias("upto50"),
        F.count(F.when(F.col("amount") < F.col("p90"), True)).alias("below90"),
        F.count(F.when(F.col("amount") <= F.col("p90"), True)).alias("upto90"),
    ).collect()
    for r in ranks:
        tol = max(1, 0.01 * r.n)
        for below, upto, q in ((r.below50, r.upto50, 0.5), (r.below90, r.upto90, 0.9)):
            target = math.ceil(q * r.n)
            assert below + 1 - tol <= target <= upto + tol
