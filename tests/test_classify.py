"""Category suggestions: held-out accuracy and independence from tags."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlens.operators import classify
from ledgerlens.plans import common, ledger_reports

LINE = "line_id long, description string, account_name string"


def test_held_out_accuracy_is_no_worse_than_the_accounts_usual_category(spark, sf001):
    row = ledger_reports.category_model_quality(spark, sf001).collect()[0]
    assert row.model_accuracy >= row.guess_accuracy - 0.005


def test_every_untagged_line_gets_a_known_label(spark, sf001):
    ledger = common.ledger(spark, sf001)
    predictions = ledger_reports.learn_category_from_text(spark, sf001)
    assert predictions.count() == ledger.where(F.col("tags").isNull()).count()
    labels = {r.label for r in classify.line_labels(common.tagged(spark, sf001)).select("label").distinct().collect()}
    assert {r.predicted_category for r in predictions.select("predicted_category").distinct().collect()} <= labels


def test_words_decide_and_empty_texts_get_the_commonest_label(spark):
    training = spark.createDataFrame(
        [(1, "weekly milk", "Dairy", "Food"), (2, "milk and bread", "Dairy", "Food"), (3, "bus ticket", None, "Travel")],
        LINE + ", label string")
    lines = spark.createDataFrame([(4, "Milk!", None), (5, "bus", ""), (6, None, None)], LINE)
    found = {r.line_id: r.predicted for r in classify.predict(lines, classify.train(training)).collect()}
    assert found == {4: "Food", 5: "Travel", 6: "Food"}


def test_keywords_take_the_category_of_their_accounts(spark):
    tagged = spark.createDataFrame([
        ("asha", "Shop", "new", "Uncategorized"), ("asha", "Shop", "new", "Uncategorized"),
        ("asha", "Shop", "food", "Food"), ("asha", "Shop", "rent", "Rent"), ("ravi", "Shop", "rent", "Rent"),
        ("ravi", "Mart", "new", "Uncategorized"), ("ravi", None, "lost", "Uncategorized"), ("ravi", "Mart", "", "Uncategorized"),
    ], "username string, account_name string, tag string, category string")
    assert [tuple(r) for r in classify.suggest_rule_categories(tagged).collect()] == [("new", "Food", 2, 1, 0.5)]
