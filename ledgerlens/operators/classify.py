"""Category suggestions learned from tagged ledger lines.

For untagged lines, a naive Bayes model over the words of a line's description
and its account name (whole and by word), trained and applied with Spark ML:
words are hashed, so the model's size is fixed by ``FEATURES`` and the number
of categories, and scoring is a projection without joins.

For dictionary keywords without a category, the categories seen on the
accounts that the keyword appears on.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.tagging import UNCATEGORIZED

TOKEN_SPLIT = r"[^\p{L}\p{N}]+"
FEATURES = 1 << 18


def text_tokens(description: str = "description", account: str = "account_name") -> Column:
    """Distinct words of the description ('d:'), the whole lower-cased
    account name ('a:') and the account name's words ('w:')."""

    def words(name: str, prefix: str) -> Column:
        found = F.split(F.lower(F.coalesce(F.col(name), F.lit(""))), TOKEN_SPLIT)
        return F.transform(F.filter(found, lambda w: w != F.lit("")), lambda w: F.concat(F.lit(prefix), w))

    whole = F.array_compact(F.array(F.concat(F.lit("a:"), F.lower(F.col(account)))))
    return F.array_distinct(F.concat(words(description, "d:"), whole, words(account, "w:")))


def line_labels(tagged: DataFrame, *keep: str) -> DataFrame:
    """Lines with exactly one tag piece whose category is known: (line_id, label)."""
    return (
        tagged.groupBy("line_id")
        .agg(F.count("*").alias("pieces"), F.first("category").alias("label"), *[F.first(c).alias(c) for c in keep])
        .where((F.col("pieces") == 1) & (F.col("label") != F.lit(UNCATEGORIZED)))
        .drop("pieces")
    )


def held_out(line_id: str = "line_id", every: int = 5) -> Column:
    """Lines kept out of training for evaluation: line ids divisible by ``every``."""
    return (F.col(line_id) % F.lit(every)) == 0


def train(labelled: DataFrame, smoothing: float = 1.0) -> PipelineModel:
    """Fit on rows with description, account_name and label."""
    labels = StringIndexer(inputCol="label", outputCol="_label", stringOrderType="alphabetAsc")
    labels_model = labels.fit(labelled)
    stages = [
        HashingTF(inputCol="_tokens", outputCol="_features", numFeatures=FEATURES, binary=True),
        NaiveBayes(featuresCol="_features", labelCol="_label", predictionCol="_prediction",
                   rawPredictionCol="_raw", probabilityCol="_probability", smoothing=smoothing),
        IndexToString(inputCol="_prediction", outputCol="predicted", labels=labels_model.labels),
    ]
    return Pipeline(stages=stages).fit(labels_model.transform(labelled.withColumn("_tokens", text_tokens())))


def predict(lines: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``predicted``, the likeliest category; it depends on the texts only."""
    return model.transform(lines.withColumn("_tokens", text_tokens())).select(*lines.columns, "predicted")


def guess_by_account(labelled: DataFrame, min_lines: int = 20) -> tuple[DataFrame, DataFrame]:
    """The plain guess that the model is measured against: the most frequent
    label of each account name with at least ``min_lines`` labelled lines, and
    the most frequent label overall.  Ties go to the smaller label."""
    most = F.min_by("label", F.struct(-F.col("n"), F.col("label"))).alias("guess")
    counts = labelled.groupBy("account_name", "label").agg(F.count("*").alias("n"))
    by_account = counts.where(F.col("account_name").isNotNull()).groupBy("account_name").agg(
        most, F.sum("n").alias("lines")).where(F.col("lines") >= min_lines).drop("lines")
    return by_account, counts.groupBy("label").agg(F.sum("n").alias("n")).agg(most)


def accuracy_against_guess(evaluation: DataFrame, training: DataFrame) -> DataFrame:
    """One row: accuracy of ``predicted`` and of the plain guess on labelled rows."""
    by_account, overall = guess_by_account(training)
    guess = F.coalesce(F.col("guess"), overall.scalar())
    return evaluation.join(by_account, "account_name", "left").agg(
        F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("model_accuracy"),
        F.avg((guess == F.col("label")).cast("double")).alias("guess_accuracy"),
    )


def suggest_rule_categories(tagged: DataFrame) -> DataFrame:
    """A category for each keyword that has none, by votes of its accounts.

    ``tagged`` are tag pieces with account_name.  A keyword's accounts are the
    (username, account_name) pairs with a line carrying it; each piece with a
    known category on those accounts is one vote.  Votes are summed per
    account before they meet the keywords.
    """
    account = ["username", "account_name"]
    pieces = tagged.where(F.col("account_name").isNotNull())
    known = F.col("category") != F.lit(UNCATEGORIZED)
    votes = pieces.where(known).groupBy(*account, "category").agg(F.count("*").alias("votes"))
    keywords = pieces.where(~known & (F.col("tag") != F.lit(""))).select("tag", *account).distinct()
    accounts = keywords.groupBy("tag").agg(F.count("*").alias("accounts"))
    per_category = keywords.join(votes, account).groupBy("tag", "category").agg(F.sum("votes").alias("votes"))
    most = F.max("votes")
    return (
        per_category.groupBy("tag")
        .agg(F.min_by("category", F.struct(-F.col("votes"), F.col("category"))).alias("suggested_category"),
             most.alias("votes"), (most / F.sum("votes")).cast("double").alias("share"))
        .join(accounts, "tag")
        .select("tag", "suggested_category", "accounts", "votes", "share")
    )
