"""Benchmark passages inside training documents.

Every benchmark item is cut into windows of consecutive words, which are hashed
into a set that all executors hold.  Each window of a document is looked up
there, and the words themselves are compared before it counts as a hit.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.staging import checkpointed

# Words are runs of digits, ASCII letters and non-ASCII characters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words of a text with A-Z in lower case; none for a null text."""
    ascii_only = F.length(text) == F.octet_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), BETWEEN_WORDS), "")


def _window_key(at: Column, size: Column) -> Column:
    return F.xxhash64(F.slice("words", at + 1, size))


def benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Distinct windows of the items: ``key``, ``size``, ``window`` and the ``items`` that have it.

    An item of fewer words than a window is one window by itself; an item
    without words has none.
    """
    cut = benchmark.select(F.col("item_id").cast("string").alias("item"), words(F.col("text")).alias("words"))
    cut = cut.withColumn("size", F.least(F.size("words"), F.lit(window_words))).where(F.col("size") > 0)
    return (
        cut.select("item", "words", "size", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("size"))).alias("at"))
        .select("item", "size", _window_key(F.col("at"), F.col("size")).alias("key"), F.slice("words", F.col("at") + 1, F.col("size")).alias("window"))
        .groupBy("key", "size", "window").agg(F.collect_set("item").alias("items"))
    )


def contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, broadcast_bytes: int = 200_000_000,
) -> DataFrame:
    """How much of each document stands in benchmark items.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``; other columns are ignored.  Returns per ``doc_id``: ``n_words``,
    ``n_hit`` (words inside an occurrence of a benchmark window), ``items``
    (the sorted ids, as text, of items with occurring windows).  A null text has
    no words.  Rows that share a ``doc_id``, or have none, count as one document
    whose hits are taken together.  Windows of more than ``broadcast_bytes`` in
    all aren't sent to every executor but joined by a shuffle.
    """
    windows = checkpointed(benchmark_windows(benchmark, window_words))
    sizes = sorted(row[0] for row in windows.select("size").distinct().collect())  # at most window_words of them
    held = F.octet_length(F.array_join(F.concat("window", "items"), " ")) + 16 * (F.size("window") + F.size("items")) + 64
    broadcast = (windows.agg(F.sum(held.cast("long"))).first()[0] or 0) <= broadcast_bytes
    cut = docs.select("doc_id", words(F.col("text")).alias("words"))
    last = F.greatest(F.size("words") - F.lit(min(sizes, default=0)), F.lit(-1)) if sizes else F.lit(-1)
    placed = cut.select("doc_id", "words", F.explode(F.sequence(F.lit(-1), last)).alias("at"))
    if len(sizes) > 1:
        placed = placed.withColumn("size", F.explode(
            F.when(F.col("at") < 0, F.array(F.lit(0))).otherwise(F.array(*map(F.lit, sizes)))))
        placed = placed.where(F.col("at") + F.col("size") <= F.size("words"))
    else:
        placed = placed.withColumn("size", F.when(F.col("at") < 0, 0).otherwise(F.lit(max(sizes, default=0))))
    keyed = placed.withColumn("key", F.when(F.col("at") < 0, F.lit(0).cast("long")).otherwise(_window_key(F.col("at"), F.col("size"))))
    n_words = F.size("words").cast("long").alias("n_words")
    span = F.struct("at", (F.col("at") + F.col("d.size")).alias("end"))
    if broadcast:
        # Every document also has a window at -1 that always matches, so that documents without hits stay.
        always = windows.sparkSession.range(1).select(
            F.lit(0).cast("long").alias("key"), F.lit(0).alias("size"),
            F.array().cast("array<string>").alias("window"), F.array().cast("array<string>").alias("items"))
        same = (F.col("d.key") == F.col("w.key")) & (F.col("d.size") == F.col("w.size")) & (
            (F.col("at") < 0) | (F.slice("words", F.col("at") + 1, F.col("d.size")) == F.col("window")))
        hits = keyed.alias("d").join(F.broadcast(windows.union(always)).alias("w"), same).select(
            "doc_id", n_words, "items", F.when(F.col("at") >= 0, span).alias("span"))
    else:  # only the words of a window are shuffled, not its document's
        moved = keyed.where(F.col("at") >= 0).select(
            "doc_id", "at", "size", n_words, F.slice("words", F.col("at") + 1, F.col("size")).alias("window"))
        hits = moved.alias("d").join(windows.select("window", "items"), "window").select("doc_id", "n_words", "items", span.alias("span"))
        hits = hits.unionByName(cut.select("doc_id", n_words), allowMissingColumns=True)
    found = hits.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), F.collect_set("span").alias("spans"), F.collect_set("items").alias("items"))
    covered = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).alias("upto"), F.lit(0).cast("long").alias("total")),
        lambda seen, span: F.struct(
            F.greatest(seen["upto"], span["end"]).alias("upto"),
            (seen["total"] + F.greatest(span["end"] - F.greatest(seen["upto"], span["at"]), F.lit(0))).alias("total")),
        lambda seen: seen["total"])
    return found.select(
        "doc_id", "n_words", F.when(F.size("spans") > 0, covered).otherwise(F.lit(0).cast("long")).alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **parameters) -> DataFrame:
    """``docs`` without the documents that hold a benchmark window; rows without a ``doc_id`` stay."""
    hit = contamination(docs.where(F.col("doc_id").isNotNull()), benchmark, **parameters).where(F.col("n_hit") > 0)
    return docs.join(hit.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
