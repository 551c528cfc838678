"""Boilerplate lines that many sites share.

How far a line spreads is the number of distinct sites it stands on.  A
HyperLogLog sketch of the sites is kept per line hash; sketches merge like
sums, so a line on a third of all pages costs one row per task.  Lines whose
estimate is near the threshold get an exact distinct count, the others are
clear.  A line that has spread to the threshold is boilerplate and is removed,
but for the document with the smallest ``doc_id``, so that nothing is lost
altogether when whole documents were copied between sites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.columns import let, spare_name
from ledgerlens.llm.staging import checkpointed

WHITE_SPACE = " \t\x0b\f\r"
SKETCH_BITS = 10  # sketches of 1024 registers: a standard error of about 3 %
DEALS = 16  # tasks that share the rows of one line when its sites are counted exactly
NEAR = 1.25  # estimates within this factor of the threshold are counted exactly


def _keyed_lines(docs: DataFrame) -> DataFrame:
    """Every line that isn't blank: ``line`` is a pair of 64-bit hashes of it without outer white space."""
    lines = docs.select("doc_id", "source", F.posexplode(F.split("text", "\n", -1)).alias("at", "raw"))
    bare = lines.select("doc_id", "source", "at", F.btrim("raw", F.lit(WHITE_SPACE)).alias("bare")).where(F.col("bare") != "")
    return bare.select("doc_id", "source", "at", F.struct(
        F.xxhash64("bare").alias("a"), F.xxhash64(F.lit(1), F.col("bare")).alias("b")).alias("line"))


def widespread_lines(docs: DataFrame, min_sites: int) -> DataFrame:
    """Lines on at least ``min_sites`` distinct ``source`` values.

    Returns ``line`` (the hash pair) and ``keeper``, the smallest ``doc_id``
    that has it.  Blank lines are never boilerplate; a null source is no site.
    """
    lines = _keyed_lines(docs)
    spread = lines.groupBy("line").agg(
        F.count("source").alias("places"),
        F.min("doc_id").alias("keeper"),
        F.hll_sketch_estimate(F.hll_sketch_agg("source", F.lit(SKETCH_BITS))).alias("sites"),
    ).where((F.col("places") >= min_sites) & (F.col("sites") >= min_sites / NEAR))
    spread = checkpointed(spread)
    clear = spread.where(F.col("sites") > min_sites * NEAR).select("line", "keeper")
    near = spread.where(F.col("sites") <= min_sites * NEAR).select("line", "keeper")
    # A line can stand on a third of all pages of a few sites, so its rows are dealt to several tasks.
    dealt = lines.withColumn("deal", F.pmod(F.xxhash64("doc_id"), F.lit(DEALS)))
    near = near.withColumn("deal", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(DEALS - 1).cast("long"))))
    exact = (
        dealt.join(near, ["line", "deal"]).select("line", "keeper", "source").distinct()
        .groupBy("line", "keeper").agg(F.count("source").alias("sites"))
        .where(F.col("sites") >= min_sites).select("line", "keeper")
    )
    return clear.union(exact)


def remove_boilerplate(docs: DataFrame, min_sites: int = 10, removed: str = "removed_lines") -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``; column ``removed`` says how many.

    ``docs`` needs ``doc_id``, ``text`` and ``source``.  All columns are
    returned, with one row for each input row and the other lines in their
    order, so a document may end up empty.  A null text stays null.  Rows
    without a ``doc_id`` are left as they are.  Of rows that share a ``doc_id``
    each loses the lines found at the places of any of them, which is right for
    repeated rows.
    """
    hits = (
        _keyed_lines(docs).join(widespread_lines(docs, min_sites), "line")
        .where(F.col("doc_id") != F.col("keeper"))
        .groupBy("doc_id").agg(F.collect_set("at").alias(spare_name(docs, "places")))
    )
    places = F.col(hits.columns[1])
    left = let(F.split("text", "\n", -1), lambda lines: F.array_join(
        F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), places), lambda at: lines[at]), "\n"))
    joined = docs.join(hits, "doc_id", "left")
    kept = [F.when(places.isNotNull() & F.col("text").isNotNull(), left).otherwise(F.col("text")).alias("text")
            if name == "text" else F.col(f"`{name}`") for name in docs.columns if name != removed]
    return joined.select(*kept, F.coalesce(F.size(places), F.lit(0)).cast("long").alias(removed))
