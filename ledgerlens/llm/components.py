"""Groups of linked rows: finding what to compare, and connected components of the links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.staging import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (``a``, ``b``) to the smallest node it reaches.

    Alternates large-star and small-star steps: each node's larger neighbours,
    then its smaller ones, are hung onto the smallest node around it, until
    the links form stars.  The smallest neighbour is found by a partial
    aggregation and joined back, so a node with very many links is never
    gathered in one task.  The number of rounds grows with the logarithm of
    the longest chain.

    Returns ``node``, ``component``; self-links and repeats are harmless, and
    links with a null end are ignored.  No links give no rows.
    """
    stars = checkpointed(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("m"))
        .distinct()
    )
    state = _fingerprint(stars)
    while True:
        both = stars.select("v", "m").union(stars.select(F.col("m"), F.col("v"))).toDF("u", "w")
        stars = _hang(both, only_larger=True)
        stars = checkpointed(_hang(stars.toDF("u", "w"), only_larger=False))
        before, state = state, _fingerprint(stars)
        if state == before:
            break
    roots = stars.select(F.col("m").alias("node"), F.col("m").alias("component")).distinct()
    return stars.select(F.col("v").alias("node"), F.col("m").alias("component")).union(roots)


def _hang(pairs: DataFrame, only_larger: bool) -> DataFrame:
    """Link the neighbours ``w`` of each ``u`` to the smallest node around ``u``."""
    lowest = pairs.groupBy("u").agg(F.min("w").alias("low")).select("u", F.least("u", "low").alias("m"))
    joined = pairs.join(lowest, "u")
    if only_larger:
        hung = joined.where(F.col("w") > F.col("u")).select(F.col("w").alias("v"), "m")
    else:
        hung = joined.select(F.col("w").alias("v"), "m").union(lowest.select(F.col("u").alias("v"), "m"))
    return hung.where(F.col("v") != F.col("m")).distinct()


def _fingerprint(stars: DataFrame) -> tuple:
    total = F.sum(F.xxhash64("v", "m").cast("decimal(38,0)"))
    return tuple(stars.agg(F.count(F.lit(1)), total).first())


def comparable_groups(keyed: DataFrame, value: str, group_rows: int) -> DataFrame:
    """Regroup ``keyed`` (``key`` and distinct ``value``) so that every two values of a key still meet.

    Keys with a single value are left out.  A key with more than ``group_rows``
    values is cut into slices, and each pair of slices becomes a key of its own,
    so no task gets a whole hot key.
    """
    sizes = keyed.groupBy("key").count().where(F.col("count") > 1).select(
        "key", F.ceil(F.col("count") / group_rows).cast("int").alias("slices"))
    own = F.pmod(F.xxhash64(value), F.col("slices")).cast("int")
    return (
        keyed.join(sizes, "key").withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        .select(value, F.when(F.col("slices") == 1, F.col("key")).otherwise(
            F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))).alias("key"))
    )
