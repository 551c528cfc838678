"""Dense numbering of a whole table in a given order, without one task
seeing all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.sources.warehouse import checkpoint_root

PLACE_BITS = 33  # of an id of monotonically_increasing_id, those that count the rows of a partition


def index_in_order(df: DataFrame, order: list[Column | str], out_col: str = "index") -> DataFrame:
    """Add ``out_col`` = 0, 1, 2, ... following ``order`` over the whole frame.

    The frame is range-partitioned on the order and each range sorted.  Spark's
    own row ids then hold a row's range and its place there, so nothing is
    shuffled again, and per-range row counts (one row per range) give the
    offsets.  The frame is checkpointed so that the ids stay the same between
    counting and numbering.  ``order`` must be a total order.
    """
    checkpoint_root(df.sparkSession)
    ranged = (
        df.repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
        .withColumns({"_range": F.shiftright("_id", PLACE_BITS), "_local": F.col("_id").bitwiseAND(F.lit(2**PLACE_BITS - 1))})
    )
    sizes = ranged.groupBy("_range").agg(F.count("*").alias("_n"))
    offsets = sizes.select(
        "_range",
        (F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")).alias("_offset"),
    )
    return (
        ranged.join(F.broadcast(offsets), "_range")
        .withColumn(out_col, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_id", "_range", "_local", "_offset")
    )
