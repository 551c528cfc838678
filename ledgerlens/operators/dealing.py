"""Dealing rows over tasks before steps that hold much more than they read."""

from __future__ import annotations

from pyspark.sql import DataFrame


def deal(rows: DataFrame, *keys: str) -> DataFrame:
    """Bring rows with equal ``keys`` together, in ``spark.sql.shuffle.partitions`` partitions.

    Spark merges shuffled partitions by their compressed size.  Where a task
    makes several rows of each, or sorts them, merged ones need much memory;
    partitions dealt out by number are left as they are.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(tasks, *keys)
