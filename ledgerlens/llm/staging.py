"""Cutting lineage so that lost executors don't repeat whole jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlens.sources.warehouse import checkpoint_root


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once into the cluster's shared checkpoint folder."""
    checkpoint_root(df.sparkSession)  # sets a folder for local sessions without one
    return df.checkpoint()
