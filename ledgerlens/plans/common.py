"""Inputs shared by many jobs, read with only the columns each needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.tagging import categorize, resolve_tag_rules
from ledgerlens.sources.budgets import load_budgets
from ledgerlens.sources.ledger import typed_ledger
from ledgerlens.sources.tables import read_table

__all__ = ["rules", "resolved_rules", "ledger", "tagged", "budgets", "cells", "read_table"]


def rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tag_rules")


def resolved_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolve_tag_rules(rules(spark, data_dir))


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_ledger(spark, data_dir)


def tagged(spark: SparkSession, data_dir: str, *keep: str, source: DataFrame | None = None) -> DataFrame:
    """Tag pieces of the typed ledger (or of ``source``), keeping ``keep``
    (default: username, year, month, date, amount)."""
    keep = keep or ("username", "year", "month", "date", "amount")
    base = source if source is not None else ledger(spark, data_dir)
    return categorize(base, resolved_rules(spark, data_dir), *keep)


def budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_budgets(spark, data_dir)


def cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stmt_cells",
                      "upload_id", "username", "file_name", "row_no",
                      "c0", "c1", "c2", "c3", "c4", "c5", "c6")
