"""Jobs over the tag dictionary itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import tagging
from ledgerlens.plans import common


def resolve_tag_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.resolved_rules(spark, data_dir)


def tag_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return tagging.tag_vocabulary(common.rules(spark, data_dir))


def tag_rule_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tagging.tag_rule_conflicts(common.rules(spark, data_dir))
