"""From raw documents to training tokens, in five stages.

Each stage takes what the one before it kept, stored as Parquet: low-quality
documents go, boilerplate lines go, one document of each near-duplicate group
stays, documents with benchmark passages go, and what is left is tokenized.

A null text counts as an empty one, repeated rows are near-duplicates of each
other, very long texts are read whole, and an empty table gives no rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import byte_bpe, decontaminate, quality_model, queries, simhash, site_lines
from ledgerlens.sources.tables import table_path
from ledgerlens.sources.warehouse import checkpoint_root


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the learned quality model accepts."""
    return quality_model.keep_good(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that many sites share; ``n_chars``, if there is one, follows the text."""
    cleaned = site_lines.remove_boilerplate(docs)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs, shingle_words=4, max_bits=4)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every remaining document, with its ``doc_id``, ``lang`` and ``source``."""
    return byte_bpe.encode(docs.select("doc_id", "lang", "source", "text"), queries.multilingual_vocabulary()).drop("text")


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_boilerplate),
    ("SimHash near-dedup", without_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("byte-level BPE", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; stages are stored in the shared checkpoint folder."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
