"""Corpus operators applied to a folder of tables, one function per job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (
    byte_bpe, conversations, decontaminate, divergence, language, licenses, passages, pieces, quality_model, quality_rules,
    simhash, site_lines, whitening,
)
from ledgerlens.llm.columns import spare_name
from ledgerlens.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def multilingual_vocabulary() -> str:
    """Rank file of the multilingual byte-level vocabulary in the folder TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(_table(spark, data_dir, "documents"))


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode and decode every text; return counts and digests of both.

    ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas) and
    ``decoded_sha256`` (of the decoded bytes) per ``doc_id``.
    """
    encoded = byte_bpe.encode(docs.select("doc_id", "text"), vocabulary).drop("text")
    decoded = byte_bpe.decode(encoded, vocabulary)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level BPE token count and round-trip digests of every document."""
    return token_digests(_table(spark, data_dir, "documents"), multilingual_vocabulary())


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned quality score of every document, with the held-out ones marked."""
    return quality_model.score_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def remove_site_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without lines that at least ten sites share."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return site_lines.remove_boilerplate(docs)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand in benchmark items, and which items."""
    found = decontaminate.contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def filter_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and the verdict of the quality rules."""
    return quality_rules.judge(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, with the held-out ones marked."""
    return language.identify_documents(_table(spark, data_dir, "documents"))


def find_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document has as well."""
    return passages.repeated_passages(_table(spark, data_dir, "documents"))


def format_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximal logged conversations, rendered for chat training."""
    return conversations.render_conversations(_table(spark, data_dir, "conversations"))


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents, with coverage and place."""
    return licenses.license_notices(_table(spark, data_dir, "documents"))


def whitened_vectors(rows: DataFrame, vector: str, key: str, components: int = 8) -> DataFrame:
    """Whiten the vectors of column ``vector``; return one row per ``key`` and component.

    Entries are first made whole numbers.  With each value come the number of
    fitted vectors ``n``, the row's ``deviation`` from their mean, the
    component's share ``explained`` of all variance, and ``identity_error``,
    how far the whitened values are from having unit covariance.
    """
    whole = spare_name(rows, "whole")
    vectors = whitening.usable(rows, vector).select(key, whitening.whole_entries(vector).alias(whole))
    fitted = whitening.fit(vectors, whole, components)
    projected = whitening.project(vectors, whole, fitted)
    error = whitening.identity_error(projected, len(fitted.eigenvalues))
    shares = F.array(*[F.lit(float(value / fitted.total_variance)) for value in fitted.eigenvalues]).cast("array<double>")
    return projected.select(key, "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        key, (F.col("at") + 1).alias("component"), F.lit(fitted.count).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the eight leading principal components, with unit variance."""
    return whitened_vectors(_table(spark, data_dir, "embeddings"), "embedding", "vec_id")


def piece_digests(docs: DataFrame, model: str) -> DataFrame:
    """Encode and decode every text with a SentencePiece model; return counts and digests of both.

    ``n_tokens``, ``ids_sha256`` (of the ids as little-endian 32-bit numbers)
    and ``decoded_sha256`` (of the decoded text in UTF-8) per ``doc_id``.
    """
    encoded = pieces.encode(docs.select("doc_id", "text"), model, packed=True).drop("text")
    decoded = pieces.decode(encoded, model)
    return decoded.select(
        "doc_id", (F.octet_length("piece_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("piece_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def split_into_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece token count and round-trip digests of every document."""
    return piece_digests(_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def compare_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which words."""
    return divergence.source_divergence(_table(spark, data_dir, "documents"))
