"""Language identification by prediction by partial matching.

For each language a tree of byte contexts, up to three bytes long, holds how
often each byte followed.  A byte seen after the longest known context costs
minus the logarithm of its share there; an unseen one costs an escape and is
looked up after the next shorter context.  The statistics don't change while
texts are scored, so a text's code length in a language is a sum over its
four-byte strings, and the language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.columns import spare_name
from ledgerlens.llm.quality_model import held_out, text_parts
from ledgerlens.llm.workers import worker_state

UNKNOWN = "und"  # the language code for undetermined
ORDER = 3  # longest context in bytes
START = 10  # a text begins as if after line breaks


def _strings(data: np.ndarray, starts: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
    """Each byte with the three before it, as a number; before a text's start there are line breaks.

    ``before`` are the last bytes of the part before, if the first text goes on
    from there.
    """
    if before is not None:
        return _strings(np.concatenate((before, data)), np.zeros(1, np.int64))[len(before):]
    out = data.astype(np.uint32)
    for back in range(1, ORDER + 1):
        before = np.full(len(data), START, np.uint32)
        before[back:] = data[:-back]
        for near in range(back):  # the first bytes of a text don't see the text before it
            at = starts + near
            before[at[at < len(data)]] = START
        out |= before << np.uint32(8 * back)
    return out


def _text_strings(column: pa.Array, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``_strings`` of all texts part by part, with the row numbers and starts of the texts."""
    row, tail = -1, None
    for rows, data, starts in text_parts(column, sizes):
        yield rows, _strings(data, starts, tail if rows[0] == row else None), starts
        row, tail = rows[-1], data[-ORDER:]


def context_counts(examples: DataFrame) -> pd.DataFrame:
    """How often each four-byte string (``code``) occurs in each ``lang`` of the bounded ``examples``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, column = np.array(batch.column(0).to_pylist(), object), batch.column(1)
            sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
            for language in set(languages):
                for _, strings, _ in _text_strings(column, np.where(languages == language, sizes, 0)):
                    codes, counts = np.unique(strings, return_counts=True)
                    yield pa.record_batch(
                        [pa.array([language] * len(codes)), pa.array(codes.astype(np.int64)), pa.array(counts)], ["lang", "code", "n"])

    rows = examples.select("lang", F.col("text").cast("binary"))
    return rows.mapInArrow(run, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n")).toPandas()


class CodeLengths:
    """Bits that the last byte of a four-byte string costs in each language.

    Only strings and contexts that occur in a language are stored, sorted, so
    the size grows with what was learned, not with languages times contexts.
    """

    def __init__(self, counts: pd.DataFrame):
        self.levels = {language: self._levels(rows["code"].to_numpy(np.uint32), rows["n"].to_numpy(np.float64))
                       for language, rows in sorted(counts.groupby("lang"))}
        self.languages = list(self.levels)

    @staticmethod
    def _levels(codes: np.ndarray, n: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For contexts of 0, 1, ... bytes: strings with their costs, and contexts with the cost of an escape."""
        levels = []
        for order in range(ORDER + 1):
            strings, string = np.unique(codes & np.uint32(256 ** (order + 1) - 1), return_inverse=True)
            contexts, context = np.unique(strings >> np.uint32(8), return_inverse=True)
            seen, kinds = np.bincount(string, n), np.bincount(context)
            room = np.bincount(context, seen) + kinds
            levels.append((strings, np.log2(room[context] / seen).astype(np.float32), contexts, np.log2(room / kinds).astype(np.float32)))
        return levels

    def of(self, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Code length of each text in each language, in bits; ``codes`` are the four-byte strings of the texts."""
        distinct, at = np.unique(codes, return_inverse=True)
        out = np.zeros((len(starts), len(self.languages)))
        for number, levels in enumerate(self.levels.values()):
            bits = np.full(len(distinct), 8, np.float32)  # without any context all 256 bytes cost the same
            for order, (strings, costs, contexts, escapes) in enumerate(levels):
                string = distinct & np.uint32(256 ** (order + 1) - 1)
                bits = _found(contexts, escapes, string >> np.uint32(8), np.float32(0)) + bits
                bits = _found(strings, costs, string, bits)
            out[:, number] = np.add.reduceat(bits[at], starts, dtype=np.float64)
        return out


def _found(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The value of each ``wanted`` among the sorted ``keys``, or ``other``."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], other)


def identify(docs: DataFrame, examples: DataFrame) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score`` to ``docs`` by their ``text``.

    ``examples`` (``lang``, ``text``) must be bounded; null languages are
    ignored.  The language is ``und``, with score 0, if the text is null or has
    no letter, or if there are no examples.  With equal code lengths the
    smaller name wins.  Columns already named so are replaced.
    """
    counts = context_counts(examples.where(F.col("lang").isNotNull()))
    shared = docs.sparkSession.sparkContext.broadcast(counts)
    key = f"code lengths {shared._jbroadcast.id() if shared._jbroadcast else id(shared)} {docs.sparkSession.sparkContext.applicationId}"
    kept = docs.drop("lang_pred", "score")
    names = [*kept.columns, "lang_pred", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = worker_state(key, lambda: CodeLengths(shared.value)) if len(shared.value) else None
        for batch in batches:
            column = batch.column(batch.num_columns - 1)
            sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
            best, sure = np.full(len(sizes), UNKNOWN, object), np.zeros(len(sizes))
            if model:
                bits = np.zeros((len(sizes), len(model.languages)))
                for rows, strings, starts in _text_strings(column, sizes):
                    bits[rows] += model.of(strings, starts)
                filled = sizes > 0  # texts without a letter come as empty ones
                shares = np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000))
                best[filled] = np.array(model.languages, object)[bits.argmin(1)][filled]
                sure[filled] = (shares.max(1) / shares.sum(1))[filled]
            yield pa.record_batch([*batch.columns[:-1], pa.array(best, pa.string()), pa.array(sure)], names)

    lettered = F.when(F.col("text").rlike(r"\p{L}"), F.col("text").cast("binary"))
    rows = docs.select(*[F.col(f"`{name}`") for name in kept.columns], lettered.alias(spare_name(docs, "bytes")))
    return rows.mapInArrow(run, kept.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema)


def sample_per_language(docs: DataFrame, per_language: int) -> DataFrame:
    """About ``per_language`` rows of each ``lang`` at most, chosen by a hash of the ``doc_id``."""
    sizes = docs.groupBy("lang").count()
    share: Column = F.lit(1_000_000.0) * per_language / F.col("count")
    return docs.join(F.broadcast(sizes), "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share).drop("count")


def identify_documents(docs: DataFrame, per_language: int = 400) -> DataFrame:
    """Predict the language of all ``docs`` from the ``lang`` that some carry.

    Learns from at most about ``per_language`` documents of each language;
    held-out ones (as in ``quality_model``) are never learned.  Returns one row
    per input row: ``doc_id``, ``held_out``, ``lang_pred``, ``score``.
    """
    known = docs.where(~held_out(F.col("doc_id")) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    examples = sample_per_language(known.select("doc_id", "lang", "text"), per_language)
    found = identify(docs.select("doc_id", "text"), examples.select("lang", "text"))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
