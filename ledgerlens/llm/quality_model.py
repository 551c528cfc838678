"""A learned quality score for documents.

Words and pairs of neighbouring words are hashed into a fixed number of
weights.  A logistic regression over their frequencies is trained by
follow-the-regularised-leader updates, and a text's score is the sparse dot
product of its frequencies with the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.columns import spare_name
from ledgerlens.llm.hashing import mixed, piece_hashes

BLANK, WORD, SIGN = range(3)
# Letters, digits and all bytes of non-ASCII characters form words; other visible characters form signs.
BYTE_KIND = np.array([
    BLANK if b <= 32 or b == 127 else WORD if b >= 128 or chr(b).isalnum() else SIGN for b in range(256)
], np.uint8)

WEIGHTS = 1 << 18
SCALE = 20.0  # frequencies are small; this brings them to the size that the updates suit
PART_BYTES = 4 << 20  # a longer text is scored in parts, so memory is bounded
ANY_BYTE = np.ones(256, bool)
NO_WORD = np.zeros(0, np.uint64)


def text_features(
    data: np.ndarray, starts: np.ndarray, before: np.ndarray = NO_WORD,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weight numbers of all words and word pairs, the text that each is in, and the last word's hash.

    Texts begin at ``starts`` in ``data`` (UTF-8 bytes); none may be empty.
    ``before`` is the last word of the part before, if the first text goes on
    from there.
    """
    kind = BYTE_KIND[data]
    begins = np.append(True, kind[1:] != kind[:-1])
    begins[starts] = True
    at = np.flatnonzero(begins)
    hashes = piece_hashes(data, at)
    kept = kind[at] != BLANK
    words = np.concatenate((before, hashes[kept]))
    text = np.append(np.zeros(len(before), np.int64), np.searchsorted(starts, at[kept], side="right") - 1)
    together = text[1:] == text[:-1]
    same = words[1:] == words[:-1]  # a repeated word is one feature, whichever word it is
    pairs = np.where(same, np.uint64(0), mixed(words[:-1] * np.uint64(3) + words[1:]))[together]
    numbers = np.concatenate((mixed(words[len(before):]), pairs)) % np.uint64(WEIGHTS)
    return numbers.astype(np.int64), np.concatenate((text[len(before):], text[1:][together])), words[-1:]


class FollowTheRegularisedLeader:
    """Logistic regression with per-coordinate FTRL-proximal updates."""

    def __init__(self, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.05, l2: float = 0.1):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros(WEIGHTS + 1), np.zeros(WEIGHTS + 1)  # the last is the constant term

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z = self.z[at]
        rate = (self.beta + np.sqrt(self.n[at])) / self.alpha + self.l2
        return -np.sign(z) * np.maximum(np.abs(z) - self.l1, 0) / rate

    def learn(self, at: np.ndarray, values: np.ndarray, label: int) -> None:
        """One update with a row whose weights ``at`` (distinct) have ``values``."""
        weights = self.weights(at)
        slope = (1 / (1 + np.exp(-np.clip(weights @ values, -35, 35))) - label) * values
        seen = self.n[at]
        self.z[at] += slope - (np.sqrt(seen + slope ** 2) - np.sqrt(seen)) / self.alpha * weights
        self.n[at] = seen + slope ** 2


def _frequencies(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(text, np.uint8)
    numbers = text_features(data, np.zeros(1, np.int64))[0] if len(data) else np.zeros(0, np.int64)
    at, counts = np.unique(numbers, return_counts=True)
    return np.append(at, WEIGHTS), np.append(SCALE * counts / max(len(numbers), 1), 1.0)


def train(examples: DataFrame, shards: int = 8, passes: int = 3) -> np.ndarray:
    """Weights learned from ``text`` and ``label`` (0 or 1) of ``examples``, which must be bounded.

    Each of ``shards`` tasks learns from its share of the rows, in an order
    that depends on the texts alone, and the weights are averaged.  Null texts
    count as empty.  Without any rows all weights are zero and every score is 0.5.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        if not rows:
            return
        model = FollowTheRegularisedLeader()
        for _ in range(passes):
            for _, text, label in rows:
                model.learn(*_frequencies(text), label)
        weights = np.append(model.weights(), 1.0)  # the last counts the tasks that learned
        used = np.flatnonzero(weights)
        yield pa.record_batch([pa.array(used), pa.array(weights[used])], ["at", "weight"])

    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = examples.select(F.xxhash64(text).alias("key"), text.alias("text"), F.col("label").cast("int"))
    found = rows.repartition(shards, "key").mapInArrow(run, "at long, weight double").groupBy("at").agg(F.sum("weight")).toPandas()
    weights = np.zeros(WEIGHTS + 2)
    weights[found.iloc[:, 0].to_numpy(np.int64)] = found.iloc[:, 1].to_numpy(np.float64)
    return weights[:-1] / max(weights[-1], 1)


def score(docs: DataFrame, weights: np.ndarray, to: str = "score") -> DataFrame:
    """Add column ``to``: the probability (0 to 1) that a text is of good quality.

    A null text counts as an empty one, for which only the constant term speaks.
    Texts beyond a few MB are read in parts, with the same result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    kept = docs.drop(to)
    names = [*kept.columns, to]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = shared.value
        for batch in batches:
            column = batch.column(batch.num_columns - 1)
            sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
            sums, counts = np.zeros(len(sizes)), np.zeros(len(sizes))
            row, word = -1, NO_WORD
            for rows, data, starts in text_parts(column, sizes, BYTE_KIND == BLANK):
                numbers, text, word = text_features(data, starts, word if rows[0] == row else NO_WORD)
                row = rows[-1]
                sums[rows] += np.bincount(text, weight[numbers], minlength=len(rows))
                counts[rows] += np.bincount(text, minlength=len(rows))
            margin = SCALE * sums / np.maximum(counts, 1) + weight[-1]
            yield pa.record_batch([*batch.columns[:-1], pa.array(1 / (1 + np.exp(-np.clip(margin, -35, 35))))], names)

    rows = docs.select(*[F.col(f"`{name}`") for name in kept.columns], F.col("text").cast("binary").alias(spare_name(docs, "bytes")))
    return rows.mapInArrow(run, kept.select("*", F.lit(0.0).alias(to)).schema)


def text_parts(
    column: pa.Array, sizes: np.ndarray, borders: np.ndarray = ANY_BYTE,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The non-empty texts of a binary column in parts of bounded size.

    Yields the row numbers of the texts in a part, their bytes one after
    another, and where each begins.  A text longer than a part comes alone, in
    several parts; each but the last ends with a byte that ``borders`` marks and
    is longer if need be.
    """
    filled = np.flatnonzero(sizes)
    ends = np.cumsum(sizes[filled], dtype=np.int64)
    at = 0
    while at < len(filled):
        done = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, done + PART_BYTES)))
        data = np.frombuffer(b"".join(column[int(row)].as_py() for row in filled[at:stop]), np.uint8)
        if stop > at + 1 or len(data) <= PART_BYTES:
            yield filled[at:stop], data, np.append(0, ends[at:stop - 1] - done)
        else:
            start = 0
            while start < len(data):
                end = _border(data, start + PART_BYTES, borders)
                yield filled[at:stop], data[start:end], np.zeros(1, np.int64)
                start = end
        at = stop


def _border(data: np.ndarray, at: int, borders: np.ndarray) -> int:
    """The first place from ``at`` on that comes right after a border, or the end."""
    while at < len(data):
        near = borders[data[at - 1:at - 1 + PART_BYTES]]
        if near.any():
            return at + int(near.argmax())
        at += PART_BYTES
    return len(data)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: the crc32 of its id, as text, leaves 1 when divided by 3."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def learn_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> np.ndarray:
    """Weights for the ``quality`` (0 or 1) that ``labels`` give to some of the ``docs``.

    Learns from about ``max_rows`` labels at most, chosen by a hash of the
    ``doc_id``; held-out documents and null labels are never learned.
    """
    known = labels.where(~held_out(F.col("doc_id")) & F.col("quality").isNotNull())
    share = max_rows / max(known.count(), 1)
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.lit(1_000_000 * share))
    chosen = F.broadcast(chosen.select("doc_id", F.col("quality").alias("label")))
    return train(docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "label"))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score all ``docs`` by a model of the ``quality`` that ``labels`` give to some.

    Returns one row per input row: ``doc_id``, ``held_out``, ``score`` and
    ``predicted`` (1 from a score of 0.5).
    """
    scored = score(docs.select("doc_id", "text"), learn_quality(docs, labels))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that score below 0.5; all columns stay."""
    to = spare_name(docs, "score")
    return score(docs, learn_quality(docs, labels), to).where(F.col(to) >= 0.5).drop(to)
