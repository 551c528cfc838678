"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has one bit per bit position of its shingles'
hashes: the majority value.  Similar texts differ in few bits.  Two
fingerprints are linked when they differ in at most ``max_bits`` bits, and
linked documents form groups.

Candidates share some of ``blocks`` equal parts of the fingerprint: when at
most ``max_bits`` of the parts can hold a difference, the others agree, so
every link is found under one of the keys made of ``blocks - max_bits``
parts.  Within a key the comparison is bit-sliced: bit k of 64 fingerprints
stands in one machine word, distances are counted by carry-save addition over
those words, and a word is abandoned once all its 64 distances are too large.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import comparable_groups, connected_components
from ledgerlens.llm.staging import checkpointed

ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
PLANES_PER_CHECK = 8


def text_fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text, as an unsigned number (no words: 0)."""
    words = (text or b"").lower().split()  # bytes: only A-Z change, only ASCII white space splits
    if not words:
        return 0
    joined = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = [0, *(gaps + 1).tolist()]
    ends = [*gaps.tolist(), len(joined)][min(shingle_words, len(words)) - 1:]
    digest = xxhash.xxh64_intdigest
    ones, step = np.zeros(64, np.int64), 1 << 16
    for at in range(0, len(ends), step):
        hashes = np.fromiter(
            (digest(joined[s:e], 42) for s, e in zip(starts[at:at + step], ends[at:at + step])), np.uint64
        )
        places = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
        ones += (np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ BYTE_BITS).ravel()
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id``, ``simhash`` (the fingerprint as a signed long) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_fingerprint(x.as_py(), shingle_words) for x in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(np.array(found, np.uint64).view(np.int64))], ["doc_id", "simhash"])

    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, rows.select("doc_id", F.lit(0).cast("long").alias("simhash")).schema)


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Row k holds bit k of all ``values``, 64 to a word, with a spare word at the end."""
    width = (len(values) + 63) // 64 + 1
    bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.zeros((64, width * 8), np.uint8)
    packed = np.packbits(bits.T, axis=1, bitorder="little")
    planes[:, :packed.shape[1]] = packed
    return planes.view(np.uint64)


def _moved(planes: np.ndarray, by: int) -> np.ndarray:
    """``planes`` with the bit of value i + by in the place of value i."""
    words, bits = divmod(by, 64)
    out = np.zeros_like(planes)
    kept = planes[..., words:]
    out[..., :kept.shape[-1]] = kept >> np.uint64(bits)
    if bits:
        out[..., :kept.shape[-1] - 1] |= kept[..., 1:] << np.uint64(64 - bits)
    return out


def _packed(flags: np.ndarray, width: int) -> np.ndarray:
    out = np.zeros(width * 8, np.uint8)
    packed = np.packbits(flags, bitorder="little")
    out[:len(packed)] = packed
    return out.view(np.uint64)


def close_pairs(keys: np.ndarray, values: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions i, j of ``values`` that differ in at most ``max_bits`` bits and share a key.

    ``keys`` must be sorted.  All values are compared at once with those
    ``by`` places further on, for ``by`` from 1 to the largest group.
    """
    where = np.arange(len(keys))
    counter_bits = max_bits.bit_length()
    start = (1 << counter_bits) - 1 - max_bits  # so that the counter overflows past max_bits
    by, again = 1, 1
    planes = None
    while True:
        if by == again:  # keep only groups that still have pairs this far apart
            edges = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True]))) if len(keys) else np.zeros(1, int)
            sizes = np.diff(edges)
            kept = np.repeat(sizes > by, sizes)
            keys, values, where = keys[kept], values[kept], where[kept]
            if not len(keys):
                return
            planes, again = bit_planes(values), again * 2
        near = np.zeros(len(keys), bool)
        near[:-by] = keys[by:] == keys[:-by]
        if not near.any():
            return
        over = ~_packed(near, planes.shape[1])
        live = np.flatnonzero(over != ALL)
        over, other = over[live], _moved(planes, by)
        counter = [np.full(len(live), ALL if start >> k & 1 else 0, np.uint64) for k in range(counter_bits)]
        for plane in range(64):
            carry = planes[plane, live] ^ other[plane, live]
            for k in range(counter_bits):
                counter[k], carry = counter[k] ^ carry, counter[k] & carry
            over |= carry
            if plane % PLANES_PER_CHECK == PLANES_PER_CHECK - 1:
                left = over != ALL
                if not left.all():
                    live, over, counter = live[left], over[left], [c[left] for c in counter]
                    if not len(live):
                        break
        if len(live):
            hit = np.flatnonzero(np.unpackbits((~over).view(np.uint8), bitorder="little"))
            i = live[hit // 64] * 64 + hit % 64
            yield where[i], where[i + by]
        by += 1


def spanning_links(size: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> list[tuple[int, int]]:
    """Links that connect the same positions as ``pairs``, fewer than ``size``."""
    root = np.arange(size)
    links = []
    for i, j in pairs:
        apart = root[i] != root[j]
        if not apart.any():
            continue
        for a, b in zip(i[apart].tolist(), j[apart].tolist()):
            x, y = a, b
            while root[x] != x:
                x = root[x]
            while root[y] != y:
                y = root[y]
            if x != y:
                root[max(x, y)] = min(x, y)
                links.append((a, b))
        while (root[root] != root).any():
            root = root[root]
    return links


def link_fingerprints(values: DataFrame, max_bits: int, blocks: int, group_rows: int) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct ``simhash`` values within ``max_bits`` bits.

    Of the links within a key only a spanning forest is returned, never all
    pairs.  A key with more than ``group_rows`` values is cut into slices, and
    each pair of slices is compared on its own, so no task gets a whole hot key.
    """
    ends = [round(64 * k / blocks) for k in range(blocks + 1)]
    part = [((1 << ends[k + 1]) - (1 << ends[k])) for k in range(blocks)]
    masks = [sum(part[k] for k in chosen) for chosen in combinations(range(blocks), blocks - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = values.select(
        "simhash",
        F.explode(F.array(*[
            F.xxhash64(F.lit(k), F.col("simhash").bitwiseAND(F.lit(m).cast("long"))) for k, m in enumerate(signed)
        ])).alias("key"),
    )
    split = comparable_groups(keyed, "simhash", group_rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, found = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def linked(upto: int) -> pa.RecordBatch:
            value = found[:upto]
            links = np.array(spanning_links(upto, close_pairs(keys[:upto], value.view(np.uint64), max_bits)), np.int64).reshape(-1, 2)
            return pa.record_batch([pa.array(value[links[:, 0]]), pa.array(value[links[:, 1]])], ["a", "b"])

        for batch in batches:
            keys = np.concatenate((keys, batch.column(0).to_numpy()))
            found = np.concatenate((found, batch.column(1).to_numpy()))
            last = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if last >= 1 << 15:  # the last key may go on in the next batch
                yield linked(last)
                keys, found = keys[last:], found[last:]
        yield linked(len(keys))

    return (
        split.select("key", "simhash").repartition("key").sortWithinPartitions("key", "simhash")
        .mapInArrow(run, "a long, b long")
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, blocks: int = 6, group_rows: int = 4096,
) -> DataFrame:
    """Group the documents whose fingerprints are within ``max_bits`` bits of each other.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest ``doc_id`` that links lead to.  A null text
    counts as an empty one; texts without words have fingerprint zero and are
    linked like any other.  Repeated rows are returned as often as they come.  A
    null ``doc_id`` takes part in links but never names a group unless the
    group has no other.  More ``blocks`` make keys longer and groups smaller:
    six suit up to some billions of documents, each further one about 20 times
    as many.
    """
    marked = checkpointed(fingerprints(docs, shingle_words))
    first = marked.groupBy("simhash").agg(F.min("doc_id").alias("first_id"))
    links = link_fingerprints(first.select("simhash"), max_bits, blocks, group_rows)
    groups = connected_components(links)
    named = first.join(groups.withColumnRenamed("node", "simhash"), "simhash", "left")
    root = F.coalesce("component", "simhash")
    lowest = named.where(F.col("component").isNotNull()).groupBy("component").agg(F.min("first_id").alias("group_id"))
    named = named.join(lowest, "component", "left").select(
        F.col("simhash"), F.coalesce("group_id", "first_id").alias("component_id"))
    return marked.join(named, "simhash").select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, **parameters) -> DataFrame:
    """``docs`` without the documents that repeat another: the smallest ``doc_id`` of each group stays.

    Rows without a ``doc_id`` can't be told apart and all stay; rows with the
    same ``doc_id`` are one document, which stays or goes as a whole.
    """
    groups = near_duplicate_groups(docs, **parameters)
    kept = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    named = docs.join(kept, "doc_id", "left_semi").select(*docs.columns)
    return named.union(docs.where(F.col("doc_id").isNull()))
