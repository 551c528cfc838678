"""How far the sources of each language differ in the words they use.

Every source has a segment tree over the terms of its language: leaves hold
the term counts, and subtrees with equal counts are one shared node.  Two
sources are compared by walking both trees at once, and a pair of nodes that
comes up again is priced only once.  Terms are dealt over buckets, each with
its own part of all trees, so that large vocabularies are spread over tasks;
the prices of the buckets add up.

All arithmetic is on whole numbers.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.staging import checkpointed

TERM = re.compile(rb"[a-z\x80-\xff]+")  # in UTF-8 with A-Z in lower case
PART_BYTES = 1 << 22  # a very long text is cut between terms, to bound memory
HELD_TERMS = 500_000  # terms a task counts before it sends them on
BROADCAST_LANGS = 100_000  # languages, of a few numbers each, that are sent to every executor
CELLS = 1 << 18  # counts, sources times terms, in one bucket
MISSING = -1  # leaf of a place without a term


def _terms(data: bytes) -> Iterator[list[bytes]]:
    """Terms of a text, part by part."""
    start = 0
    while len(data) - start > PART_BYTES:
        cut = re.compile(rb"[^A-Za-z\x80-\xff]").search(data, start + PART_BYTES)
        if not cut:
            break
        yield TERM.findall(data[start:cut.start()].lower())
        start = cut.start()
    yield TERM.findall(data[start:].lower())


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source; a null term stands for the source itself."""
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def send() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs) in counts.items():
            terms = [None, *(term.decode("utf-8", "replace") for term in n)]
            yield pa.record_batch([
                pa.array([lang] * len(terms)), pa.array([source] * len(terms)), pa.array(terms, pa.string()),
                pa.array([0, *n.values()], pa.int64()), pa.array([0, *map(docs.__getitem__, n)], pa.int64()),
            ], ["lang", "source", "term", "n", "docs"])
        counts.clear()

    for batch in batches:
        for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            n, docs = counts.setdefault((lang, source), (Counter(), Counter()))
            seen: set[bytes] = set()
            for terms in _terms(text.as_py()):
                n.update(terms)
                seen.update(terms)
            docs.update(seen)
        if sum(len(n) for n, _ in counts.values()) > HELD_TERMS:
            yield from send()
    yield from send()


def share(count: np.ndarray, total: np.ndarray | int, terms: int) -> np.ndarray:
    """1 + floor(10^9 (count + 1) / (total + terms)), by long division so that nothing overflows."""
    whole, rest, by = np.int64(0), count + 1, total + terms
    for _ in range(3):
        rest = rest * 1000
        whole, rest = whole * 1000 + rest // by, rest % by
    return whole + 1


def excess(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


class CountTrees:
    """Segment trees over the same terms, one a row of ``counts``; equal subtrees of one height are one node."""

    def __init__(self, counts: np.ndarray):
        width = 1 << max(counts.shape[1] - 1, 0).bit_length()
        padded = np.full((len(counts), width), MISSING, np.int64)
        padded[:, :counts.shape[1]] = counts
        self.leaves, nodes = np.unique(padded, return_inverse=True)
        nodes = nodes.reshape(padded.shape)
        self.children: list[tuple[np.ndarray, np.ndarray]] = []  # from the lowest level up
        while nodes.shape[1] > 1:
            base = int(nodes.max()) + 1
            pairs, above = np.unique(nodes[:, ::2] * base + nodes[:, 1::2], return_inverse=True)
            self.children.append((pairs // base, pairs % base))
            nodes = above.reshape(len(counts), -1)
        self.roots = nodes[:, 0]

    def prices(self, one: int, others: np.ndarray, totals: np.ndarray, terms: int) -> np.ndarray:
        """Summed excess of tree ``one`` over each of ``others``."""
        tree, a, b = np.arange(len(others)), np.full(len(others), self.roots[one]), self.roots[others]
        ways = []
        for left, right in reversed(self.children):
            tree = np.concatenate((tree, tree))
            a, b = np.concatenate((left[a], right[a])), np.concatenate((left[b], right[b]))
            base = int(max(a.max(), b.max())) + 1
            met, way = np.unique((tree * base + a) * base + b, return_inverse=True)
            tree, a, b = met // base // base, met // base % base, met % base
            ways.append(way)
        mine, theirs = self.leaves[a], self.leaves[b]
        here = mine != MISSING
        price = np.zeros(len(tree), np.int64)
        price[here] = excess(share(mine[here], totals[one], terms), share(theirs[here], totals[others][tree[here]], terms))
        for way in reversed(ways):
            price = price[way].reshape(2, -1).sum(axis=0)
        return price


def _compare(bucket: pa.Table, top_terms: int) -> pa.Table:
    """Prices between all sources of a language, and against the language, over the terms of one bucket."""
    markers = bucket.filter(pc.is_null(bucket.column("term")))
    counted = bucket.filter(pc.is_valid(bucket.column("term")))
    lang, all_terms, lang_total = (markers.column(name)[0].as_py() for name in ("lang", "lang_terms", "lang_total"))
    sources = markers.column("source").combine_chunks()
    terms = counted.column("term").unique().cast(pa.binary())
    terms = terms.take(pc.sort_indices(terms)).cast(pa.string())
    rows = pc.index_in(counted.column("source"), sources).to_numpy()
    columns = pc.index_in(counted.column("term"), terms).to_numpy()
    counts = np.zeros((len(sources) + 1, len(terms)), np.int64)
    counts[rows, columns] = counted.column("n").to_numpy()
    counts[-1] = counts.sum(axis=0)
    totals = np.append(markers.column("total").to_numpy(), lang_total)
    by_frequency = np.argsort(-counts[-1], kind="stable")  # rare terms side by side share most subtrees
    trees = CountTrees(counts[:-1, by_frequency])
    usual = share(counts[-1], lang_total, all_terms)

    found = []
    for k in range(len(sources)):
        others = np.delete(np.arange(len(sources)), k)
        if len(others):
            found.append((k, "pair", sources.take(pa.array(others)), trees.prices(k, others, totals, all_terms)))
        own = share(counts[k], totals[k], all_terms)
        above = np.flatnonzero((counts[k] > 0) & (own > usual))
        value = excess(own[above], usual[above])
        first = np.argsort(-value, kind="stable")[:top_terms]
        found.append((k, "term", terms.take(pa.array(above[first])), value[first]))
    return pa.table({
        "lang": pa.array([lang] * sum(len(value) for *_, value in found), pa.string()),
        "source": pa.array([sources[k].as_py() for k, _, _, value in found for _ in value], pa.string()),
        "part": pa.array([part for _, part, _, value in found for _ in value], pa.string()),
        "item": pa.concat_arrays([items for _, _, items, _ in found]),
        "value": np.concatenate([value for *_, value in found]),
    })


def source_divergence(docs: DataFrame, min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """Distances between the sources of each language, and the terms each source uses most above the language.

    ``docs`` needs ``text``, ``lang`` and ``source``; null reads as ''.  Terms
    are runs of letters and non-ASCII characters, A-Z in lower case, and count
    if at least ``min_docs`` documents of the language hold them; repeated
    rows are documents of their own.  With p and q the smoothed shares, per
    10^9, of a term in a source and in what it is compared with, a term adds
    (p - q)^2 / q, rounded down.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``:
    for part 'pair' every other source of the language, for part 'term' at most
    ``top_terms`` terms.  Ties are ranked by the item's bytes.  A language whose
    terms are all too rare has pairs of value 0; an empty table gives no rows.
    """
    texts = docs.select(*[F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source")],
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    counted = texts.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
    counted = counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    spread = F.sum("docs").over(Window.partitionBy("lang", "term"))
    kept = checkpointed(
        counted.withColumn("spread", spread).where(F.col("term").isNull() | (F.col("spread") >= min_docs))
        .select("lang", "source", "term", "n"))

    sources = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = sources.groupBy("lang").agg(F.sum("total").alias("lang_total"), F.count(F.lit(1)).alias("sources")).join(
        kept.groupBy("lang").agg(F.countDistinct("term").alias("lang_terms")), "lang")
    langs = langs.withColumn("buckets", F.greatest(F.ceil(F.col("lang_terms") * F.col("sources") / CELLS), F.lit(1)).cast("int"))
    langs = checkpointed(langs)
    if langs.count() <= BROADCAST_LANGS:  # or the join deals terms by language, and one language may hold most of them
        langs = F.broadcast(langs)
    markers = sources.join(langs, "lang").withColumn("bucket", F.explode(F.sequence(F.lit(0), F.col("buckets") - 1)))
    parts = kept.where(F.col("term").isNotNull()).join(langs, "lang").select(
        "lang", F.pmod(F.xxhash64("term"), "buckets").cast("int").alias("bucket"), "source", "term", "n")
    # Dealt anew, or the join by language would leave all buckets of one in the same task.
    compared = parts.unionByName(
        markers.select("lang", "bucket", "source", "total", "lang_total", "lang_terms"), allowMissingColumns=True,
    ).repartition("lang", "bucket").groupBy("lang", "bucket").applyInArrow(
        lambda bucket: _compare(bucket, top_terms), "lang string, source string, part string, item string, value long")
    compared = checkpointed(compared)

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    pairs = compared.where(F.col("part") == "pair").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    terms = compared.where(F.col("part") == "term").withColumn("rank", rank).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", rank).select(*columns).union(terms.select(*columns))
