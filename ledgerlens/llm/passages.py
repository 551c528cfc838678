"""Passages that are repeated across documents, word for word or with small changes.

Word for word, a passage is found wherever it begins and however it is cut into
lines.  Every window of as many words as the shortest passage has belongs to the
smallest hash of the half-as-long word runs in it, its anchor.  Equal windows
have equal anchors, so an anchor in one document alone needs no comparison.  If
an anchor has the same windows around it everywhere, all of them are copies;
only elsewhere, as at the ends of a passage, windows are compared one by one.

With changes, passages are found by paragraph.  Paragraphs (lines) are compared by MinHash: the smallest values of many hash
functions over a paragraph's five-word shingles are cut into bands, and
paragraphs that agree in a band are candidates.  With 5 bands of 2, paragraphs
of similarity 0.8 meet with a probability of 99.4 %.  Candidates are verified by
the exact Jaccard similarity of their shingles and clustered by connected
components.  Of each cluster one paragraph is kept.  Repeated windows and
paragraphs that overlap or touch form the passages to remove.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.components import comparable_groups, connected_components
from ledgerlens.llm.hashing import mixed, piece_hashes
from ledgerlens.llm.quality_model import text_parts
from ledgerlens.llm.staging import checkpointed

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 5, 2
BROADCAST_ROWS = 4_000_000  # more candidates are joined by a shuffle
LINE_BREAK = 10
PARAGRAPH_BORDER = np.arange(256) == LINE_BREAK
ASCII_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
ODD = np.uint64(0x9E3779B97F4A7C15)


def text_words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and line of every word of the texts that begin at ``starts`` in ``data``."""
    blank = ASCII_SPACE[data]
    begins = np.append(True, blank[1:] != blank[:-1])
    begins[starts] = True
    at = np.flatnonzero(begins)
    word = piece_hashes(data, at)[~blank[at]]
    at = at[~blank[at]]
    text = np.searchsorted(starts, at, side="right") - 1
    breaks = np.append(0, np.cumsum(data == LINE_BREAK))
    return word, text, breaks[at] - breaks[starts][text]


def lower_case(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words, put together from runs of 1, 2, 4, ... words."""
    count = max(len(words) - size + 1, 0)
    out, done, width, power = np.zeros(count, np.uint64), 0, 1, words
    while count:
        if size & width:
            out = mixed(out * ODD + power[done:done + count])
            done += width
        if done == size:
            break
        power = mixed(power[:-width] * ODD + power[width:])
        width *= 2
    return out


def lowest_of_each(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every ``size`` neighbouring values."""
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return np.minimum(values[:len(values) - rest], values[rest:])


def anchored_windows(docs: DataFrame, size: int, whole: bool) -> DataFrame:
    """Neighbouring windows of ``size`` words with the same anchor: ``anchor``, ``doc_id``, ``around``.

    ``around`` is a hash of the windows.  If ``whole``, there are instead
    ``first_word`` (of the first window, from 0 in the text), and of each window
    its hash in ``windows`` and the lines in which it begins and ends in
    ``first_lines`` and ``last_lines``.
    """
    part = max(size // 2, 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(1)
            sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
            kept, done, lines, before = None, 0, 0, 0  # last words of a long text so far; its bytes, lines and words
            for rows, data, starts in text_parts(column, sizes, ASCII_SPACE):
                word, text, line = text_words(lower_case(data), starts)
                long = len(data) < sizes[rows[0]]
                if long:
                    line = line + lines
                    if kept:
                        word, line = np.append(kept[0], word), np.append(kept[1], line)
                        text = np.zeros(len(word), np.int64)
                    skipped = before
                    done += len(data)
                    lines += int((data == LINE_BREAK).sum())
                    rest = min(size - 1, len(word))
                    kept, before = (word[len(word) - rest:], line[len(line) - rest:]), before + len(word) - rest
                    if done == sizes[rows[0]]:
                        kept, done, lines, before = None, 0, 0, 0
                else:
                    skipped = 0
                if len(word) < size:
                    continue
                anchors = lowest_of_each(run_hashes(word, part), size - part + 1)
                inside = np.flatnonzero(text[size - 1:] == text[:len(text) - size + 1])
                anchors, text_of = anchors[inside], text[inside]
                first = np.flatnonzero(np.append(True, (anchors[1:] != anchors[:-1]) | (text_of[1:] != text_of[:-1]))[:len(inside)])
                columns = [pa.array(anchors[first].view(np.int64)), batch.column(0).take(pa.array(rows[text_of[first]]))]
                windows = run_hashes(word, size)[inside]
                if whole:
                    counts = np.diff(first, append=len(inside))
                    place = inside[first] - np.searchsorted(text, text_of[first]) + skipped
                    columns += [pa.array(place), _lists(windows.view(np.int64), counts),
                                *(_lists(line[at].astype(np.int32), counts) for at in (inside, inside + size - 1))]
                elif len(first):
                    columns.append(pa.array(np.add.reduceat(mixed(windows), first).view(np.int64)))
                else:
                    continue
                yield pa.record_batch(columns, names)

    names = ["anchor", "doc_id", *(["first_word", "windows", "first_lines", "last_lines"] if whole else ["around"])]
    rows = docs.select("doc_id", F.col("text").cast("binary"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    more = "first_word long, windows array<long>, first_lines array<int>, last_lines array<int>" if whole else "around long"
    return rows.mapInArrow(run, f"anchor long, doc_id {kind}, {more}")


def repeated_windows(docs: DataFrame, size: int) -> DataFrame:
    """Runs of ``size`` or more words that a document with a smaller ``doc_id`` has as well.

    Returns ``doc_id``, ``first_word``, ``end_word``, ``first_line``, ``last_line``
    and ``kept_doc_id``, the smallest that has the run.
    """
    low, high = F.min("doc_id").alias("kept_doc_id"), F.max("doc_id").alias("high")
    in_several = F.col("kept_doc_id") < F.col("high")
    anchors = checkpointed(
        anchored_windows(docs, size, False).groupBy("anchor")
        .agg(low, high, (F.min("around") == F.max("around")).alias("alike")).where(in_several).drop("high"))
    if anchors.count() <= BROADCAST_ROWS:
        anchors = F.broadcast(anchors)
    compared = F.when(~F.col("alike"), F.arrays_zip("windows", "first_lines", "last_lines"))
    near = checkpointed(
        anchored_windows(docs, size, True).join(anchors, "anchor")
        .where(~F.col("alike") | (F.col("kept_doc_id") < F.col("doc_id")))
        .select("doc_id", "first_word", (F.col("first_word") + F.size("windows") + size - 1).alias("end_word"),
                F.get("first_lines", F.lit(0)).alias("first_line"), F.element_at("last_lines", -1).alias("last_line"),
                "kept_doc_id", compared.alias("compared")))
    alike = near.where(F.col("compared").isNull()).drop("compared")
    windows = near.select("doc_id", "first_word", F.posexplode("compared").alias("place", "at")).select(
        "doc_id", (F.col("first_word") + F.col("place")).alias("first_word"), F.col("at.windows").alias("window"),
        F.col("at.first_lines").alias("first_line"), F.col("at.last_lines").alias("last_line"))
    first = windows.groupBy("window").agg(low, high).where(in_several).drop("high")
    return windows.join(first, "window").where(F.col("kept_doc_id") < F.col("doc_id")).select(
        "doc_id", "first_word", (F.col("first_word") + size).alias("end_word"), "first_line", "last_line", "kept_doc_id",
    ).unionByName(alike)


def paragraph_sketches(data: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
    """Paragraphs with words of the texts that begin at ``starts`` in ``data`` (bytes, A-Z in lower case).

    ``text``, ``line`` and ``first_word``: where each stands; ``words``: how many it has;
    ``paragraph``: a hash of its words.  ``shingles`` are the hashes of its word
    runs, ``sizes`` how many each paragraph has, and ``bands`` its band keys.
    A paragraph of fewer than five words has neither.
    """
    word, text, line = text_words(data, starts)
    first = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (line[1:] != line[:-1]))) if len(word) else np.zeros(0, np.int64)
    words = np.diff(first, append=len(word))
    place = np.arange(len(word)) - np.repeat(first, words)
    paragraph = np.add.reduceat(mixed(word + place.astype(np.uint64) * ODD), first) if len(first) else np.zeros(0, np.uint64)
    runs = np.zeros(max(len(word) - SHINGLE_WORDS + 1, 0), np.uint64)
    for k in range(SHINGLE_WORDS):
        runs = runs * ODD + word[k:k + len(runs)]
    room = np.repeat(words, words)[:len(runs)] - place[:len(runs)] >= SHINGLE_WORDS
    shingles = mixed(runs[room])
    sizes = np.maximum(words - SHINGLE_WORDS + 1, 0)
    long = np.flatnonzero(sizes)
    bands = np.zeros((len(long), BANDS), np.uint64)
    if len(long):
        heads = (np.cumsum(sizes) - sizes)[long]
        for number in range(BANDS * BAND_ROWS):
            factor = mixed(np.array([number + 1], np.uint64) * ODD)[0] | np.uint64(1)
            lowest = np.minimum.reduceat(shingles * factor ^ shingles >> np.uint64(29), heads)
            band = number // BAND_ROWS
            bands[:, band] = mixed(bands[:, band] + lowest + np.uint64(band))
    return {"text": text[first], "line": line[first], "first_word": first - np.searchsorted(text, text[first]), "words": words,
            "paragraph": paragraph, "shingles": shingles, "sizes": sizes, "bands": bands}


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.array(values))


def paragraphs(docs: DataFrame) -> DataFrame:
    """Every paragraph with a word: ``doc_id``, ``line``, ``first_word``, ``words``, ``paragraph``, ``shingles``, ``bands``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(1)
            sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
            lines, before = np.zeros((2, len(sizes)), np.int64)  # lines and words of a long text in the parts before
            for rows, data, starts in text_parts(column, sizes, PARAGRAPH_BORDER):
                found = paragraph_sketches(lower_case(data), starts)
                row = rows[found["text"]]
                yield pa.record_batch([
                    batch.column(0).take(pa.array(row)), pa.array(found["line"] + lines[row]),
                    pa.array(found["first_word"] + before[row]), pa.array(found["words"]),
                    pa.array(found["paragraph"].view(np.int64)),
                    _lists(found["shingles"].astype(np.uint32).view(np.int32), found["sizes"]),
                    _lists(found["bands"].ravel().view(np.int64), np.where(found["sizes"] > 0, BANDS, 0)),
                ], ["doc_id", "line", "first_word", "words", "paragraph", "shingles", "bands"])
                if len(rows) == 1:
                    lines[rows] += int((data == LINE_BREAK).sum())
                    before[rows] += int(found["words"].sum())

    rows = docs.select("doc_id", F.col("text").cast("binary"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        run, f"doc_id {kind}, line long, first_word long, words long, paragraph long, shingles array<int>, bands array<long>")


def similar_links(sets: list[frozenset], similarity: float) -> list[tuple[int, int]]:
    """Links that connect the sets of at least this Jaccard similarity, fewer than there are sets.

    Each set is compared with the members of every cluster until one is similar.
    """
    clusters: list[list[int]] = []
    links = []
    for new, one in enumerate(sets):
        joined = [new]
        apart = []
        for cluster in clusters:
            for member in cluster:
                other = sets[member]
                if min(len(one), len(other)) >= similarity * max(len(one), len(other)):
                    common = len(one & other)
                    if common >= similarity * (len(one) + len(other) - common):
                        links.append((member, new))
                        joined += cluster
                        break
            else:
                apart.append(cluster)
        clusters = [*apart, joined]
    return links


def link_paragraphs(found: DataFrame, similarity: float, group_rows: int) -> DataFrame:
    """Links ``a``, ``b`` between different paragraphs of at least this similarity."""
    long = found.where(F.size("bands") > 0)
    distinct = long.groupBy("paragraph").agg(F.first("bands").alias("bands"))
    keyed = distinct.select(F.explode("bands").alias("key"), "paragraph")
    meeting = checkpointed(comparable_groups(keyed, "paragraph", group_rows))
    wanted = meeting.select("paragraph").distinct()
    if meeting.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    shingles = long.join(wanted, "paragraph", "left_semi").groupBy("paragraph").agg(F.first("shingles").alias("shingles"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, sets = None, [], []

        def linked() -> pa.RecordBatch:
            links = similar_links(sets, similarity)
            return pa.record_batch([
                pa.array([ids[a] for a, _ in links], pa.int64()), pa.array([ids[b] for _, b in links], pa.int64())], ["a", "b"])

        for batch in batches:
            for next_key, paragraph, values in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                if next_key != key:
                    if len(ids) > 1:
                        yield linked()
                    key, ids, sets = next_key, [], []
                ids.append(paragraph)
                sets.append(frozenset(values.values.to_numpy().tolist()))
        if len(ids) > 1:
            yield linked()

    rows = meeting.join(shingles, "paragraph").select("key", "paragraph", "shingles")
    return rows.repartition("key").sortWithinPartitions("key", "paragraph").mapInArrow(run, "a long, b long")


def repeated_passages(
    docs: DataFrame, min_words: int = 50, similarity: float = 0.8, group_rows: int = 2048,
) -> DataFrame:
    """Passages of at least ``min_words`` words that earlier documents have as well.

    A passage is a run of words that are each in a copy: ``min_words`` or more
    words that another document has in the same order, wherever its lines end,
    or a paragraph that is like one of another document, at the given Jaccard
    similarity of five-word shingles; paragraphs of fewer than five words must
    be equal.  The copy in the document with the smallest ``doc_id`` is kept.
    Returns one row per passage to remove: ``doc_id``, ``first_line``,
    ``last_line`` (from 0), ``n_words``, ``kept_doc_ids``, the first documents
    with a copy, and ``first_word``, the number of words before the passage.
    Words are parted by ASCII white space; A-Z equal a-z.  Null and empty texts
    have no passages; rows without a ``doc_id`` are ignored.
    """
    docs = docs.where(F.col("doc_id").isNotNull())
    windows = checkpointed(repeated_windows(docs, min_words))
    found = checkpointed(paragraphs(docs))
    clusters = connected_components(link_paragraphs(found, similarity, group_rows)).withColumnRenamed("node", "paragraph")
    first = found.groupBy("paragraph").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    named = first.join(clusters, "paragraph", "left").withColumn("cluster", F.coalesce("component", "paragraph"))
    kept = named.groupBy("cluster").agg(F.min("low").alias("kept_doc_id"), F.max("high").alias("high"))
    repeated = named.join(kept.where(F.col("kept_doc_id") < F.col("high")).drop("high"), "cluster").select("paragraph", "kept_doc_id")
    lines = found.select("doc_id", "line", "first_word", "words", "paragraph").join(repeated, "paragraph")
    copies = lines.where(F.col("kept_doc_id") < F.col("doc_id")).select(
        "doc_id", "first_word", (F.col("first_word") + F.col("words")).alias("end_word"),
        F.col("line").alias("first_line"), F.col("line").alias("last_line"), "kept_doc_id").unionByName(windows)
    before = Window.partitionBy("doc_id").orderBy("first_word", "end_word").rowsBetween(Window.unboundedPreceding, -1)
    in_order = Window.partitionBy("doc_id").orderBy("first_word", "end_word").rowsBetween(Window.unboundedPreceding, 0)
    apart = copies.withColumn("apart", F.coalesce(F.col("first_word") > F.max("end_word").over(before), F.lit(True)).cast("int"))
    return apart.withColumn("run", F.sum("apart").over(in_order)).groupBy("doc_id", "run").agg(
        F.min("first_line").alias("first_line"), F.max("last_line").alias("last_line"),
        (F.max("end_word") - F.min("first_word")).alias("n_words"),
        F.array_sort(F.collect_set("kept_doc_id")).alias("kept_doc_ids"), F.min("first_word").alias("first_word"),
    ).where(F.col("n_words") >= min_words).drop("run")
