"""SentencePiece BPE encoding and decoding with a given model.

Spaces become the sign ``▁``, one more stands before each text, and the text
is cut into words between neighbouring characters that no piece of the
vocabulary holds side by side, since no merge can cross such a place.  All
words of a batch lie in one flat array of symbols and are merged in rounds:
every word finds the best rank among its pairs of neighbours, all words merge
their pairs of that rank at once, the leftmost first, and the array is
compacted, until no pair is in the vocabulary.

Words repeat, so each worker process remembers encoded ones by their hash.
"""

from __future__ import annotations

import codecs
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ledgerlens.llm.columns import spare_name
from ledgerlens.llm.hashing import mixed
from ledgerlens.llm.workers import worker_state

SPACE = "▁"
PLACES = 64  # longest word that is remembered, in characters
REMEMBERED = 1_000_000  # words a worker process remembers, about 50 MB
BATCH_CHARS = 1 << 19  # text encoded together
NO_PAIR = np.iinfo(np.int32).max


class PieceEncoder:
    """Encodes texts as the BPE model ``model`` does, without sampling."""

    def __init__(self, model: SentencePieceProcessor):
        probe = "ﬁ Ａ  b "
        if model.normalize(probe) != (SPACE + probe).replace(" ", SPACE):
            raise ValueError("only models that leave texts as they are and put a space before them are supported")
        self.ends = model.bos_id(), model.eos_id()
        count = model.get_piece_size()
        texts = [model.id_to_piece(k) for k in range(count)]
        plain = {
            text: k for k, text in enumerate(texts)
            if not (model.is_byte(k) or model.is_control(k) or model.is_unknown(k))
        }
        self.byte_ids = np.array([model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32)
        self.count = count

        # Characters that are no piece of their own get symbols behind the pieces.
        characters = sorted({c for text in plain for c in text})
        symbols = dict(plain)
        for c in characters:
            symbols.setdefault(c, len(texts) + len(symbols) - len(plain))
        self.loose = {k: c for c, k in symbols.items() if k >= count}
        self.kind = np.zeros(0x110000, np.uint16)  # 0: a character that no piece holds
        self.kind[[ord(c) for c in characters]] = np.arange(1, len(characters) + 1)
        self.symbol = np.array([-1, *(symbols[c] for c in characters)])
        width = len(characters) + 1
        self.neighbours = np.zeros((width, width), bool)
        for text in plain:
            kinds = self.kind[[ord(c) for c in text]]
            self.neighbours[kinds[:-1], kinds[1:]] = True

        _, ranks = np.unique([-model.get_score(k) for k in plain.values()], return_inverse=True)
        rank = dict(zip(plain.values(), ranks.tolist()))
        pairs = sorted(
            (symbols[text[:k]] << 32 | symbols[text[k:]], rank[joined], joined)
            for text, joined in plain.items() for k in range(1, len(text))
            if text[:k] in symbols and text[k:] in symbols
        )
        keys, pair_ranks, joined = zip(*pairs) if pairs else ((-1,), (NO_PAIR,), (0,))
        self.pair_keys = np.array(keys, np.int64)
        self.pair_ranks, self.pair_joined = np.array(pair_ranks, np.int32), np.array(joined, np.int32)
        # Ranks whose pieces can be merged on at the same or a better rank: then one merge may come before the next.
        self.sinking = np.zeros(len(plain) + 1, bool)
        for key, other, _ in pairs:
            for part in (key >> 32, key & 0xFFFFFFFF):
                if rank.get(part, -1) >= other:
                    self.sinking[rank[part]] = True
        self._forget()
        # A word's hash is the sum of the random numbers of its characters at their places.
        steps = np.arange(1, width * PLACES + 1, dtype=np.uint64)
        self.numbers = mixed(steps * np.uint64(0x9E3779B97F4A7C15))

        # Long runs of spaces fall into pieces of the longest run, which are cut off beforehand.
        self.space = self.kind[ord(SPACE)]
        self.run = max((len(text) for text in plain if not text.strip(SPACE)), default=0)
        if self.neighbours[:, self.space].sum() > 1:  # a piece holds a space behind another character
            self.run = 0
        if self.run:
            twice = np.full(2 * self.run, self.space)
            if self.merge(twice, np.array([0]))[0].tolist() != [plain[SPACE * self.run]] * 2:
                self.run = 0

    def _forget(self) -> None:
        """Known words: sorted hashes, and where the ids of each lie in ``known_ids``."""
        self.known = np.zeros(0, np.uint64)
        self.known_at = self.known_size = np.zeros(0, np.int64)
        self.known_ids = np.zeros(0, np.int32)

    def encode(self, text: str) -> list[int]:
        return self.encode_all([text])[0].tolist()

    def encode_all(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each between the begin and end ids, and how many each text has."""
        found, sizes = [], np.full(len(texts), 2)
        first, last = (np.array([k], np.int32) for k in self.ends)
        group, owners, held = [], [], 0

        def flush() -> None:
            nonlocal group, owners, held
            ids, counts = self._encode_parts(group)
            np.add.at(sizes, owners, counts)
            stops = np.cumsum(counts)
            for owner, start, stop, head, tail in zip(owners, stops - counts, stops, heads, tails):
                found.extend(([first] if head else []) + [ids[start:stop]] + ([last] if tail else []))
            group, owners, held = [], [], 0
            heads.clear(), tails.clear()

        heads, tails = [], []
        for owner, text in enumerate(texts):
            parts = list(self._parts((SPACE + text).replace(" ", SPACE))) if text else [""]
            for number, part in enumerate(parts):
                group.append(part)
                owners.append(owner)
                heads.append(number == 0)
                tails.append(number == len(parts) - 1)
                held += len(part)
                if held > BATCH_CHARS:
                    flush()
        if group:
            flush()
        return np.concatenate([np.zeros(0, np.int32), *found]), sizes

    def _parts(self, text: str) -> Iterator[str]:
        """Cut a very long text before spaces that no piece joins to the character before them."""
        start = 0
        while len(text) - start > BATCH_CHARS:
            cut = text.find(SPACE, start + BATCH_CHARS)
            while cut > 0 and self.neighbours[self.kind[ord(text[cut - 1])], self.space]:
                cut = text.find(SPACE, cut + 1)
            if cut < 0:
                break
            yield text[start:cut]
            start = cut
        yield text[start:]

    def _encode_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        points = np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32)
        bounds = np.append(0, np.cumsum([len(part) for part in parts]))
        if not len(points):
            return np.zeros(0, np.int32), np.zeros(len(parts), np.int64)
        kinds = self.kind[points]
        begins = np.ones(len(points), bool)
        begins[1:] = ~self.neighbours[kinds[:-1], kinds[1:]]
        begins[bounds[:-1][bounds[:-1] < len(points)]] = True
        if self.run:
            self._cut_runs(kinds, begins, bounds)
        starts = np.flatnonzero(begins)
        sizes = np.diff(starts, append=len(points))
        place = np.arange(len(points)) - np.repeat(starts, sizes)
        hashes = np.add.reduceat(self.numbers[kinds.astype(np.int64) * PLACES + (place & PLACES - 1)], starts)
        alone = np.flatnonzero(kinds[starts] == 0)  # such a character is a word of its own
        hashes[alone] = mixed(points[starts[alone]].astype(np.uint64) + np.uint64(1))

        if len(self.known) > REMEMBERED:
            self._forget()
        distinct, sample = np.unique(hashes, return_index=True)
        new = sample[~self._knows(distinct) & (sizes[sample] <= PLACES)]
        long = np.flatnonzero(sizes > PLACES)
        todo = np.concatenate((new, long))
        inside = np.repeat(starts[todo] - (np.cumsum(sizes[todo]) - sizes[todo]), sizes[todo]) + np.arange(sizes[todo].sum())
        ids, counts = self.merge(kinds[inside], np.cumsum(sizes[todo]) - sizes[todo], points[inside])
        at = len(self.known_ids) + np.cumsum(counts) - counts
        between = np.searchsorted(self.known, hashes[new])  # new hashes are in order too
        self.known = np.insert(self.known, between, hashes[new])
        self.known_at = np.insert(self.known_at, between, at[:len(new)])
        self.known_size = np.insert(self.known_size, between, counts[:len(new)])
        pool = np.concatenate((self.known_ids, ids))
        self.known_ids = pool[:len(self.known_ids) + int(counts[:len(new)].sum())]
        if len(self.known):
            where = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
            source, size = self.known_at[where], self.known_size[where]
        else:
            source, size = np.zeros((2, len(hashes)), np.int64)
        source[long], size[long] = at[len(new):], counts[len(new):]
        ends = np.cumsum(size)
        out = pool[np.repeat(source - (ends - size), size) + np.arange(ends[-1])]
        return out, np.diff(np.append(0, ends)[np.searchsorted(starts, bounds)])

    def _cut_runs(self, kinds: np.ndarray, begins: np.ndarray, bounds: np.ndarray) -> None:
        """Begin a word after each full run of spaces; the last space may belong to the word behind it."""
        spaces = kinds == self.space
        change = np.append(True, spaces[1:] != spaces[:-1])
        change[bounds[:-1][bounds[:-1] < len(kinds)]] = True
        edges = np.append(np.flatnonzero(change), len(kinds))
        long = np.flatnonzero((np.diff(edges) > self.run) & spaces[edges[:-1]])
        for start, stop in zip(edges[long], edges[long + 1]):
            begins[start + self.run:stop:self.run] = True

    def _knows(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.known):
            return np.zeros(len(hashes), bool)
        return self.known[np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)] == hashes

    def merge(self, kinds: np.ndarray, starts: np.ndarray, points: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words that begin at ``starts``, one after another, and how many each has.

        ``points`` are the code points, needed where a character is in no piece.
        """
        symbols = self.symbol[kinds]
        if points is not None:
            unknown = symbols < 0
            symbols[unknown] = -1 - points[unknown].astype(np.int64)
        sizes = np.diff(starts, append=len(kinds))
        word = np.repeat(np.arange(len(starts)), sizes)
        rank = np.full(len(symbols), NO_PAIR, np.int32)
        joined = np.zeros(len(symbols), np.int32)

        def look(at: np.ndarray) -> None:
            """Rank and piece of the pairs that begin at ``at``."""
            at = at[(at >= 0) & (at < len(symbols))]
            rank[at] = NO_PAIR
            at = at[at < len(symbols) - 1]
            at = at[(word[at] == word[at + 1]) & (symbols[at] >= 0) & (symbols[at + 1] >= 0)]
            keys = symbols[at] << 32 | symbols[at + 1]
            where = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
            rank[at] = np.where(self.pair_keys[where] == keys, self.pair_ranks[where], NO_PAIR)
            joined[at] = self.pair_joined[where]

        look(np.arange(len(symbols)))
        done_symbols, done_words = [], []
        while len(symbols):
            heads = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.repeat(np.minimum.reduceat(rank, heads), np.diff(heads, append=len(word)))
            done = best == NO_PAIR
            if done.any():
                done_symbols.append(symbols[done])
                done_words.append(word[done])
                left = ~done
                symbols, word, rank, joined, best = symbols[left], word[left], rank[left], joined[left], best[left]
            hits = np.flatnonzero(rank == best)
            if not len(hits):
                break
            order = np.arange(len(hits))
            apart = np.append(True, hits[1:] != hits[:-1] + 1)  # of overlapping pairs every second one is merged
            every_second = (order - np.maximum.accumulate(np.where(apart, order, 0))) % 2 == 0
            leftmost = np.append(True, word[hits[1:]] != word[hits[:-1]])
            hits = hits[np.where(self.sinking[rank[hits]], leftmost, every_second)]
            symbols[hits] = joined[hits]
            stays = np.ones(len(symbols), bool)
            stays[hits + 1] = False
            symbols, word, rank, joined = symbols[stays], word[stays], rank[stays], joined[stays]
            hits -= np.arange(len(hits))
            look(np.concatenate((hits, hits - 1)))
        words = np.concatenate([np.zeros(0, np.int64), *done_words])
        order = np.argsort(words, kind="stable")
        return self._ids(np.concatenate([np.zeros(0, np.int64), *done_symbols])[order], words[order], len(starts))

    def _ids(self, symbols: np.ndarray, words: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of merged symbols; a character that is no piece is spelled in bytes."""
        odd = np.flatnonzero((symbols < 0) | (symbols >= self.count))
        if len(odd):
            spelled = [(self.loose.get(s) or chr(-1 - s)).encode() for s in symbols[odd].tolist()]
            size = np.ones(len(symbols), np.int64)
            size[odd] = [len(text) for text in spelled]
            ends = np.cumsum(size)
            symbols, words = np.repeat(symbols, size), np.repeat(words, size)
            at = np.concatenate([np.arange(ends[k] - size[k], ends[k]) for k in odd.tolist()])
            symbols[at] = self.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
        return symbols.astype(np.int32), np.bincount(words, minlength=count)


class PieceDecoder:
    """Texts that the ids of ``model`` stand for."""

    def __init__(self, model: SentencePieceProcessor):
        texts = [model.id_to_piece(k) for k in range(model.get_piece_size())]
        self.ends = model.bos_id(), model.eos_id()
        self.spaced = np.array([text.startswith(SPACE) for text in texts])
        self.surfaces = [text.replace(SPACE, " ").encode() for text in texts]
        for k in self.ends:
            self.surfaces[k] = b""
        for byte in range(256):
            self.surfaces[model.piece_to_id(f"<0x{byte:02X}>")] = bytes([byte])
        codecs.register_error("one sign a byte", _sign_a_byte)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; a byte that belongs to no character becomes U+FFFD."""
        end = np.isin(ids, self.ends)
        texts = [
            b"".join(map(self.surfaces.__getitem__, part.tolist())).decode("utf-8", "one sign a byte")
            for part in np.split(ids, np.flatnonzero(end))
        ]
        first = ids[~end][:1]
        return "".join(texts)[int(len(first) and self.spaced[first[0]]):]


def _sign_a_byte(error: UnicodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


def _load(model: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=SparkFiles.get(os.path.basename(model)))


def encode(docs: DataFrame, model: str, text: str = "text", to: str = "piece_ids", packed: bool = False) -> DataFrame:
    """Add the ids of column ``text`` as column ``to``, with begin and end ids.

    They are an array<int>, or if ``packed`` binary, four bytes each, the lowest first.

    ``model`` is the path of a SentencePiece BPE model, which Spark sends to
    every executor.  A null text counts as an empty one, which has only the
    two end ids.  Very long texts are encoded part by part, with the same ids.
    Equal rows each keep their own; a column already named ``to`` is replaced.
    """
    docs.sparkSession.sparkContext.addFile(model)
    kept = docs.drop(to)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_state(f"piece encoder {model}", lambda: PieceEncoder(_load(model)))
        for batch in batches:
            column, start = batch.column(batch.num_columns - 1), 0
            while start < batch.num_rows:
                texts, held = [], 0
                while start + len(texts) < batch.num_rows and held < BATCH_CHARS:
                    texts.append((column[start + len(texts)].as_py() or b"").decode("utf-8", "replace"))
                    held += len(texts[-1])
                ids, sizes = encoder.encode_all(texts)
                offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
                if packed:
                    held_ids = [None, pa.py_buffer(4 * offsets), pa.py_buffer(ids.astype("<i4"))]
                    lists = pa.Array.from_buffers(pa.binary(), len(texts), held_ids)
                else:
                    lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))
                yield pa.record_batch([*batch.slice(start, len(texts)).columns[:-1], lists], names)
                start += len(texts)

    names = [*kept.columns, to]
    rows = docs.select(*[F.col(f"`{name}`") for name in kept.columns], F.col(text).cast("binary").alias(spare_name(docs, "bytes")))
    return rows.mapInArrow(run, kept.select("*", F.lit(None).cast("binary" if packed else "array<int>").alias(to)).schema)


def decode(rows: DataFrame, model: str, ids: str = "piece_ids", to: str = "decoded") -> DataFrame:
    """Add the text that the ids in column ``ids`` stand for as column ``to``.

    ``ids`` is an array or packed.  Null gives null, no ids give ''; an unknown
    id is an error.
    """
    rows.sparkSession.sparkContext.addFile(model)
    kept = rows.drop(to)
    names = kept.columns
    packed = kept.schema[ids].dataType.typeName() == "binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = worker_state(f"piece decoder {model}", lambda: PieceDecoder(_load(model)))
        for batch in batches:
            column = batch.column(names.index(ids))
            lists = (np.frombuffer(x.as_buffer(), "<i4") if packed else x.values.to_numpy() for x in column if x.is_valid)
            found = [decoder.decode(next(lists)) if valid else None for valid in column.is_valid().to_pylist()]
            yield pa.record_batch([*batch.columns, pa.array(found, pa.string())], [*names, to])

    return kept.mapInArrow(run, kept.select("*", F.lit(None).cast("string").alias(to)).schema)
