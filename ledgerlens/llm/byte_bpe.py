"""Byte-level BPE encoding and decoding with a given vocabulary.

A text is cut into pre-tokens by a pattern; inside each, the adjacent pair
whose joined bytes have the lowest rank is merged, the leftmost first, until
no joined pair is in the vocabulary.  All pre-tokens of a batch are merged
together, since merges in one don't touch another.  The next pair comes from a
queue of ranks: a bucket per rank holds positions in a linked list of parts,
and a two-level bitmap tells which buckets are filled, so finding the lowest
rank takes two find-first-set steps however long the pre-tokens are.  Positions
whose pair has changed meanwhile are skipped when they come up.

Pre-tokens repeat, so each worker process remembers encoded ones by their hash.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.columns import spare_name
from ledgerlens.llm.hashing import PLACES, piece_hashes
from ledgerlens.llm.workers import worker_state

# How the vocabularies cut texts into pre-tokens.  ``pretoken_starts`` does the same for all texts of a batch.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SPACE, LETTER, NUMBER, OTHER = range(4)
REMEMBERED = 1_000_000  # pre-tokens a worker process remembers, about 50 MB
BATCH_BYTES = 4 << 20  # text encoded together
OUTPUT_TOKENS = 1 << 20  # tokens in an output batch before it is sent on


def character_classes() -> np.ndarray:
    """Class of every Unicode character, by code point."""
    classes = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, range(0x110000)))
    for kind, pattern in ((SPACE, r"\p{White_Space}+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for run in regex.finditer(pattern, every):
            classes[run.start():run.end()] = kind
    return classes


def pretoken_starts(points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where ``SPLIT_PATTERN`` begins a match, in the code points of several texts.

    A run of letters, of numbers or of other characters is a pre-token,
    together with one space right before it.  Of white space before such a run
    the last character stands apart from the rest.  A contraction such as 're
    that begins a pre-token ends there.
    """
    kind = worker_state("character classes", character_classes)[points]
    begins = np.zeros(len(points) + 1, bool)  # of a text
    begins[text_starts] = begins[-1] = True
    inner = ~begins[:-1]
    changes = inner.copy()
    changes[1:] &= kind[1:] != kind[:-1]
    space = kind == SPACE
    after_blank = np.zeros(len(points), bool)
    after_blank[1:] = points[:-1] == 32
    starts = ~inner | changes & (space | ~after_blank)
    starts[:-1] |= space[:-1] & ~space[1:] & inner[1:]
    quotes = np.flatnonzero(starts & (points == 39))
    if len(quotes):
        ahead = np.append(points, [0, 0, 0])
        one, two = ahead[quotes + 1], ahead[quotes + 2]
        ends = np.append(begins, [True, True])
        fits_one = ~ends[quotes + 1]
        fits_two = fits_one & ~ends[quotes + 2]
        short = fits_one & np.isin(one, [ord(c) for c in "stmd"])
        long = fits_two & np.isin(one << 8 | two, [ord(a) << 8 | ord(b) for a, b in ("re", "ve", "ll")])
        starts[quotes[short | long] + 1] = False
        past = np.concatenate((quotes[short] + 2, quotes[long] + 3))
        starts[past[past < len(points)]] = True
    return np.flatnonzero(starts)


class RankQueue:
    """Positions by rank, the lowest rank first."""

    def __init__(self) -> None:
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.low: dict[int, int] = {}
        self.high = 0  # bit w: some rank from 256 w to 256 w + 255 has a filled bucket

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        starts = np.flatnonzero(np.append(True, ranks[1:] != ranks[:-1])) if len(ranks) else order
        for rank, start, end in zip(ranks[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(ranks)]):
            bucket = self.buckets.get(rank)
            if bucket is None:
                self.buckets[rank] = [positions[start:end]]
                word = rank >> 8
                self.low[word] = self.low.get(word, 0) | 1 << (rank & 255)
                self.high |= 1 << word
            else:
                bucket.append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        """The lowest rank and all positions in its bucket, in order."""
        word = (self.high & -self.high).bit_length() - 1
        bits = self.low[word]
        self.low[word] = bits & (bits - 1)
        if not self.low[word]:
            self.high &= self.high - 1
        rank = word << 8 | (bits & -bits).bit_length() - 1
        return rank, np.sort(np.concatenate(self.buckets.pop(rank)))


class BytePairEncoder:
    """Encodes UTF-8 texts by ``ranks`` (token bytes -> id)."""

    def __init__(self, ranks: dict[bytes, int]):
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        joins = [
            (ranks[token[:k]] << 32 | ranks[token[k:]], rank)
            for token, rank in ranks.items() for k in range(1, len(token))
            if token[:k] in ranks and token[k:] in ranks
        ]
        self.join_keys, self.join_ranks = np.array(sorted(joins), np.int64).reshape(-1, 2).T.copy()
        # Tokens that can be joined at a lower rank than their own: the new pair then comes before further merges.
        self.sinking = {part for key, rank in joins for part in (key >> 32, key & 0xFFFFFFFF) if part > rank}
        self._forget()

    def _forget(self) -> None:
        """Known pre-tokens: sorted hashes, and where the ids of each lie in ``known_ids``."""
        self.known = np.zeros(0, np.uint64)
        self.known_at = self.known_size = np.zeros(0, np.int32)
        self.known_ids = np.zeros(0, np.int32)

    def encode(self, text: str) -> list[int]:
        data = text.encode()
        return self.encode_all(np.frombuffer(data, np.uint8), np.array([0, len(data)]))[0].tolist()

    def encode_all(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of texts that lie one after another in ``data`` (UTF-8).

        Text k goes from ``bounds[k]`` to ``bounds[k + 1]``.  Returns all ids
        and the bounds of each text among them.
        """
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(bounds), np.int64)
        first_bytes = np.flatnonzero(data & 0xC0 != 0x80)
        points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        filled = bounds[:-1][bounds[:-1] < bounds[1:]]
        starts = first_bytes[pretoken_starts(points, np.searchsorted(first_bytes, filled))]
        del first_bytes, points
        hashes = piece_hashes(data, starts)
        sizes = np.diff(starts, append=len(data))
        long = np.flatnonzero(sizes > PLACES)  # their hashes could be equal by design: each is encoded on its own
        if len(self.known) > REMEMBERED:
            self._forget()
        distinct, sample = np.unique(hashes, return_index=True)
        new = sample[~self._knows(distinct) & (sizes[sample] <= PLACES)]
        todo = np.concatenate((new, long))
        ids, counts = self.merge([data[s:s + n].tobytes() for s, n in zip(starts[todo].tolist(), sizes[todo].tolist())])
        short_ids = int(counts[:len(new)].sum())
        offset = len(self.known_ids)
        at = offset + np.cumsum(counts) - counts
        known = np.concatenate((self.known, hashes[new]))
        order = np.argsort(known, kind="stable")
        self.known = known[order]
        self.known_at = np.concatenate((self.known_at, at[:len(new)].astype(np.int32)))[order]
        self.known_size = np.concatenate((self.known_size, counts[:len(new)].astype(np.int32)))[order]
        pool = np.concatenate((self.known_ids, ids))
        self.known_ids = pool[:offset + short_ids]
        where = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        if len(self.known):
            source, count = self.known_at[where].astype(np.int64), self.known_size[where].astype(np.int64)
        else:
            source = count = np.zeros(len(hashes), np.int64)
        source[long], count[long] = at[len(new):], counts[len(new):]
        ends = np.cumsum(count)
        out = pool[np.repeat(source - (ends - count), count) + np.arange(ends[-1])]
        return out, np.append(0, ends)[np.searchsorted(starts, bounds)]

    def _knows(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.known):
            return np.zeros(len(hashes), bool)
        return self.known[np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)] == hashes

    def _joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of token ids joined, -1 where there is none."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.join_keys, keys), len(self.join_keys) - 1)
        return np.where(self.join_keys[at] == keys, self.join_ranks[at], -1)

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pre-tokens, one after another, and how many each has."""
        data = np.frombuffer(b"".join(pieces), np.uint8)
        size = len(data)
        if not size:
            return np.zeros(0, np.int32), np.zeros(len(pieces), np.int64)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        piece = np.append(np.repeat(np.arange(len(pieces)), sizes), -1)
        ids = np.append(self.byte_ids[data], 0)
        after, before = np.arange(1, size + 2), np.arange(-1, size)
        pair = np.full(size + 1, -1)
        queue = RankQueue()

        def look(at: np.ndarray) -> None:
            right = after[at]
            ranks = np.where(piece[right] == piece[at], self._joined(ids[at], ids[right]), -1)
            pair[at] = ranks
            known = ranks >= 0
            queue.push(ranks[known], at[known])

        look(np.arange(size))
        while queue.high:
            rank, at = queue.pop()
            at = at[pair[at] == rank]  # the others have been merged with other parts
            if not len(at):
                continue
            if len(at) > 1:
                if rank in self.sinking:
                    first = np.append(True, piece[at[1:]] != piece[at[:-1]])
                    queue.push(np.full(int((~first).sum()), rank), at[~first])
                    at = at[first]
                else:  # of overlapping pairs, as in aaaa, every second one is merged
                    place = np.arange(len(at))
                    alone = np.append(True, at[1:] != after[at[:-1]])
                    at = at[(place - np.maximum.accumulate(np.where(alone, place, 0))) % 2 == 0]
            gone = after[at]
            ids[at], pair[gone] = rank, -1
            ids[gone] = -1
            after[at] = after[gone]
            before[after[at]] = at
            left = before[at]
            left = left[left >= 0]
            look(np.unique(np.concatenate((at, left[piece[left] == piece[after[left]]]))))
        kept = ids[:size] >= 0
        return ids[:size][kept].astype(np.int32), np.bincount(piece[:size][kept], minlength=len(pieces))


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Vocabulary from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


def token_list(ranks: dict[bytes, int]) -> list[bytes]:
    """The bytes of each token id."""
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


def decode_ids(ids: np.ndarray, tokens: list[bytes]) -> bytes:
    return b"".join(map(tokens.__getitem__, ids.tolist()))


def _read_vocabulary(vocabulary: str) -> dict[bytes, int]:
    with open(SparkFiles.get(os.path.basename(vocabulary)), "rb") as file:
        return read_ranks(file.read())


def encode(docs: DataFrame, vocabulary: str, text: str = "text", to: str = "token_ids") -> DataFrame:
    """Add the token ids of column ``text`` as column ``to`` (array<int>).

    ``vocabulary`` is the path of a rank file, which Spark sends to every
    executor.  A null text counts as an empty one, which has no tokens.  A
    column already named ``to`` is replaced.
    """
    docs.sparkSession.sparkContext.addFile(vocabulary)
    kept = docs.drop(to)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_state(f"byte_bpe {vocabulary}", lambda: BytePairEncoder(_read_vocabulary(vocabulary)))
        for batch in batches:
            column = batch.column(batch.num_columns - 1)
            sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
            ends, start = np.cumsum(sizes, dtype=np.int64), 0
            while start < batch.num_rows:
                done = ends[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(ends, done + BATCH_BYTES)))
                texts = column.slice(start, stop - start)
                data = np.frombuffer(b"".join(x.as_py() or b"" for x in texts), np.uint8)
                ids, bounds = encoder.encode_all(data, np.append(done, ends[start:stop]) - done)
                at = 0
                while at < stop - start:
                    upto = max(at + 1, int(np.searchsorted(bounds, bounds[at] + OUTPUT_TOKENS)) - 1)
                    lists = pa.ListArray.from_arrays(
                        pa.array((bounds[at:upto + 1] - bounds[at]).astype(np.int32)), pa.array(ids[bounds[at]:bounds[upto]]))
                    yield pa.record_batch([*batch.slice(start + at, upto - at).columns[:-1], lists], names)
                    at = upto
                start = stop

    names = [*kept.columns, to]
    rows = docs.select(*[F.col(f"`{name}`") for name in kept.columns], F.col(text).cast("binary").alias(spare_name(docs, "bytes")))
    return rows.mapInArrow(run, kept.select("*", F.lit(None).cast("array<int>").alias(to)).schema)


def decode(rows: DataFrame, vocabulary: str, ids: str = "token_ids", to: str = "decoded") -> DataFrame:
    """Add the bytes that the token ids in column ``ids`` stand for as column ``to``.

    A null list gives null; an unknown id is an error.
    """
    rows.sparkSession.sparkContext.addFile(vocabulary)
    kept = rows.drop(to)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = worker_state(f"byte_bpe tokens {vocabulary}", lambda: token_list(_read_vocabulary(vocabulary)))
        for batch in batches:
            column = batch.column(kept_names.index(ids))
            found = [None if not x.is_valid else decode_ids(x.values.to_numpy(), tokens) for x in column]
            yield pa.record_batch([*batch.columns, pa.array(found, pa.binary())], [*kept_names, to])

    kept_names = kept.columns
    return kept.mapInArrow(run, kept.select("*", F.lit(None).cast("binary").alias(to)).schema)
