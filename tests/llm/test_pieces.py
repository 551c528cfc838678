"""SentencePiece encoding and decoding against the sentencepiece library."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from ledgerlens.llm import pieces
from ledgerlens.llm.queries import piece_digests

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
# Made-up fragments: runs of spaces, signs that no piece holds, control pieces as plain text, repeated letters.
BITS = [" ", "  ", " " * 15, " " * 16, " " * 17, " " * 33, "the", "a", "aaaaaaa", "\n", "\t", "▁", "é", "é", "😀", "Ａ", "<s>",
        "<0x0A>", "ing", "中文", "123", ".", ");", "\x00", "​", "ß", "return", "==", "-" * 9, "x" * 70]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def encoder(library):
    return pieces.PieceEncoder(library)


def mixed_texts(count):
    pick = random.Random(7)
    return ["", *BITS, *("".join(pick.choices(BITS, k=pick.randrange(1, 25))) for _ in range(count))]


def test_ids_equal_the_library(library, encoder, monkeypatch):
    texts = [*mixed_texts(3000), "a" * 20_000, " " * 20_000 + "b", "".join(random.Random(1).choices("abcdef019+/", k=5000))]
    want = library.encode(texts, add_bos=True, add_eos=True)
    for size in (pieces.BATCH_CHARS, 40):  # the second cuts nearly every text into parts
        monkeypatch.setattr(pieces, "BATCH_CHARS", size)
        ids, sizes = encoder.encode_all(texts)
        assert [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])] == want


def test_decoding_equals_the_library_for_any_ids(library):
    decoder = pieces.PieceDecoder(library)
    pick = random.Random(2)
    some = [1, 2, 3, 12, 198, 172, 229, 133, 175, 35, 28705, 259, 264, 300]
    for _ in range(2000):
        ids = pick.choices(some, k=pick.randrange(8))
        assert decoder.decode(np.array(ids, int)) == library.decode(ids)


def test_digests_of_a_table(spark, library):
    texts = [None, *mixed_texts(50), "the", "the"]
    docs = spark.createDataFrame([(k, t, "extra") for k, t in enumerate(texts)], "doc_id long, text string, piece_ids string")
    found = {r.doc_id: r for r in piece_digests(docs, MODEL).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert found[k].n_tokens == len(ids)
        assert found[k].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert found[k].decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
    assert piece_digests(docs.limit(0), MODEL).count() == 0
    listed = pieces.decode(pieces.encode(docs, MODEL), MODEL).collect()
    assert all(r.decoded == library.decode(r.piece_ids) and r.piece_ids[0] == 1 for r in listed)
