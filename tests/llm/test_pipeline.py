"""The corpus pipeline on small made-up documents."""

from __future__ import annotations

import tempfile

import pytest

import corpus_pipeline
from tests.llm.test_corpus_operators import sentence

NOTICE = "read this notice before you leave the page"


def folder(spark, texts):
    path = tempfile.mkdtemp()
    tables = {
        "documents": ([(k, text, "en", f"site{k}") for k, text in enumerate(texts)], "doc_id long, text string, lang string, source string"),
        "labels": ([(k, int(not text.isupper())) for k, text in enumerate(texts) if text and k < 200], "doc_id long, quality int"),
        "benchmark": ([("item", sentence(999, 30))], "item_id string, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def test_every_stage_takes_effect(spark):
    good = [f"{sentence(k, 60)}\n{NOTICE}" for k in range(100)]
    bad = [sentence(k, 60).upper() for k in range(100, 200)]
    path = folder(spark, [*good, *bad, good[3], good[5], f"{sentence(300, 40)} {sentence(999, 30)}", None, None])
    docs, left = spark.read.parquet(f"{path}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, path)
        rows = docs.collect()
        left.append({r.doc_id for r in rows})
        if name == "line dedup":
            assert sum(NOTICE in (r.text or "") for r in rows) <= 1
        if name != "byte-level BPE":
            assert docs.columns == ["doc_id", "text", "lang", "source"]
    quality, lines, near, benchmark, tokens = left
    assert set(range(100)) <= quality and not quality & set(range(100, 200))
    assert lines == quality and {200, 201} <= lines and not {200, 201} & near and set(range(100)) <= near
    assert near - benchmark == {202} and tokens == benchmark
    assert all(r.token_ids for r in rows if r.doc_id < 100)
    assert {r.doc_id for r in corpus_pipeline.run(spark, path).collect()} == tokens


@pytest.mark.parametrize("texts", [[], [None]])
def test_runs_on_tables_without_content(spark, texts):
    assert corpus_pipeline.run(spark, folder(spark, texts)).count() == len(texts)
