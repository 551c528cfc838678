"""Distances between sources against plain counting, on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerlens.llm import divergence

WORDS = "Amber birch CEDAR delta été straße 中文 fjord grove heron inlet jetty kelp larch maple north".split()


def by_counting(rows, min_docs, top_terms):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
        terms = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    want = []
    for lang in docs:
        kept = [term for term, n in docs[lang].items() if n >= min_docs]
        sources = {s: n for (other, s), n in counts.items() if other == lang}

        def shares(n):
            total = sum(n[term] for term in kept) + len(kept)
            return {term: 1 + 10**9 * (n[term] + 1) // total for term in kept}

        usual = shares(sum(sources.values(), Counter()))
        p = {s: shares(n) for s, n in sources.items()}
        for s, n in sources.items():
            pairs = [(sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o) for o in sources if o != s]
            terms = [((p[s][t] - usual[t]) ** 2 // usual[t], t) for t in kept if n[t] and p[s][t] > usual[t]]
            for part, items, top in (("pair", pairs, None), ("term", terms, top_terms)):
                ranked = sorted(items, key=lambda item: (-item[0], item[1].encode()))[:top]
                want += [(lang, s, part, item, value, k) for k, (value, item) in enumerate(ranked, 1)]
    return sorted(want)


@pytest.mark.parametrize("cells, held", [(1 << 18, 500_000), (20, 3)])
def test_matches_plain_counting(spark, monkeypatch, cells, held):
    monkeypatch.setattr(divergence, "CELLS", cells)  # small: several buckets a language
    monkeypatch.setattr(divergence, "HELD_TERMS", held)
    monkeypatch.setattr(divergence, "PART_BYTES", 64)
    pick = random.Random(4)
    rows = [(pick.choice(["en", "de", None]), pick.choice(["one", "two", "Ärger", None]),
             " ".join(pick.choices(WORDS, range(1, len(WORDS) + 1), k=pick.randrange(60)))) for _ in range(80)]
    rows += [("en", "only nulls", None), ("fr", "one", "seul"), ("fr", "two", ""), ("en", "one", "x" * 500), ("en", "one", "amber")] * 2
    docs = spark.createDataFrame([(*row, "extra") for row in rows], "lang string, source string, text string, term string")
    found = divergence.source_divergence(docs.repartition(3), top_terms=5).collect()
    assert sorted((r.lang, r.source, r.part, r.item, r.value, r.rank) for r in found) == by_counting(rows, 3, 5)


def test_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], "lang string, source string, text string")
    assert divergence.source_divergence(docs).count() == 0


def test_shares_of_huge_counts_do_not_overflow():
    counts, total = np.array([0, 5 * 10**14, 10**15]), 10**15
    assert divergence.share(counts, total, 7).tolist() == [1 + 10**9 * (c + 1) // (total + 7) for c in counts.tolist()]
