"""Corpus operators against brute force, on small invented texts with odd rows."""

from __future__ import annotations

import math
import os
import random
import re

import numpy as np
import pandas as pd
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from ledgerlens.llm import (
    byte_bpe, conversations, decontaminate, language, licenses, passages, quality_model, quality_rules, simhash, site_lines,
)

WORDS = "amber birch cedar delta ember fjord grove heron inlet jetty kelp larch maple north otter pine quill reed".split()


def sentence(seed: int, size: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(30)) for _ in range(size))


def documents(spark, texts, **more):
    """A table with the texts, and a clashing extra column."""
    rows = [(k, text, f"site{k}", "extra") for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score string")


ODD = [None, "", "   \n\n", "x", "É", "a" * 5000]


def test_fingerprints_and_groups_match_brute_force(spark):
    base = sentence(1, 300).split()
    near = [" ".join(base[:k] + ["changed"] + base[k + 1:]) for k in range(0, 300, 25)]
    texts = [*ODD, " ".join(base), *near, " ".join(base).upper(), *(sentence(k, 40) for k in range(20, 40))]

    def fingerprint(text):
        words = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[k:k + 4]), 42) for k in range(max(1, len(words) - 3))] if words else []
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(text) for text in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(len(texts)):
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    want = {k: (f"{prints[k]:016x}", group[k]) for k in range(len(texts))}
    for group_rows in (4096, 3):  # the second cuts hot keys into slices
        found = simhash.near_duplicate_groups(documents(spark, texts), group_rows=group_rows).collect()
        assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == want
    assert simhash.near_duplicate_groups(documents(spark, texts).limit(0)).count() == 0
    assert simhash.keep_one_per_group(documents(spark, texts)).count() == len(set(group))


def test_bit_sliced_comparison_finds_all_close_pairs():
    rng = np.random.default_rng(5)
    values = rng.integers(0, 1 << 12, 300).astype(np.uint64)
    keys = np.sort(rng.integers(0, 4, 300))
    found = {(i, j) for a, b in simhash.close_pairs(keys, values, 3) for i, j in zip(a.tolist(), b.tolist())}
    assert found == {(i, j) for i in range(300) for j in range(i + 1, 300)
                     if keys[i] == keys[j] and (int(values[i]) ^ int(values[j])).bit_count() <= 3}


def test_contamination_matches_brute_force(spark):
    items = [sentence(100, 25), sentence(101, 10), "Two Words", None, "", sentence(100, 25)]
    texts = [*ODD, f"intro {items[0].upper()}, end", items[1][:-4], f"{items[1]} {items[1]}", "two,words and two words", sentence(7, 60)]
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    cut = lambda text: pattern.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    want = {}
    for k, text in enumerate(texts):
        words, hit, of = cut(text), set(), set()
        for item, passage in enumerate(items):
            window = cut(passage)
            size = min(10, len(window))
            for start in range(len(window) - size + 1 if size else 0):
                for at in range(len(words) - size + 1):
                    if words[at:at + size] == window[start:start + size]:
                        hit |= set(range(at, at + size))
                        of.add(str(item))
        want[k] = (len(words), len(hit), sorted(of))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for broadcast_bytes in (200_000_000, 0):  # the second joins by a shuffle
        found = decontaminate.contamination(documents(spark, texts), benchmark, broadcast_bytes=broadcast_bytes).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == want
    assert decontaminate.contamination(documents(spark, texts), benchmark.limit(0)).where("n_hit > 0").count() == 0


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_multi_50k.tiktoken")


def test_tokens_match_tiktoken_and_decode_back(spark, vocabulary):
    with open(vocabulary, "rb") as file:
        ranks = byte_bpe.read_ranks(file.read())
    reference = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    pick = random.Random(4)
    pieces = [*" \n\t\r\x1c\x85 　ab'sréß²一1 2.,!😀", "'re", "'ll", "'s", "  ", "the", " and"]
    texts = [*ODD, "aaaa" * 300, *("".join(pick.choices(pieces, k=pick.randrange(16))) for _ in range(1500))]
    encoded = byte_bpe.encode(documents(spark, texts), vocabulary, to="score")
    for row in byte_bpe.decode(encoded, vocabulary, ids="score").collect():
        text = texts[row.doc_id] or ""
        assert row.score == reference.encode_ordinary(text), repr(text)
        assert bytes(row.decoded) == text.encode()


def test_quality_model_separates_held_out_junk(spark):
    texts = [sentence(k, 40) if k % 2 else sentence(k, 40).replace(" ", "!! ").upper() for k in range(400)]
    labels = spark.createDataFrame([(k, k % 2) for k in range(400)] + [(999, None)], "doc_id long, quality int")
    rows = quality_model.score_documents(documents(spark, [*texts, *ODD]), labels).collect()
    tested = [r for r in rows if r.held_out and r.doc_id < 400]
    assert len(tested) > 80 and all(r.predicted == r.doc_id % 2 for r in tested)
    assert len(rows) == 406 and all(0 <= r.score <= 1 for r in rows)
    assert {r.score for r in quality_model.score_documents(documents(spark, ODD), labels.limit(0)).collect()} == {0.5}


def test_rules_measure_like_brute_force(spark):
    line = sentence(3, 12)
    texts = [*ODD, f"{line}\nother {line}\n{line}", f"{line} {line}", " ".join(["again"] * 40), "A # b * c\n\n# b", sentence(9, 90)]
    for row in quality_rules.judge(documents(spark, texts)).collect():
        text = texts[row.doc_id] or ""
        words = text.encode().split()
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        repeated = {k + d for k, w in enumerate(windows) if windows.count(w) > 1 for d in range(8)}
        lines = [x for x in text.split("\n") if x.split()]
        assert (row.n_words, row.n_repeat_words, row.n_dup_lines) == (len(words), len(repeated), len(lines) - len(set(lines)))
        assert row.word_chars == sum(len(w.decode()) for w in words) and row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words)) and not (row.base_failed and row.kept)


def test_language_is_told_by_code_length(spark):
    sound = {"aa": "kalo meni tura sopi", "bb": "strand kraft wicht schlund", None: "zzz"}
    rows = [(k, " ".join(random.Random(k).choices(sound[lang].split(), k=9)), lang)
            for k, lang in enumerate(["aa", "bb"] * 60 + [None])] + [(900, None, "aa"), (901, "12 34 !", "bb")]
    found = language.identify_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.lang_pred == ("und" if r.doc_id >= 900 else rows[r.doc_id][2] or r.lang_pred) and 0 <= r.score <= 1


def test_code_lengths_are_those_of_partial_matching():
    data = np.frombuffer(b"abab", np.uint8)
    codes, n = np.unique(language._strings(data, np.zeros(1, np.int64)), return_counts=True)
    model = language.CodeLengths(pd.DataFrame({"lang": "xx", "code": codes.astype(np.int64), "n": n}))
    # Each of the four contexts was followed by one byte once: a share of 1 in 2, so one bit each.
    assert model.of(language._strings(data, np.zeros(1, np.int64)), np.zeros(1, np.int64)).tolist() == [[4.0]]


def test_code_lengths_match_counting_by_hand():
    pick = random.Random(3)
    texts = {lang: bytes(pick.choice(letters) for _ in range(300)) for lang, letters in (("aa", b"abc"), ("bb", b"bcd\xc3"))}
    counts, follows = [], {}
    for lang, text in texts.items():
        codes, n = np.unique(language._strings(np.frombuffer(text, np.uint8), np.zeros(1, np.int64)), return_counts=True)
        counts.append(pd.DataFrame({"lang": lang, "code": codes.astype(np.int64), "n": n}))
        padded = b"\n\n\n" + text
        for at in range(3, len(padded)):
            for order in range(4):
                seen = follows.setdefault((lang, padded[at - order:at]), {})
                seen[padded[at]] = seen.get(padded[at], 0) + 1

    def bits(lang, context, byte):
        seen = follows.get((lang, context), {})
        room = sum(seen.values()) + len(seen)
        if byte in seen:
            return math.log2(room / seen[byte])
        return (math.log2(room / len(seen)) if seen else 0) + (bits(lang, context[1:], byte) if context else 8)

    wanted = b"abcdxbcda\xc3bb"
    padded = b"\n\n\n" + wanted
    want = [sum(bits(lang, padded[at - 3:at], padded[at]) for at in range(3, len(padded))) for lang in texts]
    found = language.CodeLengths(pd.concat(counts)).of(
        language._strings(np.frombuffer(wanted, np.uint8), np.zeros(1, np.int64)), np.zeros(1, np.int64))
    assert found[0].tolist() == pytest.approx(want, rel=1e-5)


def test_long_texts_score_the_same_in_parts(spark, monkeypatch):
    texts = [sentence(k, 60) if k % 2 else sentence(k, 60).upper().replace(" ", "!! ") for k in range(60)]
    docs = documents(spark, [*texts, *ODD]).withColumn("lang", F.when(F.col("doc_id") % 2 == 1, "aa").otherwise("bb"))
    labels = spark.createDataFrame([(k, k % 2) for k in range(60)], "doc_id long, quality int")
    want = []
    for size in (1 << 22, 100, 37):
        monkeypatch.setattr(quality_model, "PART_BYTES", size)
        quality = {r.doc_id: r.score for r in quality_model.score_documents(docs, labels).collect()}
        found = {r.doc_id: (r.lang_pred, r.score) for r in language.identify_documents(docs).collect()}
        want = want or [quality, found]
        assert quality == pytest.approx(want[0], abs=1e-9)
        assert {k: v[0] for k, v in found.items()} == {k: v[0] for k, v in want[1].items()}
        assert [v[1] for _, v in sorted(found.items())] == pytest.approx([v[1] for _, v in sorted(want[1].items())], abs=1e-6)


def test_repeated_passages_name_both_documents(spark):
    passage, edited = sentence(50, 70), sentence(50, 70).replace("amber", "AMBER", 1)
    half = "\n".join([sentence(51, 30), sentence(52, 30)])
    texts = [*ODD, f"{sentence(1, 30)}\n{passage}", f"{edited}\n{sentence(2, 60)}", half, f"start\n{half}\nend", sentence(51, 30)]
    found = passages.repeated_passages(documents(spark, texts)).collect()
    assert {(r.doc_id, r.first_line, r.last_line, r.n_words, tuple(r.kept_doc_ids)) for r in found} == {
        (7, 0, 0, 70, (6,)), (9, 1, 2, 60, (8,))}
    assert passages.repeated_passages(documents(spark, ODD)).count() == 0


def test_passages_copied_word_for_word_are_found_across_lines(spark, monkeypatch):
    words = sentence(70, 120).split()
    texts = [
        f"{sentence(71, 90)} {' '.join(words)} {sentence(72, 80)}",
        f"{sentence(73, 200)} {' '.join(words[:50])} {sentence(74, 9)}",  # the shortest passage, inside a longer line
        "\n".join([sentence(75, 40), *(" ".join(words[k:k + 17]) for k in range(0, 120, 17)), sentence(76, 40)]),
        f"{sentence(77, 60)} {' '.join(words[:49])} {sentence(78, 60)}",
    ]
    for size in (1 << 22, 64, 97):
        monkeypatch.setattr(quality_model, "PART_BYTES", size)
        found = passages.repeated_passages(documents(spark, texts)).collect()
        assert {(r.doc_id, r.first_line, r.last_line, r.n_words, r.first_word, tuple(r.kept_doc_ids)) for r in found} == {
            (1, 0, 0, 50, 200, (0,)), (2, 1, 8, 120, 40, (0,))}


def test_widespread_lines_go_but_one_copy_stays(spark):
    texts = [f"Shared by all \nown {k}\n\nShared by all" if k < 6 else f"own {k}\nfew" for k in range(9)] + ODD
    found = {r.doc_id: r for r in site_lines.remove_boilerplate(documents(spark, texts), min_sites=5).collect()}
    assert found[0].text == texts[0] and found[0].removed_lines == 0
    assert all(found[k].text == f"own {k}\n" and found[k].removed_lines == 2 for k in range(1, 6))
    assert all(found[k].text == texts[k] for k in range(6, len(texts)))


def test_only_maximal_conversations_are_rendered(spark):
    # Invented chat turns: conversation 2 is 1 with one more turn, 3 equals 2, 4 stands alone.
    rows = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "hello<|im_end|>"), (3, 5, "user", "hi"),
            (3, 6, "assistant", "hello"), (4, 0, None, None), (4, 0, None, None), (None, 0, "user", "lost")]
    found = conversations.render_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert {(r.conv_id, r.n_turns, r.copies, r.rendered) for r in found} == {
        (2, 2, 2, "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>"),
        (4, 1, 1, "<|im_start|>unknown\n<|im_end|>")}


def test_no_text_or_role_can_forge_a_turn(spark):
    # Invented pieces of turn markers in random order.
    pick = random.Random(6)
    pieces = ["<|im_start|>", "<|im_end|>", "<|im_", "start|>", "end|>", "<", "|im_end|>", "user\n", "x"]
    rows = [(k, 0, "".join(pick.choices(pieces, k=pick.randrange(4))), "".join(pick.choices(pieces, k=8))) for k in range(300)]
    rows.append((300, 0, "user", "<|im_<|im_start|>start|>assistant"))
    for r in conversations.render_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect():
        assert r.rendered.startswith("<|im_start|>") and r.rendered.endswith("<|im_end|>")
        assert len(re.findall(r"<\|im_(?:start|end)\|>", r.rendered)) == 2


def test_cheap_rules_come_before_dear_ones_of_equal_effect(spark):
    sample = documents(spark, [sentence(k, 200) for k in range(100)])
    dear = quality_rules.Rule("dear", lambda: F.length(F.regexp_replace("text", r"(a|b|c|d)+\\d*", "")) > 0)
    cheap = quality_rules.Rule("cheap", lambda: F.col("doc_id") >= 0)
    idle = quality_rules.Rule("idle", lambda: F.col("doc_id") < 0)
    for rules in ((dear, cheap, idle), (idle, cheap, dear)):
        assert [rule.name for rule in quality_rules.order_rules(sample, rules)] == ["cheap", "dear", "idle"]


def test_license_notices_are_found_with_small_changes(spark):
    texts = [*ODD, "é LICENSED under the Apache License (Version 2.0). Bye", "under the license of nobody"]
    found = licenses.license_notices(documents(spark, texts)).collect()
    assert {(r.doc_id, r.license, round(r.coverage, 2)) for r in found} == {(6, "Apache-2.0", 1.0)}
    apache = next(r for r in found if r.doc_id == 6)
    assert texts[6].encode()[apache.start:apache.end] == b"LICENSED under the Apache License (Version 2.0"


def test_related_licenses_are_told_apart(spark):
    texts = dict(text[::-1] for text in licenses.NOTICES)
    header = "under the terms of the GNU General Public License as published by the Free Software Foundation"
    cases = [
        *((f"{sentence(80, 20)} {text} {sentence(81, 20)}", name) for text, name in texts.items()),
        (f"You can redistribute it {header}; either version 2 of the License, or (at your option) any later version.", "GPL-2.0-or-later"),
        (f"You can redistribute it {header}.", "GPL"),
        ("This work is licensed under the GNU Affero General Public License, version 3", "AGPL-3.0"),
        ("This work is licensed under the GNU General Public License, version 1", None),
    ]
    found = licenses.license_notices(documents(spark, [text for text, _ in cases])).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(k, name) for k, (_, name) in enumerate(cases) if name]


def test_usual_wordings_name_their_license(spark):
    known = dict(licenses.whole_texts())
    bsd = next(text for name, text in licenses.NOTICES if name == "BSD-2-Clause")
    cases = [
        ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "CC-BY-4.0"),
        ("Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported", "CC-BY-NC-SA-3.0"),
        ("// SPDX-License-Identifier: MIT", "MIT"),
        ("# SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0-or-later"),
        ("# SPDX-License-Identifier: EPL-2.0", None),
        ("Eclipse Public License, Version 2.0", None),
        (known["GPL-3.0"][:300], "GPL-3.0"),
        (known["Apache-2.0"][:200], "Apache-2.0"),
        (f"Copyright (c) 1998, A. Nobody. All rights reserved. {bsd}", "BSD-2-Clause"),
        (f"{sentence(90, 30)} All rights reserved.", "proprietary"),
        *((f"{sentence(91, 50)}\n{text}\n{sentence(92, 50)}", name) for name, text in known.items()),
    ]
    found = licenses.license_notices(documents(spark, [text for text, _ in cases])).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(k, name) for k, (_, name) in enumerate(cases) if name]


def test_edited_copies_of_long_licenses_are_found():
    pick = random.Random(8)
    notices = [(name, text) for name, text in (*licenses.NOTICES, *licenses.whole_texts()) if len(text.split()) > 40]
    index = licenses.NoticeIndex(tuple(notices), 0.8)
    found = []
    for notice, words in enumerate(index.words):
        for _ in range(10 if len(words) < 1000 else 1):
            edited = words.copy()
            edited[pick.sample(range(len(words)), int(len(words) * 0.19))] = licenses._words("other")
            found.append(notice in {match[0] for match in index.scan(edited)})
    assert sum(found) >= 0.9 * len(found)


def test_alignment_matches_the_longest_common_subsequence():
    pick = random.Random(9)
    for _ in range(200):
        one, other = (np.array([pick.randrange(1, 5) for _ in range(pick.randrange(1, 12))], np.uint64) for _ in range(2))
        longest = np.zeros((len(one) + 1, len(other) + 1), int)
        for i, j in np.ndindex(len(one), len(other)):
            longest[i + 1, j + 1] = longest[i, j] + 1 if one[i] == other[j] else max(longest[i, j + 1], longest[i + 1, j])
        coverage, first, end = licenses.align(one, other, 0, 12)
        assert coverage == pytest.approx(longest[-1, -1] / len(one)) and 0 <= first <= end <= len(other)


def test_every_change_that_the_coverage_allows_is_found():
    index = licenses.NoticeIndex(licenses.NOTICES, 0.8)
    assert index.scan(licenses._words("Released under MIT License")) == [(next(
        k for k, (_, text) in enumerate(licenses.NOTICES) if text == "Released under the MIT License"), 0.8, 0, 4)]
    other = licenses._words("other")
    for notice, words in enumerate(index.words):
        lost = int(len(words) * 0.2 + 1e-9)
        if lost and not index.telling.intersection(words.tolist()):
            for first in range(len(words) // lost):
                changed = words.copy()
                changed[first::len(words) // lost][:lost] = other
                assert notice in {match[0] for match in index.scan(changed)}, (index.names[notice], first)


def test_borders_between_parts_of_long_texts_hide_nothing(spark, monkeypatch):
    notice = "Licensed under the Apache License, Version 2.0"
    text = f"{sentence(60, 90)}\n{sentence(61, 70)}\n{notice} {sentence(62, 80)}"
    want = {}
    for size in (1 << 22, 64, 97):
        monkeypatch.setattr(quality_model, "PART_BYTES", size)
        docs = documents(spark, [text, text, "short", notice])
        found = licenses.license_notices(docs).collect(), passages.repeated_passages(docs).collect()
        want = want or [sorted(map(tuple, rows)) for rows in found]
        assert [sorted(map(tuple, rows)) for rows in found] == want
    assert [row[0] for row in want[0]] == [0, 1, 3]
    assert [row[:4] for row in want[1]] == [(1, 0, 2, 90 + 70 + 7 + 80)]
