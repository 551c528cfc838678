"""Licence notices and texts in documents, and how much of each is there.

The fingerprints of a notice are hashes of runs of up to three of its words.
Longer texts are winnowed: of every few neighbouring runs only the one with the
smallest hash is kept.  They form an inverted index, in which all runs of a
document are looked up.  Where enough of them agree on a place, the notice is
aligned with the document inside a band, which allows for changed, missing and
added words.
"""

from __future__ import annotations

from collections.abc import Iterator
from importlib import resources

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.hashing import mixed, piece_hashes
from ledgerlens.llm.quality_model import text_parts
from ledgerlens.llm.workers import worker_state

_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify,
merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished
to do so"""
_MIT_CONDITION = """, subject to the following conditions: The above copyright notice and this permission notice shall be included in
all copies or substantial portions of the Software. """
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"
_ISC_WARRANTY = """. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution. """
_BSD_ADVERTISING = """3. All advertising materials mentioning features or use of this software must display the following
acknowledgement: This product includes software developed by the organization. """
_BSD_NAMES = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission. """
_BSD_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO
EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for
any damages arising from the use of this software. Permission is granted to anyone to use this software for any purpose, including
commercial applications, and to alter it and redistribute it freely, subject to the following restrictions: 1. The origin of this
software must not be misrepresented; you must not claim that you wrote the original software. If you use this software in a product,
an acknowledgment in the product documentation would be appreciated but is not required. 2. Altered source versions must be plainly
marked as such, and must not be misrepresented as being the original software. 3. This notice may not be removed or altered from any
source distribution."""
_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use,
compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or
non-commercial, and by any means. In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any
and all copyright interest in the software to the public domain. We make this dedication for the benefit of the public at large and
to the detriment of our heirs and successors. We intend this dedication to be an overt act of relinquishment in perpetuity of all
present and future rights to this software under copyright law. """
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed
to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
either express or implied. See the License for the specific language governing permissions and limitations under the License."""
_GNU = (
    ("GPL", "General", ("2", "3")), ("LGPL", "Lesser General", ("2.1", "3")), ("LGPL", "Library General", ("2",)),
    ("AGPL", "Affero General", ("3",)),
)


def _gnu_notices() -> list[tuple[str, str]]:
    out = []
    for short, kind, versions in _GNU:
        terms, by = f"under the terms of the GNU {kind} Public License", "as published by the Free Software Foundation"
        out.append((short, f"{terms} {by}"))  # the version isn't said, or said elsewhere
        for version in versions:
            name = f"{short}-{version}" if "." in version else f"{short}-{version}.0"
            out += [
                (name, f"GNU {kind} Public License, version {version}"),
                (name, f"This work is licensed under the GNU {kind} Public License, version {version}"),
                (name, f"{terms} version {version} {by}"),
                (name, f"{terms} {by}, version {version} of the License"),
                (f"{name}-or-later", f"{terms} {by}; either version {version} of the License, or (at your option) any later version"),
            ]
    return out


def _creative_commons() -> list[tuple[str, str]]:
    out = []
    for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        for version in ("4.0", "3.0", "2.5", "2.0"):
            long = {"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives" if version == "4.0" else "NoDerivs"}
            spelt = "-".join(long[part] for part in kind.split("-"))
            out += [(f"CC-{kind}-{version}", text) for text in (
                f"Licensed under CC {kind} {version}", f"Creative Commons {spelt} {version}",
                f"creativecommons.org/licenses/{kind.lower()}/{version}")]
    return out


RESERVED = "proprietary"
# Notices by which projects state their licence, and whole licence texts, with SPDX identifiers.
# GPL, LGPL, AGPL and BSD without a number stand for notices that fit several versions.
NOTICES = (
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", _APACHE),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MIT", _MIT + _MIT_CONDITION + _WARRANTY),
    ("MIT-0", f"{_MIT}. {_WARRANTY}"),
    ("BSD", "Released under the BSD License"),
    ("BSD", "Use of this source code is governed by a BSD-style license"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD-2-Clause", _BSD + _BSD_WARRANTY),
    ("BSD-3-Clause", f"{_BSD}3. {_BSD_NAMES}{_BSD_WARRANTY}"),
    ("BSD-4-Clause", f"{_BSD}{_BSD_ADVERTISING}4. {_BSD_NAMES}{_BSD_WARRANTY}"),
    ("ISC", _ISC + _ISC_CONDITION + _ISC_WARRANTY),
    ("0BSD", _ISC + _ISC_WARRANTY),
    ("Zlib", _ZLIB),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("Unlicense", _UNLICENSE + _WARRANTY),
    *_gnu_notices(),
    ("MPL-2.0", "Mozilla Public License, Version 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    *_creative_commons(),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright to this work"),
    (RESERVED, "All rights reserved"),
)
# Tags by which source files name their licence; they must be there word for word.
TAG = "SPDX-License-Identifier:"
TAGS = tuple((name, f"{TAG} {name}") for name in dict.fromkeys(name for name, _ in NOTICES)
             if name not in ("BSD", "GPL", "LGPL", "AGPL", RESERVED))
# Short notices of related licences differ in these words only, so a match must have the same of them.
TELLING = """apache mit bsd mozilla affero lesser library sharealike noncommercial noderivatives noderivs sa nc nd 1 2 3 4 5
later"""
SHORT_NOTICE = 40  # words; longer texts also have such words elsewhere, as in numbered lists
RUN_WORDS = 3
WINNOWED = 4  # of so many neighbouring runs of a longer text, at least one is indexed
BAND = 3  # words that may be added or missing before the alignment leaves the band, more in texts of over 60 words
COPYRIGHT_LINES = 40  # words between "All rights reserved" and a licence that it introduces, at most
FIELD = 21  # bits of a place or length in an alignment's score
FIELD_MAX = (1 << FIELD) - 1


def whole_texts() -> tuple[tuple[str, str], ...]:
    """Licences that are published as documents of their own, in full."""
    folder = resources.files(__package__) / "license_texts"
    texts = {file.name.removesuffix(".txt"): file.read_text("utf-8") for file in folder.iterdir() if file.name.endswith(".txt")}
    # The Affero licence is the general one but for its name and a section.
    named = texts["GPL-3.0"].replace("GNU GENERAL", "GNU AFFERO GENERAL").replace("GNU General", "GNU Affero General")
    return tuple(sorted({**texts, "AGPL-3.0": named}.items()))


WORD_BYTE = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def word_places(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end of every word (letters and digits, A-Z in lower case)."""
    lowered = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    inside = WORD_BYTE[data]
    begins = np.append(True, inside[1:] != inside[:-1])
    begins[starts] = True
    at = np.flatnonzero(begins)
    kept = inside[at]
    return piece_hashes(lowered, at)[kept], at[kept], np.append(at[1:], len(data))[kept]


def _runs(words: np.ndarray, length: int) -> np.ndarray:
    size = max(len(words) - length + 1, 0)
    out = np.zeros(size, np.uint64)
    for k in range(length):
        out = mixed(out + words[k:k + size])
    return out


def _words(text: str) -> np.ndarray:
    return word_places(np.frombuffer(text.encode(), np.uint8), np.zeros(1, np.int64))[0]


def winnowed(runs: np.ndarray, window: int) -> np.ndarray:
    """Places of the smallest of every ``window`` neighbouring ``runs``, the last one at a tie."""
    if len(runs) <= window:
        return np.flatnonzero(runs == runs.min())[-1:] if len(runs) else np.zeros(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(runs, window)
    return np.unique(np.arange(len(views)) + window - 1 - views[:, ::-1].argmin(1))


class NoticeIndex:
    """Fingerprints of ``notices`` (name, text), and their words for alignment.

    With ``lost`` words changed or missing, the others of a notice form at most
    ``lost + 1`` pieces; runs are no longer than the longest piece must be.  All
    runs of short notices are indexed, so none of these matches is overlooked.
    """

    def __init__(self, notices: tuple[tuple[str, str], ...], min_coverage: float):
        self.names = [name for name, _ in notices]
        self.words = [_words(text) for _, text in notices]
        self.min_coverage = min_coverage
        self.exact = [text.startswith(TAG) for _, text in notices]
        self.telling = frozenset(_words(TELLING).tolist())
        self.bands = [max(BAND, len(words) // 20) for words in self.words]
        least = []  # how many fingerprints a match of each notice has at least
        postings: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}
        for notice, words in enumerate(self.words):
            lost = int(len(words) * (1 - min_coverage) + 1e-9)
            length = max(min(RUN_WORDS, -(-(len(words) - lost) // (lost + 1))), 1)
            runs = _runs(words, length)
            if len(words) <= SHORT_NOTICE:
                places = np.arange(len(runs))
                least.append(max(len(runs) - length * lost - (length - 1) * 2 * self.bands[notice], 1))
            else:  # half of what is left if the lost words are spread evenly
                places = winnowed(runs, WINNOWED)
                least.append(max(int(len(places) * (1 - length * (1 - min_coverage)) / 2), 1))
            postings.setdefault(length, []).append((runs[places], np.full(len(places), notice), places))
        self.least = np.array(least)
        self.postings = {}
        for length, found in postings.items():
            runs, notice, place = map(np.concatenate, zip(*found))
            order = np.argsort(runs, kind="stable")
            self.postings[length] = runs[order], notice[order], place[order]

    def candidates(self, words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """Texts and notices with enough fingerprints in common, and where the notice would begin by each of them.

        Text ``k`` has the ``words`` from ``bounds[k]`` up to ``bounds[k + 1]``.
        """
        found = []
        for length, (known, notice, place) in self.postings.items():
            runs = _runs(words, length)
            some = np.zeros(1 << 16, bool)
            some[known >> np.uint64(48)] = True
            at = np.flatnonzero(some[runs >> np.uint64(48)])
            low, high = (np.searchsorted(known, runs[at], side) for side in ("left", "right"))
            text = np.searchsorted(bounds, at, side="right") - 1
            counts = np.where(at + length <= bounds[text + 1], high - low, 0)
            entry = np.repeat(low - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
            found.append((np.repeat(text, counts), notice[entry], np.repeat(at - bounds[text], counts) - place[entry]))
        text, notice, start = map(np.concatenate, zip(*found))
        pair = text * len(self.words) + notice
        _, where, counts = np.unique(pair, return_inverse=True, return_counts=True)
        kept = np.flatnonzero(counts[where] >= self.least[notice])
        kept = kept[np.lexsort((start[kept], pair[kept]))]
        heads = np.flatnonzero(np.diff(pair[kept], prepend=-1))
        for head, end in zip(heads.tolist(), np.append(heads[1:], len(kept)).tolist()):
            yield int(text[kept[head]]), int(notice[kept[head]]), start[kept[head:end]]

    def matches(self, notice: int, starts: np.ndarray, words: np.ndarray) -> Iterator[tuple[int, float, int, int]]:
        """Matches of a candidate in a text's ``words``: notice, coverage, first word and word after the last."""
        band, least = self.bands[notice], self.least[notice]
        at, votes = np.unique(starts, return_counts=True)
        near = np.searchsorted(starts, at + 2 * band, "right") - np.searchsorted(starts, at - 2 * band)
        at, votes = at[near >= least], votes[near >= least]
        done: list[tuple[int, int]] = []  # where the notice needn't begin any more
        for start in at[np.argsort(-votes, kind="stable")].tolist():
            if all(start < low or start > high for low, high in done):
                done.append((start - band, start + band))
                coverage, first, end = align(self.words[notice], words, start, band)
                if coverage >= self.min_coverage and self._same_kind(notice, words[first:end]):
                    half = len(self.words[notice]) // 2
                    done.append((first - half, end - half))  # a copy there would overlap this one by half
                    yield notice, coverage, first, end

    def scan(self, words: np.ndarray) -> list[tuple[int, float, int, int]]:
        """All matches in the ``words`` of one text."""
        found = self.candidates(words, np.array([0, len(words)]))
        return [match for _, notice, starts in found for match in self.matches(notice, starts, words)]

    def _same_kind(self, notice: int, matched: np.ndarray) -> bool:
        own = self.words[notice]
        if self.exact[notice]:
            return np.array_equal(own, matched)
        return len(own) > SHORT_NOTICE or self.telling.intersection(own.tolist()) == self.telling.intersection(matched.tolist())

    def best(self, matches: list[tuple[int, float, int, int]]) -> list[tuple[int, float, int, int]]:
        """Those of a text's ``matches`` that stay: none overlap, and reserved rights don't introduce a licence."""
        taken: list[tuple[int, float, int, int]] = []
        for match in sorted(matches, key=lambda m: (-m[1] * len(self.words[m[0]]), -m[1], m[0], m[2])):
            if all(match[3] <= first or match[2] >= end for _, _, first, end in taken):
                taken.append(match)
        granted = [first for notice, _, first, _ in taken if self.names[notice] != RESERVED]
        return [match for match in taken if self.names[match[0]] != RESERVED
                or not any(0 <= first - match[3] <= COPYRIGHT_LINES for first in granted)]


def align(notice: np.ndarray, words: np.ndarray, start: int, band: int = BAND) -> tuple[float, int, int]:
    """Align ``notice`` with ``words`` from ``start`` on, at most ``band`` words off.

    Returns the share of the notice's words that match in order, and where the
    match begins and ends; of equally good ones, the shortest.
    """
    low, width = start - band, 2 * band + 1
    near = np.zeros(len(notice) + 2 * band, np.uint64)
    inside = words[max(low, 0):max(low + len(near), 0)]
    near[max(-low, 0):max(-low, 0) + len(inside)] = inside
    # A score has the number of matches, then how short they are, then where they begin.
    best = np.zeros(width + 1, np.int64)
    for place, word in enumerate(notice):
        row = np.maximum(best[:-1], best[1:])  # the word is changed, or missing in the document
        same = np.flatnonzero(near[place:place + width] == word)
        if len(same):
            old, at = best[same], same + place
            first = np.where(old > 0, old & FIELD_MAX, at)
            row[same] = np.maximum(row[same], (old >> 2 * FIELD) + 1 << 2 * FIELD | FIELD_MAX - (at + 1 - first) << FIELD | first)
        best[:-1] = np.maximum.accumulate(row)  # words added in the document
    top = int(best.max())
    if not top:
        return 0.0, 0, 0
    first, size = low + (top & FIELD_MAX), FIELD_MAX - (top >> FIELD & FIELD_MAX)
    return (top >> 2 * FIELD) / max(len(notice), 1), first, first + size


def license_notices(
    docs: DataFrame, notices: tuple[tuple[str, str], ...] | None = None, min_coverage: float = 0.8,
) -> DataFrame:
    """Licence notices in ``text`` of which at least ``min_coverage`` of the words are there.

    Without ``notices`` (name, text), these are ``NOTICES``, ``TAGS`` and ``whole_texts()``.
    Returns one row per match: ``doc_id``, ``license``, ``coverage`` (0 to 1),
    and ``start`` and ``end`` in bytes of the UTF-8 text.  Of overlapping
    matches the one with more matched words stays, at a tie the one that covers
    more of its notice, then the one listed first.  "All rights reserved" right
    before a licence is part of its copyright lines and isn't reported.  Null and
    empty texts have none; a very long text is aligned as a whole.
    """
    known = (*NOTICES, *TAGS, *whole_texts()) if notices is None else notices
    key = f"licence notices {hash((known, min_coverage))}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = worker_state(key, lambda: NoticeIndex(known, min_coverage))
        for batch in batches:
            column, out = batch.column(1), []
            sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
            parts, done = [], 0  # words and bytes of a long text so far
            for rows, data, starts in text_parts(column, sizes, ~WORD_BYTE):
                words, first, end = word_places(data, starts)
                if len(data) < sizes[rows[0]]:  # it is scanned as a whole once its last part has come
                    parts.append((words, first + done, end + done))
                    done += len(data)
                    if done < sizes[rows[0]]:
                        continue
                    words, first, end = map(np.concatenate, zip(*parts))
                    parts, done = [], 0
                bounds = np.append(np.searchsorted(first, starts), len(words))
                found: dict[int, list[tuple[int, float, int, int]]] = {}
                for text, notice, places in index.candidates(words, bounds):
                    found.setdefault(text, []).extend(index.matches(notice, places, words[bounds[text]:bounds[text + 1]]))
                for text, matches in found.items():
                    low = bounds[text]
                    for notice, coverage, a, b in index.best(matches):
                        out.append((int(rows[text]), index.names[notice], coverage,
                                    int(first[low + a] - starts[text]), int(end[low + b - 1] - starts[text])))
            row, name, coverage, start, stop = zip(*out) if out else ([],) * 5
            yield pa.record_batch([
                batch.column(0).take(pa.array(row, pa.int64())), pa.array(name, pa.string()), pa.array(coverage, pa.float64()),
                pa.array(start, pa.int64()), pa.array(stop, pa.int64())], ["doc_id", "license", "coverage", "start", "end"])

    rows = docs.select("doc_id", F.col("text").cast("binary"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, license string, coverage double, start long, end long")
