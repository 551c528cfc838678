"""Rule-based quality filters that try the most profitable rule first.

Each rule rejects some documents at some cost.  Both are estimated on a sample,
the rules are put in order of rejections per cost, and each document runs
through them only until one rejects it.  The order changes the time, never the
verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.columns import let, spare_name
from ledgerlens.llm.staging import checkpointed

ASCII_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]+"  # everything but the counted symbols
REPEAT_WORDS = 8  # length of the windows in which repeated words are counted


@dataclass(frozen=True)
class Rule:
    """``rejects`` is true for a document that the rule rejects."""

    name: str
    rejects: Callable[[], Column]


def _share_above(part: Column, whole: Column, percent: int) -> Column:
    return 100 * part > percent * whole


# Limits in the spirit of published web-corpus filters; each looks at the text or the counts of ``measures``.
RULES = (
    Rule("word length", lambda: (F.col("word_chars") < 2 * F.col("n_words")) | (F.col("word_chars") > 12 * F.col("n_words"))),
    Rule("symbols", lambda: _share_above(F.col("n_symbols"), F.col("n_words"), 10)),
    Rule("repeated lines", lambda: _share_above(F.col("n_dup_lines"), F.col("n_lines"), 50)),
    Rule("capitals", lambda: _share_above(
        F.length(F.regexp_replace("text", r"\P{Lu}+", "")), F.length(F.regexp_replace("text", r"\P{L}+", "")), 50)),
    Rule("few letters", lambda: _share_above(
        F.length(F.regexp_replace("text", r"[\p{L}\s]+", "")), F.length("text"), 40)),
)


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), ASCII_SPACE), "")


def _repeated_words(words: Column) -> Column:
    """Words inside windows of eight that occur twice or more in the text.

    Windows are told apart by 64-bit hashes.  Most texts have no equal hashes
    and are done after one pass; for the others the hashes are sorted, with
    their places, so equal ones stand side by side.
    """
    last = F.size(words) - REPEAT_WORDS

    def covered(places: Column) -> Column:
        ahead = lambda place, i: F.coalesce(F.get(places, i + 1) - place, F.lit(REPEAT_WORDS))
        return F.aggregate(
            F.transform(places, lambda place, i: F.least(ahead(place, i), F.lit(REPEAT_WORDS))),
            F.lit(0), lambda total, n: total + n)

    def twice(sorted_windows: Column) -> Column:
        same = lambda window, other: F.coalesce(window["key"] == other["key"], F.lit(False))
        repeated = F.filter(sorted_windows, lambda window, i: same(window, F.get(sorted_windows, i + 1)) | (
            (i > 0) & same(window, F.get(sorted_windows, F.greatest(i - 1, F.lit(0))))))
        return F.array_sort(F.transform(repeated, lambda window: window["at"]))

    def count(keys: Column) -> Column:
        placed = F.transform(keys, lambda key, i: F.struct(key.alias("key"), i.alias("at")))
        return F.when(F.size(F.array_distinct(keys)) == F.size(keys), F.lit(0)).otherwise(
            let(F.array_sort(placed), lambda windows: let(twice(windows), covered)))

    keys = F.transform(F.sequence(F.lit(0), last), lambda at: F.xxhash64(F.slice(words, at + 1, REPEAT_WORDS)))
    return F.when(last > 0, let(keys, count)).otherwise(F.lit(0))


def measures(docs: DataFrame) -> DataFrame:
    """Add the counts that the rules use; a null text has none of anything.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_lines`` and ``n_dup_lines`` (lines with a word; those equal to an
    earlier one) and ``n_repeat_words``.  Columns already named so are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    by_word = let(_words(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"), F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        _repeated_words(words).cast("long").alias("n_repeat_words")))
    by_line = let(lines, lambda kept: F.struct(
        F.size(kept).cast("long").alias("n_lines"), (F.size(kept) - F.size(F.array_distinct(kept))).cast("long").alias("n_dup_lines")))
    by_character = F.struct(
        F.length(F.regexp_replace(text, SYMBOLS, "")).cast("long").alias("n_symbols"))
    measured = docs.drop("n_words", "n_repeat_words", "n_lines", "n_dup_lines", "word_chars", "n_symbols")
    for counts in (by_word, by_line, by_character):
        # A generator's columns are computed once; plain expressions would be repeated wherever a rule uses them.
        measured = measured.select("*", F.inline(F.array(counts)))
    return measured


def judge(docs: DataFrame, sample_rows: int = 500) -> DataFrame:
    """Measure every document and say whether it is ``kept``.

    ``base_failed`` marks texts of fewer than 20 words, or with over 30 % of
    their words in repeated windows.  The other documents run through
    ``RULES``, ordered by what they reject per cost on those of about
    ``sample_rows`` rows.  ``docs`` needs ``doc_id`` and ``text``; returns one row per input row.
    """
    total = docs.count()
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.lit(1_000_000 * sample_rows / max(total, 1))
    failed = (F.col("n_words") < 20) | _share_above(F.col("n_repeat_words"), F.col("n_words"), 30)
    rules = order_rules(checkpointed(measures(docs.select("doc_id", "text").where(chosen)).where(~failed)))
    measured = measures(docs.select("doc_id", "text"))
    verdict = F.when(failed, False)
    for rule in rules:  # each is only computed for documents that passed the ones before
        verdict = verdict.when(F.coalesce(rule.rejects(), F.lit(False)), False)
    return measured.withColumn("base_failed", failed).withColumn("kept", verdict.otherwise(True)).drop("text")


def order_rules(sample: DataFrame, rules: tuple[Rule, ...] = RULES, tries: int = 50) -> list[Rule]:
    """``rules`` by rejections per second on ``sample``, a bounded table; ties keep their order.

    Every rule is tried on each row ``tries`` times, and the time that it takes
    to do so without any rule is taken off, so that the rule itself is measured
    and not the start of a job.
    """
    repeated = sample.withColumn(spare_name(sample, "try"), F.explode(F.sequence(F.lit(1), F.lit(tries))))

    def tried(rejects: Column) -> tuple[float, int]:
        start = time.perf_counter()
        # Counted in the aggregate: as a filter the rule would be tried before the rows are repeated.
        rejected = repeated.agg(F.count(F.when(rejects, True))).first()[0]
        return time.perf_counter() - start, rejected

    nothing = min(tried(F.col(sample.columns[0]).isNull())[0] for _ in range(3))
    gains = {}
    for rule in rules:
        seconds, rejected = min(tried(rule.rejects()) for _ in range(2))
        gains[rule.name] = rejected / max(seconds - nothing, 1e-3)
    return sorted(rules, key=lambda rule: -gains[rule.name])
