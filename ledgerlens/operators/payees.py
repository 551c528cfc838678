"""Who was paid: payees named in bank narrations, and their different spellings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import strip_whitespace
from ledgerlens.functions.text import WHITESPACE
from ledgerlens.sources.warehouse import checkpoint_root

# What the import books where a narration names no payee.
NO_PAYEE = ("Debit Card", "Credit Card", "Unknown")
WORD_CHARACTERS = r"\p{L}\p{M}\p{Nd}"

# ------------------------------------------------------- payees in narrations


def _signs(text: Column | str) -> Column:
    """The distinct words of a text, and its other characters but spaces."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(rf"[{WORD_CHARACTERS}]+|[^{WORD_CHARACTERS} ]"), F.lit(0)))


def _place(text: Column | str, name: Column | str) -> Column:
    """Where ``name`` first stands in ``text`` with no word character beside it; 0 if nowhere."""
    quoted = F.concat(F.lit(r"\Q"), F.replace(name, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    alone = F.concat(F.lit(f"(?<![{WORD_CHARACTERS}])"), quoted, F.lit(f"(?![{WORD_CHARACTERS}])"))
    return F.regexp_instr(text, alone)


def known_payees(ledger: DataFrame) -> DataFrame:
    """Distinct account names, stripped and lower-cased, that name somebody."""
    names = ledger.select(F.lower(strip_whitespace("account_name")).alias("payee")).distinct()
    return names.where((F.col("payee") != "") & ~F.col("payee").isin([name.lower() for name in NO_PAYEE]))


def card_payees(statement_rows: DataFrame, payees: DataFrame) -> DataFrame:
    """Statement rows booked without a payee, with the longest known payee in their description.

    A payee is looked up by the one of its words that the fewest narrations
    have; one with a word that no narration has is left out at once.  So each
    narration is compared with few payees, however many there are.  Equal
    narrations are searched once.  ``payee`` is null if none is found.
    """
    rows = statement_rows.where(F.col("account_name").isin(*NO_PAYEE)).withColumn("narration", F.lower("description"))
    signs = rows.select("narration").where(F.col("narration").isNotNull()).distinct().select(
        "narration", F.explode(_signs("narration")).alias("sign"))
    spread = signs.groupBy("sign").agg(F.count(F.lit(1)).alias("narrations"))
    chosen = payees.select("payee", F.explode(_signs("payee")).alias("sign")).join(spread, "sign", "left").groupBy("payee").agg(
        F.min_by("sign", F.struct("narrations", "sign")).alias("sign"),
        F.bool_and(F.col("narrations").isNotNull()).alias("possible")).where("possible")
    held = signs.join(chosen, "sign").where(F.col("narration").contains(F.col("payee"))).withColumn("place", _place("narration", "payee"))
    longest = held.where(F.col("place") > 0).groupBy("narration").agg(
        F.max_by("payee", F.struct(F.length("payee"), -F.col("place"))).alias("payee"))
    return rows.join(longest, "narration", "left").select("upload_id", "row_no", "username", "account_name", "payee")


# ---------------------------------------------------------- spellings of payees

LONG_NAME = 40  # from here on names are looked up by their halves


def payee_names(*sources: DataFrame) -> DataFrame:
    """Every account name, lower-cased and with single spaces, with the number of its rows."""
    stripped = F.regexp_replace(strip_whitespace(F.lower("account_name")), f"{WHITESPACE}+", " ")
    rows = reduce(DataFrame.union, [source.select(stripped.alias("name")) for source in sources])
    return rows.where(F.col("name") != "").groupBy("name").agg(F.count(F.lit(1)).alias("lines"))


def _shortened(rows: DataFrame, times: int) -> DataFrame:
    """``rows`` with every way to delete up to ``times`` characters of column ``text``."""
    rows = rows.withColumn("_from", F.lit(1))
    for _ in range(times):
        size = F.length("text")
        places = F.when(F.col("_from") <= size, F.sequence(F.col("_from"), size)).otherwise(F.array().cast("array<int>"))
        placed = rows.withColumn("_at", F.explode(F.array_prepend(places, F.lit(0))))  # 0: delete no more
        rest = F.concat(F.substring("text", F.lit(1), F.col("_at") - 1), F.substring("text", F.col("_at") + 1, size))
        rows = placed.withColumns({
            "text": F.when(F.col("_at") == 0, F.col("text")).otherwise(rest),
            "_from": F.when(F.col("_at") == 0, size + 2).otherwise(F.col("_at"))})
    return rows.drop("_from", "_at")


def _keys(names: DataFrame, halves_of_others: bool) -> DataFrame:
    """Keys that two names share if they are at most two characters apart.

    Deleting up to two characters from each makes such names equal.  In long
    ones, one half is at most one character apart; as the other name may be
    longer or shorter, ``halves_of_others`` gives all places to halve it.
    """
    size = F.length("name")
    text = names.withColumn("text", F.col("name"))
    one = _shortened(text.where(size < 12), 1)
    two = _shortened(text.where(size.between(12, LONG_NAME + 2)), 2)
    off = F.sequence(F.lit(-2), F.lit(2)) if halves_of_others else F.array(F.lit(0))
    halved = text.where(size > LONG_NAME).withColumn("off", F.explode(off)).withColumn("cut", F.floor(size / 2).cast("int") + F.col("off"))
    start = halved.withColumns({"text": F.substring("name", F.lit(1), F.col("cut")), "half": F.lit("start")})
    end = halved.withColumns({"text": F.substring("name", F.col("cut") + 1, size), "half": F.lit("end")})
    parts = [_shortened(part.select("name", "lines", "half", "text"), 1) for part in (start, end)]
    whole = [part.withColumn("half", F.lit("")).select("name", "lines", "half", "text") for part in (one, two)]
    return reduce(DataFrame.union, [*whole, *parts]).select("name", "lines", F.xxhash64("half", "text").alias("key"))


def misspellings(names: DataFrame, times_more: int = 10, one_from: int = 8, two_from: int = 12) -> DataFrame:
    """Names that are slips of a name with at least ``times_more`` times their lines (``name``, ``payee``).

    Both must have ``one_from`` characters and be one apart, or ``two_from``
    and be two apart.  Candidates are found by shared keys, not by comparing
    all names.
    """
    usable = names.where(F.length("name") >= one_from)
    common = usable.where(F.col("lines") >= times_more)
    rare = _keys(usable, True).alias("r")
    pairs = rare.join(_keys(common, False).alias("c"), "key").where(F.col("c.lines") >= times_more * F.col("r.lines")).select(
        F.col("r.name").alias("name"), F.col("c.name").alias("payee"), F.col("c.lines").alias("lines")).distinct()
    apart = pairs.withColumn("apart", F.levenshtein("name", "payee"))
    shorter = F.least(F.length("name"), F.length("payee"))
    slips = apart.where((F.col("apart") == 1) | ((F.col("apart") == 2) & (shorter >= two_from)))
    return slips.groupBy("name").agg(F.min_by("payee", F.struct(-F.col("lines"), "apart", "payee")).alias("payee"))


def payee_spellings(names: DataFrame) -> DataFrame:
    """Every name with the payee that it stands for: itself, or where its misspellings lead.

    Each step leads to a name with many times the lines, so chains are short;
    every round halves them.
    """
    checkpoint_root(names.sparkSession)
    names = names.checkpoint()
    links = misspellings(names).checkpoint()
    while True:
        on = links.select(F.col("name").alias("payee"), F.col("payee").alias("on"))
        followed = links.join(on, "payee", "left").select("name", F.coalesce("on", "payee").alias("payee"), F.col("on").isNotNull().alias("moved")).checkpoint()
        links = followed.select("name", "payee")
        if followed.where("moved").isEmpty():
            break
    return names.join(links, "name", "left").select("name", F.coalesce("payee", "name").alias("payee"), "lines")
