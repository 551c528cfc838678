"""The tag dictionary and everything that looks tags up in it.

The dictionary maps keywords to categories.  Its row order matters: when a
keyword is listed more than once, the last rule wins.  Ledger lines carry a
comma-separated tag list; each piece counts the line's full amount toward
its category, so a line with n tags counts n times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import normalize_tag, strip_whitespace
from ledgerlens.operators.ordering import index_in_order

UNCATEGORIZED = "Uncategorized"
INCOME = "Income"


def _named_rules(rules: DataFrame) -> DataFrame:
    return rules.where(F.col("tag").isNotNull() & (F.col("tag") != F.lit("")))


def resolve_tag_rules(rules: DataFrame) -> DataFrame:
    """One rule per lower-cased keyword (untrimmed): the last rule's category
    (null reads as Uncategorized) and the keyword's first position."""
    return _named_rules(rules).groupBy(F.lower("tag").alias("tag_key")).agg(
        F.max_by(F.coalesce("category", F.lit(UNCATEGORIZED)), "rule_seq").alias("category"),
        F.min("rule_seq").alias("first_seq"),
    )


def tag_vocabulary(rules: DataFrame) -> DataFrame:
    """Distinct keywords as written, with their first position (for pickers)."""
    return _named_rules(rules).groupBy("tag").agg(F.min("rule_seq").alias("first_seq"))


def tag_rule_conflicts(rules: DataFrame) -> DataFrame:
    """Keywords mapped to two or more distinct categories, with the winner."""
    named = _named_rules(rules).select(
        F.lower("tag").alias("tag_key"),
        "rule_seq",
        F.coalesce("category", F.lit(UNCATEGORIZED)).alias("category"),
    )
    per_category = named.groupBy("tag_key", "category").agg(
        F.min("rule_seq").alias("cat_first"),
        F.count("*").alias("n"),
        F.max("rule_seq").alias("cat_last"),
    )
    return (
        per_category.groupBy("tag_key")
        .agg(
            F.sum("n").alias("rules"),
            F.count("*").alias("n_categories"),
            F.array_sort(F.collect_list(F.struct("cat_first", "category"))).alias("ordered"),
            F.max_by("category", "cat_last").alias("winner"),
        )
        .where(F.col("n_categories") >= 2)
        .select(
            "tag_key",
            F.col("rules").cast("long").alias("rules"),
            F.transform("ordered", lambda s: s["category"]).alias("categories"),
            "winner",
        )
    )


def tag_pieces(ledger: DataFrame, *keep: str) -> DataFrame:
    """Split each line's tags on ',' into pieces (empty pieces kept; null tags
    give one null piece) with the normalized ``tag`` of each piece."""
    return ledger.select(
        "line_id",
        *keep,
        F.posexplode_outer(F.split("tags", ",", -1)).alias("piece_no", "piece"),
    ).select(
        "line_id",
        F.coalesce(F.col("piece_no"), F.lit(0)).cast("int").alias("piece_no"),
        *keep,
        normalize_tag("piece").alias("tag"),
    )


def categorize(ledger: DataFrame, resolved: DataFrame, *keep: str) -> DataFrame:
    """Tag pieces with their category; unknown, empty and null tags are
    Uncategorized.  Spark broadcasts the dictionary when its size allows."""
    lookup = resolved.select("tag_key", F.col("category").alias("rule_category"))
    pieces = tag_pieces(ledger, *keep)
    return pieces.join(lookup, pieces["tag"] == lookup["tag_key"], "left").select(
        "line_id",
        "piece_no",
        *keep,
        "tag",
        F.coalesce("rule_category", F.lit(UNCATEGORIZED)).alias("category"),
    )


def spend_only(tagged: DataFrame) -> DataFrame:
    """Pieces counted as spend: every category except exactly 'Income'."""
    return tagged.where(F.col("category") != F.lit(INCOME))


RUN_BYTES = 3  # length of the character runs that keywords are looked up by
SLOTS_A_KEY = 4


def _runs_at(text: Column, at: Column) -> Column:
    """The run of bytes that begins at ``at`` in ``text`` (binary)."""
    return F.substring(text, at, F.lit(RUN_BYTES))


def _run_places(text: Column | str) -> Column:
    return F.sequence(F.lit(1), F.greatest(F.octet_length(text) - RUN_BYTES + 1, F.lit(1)))


def keyword_index(resolved: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All non-empty keys, dealt over slots by a short run of their characters.

    Of its runs a key takes the one that the fewest keys share, and the run's
    hash gives the slot.  The last slot holds keys shorter than a run.  Returns
    two one-row frames: the ``keys`` in order of their slots, and how many keys
    come before each slot (``before``).
    """
    text = F.col("tag_key").cast("binary")
    keys = resolved.where(F.col("tag_key") != F.lit(""))
    runs = keys.select("first_seq", "tag_key", F.explode(
        F.transform(_run_places("tag_key"), lambda at: _runs_at(text, at))).alias("run"))
    shared = runs.groupBy("run").agg(F.count(F.lit(1)).alias("keys"))
    chosen = runs.join(shared, "run").groupBy("first_seq", "tag_key").agg(F.min_by("run", F.struct("keys", "run")).alias("run"))
    slots = keys.agg((F.count(F.lit(1)) * SLOTS_A_KEY + 1).cast("int").alias("slots"))
    dealt = chosen.withColumn("slots", slots.scalar()).select(
        F.when(F.octet_length("run") < RUN_BYTES, F.col("slots"))
        .otherwise(F.pmod(F.xxhash64("run"), "slots").cast("int")).alias("slot"), "first_seq", "tag_key")
    sizes = slots.select(F.explode(F.sequence(F.lit(0), F.col("slots") + 1)).alias("slot")).join(
        dealt.groupBy("slot").count(), "slot", "left")
    before = F.coalesce(F.sum("count").over(Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counted = sizes.select(F.struct("slot", before.cast("int").alias("before")).alias("s"))
    return (
        dealt.agg(F.array_sort(F.collect_list(F.struct("slot", "first_seq", "tag_key"))).alias("keys")),
        counted.agg(F.transform(F.array_sort(F.collect_list("s")), lambda s: s["before"]).alias("before")),
    )


def keyword_tags(df: DataFrame, text_col: str, resolved: DataFrame, out_col: str = "tags") -> DataFrame:
    """Attach every dictionary key found anywhere in the lower-cased text,
    in dictionary order, joined with ', ' (null when none).

    Only keys that share a run of characters with the text are searched for in
    it, so the work hardly grows with the dictionary.  The index of keys comes
    as scalar subqueries: computed once, bounded by the dictionary's size, and
    attached to each row without a join or shuffle.  The text is handed to the
    search as a lambda's argument, so it is lower-cased once a row.
    """

    def size(slot: Column) -> Column:
        return F.get("_before", slot + 1) - F.get("_before", slot)

    def found(text: Column, data: Column) -> Column:
        short = F.size("_before") - 2
        slots = F.transform(_run_places(text), lambda at: F.pmod(F.xxhash64(_runs_at(data, at)), short).cast("int"))
        filled = F.filter(F.array_append(slots, short), lambda slot: F.get("_filled", slot))
        near = F.flatten(F.transform(filled, lambda slot: F.slice("_keys", F.get("_before", slot) + 1, size(slot))))
        held = F.array_distinct(F.filter(near, lambda key: text.contains(key["tag_key"])))
        return F.array_sort(F.transform(held, lambda key: F.struct(key["first_seq"], key["tag_key"].alias("tag_key"))))

    text = F.lower(F.col(text_col))
    texts = F.array(F.struct(text.alias("text"), text.cast("binary").alias("data")))
    keys = F.get(F.transform(texts, lambda t: found(t["text"], t["data"])), F.lit(0))
    tags = F.array_join(F.transform(keys, lambda key: key["tag_key"]), ", ")
    index, before = keyword_index(resolved)
    # Most places of a text lead to empty slots, so these are told apart by one look-up.
    places = F.sequence(F.lit(0), F.size("before") - 2)
    filled = before.select(F.transform(places, lambda slot: F.get("before", slot + 1) > F.get("before", slot)).alias("filled"))
    indexed = df.withColumns({"_keys": index.scalar(), "_before": before.scalar(), "_filled": filled.scalar()})
    return indexed.withColumn(out_col, F.nullif(tags, F.lit(""))).drop("_keys", "_before", "_filled")


def entry_category(df: DataFrame, tags_col: str, resolved: DataFrame) -> DataFrame:
    """Look up the whole tag text (stripped, lower-cased) as one key; blank,
    null or unknown text is Uncategorized.  Adds ``entry_category``."""
    lookup = resolved.select(F.col("tag_key").alias("_key"), F.col("category").alias("_cat"))
    keyed = df.withColumn("_lookup", normalize_tag(tags_col))
    return (
        keyed.join(lookup, keyed["_lookup"] == lookup["_key"], "left")
        .withColumn("entry_category", F.coalesce("_cat", F.lit(UNCATEGORIZED)))
        .drop("_lookup", "_key", "_cat")
    )


def new_rules_from_assignments(assignments: DataFrame, rules: DataFrame) -> DataFrame:
    """Keywords in tag assignments that the dictionary lacks, as new rules.

    Pieces are stripped and non-empty; each unknown lower-cased keyword is
    added once, spelled as first written, numbered after the dictionary's
    last rule in order of first appearance.
    """
    resolved = resolve_tag_rules(rules)
    pieces = assignments.select(
        "submitted_at",
        "assignment_id",
        F.posexplode(F.split("new_tags", ",", -1)).alias("pos", "piece"),
    ).select(
        "submitted_at", "assignment_id", "pos", strip_whitespace("piece").alias("tag"),
    ).where(F.col("tag") != F.lit(""))
    known = resolved.select("tag_key")
    unknown = pieces.join(known, F.lower(pieces["tag"]) == known["tag_key"], "left_anti")
    firsts = unknown.groupBy(F.lower("tag").alias("key")).agg(
        F.min_by("tag", F.struct("submitted_at", "assignment_id", "pos")).alias("tag"),
        F.min(F.struct("submitted_at", "assignment_id", "pos")).alias("first_seen"),
    )
    last_seq = rules.agg(F.coalesce(F.max("rule_seq"), F.lit(0)).alias("m")).scalar()
    numbered = index_in_order(firsts, [F.col("first_seen"), F.col("key")])
    return numbered.select(
        (last_seq + F.col("index") + F.lit(1)).cast("long").alias("rule_seq"),
        "tag",
        F.lit(UNCATEGORIZED).alias("category"),
    )
