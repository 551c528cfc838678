"""Logged conversations as texts for chat training.

Chat logs often hold a snapshot after every turn, each repeating the turns
before.  A rolling hash over the turns identifies every prefix of every
conversation; a conversation that is a prefix of a longer one is dropped, and of
equal ones one stays.  What is left is rendered with role markers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.staging import checkpointed

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def _harmless(text: Column) -> Column:
    """``text`` without turn markers, so that it can't begin or end a turn.

    Where taking markers out leaves a new one, that one gets a space.
    """
    marker = r"\|im_(start|end)\|>"
    return F.regexp_replace(F.regexp_replace(text, f"<{marker}", ""), f"<(?={marker})", "< ")


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` of conversations that no longer one begins with, and how many ``copies`` each has.

    Conversations are compared by the roles and texts of their turns in order;
    of equal ones the smallest ``conv_id`` stays.
    """
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    upto = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = turns.select("conv_id", "turn", "role", "text", F.row_number().over(in_order).alias("length"))
    hashed = placed.withColumns({
        "a": F.xxhash64("length", "role", "text"), "b": F.xxhash64(F.lit("b"), "length", "role", "text")})
    prefixes = checkpointed(hashed.select(
        "conv_id", "length", F.bit_xor("a").over(upto).alias("a"), F.bit_xor("b").over(upto).alias("b"),
        F.lead("length").over(in_order).isNull().alias("whole")))
    begun = prefixes.where(~F.col("whole")).select("length", "a", "b").distinct()
    whole = prefixes.where("whole").groupBy("length", "a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("copies"))
    return whole.join(begun, ["length", "a", "b"], "left_anti").select("conv_id", F.col("length").cast("long").alias("n_turns"), "copies")


def render_conversations(turns: DataFrame) -> DataFrame:
    """One text per maximal conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``n_turns``, ``copies`` and ``rendered``.  Repeated rows
    count once; turns with the same number stand in order of role and text.  A
    null role is shown as ``unknown`` and a null text as an empty one.  Turn
    markers inside a role or text are taken out, so they can't forge a turn.  Rows
    without a ``conv_id`` belong to no conversation and are left out.
    """
    clean = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", _harmless(F.coalesce("role", F.lit("unknown"))).alias("role"),
        _harmless(F.coalesce("text", F.lit(""))).alias("text")).distinct()
    kept = maximal_conversations(clean)
    shown = F.transform(
        F.array_sort("turns"), lambda t: F.concat(F.lit(TURN_START), t["role"], F.lit("\n"), t["text"], F.lit(TURN_END)))
    texts = clean.join(kept.select("conv_id"), "conv_id", "left_semi").groupBy("conv_id").agg(
        F.collect_list(F.struct("turn", "role", "text")).alias("turns"))
    return texts.select("conv_id", F.array_join(shown, "\n").alias("rendered")).join(kept, "conv_id").select(
        "conv_id", "n_turns", "copies", "rendered")
