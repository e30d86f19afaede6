"""Collapse cumulative snapshots of conversations and render what remains.

A chat log often stores a conversation again after each turn.  The hash of a
conversation's first turns is a running combination of its turns' hashes, so a
snapshot is recognised by finding its final hash among the running hashes of
others.  Only DataFrame operations are used, and no step needs a whole
conversation in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 256                 # turns summed up together on the way to running hashes
PART_TURNS = 1000           # turns rendered into one row


def _turn_hash() -> tuple[Column, Column]:
    """128 bits that identify a turn and its place."""
    said = [F.coalesce("turn", F.lit(-1)), F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))]
    return F.xxhash64(F.lit(1), *said), F.xxhash64(F.lit(2), *said)


def running_hashes(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, a, b): hashes of each conversation up to and including each turn."""
    a, b = _turn_hash()
    # rows that were logged twice count once
    single = turns.select("conv_id", F.coalesce("turn", F.lit(-1)).alias("turn"), a.alias("a"), b.alias("b")).distinct()
    each = (single.groupBy("conv_id", "turn").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
            .withColumn("block", F.floor(F.col("turn") / BLOCK)))
    blocks = each.groupBy("conv_id", "block").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select("conv_id", "block", *[F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"{c}_before")
                                                 for c in "ab"])
    within = Window.partitionBy("conv_id", "block").orderBy("turn")
    return each.withColumns({c: F.bit_xor(c).over(within) for c in "ab"}).join(before, ["conv_id", "block"]).select(
        "conv_id", "turn", *[F.col(c).bitwiseXOR(F.col(f"{c}_before")).alias(c) for c in "ab"])


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The conv_id of each conversation that isn't the beginning of a longer one.

    Of equal conversations the smallest conv_id stays.
    """
    running = running_hashes(turns)
    last = running.groupBy("conv_id").agg(F.max_by(F.struct("turn", "a", "b"), "turn").alias("end")).select(
        "conv_id", "end.*")
    unique = last.groupBy("turn", "a", "b").agg(F.min("conv_id").alias("conv_id"))
    final = last.select("conv_id", F.col("turn").alias("last_turn"))
    inner = running.join(final, "conv_id").where("turn < last_turn").select("turn", "a", "b").distinct()
    return unique.join(inner, ["turn", "a", "b"], "left_anti").select("conv_id")


def render_conversations(turns: DataFrame) -> DataFrame:
    """Maximal conversations of ``turns`` (conv_id, turn, role, text) as chat text.

    Returns conv_id, part, n_turns and chat.  Turns come in order, each as a
    role line and its text between markers.  A conversation of more than
    PART_TURNS turns gives several parts, so that no row grows without bound.
    A turn logged twice appears once; turns that share a number are ordered by
    role and text.  A NULL role reads ``unknown``, a NULL text is empty, a NULL
    turn comes first, and rows without a conv_id are left out, as they belong to
    no conversation.
    """
    named = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"), "role", "text")
    kept = named.join(maximal_conversations(named), "conv_id", "left_semi").distinct()
    said = F.struct("turn", F.coalesce("role", F.lit("unknown")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    part = F.floor(F.greatest("turn", F.lit(0)) / PART_TURNS).alias("part")
    return (kept.groupBy("conv_id", part).agg(F.sort_array(F.collect_list(said)).alias("said"))
            .select("conv_id", "part", F.size("said").cast("long").alias("n_turns"), F.array_join(F.transform(
                "said", lambda s: F.concat(F.lit("<|"), s["role"], F.lit("|>\n"), s["text"], F.lit("<|end|>\n"))), "")
                .alias("chat")))
