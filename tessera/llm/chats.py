"""Logged chats reduced to whole conversations and rendered as training text.

A chat that is logged after every turn leaves snapshots, each the beginning of the next. Every
turn gets a rolling hash of the conversation up to it; a conversation whose last hash occurs
inside a longer one is such a snapshot and goes. Equal conversations are reduced to one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def prefix_hashes(chats: DataFrame) -> DataFrame:
    """Number the turns of each conversation and hash all turns up to each of them.

    Adds ``place`` (from 1), ``n_turns``, ``h1`` and ``h2``. Rows repeated in full count once;
    turns are in the order of ``turn``, then role and text, nulls first. A null role or text
    differs from an empty one. Rows without a ``conv_id`` belong to no conversation and go.
    """
    turns = chats.select("conv_id", "turn", "role", "text").where("conv_id is not null").distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    said = ["place", F.col("role").isNull(), "role", F.col("text").isNull(), "text"]
    sizes = turns.groupBy("conv_id").agg(F.count(F.lit(1)).alias("n_turns"))
    return (
        turns.withColumn("place", F.row_number().over(order))
        .withColumn("h1", F.bit_xor(F.xxhash64(F.lit(1), *said)).over(so_far))
        .withColumn("h2", F.bit_xor(F.xxhash64(F.lit(2), *said)).over(so_far))
        .join(sizes, "conv_id")
    )


def maximal(hashed: DataFrame) -> DataFrame:
    """``conv_id`` of conversations that begin no longer one; of equal ones the smallest id."""
    key = ["place", "h1", "h2"]
    whole = hashed.where("place = n_turns").groupBy(*key).agg(F.min("conv_id").alias("conv_id"))
    inside = hashed.where("place < n_turns").select(*key).distinct()
    return whole.join(inside, key, "left_anti").select("conv_id")


def render(chats: DataFrame) -> DataFrame:
    """One row per maximal conversation: ``conv_id, n_turns, text, replies``.

    Each turn reads ``<|im_start|>role``, a line break, its text and ``<|im_end|>``. ``replies``
    gives start and end of every assistant turn's own text, in characters, for a loss mask; it
    holds whatever the texts contain. Null roles and texts render as empty.
    """
    hashed = prefix_hashes(chats)
    head = F.concat(F.lit("<|im_start|>"), F.coalesce("role", F.lit("")), F.lit("\n"))
    body = F.coalesce("text", F.lit(""))
    so_far = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    kept = hashed.join(maximal(hashed), "conv_id", "left_semi").withColumn(
        "_piece", F.concat(head, body, F.lit("<|im_end|>\n"))
    ).withColumn("_end", F.sum(F.length("_piece")).over(so_far) - F.lit(len("<|im_end|>\n")))
    turn = F.struct("place", "_piece", "role", (F.col("_end") - F.length(body)).alias("start"), F.col("_end").alias("end"))
    listed = kept.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("_turns"))
    replies = F.filter("_turns", lambda t: t["role"] == "assistant")
    return listed.select(
        "conv_id", F.size("_turns").alias("n_turns"), F.array_join("_turns._piece", "").alias("text"),
        F.transform(replies, lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"))).alias("replies"),
    )


def training_chats(spark, folder: str) -> DataFrame:
    """Every maximal conversation as training text."""
    return render(spark.read.parquet(f"{folder}/conversations.parquet"))
