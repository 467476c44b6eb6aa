"""Collapse logged snapshots of growing conversations and render what is left for training."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def collapse_snapshots(turns: DataFrame) -> DataFrame:
    """Keep the conversations that are no beginning of another one, rendered as one text each.

    ``turns`` has ``conv_id, turn, role, text``. A log that stores a conversation again after every
    turn holds all its beginnings; of equal conversations the smallest ``conv_id`` stays. Beginnings
    are compared by a rolling hash over roles and texts in turn order, computed as a running window,
    so no conversation is gathered to compare it. Returns ``conv_id, n_turns, n_copies`` (equal
    conversations, itself included) and ``rendered``.

    Rows without a ``conv_id`` are left out, repeated rows count once, a null turn comes first, turns
    with equal numbers follow role and text, and a null role or text counts as empty.
    """
    rows = (turns.where("conv_id IS NOT NULL")
            .select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
            .distinct())
    light = rows.select("conv_id", "turn", "role", F.xxhash64("text").alias("said"), F.xxhash64("role", "text").alias("turn_hash"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "said")
    placed = light.select("conv_id", "turn_hash", F.row_number().over(order).alias("at"),
                          F.lead(F.lit(1)).over(order).isNull().alias("last"))
    so_far = Window.partitionBy("conv_id").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    prefixes = placed.select("conv_id", "at", "last", F.bit_xor(F.xxhash64("at", "turn_hash")).over(so_far).alias("prefix"))
    whole = (prefixes.where("last").groupBy("at", "prefix")
             .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")))
    longer = prefixes.where("NOT last").select("at", "prefix").distinct()
    kept = whole.join(longer, ["at", "prefix"], "left_anti").select("conv_id", F.col("at").alias("n_turns"), "n_copies")
    turn = F.struct("turn", "role", F.xxhash64("text").alias("said"), "text")
    return (rows.join(kept, "conv_id").groupBy("conv_id", "n_turns", "n_copies")
            .agg(F.array_sort(F.collect_list(turn)).alias("turns"))
            .select("conv_id", F.col("n_turns").cast("long").alias("n_turns"), "n_copies",
                    F.array_join(F.transform("turns", lambda t: F.concat(
                        F.lit("<|"), t["role"], F.lit("|>\n"), t["text"], F.lit("\n<|end|>\n"))), "").alias("rendered")))
