"""Deal records over weighted shards so that a change of the shard count moves few of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Groups in which the records of a shard are numbered; the table of their sizes is broadcast and
# holds one short row for each group and shard.
NUMBERING_GROUPS = 4096


def shard_of(key: Column | str, weights: list[float]) -> Column:
    """Shard with the highest score for the key (rendezvous hashing).

    Every shard draws a number from the key alone and divides its logarithm by the shard's weight.
    A new shard only takes the keys on which it wins, so nothing moves between the others. Shares
    follow the weights. A null key is a key like any other.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("weights must be positive, one for each shard")
    column = F.col(key) if isinstance(key, str) else key

    def score(shard: int, weight: float) -> Column:
        drawn = (F.shiftrightunsigned(F.xxhash64(F.lit(shard), column), 11) + F.lit(0.5)) / F.lit(float(2**53))
        return F.struct((F.lit(float(weight)) / -F.log(drawn)).alias("score"), F.lit(shard).alias("shard"))

    scores = [score(i, w) for i, w in enumerate(weights)]
    return (F.greatest(*scores) if len(scores) > 1 else scores[0])["shard"]


def number_within_shards(df: DataFrame, shard: str, order: list[str], slot: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without a gap, without gathering a shard in one task.

    Rows are dealt into groups by a hash of the ``order`` columns, counted by group, and numbered
    within groups from there on. Rows equal in all these columns are interchangeable. A column of
    ``df`` named ``slot`` is replaced; all others stay, whatever their names.
    """
    # The table's own columns travel in one struct, so that no name of theirs meets a helper's.
    grouped = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns if c != slot]).alias("row"), F.col(shard).alias("shard"),
                        F.struct(*order).alias("order"), F.pmod(F.xxhash64(*order), F.lit(NUMBERING_GROUPS)).cast("int").alias("part"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (grouped.groupBy("shard", "part").agg(F.count("*").alias("n"))
              .select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    numbered = grouped.withColumn("at", F.row_number().over(Window.partitionBy("shard", "part").orderBy("order")))
    return (numbered.join(F.broadcast(starts), ["shard", "part"])
            .select("row.*", (F.col("start") + F.col("at") - 1).alias(slot)))


def write_shards(df: DataFrame, key: str, weights: list[float], path: str) -> None:
    """Write ``df`` below ``path`` in one folder for each shard, with evenly sized files."""
    (df.withColumn("shard", shard_of(key, weights)).hint("rebalance", "shard")
     .write.partitionBy("shard").parquet(path))
