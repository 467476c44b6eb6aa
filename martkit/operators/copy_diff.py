"""Find the rows in which two copies of a table differ, without bringing the copies together.

Each copy is summed up where it lies: one checksum for every small range of keys, and from those one for
every wide range. Only the checksums of wide ranges are compared throughout; small ones within the wide
ranges that differ; and those of single keys within the small ranges that differ. Rows are moved and
compared column by column only for the keys that are left. Checksums don't depend on the order or
storage of rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.session import materialize

# Keys in a small range, and small ranges in a wide one, as powers of two.
LEAF_BITS, FAN_BITS = 5, 10


@dataclass(frozen=True)
class CopyDiff:
    """``differences`` holds a row for each key that isn't the same in both copies; the numbers tell how many
    full rows were moved to find them, out of how many."""

    differences: DataFrame
    moved_rows: int
    all_rows: int


def _leaf(key: str) -> Column:
    return F.shiftright(F.col(key).cast("long"), LEAF_BITS)


def checksums(table: DataFrame, by: Column) -> DataFrame:
    """``by, n, a, b`` for each row: the number 1 and two 64-bit checksums of the row."""
    # A hash skips nulls, so whether a value is there goes in beside it.
    values = [x for c in sorted(table.columns) for x in (F.col(c).isNull(), F.col(c))]
    return table.select(by, F.lit(1).cast("long").alias("n"), *[F.xxhash64(F.lit(i), *values).alias(name) for i, name in enumerate("ab")])


def _summed(rows: DataFrame, by: str | Column) -> DataFrame:
    """``n`` and the checksums of all rows with the same ``by``."""
    return rows.groupBy(by).agg(F.sum("n").alias("n"), F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))


def _differing(source: DataFrame, target: DataFrame, by: str) -> DataFrame:
    """The ranges whose checksums differ or that only one side has.

    What is equal on both sides cancels out, so one sum over both finds them.
    """
    both = source.unionByName(target.withColumn("n", -F.col("n")))
    return _summed(both, by).where("n != 0 OR a != 0 OR b != 0").select(by)


def diff_copies(source: DataFrame, target: DataFrame, key: str) -> CopyDiff:
    """Compare two tables that hold each ``key``, a whole number, once.

    ``differences`` has the key, ``status`` (``missing_in_target``, ``missing_in_source`` or ``differs``) and
    ``differing_columns``, sorted by name and null unless the status is ``differs``. Nulls equal each other and
    text is compared exactly.
    """
    target = target.select(*source.columns)
    leaves = [materialize(_summed(checksums(side, _leaf(key).alias("leaf")), "leaf")) for side in (source, target)]
    ranges = [side.withColumn("wide", F.shiftright("leaf", FAN_BITS)) for side in leaves]
    tops = materialize(_differing(*ranges, "wide"))
    within = [side.join(tops, "wide", "left_semi").drop("wide") for side in ranges]
    opened = materialize(_differing(*within, "leaf"))
    first, last = opened.agg(F.min("leaf"), F.max("leaf")).first()

    def within_opened(side: DataFrame) -> DataFrame:
        if first is None:
            return side.limit(0)
        near = side.where(F.col(key).between(first << LEAF_BITS, ((last + 1) << LEAF_BITS) - 1))
        return near.join(opened, _leaf(key) == opened["leaf"], "left_semi")

    near = [within_opened(side) for side in (source, target)]
    keys = materialize(_differing(*[checksums(side, F.col(key).alias("__key")) for side in near], "__key"))
    a, b = (materialize(side.join(keys, F.col(key) == keys["__key"], "left_semi")) for side in near)
    both = (a.select(F.col(key), F.struct(*a.columns).alias("s"))
            .join(b.select(F.col(key), F.struct(*b.columns).alias("t")), key, "full"))
    names = F.array_compact(F.array(*[F.when(~F.col(f"s.{c}").eqNullSafe(F.col(f"t.{c}")), c)
                                      for c in sorted(source.columns) if c != key]))
    status = F.when(F.col("t").isNull(), "missing_in_target").when(F.col("s").isNull(), "missing_in_source").otherwise("differs")
    differences = (both.select(key, status.alias("status"), names.alias("differing_columns"))
                   .where((F.col("status") != "differs") | (F.size("differing_columns") > 0))
                   .withColumn("differing_columns", F.when(F.col("status") == "differs", F.col("differing_columns"))))
    total = sum(side.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0] for side in leaves)
    return CopyDiff(differences, a.count() + b.count(), total)
