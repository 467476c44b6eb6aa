"""Bottom-k sketches of word shingles: small, mergeable fingerprints of texts."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Hashes kept of each text; likeness is estimated to within about 1 / sqrt(SIZE).
SIZE = 64
WIDTH = 5


def with_fingerprint(df: DataFrame, text: str, out: str, size: int = SIZE, width: int = WIDTH) -> DataFrame:
    """Add the ``size`` smallest distinct hashes of the text's ``width``-word shingles, in order.

    Words are runs without ASCII white space. A text with fewer words counts as one shingle; null,
    empty and blank texts have an empty fingerprint. Equal texts have equal fingerprints. A column named ``out`` is replaced.
    """
    words = next(name for i in itertools.count() if (name := f"{out}_words{i}") not in df.columns)
    hashes = F.col(words)
    split = F.split(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+")
    n = F.size(hashes)
    shingles = (F.when(n == 0, F.array().cast("array<bigint>"))
                .when(n < width, F.array(F.xxhash64(hashes)))
                .otherwise(F.transform(F.sequence(F.lit(1), F.greatest(n - width + 1, F.lit(1))),
                                       lambda i: F.xxhash64(F.slice(hashes, i, width)))))
    return (df.withColumn(words, F.transform(F.filter(split, lambda w: w != ""), lambda w: F.xxhash64(w)))
            .withColumn(out, F.slice(F.array_sort(F.array_distinct(shingles)), 1, size))
            .drop(words))


def merge(a: Column, b: Column, size: int = SIZE) -> Column:
    """Fingerprint of two parts together."""
    return F.slice(F.array_sort(F.array_union(a, b)), 1, size)


def merge_groups(df: DataFrame, group: str, fingerprint: str, size: int = SIZE) -> DataFrame:
    """``group, fingerprint`` of all parts of each group; Spark drops larger hashes before the shuffle."""
    hashes = df.select(group, F.explode(fingerprint).alias("_hash")).distinct()
    rank = F.row_number().over(Window.partitionBy(group).orderBy("_hash"))
    return (hashes.withColumn("_rank", rank).where(F.col("_rank") <= size)
            .groupBy(group).agg(F.array_sort(F.collect_list("_hash")).alias(fingerprint)))


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of common shingles among all of both texts; 1 for two empty fingerprints."""
    both = merge(a, b, size)
    return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(
        F.size(F.array_intersect(both, F.array_intersect(a, b))) / F.size(both))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact while all of them fit in the fingerprint."""
    reach = (F.element_at(a, size).cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / reach)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of a's shingles that b has too; 1 for an empty a."""
    shared = resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, size)))


def as_text(a: Column) -> Column:
    """Sixteen hexadecimal digits for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")
