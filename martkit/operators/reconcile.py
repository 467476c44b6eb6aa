"""Row-count reconciliation between two environments.

Counts are tiny (one row per table and environment), but everything stays a DataFrame so the
comparison, the verdict and the stored report are one Spark plan; nothing is collected to decide.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COUNT_COLUMNS = ["table_name", "record_count", "environment"]
COMPARISON_COLUMNS = ["table_name", "record_count_source", "record_count_target", "count_diff",
                      "diff_percentage", "status"]


def table_counts(tables: dict[str, DataFrame], environment: str = "lakehouse") -> DataFrame:
    """``table_name, record_count, environment`` for each named table, sorted by name."""
    parts = [df.agg(F.count(F.lit(1)).alias("record_count"))
             .select(F.lit(name).alias("table_name"), "record_count", F.lit(environment).alias("environment"))
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts).orderBy("table_name")


def latest_counts(counts: DataFrame) -> DataFrame:
    """One count per environment and table: the latest ``counted_at``; among ties the largest count.

    Exact repeated rows cannot change a maximum, so no separate deduplication is needed.
    """
    best = counts.groupBy("environment", "table_name").agg(
        F.max(F.struct("counted_at", "record_count")).alias("best"))
    return best.select("environment", "table_name", F.col("best.record_count").alias("record_count"))


def diff_percentage(source: F.Column, target: F.Column) -> F.Column:
    """(target - source) / source * 100, rounded to 2 places with ties to even.

    0.0 when both are 0; null when only the source is 0. ``rint`` rounds the scaled value the
    way NumPy does, which is how the comparison has always been scored.
    """
    pct = F.try_divide((target - source).cast("double"), source.cast("double")) * 100
    rounded = F.rint(pct * 100) / 100
    return F.when((source == 0) & (target == 0), F.lit(0.0)).otherwise(rounded)


def compare_counts(source: DataFrame, target: DataFrame, tolerance_pct: float = 1.0,
                   include_missing: bool = False) -> DataFrame:
    """Compare per-table counts of a source and a target environment.

    Inputs have ``table_name, record_count``. A table passes when the absolute rounded
    percentage is strictly below ``tolerance_pct``. Tables counted on one side only are left out,
    or with ``include_missing`` kept with null figures and status 'FAIL'.
    """
    s = source.select("table_name", F.col("record_count").alias("record_count_source"))
    t = target.select("table_name", F.col("record_count").alias("record_count_target"))
    j = s.join(t, "table_name", "full" if include_missing else "inner")
    src, tgt = F.col("record_count_source"), F.col("record_count_target")
    pct = diff_percentage(src, tgt)
    return j.select(
        "table_name", src, tgt, (tgt - src).alias("count_diff"), pct.alias("diff_percentage"),
        F.when(F.abs(pct) < F.lit(float(tolerance_pct)), "PASS").otherwise("FAIL").alias("status"))


def compare_environments(counts: DataFrame, source_env: str = "legacy", target_env: str = "lakehouse",
                         tolerance_pct: float = 1.0, include_missing: bool = False) -> DataFrame:
    """Compare the latest counts of two environments found in one count report."""
    latest = latest_counts(counts)
    return compare_counts(latest.where(F.col("environment") == source_env),
                          latest.where(F.col("environment") == target_env),
                          tolerance_pct, include_missing).select(*COMPARISON_COLUMNS)


def reconcile_summary(comparison: DataFrame) -> DataFrame:
    """One row: tables checked, passed, failed, the failed names (sorted, ', '-joined), verdict."""
    failed = F.col("status") == "FAIL"
    return comparison.agg(
        F.count(F.lit(1)).alias("tables_checked"),
        F.count_if(F.col("status") == "PASS").alias("tables_passed"),
        F.count_if(failed).alias("tables_failed"),
        F.array_join(F.sort_array(F.collect_list(F.when(failed, F.col("table_name")))), ", ")
        .alias("failed_tables"),
    ).select("tables_checked", "tables_passed", "tables_failed",
             F.coalesce("failed_tables", F.lit("")).alias("failed_tables"),
             F.when(F.col("tables_failed") == 0, "PASS").otherwise("FAIL").alias("verdict"))
