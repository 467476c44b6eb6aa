"""Build the marts in two environments and compare what each of them stores."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators import reconcile
from martkit.plans import builds
from martkit.plans.reconcile_jobs import COUNTS_SCHEMA, MigrationVerificationFailed, table_counts
from martkit.session import job_root, materialize, resolve_run_ts
from martkit.sources.sinks import export_csv, import_csv, layer_path, read_table
from martkit.sources.tables import LOOKUP_TABLES, load_lookup, read_sources

# What identifies a row of each mart.
ROW_IDS = {
    "dim_customers": ["customer_id"],
    "fact_orders": ["order_id"],
    "dim_products": ["product_id"],
    "customer_sales_summary": ["customer_id", "order_year", "order_month"],
}


@dataclass(frozen=True)
class Environment:
    """Where an environment reads its sources and stores its marts, and in which table format.

    Without ``root`` the marts go to a scratch folder.
    """

    name: str
    source_root: str
    root: str | None = None
    fmt: str = "parquet"


def build_environment(spark: SparkSession, env: Environment, run_ts=None) -> Environment:
    """Store the four marts of an environment; the legacy one reads no lookup. Returns where they are."""
    root = job_root(spark, env.root, f"environment_{env.name}")
    lookups = {} if env.name == builds.LEGACY else {
        name: load_lookup(spark, env.source_root, name) for name in LOOKUP_TABLES}
    builds.store_core_marts(spark, read_sources(spark, env.source_root), lookups, root, run_ts, env.fmt)
    builds.store_customer_sales_summary(spark, root, run_ts, env.fmt)
    return Environment(env.name, env.source_root, root, env.fmt)


def compare_stored_counts(spark: SparkSession, legacy: Environment, lakehouse: Environment,
                          fail_on_mismatch: bool = True) -> DataFrame:
    """Count two built environments, hand the counts over as CSV reports and compare those.

    A table that fails the comparison ends the job with :class:`MigrationVerificationFailed`.
    """
    reports = []
    for env in (legacy, lakehouse):
        folder = layer_path(env.root, "verification", "count_report")
        export_csv(table_counts(spark, env.source_root, env.name, env.root, env.fmt), folder)
        reports.append(import_csv(spark, folder, COUNTS_SCHEMA))
    compared = materialize(reconcile.compare_counts(*reports, include_missing=True))
    failed = [r.table_name for r in compared.where("status = 'FAIL'").select("table_name").collect()]
    if failed and fail_on_mismatch:
        raise MigrationVerificationFailed(f"counts differ in {', '.join(sorted(failed))}")
    return compared


def _both(spark: SparkSession, source_root: str, legacy: Environment | None, lakehouse: Environment | None,
          run_ts) -> tuple[Environment, Environment]:
    run_ts = resolve_run_ts(spark, run_ts)
    return (build_environment(spark, legacy or Environment(builds.LEGACY, source_root), run_ts),
            build_environment(spark, lakehouse or Environment("lakehouse", source_root), run_ts))


def environments_compare(spark: SparkSession, source_root: str, legacy: Environment | None = None,
                         lakehouse: Environment | None = None, run_ts=None) -> DataFrame:
    """Build both environments, count both and compare the counts table by table."""
    return compare_stored_counts(spark, *_both(spark, source_root, legacy, lakehouse, run_ts))


def differing_values(legacy: DataFrame, lakehouse: DataFrame, row_id: list[str]) -> DataFrame:
    """``column_name, legacy_only, lakehouse_only``: values of each column that only one side has.

    A value belongs to its row's id; equal pairs of id and value cancel one to one, and nulls equal
    each other. One pass sums up the pairs of each column by 64-bit checksums, whatever their order; pairs
    are moved and counted only for the columns whose sums differ.
    """
    columns = [c for c in legacy.columns if c != "loaded_at"]
    rows = (legacy.select(*columns, F.lit(1).alias("side"))
            .unionByName(lakehouse.select(*columns, F.lit(-1).alias("side"))))

    def checksum(*names):
        # A hash skips nulls, so whether a value is there goes in beside it.
        return F.xxhash64(*[x for c in names for x in (F.col(c).isNull(), F.col(c))])

    def cancels(c):
        # Repeated pairs count, so checksums are added up, in halves. A sum that overflows is null: not known to cancel.
        pair = checksum(*row_id, c)
        halves = pair.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(pair, 32)
        return F.coalesce(reduce(Column.__and__, [F.try_sum(half * F.col("side")) == 0 for half in halves]), F.lit(False))

    equal = rows.agg(*[cancels(c).alias(c) for c in columns]).first()

    def counted(c):
        pairs = rows.groupBy(*dict.fromkeys([*row_id, c])).agg(F.sum("side").alias("surplus"))
        return pairs.agg(*[F.coalesce(F.sum(F.greatest(n, F.lit(0))), F.lit(0)).alias(name) for name, n in (
            ("legacy_only", F.col("surplus")), ("lakehouse_only", -F.col("surplus")))]).select(F.lit(c).alias("column_name"), "*")

    same = legacy.sparkSession.createDataFrame([(c, 0, 0) for c in columns if equal[c]],
                                               "column_name string, legacy_only long, lakehouse_only long")
    return reduce(DataFrame.unionByName, [counted(c) for c in columns if not equal[c]], same)


def marts_content_compare(spark: SparkSession, source_root: str, legacy: Environment | None = None,
                          lakehouse: Environment | None = None, run_ts=None) -> DataFrame:
    """Build both environments and count, for every mart column, the values that differ."""
    old, new = _both(spark, source_root, legacy, lakehouse, run_ts)

    def mart(env, name):
        return read_table(spark, layer_path(env.root, builds.MARTS_SCHEMA, name), fmt=env.fmt)

    return reduce(DataFrame.unionByName, [
        differing_values(mart(old, name), mart(new, name), row_id).select(F.lit(name).alias("table_name"), "*")
        for name, row_id in ROW_IDS.items()])
