"""Cross-environment count report, comparison and migration verdict, as jobs.

Run ``python -m martkit.plans.reconcile_jobs <folder-with-env_row_counts> <output-folder>`` to
store the comparison and exit with status 1 when the migration fails verification.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from martkit.operators import reconcile
from martkit.plans import builds
from martkit.plans.checks import lazy_models
from martkit.session import job_root
from martkit.sources.sinks import export_csv, import_csv, layer_path, read_table, write_table
from martkit.sources.tables import LOOKUP_TABLES, load_lookup, read_source, read_sources

COUNTS_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("record_count", T.LongType()),
    T.StructField("environment", T.StringType()),
])


class MigrationVerificationFailed(RuntimeError):
    """Raised when at least one table fails the count comparison."""


def table_counts(spark: SparkSession, source_root: str, environment: str = "lakehouse",
                 root: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Rows of the three sources and three core marts in one environment, sorted by table name.

    The marts are counted as stored below the warehouse ``root``, so a missing or cut mart shows.
    Without a root the rows that a build would store are counted, and only the columns that decide
    their number are read.
    """
    sources = read_sources(spark, source_root)
    if root is None:
        lookups = [None if environment == builds.LEGACY else load_lookup(spark, source_root, name) for name in LOOKUP_TABLES]
        models = lazy_models(*sources.values(), *lookups)
        marts = {name: models[name] for name in builds.CORE_MARTS}
    else:
        marts = {name: read_table(spark, layer_path(root, builds.MARTS_SCHEMA, name), fmt=fmt)
                 for name in builds.CORE_MARTS}
    return reconcile.table_counts({f"source.{name}": df for name, df in sources.items()} | marts, environment)


def csv_roundtrip(spark: SparkSession, source_root: str, folder: str | None = None,
                  environment: str = "lakehouse") -> DataFrame:
    """Export the count report as CSV with a header line and read it back with declared types."""
    folder = job_root(spark, folder, "count_report_csv")
    export_csv(table_counts(spark, source_root, environment), folder)
    return import_csv(spark, folder, COUNTS_SCHEMA).orderBy("table_name")


def reconcile_counts(spark: SparkSession, source_root: str) -> DataFrame:
    """Legacy against lakehouse counts per table, for tables counted on both sides."""
    return reconcile.compare_environments(read_source(spark, source_root, "env_row_counts"))


def reconcile_counts_with_missing(spark: SparkSession, source_root: str) -> DataFrame:
    """As :func:`reconcile_counts`, failing tables counted on one side only."""
    return reconcile.compare_environments(read_source(spark, source_root, "env_row_counts"),
                                          include_missing=True)


def migration_verify(spark: SparkSession, source_root: str, root: str | None = None,
                     include_missing: bool = False, fail_on_mismatch: bool = False) -> DataFrame:
    """Store the per-table comparison and return the one-row verdict.

    With ``fail_on_mismatch`` the job raises :class:`MigrationVerificationFailed` after storing
    the comparison when the verdict is 'FAIL'.
    """
    root = job_root(spark, root, "migration_verify")
    comparison = reconcile.compare_environments(read_source(spark, source_root, "env_row_counts"),
                                                include_missing=include_missing)
    path = write_table(comparison, layer_path(root, "verification", "count_comparison"))
    summary = reconcile.reconcile_summary(read_table(spark, path))
    if fail_on_mismatch:
        verdict = summary.select("verdict").first()[0]
        if verdict != "PASS":
            raise MigrationVerificationFailed(f"count comparison failed; see {path}")
    return summary


def main(argv: list[str]) -> int:
    source_root, out = argv[0], argv[1]
    spark = SparkSession.builder.getOrCreate()
    try:
        migration_verify(spark, source_root, out, fail_on_mismatch=True).show(truncate=False)
    except MigrationVerificationFailed as err:
        print(err, file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
