"""Writing tables, views and CSV hand-over files.

Tables are written as Parquet folders with ``mode("overwrite")``: a build replaces the previous
table at its location in one Spark write. Partitioned tables are rebalanced on their partition
columns first, so adaptive execution sizes the output files (splitting a busy month over several
tasks, merging small ones) instead of sending a whole month to one task.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from martkit.session import materialize


def layer_path(root: str, schema: str, name: str) -> str:
    """Location of table ``name`` in layer ``schema`` below ``root``."""
    return f"{root.rstrip('/')}/{schema}/{name}"


def _exists(spark: SparkSession, path: str, fmt: str) -> bool:
    try:
        spark.read.format(fmt).load(path)
    except AnalysisException:
        return False
    return True


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                fmt: str = "parquet", rebalance: bool = True) -> str:
    """Store ``df`` at ``path``, fully replacing what was there, optionally partitioned.

    A partitioned table is rebalanced on its partition columns first (``rebalance=False`` writes
    each task's rows directly, for outputs with few partitions that are already small). Where a table
    exists already, the new rows are computed and stored aside first, so a failing job leaves the old
    table as it was.
    """
    writer_df = materialize(df) if _exists(df.sparkSession, path, fmt) else df
    if partition_by and rebalance:
        writer_df = writer_df.hint("rebalance", *partition_by)
    w = writer_df.write.format(fmt).mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)
    return path


def register_table(spark: SparkSession, schema: str, name: str, path: str, schema_location: str,
                   partitioned: bool = False, fmt: str = "parquet") -> str:
    """Make a stored table queryable as ``schema.name`` in the session catalog.

    The catalog entry points at the files (an external table), so dropping the entry keeps the
    data. The schema is created at ``schema_location`` if it does not exist yet.
    """
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}` LOCATION '{schema_location}'")
    spark.sql(f"DROP TABLE IF EXISTS `{schema}`.`{name}`")
    spark.sql(f"CREATE TABLE `{schema}`.`{name}` USING {fmt} LOCATION '{path}'")
    if partitioned:
        spark.sql(f"ALTER TABLE `{schema}`.`{name}` RECOVER PARTITIONS")
    return f"{schema}.{name}"


def read_table(spark: SparkSession, path: str, columns: list[str] | None = None,
               fmt: str = "parquet") -> DataFrame:
    """Read a stored table back, with columns in the given order.

    Partition columns come back last from a partitioned folder, so callers name the order.
    """
    df = spark.read.format(fmt).load(path)
    return df.select(*columns) if columns else df


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a model as a temporary view without storing it."""
    df.createOrReplaceTempView(name)
    return df


def export_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as CSV files with a header line into folder ``path`` (replacing it)."""
    df.write.mode("overwrite").option("header", True).csv(path)
    return path


def import_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files with a header line and declared types; a bad row fails the read."""
    return spark.read.csv(path, header=True, schema=schema, mode="FAILFAST", enforceSchema=False)
