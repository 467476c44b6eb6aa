"""Queries over the legacy data dictionary (tables, columns, index columns) that drive a schema
migration. All inputs are DataFrames, so a dictionary read over JDBC or from files works alike."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.functions.types import is_fallback, target_type


def _select(df: DataFrame, database: str | None, table: str | None = None) -> DataFrame:
    if database is not None:
        df = df.where(F.col("database_name") == database)
    if table is not None:
        df = df.where(F.col("table_name") == table)
    return df


def list_tables(tables: DataFrame, database: str | None = None) -> DataFrame:
    """Base tables (kind exactly 'T') of ``database`` (or every database), sorted."""
    return (_select(tables, database).where(F.col("table_kind") == "T")
            .select("database_name", "table_name").orderBy("database_name", "table_name"))


COLUMN_DETAILS = ["database_name", "table_name", "column_name", "column_type", "column_length",
                  "decimal_total_digits", "decimal_fractional_digits", "column_id", "nullable"]


def column_details(columns: DataFrame, database: str | None = None, table: str | None = None) -> DataFrame:
    """Column details of the selected tables, in column order."""
    return (_select(columns, database, table).select(*COLUMN_DETAILS)
            .orderBy("database_name", "table_name", "column_id"))


def primary_keys(indices: DataFrame, tables: DataFrame, database: str | None = None,
                 table: str | None = None) -> DataFrame:
    """Columns of unique primary indexes of tables listed in the dictionary, in key order."""
    listed = tables.select("database_name", "table_name")
    pk = _select(indices, database, table).where((F.col("unique_flag") == "Y") & (F.col("index_type") == "P"))
    return (pk.join(listed, ["database_name", "table_name"], "left_semi")
            .select("database_name", "table_name", "column_name", "column_position")
            .orderBy("database_name", "table_name", "column_position"))


def map_types(columns: DataFrame) -> DataFrame:
    """Every dictionary column with its lakehouse ``target_type`` and ``is_fallback`` flag."""
    return columns.select(
        "database_name", "table_name", "column_name", "column_type",
        target_type("column_type", "decimal_total_digits", "decimal_fractional_digits").alias("target_type"),
        is_fallback("column_type").alias("is_fallback"))


def migration_plan(tables: DataFrame, columns: DataFrame, indices: DataFrame) -> DataFrame:
    """Per base table: column counts (all, fallback, untyped, required) and its primary key."""
    base = tables.where(F.col("table_kind") == "T").select("database_name", "table_name")
    counts = columns.groupBy("database_name", "table_name").agg(
        F.count(F.lit(1)).alias("column_count"),
        F.count_if(is_fallback("column_type")).alias("fallback_columns"),
        F.count_if(F.col("column_type").isNull()).alias("untyped_columns"),
        F.count_if(F.col("nullable") == "N").alias("not_null_columns"))
    keys = (primary_keys(indices, tables).groupBy("database_name", "table_name").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("column_position", "column_name"))),
                                 lambda x: x["column_name"]), ",").alias("primary_key")))
    j = base.join(counts, ["database_name", "table_name"], "left").join(keys, ["database_name", "table_name"], "left")
    return j.select("database_name", "table_name",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ("column_count", "fallback_columns", "untyped_columns", "not_null_columns")],
                    "primary_key")


def schema_compare(tables: DataFrame, columns: DataFrame, legacy: str = "retail_legacy",
                   lake: str = "retail_lake") -> DataFrame:
    """Column-by-column comparison of mapped types for tables listed in both databases."""
    def names(db):
        return tables.where(F.col("database_name") == db).select("table_name").distinct()

    common = names(legacy).join(names(lake), "table_name")
    mapped = map_types(columns)

    def side(db, alias):
        return (mapped.where(F.col("database_name") == db).join(common, "table_name", "left_semi")
                .select("table_name", "column_name", F.col("target_type").alias(alias), F.lit(True).alias(f"__in_{alias}")))

    j = side(legacy, "legacy_type").join(side(lake, "lake_type"), ["table_name", "column_name"], "full")
    in_legacy, in_lake = F.col("__in_legacy_type").isNotNull(), F.col("__in_lake_type").isNotNull()
    status = (F.when(~in_lake, "missing_in_lake").when(~in_legacy, "missing_in_legacy")
              .when(F.col("legacy_type") == F.col("lake_type"), "match").otherwise("type_differs"))
    return j.select("table_name", "column_name", "legacy_type", "lake_type", status.alias("status"))


def create_statements(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """``database_name, table_name, ddl``: the statement that creates each base table with its mapped types.

    A table without columns, or with two column names that differ in case only, can't be created: its
    ``ddl`` is null.
    """
    def quoted(name):
        return F.concat(F.lit("`"), F.replace(F.col(name), F.lit("`"), F.lit("``")), F.lit("`"))

    kind = F.coalesce(target_type("column_type", "decimal_total_digits", "decimal_fractional_digits"), F.lit("STRING"))
    text = F.concat(quoted("column_name"), F.lit(" "), kind, F.when(F.col("nullable") == "N", " NOT NULL").otherwise(""))
    listed = columns.groupBy("database_name", "table_name").agg(
        F.array_sort(F.collect_list(F.struct("column_id", "column_name", text.alias("text")))).alias("c"),
        F.count_distinct(F.lower("column_name")).alias("names"))
    ddl = F.when(F.size("c") == F.col("names"), F.concat(
        F.lit("CREATE TABLE "), quoted("database_name"), F.lit("."), quoted("table_name"), F.lit(" ("),
        F.array_join("c.text", ", "), F.lit(")")))
    return (tables.where("table_kind = 'T'").select("database_name", "table_name")
            .join(listed, ["database_name", "table_name"], "left").select("database_name", "table_name", ddl.alias("ddl")))
