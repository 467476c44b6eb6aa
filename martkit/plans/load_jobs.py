"""Recreate the source tables with their declared types and load every source row into them."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.session import job_root, materialize
from martkit.sources.tables import SOURCE_SCHEMAS, conform_to_schema, read_sources

# Columns that may not be null in each source table.
REQUIRED_COLUMNS = {"customers": ["customer_id"], "retail_orders": ["order_id", "customer_id"],
                    "products": ["product_id"]}


class RequiredColumnNull(ValueError):
    """A required column holds a null; no table was replaced."""


def null_counts(df: DataFrame, columns: list[str]) -> dict[str, int]:
    """Nulls per required column, in one aggregate (one small row to the driver)."""
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns]).first()
    return {c: int(row[c]) for c in columns}


def ddl(schema) -> str:
    """Column list for ``CREATE TABLE`` from a declared schema."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}{'' if f.nullable else ' NOT NULL'}"
                     for f in schema.fields)


def create_and_load(spark: SparkSession, source_root: str, root: str | None = None,
                    schema_name: str = "raw_data") -> DataFrame:
    """Drop and recreate ``customers``, ``retail_orders`` and ``products`` in ``schema_name``
    with their declared types (stored under ``root``), then insert every source row.

    All required columns are checked and all rows converted first, so a null or a value that does not
    fit fails the load before any table is replaced. Without ``root`` the tables go to a scratch folder
    and a schema of their own, and those of the warehouse stay as they are. Returns ``table_name,
    record_count`` of the rows inserted.
    """
    schema_name = schema_name if root else f"{schema_name}_{uuid.uuid4().hex}"
    root = job_root(spark, root, "create_and_load")
    sources = read_sources(spark, source_root, tuple(SOURCE_SCHEMAS))
    problems = {name: {c: n for c, n in null_counts(sources[name], cols).items() if n}
                for name, cols in REQUIRED_COLUMNS.items()}
    problems = {k: v for k, v in problems.items() if v}
    if problems:
        raise RequiredColumnNull(f"required columns hold nulls: {problems}")
    converted = {name: materialize(conform_to_schema(sources[name], schema)) for name, schema in SOURCE_SCHEMAS.items()}
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema_name} LOCATION '{root}/{schema_name}'")
    counts = []
    for name, schema in SOURCE_SCHEMAS.items():
        table = f"{schema_name}.{name}"
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.sql(f"CREATE TABLE {table} ({ddl(schema)}) USING parquet LOCATION '{root}/{schema_name}/{name}'")
        converted[name].write.insertInto(table, overwrite=True)
        counts.append(spark.table(table).agg(F.count(F.lit(1)).alias("record_count"))
                      .select(F.lit(name).alias("table_name"), "record_count"))
    return reduce(DataFrame.unionByName, counts)
