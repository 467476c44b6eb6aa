"""Schema-migration jobs: dictionary listings, type mapping, migration plan, schema comparison,
and conversion of the archived-orders text export to the types the dictionary declares."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.functions.conversion import conversion_failed, convert_text
from martkit.functions.types import is_fixed_char, spark_type, target_type
from martkit.operators import dictionary
from martkit.operators.ranges import key_ranges
from martkit.operators.type_proposals import propose_types
from martkit.session import job_root
from martkit.sources.sinks import layer_path, read_table, write_table
from martkit.sources.tables import SOURCE_TABLES, read_source

# Where the archived orders are described in the legacy dictionary.
ARCHIVE_DATABASE, ARCHIVE_TABLE = "retail_legacy", "orders_archive"
# Columns of the export that identify a line.
LINE_COLUMNS = ["export_file", "line_number"]
# The source behind each table that the legacy dictionary describes.
DECLARED_AS = {"customers": "customers", "orders": "retail_orders", "products": "products"}
FIT_SCHEMA = ("table_name string, column_name string, target_type string, null_violations bigint, "
              "too_long bigint, out_of_range bigint")


def dictionary_tables(spark: SparkSession, source_root: str, database: str | None = None) -> DataFrame:
    return dictionary.list_tables(read_source(spark, source_root, "dict_tables"), database)


def dictionary_columns(spark: SparkSession, source_root: str, database: str | None = None,
                       table: str | None = None) -> DataFrame:
    return dictionary.column_details(read_source(spark, source_root, "dict_columns"), database, table)


def dictionary_primary_keys(spark: SparkSession, source_root: str, database: str | None = None,
                            table: str | None = None) -> DataFrame:
    return dictionary.primary_keys(read_source(spark, source_root, "dict_indices"),
                                   read_source(spark, source_root, "dict_tables"), database, table)


def type_mapping(spark: SparkSession, source_root: str) -> DataFrame:
    return dictionary.map_types(read_source(spark, source_root, "dict_columns"))


def migration_plan(spark: SparkSession, source_root: str) -> DataFrame:
    return dictionary.migration_plan(read_source(spark, source_root, "dict_tables"),
                                     read_source(spark, source_root, "dict_columns"),
                                     read_source(spark, source_root, "dict_indices"))


def lakehouse_ddl(spark: SparkSession, source_root: str) -> DataFrame:
    """The statement that creates each legacy base table in the lakehouse."""
    return dictionary.create_statements(read_source(spark, source_root, "dict_tables"),
                                        read_source(spark, source_root, "dict_columns"))


def schema_compare(spark: SparkSession, source_root: str, legacy: str = "retail_legacy",
                   lake: str = "retail_lake") -> DataFrame:
    return dictionary.schema_compare(read_source(spark, source_root, "dict_tables"),
                                     read_source(spark, source_root, "dict_columns"), legacy, lake)


# --- conversion of the text export ---------------------------------------------------------------

def declared_types(columns: DataFrame, database: str, table: str) -> list[tuple[str, str, bool]]:
    """``(column_name, target_type, fixed_char)`` of one dictionary table, in column order.

    This is schema metadata (one row per column of one table), read to the driver to build the
    conversion's ``select``.
    """
    mapped = dictionary.map_types(dictionary.column_details(columns, database, table))
    rows = mapped.select("column_name", "target_type", is_fixed_char("column_type").alias("fixed")).collect()
    return [(r["column_name"], r["target_type"], bool(r["fixed"])) for r in rows]


def conform_export(export: DataFrame, types: list[tuple[str, str, bool]]) -> tuple[DataFrame, list[str]]:
    """Converted export lines: every declared column converted, then the line columns.

    Returns the frame (with ``__failed_<column>`` flags and the ``raw_<column>`` text) and the
    converted column names.
    """
    declared = {name: (target, fixed) for name, target, fixed in types}
    names = [c for c in export.columns if c in declared]
    converted = [convert_text(c, *declared[c]).alias(c) for c in names]
    failed = [conversion_failed(F.col(c), convert_text(c, *declared[c])).alias(f"__failed_{c}") for c in names]
    raw = [F.col(c).alias(f"raw_{c}") for c in names]
    return export.select(*converted, *LINE_COLUMNS, *failed, *raw), names


def _export(spark: SparkSession, source_root: str) -> tuple[DataFrame, list[tuple[str, str, bool]]]:
    """The export of archived orders and the types declared for it."""
    types = declared_types(read_source(spark, source_root, "dict_columns"), ARCHIVE_DATABASE, ARCHIVE_TABLE)
    return read_source(spark, source_root, "legacy_order_export"), types


def legacy_export_conform(spark: SparkSession, source_root: str) -> DataFrame:
    """Archived-order export lines converted to their declared types; repeats kept."""
    export, types = _export(spark, source_root)
    conformed, names = conform_export(export, types)
    return conformed.select(*names, *LINE_COLUMNS)


def conform_failures(spark: SparkSession, source_root: str) -> DataFrame:
    """Per converted column: its target type and the number of values that failed conversion."""
    export, types = _export(spark, source_root)
    conformed, names = conform_export(export, types)
    target = {name: t for name, t, _ in types}
    agg = conformed.agg(*[F.count_if(F.col(f"__failed_{c}")).alias(f"__n{i}") for i, c in enumerate(names)])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(target[c]).alias("target_type"),
                 F.col(f"__n{i}").cast("bigint").alias("failed_values"))
        for i, c in enumerate(names)])).alias("r")).select("r.*")


def archive_orders_migrate(spark: SparkSession, source_root: str, root: str | None = None) -> DataFrame:
    """Convert the export, quarantine lines with a failed value, keep each reloaded line once and
    store the typed archive table. Also stores the quarantine (raw text, file, line and failed
    columns) and the line counts read, written and quarantined. Returns the stored archive."""
    root = job_root(spark, root, "archive_orders_migrate")
    export, types = _export(spark, source_root)
    conformed, names = conform_export(export, types)
    flags = [f"__failed_{c}" for c in names]
    failed_columns = F.array_compact(F.array(*[F.when(F.col(f), F.lit(c)) for c, f in zip(names, flags)]))
    any_failed = F.size(failed_columns) > 0
    # The export is converted once for each of the two tables: that needs no shuffle and costs less
    # than keeping all lines on the executors.
    checked = conformed.withColumn("failed_columns", failed_columns)
    bad = checked.where(any_failed).select(*[f"raw_{c}" for c in names], *LINE_COLUMNS, "failed_columns")
    rejects = write_table(bad, layer_path(root, "quarantine", "orders_archive_rejects"))
    good = checked.where(~any_failed).select(*names, *LINE_COLUMNS).dropDuplicates(LINE_COLUMNS)
    path = write_table(good, layer_path(root, "transformed_data", "orders_archive"))
    steps = {"read": export, "written": read_table(spark, path), "quarantined": read_table(spark, rejects)}
    stats = reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("lines")).select(F.lit(step).alias("step"), "lines") for step, df in steps.items()])
    write_table(stats, layer_path(root, "quarantine", "orders_archive_run"))
    return read_table(spark, path, names + LINE_COLUMNS)


def archive_orders_reconcile(spark: SparkSession, source_root: str, root: str | None = None) -> DataFrame:
    """Migrate the archive and account for every export line, by year of its order date.

    A year passes if the lines read are those quarantined, dropped as copies of a line, and found in
    the stored archive. Lines without a valid date form a group of their own.
    """
    root = job_root(spark, root, "archive_orders_reconcile")
    archive_orders_migrate(spark, source_root, root)
    return reconcile_archive(*_export(spark, source_root),
                             read_table(spark, layer_path(root, "transformed_data", "orders_archive")))


def reconcile_archive(export: DataFrame, types: list[tuple[str, str, bool]], archive: DataFrame) -> DataFrame:
    """Per order year of the export: lines read, quarantined, dropped as copies, and rows of ``archive``."""
    conformed, names = conform_export(export, types)
    failed = reduce(lambda a, b: a | b, [F.col(f"__failed_{c}") for c in names])
    year = F.year("order_date").alias("order_year")
    lines = conformed.groupBy(year).agg(
        F.count("*").alias("lines_read"), F.count_if(failed).alias("lines_quarantined"),
        F.countDistinct(F.when(~failed, F.struct(*LINE_COLUMNS))).alias("lines_kept"))
    stored = archive.groupBy(year.alias("stored_year")).agg(F.count("*").alias("stored"))
    copies = F.col("lines_read") - F.col("lines_quarantined") - F.col("lines_kept")
    counted = lines.join(stored, F.col("order_year").eqNullSafe(F.col("stored_year")), "left").select(
        "order_year", "lines_read", "lines_quarantined", copies.alias("copies_dropped"),
        F.coalesce("stored", F.lit(0)).alias("rows_written"))
    whole = F.col("lines_read") == F.col("lines_quarantined") + F.col("copies_dropped") + F.col("rows_written")
    return counted.withColumn("status", F.when(whole, "PASS").otherwise("FAIL"))


# --- fit of the sources to their declared types --------------------------------------------------

def _out_of_range(column: Column, target: str | None) -> Column:
    """Whether a number does not fit an ``INT`` or ``DECIMAL(p,s)``; other types hold every number."""
    if target == "INT":
        return (F.round(column, 0) != column) | ~column.between(-2**31, 2**31 - 1)
    dtype = spark_type(target)
    if not isinstance(dtype, T.DecimalType):
        return F.lit(False)
    whole = dtype.precision - dtype.scale
    too_large = F.abs(column.cast("decimal(38,10)")) >= F.lit(Decimal(10) ** whole) if whole < 28 else F.lit(False)
    return too_large | (F.round(column, dtype.scale) != column)


def type_fit(df: DataFrame, declared: list[Row]) -> DataFrame:
    """Values of ``df`` that break what the dictionary declares of their columns, counted in one pass."""
    counts = []
    for d in declared:
        column, kind = F.col(f"`{d.column_name}`"), df.schema[d.column_name].dataType
        is_text, is_number = isinstance(kind, T.StringType), isinstance(kind, T.NumericType)
        broken = {
            "null_violations": column.isNull() if d.nullable == "N" else F.lit(False),
            "too_long": F.char_length(column) > d.column_length if is_text and d.column_length is not None else F.lit(False),
            "out_of_range": _out_of_range(column, d.target_type) if is_number else F.lit(False)}
        counts.append(F.struct(F.lit(d.table_name).alias("table_name"), F.lit(d.column_name).alias("column_name"),
                               F.lit(d.target_type).cast("string").alias("target_type"),
                               *[F.count_if(b).alias(name) for name, b in broken.items()]))
    return df.agg(F.array(*counts).alias("columns")).select(F.inline("columns"))


def source_type_fit(spark: SparkSession, source_root: str, database: str = ARCHIVE_DATABASE) -> DataFrame:
    """Per source column: nulls, texts and numbers that the legacy dictionary does not allow."""
    columns = read_source(spark, source_root, "dict_columns")
    declared = columns.where((F.col("database_name") == database) & F.col("table_name").isin(list(DECLARED_AS))).select(
        "table_name", "column_name", "column_length", "nullable",
        target_type("column_type", "decimal_total_digits", "decimal_fractional_digits").alias("target_type")).collect()
    found = []
    for table, source in DECLARED_AS.items():
        df = read_source(spark, source_root, source)
        if own := [d for d in declared if d.table_name == table and d.column_name in df.columns]:
            found.append(type_fit(df, own))
    if not found:
        return spark.createDataFrame([], FIT_SCHEMA)
    return reduce(DataFrame.unionByName, found)


# --- planning an extract -------------------------------------------------------------------------

def extract_ranges(spark: SparkSession, source_root: str, ranges: int = 16) -> DataFrame:
    """Ranges of keys that hold about equally many rows, for each source table."""
    keys = {"customers": "customer_id", "retail_orders": "order_id", "products": "product_id"}
    rows = [(name, i, *found) for name, key in keys.items()
            for i, found in enumerate(key_ranges(read_source(spark, source_root, name), key, ranges), 1)]
    return spark.createDataFrame(rows, "table_name string, range_no int, lower_key bigint, upper_key bigint, record_count bigint")


def text_type_proposal(spark: SparkSession, source_root: str) -> DataFrame:
    """The narrowest lakehouse type for every text column of the sources and of the export."""
    return reduce(DataFrame.unionByName, [propose_types(read_source(spark, source_root, name), name)
                                          for name in (*SOURCE_TABLES, "legacy_order_export")])
