"""Data-quality checks. Each check is a query whose rows are the violations: empty means pass.

The checks are generic over table and column names. Key-level checks (unique, accepted values,
relationships) aggregate before they compare, so skewed keys are reduced map-side; row-level
checks are plain filters that Spark pushes into the scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.functions.columns import is_valid_email
from martkit.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast, keys_not_in
from martkit.session import materialize


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Stack frames with the same columns (by name)."""
    return reduce(DataFrame.unionByName, frames)


def check_unique(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """Non-null values held by more than one row: ``table_name, column_name, value, occurrences``."""
    return (df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
                    "value", "occurrences"))


def check_not_null(df: DataFrame, table_name: str, column: str, row_key: str) -> DataFrame:
    """Rows whose ``column`` is null: ``table_name, column_name, row_key``. Empty text is not null."""
    return df.where(F.col(column).isNull()).select(
        F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
        F.col(row_key).alias("row_key"))


def check_not_null_columns(df: DataFrame, table_name: str, columns: list[str], row_key: str) -> DataFrame:
    """:func:`check_not_null` for several columns of one table in a single scan.

    Rows with a null in any of the columns are kept once, then give one result row per null
    column, so the table is read once however many columns are bound.
    """
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])
    nulls = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))
    return df.where(any_null).select(
        F.lit(table_name).alias("table_name"), F.explode(nulls).alias("column_name"),
        F.col(row_key).alias("row_key"))


def check_accepted_values(df: DataFrame, table_name: str, column: str, values) -> DataFrame:
    """Distinct non-null values outside ``values`` (exact match) with their row counts."""
    values = list(values)
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(values))
            .groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("occurrences"))
            .select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
                    "value", "occurrences"))


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str,
                        columns: list[str] | None = None,
                        max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Child rows whose non-null ``column`` equals no parent ``field``; repeated rows each count.

    The missing keys are found on distinct keys first and stored once; when their number is
    within bound they are broadcast to the child scan, so the child rows (whose keys may be
    skewed) are never shuffled. Otherwise a shuffle semi join is used, in which adaptive
    execution can split a skewed child partition.
    """
    missing = materialize(keys_not_in(child, column, parent, field))
    rows = child.join(bounded_broadcast(missing, max_broadcast_rows), column, "left_semi")
    return rows.select(*(columns or child.columns))


def count_orphans(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """One row, ``failures``: child rows whose non-null key has no parent.

    Child rows are counted per key first (map-side), so only one row per distinct key is
    shuffled and compared with the parent keys.
    """
    per_key = (child.where(F.col(column).isNotNull()).groupBy(column)
               .agg(F.count(F.lit(1)).alias("__rows")))
    parents = parent.select(F.col(field).alias(column)).distinct()
    return per_key.join(parents, column, "left_anti").agg(
        F.coalesce(F.sum("__rows"), F.lit(0)).alias("failures"))


def check_not_null_proportion(df: DataFrame, at_least: float = 0.95,
                              columns: list[str] | None = None) -> DataFrame:
    """Columns whose share of non-null rows is strictly below ``at_least``.

    One aggregate computes every column's share in a single scan. An explicit ``at_least=0``
    stays 0. An empty table gives no rows.
    """
    columns = columns or df.columns
    agg = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count(F.col(c)).alias(f"__nn_{i}") for i, c in enumerate(columns)])
    shares = agg.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.try_divide(F.col(f"__nn_{i}").cast("double"), F.col("__rows")).alias("not_null_proportion"))
        for i, c in enumerate(columns)])).alias("s")).select("s.*")
    return shares.where(F.col("not_null_proportion") < F.lit(float(at_least)))


def malformed_email(column: str = "email") -> Column:
    """Whether an email is present but does not match the checked shape as a whole."""
    return F.col(column).isNotNull() & ~is_valid_email(column)


def check_email_format(df: DataFrame, key: str = "customer_id", column: str = "email") -> DataFrame:
    """Rows whose email is present but does not match the checked shape as a whole."""
    return df.where(malformed_email(column)).select(key, column)


def unpaid_order() -> Column:
    """Whether an order's status is present and not exactly 'cancelled', and its total at most 0."""
    return (F.col("order_status").isNotNull() & (F.col("order_status") != "cancelled")
            & F.col("order_total").isNotNull() & (F.col("order_total") <= 0))


def check_order_total(fact: DataFrame) -> DataFrame:
    """Non-cancelled orders (status present and not exactly 'cancelled') with a total at most 0."""
    return fact.where(unpaid_order()).select("order_id", "order_status", "order_total")
