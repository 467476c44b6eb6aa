"""Order validation: split incoming orders into clean rows and quarantined rows with reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.functions.columns import ORDER_STATUSES
from martkit.operators.joins import DEFAULT_BROADCAST_ROWS, flag_keys, keys_not_in

# Rule codes, in the order they are reported (ascending).
RULES = ("bad_status", "duplicate_id", "non_positive_total", "null_date", "null_total", "orphan")


def duplicate_ids(orders: DataFrame) -> DataFrame:
    """Order ids held by more than one row (one column ``order_id``)."""
    return (orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1).select("order_id"))


def row_reasons(duplicate: F.Column, orphan: F.Column) -> F.Column:
    """Sorted array of the rule codes a row fails, given its duplicate and orphan flags."""
    status, total = F.col("order_status"), F.col("order_total")
    checks = {
        "bad_status": status.isNotNull() & ~status.isin(list(ORDER_STATUSES)),
        "duplicate_id": duplicate,
        "non_positive_total": (status.isNotNull() & (status != "cancelled")
                               & total.isNotNull() & (total <= 0)),
        "null_date": F.col("order_date").isNull(),
        "null_total": total.isNull(),
        "orphan": orphan,
    }
    return F.array_compact(F.array(*[F.when(checks[code], F.lit(code)) for code in RULES]))


def classify_orders(orders: DataFrame, customers: DataFrame, orphan_keys: DataFrame | None = None,
                    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Every order row with ``reasons``, the sorted codes of the rules it fails (empty: clean).

    ``orphan_keys`` (customer ids without a customer) can be passed materialized; it is then
    broadcast when within bound, so the orders are not shuffled by their skewed customer key.
    """
    if orphan_keys is None:
        orphan_keys = keys_not_in(orders, "customer_id", customers, "customer_id")
        bound = None
    else:
        bound = max_broadcast_rows
    flagged = flag_keys(orders, "order_id", duplicate_ids(orders), "__dup")
    flagged = flag_keys(flagged, "customer_id", orphan_keys, "__orphan", bound)
    return flagged.select(*orders.columns, row_reasons(F.col("__dup"), F.col("__orphan")).alias("reasons"))


def quarantined(classified: DataFrame) -> DataFrame:
    """Rows failing at least one rule: ``order_id, customer_id, reasons``."""
    return classified.where(F.size("reasons") > 0).select("order_id", "customer_id", "reasons")


def clean(classified: DataFrame) -> DataFrame:
    """Rows failing no rule, with the order columns only."""
    return classified.where(F.size("reasons") == 0).drop("reasons")


def unmatched_codes(df: DataFrame, column: str, lookup: DataFrame, key: str, source: str) -> DataFrame:
    """Distinct raw values of ``column`` (null included) equal to no lookup ``key``, with row counts.

    The raw values are counted first (map-side), then compared with the lookup's keys.
    """
    counted = df.groupBy(F.col(column).alias("__raw")).agg(F.count(F.lit(1)).alias("rows"))
    keys = lookup.select(F.col(key).alias("__key")).distinct()
    missing = counted.join(keys, counted["__raw"] == keys["__key"], "left_anti")
    return missing.select(F.lit(source).alias("source"),
                          F.col("__raw").cast("string").alias("raw_value"), "rows")
