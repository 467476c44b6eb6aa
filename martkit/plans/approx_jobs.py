"""Cheap estimates at scale: distinct customers per month and distinct keys per source table.

Both use HyperLogLog++ sketches (``approx_count_distinct``), which merge map-side: every task
keeps one small sketch per group, so the shuffle carries sketches instead of keys and a hot
group costs no more than a cold one. Row counts stay exact.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.columns import date_parts
from martkit.sources.tables import read_sources

# Relative standard deviation of the sketches. 1% keeps every group well inside a 5% error.
SKETCH_RSD = 0.01
SOURCE_KEYS = {"customers": "customer_id", "retail_orders": "order_id", "products": "product_id"}


def active_customers_by_month(orders: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """Per year and month of order_date: exact orders and estimated distinct customers."""
    year, month, _ = date_parts("order_date")
    return orders.groupBy(year, month).agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("active_customers"))


def key_uniqueness(tables: dict[str, DataFrame], keys: dict[str, str], rsd: float = SKETCH_RSD) -> DataFrame:
    """Per table: exact row count and estimated distinct keys."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"),
                    F.approx_count_distinct(keys[name], rsd).cast("double").alias("distinct_keys"))
             .select(F.lit(name).alias("table_name"), "row_count", "distinct_keys")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def approx_active_customers_by_month(spark: SparkSession, source_root: str) -> DataFrame:
    return active_customers_by_month(read_sources(spark, source_root, ("retail_orders",))["retail_orders"])


def approx_key_uniqueness(spark: SparkSession, source_root: str) -> DataFrame:
    return key_uniqueness(read_sources(spark, source_root, tuple(SOURCE_KEYS)), SOURCE_KEYS)
