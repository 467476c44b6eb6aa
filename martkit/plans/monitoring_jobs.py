"""Monitoring queries over the raw feeds: late-arriving orders and customer changes that the
timestamp-based history cannot see."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from martkit.functions.columns import date_parts
from martkit.plans.models import CUSTOMER_COLUMNS
from martkit.sources.tables import read_source

# Columns compared between extracts; updated_at is what should move when they change.
TRACKED = [c for c in CUSTOMER_COLUMNS if c not in ("customer_id", "updated_at")]


def load_latency(orders: DataFrame, late_days: int = 7) -> DataFrame:
    """Per year and month of order_date: orders, orders created more than ``late_days`` days after
    their order date, their share, and the longest lag in days (null dates form one group)."""
    year, month, _ = date_parts("order_date")
    lag = F.datediff(F.to_date("created_at"), F.col("order_date"))
    return orders.groupBy(year, month).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(lag > late_days).alias("late_orders"),
        (F.count_if(lag > late_days) / F.count(F.lit(1))).alias("late_share"),
        F.max(lag).alias("max_lag_days"))


def silent_changes(extracts: DataFrame) -> DataFrame:
    """Per extract after the first: customers found once in it and in the previous extract, and
    those whose tracked columns changed without a later ``updated_at``.

    Exact repeats count once and customers with differing rows in an extract are left out. The
    extract sequence has one row per extract (adaptive execution broadcasts it once measured);
    rows are compared per customer with a window ordered by that sequence, so each customer is one
    small group.
    """
    times = extracts.select("extract_ts").distinct()
    seq = times.withColumn("seq", F.dense_rank().over(Window.orderBy("extract_ts")))
    rows = extracts.select("extract_ts", *CUSTOMER_COLUMNS).dropDuplicates()
    single = (rows.withColumn("__n", F.count(F.lit(1)).over(Window.partitionBy("extract_ts", "customer_id")))
              .where(F.col("__n") == 1).drop("__n"))
    ordered = single.join(seq, "extract_ts")
    w = Window.partitionBy("customer_id").orderBy("seq")
    prev = {c: F.lag(c).over(w) for c in TRACKED + ["updated_at", "seq"]}
    compared = ordered.select("extract_ts", "seq", *TRACKED, "updated_at",
                              *[prev[c].alias(f"prev_{c}") for c in prev])
    both = compared.where(F.col("prev_seq") == F.col("seq") - 1)
    same = [F.col(c).eqNullSafe(F.col(f"prev_{c}")) for c in TRACKED]
    changed = ~same[0]
    for s in same[1:]:
        changed = changed | ~s
    later = F.col("updated_at") > F.col("prev_updated_at")
    per_extract = both.groupBy("extract_ts").agg(
        F.count(F.lit(1)).alias("compared_customers"),
        F.count_if(changed & ~F.coalesce(later, F.lit(False))).alias("silent_changes"))
    return seq.where(F.col("seq") > 1).join(per_extract, "extract_ts", "left").select(
        "extract_ts", F.coalesce("compared_customers", F.lit(0)).alias("compared_customers"),
        F.coalesce("silent_changes", F.lit(0)).alias("silent_changes"))


def order_load_latency(spark: SparkSession, source_root: str, late_days: int = 7) -> DataFrame:
    return load_latency(read_source(spark, source_root, "retail_orders"), late_days)


def silent_customer_changes(spark: SparkSession, source_root: str) -> DataFrame:
    return silent_changes(read_source(spark, source_root, "customer_extracts"))
