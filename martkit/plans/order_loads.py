"""Loads of changed orders: merge them into the order fact month by month, and keep monthly sales current.

The fact holds each order once, in its latest version, in monthly partitions. A load finds the months in
which its orders stand now, decides which orders really change, and replaces only the months that a
changed order enters, leaves or stays in. Monthly sales per customer are kept in the same partitions and
computed again for the months that changed since, so what an earlier version of an order had added is
gone together with that version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.functions.columns import customer_segment, date_parts, run_timestamp
from martkit.plans.history_store import moment
from martkit.plans.models import MONEY_TOTAL, ORDER_COLUMNS, fact_orders, period_sales
from martkit.plans.upsert_jobs import VERSION_ORDER
from martkit.session import job_root, materialize, resolve_run_ts
from martkit.sources.months import MONTH, MonthTable
from martkit.sources.tables import ORDERS_SCHEMA, read_source

CHANGE_COUNTS = ("inserted", "updated", "moved_in", "moved_out")


def fact_table(spark: SparkSession, root: str) -> MonthTable:
    """The order fact below ``root``, in monthly partitions."""
    empty = fact_orders(spark.createDataFrame([], ORDERS_SCHEMA), "2000-01-01 00:00:00")
    return MonthTable(spark, f"{root}/fact_orders", T.StructType([T.StructField(f.name, f.dataType) for f in empty.schema]),
                      CHANGE_COUNTS)


def sales_table(spark: SparkSession, root: str) -> MonthTable:
    """Monthly sales per customer below ``root``; ``fact_load`` is the load of the fact they were computed from."""
    empty = period_sales(spark.createDataFrame([], ORDERS_SCHEMA))
    return MonthTable(spark, f"{root}/customer_sales", T.StructType([T.StructField(f.name, f.dataType) for f in empty.schema]),
                      ("fact_load",))


def changed_orders(table: MonthTable, batch: DataFrame) -> DataFrame:
    """The orders of ``batch`` that are new or beat their stored version: the new version and its month, with
    ``existed`` and the month ``old`` of the stored one.

    Only the order ids of the fact are read to find its orders that the batch has too and their months, and
    only those months are read further. Orders are grouped by id once, without the columns derived from others.
    """
    incoming = materialize(batch.select(*ORDER_COLUMNS))
    known = materialize(table.read().select("order_id", *MONTH).join(incoming.select("order_id"), "order_id", "left_semi"))
    held = [tuple(r) for r in known.select(*MONTH).distinct().collect()]
    stored = table.read(held).select(*ORDER_COLUMNS).join(known.select("order_id"), "order_id", "left_semi")
    rows = incoming.withColumn("stored", F.lit(0)).unionByName(stored.withColumn("stored", F.lit(1)))
    latest = rows.groupBy("order_id").agg(
        F.max(F.struct(*VERSION_ORDER, "stored")).alias("r"), F.max("stored").alias("existed"),
        F.max(F.when(F.col("stored") == 1, F.col("order_date"))).alias("old_date"))
    old = F.struct(*[part.alias(name) for part, name in zip(date_parts("old_date"), MONTH)])
    return latest.where("r.stored = 0").select("order_id", "r.*", (F.col("existed") == 1).alias("existed"), old.alias("old")).select(
        *ORDER_COLUMNS, *date_parts("order_date")[:2], "existed", "old")


def change_report(changes: DataFrame) -> DataFrame:
    """Per month that a changed order is in before or after: orders inserted, updated, moved in and moved out."""
    stays = F.col("old").eqNullSafe(F.struct(*MONTH))
    after = changes.select(*MONTH, F.when(~F.col("existed"), "inserted").when(stays, "updated").otherwise("moved_in").alias("change"))
    before = changes.where(F.col("existed") & ~stays).select("old.*", F.lit("moved_out").alias("change"))
    return after.unionByName(before).groupBy(*MONTH).agg(*[F.count_if(F.col("change") == c).alias(c) for c in CHANGE_COUNTS])


def load_orders(spark: SparkSession, root: str, batch: DataFrame, run_ts=None) -> DataFrame:
    """Merge order rows into the fact below ``root``; returns what changed, month by month.

    Rows that were loaded before, or that are older than what is stored, change nothing and write nothing.
    """
    table = fact_table(spark, root)
    changes = materialize(changed_orders(table, batch))
    report = materialize(change_report(changes))
    months = [(r["order_year"], r["order_month"]) for r in report.select(*MONTH).collect()]
    if not months:
        return report.withColumn("rows_after", F.lit(0).cast("long"))
    # Stored aside, a short list of replaced orders is known to be short, and the months are not shuffled to drop them.
    replaced = materialize(changes.where("existed").select("order_id"))
    kept = table.read(months).join(replaced, "order_id", "left_anti")
    table.replace(kept.unionByName(fact_orders(changes, loaded_at=run_timestamp(resolve_run_ts(spark, run_ts)))), report)
    return table.last_report()


def refresh_sales(spark: SparkSession, root: str) -> None:
    """Bring the monthly sales below ``root`` up to date with the fact.

    Each month remembers the load of the fact that it was computed from, so a refresh that was missed or
    stopped is made up for by the next one, and no load counts twice.
    """
    fact, sales = fact_table(spark, root), sales_table(spark, root)
    known = {month: r["fact_load"] for month, r in sales.months().items()}
    behind = [(*month, r["load"]) for month, r in fact.months().items() if known.get(month) != r["load"]]
    if behind:
        report = spark.createDataFrame(behind, "order_year int, order_month int, fact_load long")
        sales.replace(period_sales(fact.read([tuple(b[:2]) for b in behind])), report)


def customer_sales(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales per customer with the customer's lifetime figures and value segment.

    Lifetime figures add up the stored months of a customer, so no order is read.
    """
    monthly = sales_table(spark, root).read()
    lifetime = monthly.groupBy("customer_id").agg(
        F.sum("order_count").alias("lifetime_orders"),
        F.coalesce(F.sum("total_sales"), F.lit(0)).cast(MONEY_TOTAL).alias("lifetime_value"))
    return monthly.join(lifetime, "customer_id").select(
        *monthly.columns, "lifetime_orders", "lifetime_value", customer_segment("lifetime_value").alias("customer_segment"))


def fact_orders_load_changes(spark: SparkSession, source_root: str, since: str = "2024-12-31 00:00:00", run_ts=None,
                             root: str | None = None) -> DataFrame:
    """Load the order rows changed since ``since`` into a fact that holds the earlier ones; returns what changed."""
    root = job_root(spark, root, "fact_orders_load_changes")
    orders = read_source(spark, source_root, "retail_orders")
    earlier = F.col("updated_at").isNull() | (F.col("updated_at") < moment(dt.datetime.fromisoformat(since)))
    load_orders(spark, root, orders.where(earlier), run_ts)
    return load_orders(spark, root, orders.where(~earlier), run_ts)
