"""Reports over orders: net sales, retention of customer cohorts, customers as they were, full history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from martkit.functions.columns import run_timestamp
from martkit.operators.joins import join_spreading_hot_keys
from martkit.plans import builds, migration_jobs, models
from martkit.plans.history_jobs import history_backfill
from martkit.plans.upsert_jobs import VERSION_ORDER, merge_latest
from martkit.session import job_root, resolve_run_ts
from martkit.sources.sinks import layer_path, read_table, write_table
from martkit.sources.tables import read_source, read_sources

PERIOD = ["order_year", "order_month"]
VERSION_COLUMNS = ["customer_name", "email", "city", "region_code", "valid_from"]


def net_sales(orders: DataFrame) -> DataFrame:
    """Per month, sales over all order rows beside sales with each order once, in its latest version.

    Cancelled orders count as nothing on the net side. Both sides are reduced to one row per month
    before they meet. A month that only older versions name has net figures of 0.
    """
    money = F.lit(0).cast("decimal(10,2)")
    reported = models.fact_orders(orders).select(
        *PERIOD, F.lit(1).alias("reported_orders"), F.coalesce("order_total", money).alias("reported_sales"),
        F.lit(0).alias("net_orders"), money.alias("net_sales"))
    kept = ~F.col("order_status").eqNullSafe("cancelled")
    net = merge_latest(None, orders, run_timestamp(None)).select(
        *PERIOD, F.lit(0).alias("reported_orders"), money.alias("reported_sales"),
        kept.cast("int").alias("net_orders"), F.coalesce("valid_order_total", money).alias("net_sales"))
    return reported.unionByName(net).groupBy(*PERIOD).agg(
        *[F.sum(c).alias(c) for c in ("reported_orders", "reported_sales", "net_orders", "net_sales")])


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Per month of customers' first orders and month since then: who ordered again, and for how much.

    Orders are reduced to one row per customer and month first, so a customer's window holds no more
    rows than there are months. Orders without a date are left out.
    """
    monthly = (orders.where("order_date IS NOT NULL")
               .groupBy("customer_id", F.trunc("order_date", "month").alias("month"))
               .agg(F.count("*").alias("orders"), F.sum("order_total").alias("sales")))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    cohorts = monthly.withColumn("cohort_month", first).groupBy("cohort_month", "month").agg(
        F.count("*").alias("active_customers"), F.sum("orders").alias("orders"),
        F.sum("sales").cast("decimal(20,2)").alias("sales"))
    # Everybody in a cohort orders in its first month.
    size = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("active_customers"))).over(
        Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_size", size).select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since_first"),
        "cohort_size", "active_customers", "orders", "sales",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"))


def with_customer_as_of(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Each order with the customer version that was valid at midnight on the order date.

    Orders without such a version keep nulls. The join is by customer, so adaptive execution can
    split a customer with very many orders; a customer has at most one version per extract.
    """
    o = orders.select("order_id", "customer_id", "order_date", "order_status", "order_total")
    v = history.select(F.col("customer_id").alias("_customer"), "valid_to", *VERSION_COLUMNS)
    moment = F.col("order_date").cast("timestamp_ntz")
    valid = (F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))
    return o.join(v, (F.col("customer_id") == F.col("_customer")) & valid, "left").select(*o.columns, *VERSION_COLUMNS)


def extended_orders(orders: DataFrame, archive: DataFrame, run_ts=None) -> DataFrame:
    """The order fact with archived orders added whose id no live order holds; ``origin`` tells which."""
    live = orders.select("order_id").distinct()
    older = archive.join(live, "order_id", "left_anti")
    return (models.fact_orders(orders, run_ts).withColumn("origin", F.lit("live"))
            .unionByName(models.fact_orders(older, run_ts).withColumn("origin", F.lit("archive"))))


# --- jobs over a folder of raw tables ------------------------------------------------------------

def monthly_net_sales(spark: SparkSession, source_root: str) -> DataFrame:
    return net_sales(read_source(spark, source_root, "retail_orders"))


def customer_cohort_retention(spark: SparkSession, source_root: str) -> DataFrame:
    return cohort_retention(read_source(spark, source_root, "retail_orders"))


def orders_customer_as_of(spark: SparkSession, source_root: str) -> DataFrame:
    return with_customer_as_of(read_source(spark, source_root, "retail_orders"), history_backfill(spark, source_root))


def order_history_build(spark: SparkSession, source_root: str, root: str | None = None, run_ts=None) -> DataFrame:
    """Migrate the archive, store the order history by year and month, and return the stored table."""
    root = job_root(spark, root, "order_history")
    archive = migration_jobs.archive_orders_migrate(spark, source_root, root)
    history = extended_orders(read_source(spark, source_root, "retail_orders"), archive, resolve_run_ts(spark, run_ts))
    path = builds.store(spark, history, root, builds.MARTS_SCHEMA, "order_history", builds.FACT_PARTITIONS)
    return read_table(spark, path, [*builds.FACT_ORDERS_COLUMNS, "origin"])


def order_versions(orders: DataFrame) -> DataFrame:
    """Every recorded state of an order with the time it held: ``valid_from`` to ``valid_to``, open for the latest.

    Rows without ``updated_at`` are no states. Of several rows with one ``updated_at`` the preferred version
    is taken, map-side, so an order that was loaded many times costs little.
    """
    columns = models.ORDER_COLUMNS
    states = (orders.where("updated_at IS NOT NULL").groupBy("order_id", F.col("updated_at").alias("valid_from"))
              .agg(F.max_by(F.struct(*columns), F.struct(*VERSION_ORDER)).alias("r")).select("r.*", "valid_from"))
    later = F.lead("valid_from").over(Window.partitionBy("order_id").orderBy("valid_from"))
    return states.select(*columns, "valid_from", later.alias("valid_to"))


def order_versions_build(spark: SparkSession, source_root: str, root: str | None = None) -> DataFrame:
    """Store the history of all orders, and the ids of orders without any dated state beside it."""
    root = job_root(spark, root, "order_versions")
    orders = read_source(spark, source_root, "retail_orders")
    path = write_table(order_versions(orders), layer_path(root, builds.SNAPSHOT_SCHEMA, "order_versions"))
    undated = orders.groupBy("order_id").agg(F.max("updated_at").alias("at")).where("at IS NULL").select("order_id")
    write_table(undated, layer_path(root, builds.SNAPSHOT_SCHEMA, "orders_without_version"))
    return read_table(spark, path)


def order_contacts(spark: SparkSession, source_root: str) -> DataFrame:
    """Every order with its customer's name, email and region, to contact buyers about their orders.

    An order of an unknown customer, or of none, has nulls there. House accounts that place a large
    share of all orders are spread over many tasks.
    """
    s = read_sources(spark, source_root, ("customers", "retail_orders"))
    orders = s["retail_orders"].select("order_id", "customer_id", "order_date", "order_status", "order_total")
    customers = s["customers"].select("customer_id", "customer_name", "email", "region_code")
    return (join_spreading_hot_keys(orders, customers, "customer_id", "order_id", "left")
            .select(*orders.columns, "customer_name", "email", "region_code"))
