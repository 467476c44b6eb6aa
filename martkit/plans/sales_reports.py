"""Marketing reports over months: customers moving between value segments, and sales trends of regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from martkit.functions.columns import CUSTOMER_SEGMENTS, customer_segment
from martkit.plans.checks import lazy_models
from martkit.sources.tables import LOOKUP_TABLES, load_lookup, read_source, read_sources

NO_ORDERS = CUSTOMER_SEGMENTS[-1]


def segment_moves(orders: DataFrame) -> DataFrame:
    """``month, from_segment, to_segment, customers`` for every month from the first order to the last.

    A customer's segment can only change in a month with orders, so only those months are looked at one
    by one. Customers without orders in a month stay where they are; their number follows from running
    totals of each segment, one row for each month and segment.
    """
    month = F.trunc("order_date", "month").alias("month")
    monthly = orders.where("order_date IS NOT NULL").groupBy("customer_id", month).agg(
        F.coalesce(F.sum("order_total"), F.lit(0)).alias("value"))
    in_time = Window.partitionBy("customer_id").orderBy("month")
    active = monthly.select("customer_id", "month", customer_segment(F.sum("value").over(in_time)).alias("to_segment"))
    before = F.lag("to_segment").over(in_time)
    moves = (active.select("month", F.coalesce(before, F.lit(NO_ORDERS)).alias("from_segment"), "to_segment", before.isNull().alias("is_new"))
             .groupBy("month", "from_segment", "to_segment", "is_new").agg(F.count("*").alias("customers")))

    calendar = (monthly.agg(F.min("month").alias("a"), F.max("month").alias("b")).where("a IS NOT NULL")
                .select(F.explode(F.expr("sequence(a, b, interval 1 month)")).alias("month"))
                .withColumn("segment", F.explode(F.array(*map(F.lit, CUSTOMER_SEGMENTS)))))
    entered = moves.select("month", F.col("to_segment").alias("segment"), F.col("customers").alias("entered"), F.lit(0).alias("left"))
    left = moves.where("NOT is_new").select("month", F.col("from_segment").alias("segment"), F.lit(0).alias("entered"), F.col("customers").alias("left"))
    changes = entered.unionByName(left).groupBy("month", "segment").agg(F.sum("entered").alias("entered"), F.sum("left").alias("left"))
    earlier = Window.partitionBy("segment").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    counted = calendar.join(changes, ["month", "segment"], "left").na.fill(0, ["entered", "left"])
    idle = counted.select("month", F.col("segment").alias("from_segment"), F.col("segment").alias("to_segment"),
                          (F.coalesce(F.sum(F.col("entered") - F.col("left")).over(earlier), F.lit(0)) - F.col("left")).alias("customers"))
    return (moves.drop("is_new").unionByName(idle).groupBy("month", "from_segment", "to_segment")
            .agg(F.sum("customers").alias("customers")).where("customers > 0"))


def region_trend(summary: DataFrame) -> DataFrame:
    """Monthly sales of each region beside the year before, the last twelve months and the region's rank.

    The summary is reduced to one row for each region and month before anything is compared.
    """
    monthly = summary.where("order_year IS NOT NULL AND order_month IS NOT NULL").groupBy("region_name", "order_year", "order_month").agg(
        F.sum("order_count").alias("orders"), F.coalesce(F.sum("total_sales"), F.lit(0)).cast("decimal(30,2)").alias("sales"))
    region = Window.partitionBy("region_name").orderBy(F.col("order_year") * 12 + F.col("order_month"))
    compared = monthly.withColumns({
        "sales_year_before": F.max("sales").over(region.rangeBetween(-12, -12)),
        "sales_12_months": F.sum("sales").over(region.rangeBetween(-11, 0)).cast("decimal(38,2)"),
        "sales_rank": F.rank().over(Window.partitionBy("order_year", "order_month").orderBy(F.desc("sales")))})
    growth = F.when(F.col("sales_year_before") > 0, F.col("sales").cast("double") / F.col("sales_year_before").cast("double") - 1)
    return compared.select("region_name", "order_year", "order_month", "orders", "sales", "sales_year_before", growth.alias("growth"),
                           "sales_12_months", "sales_rank")


def customer_segment_moves(spark: SparkSession, source_root: str) -> DataFrame:
    """Per month, how many customers moved from one value segment to another, or stayed."""
    return segment_moves(read_source(spark, source_root, "retail_orders"))


def region_sales_trend(spark: SparkSession, source_root: str) -> DataFrame:
    """Sales trend of each region, from the rows of the marketing summary."""
    lookups = [load_lookup(spark, source_root, name) for name in LOOKUP_TABLES]
    return region_trend(lazy_models(*read_sources(spark, source_root).values(), *lookups)["customer_sales_summary"])
