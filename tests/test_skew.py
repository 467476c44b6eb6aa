"""One customer holding a third of all orders: results stay exact and the hot key is split."""

import io
import contextlib

import pytest
from pyspark.sql import functions as F

from martkit.plans import models
from martkit.operators import validation
from martkit.operators.joins import hot_keys, join_spreading_hot_keys

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture()
def skewed(spark):
    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    # Made-up data: customer 0 holds a third of 30,000 orders, the rest spread over 2,000 ids.
    orders = spark.range(30_000).select(
        F.col("id").alias("order_id"),
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 2000 + 1).cast("bigint").alias("customer_id"),
        F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 300).cast("int")).alias("order_date"),
        F.lit("shipped").alias("order_status"),
        (F.col("id") % 97 + 1).cast("decimal(10,2)").alias("order_total"),
        F.lit(None).cast("timestamp_ntz").alias("created_at"),
        F.lit(None).cast("timestamp_ntz").alias("updated_at"))
    customers = spark.range(0, 2_100).select(
        F.col("id").alias("customer_id"), F.concat(F.lit("c"), F.col("id")).alias("customer_name"),
        F.lit(None).cast("string").alias("email"), F.lit("E").alias("region_code"))
    yield customers, orders
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def _final_plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_hot_customer_is_split_and_pairs_are_exact(skewed):
    customers, orders = skewed
    pairs = models.customer_orders_join(customers, orders)
    n = len(pairs.collect())
    plan = _final_plan(pairs)
    assert "isFinalPlan=true" in plan
    assert "skew=true" in plan.lower() or "isskewjoin=true" in plan.lower()
    assert n == 30_000 + (2_100 - 2_001)   # every order once, plus customers without orders


def test_metrics_and_quarantine_exact_under_skew(skewed):
    customers, orders = skewed
    hot = models.customer_order_metrics(customers, orders).where("customer_id = 0").first()
    assert hot["total_orders"] == 10_000
    classified = validation.classify_orders(orders, customers)
    assert validation.quarantined(classified).count() == 0


@pytest.mark.parametrize("how", ["inner", "left"])
def test_spread_join_is_exact_and_even(spark, skewed, how):
    customers, orders = skewed
    # Made-up extra rows: orders without a customer, of an unknown one, and a repeated hot customer.
    nulls = orders.limit(3000).withColumn("customer_id", F.lit(None).cast("bigint"))
    orders = orders.unionByName(nulls).unionByName(orders.limit(5).withColumn("customer_id", F.lit(-1).cast("bigint")))
    customers = customers.unionByName(customers.where("customer_id = 0").withColumn("customer_name", F.lit("twin")))
    joined = join_spreading_hot_keys(orders, customers, "customer_id", "order_id", how)
    plain = orders.join(customers, "customer_id", how)
    assert joined.columns == plain.columns
    assert joined.exceptAll(plain).isEmpty() and plain.exceptAll(joined).isEmpty()
    assert {r.customer_id for r in hot_keys(orders, "customer_id", 16).collect()} == {0}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sizes = sorted(r["count"] for r in joined.groupBy(F.spark_partition_id().alias("p")).count().collect())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(sizes) == 16 and sizes[-1] < 2 * sizes[8]
