"""Streaming order fact and streaming monthly sales per customer."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.plans.builds import FACT_ORDERS_COLUMNS, FACT_PARTITIONS
from martkit.plans.models import period_sales, fact_orders
from martkit.session import job_root
from martkit.streaming.common import run_until_caught_up, stream_source

PERIOD_KEY = ["customer_id", "order_year", "order_month"]
PERIOD_COLUMNS = PERIOD_KEY + ["order_count", "total_sales", "avg_order_value",
                               "first_order_in_period", "last_order_in_period"]


def fact_orders_stream(spark: SparkSession, source_root: str, root: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Turn arriving order rows into fact rows, appended to a table partitioned by year and month.

    The file sink commits each micro-batch in its own log, so a restart from the checkpoint
    neither loses nor repeats a row. ``loaded_at`` is the micro-batch time. Returns the table.
    """
    root = job_root(spark, root, "fact_orders_stream")
    table, checkpoint = f"{root}/fact_orders", f"{root}/_checkpoints/fact_orders"
    orders = stream_source(spark, source_root, "retail_orders", max_files_per_trigger)
    fact = fact_orders(orders, loaded_at=F.localtimestamp())
    run_until_caught_up(fact.writeStream.format("parquet").outputMode("append")
                        .partitionBy(*FACT_PARTITIONS).option("checkpointLocation", checkpoint)
                        .option("path", table))
    return spark.read.parquet(table).select(*FACT_ORDERS_COLUMNS)


def latest_per_key(changes: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    """Current rows of an append-only change table: per key, the row of the highest batch.

    A replayed micro-batch writes the same rows again under the same ``batch_id``; those copies
    are equal, so taking any one of them is exact.
    """
    latest = changes.groupBy(*key).agg(F.max_by(F.struct(*columns), F.col("batch_id")).alias("r"))
    return latest.select("r.*")


COMPACTION_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("path", T.StringType())])


def _compactions(spark: SparkSession, root: str) -> list:
    try:
        return spark.read.schema(COMPACTION_SCHEMA).parquet(f"{root}/compactions").collect()
    except AnalysisException:
        return []


def current_period_sales(spark: SparkSession, root: str) -> DataFrame:
    """Current figures: the last compacted base plus the changes of later micro-batches."""
    changes = spark.read.parquet(f"{root}/period_sales_changes")
    bases = _compactions(spark, root)
    if bases:
        last = max(bases, key=lambda r: r["batch_id"])
        base = spark.read.parquet(last["path"]).withColumn("batch_id", F.lit(last["batch_id"]).cast("int"))
        changes = changes.where(F.col("batch_id") > last["batch_id"]).unionByName(base)
    return latest_per_key(changes, PERIOD_KEY, PERIOD_COLUMNS)


def period_sales_stream(spark: SparkSession, source_root: str, root: str | None = None,
                        max_files_per_trigger: int | None = None, compact_every: int = 50) -> DataFrame:
    """Keep per customer, year and month figures current as orders arrive, late orders included.

    A streaming aggregation without watermark keeps every group in the state store, so no row is
    dropped however late it is. Each micro-batch appends only the groups it changed (update mode)
    under its ``batch_id``; the current figures are each group's latest row. Every
    ``compact_every`` micro-batches the current figures are written as a new base, so readers
    scan one base and the changes after it instead of the whole log.
    """
    root = job_root(spark, root, "period_sales_stream")
    changes, checkpoint = f"{root}/period_sales_changes", f"{root}/_checkpoints/period_sales"
    orders = stream_source(spark, source_root, "retail_orders", max_files_per_trigger)

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").partitionBy("batch_id").parquet(changes)
        if (batch_id + 1) % compact_every == 0:
            path = f"{root}/bases/batch_id={batch_id}/attempt={uuid.uuid4().hex}"
            current_period_sales(spark, root).write.parquet(path)
            (spark.createDataFrame([(batch_id, path)], COMPACTION_SCHEMA).coalesce(1)
             .write.mode("append").parquet(f"{root}/compactions"))

    run_until_caught_up(period_sales(orders).writeStream.outputMode("update")
                        .option("checkpointLocation", checkpoint).foreachBatch(write_changes))
    return current_period_sales(spark, root)
