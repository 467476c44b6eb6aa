"""Incremental order fact: merge arriving order rows by order_id into a stored table.

Each merge reads the current version, combines it with the batch and keeps, per order_id, the
latest version of the order. The winner per id is picked with ``max_by`` in a grouped aggregate,
so a hot id is reduced map-side. Versions are written to their own folders and committed by a log
row written last: a merge that fails half-way leaves the table as it was, and re-applying a batch
that was already committed (same ``batch_name``) changes nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.functions.columns import run_timestamp
from martkit.plans.builds import FACT_ORDERS_COLUMNS
from martkit.plans.models import ORDER_COLUMNS, fact_orders
from martkit.session import resolve_run_ts
from martkit.sources.sinks import write_table

# Order of preference among versions of one order: later change first, then the other columns;
# nulls rank lowest. On a full tie the row already stored is kept.
VERSION_ORDER = ["updated_at", "created_at", "order_status", "order_total", "order_date", "customer_id"]
LOG_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("attempt", T.StringType()),
    T.StructField("batch_name", T.StringType()),
    T.StructField("committed_at", T.TimestampNTZType()),
])


def _log(spark: SparkSession, root: str) -> list:
    try:
        rows = spark.read.schema(LOG_SCHEMA).parquet(f"{root}/log").collect()
    except AnalysisException:
        return []
    latest = {}
    for r in sorted(rows, key=lambda r: (r["version"], r["committed_at"])):
        latest[r["version"]] = r
    return [latest[v] for v in sorted(latest)]


def current_fact(spark: SparkSession, root: str) -> DataFrame | None:
    """The merged fact as of the last committed batch, or None before the first."""
    log = _log(spark, root)
    if not log:
        return None
    last = log[-1]
    return spark.read.parquet(f"{root}/versions/version={last['version']}/attempt={last['attempt']}") \
        .select(*FACT_ORDERS_COLUMNS)


def merge_latest(current: DataFrame | None, batch: DataFrame, loaded_at) -> DataFrame:
    """Per order_id, the fact row of the preferred version among the stored row and the batch."""
    incoming = fact_orders(batch.select(*ORDER_COLUMNS), loaded_at=loaded_at).withColumn("__stored", F.lit(1))
    rows = incoming if current is None else current.withColumn("__stored", F.lit(2)).unionByName(incoming)
    rank = F.struct(*[F.col(c) for c in VERSION_ORDER], F.col("__stored"))
    best = rows.groupBy("order_id").agg(F.max_by(F.struct(*FACT_ORDERS_COLUMNS), rank).alias("r"))
    return best.select("r.*")


def merge_batch(spark: SparkSession, root: str, batch: DataFrame, batch_name: str, run_ts=None) -> DataFrame:
    """Merge one batch of order rows into the fact stored at ``root``; returns the new fact."""
    log = _log(spark, root)
    if any(r["batch_name"] == batch_name for r in log):
        return current_fact(spark, root)
    version = log[-1]["version"] + 1 if log else 0
    attempt = uuid.uuid4().hex
    run_ts = resolve_run_ts(spark, run_ts)
    stamp = run_timestamp(run_ts if run_ts is not None else dt.datetime.now().isoformat(sep=" "))
    merged = merge_latest(current_fact(spark, root), batch, stamp)
    path = write_table(merged, f"{root}/versions/version={version}/attempt={attempt}")
    entry = spark.createDataFrame([(version, attempt, batch_name,
                                    dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))], LOG_SCHEMA)
    write_table(entry.coalesce(1), f"{root}/log/version={version}/attempt={attempt}")
    return spark.read.parquet(path).select(*FACT_ORDERS_COLUMNS)


def upsert_batches(spark: SparkSession, root: str, batches: list[tuple[str, DataFrame]], run_ts=None) -> DataFrame:
    """Merge named batches in order; batches already committed are skipped. Returns the fact."""
    out = current_fact(spark, root)
    for name, batch in batches:
        out = merge_batch(spark, root, batch, name, run_ts)
    return out
