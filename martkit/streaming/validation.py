"""Streaming order validation: route each arriving order to the clean or the quarantine table.

Every rule but one looks at a row alone (or at the static customer table). ``duplicate_id`` looks
at every row seen so far. The stream is therefore unioned with its own ``dropDuplicates`` on
order_id, whose state (kept by Spark's state store, on the JVM) remembers every id seen: in each
micro-batch, the deduplicated branch holds exactly the ids never seen before. An id of the batch
is a duplicate when it was seen before or occurs more than once in the batch. Storage is
append-only:

* ``clean`` and ``quarantine`` receive each micro-batch's rows, routed by the reasons known at
  that point;
* ``retracted`` receives ids seen before this batch: every earlier row of such an id now also
  fails ``duplicate_id``.

:func:`current_tables` applies the retractions when reading, so a row first taken as clean moves
to quarantine once a later row repeats its id. Writes carry the micro-batch id and an attempt id,
and readers keep one attempt per micro-batch, so a replayed micro-batch changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.operators.joins import flag_keys
from martkit.operators.validation import row_reasons
from martkit.plans.models import ORDER_COLUMNS
from martkit.session import job_root
from martkit.sources.tables import ORDERS_SCHEMA, read_source
from martkit.streaming.common import run_until_caught_up, stream_source


ROUTED_SCHEMA = T.StructType(ORDERS_SCHEMA.fields + [
    T.StructField("reasons", T.ArrayType(T.StringType())), T.StructField("batch_id", T.LongType()),
    T.StructField("attempt", T.StringType())])
COMMITTED_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("attempt", T.StringType())])
RETRACTED_SCHEMA = T.StructType([T.StructField("order_id", T.LongType()), T.StructField("batch_id", T.LongType())])


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:  # nothing written yet
        return spark.createDataFrame([], schema)


def _one_attempt_per_batch(written: DataFrame, committed: DataFrame) -> DataFrame:
    """Rows of one complete attempt for each micro-batch. An attempt counts once its commit row,
    written last, is there; a replay after that may have committed the same content again."""
    chosen = committed.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    return written.join(chosen, ["batch_id", "attempt"], "left_semi")


def current_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The clean and quarantine tables as of the last committed micro-batch.

    Rows whose order id was retracted after their own micro-batch also fail ``duplicate_id``:
    such clean rows move to the quarantine, and quarantined rows gain the reason.
    """
    rows = _one_attempt_per_batch(
        _read_or_empty(spark, f"{root}/clean", ROUTED_SCHEMA).unionByName(
            _read_or_empty(spark, f"{root}/quarantine", ROUTED_SCHEMA)),
        _read_or_empty(spark, f"{root}/committed", COMMITTED_SCHEMA))
    retracted = _read_or_empty(spark, f"{root}/retracted", RETRACTED_SCHEMA)
    first_retraction = retracted.groupBy("order_id").agg(F.min("batch_id").alias("retracted_at"))
    j = rows.join(first_retraction, "order_id", "left")
    late_dup = F.col("retracted_at").isNotNull() & (F.col("retracted_at") > F.col("batch_id"))
    reasons = F.when(late_dup & ~F.array_contains("reasons", "duplicate_id"),
                     F.array_sort(F.array_union("reasons", F.array(F.lit("duplicate_id"))))).otherwise(F.col("reasons"))
    final = j.select(*ORDER_COLUMNS, reasons.alias("reasons"))
    clean = final.where(F.size("reasons") == 0).select(*ORDER_COLUMNS)
    quarantine = final.where(F.size("reasons") > 0).select("order_id", "customer_id", "reasons")
    return clean, quarantine


def orders_quarantine_stream(spark: SparkSession, source_root: str, root: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Route arriving orders to clean or quarantine rows; returns the current quarantine."""
    root = job_root(spark, root, "orders_quarantine_stream")
    customer_ids = read_source(spark, source_root, "customers").select("customer_id").distinct()
    orders = stream_source(spark, source_root, "retail_orders", max_files_per_trigger)
    first_seen = orders.dropDuplicates(["order_id"]).select("order_id", F.lit(True).alias("__new_id"))
    tagged = orders.withColumn("__new_id", F.lit(None).cast("boolean")).unionByName(
        first_seen, allowMissingColumns=True)

    def route(batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        batch.persist()
        try:
            rows = batch.where(F.col("__new_id").isNull()).drop("__new_id")
            new_ids = batch.where(F.col("__new_id")).select("order_id")
            in_batch = rows.groupBy("order_id").agg(F.count(F.lit(1)).alias("__n"))
            seen_before = in_batch.join(new_ids, "order_id", "left_anti").select("order_id")
            repeated = in_batch.where(F.col("__n") > 1).select("order_id").unionByName(seen_before).distinct()
            flagged = flag_keys(flag_keys(rows, "order_id", repeated, "__dup"), "customer_id", customer_ids, "__known")
            routed = flagged.select(*ORDER_COLUMNS, row_reasons(F.col("__dup"), ~F.col("__known")).alias("reasons"),
                                    F.lit(batch_id).cast("bigint").alias("batch_id"),
                                    F.lit(attempt).alias("attempt"))
            routed.persist()
            failing = F.size("reasons") > 0
            routed.where(~failing).write.mode("append").partitionBy("batch_id", "attempt").parquet(f"{root}/clean")
            routed.where(failing).write.mode("append").partitionBy("batch_id", "attempt").parquet(f"{root}/quarantine")
            routed.unpersist()
            (seen_before.select("order_id", F.lit(batch_id).cast("bigint").alias("batch_id"))
             .write.mode("append").partitionBy("batch_id").parquet(f"{root}/retracted"))
            spark.createDataFrame([(batch_id, attempt)], COMMITTED_SCHEMA).write.mode("append").parquet(f"{root}/committed")
        finally:
            batch.unpersist()

    run_until_caught_up(tagged.writeStream.outputMode("append")
                        .option("checkpointLocation", f"{root}/_checkpoints/validation").foreachBatch(route))
    clean, quarantine = current_tables(spark, root)
    return quarantine
