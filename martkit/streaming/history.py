"""Streaming type 2 customer history: apply each extract as it lands, in extract order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martkit.plans.history_jobs import HISTORY_COLUMNS, apply_pending, extract_times, read_history
from martkit.session import job_root
from martkit.sources.tables import read_source
from martkit.streaming.common import run_until_caught_up, stream_source


def customer_snapshot_stream(spark: SparkSession, source_root: str, root: str | None = None,
                             hard_deletes: bool = True, max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply every landed extract as a history run; returns the stored history.

    Each micro-batch applies the extracts it holds in ``extract_ts`` order, each as one committed
    run. The run log makes a replayed micro-batch skip extracts it already applied, and the
    stream checkpoint resumes at the next landed files, so no extract is applied twice or skipped.
    Every extract must land whole (in one micro-batch). One that lands after a later one repairs the
    history, for which the landed extracts are read again.
    """
    root = job_root(spark, root, "customer_snapshot_stream")
    history_root = f"{root}/history"
    extracts = stream_source(spark, source_root, "customer_extracts", max_files_per_trigger)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        apply_pending(spark, history_root, read_source(spark, source_root, "customer_extracts"), extract_times(batch),
                      hard_deletes)

    run_until_caught_up(extracts.writeStream.option("checkpointLocation", f"{root}/_checkpoints/history")
                        .foreachBatch(apply_batch))
    return read_history(spark, history_root).select(*HISTORY_COLUMNS)
