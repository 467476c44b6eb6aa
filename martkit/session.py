"""Session settings and shared working folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Runtime SQL settings the jobs are written for. Adaptive execution re-plans joins at run time
# (broadcasting a side that turns out small), coalesces small shuffle partitions, splits skewed
# join partitions (one customer can hold a third of all orders) and honours the REBALANCE hint
# used before partitioned writes.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    # Target about 256 MB per shuffle partition after adaptive coalescing, and per scan split.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
}


def tune(spark: SparkSession) -> SparkSession:
    """Apply :data:`RECOMMENDED_CONF` to a session, except where the session has its own setting."""
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Jobs that cut lineage or keep progress write below it. Raises when the session names none,
    because a machine-local fallback would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions have no SparkContext
            root = None
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for it")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/martkit/{purpose}/{uuid.uuid4().hex}"


def is_scratch(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` lies among the folders that :func:`fresh_dir` makes."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    return bool(root) and path.startswith(f"{root.rstrip('/')}/martkit/")


# Session setting that pins the load time stamped on rows, so that a rerun of a daily build
# reproduces its tables exactly. Jobs use an explicit ``run_ts`` first, then this setting, then
# the current time.
RUN_TS_CONF = "martkit.run_ts"
_pinned_run_ts: str | None = None


def pin_run_ts(run_ts: str | None) -> None:
    """Set a process-wide load time (for example the scheduler's logical date) used by jobs that
    get no ``run_ts`` and run in a session without :data:`RUN_TS_CONF`; None removes it."""
    global _pinned_run_ts
    _pinned_run_ts = run_ts


def resolve_run_ts(spark: SparkSession, run_ts=None):
    """The load time for a job: ``run_ts`` if given, else :data:`RUN_TS_CONF`, else the pinned
    process-wide time, else None (the query's start time)."""
    if run_ts is not None:
        return run_ts
    return spark.conf.get(RUN_TS_CONF, None) or _pinned_run_ts


def job_root(spark: SparkSession, root: str | None, purpose: str) -> str:
    """Output folder of a job: ``root`` when given, else a fresh folder below the checkpoint root."""
    return root.rstrip("/") if root else fresh_dir(spark, purpose)


def materialize(df):
    """Write ``df`` once to a fresh folder below the checkpoint root and continue from the files.

    Used where a result feeds several consumers or a size check, so it is computed once and its
    lineage is cut: a lost executor re-reads the files instead of recomputing the plan, and the
    read-back carries real file sizes for the next join decisions. (``DataFrame.checkpoint``
    would compute the plan twice unless it were cached first.)
    """
    spark = df.sparkSession
    path = fresh_dir(spark, "materialized")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
