"""How a type 2 history is stored run by run, and how its parts are read together.

One folder per run attempt, so that nothing is ever overwritten::

    state/run=<n>/attempt=<id>     one row per key after the run (open version or tombstone)
    closed/run=<n>/attempt=<id>    versions closed by the run
    skipped/run=<n>/attempt=<id>   keys skipped by the run, with the reason
    repaired/run=<n>/attempt=<id>  keys whose history a late run changed, with the time from which on
    log/run=<n>/attempt=<id>       one row per committed run: extract_ts and event counts

The log row is written last and commits the run; readers only follow committed attempts, so a run that
failed half-way leaves the stored history as it was.

A late run belongs between runs that were applied before it. It stores only the keys that it changes:
their state after its own and after each later extract, and the versions closed from then on. What
earlier runs stored about these keys from that time on no longer counts; all other rows stay in use.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.operators import history
from martkit.sources.sinks import write_table
from martkit.sources.tables import CUSTOMERS_SCHEMA

LOG_SCHEMA = T.StructType([
    T.StructField("extract_ts", T.TimestampNTZType()),
    T.StructField("rows_read", T.LongType()),
    T.StructField("opened_new", T.LongType()),
    T.StructField("versioned", T.LongType()),
    T.StructField("deleted", T.LongType()),
    T.StructField("reopened", T.LongType()),
    T.StructField("skipped", T.LongType()),
    T.StructField("open_after", T.LongType()),
    T.StructField("committed_at", T.TimestampNTZType()),
])
_ATTEMPT = [T.StructField("run", T.IntegerType()), T.StructField("attempt", T.StringType())]
_RUN_TS = T.StructField("run_ts", T.TimestampNTZType())


def moment(ts: dt.datetime) -> Column:
    """A time without zone as a column, whatever the zones of this process and of the session."""
    return F.lit(ts.isoformat(sep=" ")).cast(T.TimestampNTZType())


def _source_schema(spec: history.HistorySpec) -> T.StructType:
    return T.StructType([CUSTOMERS_SCHEMA[c] for c in spec.columns])


def committed_runs(spark: SparkSession, root: str) -> list:
    """Committed runs in the order they were applied: ``run, attempt, extract_ts`` and the run's counts.

    The log holds one small row per run, so it is read to the driver to plan the next run.
    """
    try:
        log = spark.read.schema(T.StructType(LOG_SCHEMA.fields + _ATTEMPT)).parquet(f"{root}/log")
    except AnalysisException:
        return []
    rows = log.orderBy("run", F.col("committed_at").desc()).collect()
    latest = {}
    for r in rows:
        latest.setdefault(r["run"], r)
    return [latest[k] for k in sorted(latest)]


def late_runs(runs: list) -> list:
    """The runs whose extract is older than one applied before."""
    newest, late = None, []
    for r in runs:
        if newest is not None and r["extract_ts"] < newest:
            late.append(r)
        newest = max(newest or r["extract_ts"], r["extract_ts"])
    return late


def attempt_path(root: str, part: str, run: int, attempt: str) -> str:
    return f"{root}/{part}/run={run}/attempt={attempt}"


def _read_part(spark: SparkSession, root: str, part: str, runs: list, fields: list) -> DataFrame:
    schema = T.StructType(fields + _ATTEMPT)
    if not runs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{root}/{part}").parquet(
        *[attempt_path(root, part, r["run"], r["attempt"]) for r in runs])


def read_state(spark: SparkSession, root: str, runs: list, spec: history.HistorySpec,
               at: dt.datetime | None = None) -> DataFrame:
    """State after the last extract up to ``at`` (default: the newest); empty before the first."""
    columns = history.state_schema(_source_schema(spec), spec)
    runs = [r for r in runs if at is None or r["extract_ts"] <= at]
    late = late_runs(runs)
    whole = max((r for r in runs if r not in late), key=lambda r: r["extract_ts"], default=None)
    patches = [r for r in late if whole is None or r["run"] > whole["run"]]
    rows = _read_part(spark, root, "state", ([whole] if whole else []) + patches, columns.fields + [_RUN_TS])
    if patches:
        if at is not None:
            rows = rows.where(F.col("run_ts") <= moment(at))
        rows = rows.groupBy(F.col(spec.key).alias("of")).agg(
            F.max_by(F.struct(*columns.names), F.struct("run", "run_ts")).alias("row")).select("row.*")
    return rows.select(*columns.names)


def closed_versions(spark: SparkSession, root: str, runs: list, spec: history.HistorySpec) -> DataFrame:
    """Closed versions that still count, with ``run_ts``, the time of the extract that closed them."""
    columns = history.history_schema(_source_schema(spec), spec)
    rows = _read_part(spark, root, "closed", runs, columns.fields + [_RUN_TS])
    if late := late_runs(runs):
        repaired = _read_part(spark, root, "repaired", late, [columns[spec.key], _RUN_TS]).select(
            F.col(spec.key).alias("of"), F.col("run_ts").alias("since"), F.col("run").alias("by"))
        rows = rows.join(repaired, (F.col(spec.key) == F.col("of")) & (F.col("run") < F.col("by"))
                         & (F.col("run_ts") >= F.col("since")), "left_anti")
    return rows.select(*columns.names, "run_ts")


def read_history(spark: SparkSession, root: str, spec: history.HistorySpec) -> DataFrame:
    """The stored history: every closed version plus the open versions of the last state."""
    runs = committed_runs(spark, root)
    return closed_versions(spark, root, runs, spec).drop("run_ts").unionByName(
        history.open_versions(read_state(spark, root, runs, spec), spec))


def commit_run(spark: SparkSession, root: str, run: int, attempt: str, extract_ts: dt.datetime, counts: dict) -> dict:
    """Write the log row that makes an attempt count; returns it with ``run`` and ``attempt``."""
    entry = {"extract_ts": extract_ts, **counts,
             "committed_at": dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)}
    log = spark.createDataFrame([tuple(entry[f.name] for f in LOG_SCHEMA.fields)], LOG_SCHEMA)
    write_table(log.coalesce(1), attempt_path(root, "log", run, attempt))
    return {**entry, "run": run, "attempt": attempt}
