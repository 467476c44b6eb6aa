"""Customer history jobs: apply monthly extracts as type 2 history runs and read the result.

Every run is stored apart and committed by a log row (:mod:`martkit.plans.history_store`), so a
restarted replay resumes at the first extract without a committed run. An extract that arrives after
later ones were applied repairs the stored history: only the customers that it changes are followed
through the later extracts again.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from martkit.operators import history
from martkit.plans import history_store as stored
from martkit.plans.history_store import LOG_SCHEMA, attempt_path, committed_runs, moment
from martkit.plans.models import CUSTOMER_COLUMNS
from martkit.session import job_root, materialize
from martkit.sources.sinks import write_table
from martkit.sources.tables import read_source

CUSTOMER_HISTORY = history.HistorySpec(columns=tuple(CUSTOMER_COLUMNS))
HISTORY_COLUMNS = CUSTOMER_COLUMNS + ["valid_from", "valid_to", "scd_id"]


def read_history(spark: SparkSession, root: str, spec=CUSTOMER_HISTORY) -> DataFrame:
    """The stored history: every closed version plus the open versions of the last state."""
    return stored.read_history(spark, root, spec)


def read_run_log(spark: SparkSession, root: str) -> DataFrame:
    """One row per committed run: extract_ts, rows read and the run's event counts when it was applied."""
    runs = committed_runs(spark, root)
    rows = [tuple(r[f.name] for f in LOG_SCHEMA.fields if f.name != "committed_at") for r in runs]
    schema = T.StructType([f for f in LOG_SCHEMA.fields if f.name != "committed_at"])
    return spark.createDataFrame(rows, schema)


def _rows_at(extracts: DataFrame, ts: dt.datetime) -> DataFrame:
    return extracts.where(F.col("extract_ts") == moment(ts)).drop("extract_ts")


def _counted(classified: DataFrame, extract_ts: dt.datetime) -> dict:
    counts = classified.transform(history.run_counts).first().asDict()
    if not counts["rows_read"]:
        raise ValueError(f"the extract of {extract_ts} has no rows; a run would close every key")
    return counts


def apply_extract(spark: SparkSession, root: str, extract: DataFrame, extract_ts: dt.datetime,
                  hard_deletes: bool = True, spec=CUSTOMER_HISTORY, runs: list | None = None) -> dict:
    """Apply one full extract as the next run, with ``run_ts = extract_ts``; returns its log row.

    The classified join feeds four outputs, so it is persisted for the run; its lineage is short
    (the last state's files and one extract), so a lost executor recomputes only that.
    """
    runs = committed_runs(spark, root) if runs is None else runs
    run, attempt, run_ts = len(runs), uuid.uuid4().hex, moment(extract_ts)
    state = stored.read_state(spark, root, runs, spec)
    rows = history.single_rows(extract, spec)
    classified = history.classify(state, rows, run_ts, spec, hard_deletes).persist()

    def write(df, part):
        write_table(df, attempt_path(root, part, run, attempt))

    try:
        counts = _counted(classified, extract_ts)
        write(history.next_state(classified, spec, run_ts).withColumn("run_ts", run_ts), "state")
        write(history.closed_versions(classified, spec).withColumn("run_ts", run_ts), "closed")
        write(history.skipped_keys(classified), "skipped")
    finally:
        classified.unpersist()
    return stored.commit_run(spark, root, run, attempt, extract_ts, counts)


def _kept_ids(new: DataFrame, old: DataFrame, extract_ts: dt.datetime) -> DataFrame:
    """``scd_id, final_id``: a recomputed version that equals a stored one keeps the stored one's id."""
    columns = [c for c in new.columns if c != "scd_id"]
    both = (new.withColumn("is_new", F.lit(True)).unionByName(old.select(*new.columns).withColumn("is_new", F.lit(False)))
            .withColumn("copy", F.row_number().over(Window.partitionBy(*columns, "is_new").orderBy("scd_id"))))
    matched = both.groupBy(*columns, "copy").agg(
        F.max(F.when(F.col("is_new"), F.col("scd_id"))).alias("scd_id"),
        F.max(F.when(~F.col("is_new"), F.col("scd_id"))).alias("stored_id"))
    fresh = F.md5(F.concat_ws("|", "scd_id", F.lit(f"{extract_ts} late")))
    return matched.where(F.col("scd_id").isNotNull()).select("scd_id", F.coalesce("stored_id", fresh).alias("final_id"))


def repair_history(spark: SparkSession, root: str, extracts: DataFrame, extract_ts: dt.datetime,
                   hard_deletes: bool = True, spec=CUSTOMER_HISTORY, runs: list | None = None) -> dict:
    """Apply the extract of ``extract_ts`` at its own place in time, before later ones that were applied already.

    The state before it tells which keys it changes: for all others the later runs would do what they
    did. The changed keys are followed through the later extracts (``extracts`` holds them all) and
    stored as one more run; nothing else is read from those extracts or written again. Versions that
    come out as they were keep their ids. Returns the log row of the run.
    """
    runs = committed_runs(spark, root) if runs is None else runs
    run, attempt = len(runs), uuid.uuid4().hex
    earlier = [r["extract_ts"] for r in runs if r["extract_ts"] < extract_ts]
    state = stored.read_state(spark, root, runs if earlier else [], spec, max(earlier, default=None))
    classified = materialize(history.classify(state, history.single_rows(_rows_at(extracts, extract_ts), spec),
                                              moment(extract_ts), spec, hard_deletes))
    counts = _counted(classified, extract_ts)
    skipped = history.skipped_keys(classified)
    classified = classified.where(~F.col("event").isin("unchanged", "skipped"))
    keys = materialize(classified.select(F.col("key").alias(spec.key)))
    states, closed = [], []
    for ts in [extract_ts, *sorted(r["extract_ts"] for r in runs if r["extract_ts"] > extract_ts)]:
        if ts != extract_ts:
            rows = history.single_rows(_rows_at(extracts, ts).join(keys, spec.key, "left_semi"), spec)
            classified = materialize(history.classify(state, rows, moment(ts), spec, hard_deletes))
        state = materialize(history.next_state(classified, spec, moment(ts)))
        states.append(state.withColumn("run_ts", moment(ts)))
        closed.append(history.closed_versions(classified, spec).withColumn("run_ts", moment(ts)))
    closed = reduce(DataFrame.unionByName, closed)

    def versions(closed_rows, last_state):
        return closed_rows.drop("run_ts").unionByName(history.open_versions(last_state, spec))

    replaced = versions(stored.closed_versions(spark, root, runs, spec).where(F.col("run_ts") >= moment(extract_ts)),
                        stored.read_state(spark, root, runs, spec)).join(keys, spec.key, "left_semi")
    ids = materialize(_kept_ids(versions(closed, state), replaced, extract_ts))

    def write(df, part):
        if "scd_id" in df.columns:
            df = df.join(ids, "scd_id", "left").withColumn("scd_id", F.coalesce("final_id", "scd_id")).drop("final_id")
        write_table(df, attempt_path(root, part, run, attempt))

    write(reduce(DataFrame.unionByName, states), "state")
    write(closed, "closed")
    write(skipped, "skipped")
    write(keys.withColumn("run_ts", moment(extract_ts)), "repaired")
    return stored.commit_run(spark, root, run, attempt, extract_ts, counts)


def extract_times(extracts: DataFrame) -> list[dt.datetime]:
    """Distinct extract times, ascending (one per monthly extract)."""
    return [r[0] for r in extracts.select("extract_ts").distinct().orderBy("extract_ts").collect()]


def apply_pending(spark: SparkSession, root: str, extracts: DataFrame, times: list[dt.datetime],
                  hard_deletes: bool = True) -> None:
    """Apply the extracts of ``times`` that have no committed run yet, in order; late ones repair the history."""
    done = committed_runs(spark, root)
    for ts in times:
        applied = {r["extract_ts"] for r in done}
        if ts in applied:
            continue
        if applied and ts < max(applied):
            done = [*done, repair_history(spark, root, extracts, ts, hard_deletes, runs=done)]
        else:
            done = [*done, apply_extract(spark, root, _rows_at(extracts, ts), ts, hard_deletes, runs=done)]


def replay(spark: SparkSession, extracts: DataFrame, root: str, hard_deletes: bool = True,
           max_runs: int | None = None) -> DataFrame:
    """Apply every extract not yet applied, in ``extract_ts`` order; returns the history.

    In whatever order extracts arrive, the history is the same but for ``scd_id``. ``max_runs`` limits
    how many extracts, counted from the first, the history may hold (the first run, the first two, ...).
    """
    apply_pending(spark, root, extracts, extract_times(extracts)[:max_runs], hard_deletes)
    return read_history(spark, root).select(*HISTORY_COLUMNS)


# --- jobs over a folder of raw tables ------------------------------------------------------------

def _replay_job(spark, source_root, root, purpose, hard_deletes=True, max_runs=None) -> DataFrame:
    root = job_root(spark, root, purpose)
    return replay(spark, read_source(spark, source_root, "customer_extracts"), root, hard_deletes, max_runs)


def scd2_initial(spark: SparkSession, source_root: str, root: str | None = None) -> DataFrame:
    """First history run: one open version per customer of the earliest extract."""
    return _replay_job(spark, source_root, root, "scd2_initial", max_runs=1)


def scd2_update(spark: SparkSession, source_root: str, root: str | None = None) -> DataFrame:
    """The history after the first two extracts, deletes tracked."""
    return _replay_job(spark, source_root, root, "scd2_update", max_runs=2)


def customer_snapshot_replay(spark: SparkSession, source_root: str, root: str | None = None) -> DataFrame:
    """Type 2 customer history over every extract, closing vanished customers."""
    return _replay_job(spark, source_root, root, "customer_snapshot")


def customer_snapshot_replay_keep_deletes(spark: SparkSession, source_root: str,
                                          root: str | None = None) -> DataFrame:
    """Type 2 customer history over every extract; missing customers stay open."""
    return _replay_job(spark, source_root, root, "customer_snapshot_keep_deletes", hard_deletes=False)


def customer_history_as_of(spark: SparkSession, source_root: str, as_of: str = "2024-11-15 00:00:00",
                           root: str | None = None) -> DataFrame:
    """Each customer as the history recorded them at ``as_of``.

    With a history ``root`` the stored history is brought up to date and read; without one the
    same history is computed in one pass from the extracts (:func:`history_backfill`).
    """
    h = customer_snapshot_replay(spark, source_root, root) if root else history_backfill(spark, source_root)
    return history.as_of(h, F.lit(as_of).cast(T.TimestampNTZType()), CUSTOMER_COLUMNS + ["valid_from"])


def snapshot_run_report(spark: SparkSession, source_root: str, root: str | None = None) -> DataFrame:
    """Per history run: rows read, new, versioned, deleted, reopened and skipped keys, open after.

    With a history ``root`` the stored history is brought up to date and its run log is read;
    without one, or where a late extract has changed what later runs did, the same counts are computed
    in one pass from the extracts.
    """
    extracts = read_source(spark, source_root, "customer_extracts")
    if root:
        replay(spark, extracts, root)
        if not stored.late_runs(committed_runs(spark, root)):
            return read_run_log(spark, root)
    return history.backfill_run_report(extracts, CUSTOMER_HISTORY)


def customer_history_repair(spark: SparkSession, source_root: str, late: str = "2024-11-01 02:00:00",
                            root: str | None = None) -> DataFrame:
    """The customer history after the extract of ``late`` arrived last and the stored history was repaired."""
    root = job_root(spark, root, "customer_history_repair")
    extracts = read_source(spark, source_root, "customer_extracts")
    replay(spark, extracts.where(F.col("extract_ts") != moment(dt.datetime.fromisoformat(late))), root)
    return replay(spark, extracts, root)


def history_backfill(spark: SparkSession, source_root: str, hard_deletes: bool = True) -> DataFrame:
    """The customer history over every extract, computed in one pass (same versions as the
    run-by-run replay); for rebuilding a history from stored extracts."""
    extracts = read_source(spark, source_root, "customer_extracts")
    return history.backfill(extracts, CUSTOMER_HISTORY, hard_deletes).select(*HISTORY_COLUMNS)
