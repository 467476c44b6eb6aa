"""Type 2 history (slowly changing dimension) of keyed rows, timestamp strategy.

A run applies one full extract at ``run_ts`` to the current state:

* a key never seen opens a version at its ``updated_at``;
* an open key whose extract row has a later ``updated_at`` closes, and a new version opens, both
  at the later of that ``updated_at`` and the old ``valid_from``; an equal, earlier or null
  ``updated_at`` changes nothing, even if other columns differ;
* with hard deletes on, an open key missing from the extract closes at ``run_ts``;
* a key closed earlier that appears again reopens at its ``updated_at`` if that is after its last
  ``valid_to``, otherwise at ``run_ts``;
* a key with differing rows in one extract, or a new key with a null ``updated_at``, is skipped.

Closed versions never change, so the state that a run needs is one row per key: its open version,
or a tombstone holding the time it was closed. A run joins that state with the extract (both
clustered by key: one shuffle each), writes the next state and appends the versions it closed.
Its cost grows with the number of keys, not with the length of the history.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

EVENTS = ("opened_new", "versioned", "deleted", "reopened", "skipped", "unchanged")


@dataclass(frozen=True)
class HistorySpec:
    """Which columns are tracked, which is the key and which carries the change time."""
    columns: tuple[str, ...]
    key: str = "customer_id"
    updated_at: str = "updated_at"


def state_schema(source: T.StructType, spec: HistorySpec) -> T.StructType:
    """Schema of the per-key state: tracked columns, open version data, tombstone time."""
    fields = [source[c] for c in spec.columns]
    return T.StructType(fields + [
        T.StructField("valid_from", T.TimestampNTZType()),
        T.StructField("scd_id", T.StringType()),
        T.StructField("is_open", T.BooleanType()),
        T.StructField("last_valid_to", T.TimestampNTZType()),
    ])


def history_schema(source: T.StructType, spec: HistorySpec) -> T.StructType:
    """Schema of history rows: tracked columns, ``valid_from``, ``valid_to``, ``scd_id``."""
    fields = [source[c] for c in spec.columns]
    return T.StructType(fields + [
        T.StructField("valid_from", T.TimestampNTZType()),
        T.StructField("valid_to", T.TimestampNTZType()),
        T.StructField("scd_id", T.StringType()),
    ])


def single_rows(extract: DataFrame, spec: HistorySpec) -> DataFrame:
    """One row per key of an extract: exact repeats count once; a key with differing rows keeps
    one row with ``__multi`` set and null columns. ``__copies`` counts the key's raw rows.

    Exact repeats are collapsed first, with map-side partial aggregation, so a large group of
    copies shrinks before anything is clustered by key.
    """
    d = extract.groupBy(*spec.columns).agg(F.count(F.lit(1)).alias("__c"))
    by_key = Window.partitionBy(spec.key)
    counted = d.withColumn("__n", F.count(F.lit(1)).over(by_key)).withColumn("__copies", F.sum("__c").over(by_key))
    first = F.row_number().over(Window.partitionBy(spec.key).orderBy(*spec.columns))
    ranked = counted.withColumn("__rank", first).where(F.col("__rank") == 1)
    multi = F.col("__n") > 1
    return ranked.select(
        spec.key,
        *[F.when(~multi, F.col(c)).alias(c) for c in spec.columns if c != spec.key],
        multi.alias("__multi"), F.col("__copies"))


def classify(state: DataFrame, extract_rows: DataFrame, run_ts: Column, spec: HistorySpec,
             hard_deletes: bool = True) -> DataFrame:
    """Join the state with an extract's single rows and decide each key's event in this run.

    Result columns: ``s_*`` (state), ``e_*`` (extract), ``key``, ``event``, ``open_at`` (when
    the new version opens) and ``close_at`` (when the old open version closes).
    """
    s = state.select(*[F.col(c).alias(f"s_{c}") for c in state.columns])
    e = extract_rows.select(*[F.col(c).alias(f"e_{c}") for c in extract_rows.columns])
    k = spec.key
    j = s.join(e, s[f"s_{k}"] == e[f"e_{k}"], "full")
    has_s = F.col(f"s_{k}").isNotNull()
    present = F.col(f"e_{k}").isNotNull()
    multi = F.coalesce(F.col("e___multi"), F.lit(False))
    is_open = F.coalesce(F.col("s_is_open"), F.lit(False))
    e_ts, s_ts = F.col(f"e_{spec.updated_at}"), F.col(f"s_{spec.updated_at}")
    later = e_ts.isNotNull() & (s_ts.isNull() | (e_ts > s_ts))
    event = (F.when(~has_s & present & (multi | e_ts.isNull()), "skipped")
             .when(~has_s & present, "opened_new")
             .when(has_s & present & multi, "skipped")
             .when(has_s & is_open & present & later, "versioned")
             .when(has_s & ~is_open & present, "reopened")
             .when(has_s & is_open & ~present & F.lit(hard_deletes), "deleted")
             .otherwise("unchanged"))
    reopen_at = F.when(e_ts.isNotNull() & (e_ts > F.col("s_last_valid_to")), e_ts).otherwise(run_ts)
    open_at = (F.when(F.col("event") == "opened_new", e_ts)
               .when(F.col("event") == "versioned", F.greatest(e_ts, F.col("s_valid_from")))
               .when(F.col("event") == "reopened", reopen_at))
    close_at = (F.when(F.col("event") == "versioned", F.col("open_at"))
                .when(F.col("event") == "deleted", run_ts))
    return (j.withColumn("key", F.coalesce(F.col(f"s_{k}"), F.col(f"e_{k}")))
            .withColumn("event", event)
            .withColumn("open_at", open_at.cast(T.TimestampNTZType()))
            .withColumn("close_at", close_at.cast(T.TimestampNTZType())))


def scd_id(key: Column, valid_from: Column, run_ts: Column) -> Column:
    """Version id: a key opens at most one version per run, so (key, valid_from, run) is unique."""
    return F.md5(F.concat_ws("|", key.cast("string"), valid_from.cast("string"), run_ts.cast("string")))


def next_state(classified: DataFrame, spec: HistorySpec, run_ts: Column) -> DataFrame:
    """The state after the run: new versions for opened keys, tombstones for deleted keys."""
    ev = F.col("event")
    opens = ev.isin("opened_new", "versioned", "reopened")
    cols = [F.when(opens, F.col(f"e_{c}")).otherwise(F.col(f"s_{c}")).alias(c) for c in spec.columns]
    return classified.where(F.col(f"s_{spec.key}").isNotNull() | opens).select(
        *cols,
        F.when(opens, F.col("open_at")).otherwise(F.col("s_valid_from")).alias("valid_from"),
        F.when(opens, scd_id(F.col("key"), F.col("open_at"), run_ts)).otherwise(F.col("s_scd_id")).alias("scd_id"),
        F.when(opens, F.lit(True)).when(ev == "deleted", F.lit(False)).otherwise(F.col("s_is_open")).alias("is_open"),
        F.when(opens, F.lit(None)).when(ev == "deleted", run_ts)
        .otherwise(F.col("s_last_valid_to")).cast(T.TimestampNTZType()).alias("last_valid_to"))


def closed_versions(classified: DataFrame, spec: HistorySpec) -> DataFrame:
    """Versions closed by the run, with their ``valid_to``."""
    return classified.where(F.col("close_at").isNotNull()).select(
        *[F.col(f"s_{c}").alias(c) for c in spec.columns],
        F.col("s_valid_from").alias("valid_from"), F.col("close_at").alias("valid_to"),
        F.col("s_scd_id").alias("scd_id"))


def skipped_keys(classified: DataFrame) -> DataFrame:
    """Keys skipped by the run, with the reason."""
    reason = F.when(F.coalesce(F.col("e___multi"), F.lit(False)), "differing_rows").otherwise("null_updated_at")
    return classified.where(F.col("event") == "skipped").select(F.col("key").alias("skipped_key"), reason.alias("reason"))


def run_counts(classified: DataFrame) -> DataFrame:
    """One row: extract rows read (repeats included), event counts, open versions after the run."""
    ev = F.col("event")
    open_after = (ev.isin("opened_new", "versioned", "reopened")
                  | ((ev.isin("unchanged", "skipped")) & F.coalesce(F.col("s_is_open"), F.lit(False))))
    return classified.agg(
        F.coalesce(F.sum("e___copies"), F.lit(0)).cast("bigint").alias("rows_read"),
        F.count_if(ev == "opened_new").alias("opened_new"),
        F.count_if(ev == "versioned").alias("versioned"),
        F.count_if(ev == "deleted").alias("deleted"),
        F.count_if(ev == "reopened").alias("reopened"),
        F.count_if(ev == "skipped").alias("skipped"),
        F.count_if(open_after).alias("open_after"))


def open_versions(state: DataFrame, spec: HistorySpec) -> DataFrame:
    """Open versions of a state, as history rows (``valid_to`` null)."""
    return state.where(F.col("is_open")).select(
        *spec.columns, "valid_from", F.lit(None).cast(T.TimestampNTZType()).alias("valid_to"), "scd_id")


def as_of(history: DataFrame, moment: Column, columns: list[str]) -> DataFrame:
    """Versions valid at ``moment``: ``valid_from <= moment < valid_to`` (open: no end)."""
    return history.where((F.col("valid_from") <= moment)
                         & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))).select(*columns)


def _episodes(extracts: DataFrame, spec: HistorySpec, hard_deletes: bool, time_col: str):
    """Shared first steps of the one-pass history: the extract sequence, each key's single or
    multi row per extract, and the rows of open episodes with their start, end and close times."""
    k = spec.key
    cols = list(spec.columns)
    times = extracts.select(time_col).distinct()
    seq = times.withColumn("seq", F.dense_rank().over(Window.orderBy(time_col)))

    d = extracts.select(time_col, *cols).dropDuplicates()
    per_extract = Window.partitionBy(time_col, k)
    d = (d.withColumn("__n", F.count(F.lit(1)).over(per_extract))
         .withColumn("__r", F.row_number().over(per_extract.orderBy(*cols))).where(F.col("__r") == 1))
    multi = F.col("__n") > 1
    present = d.select(time_col, k, *[F.when(~multi, F.col(c)).alias(c) for c in cols if c != k],
                       (~multi).alias("__single")).join(seq, time_col)

    u = F.col(spec.updated_at)
    by_key = Window.partitionBy(k)
    first_open = F.min(F.when(F.col("__single") & u.isNotNull(), F.col("seq"))).over(by_key)
    present = present.withColumn("__first_open", first_open)
    rows = present.where(F.col("seq") >= F.col("__first_open"))

    ordered = Window.partitionBy(k).orderBy("seq")
    prev_seq = F.lag("seq").over(ordered)
    gap = prev_seq.isNull() | (F.lit(hard_deletes) & (F.col("seq") - prev_seq > 1))
    rows = rows.withColumn("__gap", gap.cast("int"))
    rows = rows.withColumn("__stretch", F.sum("__gap").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))

    stretch = Window.partitionBy(k, "__stretch")
    rows = (rows.withColumn("__start_seq", F.min(F.when(F.col("__single"), F.col("seq"))).over(stretch))
            .withColumn("__end_seq", F.max("seq").over(stretch)))

    # Per stretch with a single-row extract (an episode): when it closed (the next extract's
    # time, when the key is missing from it) and when the previous episode closed.
    ends = rows.where(F.col("__start_seq").isNotNull()).select(k, "__stretch", "__start_seq", "__end_seq").distinct()
    next_time = seq.select(F.col("seq").alias("__next_seq"), F.col(time_col).alias("__closed_at"))
    ends = ends.join(next_time, F.col("__next_seq") == F.col("__end_seq") + 1, "left")
    if not hard_deletes:
        ends = ends.withColumn("__closed_at", F.lit(None).cast(T.TimestampNTZType()))
    episodes = Window.partitionBy(k).orderBy("__stretch")
    ends = (ends.withColumn("__prev_closed", F.lag("__closed_at").over(episodes))
            .withColumn("__episode_no", F.row_number().over(episodes))
            .select(k, "__stretch", "__start_seq", "__end_seq", "__closed_at", "__prev_closed", "__episode_no"))
    rows = rows.where(F.col("__start_seq").isNotNull() & (F.col("seq") >= F.col("__start_seq"))).join(
        ends.drop("__start_seq", "__end_seq"), [k, "__stretch"])

    within = Window.partitionBy(k, "__stretch").orderBy("seq")
    best_before = F.max(u).over(within.rowsBetween(Window.unboundedPreceding, -1))
    is_start = F.col("seq") == F.col("__start_seq")
    start_at = F.when(F.col("__episode_no") == 1, u).when(
        u.isNotNull() & (u > F.col("__prev_closed")), u).otherwise(F.col(time_col))
    rows = (rows.withColumn("__opened_at", F.max(F.when(is_start, start_at)).over(
        Window.partitionBy(k, "__stretch"))).withColumn("__best_before", best_before))
    best = F.col("__best_before")
    versions = rows.where(is_start | (F.col("__single") & u.isNotNull() & (best.isNull() | (u > best))))
    versions = versions.withColumn("__is_start", is_start)
    return seq, present, versions, ends


def backfill(extracts: DataFrame, spec: HistorySpec, hard_deletes: bool = True,
             time_col: str = "extract_ts") -> DataFrame:
    """The history that applying every extract in time order would build, computed in one pass.

    Instead of one join per extract, all extracts are clustered once by key and each key's rows
    are read in extract order with window functions:

    * rows before the key's first row with an ``updated_at`` are skipped (it was never open);
    * with hard deletes, a missing extract ends a stretch of presence: an open key closes at that
      extract's time; the next stretch with a single-row extract reopens it (at its
      ``updated_at`` if that is after the close, else at that extract's time);
    * within a stretch, a version opens at each row whose ``updated_at`` beats every earlier one
      of the stretch, at the later of that ``updated_at`` and the stretch's opening time.

    Extract times are one row per extract; adaptive execution broadcasts them once it has
    measured them small. Per key the work is bounded by the number of extracts.
    """
    k = spec.key
    _, _, versions, _ = _episodes(extracts, spec, hard_deletes, time_col)
    u = F.col(spec.updated_at)
    vf = F.when(F.col("__is_start"), F.col("__opened_at")).otherwise(F.greatest(u, F.col("__opened_at")))
    versions = versions.withColumn("valid_from", vf.cast(T.TimestampNTZType()))
    next_vf = F.lead("valid_from").over(Window.partitionBy(k, "__stretch").orderBy("seq"))
    return versions.select(
        *spec.columns, "valid_from",
        F.coalesce(next_vf, F.col("__closed_at")).cast(T.TimestampNTZType()).alias("valid_to"),
        scd_id(F.col(k), F.col("valid_from"), F.col(time_col)).alias("scd_id"))


def backfill_run_report(extracts: DataFrame, spec: HistorySpec, hard_deletes: bool = True,
                        time_col: str = "extract_ts") -> DataFrame:
    """Per extract, the counts its run would report, from the same one-pass computation:
    rows read, keys opened new, versioned, deleted and reopened, keys skipped, and open versions
    after the run. Every count is aggregated per extract (one small row each) before the
    per-extract rows are joined."""
    seq, present, versions, ends = _episodes(extracts, spec, hard_deletes, time_col)
    u = F.col(spec.updated_at)

    def per_seq(df, at, name):
        return df.groupBy(at.alias("seq")).agg(F.count(F.lit(1)).alias(name))

    rows_read = extracts.groupBy(time_col).agg(F.count(F.lit(1)).alias("rows_read")).join(seq, time_col)
    starts = versions.where(F.col("__is_start"))
    opened_new = per_seq(starts.where(F.col("__episode_no") == 1), F.col("seq"), "opened_new")
    reopened = per_seq(starts.where(F.col("__episode_no") > 1), F.col("seq"), "reopened")
    versioned = per_seq(versions.where(~F.col("__is_start")), F.col("seq"), "versioned")
    deleted = per_seq(ends.where(F.col("__closed_at").isNotNull()), F.col("__end_seq") + 1, "deleted")
    never_opened = F.col("__first_open").isNull() | (F.col("seq") < F.col("__first_open"))
    skipped = per_seq(present.where(~F.col("__single") | (never_opened & u.isNull())), F.col("seq"), "skipped")
    opens = ends.groupBy(F.col("__start_seq").alias("seq")).agg(F.count(F.lit(1)).alias("__plus"))
    closes = (ends.where(F.col("__closed_at").isNotNull())
              .groupBy((F.col("__end_seq") + 1).alias("seq")).agg(F.count(F.lit(1)).alias("__minus")))
    out = rows_read
    for part in (opened_new, versioned, deleted, reopened, skipped, opens, closes):
        out = out.join(part, "seq", "left")
    counts = ["opened_new", "versioned", "deleted", "reopened", "skipped", "__plus", "__minus"]
    out = out.select(time_col, "seq", "rows_read", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])
    running = Window.orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    out = out.withColumn("open_after", F.sum(F.col("__plus") - F.col("__minus")).over(running).cast("bigint"))
    return out.select(time_col, F.col("rows_read").cast("bigint").alias("rows_read"), "opened_new", "versioned",
                      "deleted", "reopened", "skipped", "open_after")
