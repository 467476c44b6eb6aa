import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from martkit.plans import history_jobs
from martkit.plans.models import CUSTOMER_COLUMNS
from tests.compare import rows as norm_rows
from tests.history_reference import replay as reference_replay

HISTORY = CUSTOMER_COLUMNS + ["valid_from", "valid_to"]


def _extracts(root):
    return pd.read_parquet(f"{root}/customer_extracts.parquet")


@pytest.mark.parametrize("hard_deletes", [True, False])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_replay_matches_reference(spark, request, out_dir, which, hard_deletes):
    root = request.getfixturevalue(which)
    extracts = spark.read.parquet(f"{root}/customer_extracts.parquet")
    got = history_jobs.replay(spark, extracts, out_dir, hard_deletes).toPandas()
    expected, _ = reference_replay(_extracts(root), hard_deletes)
    exp = pd.DataFrame(expected, columns=HISTORY)
    assert norm_rows(got, HISTORY) == norm_rows(exp, HISTORY)
    assert got["scd_id"].is_unique
    assert (got.groupby("customer_id")["valid_to"].apply(lambda s: s.isna().sum()) <= 1).all()


@pytest.mark.parametrize("stored", [True, False])
def test_run_report_matches_reference(spark, sf001, out_dir, stored):
    got = history_jobs.snapshot_run_report(spark, sf001, out_dir if stored else None).toPandas()
    _, report = reference_replay(_extracts(sf001))
    cols = ["extract_ts", "rows_read", "opened_new", "versioned", "deleted", "reopened", "skipped", "open_after"]
    assert norm_rows(got, cols) == norm_rows(pd.DataFrame(report), cols)


def test_rerun_and_resume_change_nothing(spark, sf001, out_dir):
    extracts = spark.read.parquet(f"{sf001}/customer_extracts.parquet")
    history_jobs.replay(spark, extracts, out_dir, max_runs=2)
    first_two = len(history_jobs.committed_runs(spark, out_dir))
    full = history_jobs.replay(spark, extracts, out_dir).toPandas()
    again = history_jobs.replay(spark, extracts, out_dir).toPandas()
    assert first_two == 2
    assert len(history_jobs.committed_runs(spark, out_dir)) == 5
    assert norm_rows(full, HISTORY) == norm_rows(again, HISTORY)


def _ts(s):
    return dt.datetime.fromisoformat(f"2024-{s}")


def test_four_run_example(spark, out_dir):
    """Hand-made runs: versioning, an unchanged key, a hard delete, a stale row and a reopen."""
    base = dict(customer_name="n", email=None, phone=None, address=None, city="a", state=None,
                zip_code=None, country=None, region_code=None, created_at=None)

    def row(run, key, upd, city="a"):
        return dict(base, extract_ts=_ts(run), customer_id=key, updated_at=_ts(upd), city=city)

    data = [row("01-10 00:00:00", k, "01-01 00:00:00") for k in (1, 2, 3)]
    data += [row("02-10 00:00:00", 1, "02-01 00:00:00"), row("02-10 00:00:00", 2, "01-01 00:00:00", "b"),
             row("02-10 00:00:00", 4, "02-05 00:00:00")]
    data += [row("03-10 00:00:00", 1, "01-15 00:00:00"), row("03-10 00:00:00", 2, "01-01 00:00:00"),
             row("03-10 00:00:00", 3, "01-01 00:00:00"), row("03-10 00:00:00", 4, "02-05 00:00:00")]
    schema = "extract_ts timestamp_ntz, customer_id bigint, customer_name string, email string, phone string, " \
             "address string, city string, state string, zip_code string, country string, region_code string, " \
             "created_at timestamp_ntz, updated_at timestamp_ntz"
    cols = ["extract_ts"] + CUSTOMER_COLUMNS
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in data], schema)
    h = history_jobs.replay(spark, df, out_dir).orderBy("customer_id", "valid_from").collect()
    assert len(h) == 6
    assert sum(1 for r in h if r["valid_to"] is None) == 4
    by_key = {}
    for r in h:
        by_key.setdefault(r["customer_id"], []).append((r["valid_from"], r["valid_to"]))
    assert by_key[1] == [(_ts("01-01 00:00:00"), _ts("02-01 00:00:00")), (_ts("02-01 00:00:00"), None)]
    assert by_key[2] == [(_ts("01-01 00:00:00"), None)]
    assert by_key[3] == [(_ts("01-01 00:00:00"), _ts("02-10 00:00:00")), (_ts("03-10 00:00:00"), None)]
    assert by_key[4] == [(_ts("02-05 00:00:00"), None)]
    from martkit.operators import history
    filled = history.backfill(df, history_jobs.CUSTOMER_HISTORY).collect()
    key = ["customer_id", "valid_from", "valid_to", "scd_id"]
    assert sorted(tuple(r[c] for c in key) for r in filled) == sorted(tuple(r[c] for c in key) for r in h)


def test_as_of_picks_one_version(spark, sf001, out_dir):
    h = history_jobs.customer_history_as_of(spark, sf001, root=out_dir)
    assert h.groupBy("customer_id").count().where(F.col("count") > 1).count() == 0
    assert h.count() > 0


def test_versions_of_a_key_never_overlap(spark, sf001, out_dir):
    extracts = spark.read.parquet(f"{sf001}/customer_extracts.parquet")
    h = history_jobs.replay(spark, extracts, out_dir).toPandas()
    far = pd.Timestamp("2262-01-01")
    for _, g in h.groupby("customer_id"):
        g = g.sort_values(["valid_from", "valid_to"], na_position="last")
        ends = g["valid_to"].fillna(far).tolist()
        starts = g["valid_from"].tolist()
        assert all(ends[i] <= starts[i + 1] for i in range(len(starts) - 1))
        assert all(s <= e for s, e in zip(starts, ends))


@pytest.mark.parametrize("hard_deletes", [True, False])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_one_pass_backfill_equals_replay(spark, request, out_dir, which, hard_deletes):
    from martkit.operators import history
    root = request.getfixturevalue(which)
    extracts = spark.read.parquet(f"{root}/customer_extracts.parquet")
    replayed = history_jobs.replay(spark, extracts, out_dir, hard_deletes).toPandas()
    filled = history.backfill(extracts, history_jobs.CUSTOMER_HISTORY, hard_deletes).toPandas()
    cols = HISTORY + ["scd_id"]
    assert norm_rows(filled, cols) == norm_rows(replayed, cols)


def test_as_of_from_backfill_equals_stored_history(spark, odd, out_dir):
    stored = history_jobs.customer_history_as_of(spark, odd, root=out_dir).toPandas()
    computed = history_jobs.customer_history_as_of(spark, odd).toPandas()
    cols = list(stored.columns)
    assert norm_rows(stored, cols) == norm_rows(computed, cols) and len(stored) > 0


@pytest.mark.parametrize("hard_deletes", [True, False])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_one_pass_run_report_matches_reference(spark, request, which, hard_deletes):
    from martkit.operators import history
    root = request.getfixturevalue(which)
    extracts = spark.read.parquet(f"{root}/customer_extracts.parquet")
    got = history.backfill_run_report(extracts, history_jobs.CUSTOMER_HISTORY, hard_deletes).toPandas()
    _, report = reference_replay(_extracts(root), hard_deletes)
    cols = ["extract_ts", "rows_read", "opened_new", "versioned", "deleted", "reopened", "skipped", "open_after"]
    assert norm_rows(got, cols) == norm_rows(pd.DataFrame(report), cols)
