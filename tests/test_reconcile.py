import datetime as dt

import pytest

from martkit.operators import reconcile

CASES = [  # source, target, expected percentage, expected status
    ("t_equal", 1000, 1000, 0.0, "PASS"),
    ("t_under", 1000, 1009, 0.9, "PASS"),
    ("t_at", 1000, 1010, 1.0, "FAIL"),
    ("t_minus", 1000, 990, -1.0, "FAIL"),
    ("t_rounds_up", 100000, 100996, 1.0, "FAIL"),
    ("t_zero", 0, 0, 0.0, "PASS"),
    ("t_from_zero", 0, 5, None, "FAIL"),
]


def _counts(spark, rows):
    return spark.createDataFrame(rows, "table_name string, record_count bigint, environment string, "
                                       "counted_at timestamp_ntz")


@pytest.fixture()
def counts(spark):
    t = dt.datetime(2024, 1, 1, 8)
    rows = []
    for name, s, tg, _, _ in CASES:
        rows += [(name, s, "legacy", t), (name, tg, "lakehouse", t)]
    rows += [("t_one_side", 10, "legacy", t)]
    # a recount later that day wins; ties on time take the larger count; exact repeats count once
    rows += [("t_recount", 1, "legacy", t), ("t_recount", 500, "legacy", t + dt.timedelta(hours=2)),
             ("t_recount", 499, "legacy", t + dt.timedelta(hours=2)), ("t_recount", 500, "lakehouse", t),
             ("t_recount", 500, "lakehouse", t), ("t_recount", 500, "other", t)]
    return _counts(spark, rows)


def test_comparison_cases(counts):
    got = {r["table_name"]: r for r in reconcile.compare_environments(counts).collect()}
    for name, s, tg, pct, status in CASES:
        r = got[name]
        assert (r["record_count_source"], r["record_count_target"], r["count_diff"]) == (s, tg, tg - s)
        assert r["diff_percentage"] == pct and r["status"] == status, name
    assert "t_one_side" not in got
    assert got["t_recount"]["record_count_source"] == 500 and got["t_recount"]["status"] == "PASS"


def test_missing_tables_fail_when_included(counts):
    got = {r["table_name"]: r for r in reconcile.compare_environments(counts, include_missing=True).collect()}
    r = got["t_one_side"]
    assert (r["record_count_source"], r["record_count_target"], r["count_diff"], r["diff_percentage"],
            r["status"]) == (10, None, None, None, "FAIL")


def test_summary_verdict(counts, spark):
    s = reconcile.reconcile_summary(reconcile.compare_environments(counts)).first()
    assert (s["tables_checked"], s["tables_passed"], s["tables_failed"]) == (8, 4, 4)
    assert s["failed_tables"] == "t_at, t_from_zero, t_minus, t_rounds_up" and s["verdict"] == "FAIL"
    empty = reconcile.reconcile_summary(reconcile.compare_environments(counts.limit(0))).first()
    assert (empty["tables_checked"], empty["failed_tables"], empty["verdict"]) == (0, "", "PASS")
