"""Extracts that arrive late: the stored history ends up as if they had come in time."""

import datetime as dt
import itertools
import random
import time

import pandas as pd
import pytest
from pyspark.sql import functions as F

from martkit.plans import history_jobs
from martkit.plans.history_jobs import HISTORY_COLUMNS, replay
from martkit.plans.history_store import moment
from martkit.plans.models import CUSTOMER_COLUMNS
from martkit.sources.tables import CUSTOMERS_SCHEMA
from tests.compare import rows as norm_rows
from tests.history_reference import replay as reference_replay

VERSION = [c for c in HISTORY_COLUMNS if c != "scd_id"]
DAY = dt.timedelta(days=1)


def made_up_extracts(spark, seed, keys=60, times=4):
    """Customers invented for the test that change, vanish, return, repeat and carry stale or missing times."""
    draw, start, rows = random.Random(seed), dt.datetime(2024, 1, 1), []
    for key in range(keys):
        updated = start
        for run in range(times):
            if draw.random() < 0.3:
                continue
            if draw.random() < 0.4:
                updated = start + DAY * (10 * run - draw.randrange(12))
            shown = None if draw.random() < 0.1 else updated
            for _ in range(draw.choice([1, 1, 1, 2])):
                city = draw.choice("ab") if draw.random() < 0.2 else "a"
                rows.append((start + DAY * 10 * run, key, *[None] * 4, city, *[None] * 4, start, shown))
    schema = "extract_ts timestamp_ntz, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CUSTOMERS_SCHEMA)
    return spark.createDataFrame(rows, schema)


def arrive(spark, extracts, order, root, hard_deletes=True):
    for n in range(1, len(order) + 1):
        found = replay(spark, extracts.where(F.col("extract_ts").isin(*[moment(t) for t in order[:n]])), root, hard_deletes)
    return found.toPandas()


def expected(extracts, hard_deletes=True):
    return norm_rows(pd.DataFrame(reference_replay(extracts.toPandas(), hard_deletes)[0], columns=VERSION), VERSION)


@pytest.mark.parametrize("hard_deletes", [True, False])
def test_any_order_of_arrival_gives_the_same_history(spark, tmp_path, hard_deletes):
    extracts = made_up_extracts(spark, 1).cache()
    times = history_jobs.extract_times(extracts)
    orders = random.Random(2).sample(list(itertools.permutations(times)), 1) + [tuple(reversed(times))]
    for i, order in enumerate(orders):
        found = arrive(spark, extracts, order, str(tmp_path / str(i)), hard_deletes)
        assert norm_rows(found, VERSION) == expected(extracts, hard_deletes), order
        assert found["scd_id"].is_unique
        again = replay(spark, extracts, str(tmp_path / str(i)), hard_deletes).toPandas()
        assert norm_rows(again, HISTORY_COLUMNS) == norm_rows(found, HISTORY_COLUMNS)


def test_customers_that_a_late_extract_leaves_as_they_were_are_not_written(spark, odd, tmp_path):
    extracts, root = spark.read.parquet(f"{odd}/customer_extracts.parquet"), str(tmp_path)
    times = history_jobs.extract_times(extracts)
    before = replay(spark, extracts.where(F.col("extract_ts") != moment(times[2])), root).toPandas()
    after = replay(spark, extracts, root).toPandas()
    assert norm_rows(after, VERSION) == norm_rows(pd.DataFrame(reference_replay(extracts.toPandas())[0], columns=VERSION), VERSION)
    assert after["scd_id"].is_unique

    def by_customer(history, columns):
        return {k: norm_rows(g, columns) for k, g in history.groupby("customer_id")}

    old, new, ids = by_customer(before, VERSION), by_customer(after, VERSION), by_customer(after, HISTORY_COLUMNS)
    same = {k for k in old if old[k] == new.get(k)}
    assert len(same) > len(old) / 2
    assert {k: ids[k] for k in same} == {k: v for k, v in by_customer(before, HISTORY_COLUMNS).items() if k in same}
    late = history_jobs.committed_runs(spark, root)[-1]
    changed = spark.read.parquet(f"{root}/repaired/run={late['run']}").count()
    assert 0 < changed < len(new) / 2


def test_a_repair_that_stops_half_way_changes_nothing(spark, tmp_path, monkeypatch):
    extracts, root = made_up_extracts(spark, 3), str(tmp_path)
    late = history_jobs.extract_times(extracts)[1]
    before = replay(spark, extracts.where(F.col("extract_ts") != moment(late)), root).toPandas()
    with monkeypatch.context() as m:
        m.setattr(history_jobs.stored, "commit_run", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            replay(spark, extracts, root)
    assert norm_rows(history_jobs.read_history(spark, root).toPandas(), HISTORY_COLUMNS) == norm_rows(before, HISTORY_COLUMNS)
    assert norm_rows(replay(spark, extracts, root).toPandas(), VERSION) == expected(extracts)


def test_the_zone_of_the_machine_does_not_matter(spark, tmp_path, monkeypatch):
    extracts = made_up_extracts(spark, 4, keys=20)
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        found = replay(spark, extracts, str(tmp_path)).toPandas()
    finally:
        monkeypatch.undo()
        time.tzset()
    assert len(found) and norm_rows(found, VERSION) == expected(extracts)


def test_an_extract_without_rows_is_an_error(spark, tmp_path):
    extracts = made_up_extracts(spark, 5, keys=5)
    replay(spark, extracts, str(tmp_path))
    with pytest.raises(ValueError, match="no rows"):
        history_jobs.apply_extract(spark, str(tmp_path), extracts.drop("extract_ts").limit(0), dt.datetime(2025, 1, 1))
    assert set(CUSTOMER_COLUMNS) < set(history_jobs.read_history(spark, str(tmp_path)).columns)
