"""Streams fed with files that land in two rounds; the second round restarts from the checkpoint."""

import pytest
from pyspark.sql import functions as F

from martkit.plans import checks, history_jobs, models
from martkit.plans.builds import FACT_ORDERS_COLUMNS
from martkit.streaming import facts, history, validation
from tests.compare import rows as norm_rows


def _land(spark, df, folder, parts, first_round):
    """Write ``df`` into ``parts`` files under ``folder``; return the remaining parts to land later."""
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(parts))
    pieces = [df.where(bucket == i) for i in range(parts)]
    for p in pieces[:first_round]:
        p.coalesce(1).write.mode("append").parquet(folder)
    return pieces[first_round:]


@pytest.fixture()
def landing(spark, odd, tmp_path):
    root = str(tmp_path / "landing")
    spark.read.parquet(f"{odd}/customers.parquet").write.parquet(f"{root}/customers.parquet")
    orders = spark.read.parquet(f"{odd}/retail_orders.parquet")
    later = _land(spark, orders, f"{root}/retail_orders.parquet", 4, 2)
    return root, orders, later


def test_quarantine_stream_moves_rows_when_ids_repeat(spark, landing, tmp_path, odd):
    root, orders, later = landing
    out = str(tmp_path / "out")
    validation.orders_quarantine_stream(spark, root, out, max_files_per_trigger=1)
    for p in later:
        p.coalesce(1).write.mode("append").parquet(f"{root}/retail_orders.parquet")
    got = validation.orders_quarantine_stream(spark, root, out, max_files_per_trigger=1)
    expected = checks.orders_quarantine(spark, odd)
    cols = ["order_id", "customer_id", "reasons"]
    assert norm_rows(got.toPandas(), cols) == norm_rows(expected.toPandas(), cols)
    clean, _ = validation.current_tables(spark, out)
    assert clean.count() + got.count() == orders.count()


def test_fact_and_period_sales_streams_survive_restart(spark, landing, tmp_path, odd):
    root, orders, later = landing
    fact_out, sales_out = str(tmp_path / "fact"), str(tmp_path / "sales")
    facts.fact_orders_stream(spark, root, fact_out, max_files_per_trigger=1)
    facts.period_sales_stream(spark, root, sales_out, max_files_per_trigger=1, compact_every=3)
    for p in later:
        p.coalesce(1).write.mode("append").parquet(f"{root}/retail_orders.parquet")
    fact = facts.fact_orders_stream(spark, root, fact_out, max_files_per_trigger=1)
    sales = facts.period_sales_stream(spark, root, sales_out, max_files_per_trigger=1, compact_every=3)
    assert len(facts._compactions(spark, sales_out)) == 1
    cols = [c for c in FACT_ORDERS_COLUMNS if c != "loaded_at"]
    assert norm_rows(fact.toPandas(), cols) == norm_rows(models.fact_orders(orders).toPandas(), cols)
    assert fact.where(F.col("loaded_at").isNull()).count() == 0
    expected = models.period_sales(orders).toPandas()
    assert norm_rows(sales.toPandas(), list(expected.columns)) == norm_rows(expected, list(expected.columns))


def test_snapshot_stream_equals_replay(spark, odd, tmp_path):
    root = str(tmp_path / "landing")
    extracts = spark.read.parquet(f"{odd}/customer_extracts.parquet")
    times = sorted(r[0] for r in extracts.select("extract_ts").distinct().collect())
    for ts in times[:2]:
        extracts.where(F.col("extract_ts") == ts).coalesce(1).write.mode("append").parquet(f"{root}/customer_extracts.parquet")
    out = str(tmp_path / "out")
    history.customer_snapshot_stream(spark, root, out, max_files_per_trigger=1)
    for ts in times[2:]:
        extracts.where(F.col("extract_ts") == ts).coalesce(1).write.mode("append").parquet(f"{root}/customer_extracts.parquet")
    got = history.customer_snapshot_stream(spark, root, out, max_files_per_trigger=1).toPandas()
    expected = history_jobs.replay(spark, extracts, str(tmp_path / "replay")).toPandas()
    cols = [c for c in history_jobs.HISTORY_COLUMNS if c != "scd_id"]
    assert norm_rows(got, cols) == norm_rows(expected, cols)
    assert got["scd_id"].is_unique
