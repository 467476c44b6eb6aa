"""Published marts change together or not at all; loads that fail leave what is stored."""

import pytest
from pyspark.sql import functions as F

from martkit.plans import builds, load_jobs, publishing
from martkit.sources.tables import SOURCE_SCHEMAS
from tests.conftest import RUN_TS


def shown(spark):
    return {name: [(r.n, str(r.at)) for r in spark.table(f"published_data.{name}").groupBy().agg(
        F.count("*").alias("n"), F.max("loaded_at").alias("at")).collect()] for name in publishing.MART_COLUMNS}


def test_a_build_that_stops_changes_no_view(spark, odd, out_dir, monkeypatch):
    first = {r.table_name: [(r.record_count, str(r.loaded_at))] for r in
             publishing.warehouse_publish(spark, odd, out_dir, run_ts="2024-01-01 00:00:00").collect()}
    assert shown(spark) == first and all(at == "2024-01-01 00:00:00" for ((_, at),) in first.values())
    write, seen = publishing.write_table, []

    def stops(df, path, *args):
        seen.append(path)
        return write(df, path, *args) if len(seen) < 4 else 1 / 0

    with monkeypatch.context() as m, pytest.raises(ZeroDivisionError):
        m.setattr(publishing, "write_table", stops)
        publishing.warehouse_publish(spark, odd, out_dir, run_ts="2024-02-02 00:00:00")
    assert shown(spark.newSession()) == first
    again = publishing.warehouse_publish(spark, odd, out_dir, run_ts=RUN_TS)
    assert {r.table_name: r.record_count for r in again.collect()} == {k: v[0][0] for k, v in first.items()}
    assert {at for ((_, at),) in shown(spark).values()} == {RUN_TS}
    plan = spark.table("published_data.fact_orders")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(build" in plan


def test_text_timestamps_reach_the_marts_typed(spark, odd, tmp_path):
    for name in ("customers", "retail_orders", "products", "region_codes", "product_categories"):
        df = spark.read.parquet(f"{odd}/{name}.parquet")
        df.withColumns({c: F.date_format(c, "yyyy-MM-dd HH:mm:ss") for c, t in df.dtypes if t == "timestamp_ntz"}).write.parquet(
            f"{tmp_path}/{name}.parquet")
    tables = builds.build_marts(spark, str(tmp_path), f"{tmp_path}/out", RUN_TS)
    for name in builds.CORE_MARTS:
        assert dict(tables[name].dtypes)["updated_at"] == "timestamp_ntz"
        assert tables[name].where("updated_at IS NOT NULL").count() > 0


def test_a_value_that_does_not_fit_leaves_all_source_tables(spark, odd, tmp_path):
    out = f"{tmp_path}/out"
    load_jobs.create_and_load(spark, odd, out, "raw_data_kept")
    counts = {name: spark.table(f"raw_data_kept.{name}").count() for name in SOURCE_SCHEMAS}
    for name in SOURCE_SCHEMAS:
        df = spark.read.parquet(f"{odd}/{name}.parquet")
        # one made-up price that is no number
        df = df.withColumn("price", F.when(F.monotonically_increasing_id() == 0, "?").otherwise(F.col("price").cast("string"))) if name == "products" else df
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    with pytest.raises(Exception, match="price"):
        load_jobs.create_and_load(spark, str(tmp_path), out, "raw_data_kept")
    load_jobs.create_and_load(spark, odd)
    assert {name: spark.table(f"raw_data_kept.{name}").count() for name in SOURCE_SCHEMAS} == counts
