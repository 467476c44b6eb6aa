import os
import uuid

import duckdb
import pytest
from pyspark.sql import functions as F

from martkit.plans import approx_jobs, load_jobs, migration_jobs, reconcile_jobs
from martkit.sources.sinks import import_csv
from martkit.sources.tables import REGION_CODES_SCHEMA, load_seed_csv
from tests.compare import rows as norm_rows


def test_create_and_load_counts_rows_and_keeps_types(spark, odd, out_dir):
    got = {r["table_name"]: r["record_count"] for r in load_jobs.create_and_load(spark, odd, out_dir).collect()}
    for name in ("customers", "retail_orders", "products"):
        assert got[name] == spark.read.parquet(f"{odd}/{name}.parquet").count()
    types = dict(spark.table("raw_data.retail_orders").dtypes)
    assert types["order_total"] == "decimal(10,2)" and types["created_at"] == "timestamp_ntz"


def test_create_and_load_rejects_null_keys_before_replacing(spark, odd, tmp_path):
    src = str(tmp_path / "src")
    for name in ("customers", "products"):
        spark.read.parquet(f"{odd}/{name}.parquet").write.parquet(f"{src}/{name}.parquet")
    orders = spark.read.parquet(f"{odd}/retail_orders.parquet")
    # one made-up order without a customer id
    bad = orders.limit(1).withColumn("customer_id", F.lit(None).cast("bigint"))
    orders.unionByName(bad).write.parquet(f"{src}/retail_orders.parquet")
    out = str(tmp_path / "out")
    with pytest.raises(load_jobs.RequiredColumnNull):
        load_jobs.create_and_load(spark, src, out, schema_name="raw_data_reject")
    assert not os.path.exists(f"{out}/raw_data_reject")


def test_csv_roundtrip_keeps_rows_and_types(spark, odd, out_dir):
    back = reconcile_jobs.csv_roundtrip(spark, odd, out_dir)
    counts = reconcile_jobs.table_counts(spark, odd)
    assert back.schema == counts.schema or [f.dataType for f in back.schema] == [f.dataType for f in counts.schema]
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, counts.collect()))
    header = [ln for f in os.listdir(out_dir) if f.endswith(".csv") for ln in open(os.path.join(out_dir, f))][:1]
    assert header == ["table_name,record_count,environment\n"]
    assert import_csv(spark, out_dir, reconcile_jobs.COUNTS_SCHEMA).where("table_name = 'table_name'").count() == 0


def test_seed_csv_fails_fast_on_a_bad_row(spark, tmp_path):
    path = str(tmp_path / "regions.csv")
    with open(path, "w") as f:
        f.write("region_code,region_name\nN,North\nS,South,extra\n")
    with pytest.raises(Exception):
        load_seed_csv(spark, path, REGION_CODES_SCHEMA).collect()


def test_approximate_counts_within_five_percent(spark, sf001):
    est = approx_jobs.approx_active_customers_by_month(spark, sf001).toPandas()
    exact = duckdb.sql(f"""
        SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
               count(*) AS orders, count(DISTINCT customer_id) AS n
        FROM read_parquet('{sf001}/retail_orders.parquet') GROUP BY 1, 2""").df()
    m = est.merge(exact, on=["order_year", "order_month"], how="outer")
    assert len(m) == len(est) == len(exact)
    assert (m["orders_x"] == m["orders_y"]).all()
    assert ((m["active_customers"] - m["n"]).abs() <= 0.05 * m["n"]).all()
    keys = {r["table_name"]: r for r in approx_jobs.approx_key_uniqueness(spark, sf001).collect()}
    for table, key in approx_jobs.SOURCE_KEYS.items():
        n, d = duckdb.sql(f"SELECT count(*), count(DISTINCT {key}) FROM read_parquet('{sf001}/{table}.parquet')").fetchall()[0]
        assert keys[table]["row_count"] == n and abs(keys[table]["distinct_keys"] - d) <= 0.05 * d


def test_archive_migration_bookkeeping(spark, odd, out_dir):
    written = migration_jobs.archive_orders_migrate(spark, odd, out_dir)
    rejects = spark.read.parquet(f"{out_dir}/quarantine/orders_archive_rejects")
    run = {r["step"]: r["lines"] for r in spark.read.parquet(f"{out_dir}/quarantine/orders_archive_run").collect()}
    assert run["read"] == spark.read.parquet(f"{odd}/legacy_order_export.parquet").count()
    assert run["quarantined"] == rejects.count() > 0
    assert run["written"] == written.count()
    assert written.groupBy("export_file", "line_number").count().where("count > 1").count() == 0
    assert rejects.where(F.size("failed_columns") == 0).count() == 0


def test_failing_verdict_ends_the_job(spark, sf001, out_dir):
    with pytest.raises(reconcile_jobs.MigrationVerificationFailed):
        reconcile_jobs.migration_verify(spark, sf001, out_dir, fail_on_mismatch=True)
    assert spark.read.parquet(f"{out_dir}/verification/count_comparison").count() > 0


def test_dictionary_filters(spark, sf001):
    t = migration_jobs.dictionary_tables(spark, sf001, "retail_legacy").collect()
    assert {r["table_name"] for r in t} == {"customers", "orders", "products", "orders_archive", "type_zoo"}
    c = migration_jobs.dictionary_columns(spark, sf001, "retail_legacy", "orders").collect()
    assert [r["column_id"] for r in c] == sorted(r["column_id"] for r in c) and len(c) == 7
    k = migration_jobs.dictionary_primary_keys(spark, sf001, "retail_legacy", "orders_archive").collect()
    assert [r["column_position"] for r in k] == sorted(r["column_position"] for r in k)


def test_rerun_of_the_daily_build_leaves_identical_tables(spark, odd, out_dir):
    from martkit.plans import builds
    from martkit.sources.sinks import layer_path

    def snapshot():
        out = {}
        for name in builds.MART_NAMES:
            df = spark.read.parquet(layer_path(out_dir, builds.MARTS_SCHEMA, name))
            out[name] = norm_rows(df.toPandas(), sorted(df.columns))
        return out

    first = builds.warehouse_build(spark, odd, out_dir, run_ts="2025-01-01 00:00:00").collect()
    before = snapshot()
    second = builds.warehouse_build(spark, odd, out_dir, run_ts="2025-01-01 00:00:00").collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    assert snapshot() == before
    checks_stored = spark.read.parquet(layer_path(out_dir, builds.CHECKS_SCHEMA, "check_results"))
    assert checks_stored.count() == 54
    assert spark.table("transformed_data.fact_orders").count() == spark.read.parquet(f"{odd}/retail_orders.parquet").count()
