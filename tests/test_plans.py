"""Physical-plan properties the jobs rely on at scale."""

from pyspark.sql import functions as F

from martkit.plans import builds, checks, model_jobs, models
from martkit.sources.tables import load_lookup, read_source

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                    "PythonUDF")


def plan(df, capsys, mode="formatted") -> str:
    capsys.readouterr()
    df.explain(mode)
    return capsys.readouterr().out


def test_lookup_is_broadcast(spark, sf001, capsys):
    dim = models.dim_products(read_source(spark, sf001, "products"),
                              load_lookup(spark, sf001, "product_categories"))
    text = plan(dim, capsys)
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_filters_and_columns_reach_the_scan(spark, sf001, capsys):
    text = plan(checks.check_order_total(spark, sf001), capsys)
    assert "ReadSchema: struct<order_id:bigint,order_status:string,order_total:decimal(10,2)>" in text
    assert "PushedFilters: [IsNotNull(order_status), Not(EqualTo(order_status,cancelled)), " \
           "IsNotNull(order_total), LessThanOrEqual(order_total,0.00)]" in text


def test_stored_fact_prunes_partitions(spark, sf001, out_dir, capsys):
    builds.fact_orders_build(spark, sf001, out_dir)
    fact = spark.read.parquet(f"{out_dir}/transformed_data/fact_orders").where(
        (F.col("order_year") == 2023) & (F.col("order_month") == 12))
    text = plan(fact, capsys)
    assert "PartitionFilters: [isnotnull(order_year" in text
    assert fact.select("order_year", "order_month").distinct().collect() == [(2023, 12)]


def test_orders_are_aggregated_before_meeting_customers(spark, sf001, capsys):
    text = plan(model_jobs.customer_order_metrics(spark, sf001), capsys)
    # the partial aggregate over orders runs map-side, and the join comes after the final aggregate
    assert "partial_count(order_id" in text and "partial_sum(order_total" in text
    join_at = min(text.find(j) for j in ("SortMergeJoin", "BroadcastHashJoin", "ShuffledHashJoin") if j in text)
    assert join_at < text.find("partial_count(order_id")


def test_batch_jobs_run_without_python(spark, sf001, capsys):
    frames = [model_jobs.customer_order_metrics(spark, sf001), model_jobs.customer_period_sales(spark, sf001),
              checks.unmatched_lookup_codes(spark, sf001), checks.check_unique(spark, sf001),
              builds.dim_customers_plain(spark, sf001)]
    for df in frames:
        text = plan(df, capsys)
        assert not any(op in text for op in PYTHON_OPERATORS), text
