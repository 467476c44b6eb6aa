"""Each job against its DuckDB statement on the odd tables (nulls, repeated rows and keys)."""

import pytest

from martkit import sqltext
from martkit.plans import (builds, checks, migration_jobs, model_jobs, monitoring_jobs,
                           order_reports, reconcile_jobs, sales_reports, upsert_jobs)
from martkit.session import RUN_TS_CONF
from tests.compare import assert_same, duck
from tests.conftest import RUN_TS

JOBS = {
    "stg_customers": model_jobs.stg_customers,
    "stg_orders": model_jobs.stg_orders,
    "stg_products": model_jobs.stg_products,
    "customer_orders_join": model_jobs.customer_orders_join,
    "customer_order_metrics": model_jobs.customer_order_metrics,
    "customer_period_sales": model_jobs.customer_period_sales,
    "seed_load": builds.seed_load_job,
    "dim_customers_build": builds.dim_customers_build,
    "dim_customers_plain": builds.dim_customers_plain,
    "fact_orders_build": builds.fact_orders_build,
    "dim_products_build": builds.dim_products_build,
    "dim_products_plain": builds.dim_products_plain,
    "customer_sales_summary_build": builds.customer_sales_summary_build,
    "monthly_segment_sales": builds.monthly_segment_sales,
    "warehouse_build": builds.warehouse_build,
    "check_unique": checks.check_unique,
    "check_not_null": checks.check_not_null,
    "check_accepted_values": checks.check_accepted_values,
    "check_relationships": checks.check_relationships,
    "check_not_null_proportion": checks.check_not_null_proportion,
    "check_email_format": checks.check_email_format,
    "check_order_total": checks.check_order_total,
    "orders_quarantine": checks.orders_quarantine,
    "unmatched_lookup_codes": checks.unmatched_lookup_codes,
    "data_test_suite": checks.data_test_suite,
    "table_counts": reconcile_jobs.table_counts,
    "csv_roundtrip": reconcile_jobs.csv_roundtrip,
    "reconcile_counts": reconcile_jobs.reconcile_counts,
    "reconcile_counts_with_missing": reconcile_jobs.reconcile_counts_with_missing,
    "migration_verify": reconcile_jobs.migration_verify,
    "dictionary_tables": migration_jobs.dictionary_tables,
    "dictionary_columns": migration_jobs.dictionary_columns,
    "dictionary_primary_keys": migration_jobs.dictionary_primary_keys,
    "type_mapping": migration_jobs.type_mapping,
    "migration_plan": migration_jobs.migration_plan,
    "schema_compare": migration_jobs.schema_compare,
    "legacy_export_conform": migration_jobs.legacy_export_conform,
    "conform_failures": migration_jobs.conform_failures,
    "archive_orders_migrate": migration_jobs.archive_orders_migrate,
    "customer_segment_mix": model_jobs.customer_segment_mix,
    "product_tier_mix": model_jobs.product_tier_mix,
    "monthly_net_sales": order_reports.monthly_net_sales,
    "customer_cohort_retention": order_reports.customer_cohort_retention,
    "order_versions_build": order_reports.order_versions_build,
    "order_contacts": order_reports.order_contacts,
    "customer_segment_moves": sales_reports.customer_segment_moves,
    "region_sales_trend": sales_reports.region_sales_trend,
    "lakehouse_ddl": migration_jobs.lakehouse_ddl,
    "text_type_proposal": migration_jobs.text_type_proposal,
    "order_load_latency": monitoring_jobs.order_load_latency,
    "silent_customer_changes": monitoring_jobs.silent_customer_changes,
}


@pytest.fixture()
def pinned(spark):
    spark.conf.set(RUN_TS_CONF, RUN_TS)
    yield spark
    spark.conf.unset(RUN_TS_CONF)


def test_upsert_in_any_split_matches_statement(pinned, odd, out_dir):
    from pyspark.sql import functions as F
    orders = pinned.read.parquet(f"{odd}/retail_orders.parquet")
    bucket = F.pmod(F.xxhash64(*orders.columns), F.lit(4))
    batches = [(f"b{i}", orders.where(bucket == i)) for i in (3, 1, 0, 2)]
    got = upsert_jobs.upsert_batches(pinned, out_dir, batches)
    sql = sqltext.statement("martkit.plans", "fact_orders_upsert", run_ts=f"TIMESTAMP '{RUN_TS}'")
    assert_same(got, duck(odd, sql))
    again = upsert_jobs.upsert_batches(pinned, out_dir, batches[:2])
    assert again.count() == got.count()
