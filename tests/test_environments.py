import pytest
from pyspark.sql import functions as F

from martkit.plans import builds, environment_jobs
from martkit.plans.environment_jobs import Environment
from martkit.plans.reconcile_jobs import MigrationVerificationFailed
from martkit.sources.sinks import layer_path, read_table
from martkit.sources.tables import LOOKUP_SCHEMAS, load_lookup


@pytest.fixture()
def both(spark, odd, out_dir):
    return (environment_jobs.build_environment(spark, Environment("legacy", odd, f"{out_dir}/old", "orc")),
            environment_jobs.build_environment(spark, Environment("lakehouse", odd, f"{out_dir}/new")))


def test_rows_lost_from_a_stored_mart_fail_the_comparison(spark, both):
    same = environment_jobs.compare_stored_counts(spark, *both).collect()
    assert len(same) == 6 and {(r.count_diff, r.status) for r in same} == {(0, "PASS")}
    path = layer_path(both[1].root, builds.MARTS_SCHEMA, "dim_products")
    builds.write_table(read_table(spark, path).where("product_id % 2 = 0"), path)
    cut = environment_jobs.compare_stored_counts(spark, *both, fail_on_mismatch=False)
    assert [r.table_name for r in cut.where("status = 'FAIL'").collect()] == ["dim_products"]
    with pytest.raises(MigrationVerificationFailed, match="dim_products"):
        environment_jobs.compare_stored_counts(spark, *both)


def test_environments_differ_in_lookup_names_only(spark, odd, both):
    names = read_table(spark, layer_path(both[0].root, builds.MARTS_SCHEMA, "dim_customers"), fmt="orc")
    assert [r[0] for r in names.select("region_name").distinct().collect()] == ["N/A"]
    got = environment_jobs.marts_content_compare(spark, odd, run_ts="2025-01-01 00:00:00").collect()
    marts = (builds.DIM_CUSTOMERS_COLUMNS, builds.FACT_ORDERS_COLUMNS, builds.DIM_PRODUCTS_COLUMNS, builds.SUMMARY_COLUMNS)
    expected = sum(len(set(columns) - {"loaded_at"}) for columns in marts)
    assert len({(r.table_name, r.column_name) for r in got}) == len(got) == expected
    assert {r.column_name for r in got if r.legacy_only or r.lakehouse_only} == {"region_name", "category_name", "department"}


def test_equal_values_cancel_one_to_one(spark):
    schema = "id int, a string, b string, loaded_at int"
    old = spark.createDataFrame([(1, "x", "p", 1), (1, "x", "q", 1), (None, None, "r", 1), (2, "y", "s", 1)], schema)
    new = spark.createDataFrame([(1, "x", "q", 2), (1, "X", "p", 2), (None, None, "r", 2), (1, "x", "q", 2)], schema)
    got = {r[0]: tuple(r[1:]) for r in environment_jobs.differing_values(old, new, ["id"]).collect()}
    assert got == {"id": (1, 1), "a": (1, 1), "b": (1, 1)}


def test_columns_without_differences_are_not_moved(spark, out_dir):
    for name, b in (("old", "'N/A'"), ("new", "cast(id AS string)")):
        spark.range(100).selectExpr("id % 50 AS id", "cast(id AS string) AS steady", f"{b} AS b").write.parquet(f"{out_dir}/{name}")
    found = environment_jobs.differing_values(*[spark.read.parquet(f"{out_dir}/{name}") for name in ("old", "new")], ["id"])
    assert {tuple(r) for r in found.collect()} == {("id", 0, 0), ("steady", 0, 0), ("b", 100, 100)}
    assert "steady#" not in found._jdf.queryExecution().executedPlan().toString()


def test_repeated_pairs_count(spark):
    old = spark.createDataFrame([(1, "x"), (1, "x"), (2, None)], "id int, a string")
    new = spark.createDataFrame([(1, "y"), (1, "y"), (2, None)], "id int, a string")
    assert {tuple(r) for r in environment_jobs.differing_values(old, new, ["id"]).collect()} == {("id", 0, 0), ("a", 2, 2)}


def test_a_bad_category_leaves_both_lookups(spark, odd, out_dir):
    before = builds.seed_load(spark, odd, out_dir).collect()
    raw = f"{out_dir}/raw"
    load_lookup(spark, odd, "region_codes").limit(1).write.parquet(f"{raw}/region_codes.parquet")
    bad = spark.createDataFrame([("1", "a", "b"), ("two", "a", "b")], LOOKUP_SCHEMAS["product_categories"].names)
    bad.write.parquet(f"{raw}/product_categories.parquet")
    ansi = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="category_id is no int"):
            builds.seed_load(spark, raw, out_dir).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", ansi)
    after = [(n, read_table(spark, layer_path(out_dir, builds.REFERENCE_SCHEMA, n)).agg(F.count("*")).first()[0])
             for n in ("region_codes", "product_categories")]
    assert sorted(after) == sorted(map(tuple, before))
