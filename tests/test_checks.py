from martkit.operators import quality, validation
from martkit.plans import checks, models
from tests import frames


def test_each_check_sees_its_violation(spark):
    c, o = frames.sample_customers(spark), frames.sample_orders(spark)
    stg = models.stg_customers(c, publish=False)
    assert [r["row_key"] for r in quality.check_not_null(c, "customers", "email", "customer_id").collect()] == [4]
    metrics = models.customer_order_metrics(c, o)
    assert [r["row_key"] for r in quality.check_not_null(metrics, "m", "lifetime_value", "customer_id").collect()] == [5]
    bad = quality.check_accepted_values(o, "orders", "order_status", ["pending", "processing", "shipped",
                                                                       "delivered", "cancelled"]).collect()
    assert [(r["value"], r["occurrences"]) for r in bad] == [("returned", 1)]
    orphans = quality.check_relationships(o, "customer_id", c, "customer_id", ["order_id"]).collect()
    assert [r["order_id"] for r in orphans] == [108]
    share = quality.check_not_null_proportion(c.select("email")).collect()
    assert [(r["column_name"], round(r["not_null_proportion"], 6)) for r in share] == [("email", round(5 / 6, 6))]
    assert [r["customer_id"] for r in quality.check_email_format(stg).collect()] == [3]
    totals = quality.check_order_total(models.fact_orders(o)).collect()
    assert sorted(r["order_id"] for r in totals) == [106, 107]


def test_unique_counts_repeats_and_ignores_nulls(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (2,), (None,), (None,)], "k bigint")
    got = quality.check_unique(df, "t", "k").collect()
    assert [(r["value"], r["occurrences"]) for r in got] == [(1, 3)]


def test_email_shape_edges(spark):
    # Made-up addresses for the test.
    emails = ["A.B@Example.COM", "a@b.c", " a@b.com", "a@b.com\n", "a@@b.com", "josé@b.com", "a@b.co1", "", None]
    df = spark.createDataFrame([(i, e) for i, e in enumerate(emails)], "customer_id bigint, email string")
    failing = sorted(r["customer_id"] for r in quality.check_email_format(df).collect())
    assert failing == [1, 2, 3, 4, 5, 6, 7]


def test_not_null_proportion_threshold_and_empty_table(spark):
    df = spark.createDataFrame([(1, None), (2, "")], "a bigint, b string")
    assert quality.check_not_null_proportion(df, at_least=0).count() == 0
    got = quality.check_not_null_proportion(df, at_least=0.95).collect()
    assert [(r["column_name"], r["not_null_proportion"]) for r in got] == [("b", 0.5)]
    assert quality.check_not_null_proportion(df.limit(0)).count() == 0


def test_order_total_check_is_exact_about_cancelled(spark):
    o = frames.orders(spark, [
        dict(order_id=1, customer_id=1, order_status="Cancelled", order_total="0.00"),
        dict(order_id=2, customer_id=1, order_status="cancelled ", order_total="-1.00"),
        dict(order_id=3, customer_id=1, order_status="canceled", order_total="0.00"),
        dict(order_id=4, customer_id=1, order_status="cancelled", order_total="-1.00"),
        dict(order_id=5, customer_id=1, order_status=None, order_total="-1.00"),
        dict(order_id=6, customer_id=1, order_status="shipped", order_total=None)])
    assert sorted(r["order_id"] for r in quality.check_order_total(o).collect()) == [1, 2, 3]


def test_quarantine_reasons_are_sorted_and_complete(spark):
    c = frames.customers(spark, [dict(customer_id=1)])
    o = frames.orders(spark, [
        dict(order_id=1, customer_id=1, order_date="2024-01-01", order_status="shipped", order_total="1.00"),
        dict(order_id=2, customer_id=1, order_date=None, order_status="Shipped", order_total=None),
        dict(order_id=2, customer_id=7, order_date="2024-01-01", order_status="pending", order_total="-2.00"),
        dict(order_id=3, customer_id=1, order_date="2024-01-01", order_status="cancelled", order_total="0.00")])
    classified = validation.classify_orders(o, c)
    got = sorted((r["order_id"], r["customer_id"], tuple(r["reasons"]))
                 for r in validation.quarantined(classified).collect())
    assert got == [(2, 1, ("bad_status", "duplicate_id", "null_date", "null_total")),
                   (2, 7, ("duplicate_id", "non_positive_total", "orphan"))]
    assert sorted(r["order_id"] for r in validation.clean(classified).collect()) == [1, 3]


def test_unmatched_codes_keep_case_blanks_and_null(spark):
    c = frames.customers(spark, [dict(customer_id=i, region_code=code) for i, code in
                                 enumerate(["E", "e", "E ", None, None, "XX"])])
    got = validation.unmatched_codes(c, "region_code", frames.regions(spark), "region_code", "customers.region_code")
    assert sorted(((r["raw_value"] or "<null>"), r["rows"]) for r in got.collect()) == \
        [("<null>", 2), ("E ", 1), ("XX", 1), ("e", 1)]


def test_suite_has_54_bindings_and_sees_failures(spark):
    c, o = frames.sample_customers(spark), frames.sample_orders(spark)
    p = frames.products(spark, [dict(product_id=1, price="10.00"), dict(product_id=1, price=None)])
    tables = checks.lazy_models(c, o, p, frames.regions(spark), frames.categories(spark))
    result = checks.run_checks(tables).collect()
    assert len(result) == 54
    failing = {(r["table_name"], r["column_name"], r["check"]): r["failures"] for r in result if r["status"] == "FAIL"}
    assert failing[("products", "product_id", "unique")] == 1
    assert failing[("products", "price", "not_null")] == 1
    assert failing[("retail_orders", "order_status", "accepted_values")] == 1
    assert failing[("retail_orders", "customer_id", "relationships")] == 1
    assert failing[("fact_orders", None, "order_total")] == 2
    assert failing[("stg_customers", None, "email_format")] == 1
    assert failing[("customer_order_metrics", "lifetime_value", "not_null")] == 1
    assert ("dim_customers", "customer_segment", "accepted_values") not in failing
    assert all(r["status"] == ("PASS" if r["failures"] == 0 else "FAIL") for r in result)


def test_suite_agrees_with_the_single_checks(spark, odd):
    from martkit.sources.tables import read_sources
    s = read_sources(spark, odd)
    tables = checks.lazy_models(s["customers"], s["retail_orders"], s["products"],
                                spark.read.parquet(f"{odd}/region_codes.parquet"),
                                spark.read.parquet(f"{odd}/product_categories.parquet"))
    suite = {(r["table_name"], r["column_name"], r["check"]): r["failures"]
             for r in checks.run_checks(tables).collect()}
    assert suite[("customers", "customer_id", "unique")] == \
        quality.check_unique(s["customers"], "customers", "customer_id").count()
    assert suite[("retail_orders", "order_date", "not_null")] == \
        quality.check_not_null(s["retail_orders"], "retail_orders", "order_date", "order_id").count()
    assert suite[("retail_orders", "order_status", "accepted_values")] == checks.check_accepted_values(spark, odd).count()
    assert suite[("retail_orders", "customer_id", "relationships")] == checks.check_relationships(spark, odd).count()
    assert suite[("stg_customers", None, "email_format")] == checks.check_email_format(spark, odd).count()
    assert suite[("fact_orders", None, "order_total")] == checks.check_order_total(spark, odd).count()


def test_not_null_in_one_scan_equals_one_check_per_column(spark, odd):
    orders = spark.read.parquet(f"{odd}/retail_orders.parquet")
    cols = ["order_id", "customer_id", "order_date", "order_total"]
    fused = quality.check_not_null_columns(orders, "retail_orders", cols, "order_id")
    single = quality.union_all([quality.check_not_null(orders, "retail_orders", c, "order_id") for c in cols])
    assert sorted(map(tuple, fused.collect()), key=str) == sorted(map(tuple, single.collect()), key=str)
    assert fused.count() > 0
