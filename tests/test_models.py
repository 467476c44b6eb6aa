from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F

from martkit.plans import models
from tests import frames
from tests.compare import rows as norm_rows

RUN = "2025-01-01 00:00:00"


def test_fact_valid_total_and_date_parts(spark):
    fact = {r["order_id"]: r for r in models.fact_orders(frames.sample_orders(spark), RUN).collect()}
    assert fact[103]["valid_order_total"] == Decimal("0.00")
    assert fact[105]["valid_order_total"] == Decimal("499.99")
    assert fact[107]["valid_order_total"] == Decimal("-5.00")
    assert (fact[103]["order_year"], fact[103]["order_month"], fact[103]["order_day"]) == (2024, 2, 29)
    assert str(fact[101]["loaded_at"]) == RUN


def test_customer_dimension_segments_regions_and_tenure(spark):
    c, o = frames.sample_customers(spark), frames.sample_orders(spark)
    metrics = models.customer_order_metrics(c, o)
    dim = {r["customer_id"]: r for r in models.dim_customers(c, metrics, frames.regions(spark), RUN).collect()}
    expected = {1: ("East", 1, "1000.01", "High Value"), 2: ("West", 2, "1000.00", "Medium Value"),
                3: ("Unknown", 1, "500.00", "Medium Value"), 4: ("Unknown", 1, "499.99", "Low Value"),
                5: ("North", 0, "0.00", "No Orders"), 6: ("Europe", 2, "-5.00", "No Orders")}
    for k, (region, n, value, segment) in expected.items():
        r = dim[k]
        assert (r["region_name"], r["lifetime_orders"], r["lifetime_value"], r["customer_segment"]) == \
            (region, n, Decimal(value), segment)
    tenure = {r["customer_id"]: r["customer_tenure_days"] for r in metrics.collect()}
    assert tenure == {1: 0, 2: 28, 3: 0, 4: 0, 5: None, 6: 60}
    plain = models.dim_customers(c, metrics, None, RUN)
    assert {r[0] for r in plain.select("region_name").collect()} == {"N/A"}


def test_summary_has_one_row_per_customer_month_with_orders(spark):
    c, o = frames.sample_customers(spark), frames.sample_orders(spark)
    dim = models.dim_customers(c, models.customer_order_metrics(c, o), frames.regions(spark), RUN)
    summary = models.customer_sales_summary(dim, models.fact_orders(o, RUN), RUN)
    assert summary.count() == 6
    assert summary.where(F.col("customer_id") == 99).count() == 0


def test_metrics_equal_the_explicit_pairs(spark):
    """The aggregate-first metrics equal grouping the customer/order pairs, with repeated
    customer rows, repeated orders, null attributes and null totals."""
    c = frames.customers(spark, [
        dict(customer_id=1, email="x"), dict(customer_id=1, email="x"), dict(customer_id=1, email="y"),
        dict(customer_id=2, email=None), dict(customer_id=2, email=None), dict(customer_id=3)])
    o = frames.orders(spark, [
        dict(order_id=1, customer_id=1, order_total="5.00", order_date="2024-01-01"),
        dict(order_id=1, customer_id=1, order_total="5.00", order_date="2024-01-01"),
        dict(order_id=2, customer_id=1, order_total=None, order_date="2024-03-01"),
        dict(order_id=3, customer_id=2, order_total=None, order_date=None),
        dict(order_id=4, customer_id=9, order_total="1.00")])
    got = models.customer_order_metrics(c, o).toPandas()
    pairs = models.customer_orders_join(c, o).toPandas()
    keys = ["customer_id", "customer_name", "email", "region_code"]
    exp = pairs.groupby(keys, dropna=False).agg(
        total_orders=("order_id", "count"),
        lifetime_value=("order_total", lambda s: s.dropna().sum() if s.notna().any() else None),
        first_order_date=("order_date", "min"), last_order_date=("order_date", "max")).reset_index()
    cols = keys + ["total_orders", "lifetime_value", "first_order_date", "last_order_date"]
    assert norm_rows(got, cols) == norm_rows(exp, cols)
    assert len(pairs) == 3 * 3 + 2 * 1 + 1  # three rows of 1 x three orders, two of 2 x one, 3 alone


def test_products_tiers_and_categories(spark):
    p = frames.products(spark, [
        dict(product_id=1, price="100.01", category_id=2), dict(product_id=2, price="100.00", category_id=3),
        dict(product_id=3, price="50.01", category_id=19), dict(product_id=4, price="50.00", category_id=None),
        dict(product_id=5, price=None, category_id=2)])
    dim = {r["product_id"]: r for r in models.dim_products(p, frames.categories(spark), RUN).collect()}
    assert [dim[i]["price_tier"] for i in range(1, 6)] == ["Premium", "Standard", "Standard", "Basic", "Basic"]
    assert (dim[3]["category_name"], dim[3]["department"]) == ("Unknown", "Unknown")
    assert (dim[4]["category_name"], dim[4]["department"]) == ("Unknown", "Unknown")
    assert (dim[1]["category_name"], dim[1]["department"]) == ("Computers", "Technology")
    plain = models.dim_products(p, None, RUN).select("category_name", "department").distinct().collect()
    assert [tuple(r) for r in plain] == [("N/A", "N/A")]


def test_period_sales_null_dates_and_null_totals(spark):
    o = frames.orders(spark, [
        dict(order_id=1, customer_id=1, order_date=None, order_total=None),
        dict(order_id=2, customer_id=1, order_date=None, order_total="3.00"),
        dict(order_id=3, customer_id=1, order_date="2024-05-05", order_total=None)])
    got = {(r["order_year"], r["order_month"]): r for r in models.period_sales(o).collect()}
    assert got[(None, None)]["order_count"] == 2
    assert got[(None, None)]["avg_order_value"] == 3.0
    assert got[(2024, 5)]["total_sales"] is None and got[(2024, 5)]["avg_order_value"] is None


def test_monthly_segment_counts_distinct_customers(spark):
    s = spark.createDataFrame(pd.DataFrame({
        "order_year": [2024, 2024, 2024], "order_month": [1, 1, 1], "customer_segment": ["A", "A", "A"],
        "customer_id": [1, 1, 2], "order_count": [2, 2, 1],
        "total_sales": [Decimal("1.00"), Decimal("1.00"), None]}))
    r = models.monthly_segment_sales(s).first()
    assert (r["active_customers"], r["orders"], r["sales"]) == (2, 5, Decimal("2.00"))


def test_dimension_count_without_orders(spark):
    c = frames.customers(spark, [
        dict(customer_id=1, email="x"), dict(customer_id=1, email="x"), dict(customer_id=1, email="y"),
        dict(customer_id=2, email=None), dict(customer_id=2, email=None), dict(customer_id=3)])
    o = frames.orders(spark, [dict(order_id=1, customer_id=1, order_total="5.00")])
    dim = models.dim_customers(c, models.customer_order_metrics(c, o), frames.regions(spark))
    assert dim.count() == 3 * 2 + 2 * 1 + 1


def test_monthly_totals_add_up_to_lifetime_value(spark, sf001):
    c = spark.read.parquet(f"{sf001}/customers.parquet").dropDuplicates(["customer_id"])
    o = spark.read.parquet(f"{sf001}/retail_orders.parquet")
    dim = models.dim_customers(c, models.customer_order_metrics(c, o), None, RUN)
    summary = models.customer_sales_summary(dim, models.fact_orders(o, RUN), RUN)
    per_customer = summary.groupBy("customer_id", "lifetime_value").agg(
        F.coalesce(F.sum("total_sales"), F.lit(0)).alias("months_total"))
    assert per_customer.where(F.col("months_total") != F.col("lifetime_value")).count() == 0
    assert per_customer.count() > 0
