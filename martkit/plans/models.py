"""The retail warehouse models as DataFrame functions.

Lineage::

    customers -> stg_customers -+-> customer_order_metrics -+-> dim_customers -+
    retail_orders -> stg_orders +---------------------------+                  +-> customer_sales_summary
                                +-> fact_orders -------------------------------+
    products -> stg_products -> dim_products

Every function is lazy. Joins and aggregates are shaped for skewed customer keys: orders are
reduced per customer (map-side partial aggregation) before they meet the customers, so a house
account with a third of all orders never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.functions.columns import (customer_segment, date_parts, fill_null, normalize_timestamp,
                                       price_tier, run_timestamp, tenure_days, valid_order_total)
from martkit.operators.joins import enrich, left_join_skewed
from martkit.sources.sinks import publish_view

CUSTOMER_COLUMNS = ["customer_id", "customer_name", "email", "phone", "address", "city", "state",
                    "zip_code", "country", "region_code", "created_at", "updated_at"]
ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "order_status", "order_total",
                 "created_at", "updated_at"]
PRODUCT_COLUMNS = ["product_id", "product_name", "description", "price", "category_id",
                   "created_at", "updated_at"]

MONEY_TOTAL = T.DecimalType(20, 2)
TIMESTAMP_COLUMNS = ("created_at", "updated_at")


# --- staging -------------------------------------------------------------------------------------

def stage(df: DataFrame, columns: list[str], environment: str = "lakehouse",
          view_name: str | None = None) -> DataFrame:
    """Staging model: the source columns unchanged, plus ``data_source`` = ``environment``.

    Nothing is filtered, trimmed, renamed or deduplicated. Timestamp columns go through
    :func:`normalize_timestamp`: typed timestamps pass unchanged, legacy text is parsed. With
    ``view_name`` the model is also published as a temporary view; it is never stored.
    """
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    cols = [normalize_timestamp(c, types[c]).alias(c) if c in TIMESTAMP_COLUMNS else F.col(c) for c in columns]
    out = df.select(*cols, F.lit(environment).alias("data_source"))
    return publish_view(out, view_name) if view_name else out


def stg_customers(customers: DataFrame, environment: str = "lakehouse", publish: bool = True) -> DataFrame:
    return stage(customers, CUSTOMER_COLUMNS, environment, "stg_customers" if publish else None)


def stg_orders(orders: DataFrame, environment: str = "lakehouse", publish: bool = True) -> DataFrame:
    return stage(orders, ORDER_COLUMNS, environment, "stg_orders" if publish else None)


def stg_products(products: DataFrame, environment: str = "lakehouse", publish: bool = True) -> DataFrame:
    return stage(products, PRODUCT_COLUMNS, environment, "stg_products" if publish else None)


# --- intermediate --------------------------------------------------------------------------------

def customer_orders_join(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Every customer row paired with each of its orders; customers without orders once, with
    null order columns; orders without a customer dropped. Repeated rows multiply pairs."""
    c = customers.select("customer_id", "customer_name", "email", "region_code")
    o = orders.select("customer_id", "order_id", "order_date", "order_status", "order_total")
    return left_join_skewed(c, o, "customer_id").select(
        "customer_id", "customer_name", "email", "region_code",
        "order_id", "order_date", "order_status", "order_total")


def orders_per_customer(orders: DataFrame) -> DataFrame:
    """Per customer_id: orders with an id, total, first and last order date.

    One aggregate with map-side partial aggregation, so a hot customer costs one partial row
    per task.
    """
    return orders.groupBy("customer_id").agg(
        F.count("order_id").alias("n_orders"),
        F.sum("order_total").alias("sum_total"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"))


def customer_order_metrics(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per (customer_id, customer_name, email, region_code): order count, lifetime value, first and
    last order date and tenure in days, over the customer/order pairs.

    The pairs are never built. A group of ``k`` identical customer rows pairs ``k`` times with each
    of the customer's orders, so the pair count is ``k * orders`` and the pair sum ``k * total``;
    minimum and maximum do not change. Aggregating the orders first gives the same figures and
    keeps the skewed order keys out of the join.
    """
    groups = customers.groupBy("customer_id", "customer_name", "email", "region_code").agg(
        F.count(F.lit(1)).alias("copies"))
    per = orders_per_customer(orders)
    j = groups.join(per, "customer_id", "left")
    return j.select(
        "customer_id", "customer_name", "email", "region_code",
        F.coalesce(F.col("copies") * F.col("n_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        (F.col("sum_total") * F.col("copies")).cast(MONEY_TOTAL).alias("lifetime_value"),
        "first_order_date", "last_order_date",
        tenure_days("first_order_date", "last_order_date").alias("customer_tenure_days"))


def period_sales(orders: DataFrame, with_dates: bool = True) -> DataFrame:
    """Per customer, year and month of order_date: count, total, mean, first and last date.

    A null order_date forms its own group per customer. The mean is the total over the number of
    non-null totals, as a double; null when there is none.
    """
    year, month, _ = date_parts("order_date")
    aggs = [F.count(F.lit(1)).alias("order_count"),
            F.sum("order_total").cast(MONEY_TOTAL).alias("total_sales"),
            F.try_divide(F.sum("order_total").cast("double"), F.count("order_total")).alias("avg_order_value")]
    if with_dates:
        aggs += [F.min("order_date").alias("first_order_in_period"),
                 F.max("order_date").alias("last_order_in_period")]
    return orders.groupBy("customer_id", year, month).agg(*aggs)


# --- marts ---------------------------------------------------------------------------------------

def dim_customers(customers: DataFrame, metrics: DataFrame, regions: DataFrame | None,
                  run_ts=None) -> DataFrame:
    """Customer dimension.

    One row per pair of a customers row and a metrics row with equal id (repeated ids multiply).
    ``regions=None`` builds the legacy variant, whose region_name is 'N/A' on every row.
    """
    m = metrics.select("customer_id", "total_orders", "lifetime_value", "first_order_date",
                       "last_order_date")
    j = customers.select(*CUSTOMER_COLUMNS).join(m, "customer_id", "left")
    if regions is None:
        j = j.withColumn("region_name", F.lit("N/A"))
    else:
        j = enrich(j, regions, "region_code", ["region_name"], default="Unknown")
    return j.select(
        *CUSTOMER_COLUMNS, "region_name",
        fill_null("total_orders", 0).cast("bigint").alias("lifetime_orders"),
        fill_null("lifetime_value", 0).cast(MONEY_TOTAL).alias("lifetime_value"),
        "first_order_date", "last_order_date",
        customer_segment(F.col("lifetime_value")).alias("customer_segment"),
        run_timestamp(run_ts).alias("loaded_at"))


def fact_orders(orders: DataFrame, run_ts=None, loaded_at=None) -> DataFrame:
    """Order fact: every order row, its date parts and the total that counts for revenue."""
    stamp = loaded_at if loaded_at is not None else run_timestamp(run_ts)
    return orders.select(
        *ORDER_COLUMNS, *date_parts("order_date"),
        valid_order_total("order_status", "order_total").alias("valid_order_total"),
        stamp.alias("loaded_at"))


def dim_products(products: DataFrame, categories: DataFrame | None, run_ts=None) -> DataFrame:
    """Product dimension: attributes, category, department and price tier.

    ``categories=None`` builds the legacy variant with 'N/A' for category and department.
    """
    p = products.select(*PRODUCT_COLUMNS)
    tier = price_tier("price").alias("price_tier")
    stamp = run_timestamp(run_ts).alias("loaded_at")
    if categories is None:
        return p.select("product_id", "product_name", "description", "price", "category_id",
                        "created_at", "updated_at", F.lit("N/A").alias("category_name"),
                        F.lit("N/A").alias("department"), tier, stamp)
    e = enrich(p, categories, "category_id", ["category_name", "department"], default="Unknown")
    return e.select("product_id", "product_name", "description", "price", "category_id",
                    "category_name", "department", tier, "created_at", "updated_at", stamp)


def customer_sales_summary(dim: DataFrame, fact: DataFrame, run_ts=None) -> DataFrame:
    """One row per customer and month with orders, with period and lifetime figures.

    The fact is aggregated per customer and month first (map-side partial aggregation), then
    joined to the dimension; groups without a dimension row are dropped.
    """
    period = fact.groupBy("customer_id", "order_year", "order_month").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("order_total").cast(MONEY_TOTAL).alias("total_sales"),
        F.try_divide(F.sum("order_total").cast("double"), F.count("order_total")).alias("avg_order_value"))
    d = dim.select("customer_id", "customer_name", "email", "region_code", "region_name",
                   "customer_segment", "lifetime_orders", "lifetime_value")
    j = period.join(d, "customer_id", "inner")
    return j.select("order_year", "order_month", "customer_id", "customer_name", "email",
                    "region_code", "region_name", "customer_segment", "order_count", "total_sales",
                    "avg_order_value", "lifetime_orders", "lifetime_value",
                    run_timestamp(run_ts).alias("loaded_at"))


def monthly_segment_sales(summary: DataFrame) -> DataFrame:
    """Per month and segment: distinct active customers, orders and sales of the summary rows."""
    return summary.groupBy("order_year", "order_month", "customer_segment").agg(
        F.countDistinct("customer_id").alias("active_customers"),
        F.sum("order_count").cast("bigint").alias("orders"),
        F.sum("total_sales").cast(T.DecimalType(30, 2)).alias("sales"))


def customer_segment_mix(dim: DataFrame) -> DataFrame:
    """Per region name and value segment: customers (distinct ids), dimension rows and value."""
    return dim.groupBy("region_name", "customer_segment").agg(
        F.countDistinct("customer_id").alias("customers"),
        F.count(F.lit(1)).alias("dimension_rows"),
        F.sum("lifetime_value").cast(T.DecimalType(30, 2)).alias("lifetime_value"))


def product_tier_mix(dim: DataFrame) -> DataFrame:
    """Per department and price tier: product rows, distinct products, lowest and highest price."""
    return dim.groupBy("department", "price_tier").agg(
        F.count(F.lit(1)).alias("product_rows"),
        F.countDistinct("product_id").alias("products"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"))
