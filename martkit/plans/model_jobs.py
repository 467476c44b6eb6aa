"""Jobs for the staging and intermediate models, over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martkit.plans import models
from martkit.sources.tables import read_source, read_sources


def stg_customers(spark: SparkSession, source_root: str, environment: str = "lakehouse") -> DataFrame:
    """Staged customers, published as the view ``stg_customers``."""
    return models.stg_customers(read_source(spark, source_root, "customers"), environment)


def stg_orders(spark: SparkSession, source_root: str, environment: str = "lakehouse") -> DataFrame:
    """Staged orders, published as the view ``stg_orders``."""
    return models.stg_orders(read_source(spark, source_root, "retail_orders"), environment)


def stg_products(spark: SparkSession, source_root: str, environment: str = "lakehouse") -> DataFrame:
    """Staged products, published as the view ``stg_products``."""
    return models.stg_products(read_source(spark, source_root, "products"), environment)


def customer_orders_join(spark: SparkSession, source_root: str) -> DataFrame:
    """Customers paired with their orders, customers without orders kept once."""
    s = read_sources(spark, source_root, ("customers", "retail_orders"))
    return models.customer_orders_join(s["customers"], s["retail_orders"])


def customer_order_metrics(spark: SparkSession, source_root: str) -> DataFrame:
    """Per customer: order count, lifetime value, first and last order date, tenure."""
    s = read_sources(spark, source_root, ("customers", "retail_orders"))
    return models.customer_order_metrics(s["customers"], s["retail_orders"])


def customer_period_sales(spark: SparkSession, source_root: str) -> DataFrame:
    """Per customer, year and month: count, total, mean, first and last order date."""
    return models.period_sales(read_source(spark, source_root, "retail_orders"))


def customer_segment_mix(spark: SparkSession, source_root: str) -> DataFrame:
    """Customers per region and value segment, from the customer dimension."""
    from martkit.sources.tables import load_lookup
    s = read_sources(spark, source_root, ("customers", "retail_orders"))
    metrics = models.customer_order_metrics(s["customers"], s["retail_orders"])
    dim = models.dim_customers(s["customers"], metrics, load_lookup(spark, source_root, "region_codes"))
    return models.customer_segment_mix(dim)


def product_tier_mix(spark: SparkSession, source_root: str) -> DataFrame:
    """Products per department and price tier, from the product dimension."""
    from martkit.sources.tables import load_lookup
    dim = models.dim_products(read_source(spark, source_root, "products"),
                              load_lookup(spark, source_root, "product_categories"))
    return models.product_tier_mix(dim)
