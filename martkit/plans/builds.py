"""Warehouse build jobs: lookups, marts and the daily full build.

Each ``*_build`` job computes a mart, stores it at ``<root>/<schema>/<name>`` (replacing the
previous table) and returns the stored table read back. The marketing summary is computed from the
stored dimension and fact, as the downstream team reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.plans import models
from martkit.sources.sinks import layer_path, read_table, register_table, write_table
from martkit.session import is_scratch, job_root, materialize, resolve_run_ts
from martkit.sources.tables import (LOOKUP_SCHEMAS, LOOKUP_TABLES, load_lookup, load_seed_csv, read_source,
                                    read_sources)

# Layer folders (schemas) of the lakehouse.
STAGING_SCHEMA = "raw_data"
MARTS_SCHEMA = "transformed_data"
REFERENCE_SCHEMA = "reference_data"
SNAPSHOT_SCHEMA = "snapshots"
CHECKS_SCHEMA = "data_checks"

DIM_CUSTOMERS_COLUMNS = models.CUSTOMER_COLUMNS + [
    "region_name", "lifetime_orders", "lifetime_value", "first_order_date", "last_order_date",
    "customer_segment", "loaded_at"]
FACT_ORDERS_COLUMNS = models.ORDER_COLUMNS + [
    "order_year", "order_month", "order_day", "valid_order_total", "loaded_at"]
DIM_PRODUCTS_COLUMNS = ["product_id", "product_name", "description", "price", "category_id",
                        "category_name", "department", "price_tier", "created_at", "updated_at",
                        "loaded_at"]
SUMMARY_COLUMNS = ["order_year", "order_month", "customer_id", "customer_name", "email",
                   "region_code", "region_name", "customer_segment", "order_count", "total_sales",
                   "avg_order_value", "lifetime_orders", "lifetime_value", "loaded_at"]
FACT_PARTITIONS = ["order_year", "order_month"]


def store(spark: SparkSession, df: DataFrame, root: str, schema: str, name: str,
          partition_by: list[str] | None = None, fmt: str = "parquet") -> str:
    """Write a table into its layer folder and register it in the catalog as ``schema.name``.

    Tables of a run without an output root lie in a scratch folder and are not registered, so they
    never take the place of the warehouse's own.
    """
    path = write_table(df, layer_path(root, schema, name), partition_by, fmt)
    if not is_scratch(spark, root):
        register_table(spark, schema, name, path, f"{root}/{schema}", bool(partition_by), fmt)
    return path


def _count_rows(spark: SparkSession, counts: dict[str, str]) -> DataFrame:
    """``table_name, record_count`` for stored tables, one small aggregate per table."""
    parts = [read_table(spark, path).agg(F.count(F.lit(1)).alias("record_count"))
             .select(F.lit(name).alias("table_name"), "record_count")
             for name, path in counts.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def seed_load(spark: SparkSession, sources_root: str, root: str) -> DataFrame:
    """Load both lookups with their declared types and store them in the reference-data layer.

    Both are converted before either is replaced, so a row that does not fit its declared type
    fails the load and leaves both stored lookups as they were. Returns ``table_name,
    record_count`` of the rows written.
    """
    return _count_rows(spark, _replace_lookups(spark, {n: load_lookup(spark, sources_root, n) for n in LOOKUP_TABLES}, root))


def _replace_lookups(spark: SparkSession, loaded: dict[str, DataFrame], root: str) -> dict[str, str]:
    """Compute all lookups, then store them; returns where each is stored."""
    computed = {name: materialize(df) for name, df in loaded.items()}
    return {name: store(spark, df, root, REFERENCE_SCHEMA, name) for name, df in computed.items()}


def seed_load_csv(spark: SparkSession, files: dict[str, str], root: str) -> DataFrame:
    """Load both lookups from CSV files (``files`` names each one's path) into the reference-data layer.

    A line that does not fit the declared columns fails the load and leaves both stored lookups as
    they were. Returns ``table_name, code, name, department`` of every row stored.
    """
    paths = _replace_lookups(spark, {n: load_seed_csv(spark, files[n], LOOKUP_SCHEMAS[n]) for n in LOOKUP_TABLES}, root)
    regions = read_table(spark, paths["region_codes"]).select(
        F.lit("region_codes").alias("table_name"), F.col("region_code").alias("code"), F.col("region_name").alias("name"),
        F.lit(None).cast("string").alias("department"))
    return regions.unionByName(read_table(spark, paths["product_categories"]).select(
        F.lit("product_categories").alias("table_name"), F.col("category_id").cast("string").alias("code"),
        F.col("category_name").alias("name"), "department"))


def read_lookups(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The stored lookups written by :func:`seed_load`."""
    return {name: read_table(spark, layer_path(root, REFERENCE_SCHEMA, name)) for name in LOOKUP_TABLES}


def store_dim_customers(spark: SparkSession, customers: DataFrame, orders: DataFrame,
                        regions: DataFrame | None, root: str, run_ts=None,
                        fmt: str = "parquet") -> DataFrame:
    """Compute and store the customer dimension (``regions=None``: legacy 'N/A' variant)."""
    metrics = models.customer_order_metrics(customers, orders)
    dim = models.dim_customers(customers, metrics, regions, run_ts)
    path = store(spark, dim, root, MARTS_SCHEMA, "dim_customers", fmt=fmt)
    return read_table(spark, path, DIM_CUSTOMERS_COLUMNS, fmt)


def store_fact_orders(spark: SparkSession, orders: DataFrame, root: str, run_ts=None,
                      fmt: str = "parquet") -> DataFrame:
    """Compute and store the order fact, partitioned by order_year and order_month."""
    fact = models.fact_orders(orders, run_ts)
    path = store(spark, fact, root, MARTS_SCHEMA, "fact_orders", FACT_PARTITIONS, fmt)
    return read_table(spark, path, FACT_ORDERS_COLUMNS, fmt)


def store_dim_products(spark: SparkSession, products: DataFrame, categories: DataFrame | None,
                       root: str, run_ts=None, fmt: str = "parquet") -> DataFrame:
    """Compute and store the product dimension (``categories=None``: legacy 'N/A' variant)."""
    dim = models.dim_products(products, categories, run_ts)
    path = store(spark, dim, root, MARTS_SCHEMA, "dim_products", fmt=fmt)
    return read_table(spark, path, list(dim.columns), fmt)


def store_customer_sales_summary(spark: SparkSession, root: str, run_ts=None, fmt: str = "parquet") -> DataFrame:
    """Compute the marketing summary from the stored dimension and fact, and store it."""
    dim = read_table(spark, layer_path(root, MARTS_SCHEMA, "dim_customers"), fmt=fmt)
    fact = read_table(spark, layer_path(root, MARTS_SCHEMA, "fact_orders"), fmt=fmt)
    summary = models.customer_sales_summary(dim, fact, run_ts)
    path = store(spark, summary, root, MARTS_SCHEMA, "customer_sales_summary", fmt=fmt)
    return read_table(spark, path, SUMMARY_COLUMNS, fmt)


# --- jobs over a folder of raw tables ------------------------------------------------------------
# Each takes the folder holding the raw tables, an optional output root (default: a fresh folder
# below the checkpoint root) and an optional load time (see martkit.session.resolve_run_ts).

def seed_load_job(spark: SparkSession, source_root: str, root: str | None = None) -> DataFrame:
    """Load both lookups with declared types into the reference-data layer; counts written."""
    return seed_load(spark, source_root, job_root(spark, root, "seed_load"))


def dim_customers_build(spark: SparkSession, source_root: str, root: str | None = None,
                        run_ts=None) -> DataFrame:
    """Store the customer dimension with region names; returns the stored table."""
    s = read_sources(spark, source_root, ("customers", "retail_orders"))
    return store_dim_customers(spark, s["customers"], s["retail_orders"],
                               load_lookup(spark, source_root, "region_codes"),
                               job_root(spark, root, "dim_customers"), resolve_run_ts(spark, run_ts))


def dim_customers_plain(spark: SparkSession, source_root: str, run_ts=None) -> DataFrame:
    """The customer dimension as built where no region lookup exists ('N/A' region names)."""
    s = read_sources(spark, source_root, ("customers", "retail_orders"))
    metrics = models.customer_order_metrics(s["customers"], s["retail_orders"])
    return models.dim_customers(s["customers"], metrics, None, resolve_run_ts(spark, run_ts))


def fact_orders_build(spark: SparkSession, source_root: str, root: str | None = None,
                      run_ts=None) -> DataFrame:
    """Store the order fact partitioned by year and month; returns the stored table."""
    return store_fact_orders(spark, read_source(spark, source_root, "retail_orders"),
                             job_root(spark, root, "fact_orders"), resolve_run_ts(spark, run_ts))


def dim_products_build(spark: SparkSession, source_root: str, root: str | None = None,
                       run_ts=None) -> DataFrame:
    """Store the product dimension with categories; returns the stored table."""
    return store_dim_products(spark, read_source(spark, source_root, "products"),
                              load_lookup(spark, source_root, "product_categories"),
                              job_root(spark, root, "dim_products"), resolve_run_ts(spark, run_ts))


def dim_products_plain(spark: SparkSession, source_root: str, run_ts=None) -> DataFrame:
    """The product dimension as built where no category lookup exists ('N/A' placeholders)."""
    return models.dim_products(read_source(spark, source_root, "products"), None,
                               resolve_run_ts(spark, run_ts))


def customer_sales_summary_build(spark: SparkSession, source_root: str, root: str | None = None,
                                 run_ts=None) -> DataFrame:
    """Store the customer dimension and fact, then build and store the marketing summary from
    the stored tables; returns the stored summary."""
    root = job_root(spark, root, "customer_sales_summary")
    run_ts = resolve_run_ts(spark, run_ts)
    s = read_sources(spark, source_root, ("customers", "retail_orders"))
    store_dim_customers(spark, s["customers"], s["retail_orders"],
                        load_lookup(spark, source_root, "region_codes"), root, run_ts)
    store_fact_orders(spark, s["retail_orders"], root, run_ts)
    return store_customer_sales_summary(spark, root, run_ts)


def monthly_segment_sales(spark: SparkSession, source_root: str, root: str | None = None,
                          run_ts=None) -> DataFrame:
    """Per month and value segment: active customers, orders and sales of the summary."""
    return models.monthly_segment_sales(customer_sales_summary_build(spark, source_root, root, run_ts))


CORE_MARTS = ("dim_customers", "dim_products", "fact_orders")
MART_NAMES = (*CORE_MARTS, "customer_sales_summary")
LEGACY = "legacy"


def store_core_marts(spark: SparkSession, sources: dict[str, DataFrame], lookups: dict[str, DataFrame],
                     root: str, run_ts=None, fmt: str = "parquet") -> None:
    """Store both dimensions and the order fact; without ``lookups`` names are 'N/A'."""
    store_dim_customers(spark, sources["customers"], sources["retail_orders"], lookups.get("region_codes"),
                        root, run_ts, fmt)
    store_fact_orders(spark, sources["retail_orders"], root, run_ts, fmt)
    store_dim_products(spark, sources["products"], lookups.get("product_categories"), root, run_ts, fmt)


def stage_sources(sources: dict[str, DataFrame], environment: str = "lakehouse") -> dict[str, DataFrame]:
    """Publish the staging views; returns them by the names of their sources, as the marts read them."""
    return {"customers": models.stg_customers(sources["customers"], environment),
            "retail_orders": models.stg_orders(sources["retail_orders"], environment),
            "products": models.stg_products(sources["products"], environment)}


def build_marts(spark: SparkSession, source_root: str, root: str, run_ts=None,
                environment: str = "lakehouse") -> dict[str, DataFrame]:
    """Load the lookups, publish the staging views and store the four marts.

    Returns every checked table by name: the sources, the staging models, the intermediate
    metrics and the stored marts read back.
    """
    from martkit.plans.checks import lazy_models  # the check bindings name these tables
    seed_load(spark, source_root, root)
    lookups = read_lookups(spark, root)
    s = read_sources(spark, source_root)
    # The legacy environment has no lookups: its marts carry placeholders.
    store_core_marts(spark, stage_sources(s, environment), {} if environment == LEGACY else lookups, root, run_ts)
    store_customer_sales_summary(spark, root, run_ts)
    tables = lazy_models(s["customers"], s["retail_orders"], s["products"], lookups["region_codes"],
                         lookups["product_categories"], run_ts)
    # The intermediate metrics are never published, but four checks read them: compute them once.
    tables["customer_order_metrics"] = materialize(tables["customer_order_metrics"])
    for name in MART_NAMES:
        tables[name] = read_table(spark, layer_path(root, MARTS_SCHEMA, name))
    return tables


def warehouse_build(spark: SparkSession, source_root: str, root: str | None = None, run_ts=None,
                    environment: str = "lakehouse") -> DataFrame:
    """Daily full build: lookups, staging views, the four marts, then the bound checks.

    The check results are stored beside the marts; failures are reported, they do not stop or
    undo the build. Returns ``table_name, record_count`` of each stored mart.
    """
    from martkit.plans.checks import run_checks
    root = job_root(spark, root, "warehouse_build")
    tables = build_marts(spark, source_root, root, resolve_run_ts(spark, run_ts), environment)
    store(spark, run_checks(tables), root, CHECKS_SCHEMA, "check_results")
    return _count_rows(spark, {name: layer_path(root, MARTS_SCHEMA, name) for name in MART_NAMES})


def main(argv: list[str]) -> int:
    """``python -m martkit.plans.builds <raw-folder> <warehouse-root> [run_ts]``: the daily build."""
    spark = SparkSession.builder.getOrCreate()
    from martkit.session import tune
    tune(spark)
    run_ts = argv[2] if len(argv) > 2 else None
    warehouse_build(spark, argv[0], argv[1], run_ts).show(truncate=False)
    return 0


if __name__ == "__main__":
    import sys
    sys.exit(main(sys.argv[1:]))
