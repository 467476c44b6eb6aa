"""The warehouse's bound data checks and the jobs that run them.

:data:`BINDINGS` lists the 54 checks bound to sources, staging models and marts. The suite runs
them as one Spark plan: the row-level checks of a table share one aggregate (one scan), the key-level
checks aggregate before they compare, and only the 54-row summary reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.columns import CUSTOMER_SEGMENTS, ORDER_STATUSES, PRICE_TIERS
from martkit.operators import quality, validation
from martkit.operators.joins import keys_not_in
from martkit.plans import models
from martkit.session import job_root, materialize, resolve_run_ts
from martkit.sources.sinks import layer_path, read_table, write_table
from martkit.sources.tables import load_lookup, read_source, read_sources

MONTHS = list(range(1, 13))


def _source_bindings(customers: str, orders: str, products: str) -> list[tuple]:
    return [
        (customers, "customer_id", "unique", None),
        (customers, "customer_id", "not_null", None),
        (customers, "email", "not_null", None),
        (orders, "order_id", "unique", None),
        (orders, "order_id", "not_null", None),
        (orders, "customer_id", "not_null", None),
        (orders, "order_date", "not_null", None),
        (orders, "order_total", "not_null", None),
        (orders, "order_status", "accepted_values", list(ORDER_STATUSES)),
        (orders, "customer_id", "relationships", (customers, "customer_id")),
        (products, "product_id", "unique", None),
        (products, "product_id", "not_null", None),
        (products, "product_name", "not_null", None),
        (products, "price", "not_null", None),
    ]


# (table, column, check, argument): the argument is the accepted list, or the parent table and
# column of a relationship. Row checks have no column.
BINDINGS: list[tuple] = (
    _source_bindings("customers", "retail_orders", "products")
    + _source_bindings("stg_customers", "stg_orders", "stg_products")
    + [
        ("customer_order_metrics", "customer_id", "unique", None),
        ("customer_order_metrics", "customer_id", "not_null", None),
        ("customer_order_metrics", "total_orders", "not_null", None),
        ("customer_order_metrics", "lifetime_value", "not_null", None),
        ("dim_customers", "customer_id", "unique", None),
        ("dim_customers", "customer_id", "not_null", None),
        ("dim_customers", "customer_segment", "accepted_values", list(CUSTOMER_SEGMENTS)),
        ("fact_orders", "order_id", "unique", None),
        ("fact_orders", "order_id", "not_null", None),
        ("fact_orders", "customer_id", "not_null", None),
        ("fact_orders", "order_date", "not_null", None),
        ("fact_orders", "order_status", "accepted_values", list(ORDER_STATUSES)),
        ("fact_orders", "customer_id", "relationships", ("dim_customers", "customer_id")),
        ("dim_products", "product_id", "unique", None),
        ("dim_products", "product_id", "not_null", None),
        ("dim_products", "price_tier", "accepted_values", list(PRICE_TIERS)),
        ("customer_sales_summary", "order_year", "not_null", None),
        ("customer_sales_summary", "order_month", "not_null", None),
        ("customer_sales_summary", "customer_id", "not_null", None),
        ("customer_sales_summary", "order_count", "not_null", None),
        ("customer_sales_summary", "total_sales", "not_null", None),
        ("customer_sales_summary", "avg_order_value", "not_null", None),
        ("customer_sales_summary", "order_month", "accepted_values", MONTHS),
        ("customer_sales_summary", "customer_id", "relationships", ("dim_customers", "customer_id")),
        ("stg_customers", None, "email_format", None),
        ("fact_orders", None, "order_total", None),
    ]
)


def _row(table: str, column: str | None, check: str, failures: DataFrame) -> DataFrame:
    """One result row from a one-row frame holding ``failures``."""
    return failures.select(F.lit(table).alias("table_name"),
                           F.lit(column).cast("string").alias("column_name"),
                           F.lit(check).alias("check"), F.col("failures").cast("bigint").alias("failures"))


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("failures"))


def _failures(column: str | None, check: str, accepted: list | None) -> Column:
    """Aggregate that counts the failures of a check which looks at one row at a time."""
    if check == "not_null":
        return F.count_if(F.col(column).isNull())
    if check == "accepted_values":  # one failure for each value, however many rows hold it
        return F.count_distinct(F.when(~F.col(column).isin(accepted), F.col(column)))
    if check == "email_format":
        return F.count_if(quality.malformed_email())
    if check == "order_total":
        return F.count_if(quality.unpaid_order())
    raise ValueError(f"unknown check {check!r}")


def run_checks(tables: dict[str, DataFrame], bindings: list[tuple] = BINDINGS) -> DataFrame:
    """Run ``bindings`` over ``tables``: ``table_name, column_name, check, failures, status``.

    ``failures`` is the number of rows the check's own query returns. All checks of a table that look
    at one row at a time share one scan; unique keys and relationships group the table by their key.
    """
    parts = []
    by_row: dict[str, list[tuple[str | None, str, Column]]] = {}
    for table, column, check, arg in bindings:
        df = tables[table]
        if check == "unique":
            parts.append(_row(table, column, check, _count(quality.check_unique(df, table, column))))
        elif check == "relationships":
            parent, field = arg
            parts.append(_row(table, column, check, quality.count_orphans(df, column, tables[parent], field)))
        else:
            by_row.setdefault(table, []).append((column, check, _failures(column, check, arg)))
    for table, found in by_row.items():
        counts = tables[table].agg(*[failures.alias(f"__n{i}") for i, (_, _, failures) in enumerate(found)])
        parts.append(counts.select(F.inline(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(column).cast("string").alias("column_name"),
                     F.lit(check).alias("check"), F.col(f"__n{i}").cast("bigint").alias("failures"))
            for i, (column, check, _) in enumerate(found)]))))
    out = quality.union_all(parts)
    return out.withColumn("status", F.when(F.col("failures") == 0, "PASS").otherwise("FAIL"))


def lazy_models(customers: DataFrame, orders: DataFrame, products: DataFrame, regions: DataFrame,
                categories: DataFrame, run_ts=None) -> dict[str, DataFrame]:
    """Sources, staging models and marts as lazy frames, keyed by their check names."""
    metrics = models.customer_order_metrics(customers, orders)
    dim_c = models.dim_customers(customers, metrics, regions, run_ts)
    fact = models.fact_orders(orders, run_ts)
    return {
        "customers": customers, "retail_orders": orders, "products": products,
        "stg_customers": models.stg_customers(customers, publish=False),
        "stg_orders": models.stg_orders(orders, publish=False),
        "stg_products": models.stg_products(products, publish=False),
        "customer_order_metrics": metrics,
        "dim_customers": dim_c,
        "fact_orders": fact,
        "dim_products": models.dim_products(products, categories, run_ts),
        "customer_sales_summary": models.customer_sales_summary(dim_c, fact, run_ts),
    }


# --- jobs ----------------------------------------------------------------------------------------

def check_unique(spark: SparkSession, source_root: str) -> DataFrame:
    """Key values held by more than one row, for the three source keys."""
    s = read_sources(spark, source_root)
    return quality.union_all([
        quality.check_unique(s["customers"], "customers", "customer_id"),
        quality.check_unique(s["retail_orders"], "retail_orders", "order_id"),
        quality.check_unique(s["products"], "products", "product_id")])


def check_not_null(spark: SparkSession, source_root: str) -> DataFrame:
    """Rows whose required column is null, for the nine bound source columns."""
    s = read_sources(spark, source_root)
    required = {"customers": ("customer_id", ["customer_id", "email"]),
                "retail_orders": ("order_id", ["order_id", "customer_id", "order_date", "order_total"]),
                "products": ("product_id", ["product_id", "product_name", "price"])}
    return quality.union_all([quality.check_not_null_columns(s[t], t, cols, key)
                              for t, (key, cols) in required.items()])


def check_accepted_values(spark: SparkSession, source_root: str) -> DataFrame:
    """Order statuses outside the accepted list, with their row counts."""
    return quality.check_accepted_values(read_source(spark, source_root, "retail_orders"),
                                         "retail_orders", "order_status", ORDER_STATUSES)


def check_relationships(spark: SparkSession, source_root: str) -> DataFrame:
    """Orders whose customer does not exist."""
    s = read_sources(spark, source_root, ("customers", "retail_orders"))
    return quality.check_relationships(s["retail_orders"], "customer_id", s["customers"],
                                       "customer_id", ["order_id", "customer_id"])


def check_not_null_proportion(spark: SparkSession, source_root: str, at_least: float = 0.95) -> DataFrame:
    """Customer columns whose share of non-null values is below ``at_least``."""
    return quality.check_not_null_proportion(read_source(spark, source_root, "customers"), at_least)


def check_email_format(spark: SparkSession, source_root: str) -> DataFrame:
    """Staged customers whose email is present but malformed."""
    return quality.check_email_format(models.stg_customers(read_source(spark, source_root, "customers"),
                                                           publish=False))


def check_order_total(spark: SparkSession, source_root: str) -> DataFrame:
    """Fact rows of non-cancelled orders with a total of zero or less."""
    return quality.check_order_total(models.fact_orders(read_source(spark, source_root, "retail_orders")))


def unmatched_lookup_codes(spark: SparkSession, source_root: str) -> DataFrame:
    """Raw region codes and category ids that find no lookup row, with row counts."""
    s = read_sources(spark, source_root, ("customers", "products"))
    return quality.union_all([
        validation.unmatched_codes(s["customers"], "region_code",
                                   load_lookup(spark, source_root, "region_codes"), "region_code",
                                   "customers.region_code"),
        validation.unmatched_codes(s["products"], "category_id",
                                   load_lookup(spark, source_root, "product_categories"), "category_id",
                                   "products.category_id")])


def orders_quarantine(spark: SparkSession, source_root: str, root: str | None = None) -> DataFrame:
    """Validate the orders: store clean rows and quarantined rows (with reasons) as two tables;
    returns the stored quarantine."""
    root = job_root(spark, root, "orders_quarantine")
    s = read_sources(spark, source_root, ("customers", "retail_orders"))
    orders = s["retail_orders"]
    # The orphan keys are few and feed a size check; the classified orders feed two tables. Both are
    # stored once, which takes no executor memory and outlasts a lost executor.
    orphans = materialize(keys_not_in(orders, "customer_id", s["customers"], "customer_id"))
    classified = materialize(validation.classify_orders(orders, s["customers"], orphans))
    write_table(validation.clean(classified), layer_path(root, "validated", "orders_clean"))
    path = write_table(validation.quarantined(classified), layer_path(root, "validated", "orders_quarantine"))
    return read_table(spark, path, ["order_id", "customer_id", "reasons"])


def data_test_suite(spark: SparkSession, source_root: str, root: str | None = None, run_ts=None) -> DataFrame:
    """Build the marts, run the 54 bound checks over sources, staging models and the stored marts,
    store the result and return it."""
    from martkit.plans.builds import build_marts
    root = job_root(spark, root, "data_test_suite")
    tables = build_marts(spark, source_root, root, resolve_run_ts(spark, run_ts))
    path = write_table(run_checks(tables), layer_path(root, "data_checks", "check_results"))
    return read_table(spark, path)
