"""Publish all marts of a build at once, as lasting views over builds that are kept side by side.

Each build stores its marts below ``<root>/<mart>/build=<id>``. One row below ``<root>/published`` names a
build once its last mart is stored; the views show the rows of the build named last. So readers pass from
one build to the next in the moment that row is written, for all marts together, and a build that fails
or stops before leaves them where they were.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.plans import models
from martkit.plans.builds import (DIM_CUSTOMERS_COLUMNS, DIM_PRODUCTS_COLUMNS, FACT_ORDERS_COLUMNS, FACT_PARTITIONS, LEGACY,
                                  SUMMARY_COLUMNS, stage_sources)
from martkit.session import job_root, resolve_run_ts
from martkit.sources.sinks import write_table
from martkit.sources.tables import LOOKUP_TABLES, load_lookup, read_sources

PUBLISHED_SCHEMA = "published_data"
MART_COLUMNS = {"dim_customers": DIM_CUSTOMERS_COLUMNS, "fact_orders": FACT_ORDERS_COLUMNS,
                "dim_products": DIM_PRODUCTS_COLUMNS, "customer_sales_summary": SUMMARY_COLUMNS}


def store_build(spark: SparkSession, source_root: str, root: str, environment: str = "lakehouse", run_ts=None) -> str:
    """Store the four marts of a new build beside those of earlier builds; returns its id. Nothing is published yet."""
    build = uuid.uuid4().hex
    s = stage_sources(read_sources(spark, source_root), environment)
    regions, categories = (None if environment == LEGACY else load_lookup(spark, source_root, name) for name in LOOKUP_TABLES)

    def store(df: DataFrame, name: str, partition_by=None) -> DataFrame:
        return spark.read.parquet(write_table(df, f"{root}/{name}/build={build}", partition_by))

    metrics = models.customer_order_metrics(s["customers"], s["retail_orders"])
    dim = store(models.dim_customers(s["customers"], metrics, regions, run_ts), "dim_customers")
    fact = store(models.fact_orders(s["retail_orders"], run_ts), "fact_orders", FACT_PARTITIONS)
    store(models.dim_products(s["products"], categories, run_ts), "dim_products")
    store(models.customer_sales_summary(dim, fact, run_ts), "customer_sales_summary")
    return build


def publish(spark: SparkSession, root: str, build: str, schema: str = PUBLISHED_SCHEMA) -> None:
    """Let the views ``<schema>.<mart>`` show ``build``, all at once.

    The statement behind a view never changes: it looks up the build named last and reads its folder only.
    """
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    named = spark.createDataFrame([(build, now)], "build string, published_at timestamp_ntz").coalesce(1)
    write_table(named, f"{root}/published/of={build}-{uuid.uuid4().hex}")
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}` LOCATION '{root}/views'")
    for name, columns in MART_COLUMNS.items():
        spark.sql(f"""CREATE OR REPLACE VIEW `{schema}`.`{name}` AS SELECT {', '.join(columns)} FROM parquet.`{root}/{name}`
                      WHERE build = (SELECT max_by(build, published_at) FROM parquet.`{root}/published`)""")


def warehouse_publish(spark: SparkSession, source_root: str, root: str | None = None, environment: str = "lakehouse",
                      run_ts=None) -> DataFrame:
    """Build the four marts, publish them together and return what each view shows: rows and load time.

    Without ``root`` the build goes to a scratch folder, with views in a schema of its own.
    """
    schema = PUBLISHED_SCHEMA if root else f"{PUBLISHED_SCHEMA}_{uuid.uuid4().hex}"
    root = job_root(spark, root, "warehouse_publish")
    publish(spark, root, store_build(spark, source_root, root, environment, resolve_run_ts(spark, run_ts)), schema)
    shown = [spark.table(f"`{schema}`.`{name}`").agg(F.count("*").alias("record_count"), F.max("loaded_at").alias("loaded_at"))
             .select(F.lit(name).alias("table_name"), "record_count", "loaded_at") for name in MART_COLUMNS]
    out = shown[0]
    for more in shown[1:]:
        out = out.unionByName(more)
    return out
