"""Reading the warehouse inputs.

Sources are read lazily from Parquet so that Catalyst can prune columns and push filters into the
scan. Lookups are read with their declared types and fail fast on a row that does not fit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The raw tables of the warehouse and the lookups, by name.
SOURCE_TABLES = ("customers", "retail_orders", "products")
LOOKUP_TABLES = ("region_codes", "product_categories")

# Declared column types of the two lookups.
REGION_CODES_SCHEMA = T.StructType([
    T.StructField("region_code", T.StringType()),
    T.StructField("region_name", T.StringType()),
])
PRODUCT_CATEGORIES_SCHEMA = T.StructType([
    T.StructField("category_id", T.IntegerType()),
    T.StructField("category_name", T.StringType()),
    T.StructField("department", T.StringType()),
])
LOOKUP_SCHEMAS = {"region_codes": REGION_CODES_SCHEMA, "product_categories": PRODUCT_CATEGORIES_SCHEMA}

# Declared types of the three sources, as the legacy definitions give them.
CUSTOMERS_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType(), False),
    T.StructField("customer_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("zip_code", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("region_code", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])
ORDERS_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType(), False),
    T.StructField("customer_id", T.LongType(), False),
    T.StructField("order_date", T.DateType()),
    T.StructField("order_status", T.StringType()),
    T.StructField("order_total", T.DecimalType(10, 2)),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])
PRODUCTS_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType(), False),
    T.StructField("product_name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("price", T.DecimalType(10, 2)),
    T.StructField("category_id", T.IntegerType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])
SOURCE_SCHEMAS = {"customers": CUSTOMERS_SCHEMA, "retail_orders": ORDERS_SCHEMA, "products": PRODUCTS_SCHEMA}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables (``<root>/<name>.parquet``)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan a raw table. Nothing is filtered, trimmed or deduplicated."""
    return spark.read.parquet(table_path(root, name))


def read_sources(spark: SparkSession, root: str, names=SOURCE_TABLES) -> dict[str, DataFrame]:
    """Scan several raw tables at once, keyed by name."""
    return {name: read_source(spark, root, name) for name in names}


def conform_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in declared order, cast to their declared types.

    A value that does not fit its type fails the job, whatever the session's ANSI mode, instead of
    silently becoming null. A missing column fails analysis.
    """
    def strict(f: T.StructField):
        if df.schema[f.name].dataType == f.dataType:
            return F.col(f.name)
        value = F.col(f.name).try_cast(f.dataType)
        return F.when(F.col(f.name).isNotNull() & value.isNull(), F.raise_error(F.concat(
            F.lit(f"{f.name} is no {f.dataType.simpleString()}: "), F.col(f.name).cast("string")))).otherwise(value)

    return df.select(*[strict(f).alias(f.name) for f in schema.fields])


def load_lookup(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a lookup table with its declared types (see :data:`LOOKUP_SCHEMAS`)."""
    return conform_to_schema(read_source(spark, root, name), LOOKUP_SCHEMAS[name])


def load_seed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a lookup kept as CSV with a header line; a row that does not fit fails the read.

    Quoted text is taken as it is, line breaks, doubled quotes and surrounding blanks included; a
    quoted empty text stays empty, and only an unquoted one is null. In files
    whose lines end in CR LF, a CR LF inside a text is read as LF.
    """
    # Without a null text of its own, Spark would read quoted empty texts as null too.
    return spark.read.csv(path, header=True, schema=schema, mode="FAILFAST", enforceSchema=False, multiLine=True,
                          escape='"', nullValue="\0")
