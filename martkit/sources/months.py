"""A table in monthly partitions of which a load replaces only the months it touches, all at once.

Below the table's root, ``data/attempt=<id>/order_year=<y>/order_month=<m>`` holds the rows that one
load wrote for a month, and ``log/load=<n>/attempt=<id>`` one row for each month that it replaced. The
log is written last, so a load that stops half-way leaves every month as it was; the next attempt
starts from there. Readers take each month from the last load that replaced it.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONTH = ["order_year", "order_month"]
_LOG = [T.StructField("order_year", T.IntegerType()), T.StructField("order_month", T.IntegerType()),
        T.StructField("rows_after", T.LongType())]
_PLACE = [T.StructField("load", T.IntegerType()), T.StructField("attempt", T.StringType())]


def same_month(a: DataFrame, b: DataFrame):
    """Join condition on year and month; rows without a date form a month of their own."""
    return a["order_year"].eqNullSafe(b["order_year"]) & a["order_month"].eqNullSafe(b["order_month"])


class MonthTable:
    """``schema`` holds the table's columns, ``order_year`` and ``order_month`` among them; ``counts`` names
    the numbers that each load reports for a month."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, counts: tuple[str, ...] = ()):
        self.spark, self.root, self.schema, self.counts = spark, root.rstrip("/"), schema, counts

    def _log(self) -> DataFrame | None:
        fields = _LOG + [T.StructField(c, T.LongType()) for c in self.counts] + _PLACE
        try:
            return self.spark.read.schema(T.StructType(fields)).parquet(f"{self.root}/log")
        except AnalysisException:
            return None

    def months(self) -> dict[tuple, Row]:
        """The log row that each month is read by, one small row for each month."""
        log = self._log()
        rows = [] if log is None else log.collect()
        return {(r["order_year"], r["order_month"]): r for r in sorted(rows, key=lambda r: r["load"])}

    def read(self, months=None) -> DataFrame:
        """The current rows, of all months or of some (pairs of year and month)."""
        def folder(name, value):
            return f"{name}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"

        paths = [f"{self.root}/data/attempt={r['attempt']}/{folder('order_year', y)}/{folder('order_month', m)}"
                 for (y, m), r in self.months().items() if r["rows_after"] and (months is None or (y, m) in months)]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        schema = T.StructType(self.schema.fields + _PLACE[1:])
        return self.spark.read.schema(schema).option("basePath", f"{self.root}/data").parquet(*paths).select(*self.schema.names)

    def replace(self, rows: DataFrame, report: DataFrame) -> None:
        """Replace the months that ``report`` names (one row each, with the counts) by ``rows``."""
        load = max((r["load"] for r in self.months().values()), default=-1) + 1
        attempt = uuid.uuid4().hex
        data = f"{self.root}/data/attempt={attempt}"
        rows.select(*self.schema.names).hint("rebalance", *MONTH).write.partitionBy(*MONTH).parquet(data)
        written = self.spark.read.schema(self.schema).parquet(data).groupBy(*MONTH).agg(F.count("*").alias("n"))
        (report.join(written, same_month(report, written), "left")
         .select(report["order_year"], report["order_month"], F.coalesce("n", F.lit(0)).alias("rows_after"), *self.counts)
         .coalesce(1).write.parquet(f"{self.root}/log/load={load}/attempt={attempt}"))

    def last_report(self) -> DataFrame:
        """What the last load reported, month by month."""
        log = self._log()
        last = log.agg(F.max("load")).first()[0]
        return log.where(F.col("load") == last).select(*MONTH, *self.counts, "rows_after")
