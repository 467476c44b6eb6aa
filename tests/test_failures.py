"""What stays right when a job fails, stops half-way, or meets data that comes late."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.functions.columns import normalize_timestamp
from martkit.functions.conversion import convert_text
from martkit.plans import builds
from martkit.sources.sinks import write_table
from martkit.streaming.validation import current_tables, orders_quarantine_stream


def test_a_failing_rebuild_leaves_the_old_table(spark, out_dir):
    path = os.path.join(out_dir, "mart")
    write_table(spark.range(5), path)
    broken = spark.range(9).withColumn("id", F.when(F.col("id") == 7, F.raise_error(F.lit("bad row")).cast("long")).otherwise(F.col("id")))
    with pytest.raises(Exception, match="bad row"):
        write_table(broken, path)
    assert spark.read.parquet(path).count() == 5
    write_table(spark.range(6), path)
    assert spark.read.parquet(path).count() == 6


def test_an_attempt_without_its_commit_row_is_not_read(spark, sf001, out_dir):
    before = orders_quarantine_stream(spark, sf001, out_dir).count()
    assert before > 0
    clean = spark.read.parquet(f"{out_dir}/clean")
    # Made up for the test: what a run leaves that stopped before its second table.
    clean.limit(10).withColumn("attempt", F.lit("0")).write.mode("append").partitionBy("batch_id", "attempt").parquet(f"{out_dir}/clean")
    found_clean, found_quarantine = current_tables(spark, out_dir)
    assert (found_clean.count(), found_quarantine.count()) == (clean.count(), before)


def test_runs_without_an_output_root_register_nothing(spark, sf001, out_dir):
    builds.dim_products_build(spark, sf001, out_dir)

    def location():
        rows = spark.sql("DESCRIBE TABLE EXTENDED transformed_data.dim_products").collect()
        return next(r.data_type for r in rows if r.col_name == "Location")

    before = location()
    assert out_dir in before
    builds.dim_products_build(spark, sf001)
    assert location() == before


def test_text_with_a_line_break_does_not_convert(spark):
    texts = {"INT": "42", "BIGINT": "42", "DECIMAL(10,2)": "4.20", "DATE": "2024-01-31", "DOUBLE": "1.5", "BOOLEAN": "true",
             "TIMESTAMP": "2024-01-31 10:00:00"}
    for target, text in texts.items():
        rows = spark.createDataFrame([(text,), (text + "\n",)], "t string").select(convert_text("t", target).alias("v")).collect()
        assert rows[0].v is not None and rows[1].v is None, target


def test_timestamps_do_not_depend_on_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    df = spark.createDataFrame([("2024-03-10 02:30:00",), ("2024-03-10 02:30:00.5",), ("2024-03-10",), (None,)], "t string")
    try:
        for name in ("America/New_York", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", name)
            found = [r.v for r in df.select(normalize_timestamp("t", T.StringType()).alias("v")).collect()]
            assert found == [dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 3, 10, 2, 30, 0, 500_000), None, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
