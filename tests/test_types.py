import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martkit.functions.conversion import conversion_failed, convert_text
from martkit.functions.types import is_fallback, spark_type, target_type

TYPE_CASES = [  # type name, total digits, fractional digits, expected type, expected fallback flag
    ("varchar", None, None, "STRING", False),
    ("VARCHAR(100)", None, None, "STRING", False),
    ("  Varchar ", None, None, "STRING", False),
    ("BYTEINT", None, None, "INT", False),
    ("DECIMAL(10,2)", None, None, "DECIMAL(10,2)", False),
    ("DECIMAL", 10, 2, "DECIMAL(10,2)", False),
    ("DECIMAL(12)", 10, 2, "DECIMAL(12,0)", False),
    ("DECIMAL", 10, None, "DECIMAL(38,18)", False),
    ("NUMBER", None, None, "DECIMAL(38,18)", False),
    ("numeric(18, 4)", None, None, "DECIMAL(18,4)", False),
    ("TIMESTAMP(6)", None, None, "TIMESTAMP", False),
    ("TIME WITH TIME ZONE", None, None, "STRING", False),
    ("JSON", None, None, "STRING", False),
    ("VARBYTE(64)", None, None, "BINARY", False),
    ("DOUBLE PRECISION", None, None, "DOUBLE", False),
    ("D", 18, 2, "STRING", True),
    ("DA", None, None, "STRING", True),
    ("ST_GEOMETRY", None, None, "STRING", True),
    ("", None, None, "STRING", True),
    (None, None, None, None, None),
]


def test_type_names(spark):
    df = spark.createDataFrame([c[:3] for c in TYPE_CASES], "t string, p int, s int")
    got = df.select(target_type("t", "p", "s").alias("target"), is_fallback("t").alias("fallback")).collect()
    assert [(r["target"], r["fallback"]) for r in got] == [(c[3], c[4]) for c in TYPE_CASES]
    for c in TYPE_CASES:
        if c[3] is not None:
            spark_type(c[3])


CONVERSIONS = [  # target type, fixed char, text, expected value, expected failure
    ("BIGINT", False, " 42 ", 42, False),
    ("BIGINT", False, "-7", -7, False),
    ("BIGINT", False, "42 x", None, True),
    ("BIGINT", False, "   ", None, False),
    ("BIGINT", False, None, None, False),
    ("DECIMAL(10,2)", False, "12.345", Decimal("12.35"), False),
    ("DECIMAL(10,2)", False, "-12.345", Decimal("-12.35"), False),
    ("DECIMAL(10,2)", False, "12.3449", Decimal("12.34"), False),
    ("DECIMAL(10,2)", False, "0.0049999999999999999999", Decimal("0.00"), False),
    ("DECIMAL(10,2)", False, "  7.5", Decimal("7.50"), False),
    ("DECIMAL(10,2)", False, "12,50", None, True),
    ("DECIMAL(10,2)", False, "?", None, True),
    ("DECIMAL(10,2)", False, "12.", None, True),
    ("DECIMAL(10,2)", False, "99999999.99", Decimal("99999999.99"), False),
    ("DECIMAL(10,2)", False, "99999999.995", None, True),
    ("DECIMAL(10,2)", False, "123456789.00", None, True),
    ("DATE", False, "2024-02-29", dt.date(2024, 2, 29), False),
    ("DATE", False, "2023-02-29", None, True),
    ("DATE", False, "29/02/2024", None, True),
    ("DATE", False, "", None, False),
    ("TIMESTAMP", False, "2024-01-02 03:04:05", dt.datetime(2024, 1, 2, 3, 4, 5), False),
    ("TIMESTAMP", False, "2024-01-02 03:04:05.123456", dt.datetime(2024, 1, 2, 3, 4, 5, 123456), False),
    ("TIMESTAMP", False, "2024-01-02T03:04:05", None, True),
    ("TIMESTAMP", False, "2024-01-02 25:04:05", None, True),
    ("TIMESTAMP", False, "2024-01-02 03:04:05.1234567", None, True),
    ("STRING", True, "shipped      ", "shipped", False),
    ("STRING", True, "  shipped  ", "  shipped", False),
    ("STRING", False, " as is ", " as is ", False),
    ("STRING", True, "     ", None, False),
]


@pytest.mark.parametrize("case", CONVERSIONS, ids=[f"{c[0]}:{c[2]!r}" for c in CONVERSIONS])
def test_text_conversion(spark, case):
    target, fixed, text, value, failed = case
    df = spark.createDataFrame([(text,)], "raw string")
    converted = convert_text("raw", target, fixed)
    r = df.select(converted.alias("v"), conversion_failed(F.col("raw"), converted).alias("f")).first()
    assert (r["v"], r["f"]) == (value, failed)
