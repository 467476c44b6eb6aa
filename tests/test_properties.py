"""Randomized checks of two numeric rules against plain-Python versions."""

from decimal import ROUND_HALF_UP, Decimal

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martkit.functions.conversion import convert_text
from martkit.operators.reconcile import diff_percentage

counts = st.integers(min_value=0, max_value=10**9)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(counts, counts), min_size=50, max_size=200))
def test_percentage_rounds_like_numpy(spark, pairs):
    df = spark.createDataFrame(pairs, "s bigint, t bigint")
    got = [r[0] for r in df.select(diff_percentage(F.col("s"), F.col("t"))).collect()]
    for (s, t), g in zip(pairs, got):
        if s == 0:
            assert g == (0.0 if t == 0 else None)
        else:
            assert g == float(np.round((t - s) / s * 100, 2)), (s, t, g)


decimal_text = st.builds(
    lambda neg, whole, frac: ("-" if neg else "") + whole + ("." + frac if frac else ""),
    st.booleans(), st.text("0123456789", min_size=1, max_size=10), st.text("0123456789", max_size=6))


@settings(max_examples=5, deadline=None)
@given(st.lists(decimal_text, min_size=50, max_size=200))
def test_decimal_text_rounds_half_away_from_zero(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "raw string")
    got = [r[0] for r in df.select(convert_text("raw", "DECIMAL(10,2)")).collect()]
    for text, g in zip(texts, got):
        exact = Decimal(text).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        expected = exact if abs(exact) < Decimal("100000000") else None
        assert g == expected, (text, g, expected)
