"""Strict conversion of exported text to typed values.

A value converts only when its text has the exact expected shape; it is then cast with
``try_cast``, so an impossible date or time also gives null. Null, empty or all-blank text is
null and does not count as a failure. Surrounding blanks are ignored, except for text columns,
which keep their text (fixed-length ``CHAR`` columns lose their trailing padding).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.functions.types import spark_type

# Shapes of the text accepted for each kind of target type; \z, unlike $, allows no line break after it.
INTEGER_TEXT = r"^-?[0-9]+\z"
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
FLOAT_TEXT = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?\z"
BOOLEAN_TEXT = r"^(?i)(true|false|t|f|y|n|yes|no|1|0)\z"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(raw) -> Column:
    """Null, empty or all-blank text."""
    r = _c(raw)
    return r.isNull() | (F.trim(r) == "")


def round_decimal_text(text: Column, precision: int, scale: int) -> Column:
    """Decimal text rounded half away from zero to ``scale`` places, or null if it does not fit.

    Rounding half away from zero depends only on the first dropped digit, so the text is cut
    after ``scale + 1`` fraction digits before it is cast; no value is rounded twice.
    """
    kept = F.regexp_extract(text, r"^-?[0-9]+(\.[0-9]{0,%d})?" % (scale + 1), 0)
    exact = kept.try_cast(T.DecimalType(38, min(scale + 1, 38)))
    return F.round(exact, scale).try_cast(T.DecimalType(precision, scale))


def convert_text(raw, target: str | None, fixed_char: bool = False) -> Column:
    """Typed value of exported text for lakehouse type ``target`` (see ``functions.types``)."""
    r = _c(raw)
    t = F.trim(r)
    dtype = spark_type(target) if target else T.StringType()
    if isinstance(dtype, T.StringType):
        value = F.rtrim(r) if fixed_char else r
    elif isinstance(dtype, (T.IntegerType, T.LongType)):
        value = F.when(t.rlike(INTEGER_TEXT), t.try_cast(dtype))
    elif isinstance(dtype, T.DecimalType):
        value = F.when(t.rlike(DECIMAL_TEXT), round_decimal_text(t, dtype.precision, dtype.scale))
    elif isinstance(dtype, T.DateType):
        value = F.when(t.rlike(DATE_TEXT), t.try_cast(dtype))
    elif isinstance(dtype, T.TimestampNTZType):
        value = F.when(t.rlike(TIMESTAMP_TEXT), t.try_cast(dtype))
    elif isinstance(dtype, T.DoubleType):
        value = F.when(t.rlike(FLOAT_TEXT), t.try_cast(dtype))
    elif isinstance(dtype, T.BooleanType):
        value = F.when(t.rlike(BOOLEAN_TEXT), t.try_cast(dtype))
    else:
        value = t.try_cast(dtype)
    return F.when(is_blank(r), F.lit(None).cast(dtype)).otherwise(value).cast(dtype)


def conversion_failed(raw, converted) -> Column:
    """True when non-blank text converted to null."""
    return ~is_blank(raw) & _c(converted).isNull()
