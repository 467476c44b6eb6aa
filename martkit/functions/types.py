"""Legacy column type names mapped to lakehouse types, as column expressions.

The type name is trimmed and upper-cased, and a trailing argument list such as ``(100)`` or
``(10,2)`` is set aside. The remaining name must match exactly; anything else falls back to
``STRING`` and is flagged, so a migration can list what it could not type precisely.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Exact legacy type names and the lakehouse type each maps to.
TYPE_MAP = {
    "VARCHAR": "STRING", "CHAR": "STRING", "CHARACTER": "STRING", "CLOB": "STRING",
    "LONG VARCHAR": "STRING", "TIME": "STRING", "TIME WITH TIME ZONE": "STRING",
    "INTERVAL DAY TO SECOND": "STRING", "INTERVAL YEAR TO MONTH": "STRING",
    "XML": "STRING", "JSON": "STRING",
    "INTEGER": "INT", "INT": "INT", "SMALLINT": "INT", "BYTEINT": "INT",
    "BIGINT": "BIGINT",
    "FLOAT": "DOUBLE", "REAL": "DOUBLE", "DOUBLE PRECISION": "DOUBLE",
    "DATE": "DATE",
    "TIMESTAMP": "TIMESTAMP", "TIMESTAMP WITH TIME ZONE": "TIMESTAMP",
    "BLOB": "BINARY", "BYTE": "BINARY", "VARBYTE": "BINARY",
    "BOOLEAN": "BOOLEAN",
}
# Names of exact decimal types, whose precision and scale come from the arguments or digits.
DECIMAL_NAMES = ("DECIMAL", "NUMERIC", "NUMBER")
# Precision and scale when neither the name nor the dictionary gives them.
DEFAULT_PRECISION, DEFAULT_SCALE = 38, 18
# Names of fixed-length text types, whose trailing blanks are padding.
FIXED_CHAR_NAMES = ("CHAR", "CHARACTER")


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def type_base(column_type) -> Column:
    """Trimmed, upper-cased type name without its trailing argument list."""
    t = F.upper(F.trim(_c(column_type)))
    return F.trim(F.regexp_replace(t, r"\([^()]*\)\s*$", ""))


def type_args(column_type) -> Column:
    """Text inside the trailing argument list, or the empty string."""
    return F.regexp_extract(F.upper(F.trim(_c(column_type))), r"\(([^()]*)\)\s*$", 1)


def target_type(column_type, total_digits=None, fractional_digits=None) -> Column:
    """Lakehouse type name for a legacy type name (null for null)."""
    base = type_base(column_type)
    args = type_args(column_type)
    p_arg = F.trim(F.split(args, ",").getItem(0)).try_cast("int")
    s_text = F.when(F.size(F.split(args, ",")) > 1, F.trim(F.split(args, ",").getItem(1)))
    s_arg = F.coalesce(s_text.try_cast("int"), F.when(s_text.isNull(), F.lit(0)))
    td = _c(total_digits) if total_digits is not None else F.lit(None).cast("int")
    fd = _c(fractional_digits) if fractional_digits is not None else F.lit(None).cast("int")
    precision = (F.when(p_arg.isNotNull() & s_arg.isNotNull(), p_arg)
                 .when(td.isNotNull() & fd.isNotNull(), td).otherwise(F.lit(DEFAULT_PRECISION)))
    scale = (F.when(p_arg.isNotNull() & s_arg.isNotNull(), s_arg)
             .when(td.isNotNull() & fd.isNotNull(), fd).otherwise(F.lit(DEFAULT_SCALE)))
    decimal = F.format_string("DECIMAL(%d,%d)", precision, scale)
    mapping = F.create_map(*[F.lit(x) for kv in TYPE_MAP.items() for x in kv])
    exact = F.try_element_at(mapping, base)
    return (F.when(_c(column_type).isNull(), F.lit(None).cast("string"))
            .when(base.isin(list(DECIMAL_NAMES)), decimal)
            .otherwise(F.coalesce(exact, F.lit("STRING"))))


def is_fallback(column_type) -> Column:
    """True when the type name matched no known name and only fell back to STRING; null for null."""
    base = type_base(column_type)
    known = base.isin(list(TYPE_MAP) + list(DECIMAL_NAMES))
    return F.when(_c(column_type).isNull(), F.lit(None).cast("boolean")).otherwise(~known)


def is_fixed_char(column_type) -> Column:
    """True for fixed-length text types (``CHAR(n)``, ``CHARACTER``)."""
    return type_base(column_type).isin(list(FIXED_CHAR_NAMES))


def spark_type(name: str | None) -> T.DataType | None:
    """The Spark type for a lakehouse type name produced by :func:`target_type`."""
    if name is None:
        return None
    simple = {"STRING": T.StringType(), "INT": T.IntegerType(), "BIGINT": T.LongType(),
              "DOUBLE": T.DoubleType(), "DATE": T.DateType(), "TIMESTAMP": T.TimestampNTZType(),
              "BINARY": T.BinaryType(), "BOOLEAN": T.BooleanType()}
    if name in simple:
        return simple[name]
    if name.startswith("DECIMAL(") and name.endswith(")"):
        p, s = (int(x) for x in name[len("DECIMAL("):-1].split(","))
        return T.DecimalType(p, s)
    raise ValueError(f"unknown lakehouse type {name!r}")
