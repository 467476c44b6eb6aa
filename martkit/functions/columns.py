"""Business rules as Spark column expressions.

Each function returns a :class:`~pyspark.sql.Column` built from built-in functions, so the rules
stay inside whole-stage code generation and can be used in any ``select``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Accepted order statuses.
ORDER_STATUSES = ("pending", "processing", "shipped", "delivered", "cancelled")
# Customer value segments, from highest to none.
CUSTOMER_SEGMENTS = ("High Value", "Medium Value", "Low Value", "No Orders")
# Product price tiers.
PRICE_TIERS = ("Premium", "Standard", "Basic")
# Email shape checked on staged customers. Spark's regex ``$`` also matches before a final line
# break, so the whole-string anchor ``\z`` is used for the end.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"
# Timestamp text of the legacy side, with an optional fraction of up to six digits.
LEGACY_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def customer_segment(value, high=1000, medium=500) -> Column:
    """Value segment of a lifetime value.

    Above ``high``: 'High Value'; ``medium`` to ``high`` inclusive: 'Medium Value'; above 0:
    'Low Value'; otherwise, null included: 'No Orders'.
    """
    v = _col(value)
    return (F.when(v > high, "High Value")
            .when(v >= medium, "Medium Value")
            .when(v > 0, "Low Value")
            .otherwise("No Orders"))


def price_tier(price, premium=100, standard=50) -> Column:
    """Price tier: above ``premium`` 'Premium', above ``standard`` 'Standard', else 'Basic'."""
    p = _col(price)
    return F.when(p > premium, "Premium").when(p > standard, "Standard").otherwise("Basic")


def valid_order_total(status, total) -> Column:
    """Total that counts for revenue: 0.00 for a status of exactly 'cancelled', else the total.

    A null status keeps the total. The result keeps the total's decimal type.
    """
    t = _col(total)
    return F.when(_col(status) == "cancelled", F.lit(0)).otherwise(t).cast(T.DecimalType(10, 2))


def tenure_days(first, last) -> Column:
    """Days from the first to the last date; 0 for one day, null if either is null."""
    return F.datediff(_col(last), _col(first))


def date_parts(date, prefix: str = "order") -> list[Column]:
    """Calendar year, month and day of a date as integers, named ``<prefix>_year`` etc."""
    d = _col(date)
    return [F.year(d).alias(f"{prefix}_year"), F.month(d).alias(f"{prefix}_month"),
            F.dayofmonth(d).alias(f"{prefix}_day")]


def fill_null(column, default) -> Column:
    """Replace null by ``default``; the default is required."""
    return F.coalesce(_col(column), F.lit(default))


def is_valid_email(email) -> Column:
    """True when the whole text is an email address of the checked shape; null for null."""
    return _col(email).rlike(EMAIL_PATTERN)


def normalize_timestamp(column, data_type: T.DataType | None = None) -> Column:
    """Bring a timestamp column to ``timestamp_ntz``.

    Timestamps pass through; text in the legacy layout ``yyyy-MM-dd HH:mm:ss[.ffffff]`` is
    parsed as it stands, in whatever zone the session is, and text that does not fit becomes null.
    """
    c = _col(column)
    if data_type is None or isinstance(data_type, (T.TimestampNTZType,)):
        return c
    if isinstance(data_type, T.TimestampType):
        return c.cast(T.TimestampNTZType())
    return F.when(c.rlike(LEGACY_TIMESTAMP), c.try_cast(T.TimestampNTZType()))


def run_timestamp(run_ts: dt.datetime | str | None) -> Column:
    """The load time stamped on rows: a fixed ``run_ts`` when given, else the query start time."""
    if run_ts is None:
        return F.localtimestamp()
    if isinstance(run_ts, dt.datetime):
        run_ts = run_ts.isoformat(sep=" ")
    # Text to timestamp_ntz involves no time zone, so the stamp does not depend on the session.
    return F.lit(str(run_ts)).cast(T.TimestampNTZType())
