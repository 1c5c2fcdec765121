"""Column expressions derived from a ride record.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
Dates and hours are computed from epoch seconds, which makes them UTC no
matter what time zone the session renders timestamps in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status labels (after trimming spaces and lower-casing) that mean the ride
# finished, and that it was cancelled.
COMPLETED_LABELS = ["completed", "complete", "finished"]
CANCELLED_LABELS = ["cancelled", "canceled"]

SECONDS_PER_DAY = 86_400


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized_status(label: str | Column) -> Column:
    """Status label with surrounding spaces removed and lower case; tabs stay."""
    return F.lower(F.trim(col_(label)))


def is_completed(label: str | Column = "ride_status_name") -> Column:
    """True for a finished ride; NULL when the label is NULL."""
    return normalized_status(label).isin(COMPLETED_LABELS)


def is_cancelled(label: str | Column = "ride_status_name") -> Column:
    """True for a cancelled ride; NULL when the label is NULL."""
    return normalized_status(label).isin(CANCELLED_LABELS)


def ride_event_ts() -> Column:
    """Sequence time of an observation: first non-NULL of dropoff, pickup, booking."""
    return F.coalesce("dropoff_timestamp", "pickup_timestamp", "booking_timestamp")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_(ts)) / SECONDS_PER_DAY).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """Hour of day (0-23) of an instant in UTC."""
    return F.floor(F.pmod(F.unix_seconds(col_(ts)), F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def date_key(d: str | Column) -> Column:
    """``yyyyMMdd`` integer key of a date."""
    d = col_(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Whole-second difference ``end - start`` in minutes, rounded to 2 places."""
    seconds = F.unix_seconds(col_(end)) - F.unix_seconds(col_(start))
    return F.round(seconds / 60.0, 2)


def fare_per_mile() -> Column:
    """Total fare over distance; NULL unless the distance is positive."""
    return F.when(F.col("distance_miles") > 0, F.col("total_fare") / F.col("distance_miles"))


def money_sum(c: str | Column) -> Column:
    """Sum of money amounts, exact and independent of row order.

    Amounts are summed as decimals and returned as double, so totals (and
    rankings by them) do not depend on how rows were partitioned.
    """
    return F.sum(col_(c).cast("decimal(24,6)")).cast("double")


def exact_avg(c: str | Column, window=None) -> Column:
    """Mean of decimal amounts (fares, minutes, multipliers), computed exactly.

    A double mean can land just below a half-way point (10.204999... for
    10.205), which flips a half-up rounding; a decimal mean does not.
    """
    mean = F.avg(col_(c).cast("decimal(24,6)"))
    return (mean.over(window) if window is not None else mean).cast("double")


def completed(c: str | Column) -> Column:
    """The value for completed rides, NULL otherwise."""
    return F.when(F.col("is_completed"), col_(c))


def count_true(c: str | Column) -> Column:
    """Number of rows where a boolean is true (0 over no rows)."""
    return F.count(F.when(col_(c), F.lit(1)))


def pct(part: str | Column, whole: str | Column) -> Column:
    """``100 x part / whole`` as double; NULL when ``whole`` is 0 or NULL."""
    return 100.0 * col_(part).cast("double") / F.nullif(col_(whole).cast("double"), F.lit(0.0))


def year_month(d: str | Column) -> Column:
    """``yyyy-MM`` of a date."""
    return F.date_format(col_(d), "yyyy-MM")


def week_start(d: str | Column) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(col_(d), F.pmod(F.dayofweek(col_(d)) + 5, F.lit(7)).cast("int"))
