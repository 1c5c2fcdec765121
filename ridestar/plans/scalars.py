"""The scalar function families the flow relies on, applied to real rides.

Each job runs one family of built-in Spark functions over the rides exactly
as the pipeline uses them, and returns one row per input row with the
inputs next to the results, so a reader can audit the behaviour (NULLs,
blanks, bad payloads, boundary values) on delivered data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestar.functions.bands import distance_band, surge_band, time_of_day
from ridestar.functions.rides import (
    date_key,
    fare_per_mile,
    is_cancelled,
    is_completed,
    minutes_between,
    normalized_status,
    utc_date,
    utc_hour,
)
from ridestar.plans.bronze import history_rows
from ridestar.plans.gold import dim_date, fact_rides_upsert
from ridestar.schema import RIDE_SCHEMA
from ridestar.sources.lookups import read_lookup
from ridestar.sources.stream import payload_fields, read_event_log, topic_path, typed


def fn_string(spark: SparkSession, source_dir: str) -> DataFrame:
    """``lower`` and ``trim`` on every delivered status label, with the flags they drive."""
    labels = read_lookup(spark, source_dir, "map_ride_statuses")
    return labels.select(
        F.col("ride_status_id").cast("int").alias("ride_status_id"), "ride_status",
        normalized_status("ride_status").alias("normalized"),
        is_completed("ride_status").alias("is_completed"),
        is_cancelled("ride_status").alias("is_cancelled"),
    )


def fn_cast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Casts of the flow: message key bytes to text, lookup ids to int, booking time to date."""
    messages = read_event_log(spark, topic_path(source_dir))
    return messages.select(
        "partition", "offset",
        F.col("key").cast("string").alias("event_key"),
        F.col("partition").cast("bigint").alias("partition_long"),
        F.col("offset").try_cast("int").alias("offset_int"),
        F.col("timestamp").alias("kafka_timestamp"),
        utc_date("timestamp").alias("kafka_date"),
    )


def fn_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """``from_json`` of every payload; a field whose JSON value is of another kind than the ride schema's is NULL."""
    messages = read_event_log(spark, topic_path(source_dir))
    # Unpacked by a generator, so that each payload is parsed once.
    parsed = messages.select(F.inline(F.array(F.struct("partition", "offset", payload_fields(F.col("value")).alias("r")))))
    shown = ("ride_id", "ride_status_id", "total_fare", "booking_timestamp")
    return parsed.select("partition", "offset", *[typed(RIDE_SCHEMA[c], F.col("r")[c]).alias(c) for c in shown],
                         F.col("r").isNull().alias("payload_missing"))


def fn_date_format(spark: SparkSession, source_dir: str) -> DataFrame:
    """``date_format`` patterns of the calendar and fact: yyyyMMdd, MMMM, yyyy-MM, EEEE."""
    rides = history_rows(spark, source_dir).where(F.col("booking_timestamp").isNotNull())
    d = utc_date("booking_timestamp")
    return rides.select(
        "ride_id", "booking_timestamp", d.alias("booking_date"),
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_key"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.date_format(d, "EEEE").alias("day_name"),
    )


def fn_date_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date parts of booking times: year, quarter, month, day, weekday, ISO week, hour."""
    rides = history_rows(spark, source_dir).where(F.col("booking_timestamp").isNotNull())
    d = utc_date("booking_timestamp")
    return rides.select(
        "ride_id", "booking_timestamp",
        F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        F.dayofmonth(d).alias("day_of_month"), F.dayofweek(d).alias("day_of_week"),
        F.weekofyear(d).alias("week_of_year"), utc_hour("booking_timestamp").alias("hour"),
    )


def fn_date_convert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date conversions: UTC date of an instant, Monday week start, epoch seconds, minutes."""
    rides = history_rows(spark, source_dir)
    d = utc_date("booking_timestamp")
    return rides.select(
        "ride_id", "booking_timestamp", "pickup_timestamp",
        d.alias("booking_date"),
        F.to_date(F.date_trunc("week", d)).alias("week_start_date"),
        F.unix_seconds("booking_timestamp").alias("booking_epoch_seconds"),
        minutes_between("booking_timestamp", "pickup_timestamp").alias("wait_minutes"),
    )


def fn_array(spark: SparkSession, source_dir: str) -> DataFrame:
    """``sequence`` over dates: the calendar days spanned by each month of bookings."""
    rides = history_rows(spark, source_dir).where(F.col("booking_timestamp").isNotNull())
    months = rides.select(F.trunc(utc_date("booking_timestamp"), "month").alias("month_start")).distinct()
    days = F.sequence("month_start", F.last_day("month_start"), F.expr("INTERVAL 1 DAY"))
    return months.select("month_start", F.size(days).alias("days"),
                         F.element_at(days, -1).alias("month_end"))


def fn_math(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arithmetic and rounding of the fact: fare per mile, minutes, rounded money."""
    fact = fact_rides_upsert(spark, source_dir)
    return fact.select(
        "ride_id", "total_fare", "distance_miles", "subtotal", "tip_amount",
        fare_per_mile().alias("fare_per_mile"),
        F.round(fare_per_mile(), 2).alias("fare_per_mile_2"),
        (F.col("total_fare") - F.col("subtotal")).alias("extras"),
        (-F.col("tip_amount")).alias("negated_tip"),
        F.round(F.col("total_fare") * 1.0 / 3, 3).alias("third_of_fare_3"),
    )


def fn_width_bucket(spark: SparkSession, source_dir: str) -> DataFrame:
    """``width_bucket`` of pickup coordinates over the whole data's bounding box."""
    fact = fact_rides_upsert(spark, source_dir).where(
        F.col("pickup_latitude").isNotNull() & F.col("pickup_longitude").isNotNull())
    box = fact.agg(F.min("pickup_longitude").alias("lo"), F.max("pickup_longitude").alias("hi"),
                   F.min("pickup_latitude").alias("la"), F.max("pickup_latitude").alias("lb"))
    lo, hi = box.select("lo").scalar(), box.select("hi").scalar()
    la, lb = box.select("la").scalar(), box.select("lb").scalar()
    return fact.select(
        "ride_id", "pickup_longitude", "pickup_latitude",
        F.width_bucket("pickup_longitude", lo, hi, F.lit(14)).alias("lon_bin"),
        F.width_bucket("pickup_latitude", la, lb, F.lit(10)).alias("lat_bin"),
    )


def fn_conditional(spark: SparkSession, source_dir: str) -> DataFrame:
    """CASE chains, coalesce, nullif, IN, BETWEEN and NULL tests of the dashboards."""
    fact = fact_rides_upsert(spark, source_dir)
    cal = dim_date(spark).select("date_key", "is_weekend")
    return fact.join(F.broadcast(cal), fact.booking_date_key == cal.date_key, "left").select(
        "ride_id", "booking_hour", "distance_miles", "surge_multiplier",
        time_of_day().alias("time_of_day"), distance_band().alias("distance_band"),
        surge_band().alias("surge_band"),
        F.coalesce("cancellation_reason_name", F.lit("Not cancelled")).alias("cancellation_reason_name"),
        F.nullif(F.col("distance_miles"), F.lit(0.0)).alias("distance_or_null"),
        F.col("booking_hour").between(5, 9).alias("morning"),
        F.col("ride_status_id").isin(1, 2, 3).alias("open_status"),
        F.col("pickup_timestamp").isNull().alias("no_pickup"),
        "is_weekend",
        date_key("booking_date").alias("booking_date_key"),
    )

