"""Gold layer: the ride fact, the history dimensions, lookup dimensions, calendar."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestar.functions.rides import (
    date_key,
    fare_per_mile,
    is_cancelled,
    is_completed,
    minutes_between,
    ride_event_ts,
    utc_date,
    utc_hour,
)
from ridestar.operators.history import scd2_history
from ridestar.operators.layout import publish, read_current
from ridestar.operators.latest import arrival_order, latest_per_key, row_fingerprint
from ridestar.plans.silver import silver_rides_enrich
from ridestar.schema import (
    DRIVER_DIM,
    FACT_COLUMNS,
    FACT_EXTRA_COLUMNS,
    LOOKUPS,
    PASSENGER_DIM,
    STAGING_COLUMNS,
    VEHICLE_DIM,
)
from ridestar.plans.sql_builders import half_up as _half_up, silver_ctes as _silver_ctes
from ridestar.session import saved
from ridestar.sources.lookups import lookup_labels, read_lookup

# Calendar bounds of the date dimension.
CALENDAR_START = "2024-01-01"
CALENDAR_END = "2027-12-31"


def fact_order() -> list:
    """Which observation of a ride wins: latest event time, then latest
    arrival, then a hash of the delivered values, so the choice is repeatable
    and doesn't depend on labels that may arrive late."""
    return [F.col("ride_event_ts").desc()] + arrival_order() + [F.col("_fp").desc()]


# What orders a stored fact row against later observations of its ride.
ARRIVAL_COLUMNS = ["source", "kafka_timestamp", "partition", "offset", "_fp"]


def fingerprint(silver: DataFrame) -> Column:
    """The hash of silver rows' delivered values, which saved rows have already."""
    return F.col("_fp") if "_fp" in silver.columns else row_fingerprint(STAGING_COLUMNS)


def timed_observations(silver: DataFrame) -> DataFrame:
    """Silver rows that name a ride and a time, with their event time and their hash ``_fp``."""
    return silver.withColumn("ride_event_ts", ride_event_ts()).where(
        F.col("ride_id").isNotNull() & F.col("ride_event_ts").isNotNull()
    ).withColumn("_fp", fingerprint(silver))


def latest_observations(silver: DataFrame) -> DataFrame:
    """One silver row per ride id, the one with the greatest event time, and its hash ``_fp``."""
    return latest_per_key(timed_observations(silver), ["ride_id"], fact_order())


def fact_columns(latest: DataFrame, also: list[str] | None = None) -> DataFrame:
    """Derive the fact's columns from timed silver rows; ``also`` names columns to keep beside them."""
    booking_date = utc_date("booking_timestamp")
    out = latest.withColumns(
        {
            "ride_status_name": F.col("ride_status"),
            "payment_method_name": F.col("payment_method"),
            "cancellation_reason_name": F.col("cancellation_reason"),
            "booking_date": booking_date,
            "booking_date_key": date_key(booking_date),
            "pickup_date_key": date_key(utc_date("pickup_timestamp")),
            "booking_hour": utc_hour("booking_timestamp"),
            "wait_minutes": minutes_between("booking_timestamp", "pickup_timestamp"),
            "actual_ride_minutes": minutes_between("pickup_timestamp", "dropoff_timestamp"),
            "fare_per_mile": fare_per_mile(),
            "is_completed": is_completed("ride_status"),
            "is_cancelled": is_cancelled("ride_status"),
        }
    )
    return out.select(*FACT_COLUMNS, *(also or []))


def fact_from_silver(silver: DataFrame, also: list[str] | None = None) -> DataFrame:
    """The ride fact: latest state of every ride, from silver observations."""
    return fact_columns(latest_observations(silver), also)


def fact_rides_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold ride fact computed in one batch from the sources.

    The incremental pipeline (:mod:`ridestar.streaming.refresh`) maintains the
    same table by upserts; both share :func:`fact_from_silver`.
    """
    return fact_from_silver(silver_rides_enrich(spark, source_dir))


def saved_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ride fact built once, for jobs that go over it several times, as the fitting of a model does."""
    return saved(fact_rides_upsert(spark, source_dir), "fact")


# Stored layout of the fact: rows ordered by these columns.
FACT_CLUSTERING = ["booking_date", "pickup_city_id"]


def recluster(spark: SparkSession, table_root: str, files: int | None = None) -> DataFrame:
    """Rewrite the stored fact ordered by booking date then pickup city.

    The rewrite is a new version of the table; it becomes current atomically
    when complete. Rows and values are unchanged.
    """
    current = read_current(spark, table_root)
    if current is None:
        raise FileNotFoundError(f"no committed fact under {table_root}")
    version = publish(current, table_root, cluster_by=FACT_CLUSTERING, files=files)
    return spark.read.parquet(f"{table_root}/v={version}")


def fact_with_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact plus the winning observation's pickup and dropoff zone codes."""
    return fact_from_silver(silver_rides_enrich(spark, source_dir), FACT_EXTRA_COLUMNS)


# ---------------------------------------------------------------- dimensions

def _observations(silver: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    return silver.select(
        key, *attrs, F.col("booking_timestamp").alias("effective_ts"),
        "source", "kafka_timestamp", "partition", "offset",
        fingerprint(silver).alias("_fp"),
    )


def history_dimension(silver: DataFrame, spec: tuple[str, list[str], list[str]]) -> DataFrame:
    """Version table of one entity from silver observations."""
    key, tracked, untracked = spec
    obs = _observations(silver, key, tracked + untracked)
    order = arrival_order() + [F.col("_fp").desc()]
    return scd2_history(obs, key, tracked, untracked, order)


def dim_driver_from_silver(silver: DataFrame) -> DataFrame:
    return history_dimension(silver, DRIVER_DIM)


def dim_passenger_from_silver(silver: DataFrame) -> DataFrame:
    return history_dimension(silver, PASSENGER_DIM)


def dim_vehicle_from_silver(silver: DataFrame) -> DataFrame:
    return history_dimension(silver, VEHICLE_DIM)


def dim_driver_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Driver versions: name, phone and licence tracked; rating changes in place."""
    return dim_driver_from_silver(silver_rides_enrich(spark, source_dir))


def dim_passenger_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passenger versions: name, e-mail and phone tracked."""
    return dim_passenger_from_silver(silver_rides_enrich(spark, source_dir))


def dim_vehicle_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vehicle versions: type, make, model, colour and plate tracked."""
    return dim_vehicle_from_silver(silver_rides_enrich(spark, source_dir))


# ------------------------------------------------------- lookup dimensions

# Reference SQL of the lookup dimensions (the smallest label of a repeated id).
DIM_CITY_SQL = """
SELECT CAST(city_id AS INTEGER) AS city_id, min(city) AS city_name
FROM map_cities WHERE city_id IS NOT NULL GROUP BY 1
"""
DIM_PAYMENT_METHOD_SQL = """
SELECT CAST(payment_method_id AS INTEGER) AS payment_method_id, min(payment_method) AS payment_method_name
FROM map_payment_methods WHERE payment_method_id IS NOT NULL GROUP BY 1
"""
DIM_RIDE_STATUS_SQL = """
SELECT CAST(ride_status_id AS INTEGER) AS ride_status_id, min(ride_status) AS ride_status_name
FROM map_ride_statuses WHERE ride_status_id IS NOT NULL GROUP BY 1
"""
DIM_CANCELLATION_REASON_SQL = """
SELECT CAST(cancellation_reason_id AS INTEGER) AS cancellation_reason_id,
       min(cancellation_reason) AS cancellation_reason_name
FROM map_cancellation_reasons WHERE cancellation_reason_id IS NOT NULL GROUP BY 1
"""


def lookup_dimension(lookup: DataFrame, table: str, id_name: str, label_name: str) -> DataFrame:
    """One row per non-NULL id, cast to int, with its label unchanged."""
    return lookup_labels(lookup, table).select(
        F.col("id").alias(id_name), F.col("label").alias(label_name)
    )


def _lookup_dim(spark: SparkSession, source_dir: str, table: str, name: str) -> DataFrame:
    _, id_col, _ = LOOKUPS[table]
    return lookup_dimension(read_lookup(spark, source_dir, table), table, id_col, f"{name}_name")


def dim_city(spark: SparkSession, source_dir: str) -> DataFrame:
    return _lookup_dim(spark, source_dir, "map_cities", "city")


def dim_payment_method(spark: SparkSession, source_dir: str) -> DataFrame:
    return _lookup_dim(spark, source_dir, "map_payment_methods", "payment_method")


def dim_ride_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return _lookup_dim(spark, source_dir, "map_ride_statuses", "ride_status")


def dim_cancellation_reason(spark: SparkSession, source_dir: str) -> DataFrame:
    return _lookup_dim(spark, source_dir, "map_cancellation_reasons", "cancellation_reason")


# ----------------------------------------------------------------- calendar

def dim_date(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included.

    Sunday is day 1 of the week, weeks start on Monday, week numbers are ISO.
    The table's size is fixed by its bounds, not by the data.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"),
                             F.expr("INTERVAL 1 DAY"))).alias("calendar_date")
    )
    d = F.col("calendar_date")
    return days.select(
        date_key(d).alias("date_key"),
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofweek(d).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.weekofyear(d).alias("week_of_year"),
        F.to_date(F.date_trunc("week", d)).alias("week_start_date"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    )


# ------------------------------------------------------------ reference SQL

def _fact_sql(zones: bool = False) -> str:
    completed = "('completed', 'complete', 'finished')"
    cancelled = "('cancelled', 'canceled')"
    status = "lower(trim(ride_status, ' '))"
    return f"""
WITH {_silver_ctes()}, ranked AS (
  SELECT *, coalesce(dropoff_timestamp, pickup_timestamp, booking_timestamp) AS ride_event_ts,
         row_number() OVER (PARTITION BY ride_id ORDER BY
           coalesce(dropoff_timestamp, pickup_timestamp, booking_timestamp) DESC,
           CASE WHEN source = 'live' THEN 1 ELSE 0 END DESC,
           kafka_timestamp DESC NULLS LAST, partition DESC NULLS LAST, "offset" DESC NULLS LAST) AS rn
  FROM silver WHERE ride_id IS NOT NULL
    AND coalesce(dropoff_timestamp, pickup_timestamp, booking_timestamp) IS NOT NULL
)
SELECT ride_id, confirmation_number, passenger_id, driver_id, vehicle_id,
  vehicle_type_id, vehicle_make_id, payment_method_id, ride_status_id, cancellation_reason_id,
  pickup_city_id, dropoff_city_id,
  CAST(strftime(CAST(booking_timestamp AS DATE), '%Y%m%d') AS INTEGER) AS booking_date_key,
  CAST(strftime(CAST(pickup_timestamp AS DATE), '%Y%m%d') AS INTEGER) AS pickup_date_key,
  ride_status AS ride_status_name, payment_method AS payment_method_name,
  cancellation_reason AS cancellation_reason_name, vehicle_type, vehicle_make,
  pickup_city_name, dropoff_city_name, booking_timestamp, pickup_timestamp, dropoff_timestamp,
  CAST(booking_timestamp AS DATE) AS booking_date, CAST(hour(booking_timestamp) AS INTEGER) AS booking_hour,
  pickup_latitude, pickup_longitude, dropoff_latitude, dropoff_longitude, distance_miles, duration_minutes,
  base_fare, distance_fare, time_fare, subtotal, tip_amount, total_fare, surge_multiplier, rating, driver_rating,
  {_half_up("(floor(epoch(pickup_timestamp)) - floor(epoch(booking_timestamp))) / 60.0", 2)} AS wait_minutes,
  {_half_up("(floor(epoch(dropoff_timestamp)) - floor(epoch(pickup_timestamp))) / 60.0", 2)} AS actual_ride_minutes,
  CASE WHEN distance_miles > 0 THEN total_fare / distance_miles END AS fare_per_mile,
  CASE WHEN ride_status IS NOT NULL THEN {status} IN {completed} END AS is_completed,
  CASE WHEN ride_status IS NOT NULL THEN {status} IN {cancelled} END AS is_cancelled,
  ride_event_ts{", pickup_location_id, dropoff_location_id" if zones else ""}
FROM ranked WHERE rn = 1
"""


# Reference SQL of the ride fact over the source tables (the session time zone must be UTC).
FACT_RIDES_SQL = _fact_sql()
# The same, plus the winning observation's zone codes.
FACT_WITH_ZONES_SQL = _fact_sql(zones=True)


def _history_sql(spec: tuple[str, list[str], list[str]]) -> str:
    key, tracked, untracked = spec
    attrs = tracked + untracked
    changed = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in tracked)
    last = ", ".join(f"arg_max({c}, effective_ts) AS {c}" for c in attrs)
    return f"""
WITH {_silver_ctes()},
obs AS (
  SELECT {key}, {", ".join(attrs)}, booking_timestamp AS effective_ts,
    row_number() OVER (PARTITION BY {key}, booking_timestamp ORDER BY
      CASE WHEN source = 'live' THEN 1 ELSE 0 END DESC, kafka_timestamp DESC NULLS LAST,
      partition DESC NULLS LAST, "offset" DESC NULLS LAST) AS rn
  FROM silver WHERE {key} IS NOT NULL AND booking_timestamp IS NOT NULL
), flagged AS (
  SELECT *, CASE WHEN lag(effective_ts) OVER w IS NULL OR {changed} THEN 1 ELSE 0 END AS chg
  FROM obs WHERE rn = 1 WINDOW w AS (PARTITION BY {key} ORDER BY effective_ts)
), numbered AS (
  SELECT *, sum(chg) OVER (PARTITION BY {key} ORDER BY effective_ts ROWS UNBOUNDED PRECEDING) AS ver
  FROM flagged
), versions AS (
  SELECT {key}, ver, min(effective_ts) AS start_at, {last}, max(effective_ts) AS effective_ts
  FROM numbered GROUP BY {key}, ver
)
SELECT {key}, {", ".join(attrs)}, effective_ts, start_at AS __START_AT,
  lead(start_at) OVER (PARTITION BY {key} ORDER BY start_at) AS __END_AT
FROM versions
"""


# Reference SQL of the three history dimensions.
DIM_DRIVER_HISTORY_SQL = _history_sql(DRIVER_DIM)
DIM_PASSENGER_HISTORY_SQL = _history_sql(PASSENGER_DIM)
DIM_VEHICLE_HISTORY_SQL = _history_sql(VEHICLE_DIM)
