"""Approximate and sampled summaries of the fact, and interval reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestar.operators.intervals import overlapping_pairs, union_length
from ridestar.operators.sampling import stratified_sample
from ridestar.plans.gold import fact_rides_upsert, fact_with_zones
from ridestar.functions.rides import utc_date

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def daily_distinct_riders(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct passengers per booking day and city, in fixed memory per group."""
    return (
        fact.where(F.col("passenger_id").isNotNull() & F.col("booking_date").isNotNull())
        .groupBy("booking_date", "pickup_city_id")
        .agg(F.approx_count_distinct("passenger_id", rsd).cast("double").alias("approx_passengers"),
             F.count(F.lit(1)).alias("rides"))
    )


def approx_daily_distinct_riders(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_distinct_riders(fact_rides_upsert(spark, source_dir))


def fare_quantiles(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, p90 and p99 completed fare per city."""
    q = F.percentile_approx("total_fare", [0.5, 0.9, 0.99], accuracy)
    return (
        fact.where(F.col("is_completed") & F.col("total_fare").isNotNull())
        .groupBy("pickup_city_id")
        .agg(F.count(F.lit(1)).alias("completed_rides"), q.alias("_q"))
        .select("pickup_city_id", "completed_rides", F.col("_q")[0].alias("p50"),
                F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def fare_quantiles_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    return fare_quantiles(fact_rides_upsert(spark, source_dir))


def wait_percentiles(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and p90 pickup wait per city and booking hour."""
    q = F.percentile_approx("wait_minutes", [0.5, 0.9], accuracy)
    return (
        fact.where(F.col("wait_minutes").isNotNull())
        .groupBy("pickup_city_id", "booking_hour")
        .agg(F.count(F.lit(1)).alias("rides"), q.alias("_q"))
        .select("pickup_city_id", "booking_hour", "rides",
                F.col("_q")[0].alias("p50_wait"), F.col("_q")[1].alias("p90_wait"))
    )


def wait_time_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return wait_percentiles(fact_rides_upsert(spark, source_dir))


def frequent_zones(fact_zones: DataFrame, support: float = 0.005) -> DataFrame:
    """Pickup zones drawing at least ``support`` of all rides with a zone.

    Counted exactly with a map-side combined aggregation (one row per zone
    and task crosses the network); the total is a scalar subquery.
    """
    rows = fact_zones.where(F.col("pickup_location_id").isNotNull())
    total = rows.agg(F.count(F.lit(1))).scalar()
    return (
        rows.groupBy("pickup_location_id").agg(F.count(F.lit(1)).alias("est_rides"))
        .where(F.col("est_rides") >= F.lit(support) * total)
    )


def frequent_pickup_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    return frequent_zones(fact_with_zones(spark, source_dir))


def city_sample(fact: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A ``fraction`` sample of rides per pickup city, with weights."""
    sampled = stratified_sample(fact, "pickup_city_id", "ride_id", fraction, seed)
    return sampled.select("ride_id", "pickup_city_id", "booking_date", "ride_status_name",
                          "total_fare", "distance_miles", "sample_weight")


def stratified_ride_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    return city_sample(fact_rides_upsert(spark, source_dir))


def _trips(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("driver_id").isNotNull() & F.col("pickup_timestamp").isNotNull()
                      & F.col("dropoff_timestamp").isNotNull()
                      & (F.col("dropoff_timestamp") > F.col("pickup_timestamp")))


def utilization(fact: DataFrame) -> DataFrame:
    """Busy minutes per driver and pickup day: union of completed trip intervals."""
    trips = _trips(fact.where(F.col("is_completed"))).withColumn(
        "pickup_date", utc_date("pickup_timestamp"))
    return union_length(trips, ["driver_id", "pickup_date"], "pickup_timestamp", "dropoff_timestamp").select(
        "driver_id", "pickup_date", F.col("intervals").alias("rides"),
        (F.col("union_seconds") / 60.0).alias("busy_minutes"),
        (F.col("summed_seconds") / 60.0).alias("summed_minutes"),
    )


def driver_daily_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    return utilization(fact_rides_upsert(spark, source_dir))


def driver_overlaps(fact: DataFrame) -> DataFrame:
    """Pairs of one driver's rides whose trip intervals overlap."""
    return overlapping_pairs(_trips(fact), "driver_id", "ride_id", "pickup_timestamp",
                             "dropoff_timestamp")


def overlapping_driver_rides(spark: SparkSession, source_dir: str) -> DataFrame:
    return driver_overlaps(fact_rides_upsert(spark, source_dir))


# ------------------------------------------------------------ reference SQL
# DuckDB over the source tables, session time zone UTC.

def _trips_sql(completed_only: bool) -> str:
    from ridestar.plans.gold import FACT_RIDES_SQL
    extra = "AND is_completed " if completed_only else ""
    return f"""WITH fact AS ({FACT_RIDES_SQL}),
t AS (SELECT * FROM fact WHERE driver_id IS NOT NULL AND pickup_timestamp IS NOT NULL
      AND dropoff_timestamp IS NOT NULL AND dropoff_timestamp > pickup_timestamp {extra})"""


DRIVER_DAILY_UTILIZATION_SQL = f"""{_trips_sql(True)},
o AS (SELECT driver_id, CAST(pickup_timestamp AS DATE) AS pickup_date, epoch(pickup_timestamp) AS s,
        epoch(dropoff_timestamp) AS e,
        max(epoch(dropoff_timestamp)) OVER (PARTITION BY driver_id, CAST(pickup_timestamp AS DATE)
          ORDER BY epoch(pickup_timestamp), epoch(dropoff_timestamp)
          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
      FROM t)
SELECT driver_id, pickup_date, count(*) AS rides, sum(greatest(0, e - greatest(s, coalesce(m, s)))) / 60.0
  AS busy_minutes, sum(e - s) / 60.0 AS summed_minutes
FROM o GROUP BY 1, 2
"""

OVERLAPPING_DRIVER_RIDES_SQL = f"""{_trips_sql(False)}
SELECT a.driver_id, a.ride_id AS ride_id_a, b.ride_id AS ride_id_b,
  epoch(least(a.dropoff_timestamp, b.dropoff_timestamp)) - epoch(greatest(a.pickup_timestamp, b.pickup_timestamp))
    AS overlap_seconds
FROM t a JOIN t b ON a.driver_id = b.driver_id AND a.ride_id < b.ride_id
  AND a.pickup_timestamp < b.dropoff_timestamp AND b.pickup_timestamp < a.dropoff_timestamp
"""
