"""Whether drivers were there when rides were asked for, and rides whose live messages were dropped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridestar.functions.rides import count_true
from ridestar.plans.bronze import decoded_messages, failed_rules, ride_stream_ingest
from ridestar.plans.gold import fact_rides_upsert
from ridestar.schema import STATUS_ACCEPTED, STATUS_NO_DRIVER, STATUS_REQUESTED

EARTH_MILES = 3_958.8
MICROS = 1_000_000


def great_circle_miles(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Distance on a sphere between two points in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    h = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return 2 * EARTH_MILES * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def cube(latitude: str, longitude: str, miles: float) -> list[Column]:
    """The cube of that edge, in space, that holds a point of the globe.

    Points at most ``miles`` apart are in the same or neighbouring cubes, also
    at the poles and on both sides of the date line.
    """
    lat, lon = F.radians(latitude), F.radians(longitude)
    place = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [F.floor(axis * (EARTH_MILES / miles)).cast("int") for axis in place]


def free_spans(trips: DataFrame) -> DataFrame:
    """Every trip's end ``free_from`` and when its driver was next taken, ``busy_from`` (NULL: never).

    That is the earliest start among the driver's trips that end later, in
    microseconds. Trips are ordered per driver and day of their end; one value
    per day carries over, so no task orders all trips of one driver.
    """
    rows = trips.select("driver_id", "dropoff_latitude", "dropoff_longitude", F.unix_micros("pickup_timestamp").alias("_start"),
                        F.unix_micros("dropoff_timestamp").alias("free_from"))
    rows = rows.withColumn("_day", F.floor(F.col("free_from") / (86_400 * MICROS)))
    days = rows.groupBy("driver_id", "_day").agg(F.min("_start").alias("_start"))
    after = Window.partitionBy("driver_id").orderBy("_day").rowsBetween(1, Window.unboundedFollowing)
    later = days.select("driver_id", "_day", F.min("_start").over(after).alias("_later"))
    same_day = Window.partitionBy("driver_id", "_day").orderBy("free_from").rangeBetween(1, Window.unboundedFollowing)
    return rows.withColumn("_soon", F.min("_start").over(same_day)).join(later, ["driver_id", "_day"]).select(
        "driver_id", "dropoff_latitude", "dropoff_longitude", "free_from", F.least("_soon", "_later").alias("busy_from"))


def free_drivers_near(fact: DataFrame, minutes: int = 30, miles: float = 5.0) -> DataFrame:
    """For each ride without a driver, the drivers who were free close by, and how close.

    A driver counts who ended a trip at most ``minutes`` before the booking and
    ``miles`` from the pickup, and wasn't on another trip since. Trip ends are
    matched by cube and by time slot of that length; each ride looks into its
    own and the neighbouring ones, then the exact time and distance decide.
    """
    slot = minutes * 60 * MICROS
    asked = fact.where((F.col("ride_status_id") == STATUS_NO_DRIVER) & F.col("booking_timestamp").isNotNull()
                       & F.col("pickup_latitude").isNotNull() & F.col("pickup_longitude").isNotNull()).select(
        "ride_id", "pickup_city_id", "booking_timestamp", "pickup_latitude", "pickup_longitude")
    trips = fact.where(F.col("driver_id").isNotNull() & (F.col("dropoff_timestamp") >= F.col("pickup_timestamp")))
    ends = free_spans(trips).where(F.col("dropoff_latitude").isNotNull() & F.col("dropoff_longitude").isNotNull()).withColumn(
        "cell", F.array(*cube("dropoff_latitude", "dropoff_longitude", miles), F.floor(F.col("free_from") / slot).cast("int")))
    near = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    booked = F.unix_micros("booking_timestamp")
    around = asked.select("*", booked.alias("booked"), *[c.alias(f"_{i}") for i, c in enumerate(cube("pickup_latitude", "pickup_longitude", miles))])
    for i in range(3):
        around = around.select("*", F.explode(near).alias("_d")).withColumn(f"_{i}", F.col(f"_{i}") + F.col("_d")).drop("_d")
    slots = F.explode(F.array(F.floor(booked / slot) - 1, F.floor(booked / slot))).alias("_3")
    around = around.select("*", slots).withColumn("cell", F.array("_0", "_1", "_2", F.col("_3").cast("int")))
    far = great_circle_miles(F.col("pickup_latitude"), F.col("pickup_longitude"), F.col("dropoff_latitude"), F.col("dropoff_longitude"))
    found = around.join(ends, "cell").where(
        F.col("free_from").between(F.col("booked") - slot, F.col("booked"))
        & (F.col("busy_from").isNull() | (F.col("busy_from") > F.col("booked")))).withColumn("far", far).where(F.col("far") <= miles)
    counts = found.groupBy("ride_id", "driver_id").agg(F.min("far").alias("far")).groupBy("ride_id").agg(
        F.count(F.lit(1)).alias("free_drivers"), F.min("far").alias("nearest_miles"))
    return asked.join(counts, "ride_id", "left").select(
        "ride_id", "pickup_city_id", "booking_timestamp", F.coalesce("free_drivers", F.lit(0)).alias("free_drivers"), "nearest_miles")


def unserved_ride_supply(spark: SparkSession, source_dir: str, minutes: int = 30, miles: float = 5.0) -> DataFrame:
    """Free drivers near every ride that found none: missing supply, or failed dispatch."""
    return free_drivers_near(fact_rides_upsert(spark, source_dir), minutes, miles)


def supply_gaps(live: DataFrame) -> DataFrame:
    """Hours and pickup cities where more rides were asked for than drivers accepted one.

    Rides and drivers are first reduced to one row each per group, so retried
    messages change nothing and a busy group is counted in parts.
    """
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("booking_timestamp") / 3600) * 3600)
    asked = F.when(F.col("ride_status_id") == STATUS_REQUESTED, F.col("ride_id"))
    accepted = F.when(F.col("ride_status_id") == STATUS_ACCEPTED, F.col("driver_id"))
    once = live.where(F.col("booking_timestamp").isNotNull()).select(
        hour.alias("hour"), "pickup_city_id", asked.alias("ride"), accepted.alias("driver")).where(
        F.col("ride").isNotNull() | F.col("driver").isNotNull()).distinct()
    return once.groupBy("hour", "pickup_city_id").agg(
        F.count("ride").alias("requests"), F.count("driver").alias("accepting_drivers")).where("requests > accepting_drivers")


def driver_supply_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours and cities where live ride requests outnumber the drivers accepting rides."""
    return supply_gaps(ride_stream_ingest(spark, source_dir))


# Reference SQL over the bronze live rows as table ``live`` (DuckDB, session time zone UTC).
SUPPLY_GAPS_SQL = f"""
SELECT date_trunc('hour', booking_timestamp) AS hour, pickup_city_id,
  count(DISTINCT ride_id) FILTER (WHERE ride_status_id = {STATUS_REQUESTED}) AS requests,
  count(DISTINCT driver_id) FILTER (WHERE ride_status_id = {STATUS_ACCEPTED}) AS accepting_drivers
FROM live WHERE booking_timestamp IS NOT NULL
GROUP BY ALL HAVING requests > accepting_drivers
"""


def dropped_after_kept(messages: DataFrame, fact: DataFrame) -> DataFrame:
    """Rides whose last messages were dropped, as decoded ``messages`` tell, and what the fact has of them.

    Per ride only the arrival of its last kept message matters, so messages are
    reduced to that before the dropped ones meet it.
    """
    arrival = F.struct("kafka_timestamp", "partition", "offset")
    dropped = F.col("ride_id").isNull() | (F.size(failed_rules()) > 0)
    rows = messages.select(F.coalesce("ride_id", "event_key").alias("ride_id"), arrival.alias("arrival"), dropped.alias("dropped")).where(
        F.col("ride_id").isNotNull())
    last = rows.groupBy("ride_id").agg(F.max(F.when(~F.col("dropped"), F.col("arrival"))).alias("last_kept"),
                                       count_true("dropped").alias("n")).where("n > 0").drop("n")
    found = rows.where("dropped").join(last, "ride_id").where(F.col("last_kept").isNull() | (F.col("arrival") > F.col("last_kept")))
    counts = found.groupBy("ride_id").agg(F.count(F.lit(1)).alias("dropped_messages"), F.max("arrival.kafka_timestamp").alias("last_dropped_at"),
                                          F.max("last_kept.kafka_timestamp").alias("last_kept_at"))
    known = fact.select("ride_id", F.lit(True).alias("in_fact"), F.col("ride_status_id").alias("fact_status_id"))
    return counts.join(known, "ride_id", "left").select(
        "ride_id", "dropped_messages", "last_dropped_at", "last_kept_at", F.coalesce("in_fact", F.lit(False)).alias("in_fact"), "fact_status_id")


def dropped_message_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rides whose latest live messages were dropped, so that the fact may be outdated or lack them."""
    return dropped_after_kept(decoded_messages(spark, source_dir), fact_rides_upsert(spark, source_dir))
