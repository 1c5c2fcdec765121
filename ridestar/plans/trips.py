"""Jobs on completed trips: which could have shared a car, and their release as open data."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridestar.functions.rides import year_month
from ridestar.plans.gold import fact_rides_upsert, fact_with_zones
from ridestar.plans.supply import EARTH_MILES, MICROS, great_circle_miles
from ridestar.session import checkpoint_root, fresh_dir

#: Levels of detail of a release, finest first: what trips released together have in common.
RELEASE_LEVELS = [
    ["pickup_location_id", "pickup_city_id", "dropoff_city_id", "year_month"],
    ["pickup_city_id", "dropoff_city_id", "booking_date"],
    ["pickup_city_id", "dropoff_city_id", "year_month"],
]
RELEASE_COLUMNS = ["level", "pickup_location_id", "pickup_city_id", "dropoff_city_id", "booking_date", "year_month", "miles", "fare"]


def _saved(rows: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the shared checkpoint folder."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint(eager=True)


# ------------------------------------------------------------ shared rides

def _places() -> list[Column]:
    """Pickup and dropoff as points in space, in miles from the centre of the globe."""
    axes = []
    for end in ("pickup", "dropoff"):
        lat, lon = F.radians(f"{end}_latitude"), F.radians(f"{end}_longitude")
        axes += [EARTH_MILES * F.cos(lat) * F.cos(lon), EARTH_MILES * F.cos(lat) * F.sin(lon), EARTH_MILES * F.sin(lat)]
    return axes


def shareable_trips(fact: DataFrame, minutes: int = 15, miles: float = 2.0) -> DataFrame:
    """Completed trips per pickup city and booking hour, and how many could have shared a car.

    Two trips match if they were booked at most ``minutes`` apart and both
    their pickups and their dropoffs are at most ``miles`` (above 0) apart.

    Trips are first counted in cells so small that all trips of a cell match
    each other. Only a trip that is alone in its cell has to look for a partner
    nearby, so busy places and hours never form pairs. Lone trips are listed in
    each of the wide cells that their surroundings touch, mostly few.
    """
    # Straight through the globe, points at most ``miles`` apart are at most this far from each other.
    reach = 2 * EARTH_MILES * math.sin(min(miles / (2 * EARTH_MILES), math.pi / 2))
    span = max(minutes * 60 * MICROS, 1)
    booked = F.unix_micros("booking_timestamp")
    ends = ["pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude"]
    known = reduce(Column.__and__, [F.col(c).isNotNull() for c in ("booking_timestamp", *ends)])
    # The diagonal of a cube is the square root of 3 times its edge.
    small = F.array(*[F.floor(x / (0.57 * reach)) for x in _places()], F.floor(booked / span))
    # Twice the reach plus a rounding margin touches at most two of these wide cells on each axis.
    wide_edges = [*[4 * reach] * 6, 4 * span]
    margin = 1e-6
    trips = _saved(fact.where(F.col("is_completed") & known).select(
        "ride_id", "pickup_city_id", "booking_hour", booked.alias("booked"), *ends, small.alias("small"), F.array(*_places()).alias("at")))

    groups = trips.groupBy("small", "pickup_city_id", "booking_hour").agg(F.count(F.lit(1)).alias("trips"), F.min("ride_id").alias("ride_id"))
    # A cell has few groups: cities that meet there, and at most a few hours.
    groups = groups.withColumn("together", F.sum("trips").over(Window.partitionBy("small")))
    lone = trips.join(groups.where("together = 1").select("ride_id"), "ride_id", "left_semi")

    place = [F.col("at")[i] for i in range(6)] + [F.col("booked")]
    reaches = [*[reach + margin] * 6, span]
    around = lone
    for i, (x, edge, far) in enumerate(zip(place, wide_edges, reaches)):
        around = around.select("*", F.explode(F.sequence(F.floor((x - far) / edge), F.floor((x + far) / edge))).alias(f"_{i}"))
    around = around.select("ride_id", "booked", *ends, F.array(*[f"_{i}" for i in range(7)]).alias("wide")).alias("a")
    others = trips.select("ride_id", "booked", *ends, F.array(*[F.floor(x / edge) for x, edge in zip(place, wide_edges)]).alias("wide")).alias("b")
    apart = [great_circle_miles(*[F.col(f"{side}.{end}_{axis}") for side in "ab" for axis in ("latitude", "longitude")]) for end in ("pickup", "dropoff")]
    matched = around.join(others, (F.col("a.wide") == F.col("b.wide")) & (F.col("a.ride_id") != F.col("b.ride_id"))
                          & (F.abs(F.col("a.booked") - F.col("b.booked")) <= minutes * 60 * MICROS)
                          & (apart[0] <= miles) & (apart[1] <= miles), "left_semi").select("ride_id").distinct()
    partnered = groups.join(matched.withColumn("partner", F.lit(True)), "ride_id", "left")
    shared = F.when((F.col("together") > 1) | F.col("partner"), F.col("trips")).otherwise(0)
    return partnered.groupBy("pickup_city_id", "booking_hour").agg(
        F.sum("trips").alias("trips"), F.sum(shared).alias("shareable_trips"))


def pooling_potential(spark: SparkSession, source_dir: str, minutes: int = 15, miles: float = 2.0) -> DataFrame:
    """Trips per city and hour of day that could have shared a car with another, to judge where shared rides would pay."""
    return shareable_trips(fact_rides_upsert(spark, source_dir), minutes, miles)


# ------------------------------------------------------------ open data

def released_trips(fact_zones: DataFrame, k: int = 5) -> DataFrame:
    """Completed trips in the finest detail that at least ``k`` passengers have in common.

    Level by level, groups of trips with that many known passengers are
    released whole, and the rest goes on to the next level. What is left after
    the last level is withheld.
    """
    rest = fact_zones.where(F.col("is_completed") & F.col("booking_date").isNotNull()).select(
        "passenger_id", "pickup_location_id", "pickup_city_id", "dropoff_city_id", "booking_date",
        year_month("booking_date").alias("year_month"), F.round("distance_miles").alias("miles"), F.round("total_fare").alias("fare"))
    kinds, released = dict(rest.dtypes), []
    for level, keys in enumerate(RELEASE_LEVELS, 1):
        rest = _saved(rest)
        enough = rest.groupBy(*keys).agg(F.count_distinct("passenger_id").alias("passengers")).where(F.col("passengers") >= k)
        enough = enough.select(*[F.col(c).alias(f"_{c}") for c in keys])
        same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys])
        shown = {"year_month", "miles", "fare", *keys}
        released.append(rest.join(enough, same, "left_semi").select(
            F.lit(level).alias("level"),
            *[F.col(c) if c in shown else F.lit(None).cast(kinds[c]).alias(c) for c in RELEASE_COLUMNS[1:]]))
        rest = rest.join(enough, same, "left_anti")
    return reduce(DataFrame.unionByName, released)


def trip_data_release(spark: SparkSession, source_dir: str, k: int = 5, release_dir: str | None = None) -> DataFrame:
    """Publish completed trips as open data in which no passenger can be singled out.

    The release is a table of its own in ``release_dir`` (a fresh folder by
    default; one that exists is refused). Rows are sorted by what they show, so
    their order tells nothing about booking times or ride ids.
    """
    path = release_dir or fresh_dir(spark, "trip-release")
    rows = released_trips(fact_with_zones(spark, source_dir), k)
    rows.repartitionByRange(*RELEASE_COLUMNS).sortWithinPartitions(*RELEASE_COLUMNS).write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
