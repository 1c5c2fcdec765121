"""Views over the history dimensions: point-in-time joins, as-of profiles, fleet mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestar.operators.history import open_versions, version_at
from ridestar.plans.gold import (
    dim_driver_from_silver,
    dim_passenger_from_silver,
    dim_vehicle_from_silver,
    dim_vehicle_history,
    dim_driver_history,
    fact_from_silver,
)
from ridestar.plans.silver import saved_silver


def point_in_time(fact: DataFrame, drivers: DataFrame, passengers: DataFrame,
                  vehicles: DataFrame) -> DataFrame:
    """Attach to each ride the entity versions valid at its booking time.

    Each join is an equi-join on the entity id with the validity interval as
    an extra condition; a heavy entity (one key with very many rides) is
    split by adaptive skew-join handling rather than funnelled to one task.
    """
    rides = fact.select("ride_id", "booking_timestamp", "driver_id", "passenger_id", "vehicle_id")
    at = F.col("booking_timestamp")

    def attach(left: DataFrame, dim: DataFrame, key: str, cols: list[str], start_name: str) -> DataFrame:
        d = dim.select(F.col(key).alias(f"_{key}"), *cols, F.col("__START_AT").alias(start_name),
                       F.col("__END_AT").alias(f"_{key}_end"))
        cond = (left[key] == d[f"_{key}"]) & (d[start_name] <= at) & (
            d[f"_{key}_end"].isNull() | (at < d[f"_{key}_end"]))
        return left.join(d, cond, "left").drop(f"_{key}", f"_{key}_end")

    out = attach(rides, drivers, "driver_id", ["driver_phone", "driver_license"], "driver_version_start")
    out = attach(out, passengers, "passenger_id", ["passenger_email", "passenger_phone"],
                 "passenger_version_start")
    out = attach(out, vehicles, "vehicle_id", ["vehicle_color", "license_plate"], "vehicle_version_start")
    return out.select("ride_id", "booking_timestamp", "driver_phone", "driver_license",
                      "passenger_email", "passenger_phone", "vehicle_color", "license_plate",
                      "driver_version_start", "passenger_version_start", "vehicle_version_start")


def rides_point_in_time(spark: SparkSession, source_dir: str) -> DataFrame:
    silver = saved_silver(spark, source_dir)
    return point_in_time(fact_from_silver(silver), dim_driver_from_silver(silver),
                         dim_passenger_from_silver(silver), dim_vehicle_from_silver(silver))


def profile_as_of(drivers: DataFrame, as_of: str) -> DataFrame:
    """Every driver's version valid at instant ``as_of``."""
    at = F.lit(as_of).cast("timestamp")
    return drivers.where(version_at(drivers, at)).select(
        "driver_id", "driver_name", "driver_phone", "driver_license", "driver_rating",
        F.col("__START_AT").alias("valid_from"), F.col("__END_AT").alias("valid_to"),
    )


def driver_profile_as_of(spark: SparkSession, source_dir: str,
                         as_of: str = "2025-01-01T00:00:00Z") -> DataFrame:
    return profile_as_of(dim_driver_history(spark, source_dir), as_of)


def fleet_mix(vehicles: DataFrame) -> DataFrame:
    """Vehicles in service by type, make and colour (open versions)."""
    return open_versions(vehicles).groupBy("vehicle_type", "vehicle_make", "vehicle_color").agg(
        F.count_distinct("vehicle_id").alias("vehicles"))


def fleet_mix_current(spark: SparkSession, source_dir: str) -> DataFrame:
    return fleet_mix(dim_vehicle_history(spark, source_dir))


# ------------------------------------------------------------ reference SQL
# DuckDB over the source tables, session time zone UTC.

def _dim(name: str) -> str:
    from ridestar.plans import gold
    return f"({getattr(gold, f'DIM_{name}_HISTORY_SQL')})"


def _point_in_time_sql() -> str:
    from ridestar.plans.gold import FACT_RIDES_SQL
    return f"""
WITH fact AS ({FACT_RIDES_SQL}), d AS {_dim("DRIVER")}, p AS {_dim("PASSENGER")}, v AS {_dim("VEHICLE")}
SELECT f.ride_id, f.booking_timestamp, d.driver_phone, d.driver_license, p.passenger_email, p.passenger_phone,
  v.vehicle_color, v.license_plate, d.__START_AT AS driver_version_start,
  p.__START_AT AS passenger_version_start, v.__START_AT AS vehicle_version_start
FROM fact f
LEFT JOIN d ON f.driver_id = d.driver_id AND d.__START_AT <= f.booking_timestamp
  AND (d.__END_AT IS NULL OR f.booking_timestamp < d.__END_AT)
LEFT JOIN p ON f.passenger_id = p.passenger_id AND p.__START_AT <= f.booking_timestamp
  AND (p.__END_AT IS NULL OR f.booking_timestamp < p.__END_AT)
LEFT JOIN v ON f.vehicle_id = v.vehicle_id AND v.__START_AT <= f.booking_timestamp
  AND (v.__END_AT IS NULL OR f.booking_timestamp < v.__END_AT)
"""


RIDES_POINT_IN_TIME_SQL = _point_in_time_sql()
DRIVER_PROFILE_AS_OF_SQL = f"""
SELECT driver_id, driver_name, driver_phone, driver_license, driver_rating, __START_AT AS valid_from,
  __END_AT AS valid_to
FROM {_dim("DRIVER")} d
WHERE __START_AT <= TIMESTAMPTZ '2025-01-01 00:00:00+00'
  AND (__END_AT IS NULL OR TIMESTAMPTZ '2025-01-01 00:00:00+00' < __END_AT)
"""
FLEET_MIX_CURRENT_SQL = f"""
SELECT vehicle_type, vehicle_make, vehicle_color, count(DISTINCT vehicle_id) AS vehicles
FROM {_dim("VEHICLE")} v WHERE __END_AT IS NULL GROUP BY 1, 2, 3
"""
