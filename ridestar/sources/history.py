"""Historical ride export, read under the fixed ride schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestar.schema import RIDE_FIELDS, RIDE_SCHEMA


def conform_rides(df: DataFrame) -> DataFrame:
    """Reduce any ride-shaped input to the 43 shared fields, cast to their types.

    Fields the input lacks come out NULL, so a partial export still loads.
    """
    present = set(df.columns)
    return df.select(
        *[
            (F.col(n).cast(t) if n in present else F.lit(None).cast(t)).alias(n)
            for n, t in RIDE_FIELDS
        ]
    )


def read_ride_history(spark: SparkSession, path: str) -> DataFrame:
    """Load the historical rides under the fixed schema, never an inferred one.

    JSON exports (one multi-line document or JSON lines) are parsed with the
    declared schema; Parquet exports are projected and cast to it.
    """
    if path.endswith(".json"):
        return spark.read.schema(RIDE_SCHEMA).option("multiLine", True).json(path)
    return conform_rides(spark.read.parquet(path))
