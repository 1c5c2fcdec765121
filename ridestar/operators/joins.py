"""Joins of rides with reference tables, small and large."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_label(rides: DataFrame, labels: DataFrame, key: str, label: str) -> DataFrame:
    """Left-join a one-row-per-id label table ``(id, label)`` on ``rides[key]``.

    Unmatched and NULL keys keep their ride with a NULL label. The planner
    broadcasts the label table while its size stays under
    ``spark.sql.autoBroadcastJoinThreshold`` and shuffles it otherwise.
    """
    lk = labels.select(F.col("id").alias(f"_{label}_id"), F.col("label").alias(label))
    return rides.join(lk, rides[key] == lk[f"_{label}_id"], "left").drop(f"_{label}_id")


def attach_entity(rides: DataFrame, entities: DataFrame, key: str) -> DataFrame:
    """Left-join ``entities``, one row per ``key``, which can be as large as the rides.

    Rides without the key match nothing. They are dealt by their ride id, so
    that they don't all meet in one task.
    """
    dealt = f"_{key}_hash"
    left = rides.withColumn(dealt, F.xxhash64(F.coalesce(key, "ride_id")))
    right = entities.where(F.col(key).isNotNull()).withColumn(dealt, F.xxhash64(key))
    return left.join(right, [key, dealt], "left").drop(dealt)
