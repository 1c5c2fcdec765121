"""Latest row per key (slowly changing dimension, type 1)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep, per key, the row that sorts first under ``order``.

    ``order`` lists descending sort expressions, most significant first, and
    must end in a tie-breaker that makes the winner unique. Spark plans the
    ``row_number() = 1`` filter with a per-partition group limit before the
    shuffle, so only candidate winners are exchanged.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def arrival_order(desc: bool = True) -> list[Column]:
    """Arrival order of staged observations: history, then live by broker
    time, partition and offset. Descending puts the last arrival first."""
    cols = [
        F.when(F.col("source") == "live", 1).otherwise(0),
        F.col("kafka_timestamp"),
        F.col("partition"),
        F.col("offset"),
    ]
    return [c.desc_nulls_last() if desc else c.asc_nulls_first() for c in cols]


def row_fingerprint(columns: list[str]) -> Column:
    """A 64-bit hash of a row's values, the last tie-breaker between rows
    that agree on every ordering column."""
    return F.xxhash64(*[F.col(c) for c in columns])
