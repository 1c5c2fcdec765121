"""Lookup files: six small reference tables with inferred schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestar.schema import LOOKUPS
from ridestar.session import table_path


def read_lookup(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Load one lookup as delivered: every row and column, schema inferred.

    Parquet files carry their own schema; JSON files are read as multi-line
    JSON with inference, so ids load as bigint.
    """
    path = table_path(source_dir, table)
    if path.endswith(".json"):
        return spark.read.option("multiLine", True).json(path)
    return spark.read.parquet(path)


def read_lookups(spark: SparkSession, source_dir: str,
                 tables: list[str] | None = None) -> dict[str, DataFrame]:
    """Load several lookups, keyed by table name."""
    return {t: read_lookup(spark, source_dir, t) for t in (tables or list(LOOKUPS))}


def lookup_labels(lookup: DataFrame, table: str) -> DataFrame:
    """One row per non-NULL id: ``(id int, label)``.

    An id delivered with several labels keeps the smallest one, so every run
    picks the same label. Lookups are tiny and do not grow with the rides, so
    they are aggregated in a single partition, without a shuffle.
    """
    _, id_col, label_col = LOOKUPS[table]
    return (
        lookup.coalesce(1)
        .where(F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).cast("int").alias("id"))
        .agg(F.min(label_col).alias("label"))
    )
