"""Staging and silver: every ride observation from either source, enriched."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridestar.operators.joins import attach_label
from ridestar.operators.latest import row_fingerprint
from ridestar.plans.bronze import (
    history_as_observations,
    live_as_observations,
    ride_history_load,
    ride_stream_ingest,
)
from ridestar.schema import LOOKUPS, SILVER_COLUMNS, SILVER_LABELS, STAGING_COLUMNS
from ridestar.session import saved
from ridestar.sources.lookups import lookup_labels, read_lookup


def rides_staging_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging: history rows plus live rows, nothing deduplicated."""
    history = history_as_observations(ride_history_load(spark, source_dir))
    live = live_as_observations(ride_stream_ingest(spark, source_dir))
    return history.unionByName(live)


def label_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """One ``(id, label)`` table per lookup.

    No broadcast hint is forced: the planner sizes each lookup from its file
    statistics and broadcasts it while it stays under
    ``spark.sql.autoBroadcastJoinThreshold`` (AQE re-checks the real size at
    run time); a lookup that outgrew it would be joined by shuffle instead.
    """
    return {t: lookup_labels(read_lookup(spark, source_dir, t), t) for t in LOOKUPS}


def enrich(staged: DataFrame, labels: dict[str, DataFrame]) -> DataFrame:
    """Add the labels of status, reason, payment, make, type and both cities.

    Works on batch and streaming staging alike (stream-static joins). A NULL
    or unknown id gives a NULL label and the observation stays.
    """
    out = staged
    for key, table, label in SILVER_LABELS:
        out = attach_label(out, labels[table], key, label)
    return out.select(*SILVER_COLUMNS)


def silver_rides_enrich(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver: every staged observation with its lookup labels."""
    return enrich(rides_staging_build(spark, source_dir), label_tables(spark, source_dir))


def saved_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver with each row's hash ``_fp``, for jobs that build several tables from it: the topic is decoded once."""
    return saved(silver_rides_enrich(spark, source_dir).withColumn("_fp", row_fingerprint(STAGING_COLUMNS)), "silver")


def _silver_sql(table: str) -> str:
    from ridestar.plans.sql_builders import silver_ctes
    return f"WITH {silver_ctes()}\nSELECT * FROM {table}"


# Reference SQL of staging and silver (DuckDB, session time zone UTC).
RIDES_STAGING_BUILD_SQL = _silver_sql("staging")
SILVER_RIDES_ENRICH_SQL = _silver_sql("silver")
