"""Bronze layer: the sources as delivered, with the two drop rules applied."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestar.schema import LOOKUPS, RIDE_COLUMNS
from ridestar.session import table_path
from ridestar.sources.history import read_ride_history
from ridestar.sources.lookups import read_lookup
from ridestar.sources.stream import decode_events, payload_problems, read_event_log, topic_path


def bronze_rules() -> dict[str, Column]:
    """Bronze drop rules: name -> condition a row must not fail.

    A NULL result (unknown) is not a failure, so a NULL fare is kept.
    """
    return {
        "ride_id_not_null": F.col("ride_id").isNotNull(),
        "total_fare_non_negative": F.col("total_fare") >= 0,
    }


def passes_bronze(rules: dict[str, Column] | None = None) -> Column:
    """True for rows no bronze rule fails."""
    conds = [F.coalesce(c, F.lit(True)) for c in (rules or bronze_rules()).values()]
    return reduce(lambda a, b: a & b, conds)


def failed_rules() -> Column:
    """Names of the bronze rules that a row fails, as an array."""
    return F.array_compact(F.array(*[F.when(~c, F.lit(name)) for name, c in bronze_rules().items()]))


def apply_bronze_rules(df: DataFrame) -> DataFrame:
    return df.where(passes_bronze())


def lookup_rows(lookups: dict[str, DataFrame]) -> DataFrame:
    """All lookup rows as ``(lookup, lookup_id, label)``, nothing changed."""
    parts = []
    for table, df in lookups.items():
        short, id_col, label_col = LOOKUPS[table]
        parts.append(df.select(F.lit(short).alias("lookup"),
                               F.col(id_col).cast("bigint").alias("lookup_id"),
                               F.col(label_col).cast("string").alias("label")))
    return reduce(DataFrame.unionByName, parts)


# Reference SQL of the lookup bronze rows, over the lookups as tables.
LOOKUP_BRONZE_LOAD_SQL = """
SELECT 'cities' AS lookup, CAST(city_id AS BIGINT) AS lookup_id, city AS label FROM map_cities
UNION ALL SELECT 'ride_statuses', CAST(ride_status_id AS BIGINT), ride_status FROM map_ride_statuses
UNION ALL SELECT 'cancellation_reasons', CAST(cancellation_reason_id AS BIGINT), cancellation_reason
  FROM map_cancellation_reasons
UNION ALL SELECT 'payment_methods', CAST(payment_method_id AS BIGINT), payment_method FROM map_payment_methods
UNION ALL SELECT 'vehicle_makes', CAST(vehicle_make_id AS BIGINT), vehicle_make FROM map_vehicle_makes
UNION ALL SELECT 'vehicle_types', CAST(vehicle_type_id AS BIGINT), vehicle_type FROM map_vehicle_types
"""

# Reference SQL of the bronze history table.
RIDE_HISTORY_LOAD_SQL = """
SELECT * FROM bulk_rides
WHERE ride_id IS NOT NULL AND (total_fare IS NULL OR total_fare >= 0)
"""


def lookup_bronze_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The six lookup files as bronze rows: every row, labels untouched."""
    return lookup_rows({t: read_lookup(spark, source_dir, t) for t in LOOKUPS})


def history_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The historical export under the fixed schema, before the bronze rules."""
    return read_ride_history(spark, table_path(source_dir, "bulk_rides"))


def ride_history_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze history table: exported rides passing the bronze rules."""
    return apply_bronze_rules(history_rows(spark, source_dir))


def decoded_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every topic message decoded, before the bronze rules (batch read)."""
    return decode_events(read_event_log(spark, topic_path(source_dir)))


def ride_stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze live table: decoded messages passing the bronze rules.

    This is the batch form; :mod:`ridestar.streaming.refresh` runs the same
    transformation as a triggered stream into the stored table.
    """
    return apply_bronze_rules(decoded_messages(spark, source_dir))


def malformed_payload_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages whose payload is not a usable ride record, with the reason."""
    return payload_problems(read_event_log(spark, topic_path(source_dir))).where(
        F.col("problem").isNotNull()
    )


def history_as_observations(history: DataFrame) -> DataFrame:
    """History rows with staging provenance: source 'history', no message metadata."""
    return history.select(
        *RIDE_COLUMNS,
        F.lit("history").alias("source"),
        F.lit(None).cast("timestamp").alias("kafka_timestamp"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"),
    )


def live_as_observations(live: DataFrame) -> DataFrame:
    """Bronze live rows with staging provenance."""
    return live.select(*RIDE_COLUMNS, F.lit("live").alias("source"),
                       "kafka_timestamp", "partition", "offset")


def _ingest_sql() -> str:
    from ridestar.plans.sql_builders import silver_ctes
    return f"""
WITH {silver_ctes()}
SELECT event_key, {", ".join(RIDE_COLUMNS)}, topic, partition, "offset", kafka_timestamp
FROM live WHERE ride_id IS NOT NULL AND (total_fare IS NULL OR total_fare >= 0)
"""


# Reference SQL of the bronze live table (DuckDB, session time zone UTC).
RIDE_STREAM_INGEST_SQL = _ingest_sql()

