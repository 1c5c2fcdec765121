"""Builders of DuckDB reference SQL over the source tables.

The reference queries re-derive each result independently of the Spark
code: they decode topic payloads with DuckDB's JSON functions, enrich with
the lookups and apply the same rules, so tests can compare the two.
"""

from __future__ import annotations

from ridestar.schema import LOOKUPS


def json_field_sql(name: str, kind: str) -> str:
    """DuckDB expression decoding one ride field from JSON column ``j``:
    NULL when the value is missing, JSON null or of the wrong kind."""
    path = f"'$.{name}'"
    typ = f"json_type(j, {path})"
    if kind == "string":
        return f"CASE WHEN {typ} = 'VARCHAR' THEN json_extract_string(j, {path}) END"
    if kind == "int":
        return (f"CASE WHEN {typ} IN ('BIGINT', 'UBIGINT') "
                f"THEN TRY_CAST(CAST(json_extract(j, {path}) AS VARCHAR) AS INTEGER) END")
    if kind == "double":
        return (f"CASE WHEN {typ} IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
                f"THEN TRY_CAST(CAST(json_extract(j, {path}) AS VARCHAR) AS DOUBLE) END")
    return f"CASE WHEN {typ} = 'VARCHAR' THEN TRY_CAST(json_extract_string(j, {path}) AS TIMESTAMPTZ) END"


def kind(t) -> str:
    from pyspark.sql import types as T
    return {T.StringType: "string", T.IntegerType: "int", T.DoubleType: "double"}.get(type(t), "timestamp")


def half_up(expr: str, places: int) -> str:
    """Half-up rounding on the shortest decimal form of a double."""
    return f"CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38, 18)), {places}) AS DOUBLE)"


def silver_ctes() -> str:
    """DuckDB CTEs decoding the topic and building staging and silver."""
    from ridestar.schema import RIDE_FIELDS, SILVER_LABELS
    fields = ",\n    ".join(f"{json_field_sql(n, kind(t))} AS {n}" for n, t in RIDE_FIELDS)
    cols = ", ".join(n for n, _ in RIDE_FIELDS)
    label_ctes = []
    joins = []
    for key, table, label in SILVER_LABELS:
        _, id_col, label_col = LOOKUPS[table]
        alias = f"l_{key}"
        label_ctes.append(f"{alias} AS (SELECT CAST({id_col} AS INTEGER) AS id, min({label_col}) AS label "
                          f"FROM {table} WHERE {id_col} IS NOT NULL GROUP BY 1)")
        joins.append(f"LEFT JOIN {alias} ON s.{key} = {alias}.id")
    labels = ", ".join(f"l_{key}.label AS {label}" for key, _, label in SILVER_LABELS)
    completed = "('completed', 'complete', 'finished')"
    cancelled = "('cancelled', 'canceled')"
    status = "lower(trim(ride_status, ' '))"
    return f"""
msg AS (
  SELECT key, value, topic, partition, "offset", "timestamp" AS kafka_timestamp, try(decode(value)) AS txt
  FROM ride_stream
), obj AS (
  SELECT *, CASE WHEN json_valid(txt) AND json_type(CAST(txt AS JSON)) = 'OBJECT'
                 THEN CAST(txt AS JSON) END AS j
  FROM msg
), live AS (
  SELECT try(decode(key)) AS event_key, key, value, topic, {fields},
    'live' AS source, kafka_timestamp, partition, "offset"
  FROM obj
), staging AS (
  SELECT {cols}, 'history' AS source, CAST(NULL AS TIMESTAMPTZ) AS kafka_timestamp,
         CAST(NULL AS INTEGER) AS partition, CAST(NULL AS BIGINT) AS "offset"
  FROM bulk_rides WHERE ride_id IS NOT NULL AND (total_fare IS NULL OR total_fare >= 0)
  UNION ALL
  SELECT {cols}, source, kafka_timestamp, partition, "offset" FROM live
  WHERE ride_id IS NOT NULL AND (total_fare IS NULL OR total_fare >= 0)
), {", ".join(label_ctes)},
silver AS (
  SELECT s.*, {labels} FROM staging s {" ".join(joins)}
)
"""


