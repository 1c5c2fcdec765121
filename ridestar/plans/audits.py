"""Data quality rules, integrity checks and delivery audits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridestar.functions.rides import count_true, ride_event_ts
from ridestar.plans.bronze import (
    apply_bronze_rules,
    bronze_rules,
    decoded_messages,
    history_rows,
    lookup_rows,
)
from ridestar.plans.gold import (
    FACT_RIDES_SQL,
    dim_driver_from_silver,
    dim_passenger_from_silver,
    dim_vehicle_from_silver,
    fact_from_silver,
)
from ridestar.plans.silver import saved_silver, silver_rides_enrich
from ridestar.schema import DRIVER_DIM, LOOKUPS, PASSENGER_DIM, SILVER_LABELS, VEHICLE_DIM
from ridestar.sources.lookups import lookup_labels, read_lookup
from ridestar.sources.stream import decode_events, read_event_log, topic_path


# ------------------------------------------------------------ rule counting

def rule_tally(rows: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Passed, failed and unknown rows of every rule per ``refresh_date``, in one pass over ``rows``.

    A NULL condition (a NULL operand) is unknown, never passed or failed.
    """
    verdicts = F.struct(*[c.alias(name) for name, c in rules.items()])
    counts = rows.select("refresh_date", verdicts.alias("_v")).groupBy("refresh_date").agg(*[
        F.struct(F.lit(name).alias("rule"), count_true(F.col("_v")[name]).alias("passed"),
                 count_true(~F.col("_v")[name]).alias("failed"), count_true(F.col("_v")[name].isNull()).alias("unknown")).alias(name)
        for name in rules])
    return counts.select("refresh_date", F.inline(F.array(*rules)))


def any_orphan(lookups: dict[str, DataFrame]) -> Column:
    """Whether a ride has a lookup key that its lookup doesn't list.

    Lookups are small files that don't grow; their ids become constants.
    """
    known = {t: [r[0] for r in df.select(F.col(LOOKUPS[t][1]).cast("int")).distinct().collect() if r[0] is not None]
             for t, df in lookups.items()}
    return reduce(lambda a, b: a | b, [F.col(key).isNotNull() & ~F.coalesce(F.col(key).isin(known[table]), F.lit(False))
                                       for key, table, _ in SILVER_LABELS])


def lookup_ids(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Distinct ids of each lookup, as ``(id int)``."""
    out = {}
    for table, (_, id_col, _) in LOOKUPS.items():
        out[table] = (read_lookup(spark, source_dir, table).coalesce(1)
                      .where(F.col(id_col).isNotNull())
                      .select(F.col(id_col).cast("int").alias("id")).distinct())
    return out


def with_orphan_flags(silver: DataFrame, ids: dict[str, DataFrame]) -> DataFrame:
    """Add ``_orphan_<key>``: the key is set but its lookup has no such id.

    Each check is a left join against a lookup's id set, which the planner
    broadcasts while it is small.
    """
    out = silver
    for key, table, _ in SILVER_LABELS:
        marker = ids[table].select(F.col("id").alias(f"_id_{key}"), F.lit(True).alias(f"_hit_{key}"))
        out = out.join(marker, out[key] == marker[f"_id_{key}"], "left").withColumn(
            f"_orphan_{key}", F.col(key).isNotNull() & F.col(f"_hit_{key}").isNull()
        ).drop(f"_id_{key}", f"_hit_{key}")
    return out


RULE_LAYERS = {"ride_id_not_null": ("bronze", "drop"), "total_fare_non_negative": ("bronze", "drop"),
               "pickup_after_booking": ("silver", "warn"), "lookup_integrity": ("silver", "warn"),
               "fact_unique_ride": ("gold", "validation")}


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passed, failed and unknown counts of every rule of the flow, by layer; one pass per layer."""
    whole = F.lit(None).cast("date").alias("refresh_date")
    bronze_rows = history_rows(spark, source_dir).select("ride_id", "total_fare", whole).unionByName(
        decoded_messages(spark, source_dir).select("ride_id", "total_fare", whole))
    silver = silver_rides_enrich(spark, source_dir)
    orphan = any_orphan({t: read_lookup(spark, source_dir, t) for t in LOOKUPS})
    unique = uniqueness(fact_from_silver(silver)).select(
        whole, F.lit("fact_unique_ride").alias("rule"), F.col("passed").cast("bigint").alias("passed"),
        (~F.col("passed")).cast("bigint").alias("failed"), F.lit(0).cast("bigint").alias("unknown"))
    none = spark.createDataFrame([(None, rule, 0, 0, 0) for rule in RULE_LAYERS],
                                 "refresh_date date, rule string, passed long, failed long, unknown long")
    counts = none.unionByName(rule_tally(bronze_rows, bronze_rules())).unionByName(rule_tally(silver.select("*", whole), {
        "pickup_after_booking": F.col("pickup_timestamp") >= F.col("booking_timestamp"),
        "lookup_integrity": ~orphan})).unionByName(unique).groupBy("rule").agg(
            *[F.sum(c).alias(c) for c in ("passed", "failed", "unknown")])
    layer, action = (F.create_map(*[F.lit(x) for rule, v in RULE_LAYERS.items() for x in (rule, v[i])]) for i in (0, 1))
    return counts.select("rule", layer[F.col("rule")].alias("layer"), action[F.col("rule")].alias("action"), "passed", "failed", "unknown")


def early_pickups(silver: DataFrame) -> DataFrame:
    """Observations picked up before they were booked (flagged, not dropped)."""
    return silver.where(F.col("pickup_timestamp") < F.col("booking_timestamp")).select(
        "ride_id", "source", "partition", "offset", "booking_timestamp", "pickup_timestamp",
        (F.unix_seconds("booking_timestamp") - F.unix_seconds("pickup_timestamp")).alias("early_seconds"),
    )


def early_pickup_warnings(spark: SparkSession, source_dir: str) -> DataFrame:
    return early_pickups(silver_rides_enrich(spark, source_dir))


def reference_integrity_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per lookup key of the rides: orphan rows, orphan ids and NULL rows."""
    flagged = with_orphan_flags(silver_rides_enrich(spark, source_dir), lookup_ids(spark, source_dir))
    stack = "stack({n}, {items}) as (key_column, value, orphan)".format(
        n=len(SILVER_LABELS),
        items=", ".join(f"'{k}', {k}, _orphan_{k}" for k, _, _ in SILVER_LABELS),
    )
    long = flagged.selectExpr(stack)
    return long.groupBy("key_column").agg(
        count_true("orphan").alias("orphan_rows"),
        F.count_distinct(F.when(F.col("orphan"), F.col("value"))).alias("orphan_ids"),
        count_true(F.col("value").isNull()).alias("null_rows"),
    )


def uniqueness(fact: DataFrame) -> DataFrame:
    """One row: fact rows, distinct and NULL ride ids, and whether they agree."""
    return fact.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_distinct("ride_id").alias("distinct_ride_ids"),
        count_true(F.col("ride_id").isNull()).alias("null_ride_ids"),
    ).withColumn("passed", (F.col("fact_rows") == F.col("distinct_ride_ids")) & (F.col("null_ride_ids") == 0))


# ------------------------------------------------------------ deliveries

def delivery_audit(messages: DataFrame, history: DataFrame) -> DataFrame:
    """Rides delivered more than once: retried messages or present in both sources.

    Counting goes (ride, key, value) -> ride, so retries are collapsed before
    the per-ride shuffle.
    """
    live = messages.where(F.col("ride_id").isNotNull())
    per_payload = live.groupBy("ride_id", "key", "value").agg(F.count(F.lit(1)).alias("_copies"))
    per_ride = per_payload.groupBy("ride_id").agg(
        F.sum("_copies").alias("live_messages"),
        F.count_distinct("value").alias("distinct_payloads"),
        F.max("_copies").alias("_max_copies"),
    )
    hist = history.where(F.col("ride_id").isNotNull()).groupBy("ride_id").agg(
        F.count(F.lit(1)).alias("history_rows"))
    joined = per_ride.join(hist, "ride_id", "full_outer").select(
        "ride_id",
        F.coalesce("live_messages", F.lit(0)).cast("bigint").alias("live_messages"),
        F.coalesce("distinct_payloads", F.lit(0)).cast("bigint").alias("distinct_payloads"),
        F.coalesce("_max_copies", F.lit(0)).alias("_max_copies"),
        F.coalesce("history_rows", F.lit(0)).cast("bigint").alias("history_rows"),
    )
    return joined.where((F.col("_max_copies") >= 2) | ((F.col("history_rows") > 0) & (F.col("live_messages") > 0))).select(
        "ride_id", "live_messages", "distinct_payloads",
        (F.col("live_messages") - F.col("distinct_payloads")).alias("retried_copies"),
        "history_rows",
        ((F.col("history_rows") > 0) & (F.col("live_messages") > 0)).alias("in_both"),
    )


def duplicate_delivery_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    messages = decode_events(read_event_log(spark, topic_path(source_dir)), keep_payload=True)
    return delivery_audit(messages, history_rows(spark, source_dir))


def transitions(messages: DataFrame) -> DataFrame:
    """Status transitions between consecutive messages of a ride, in arrival order."""
    live = messages.where(F.col("ride_id").isNotNull())
    w = Window.partitionBy("ride_id").orderBy("kafka_timestamp", "partition", "offset")
    pairs = live.select("ride_id", F.lag("ride_status_id").over(w).alias("from_status_id"),
                        F.col("ride_status_id").alias("to_status_id"),
                        F.row_number().over(w).alias("_pos")).where(F.col("_pos") > 1)
    return pairs.groupBy("from_status_id", "to_status_id").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_distinct("ride_id").alias("rides"),
    ).withColumn("backwards", F.col("to_status_id") < F.col("from_status_id"))


def status_transition_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return transitions(decoded_messages(spark, source_dir))


def overlap(history: DataFrame, messages: DataFrame, fact: DataFrame) -> DataFrame:
    """Rides in the export and on the topic, with their status on each side."""
    hist = history.where(F.col("ride_id").isNotNull()).groupBy("ride_id").agg(
        F.min("ride_status_id").alias("history_status_id"))
    live = messages.where(F.col("ride_id").isNotNull()).withColumn("_s", ride_event_ts())
    latest = F.struct(F.col("_s"), F.col("kafka_timestamp"), F.col("offset"))
    per_ride = live.groupBy("ride_id").agg(
        F.max_by("ride_status_id", F.when(F.col("_s").isNotNull(), latest)).alias("live_status_id"),
        F.count(F.lit(1)).alias("live_messages"),
    )
    return (
        hist.join(per_ride, "ride_id")
        .join(fact.select("ride_id", F.col("ride_status_id").alias("fact_status_id")), "ride_id", "left")
        .select("ride_id", "history_status_id", "live_status_id", "fact_status_id", "live_messages")
    )


def history_live_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    fact = fact_from_silver(silver_rides_enrich(spark, source_dir))
    return overlap(history_rows(spark, source_dir), decoded_messages(spark, source_dir), fact)


# ------------------------------------------------------------ dimensions

def version_stats(dim: DataFrame, name: str, key: str, tracked: list[str]) -> DataFrame:
    """Keys, versions, changed keys, most versions and keys returning to an earlier value.

    Versions are grouped by (key, tracked values) first: a group of two or
    more means the key came back to earlier values.
    """
    per_value = dim.groupBy(key, *tracked).agg(F.count(F.lit(1)).alias("_same"))
    per_key = per_value.groupBy(key).agg(
        F.sum("_same").alias("_v"), (F.max("_same") >= 2).alias("_returns"))
    return per_key.agg(
        F.count(F.lit(1)).alias("keys"),
        F.sum("_v").cast("bigint").alias("versions"),
        count_true(F.col("_v") > 1).alias("changed_keys"),
        F.max("_v").cast("bigint").alias("max_versions"),
        count_true("_returns").alias("returning_keys"),
    ).select(F.lit(name).alias("dimension"), "keys", "versions", "changed_keys",
             "max_versions", "returning_keys")


def dimension_version_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    silver = saved_silver(spark, source_dir)
    parts = [
        version_stats(dim_driver_from_silver(silver), "driver", DRIVER_DIM[0], DRIVER_DIM[1]),
        version_stats(dim_passenger_from_silver(silver), "passenger", PASSENGER_DIM[0], PASSENGER_DIM[1]),
        version_stats(dim_vehicle_from_silver(silver), "vehicle", VEHICLE_DIM[0], VEHICLE_DIM[1]),
    ]
    return reduce(DataFrame.unionByName, parts)


def label_conflicts(rows: DataFrame) -> DataFrame:
    """Lookup ids with several labels, or one label that is untidy or NULL."""
    per_id = rows.groupBy("lookup", F.col("lookup_id").alias("id")).agg(
        F.array_sort(F.collect_set("label")).alias("labels"),
        F.max(F.col("label").isNull().cast("int")).alias("_has_null"),
    )
    n = F.size("labels") + F.col("_has_null")
    single = F.col("labels")[0]
    untidy = single.rlike(r"^[ \t]") | single.rlike(r"[ \t]$")
    problem = (
        F.when(n >= 2, F.lit("conflict"))
        .when((F.size("labels") == 1) & untidy, F.lit("untidy"))
        .when((F.size("labels") == 0) & (F.col("_has_null") == 1), F.lit("null_label"))
    )
    return per_id.select("lookup", "id", "labels", problem.alias("problem")).where(
        F.col("problem").isNotNull())


def lookup_label_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return label_conflicts(lookup_rows({t: read_lookup(spark, source_dir, t) for t in LOOKUPS}))


def shared_phones(silver: DataFrame) -> DataFrame:
    """Phone numbers used by two or more passenger ids.

    Observations are first reduced to distinct (phone, passenger) pairs with
    their counts, so the per-phone step handles one row per passenger.
    """
    pairs = silver.where(F.col("passenger_id").isNotNull() & F.col("passenger_phone").isNotNull()).groupBy(
        "passenger_phone", "passenger_id").agg(F.count(F.lit(1)).alias("_rows"))
    return pairs.groupBy("passenger_phone").agg(
        F.count(F.lit(1)).alias("passengers"),
        F.array_sort(F.collect_list("passenger_id")).alias("passenger_ids"),
        F.sum("_rows").alias("rides"),
    ).where(F.col("passengers") >= 2)


def shared_phone_passengers(spark: SparkSession, source_dir: str) -> DataFrame:
    return shared_phones(silver_rides_enrich(spark, source_dir))


# ------------------------------------------------------------ reference SQL
# DuckDB over the source tables, session time zone UTC.

def _ctes() -> str:
    from ridestar.plans.sql_builders import silver_ctes
    return f"WITH {silver_ctes()}"


def _orphan_sql() -> str:
    parts = []
    for key, table, _ in SILVER_LABELS:
        id_col = LOOKUPS[table][1]
        parts.append(f"({key} IS NOT NULL AND {key} NOT IN "
                     f"(SELECT CAST({id_col} AS INTEGER) FROM {table} WHERE {id_col} IS NOT NULL))")
    return parts


EARLY_PICKUP_WARNINGS_SQL = f"""{_ctes()}
SELECT ride_id, source, partition, "offset", booking_timestamp, pickup_timestamp,
  CAST(floor(epoch(booking_timestamp)) - floor(epoch(pickup_timestamp)) AS BIGINT) AS early_seconds
FROM silver WHERE pickup_timestamp < booking_timestamp
"""

REFERENCE_INTEGRITY_CHECK_SQL = f"""{_ctes()}
""" + "\nUNION ALL\n".join(
    f"""SELECT '{key}' AS key_column, count(*) FILTER (WHERE {cond}) AS orphan_rows,
  count(DISTINCT CASE WHEN {cond} THEN {key} END) AS orphan_ids, count(*) FILTER (WHERE {key} IS NULL) AS null_rows
FROM silver"""
    for (key, _, _), cond in zip(SILVER_LABELS, _orphan_sql()))

QUALITY_REPORT_SQL = f"""{_ctes()},
bronze AS (SELECT ride_id, total_fare FROM bulk_rides UNION ALL SELECT ride_id, total_fare FROM live),
fact AS ({FACT_RIDES_SQL})
SELECT 'ride_id_not_null' AS rule, 'bronze' AS layer, 'drop' AS action,
  count(*) FILTER (WHERE ride_id IS NOT NULL) AS passed, count(*) FILTER (WHERE ride_id IS NULL) AS failed,
  CAST(0 AS BIGINT) AS unknown FROM bronze
UNION ALL SELECT 'total_fare_non_negative', 'bronze', 'drop', count(*) FILTER (WHERE total_fare >= 0),
  count(*) FILTER (WHERE total_fare < 0), count(*) FILTER (WHERE total_fare IS NULL) FROM bronze
UNION ALL SELECT 'pickup_after_booking', 'silver', 'warn',
  count(*) FILTER (WHERE pickup_timestamp >= booking_timestamp),
  count(*) FILTER (WHERE pickup_timestamp < booking_timestamp),
  count(*) FILTER (WHERE pickup_timestamp IS NULL OR booking_timestamp IS NULL) FROM silver
UNION ALL SELECT 'lookup_integrity', 'silver', 'warn',
  count(*) FILTER (WHERE NOT ({" OR ".join(_orphan_sql())})),
  count(*) FILTER (WHERE {" OR ".join(_orphan_sql())}), CAST(0 AS BIGINT) FROM silver
UNION ALL SELECT 'fact_unique_ride', 'gold', 'validation',
  CASE WHEN count(*) = count(DISTINCT ride_id) THEN 1 ELSE 0 END,
  CASE WHEN count(*) = count(DISTINCT ride_id) THEN 0 ELSE 1 END, CAST(0 AS BIGINT) FROM fact
"""

SHARED_PHONE_PASSENGERS_SQL = f"""{_ctes()}
SELECT passenger_phone, count(DISTINCT passenger_id) AS passengers,
  list_sort(list(DISTINCT passenger_id)) AS passenger_ids, count(*) AS rides
FROM silver WHERE passenger_id IS NOT NULL AND passenger_phone IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT passenger_id) >= 2
"""

STATUS_TRANSITION_AUDIT_SQL = f"""{_ctes()},
t AS (SELECT ride_id, lag(ride_status_id) OVER w AS from_status_id, ride_status_id AS to_status_id,
             row_number() OVER w AS pos
      FROM live WHERE ride_id IS NOT NULL
      WINDOW w AS (PARTITION BY ride_id ORDER BY kafka_timestamp, partition, "offset"))
SELECT from_status_id, to_status_id, count(*) AS transitions, count(DISTINCT ride_id) AS rides,
  to_status_id < from_status_id AS backwards
FROM t WHERE pos > 1 GROUP BY 1, 2
"""

DUPLICATE_DELIVERY_AUDIT_SQL = f"""{_ctes()},
m AS (SELECT ride_id, count(*) AS live_messages, count(DISTINCT value) AS distinct_payloads
      FROM live WHERE ride_id IS NOT NULL GROUP BY 1),
r AS (SELECT DISTINCT ride_id FROM live WHERE ride_id IS NOT NULL
      GROUP BY ride_id, key, value HAVING count(*) >= 2),
h AS (SELECT ride_id, count(*) AS history_rows FROM bulk_rides WHERE ride_id IS NOT NULL GROUP BY 1),
j AS (SELECT coalesce(m.ride_id, h.ride_id) AS ride_id, coalesce(live_messages, 0) AS live_messages,
             coalesce(distinct_payloads, 0) AS distinct_payloads, coalesce(history_rows, 0) AS history_rows,
             r.ride_id IS NOT NULL AS retried
      FROM m FULL OUTER JOIN h ON m.ride_id = h.ride_id LEFT JOIN r ON r.ride_id = coalesce(m.ride_id, h.ride_id))
SELECT ride_id, live_messages, distinct_payloads, live_messages - distinct_payloads AS retried_copies,
  history_rows, history_rows > 0 AND live_messages > 0 AS in_both
FROM j WHERE retried OR (history_rows > 0 AND live_messages > 0)
"""

LOOKUP_LABEL_CONFLICTS_SQL = f"""
WITH rows AS (
  SELECT 'cities' AS lookup, CAST(city_id AS BIGINT) AS id, city AS label FROM map_cities
  UNION ALL SELECT 'ride_statuses', ride_status_id, ride_status FROM map_ride_statuses
  UNION ALL SELECT 'cancellation_reasons', cancellation_reason_id, cancellation_reason FROM map_cancellation_reasons
  UNION ALL SELECT 'payment_methods', payment_method_id, payment_method FROM map_payment_methods
  UNION ALL SELECT 'vehicle_makes', vehicle_make_id, vehicle_make FROM map_vehicle_makes
  UNION ALL SELECT 'vehicle_types', vehicle_type_id, vehicle_type FROM map_vehicle_types
), g AS (
  SELECT lookup, id, list_sort(list(DISTINCT label) FILTER (WHERE label IS NOT NULL)) AS labels,
         max(CASE WHEN label IS NULL THEN 1 ELSE 0 END) AS has_null
  FROM rows GROUP BY 1, 2
), p AS (
  SELECT lookup, id, labels,
    CASE WHEN len(labels) + has_null >= 2 THEN 'conflict'
         WHEN len(labels) = 1 AND regexp_matches(labels[1], '^[ \\t]|[ \\t]$') THEN 'untidy'
         WHEN len(labels) = 0 AND has_null = 1 THEN 'null_label' END AS problem
  FROM g)
SELECT * FROM p WHERE problem IS NOT NULL
"""


def _version_stats_sql(name: str, key: str, tracked: list[str]) -> str:
    from ridestar.plans import gold
    dim = getattr(gold, f"DIM_{name.upper()}_HISTORY_SQL")
    cols = ", ".join(tracked)
    return f"""SELECT '{name}' AS dimension, count(*) AS keys, CAST(sum(v) AS BIGINT) AS versions,
  count(*) FILTER (WHERE v > 1) AS changed_keys, CAST(max(v) AS BIGINT) AS max_versions,
  count(*) FILTER (WHERE same >= 2) AS returning_keys
FROM (SELECT {key}, sum(n) AS v, max(n) AS same
      FROM (SELECT {key}, {cols}, count(*) AS n FROM ({dim}) GROUP BY ALL) GROUP BY 1)"""


DIMENSION_VERSION_STATS_SQL = "\nUNION ALL\n".join([
    _version_stats_sql("driver", DRIVER_DIM[0], DRIVER_DIM[1]),
    _version_stats_sql("passenger", PASSENGER_DIM[0], PASSENGER_DIM[1]),
    _version_stats_sql("vehicle", VEHICLE_DIM[0], VEHICLE_DIM[1]),
])

FACT_UNIQUENESS_CHECK_SQL = f"""WITH fact AS ({FACT_RIDES_SQL})
SELECT count(*) AS fact_rows, count(DISTINCT ride_id) AS distinct_ride_ids,
  count(*) FILTER (WHERE ride_id IS NULL) AS null_ride_ids,
  count(*) = count(DISTINCT ride_id) AND count(*) FILTER (WHERE ride_id IS NULL) = 0 AS passed
FROM fact
"""

HISTORY_LIVE_OVERLAP_SQL = f"""{_ctes()}, fact AS ({FACT_RIDES_SQL}),
h AS (SELECT ride_id, min(ride_status_id) AS history_status_id FROM bulk_rides WHERE ride_id IS NOT NULL GROUP BY 1),
l AS (SELECT ride_id, count(*) AS live_messages,
        arg_max(ride_status_id, (coalesce(dropoff_timestamp, pickup_timestamp, booking_timestamp),
                                 kafka_timestamp, "offset"))
          FILTER (WHERE coalesce(dropoff_timestamp, pickup_timestamp, booking_timestamp) IS NOT NULL)
          AS live_status_id
      FROM live WHERE ride_id IS NOT NULL GROUP BY 1)
SELECT h.ride_id, history_status_id, live_status_id, fact.ride_status_id AS fact_status_id, live_messages
FROM h JOIN l USING (ride_id) LEFT JOIN fact USING (ride_id)
"""


def _change_feed_sql() -> str:
    from ridestar.plans.gold import FACT_COLUMNS, FACT_RIDES_SQL
    before = FACT_RIDES_SQL.replace("FROM silver WHERE ride_id IS NOT NULL",
                                    "FROM silver WHERE source = 'history' AND ride_id IS NOT NULL")
    cols = ", ".join(FACT_COLUMNS)
    return f"""WITH b AS ({before}), a AS ({FACT_RIDES_SQL}),
ins AS (SELECT * FROM a WHERE ride_id NOT IN (SELECT ride_id FROM b)),
del AS (SELECT * FROM b WHERE ride_id NOT IN (SELECT ride_id FROM a)),
chg AS (SELECT ride_id FROM (SELECT {cols} FROM a WHERE ride_id IN (SELECT ride_id FROM b)
                              EXCEPT SELECT {cols} FROM b))
SELECT 'insert' AS _change_type, * FROM ins
UNION ALL SELECT 'delete', * FROM del
UNION ALL SELECT 'update_preimage', * FROM b WHERE ride_id IN (SELECT ride_id FROM chg)
UNION ALL SELECT 'update_postimage', * FROM a WHERE ride_id IN (SELECT ride_id FROM chg)
"""


FACT_CHANGE_FEED_SQL = _change_feed_sql()


# ------------------------------------------------------------ late cancellations

def cancellations_after_accept(messages: DataFrame, statuses: DataFrame) -> DataFrame:
    """Rides cancelled after a driver accepted them, per pickup city and reason.

    Per ride (bronze live rows): the broker time of its first acceptance
    (status 2) and of its first cancellation (a status whose label means
    cancelled); rides whose cancellation came at or after the acceptance are
    summarised by the cancelling message's city and reason. Aggregation runs
    ride first, then group, so no group is gathered row by row.
    """
    from ridestar.functions.rides import is_cancelled

    flags = statuses.select(F.col("id").alias("ride_status_id"), is_cancelled("label").alias("_cancel"))
    rows = apply_bronze_rules(messages).join(flags, "ride_status_id", "left")
    cancel = F.when(F.col("_cancel"), F.struct("kafka_timestamp", "pickup_city_id", "cancellation_reason_id"))
    per_ride = rows.groupBy("ride_id").agg(
        F.min(F.when(F.col("ride_status_id") == 2, F.col("kafka_timestamp"))).alias("accepted_at"),
        F.min(cancel).alias("_c"),
    ).where(F.col("accepted_at").isNotNull() & F.col("_c").isNotNull()
            & (F.col("_c.kafka_timestamp") >= F.col("accepted_at")))
    minutes = (F.unix_micros("_c.kafka_timestamp") - F.unix_micros("accepted_at")) / 60_000_000.0
    return per_ride.groupBy(F.col("_c.pickup_city_id").alias("pickup_city_id"),
                            F.col("_c.cancellation_reason_id").alias("cancellation_reason_id")).agg(
        F.count(F.lit(1)).alias("rides"),
        F.avg(minutes).alias("avg_minutes_to_cancel"),
        F.max(minutes).alias("max_minutes_to_cancel"),
    )


def cancellation_after_accept(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cancellations that came after a driver accepted, with the time it took."""
    statuses = lookup_labels(read_lookup(spark, source_dir, "map_ride_statuses"), "map_ride_statuses")
    return cancellations_after_accept(decoded_messages(spark, source_dir), statuses)


CANCELLATION_AFTER_ACCEPT_SQL = f"""{_ctes()},
st AS (SELECT CAST(ride_status_id AS INTEGER) AS id,
              lower(trim(min(ride_status), ' ')) IN ('cancelled', 'canceled') AS is_cancel
       FROM map_ride_statuses WHERE ride_status_id IS NOT NULL GROUP BY 1),
L AS (SELECT live.*, st.is_cancel FROM live LEFT JOIN st ON live.ride_status_id = st.id
      WHERE ride_id IS NOT NULL AND (total_fare IS NULL OR total_fare >= 0)),
r AS (SELECT ride_id, min(kafka_timestamp) FILTER (WHERE ride_status_id = 2) AS accepted_at,
             min(kafka_timestamp) FILTER (WHERE is_cancel) AS cancelled_at,
             arg_min(pickup_city_id, (kafka_timestamp, pickup_city_id, cancellation_reason_id))
               FILTER (WHERE is_cancel) AS pickup_city_id,
             arg_min(cancellation_reason_id, (kafka_timestamp, pickup_city_id, cancellation_reason_id))
               FILTER (WHERE is_cancel) AS cancellation_reason_id
      FROM L GROUP BY 1)
SELECT pickup_city_id, cancellation_reason_id, count(*) AS rides,
  avg((epoch(cancelled_at) - epoch(accepted_at)) / 60.0) AS avg_minutes_to_cancel,
  max((epoch(cancelled_at) - epoch(accepted_at)) / 60.0) AS max_minutes_to_cancel
FROM r WHERE accepted_at IS NOT NULL AND cancelled_at IS NOT NULL AND cancelled_at >= accepted_at
GROUP BY 1, 2
"""
