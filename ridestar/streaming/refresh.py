"""One triggered update of the whole flow, from sources to every gold table.

Layout under ``store_dir``::

    incoming                 new messages of captured files, until they are ingested
    landed/v=N               captured files whose messages have been taken in
    received/v=B             messages of micro-batch B as they came, until bronze has them
    bronze/lookups/<map_*>   each lookup as delivered (replaced every run)
    bronze|staging|silver/history      the historical export (once)
    bronze/live/v=B          what micro-batch B added
    staging|silver/live/v=B  what the micro-batches up to B added, since the version before
    rejects/history, rejects/live/v=B  records that the bronze rules dropped, with the rules they failed
    quarantine/v=B           messages whose payload is not a usable ride
    repairs/v=N              rows from quarantined messages that could be repaired
    gold/fact_rides/v=N/_month=M       ride fact by booking month, ordered by date and pickup city
    gold/fact_changes/v=N    what version N changed in the fact, row by row
    gold/dim_*/v=N           history dimensions
    gold/dim_<lookup>, gold/dim_date   rebuilt every run
    quality/v=N              what passed and failed each rule, and how fresh the fact was after it
    erased/v=N               passengers whose personal data must stay out
    late_lookups/v=N         lookup rows that came after the lookups, for later refreshes
    _checkpoints/live        progress of the topic

The topic is one stream that drains what is pending in micro-batches of at most
``max_messages`` and stops. A micro-batch only puts its messages aside as they
came, under its own number. Once the topic is drained, all of them are decoded
together, stored in bronze by these numbers, and go through the later layers
together, so little of the work grows with the number of micro-batches. In
these layers they are one version, numbered after the last of them (in gold
``batch_version(B)``, after the history's 0; numbers in between are rewrites of
stored rows), that reads only older versions; a run that was stopped writes the
same rows again in the same place. The quality log is written last and completes
a version. A version of the fact holds only the booking months it touched;
readers take each month from the newest version that has it.

History dimensions are built once the first update has all its rows. Later ones
rebuild only the keys seen in the new rows, from every retained silver observation
of those keys, so a late row lands at its place in history.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridestar.functions.rides import utc_date
from ridestar.operators.change_feed import change_feed
from ridestar.operators.history import scd2_history
from ridestar.operators.latest import arrival_order, latest_per_key, row_fingerprint
from ridestar.operators.layout import (committed_versions, current_version, path_exists, publish, publish_versions,
                                       read_current, read_numbered, read_versions, remove_own)
from ridestar.plans.audits import any_orphan, rule_tally
from ridestar.plans.bronze import (
    bronze_rules,
    failed_rules,
    history_as_observations,
    live_as_observations,
    lookup_rows,
)
from ridestar.plans.gold import (
    ARRIVAL_COLUMNS,
    FACT_CLUSTERING,
    dim_date,
    fact_columns,
    fact_from_silver,
    fact_order,
    lookup_dimension,
    timed_observations,
)
from ridestar.plans.silver import enrich
from ridestar.schema import (
    DRIVER_DIM,
    FACT_COLUMNS,
    LOOKUPS,
    PASSENGER_DIM,
    STAGING_COLUMNS,
    TOPIC_SCHEMA,
    VEHICLE_DIM,
)
from ridestar.session import fresh_dir, table_path
from ridestar.sources.history import read_ride_history
from ridestar.sources.lookups import lookup_labels, read_lookup
from ridestar.sources.stream import (MAX_MESSAGES_PER_BATCH, PROBLEM_COLUMNS, checked_events, decode_events, read_event_stream,
                                     topic_path)

# Versions of gold from one micro-batch to the next: room for rewrites of what is stored.
VERSIONS_PER_BATCH = 1_000

DIMENSIONS = {"dim_driver": DRIVER_DIM, "dim_passenger": PASSENGER_DIM, "dim_vehicle": VEHICLE_DIM}
LOOKUP_DIMS = {
    "dim_city": ("map_cities", "city_id", "city_name"),
    "dim_payment_method": ("map_payment_methods", "payment_method_id", "payment_method_name"),
    "dim_ride_status": ("map_ride_statuses", "ride_status_id", "ride_status_name"),
    "dim_cancellation_reason": ("map_cancellation_reasons", "cancellation_reason_id",
                                "cancellation_reason_name"),
}


@dataclass
class RefreshConfig:
    """Where the sources are, where tables live and how fast to drain the topic.

    ``topic`` is Kafka options (see ``sources.stream.kafka_options``) or a
    path of captured messages; by default the ``ride_stream`` table of
    ``source_dir``. ``max_messages`` bounds a micro-batch of captured messages;
    Kafka has an option of its own for it. Without ``dimensions`` the history
    dimensions are left out, for jobs that need only the fact.
    """

    source_dir: str
    store_dir: str
    topic: str | dict | None = None
    max_messages: int = MAX_MESSAGES_PER_BATCH
    dimensions: bool = True


class Store:
    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self._fact_schema: StructType | None = None

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def fact_schema(self, spark: SparkSession) -> StructType:
        """Schema of stored fact rows, as they follow from silver."""
        if self._fact_schema is None:
            self._fact_schema = fact_from_silver(spark.read.parquet(self.path("silver", "history")), ARRIVAL_COLUMNS).schema
        return self._fact_schema


# Personal columns of a ride row; erasure clears them together with the passenger's id.
PERSONAL_COLUMNS = ["passenger_id", "passenger_name", "passenger_email", "passenger_phone", "pickup_address", "dropoff_address"]


def without_erased(rows: DataFrame, erased: DataFrame | None) -> DataFrame:
    """The same rows; those of erased passengers lose all personal values they have.

    The list of erased ids is joined, so it may be of any length.
    """
    if erased is None:
        return rows
    marked = rows.join(erased.select(F.col("passenger_id").alias("_id"), F.lit(True).alias("_erased")),
                       F.col("passenger_id") == F.col("_id"), "left")
    personal = {c: F.when(F.col("_erased").isNull(), F.col(c)).alias(c) for c in PERSONAL_COLUMNS}
    return marked.select(*[personal.get(c, c) for c in rows.columns])


def stored_labels(spark: SparkSession, store: Store) -> dict[str, DataFrame]:
    """Current lookup labels, read from the stored bronze lookups."""
    return {t: lookup_labels(spark.read.parquet(store.path("bronze", "lookups", t)), t) for t in LOOKUPS}


def layer_rows(spark: SparkSession, store: Store, layer: str) -> DataFrame:
    """Staging or silver: the history's rows and those of every micro-batch."""
    history = spark.read.parquet(store.path(layer, "history"))
    return history.unionByName(read_versions(spark, store.path(layer, "live"), history.schema))


def bronze_live(spark: SparkSession, store: Store) -> DataFrame:
    schema = decode_events(spark.createDataFrame([], TOPIC_SCHEMA)).schema
    return read_versions(spark, store.path("bronze", "live"), schema)


def build_dimension(silver: DataFrame, spec) -> DataFrame:
    key, tracked, untracked = spec
    observations = silver.select(
        key, *tracked, *untracked, F.col("booking_timestamp").alias("effective_ts"),
        "source", "kafka_timestamp", "partition", "offset", row_fingerprint(STAGING_COLUMNS).alias("_fp"))
    return scd2_history(observations, key, tracked, untracked, arrival_order() + [F.col("_fp").desc()])


# ------------------------------------------------------------ the stored fact

def batch_version(batch: int) -> int:
    """The gold version of all that came up to a micro-batch."""
    return VERSIONS_PER_BATCH * (batch + 1)


def next_rewrite(spark: SparkSession, store: Store) -> int:
    """The gold version for a rewrite of stored rows: after all others, before the next micro-batch."""
    return current_version(spark, store.path("gold", "fact_rides", "months")) + 1


def booking_month() -> F.Column:
    """Partition of a fact row: UTC booking month, or 'none' without a booking time."""
    return F.coalesce(F.date_format("booking_date", "yyyy-MM"), F.lit("none"))


def write_fact(rows: DataFrame, root: str, version: int, months: list[str]) -> None:
    """Write the fact rows of ``months`` as one version.

    ``rows`` holds all rides of these months. The version counts once the list
    of its months is written, with how fresh each is; a month without rows is
    listed all the same, so that readers no longer take its older rows. Rows
    are sorted by booking date and pickup city, so a file covers few days.
    """
    spark = rows.sparkSession
    (rows.withColumn("_month", booking_month()).repartitionByRange("_month", *FACT_CLUSTERING)
     .sortWithinPartitions("_month", *FACT_CLUSTERING)
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("_month").parquet(f"{root}/v={version}"))
    listed = spark.createDataFrame([(m,) for m in months], "month string")
    schema = StructType(rows.schema.fields).add("_month", "string")
    fresh = spark.read.schema(schema).parquet(f"{root}/v={version}").groupBy("_month").agg(
        F.count(F.lit(1)).alias("rides"), F.max("booking_timestamp").alias("newest_booking"),
        F.max("kafka_timestamp").alias("newest_broker_time"))
    listed.join(fresh, F.col("month") == F.col("_month"), "left").drop("_month").coalesce(1).write.mode(
        "overwrite").parquet(f"{root}/months/v={version}")


def fact_months(spark: SparkSession, store: Store, before: int | None = None) -> list:
    """Every month of the fact with the newest version that has it and how fresh it is."""
    root = store.path("gold", "fact_rides", "months")
    paths = [f"{root}/v={v}" for v in committed_versions(spark, root) if before is None or v < before]
    if not paths:
        return []
    listed = spark.read.option("basePath", root).parquet(*paths)
    return [r["last"] for r in listed.groupBy("month").agg(F.max_by(F.struct("*"), "v").alias("last")).collect()]


def stored_fact_rows(spark: SparkSession, store: Store, before: int | None = None,
                      only: Callable[[str], bool] = lambda month: True) -> DataFrame:
    """Stored fact rows with their arrival columns, of the months that ``only`` accepts.

    With ``before``, only older versions count; a batch that is replayed then
    sees what it saw the first time.
    """
    root = store.path("gold", "fact_rides")
    schema = store.fact_schema(spark)
    paths = [f"{root}/v={m['v']}/_month={m['month']}" for m in fact_months(spark, store, before) if m["rides"] and only(m["month"])]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_fact(spark: SparkSession, store: Store, start: str | None = None, end: str | None = None) -> DataFrame:
    """The stored ride fact; of a range of booking dates, only the months and files that can hold it are read."""
    if start is None or end is None:
        return stored_fact_rows(spark, store).select(*FACT_COLUMNS)
    rows = stored_fact_rows(spark, store, only=lambda month: start[:7] <= month <= end[:7])
    return rows.select(*FACT_COLUMNS).where(F.col("booking_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


# ------------------------------------------------------------ steps

def load_lookups(spark: SparkSession, cfg: RefreshConfig, store: Store) -> None:
    """Store every lookup as delivered, with late rows it lacks, and rebuild the lookup dimensions and calendar."""
    late = read_current(spark, store.path("late_lookups"))
    for table in LOOKUPS:
        with_late_rows(read_lookup(spark, cfg.source_dir, table), late, table).write.mode("overwrite").parquet(
            store.path("bronze", "lookups", table))
    store_lookup_dimensions(spark, store)
    dim_date(spark).write.mode("overwrite").parquet(store.path("gold", "dim_date"))


def with_late_rows(lookup: DataFrame, late: DataFrame | None, table: str) -> DataFrame:
    """A lookup and those rows of ``late`` (``lookup``, ``id``, ``label``) whose id it lacks."""
    if late is None:
        return lookup
    _, id_col, label_col = LOOKUPS[table]
    missing = late.where(F.col("lookup") == table).join(lookup.select(F.col(id_col).cast("bigint").alias("id")), "id", "left_anti")
    return lookup.unionByName(missing.select(F.col("id").cast(lookup.schema[id_col].dataType).alias(id_col), F.col("label").alias(label_col)),
                              allowMissingColumns=True)


def store_lookup_dimensions(spark: SparkSession, store: Store) -> None:
    """Rebuild the lookup dimensions from the stored lookups."""
    for dim, (table, id_name, label_name) in LOOKUP_DIMS.items():
        lookup = spark.read.parquet(store.path("bronze", "lookups", table))
        lookup_dimension(lookup, table, id_name, label_name).write.mode("overwrite").parquet(
            store.path("gold", dim))


def erased_passengers(spark: SparkSession, store: Store) -> DataFrame | None:
    """Ids whose personal data has been erased, if any."""
    return read_current(spark, store.path("erased"))


def stored_repairs(spark: SparkSession, store: Store) -> DataFrame | None:
    """Ride rows made from quarantined messages, if any."""
    root = store.path("repairs")
    paths = [f"{root}/v={v}" for v in committed_versions(spark, root)]
    return spark.read.parquet(*paths) if paths else None


def with_repairs(rides: DataFrame, repairs: DataFrame | None) -> DataFrame:
    """Decoded messages, with the repaired row for each that has one, so that a second delivery undoes no repair.

    Column ``v`` is the micro-batch of a message; the repaired row takes its place there.
    """
    if repairs is None:
        return rides
    place = ["topic", "partition", "offset"]
    again = repairs.dropDuplicates(place).join(rides.select(*place, "v").distinct(), place)
    return rides.join(repairs, place, "left_anti").select(*rides.columns).unionByName(again.select(*rides.columns))


def backfill_history(spark: SparkSession, cfg: RefreshConfig, store: Store) -> None:
    """Load the historical export once; later runs find it committed and skip it."""
    def once(layer: str, make: Callable[[], DataFrame]) -> None:
        if not path_exists(spark, store.path(layer, "history", "_SUCCESS")):
            make().write.mode("overwrite").parquet(store.path(layer, "history"))

    delivered = without_erased(read_ride_history(spark, table_path(cfg.source_dir, "bulk_rides")), erased_passengers(spark, store))
    once("bronze", lambda: delivered.where(F.size(failed_rules()) == 0))
    once("rejects", lambda: delivered.withColumn("failed_rules", failed_rules()).where(F.size("failed_rules") > 0))
    once("staging", lambda: history_as_observations(spark.read.parquet(store.path("bronze", "history"))))
    once("silver", lambda: enrich(spark.read.parquet(store.path("staging", "history")), stored_labels(spark, store)))
    if current_version(spark, store.path("quality")) is None:
        bronze = spark.read.parquet(store.path("bronze", "history")).select("ride_id", "total_fare").unionByName(
            spark.read.parquet(store.path("rejects", "history")).select("ride_id", "total_fare"))
        update_gold(spark, cfg, store, spark.read.parquet(store.path("silver", "history")), 0, bronze)


def log_version(spark: SparkSession, store: Store, version: int, bronze: DataFrame, silver: DataFrame) -> None:
    """Count what passed and failed each rule in the rows that a version took in, by their UTC broker date.

    ``bronze`` are all records before any was dropped. The fact as this version
    left it counts as one check per date: every ride of the version must be in
    it once. A replayed version replaces its own rows.
    """
    day = utc_date("kafka_timestamp") if "kafka_timestamp" in bronze.columns else F.lit(None).cast("date")
    rules = bronze_rules()
    pickup = {"pickup_after_booking": F.col("pickup_timestamp") >= F.col("booking_timestamp"),
              "lookup_integrity": ~any_orphan({t: spark.read.parquet(store.path("bronze", "lookups", t)) for t in LOOKUPS})}
    tallies = rule_tally(bronze.withColumn("refresh_date", day), rules).unionByName(
        rule_tally(silver.withColumn("refresh_date", utc_date("kafka_timestamp")), pickup))
    rides = silver.where(F.col("ride_id").isNotNull()).select("ride_id").distinct()
    twice = stored_fact_rows(spark, store, before=version + 1).join(rides, "ride_id", "left_semi").groupBy("ride_id").count().agg(
        F.coalesce(F.max("count") > 1, F.lit(False)).alias("twice"))
    failed = twice.scalar().cast("bigint")
    unique = bronze.select(day.alias("refresh_date")).distinct().select(
        "refresh_date", F.lit("fact_unique_ride").alias("rule"), (1 - failed).alias("passed"), failed.alias("failed"),
        F.lit(0).cast("bigint").alias("unknown"))
    publish(tallies.unionByName(unique).coalesce(1), store.path("quality"), version=version)


def update_gold(spark: SparkSession, cfg: RefreshConfig, store: Store, silver: DataFrame, version: int,
                bronze: DataFrame | None = None) -> None:
    """Merge new silver rows into the fact and the history dimensions, as one version of each.

    The fact's changes are stored with it: the rows of the touched months
    before and after are compared. With ``bronze``, the records as they came,
    the version is also logged.
    """
    root = store.path("gold", "fact_rides")
    # Not yet one row per ride: the merge picks the latest among these and the stored rows at once.
    new = fact_columns(timed_observations(silver), ARRIVAL_COLUMNS)
    old = stored_fact_rows(spark, store, before=version)
    # Months holding these rides now, and months they may land in.
    held = old.join(new.select("ride_id"), "ride_id", "left_semi").select(booking_month().alias("_month"))
    months = [r["_month"] for r in held.union(new.select(booking_month())).distinct().collect()]
    if months or version == 0:
        before = stored_fact_rows(spark, store, before=version, only=lambda month: month in months)
        write_fact(latest_per_key(before.unionByName(new), ["ride_id"], fact_order()), root, version, months)
    if months and version:
        after = stored_fact_rows(spark, store, before=version + 1, only=lambda month: month in months)
        publish(change_feed(before.select(*FACT_COLUMNS), after.select(*FACT_COLUMNS), "ride_id"),
                store.path("gold", "fact_changes"), version=version)
    for name, spec in DIMENSIONS.items() if cfg.dimensions else ():
        key, table = spec[0], store.path("gold", name)
        kept = read_current(spark, table, before=version)
        if kept is None:  # built at the end of the update, from all rows
            continue
        keys = silver.where(F.col(key).isNotNull()).select(key).distinct()
        rebuilt = build_dimension(layer_rows(spark, store, "silver").join(keys, key, "left_semi"), spec)
        publish(kept.join(keys, key, "left_anti").unionByName(rebuilt), table, version=version)
    if bronze is not None:
        log_version(spark, store, version, bronze, silver)


def build_missing_dimensions(spark: SparkSession, store: Store) -> None:
    """Build the history dimensions that the store lacks, from all silver rows."""
    for name, spec in DIMENSIONS.items():
        table = store.path("gold", name)
        if current_version(spark, table) is None:
            publish(build_dimension(layer_rows(spark, store, "silver"), spec), table, version=0)


def store_received(spark: SparkSession, store: Store) -> None:
    """Decode the messages of all micro-batches that bronze lacks and add them to it, each under its number.

    The bronze rows of a micro-batch are written last and complete it.
    """
    root, stored = store.path("received"), set(committed_versions(spark, store.path("bronze", "live")))
    received = committed_versions(spark, root)
    if not received:
        return
    if batches := [b for b in received if b not in stored]:
        erased = erased_passengers(spark, store)
        events = checked_events(read_numbered(spark, root, batches), also=["v"]).persist()
        try:
            problems = events.where(F.col("problem").isNotNull()).select("topic", "partition", "offset", *PROBLEM_COLUMNS, "v")
            rides = without_erased(with_repairs(events.drop(*PROBLEM_COLUMNS), stored_repairs(spark, store)), erased).withColumn(
                "failed_rules", failed_rules())
            publish_versions(cleared_payloads(problems, erased), store.path("quarantine"), batches)
            publish_versions(rides.where(F.size("failed_rules") > 0), store.path("rejects", "live"), batches)
            publish_versions(rides.where(F.size("failed_rules") == 0).drop("failed_rules"), store.path("bronze", "live"), batches)
        finally:
            events.unpersist()
    # Bronze has them all now; an empty table takes their place.
    spark.createDataFrame([], TOPIC_SCHEMA).coalesce(1).write.mode("overwrite").parquet(root)


def batches_since(spark: SparkSession, store: Store, before: int, last: int | None = None) -> list[int]:
    """Micro-batches in bronze after number ``before``, up to ``last``."""
    return [b for b in committed_versions(spark, store.path("bronze", "live")) if b > before and (last is None or b <= last)]


def staged_live(spark: SparkSession, store: Store, batches: list[int]) -> DataFrame:
    """The bronze rows of some micro-batches as staging holds them."""
    return live_as_observations(spark.read.parquet(*[store.path("bronze", "live", f"v={b}") for b in batches]))


def merge_live(spark: SparkSession, cfg: RefreshConfig, store: Store, last: int | None = None) -> None:
    """Take the micro-batches that only bronze has yet, up to ``last``, through staging and silver into gold, together."""
    batches = batches_since(spark, store, current_version(spark, store.path("quality")) // VERSIONS_PER_BATCH - 1, last)
    if not batches:
        return
    last = batches[-1]
    publish(staged_live(spark, store, batches), store.path("staging", "live"), version=last)
    publish(enrich(spark.read.parquet(store.path("staging", "live", f"v={last}")), stored_labels(spark, store)),
            store.path("silver", "live"), version=last)
    judged = ["ride_id", "total_fare", "kafka_timestamp"]
    kept, dropped = (spark.read.parquet(*[store.path(layer, "live", f"v={b}") for b in batches]).select(*judged) for layer in ("bronze", "rejects"))
    update_gold(spark, cfg, store, spark.read.parquet(store.path("silver", "live", f"v={last}")), batch_version(last), kept.unionByName(dropped))


def cleared_payloads(problems: DataFrame, erased: DataFrame | None) -> DataFrame:
    """Quarantined messages; payloads that name an erased passenger lose their text."""
    if erased is None:
        return problems
    named = F.regexp_extract("value_text", r'"passenger_id"\s*:\s*"([^"]*)"', 1)
    hit = problems.withColumn("_id", named).join(
        erased.select(F.col("passenger_id").alias("_id"), F.lit(True).alias("_erased")), "_id", "left")
    return hit.withColumn("value_text", F.when(F.col("_erased").isNull(), F.col("value_text"))).select(*problems.columns)


def _drain(spark: SparkSession, store: Store, messages: DataFrame) -> None:
    """Ingest a stream of messages until nothing is pending. A micro-batch is small, so it makes one file."""
    (messages.select(*TOPIC_SCHEMA.names).writeStream
     .foreachBatch(lambda rows, batch: publish(rows.coalesce(1), store.path("received"), version=batch))
     .option("checkpointLocation", store.path("_checkpoints", "live")).trigger(availableNow=True).start().awaitTermination())
    store_received(spark, store)


def _drain_incoming(spark: SparkSession, store: Store) -> None:
    """Ingest the messages that wait in ``incoming``, after noting which captured files they came from."""
    incoming = store.path("incoming")
    files = spark.read.parquet(incoming).select("captured_file").distinct()
    known = read_current(spark, store.path("landed"))
    publish(files if known is None else known.unionByName(files).distinct(), store.path("landed"))
    _drain(spark, store, spark.readStream.schema(TOPIC_SCHEMA).option("maxFilesPerTrigger", 1).parquet(incoming))


def ingest_live(spark: SparkSession, cfg: RefreshConfig, store: Store) -> None:
    """Take in all pending messages of the topic.

    Captured files can hold any number of messages, and a file is never split
    between micro-batches. New ones are therefore copied into files of at most
    ``max_messages`` first, one for each micro-batch. They are removed once they
    are ingested. A run that was stopped in between is finished before
    new files are taken.
    """
    topic = cfg.topic if cfg.topic is not None else topic_path(cfg.source_dir)
    if isinstance(topic, dict):
        _drain(spark, store, read_event_stream(spark, topic))
        return
    incoming = store.path("incoming")
    if path_exists(spark, incoming + "/_SUCCESS"):
        _drain_incoming(spark, store)
    rows = spark.read.schema(TOPIC_SCHEMA).parquet(topic).withColumn("captured_file", F.input_file_name())
    if (known := read_current(spark, store.path("landed"))) is not None:
        rows = rows.join(known, "captured_file", "left_anti")
    pending = rows.count()
    if pending:
        # Rows are not dealt quite evenly; a little room keeps that from giving more files.
        (rows.repartition(math.ceil(1.02 * pending / cfg.max_messages)).write.mode("overwrite")
         .option("maxRecordsPerFile", cfg.max_messages).parquet(incoming))
        _drain_incoming(spark, store)
        remove_own(spark, incoming)


def recluster_fact(spark: SparkSession, store: Store) -> None:
    """Rewrite the whole stored fact in its order, as one new version that replaces all others at once.

    Upserts leave a month in the files of the last batch that touched it;
    after this, few files cover each range of days again.
    """
    months = fact_months(spark, store)
    if len({m["v"] for m in months}) > 1:  # a single version is in order already
        write_fact(stored_fact_rows(spark, store), store.path("gold", "fact_rides"), next_rewrite(spark, store), [m["month"] for m in months])


def table_counts(spark: SparkSession, store: Store) -> DataFrame:
    """Row count of every stored table after the update."""
    lookups = lookup_rows({t: spark.read.parquet(store.path("bronze", "lookups", t)) for t in LOOKUPS})
    tables = {
        "bronze_lookups": lookups,
        "bronze_history": spark.read.parquet(store.path("bronze", "history")),
        "bronze_live": bronze_live(spark, store),
        "staging": layer_rows(spark, store, "staging"),
        "silver": layer_rows(spark, store, "silver"),
        "fact_rides": read_fact(spark, store),
        **{name: read_current(spark, store.path("gold", name)) for name in DIMENSIONS},
        **{name: spark.read.parquet(store.path("gold", name)) for name in LOOKUP_DIMS},
        "dim_date": spark.read.parquet(store.path("gold", "dim_date")),
    }
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in tables.items() if df is not None]
    return reduce(DataFrame.unionByName, parts)


def update(spark: SparkSession, cfg: RefreshConfig) -> Store:
    """Run one triggered update of every stored table.

    The topic is taken into bronze while the history goes through its layers:
    neither reads what the other writes, and the short jobs of the micro-batches
    leave most of a cluster idle.
    """
    store = Store(cfg.store_dir)
    left = current_version(spark, store.path("bronze", "live"))
    with ThreadPoolExecutor(1) as pool:
        topic = pool.submit(ingest_live, spark, cfg, store)
        load_lookups(spark, cfg, store)
        backfill_history(spark, cfg, store)
        if left is not None:  # what a run that was stopped left in bronze
            merge_live(spark, cfg, store, last=left)
        topic.result()
    merge_live(spark, cfg, store)
    if cfg.dimensions:
        build_missing_dimensions(spark, store)
    return store


def refresh(spark: SparkSession, cfg: RefreshConfig) -> DataFrame:
    """Run one triggered update and return ``(table_name, rows)`` per table."""
    return table_counts(spark, update(spark, cfg))


def read_table(spark: SparkSession, store_dir: str, name: str) -> DataFrame:
    """Read a stored gold table by name (current version for versioned tables)."""
    store = Store(store_dir)
    if name == "fact_rides":
        return read_fact(spark, store)
    versioned = read_current(spark, store.path("gold", name))
    return spark.read.parquet(store.path("gold", name)) if versioned is None else versioned


def incremental_refresh(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Run the whole flow once into ``store_dir`` (a fresh folder by default)."""
    cfg = RefreshConfig(source_dir=source_dir, store_dir=store_dir or fresh_dir(spark, "ridestar-store"))
    return refresh(spark, cfg)
