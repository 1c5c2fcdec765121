"""How the ride fact looked after every daily refresh, without rebuilding it.

The history is taken in first, then the messages of one UTC day after the
other. After each of these refreshes a ride's fact row comes from the best of
its observations so far, so every observation that ever wins does so for one
span of refreshes. These spans are found in a single pass; what changed on a
day, and what was in the fact on it, follows from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridestar.functions.rides import is_completed, ride_event_ts, utc_date
from ridestar.operators.intervals import blocks_around, covering_blocks
from ridestar.operators.latest import latest_per_key, row_fingerprint
from ridestar.plans.gold import fact_order
from ridestar.plans.silver import silver_rides_enrich
from ridestar.schema import STAGING_COLUMNS
from ridestar.sources.stream import read_event_log, topic_path

# Refreshes are numbered by days since 1970; the history comes before all, and a span without end reaches NEVER.
HISTORY, NEVER = 0, 1 << 20


def refresh_number(broker_time) -> F.Column:
    return F.coalesce(F.unix_date(utc_date(broker_time)), F.lit(HISTORY))


def refresh_date(number) -> F.Column:
    return F.when(F.col(number) != HISTORY, F.date_from_unix_date(F.col(number).cast("int")))


def winning_spans(silver: DataFrame) -> DataFrame:
    """Observations that were ever a ride's fact row, with ``since`` and ``until`` (exclusive) as refresh numbers.

    ``before`` is the state that the observation replaced. Of each ride's
    observations only the best of a refresh is compared with others, so a ride
    has at most one row per refresh, however often it was delivered.
    """
    state = F.struct("ride_id", F.when(is_completed("ride_status"), utc_date("booking_timestamp")).alias("day"), "total_fare")
    rows = silver.withColumns({"ride_event_ts": ride_event_ts(), "_fp": row_fingerprint(STAGING_COLUMNS)}).where(
        F.col("ride_id").isNotNull() & F.col("ride_event_ts").isNotNull()).select(
        "ride_id", "ride_event_ts", "source", "kafka_timestamp", "partition", "offset", "_fp", "booking_timestamp",
        state.alias("state"), refresh_number("kafka_timestamp").alias("since"))
    best = latest_per_key(rows, ["ride_id", "since"], fact_order())
    # Structures compare field by field with NULL as the least value, as the fact's own order does.
    order = F.struct("ride_event_ts", (F.col("source") == "live").alias("live"), "kafka_timestamp", "partition", "offset", "_fp")
    by_refresh = Window.partitionBy("ride_id").orderBy("since")
    earlier = F.max("_order").over(by_refresh.rowsBetween(Window.unboundedPreceding, -1))
    winners = best.withColumn("_order", order).withColumn("_earlier", earlier).where(
        F.col("_earlier").isNull() | (F.col("_order") > F.col("_earlier")))
    return winners.select(
        "since", F.coalesce(F.lead("since").over(by_refresh), F.lit(NEVER)).alias("until"), "state",
        F.lag("state").over(by_refresh).alias("before"), "booking_timestamp", "kafka_timestamp")


def freshness(spans: DataFrame, refreshes: DataFrame) -> DataFrame:
    """Newest booking and broker time in the fact after each of ``refreshes`` (``number``).

    The newest booking may fall when a ride's newer state lacks a booking time,
    so the greatest value is taken among the spans around each refresh. Spans
    are first reduced to one row per start and end.
    """
    newest = [F.max(c).alias(c) for c in ("booking_timestamp", "kafka_timestamp")]
    levels = 5  # BLOCK ** 5 is NEVER
    blocks = spans.groupBy("since", "until").agg(*newest).select(
        F.inline(covering_blocks(F.col("since"), F.col("until"), levels)), "booking_timestamp", "kafka_timestamp"
    ).groupBy("level", "block").agg(*newest)
    around = refreshes.select("number", F.inline(blocks_around(F.col("number"), levels)))
    return around.join(blocks, ["level", "block"], "left").groupBy("number").agg(*newest).select(
        refresh_date("number").alias("refresh_date"), F.col("booking_timestamp").alias("newest_booking"),
        F.col("kafka_timestamp").alias("newest_broker_time"))


def fact_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest booking and broker time reflected in the fact after every daily refresh."""
    days = read_event_log(spark, topic_path(source_dir)).select(refresh_number("timestamp").alias("number"))
    history = spark.createDataFrame([(HISTORY,)], "number int")
    return freshness(winning_spans(silver_rides_enrich(spark, source_dir)), days.unionByName(history).distinct())


def restated_days(spans: DataFrame) -> DataFrame:
    """Every change of a booking day's completed rides and revenue by a refresh.

    A ride that joins, leaves or changes its fare counts on its day; moving to
    another day it counts on both. Amounts are added as decimals, so a day that
    loses all its rides is back at exactly 0.
    """
    fare = lambda side: F.coalesce(F.col(f"{side}.total_fare").cast("decimal(24,6)"), F.lit(0).cast("decimal(24,6)"))
    old, new = F.col("before.day"), F.col("state.day")
    entry = lambda day, rides, revenue: F.struct(day.alias("booking_date"), F.lit(rides).alias("rides"), revenue.alias("revenue"))
    refared = ~F.col("before.total_fare").eqNullSafe(F.col("state.total_fare"))
    changes = F.when(old == new, F.when(refared, F.array(entry(new, 0, fare("state") - fare("before"))))).otherwise(F.array_compact(F.array(
        F.when(old.isNotNull(), entry(old, -1, -fare("before").cast("decimal(25,6)"))),
        F.when(new.isNotNull(), entry(new, 1, fare("state").cast("decimal(25,6)"))))))
    daily = spans.select("since", F.inline(changes)).groupBy("booking_date", "since").agg(
        F.sum("rides").alias("rides"), F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("changed_rides"))
    so_far = Window.partitionBy("booking_date").orderBy("since")
    return daily.select(
        "booking_date", refresh_date("since").alias("refresh_date"), F.sum("rides").over(so_far).alias("completed_rides"),
        F.sum("revenue").over(so_far).cast("double").alias("revenue"), "changed_rides")


def revenue_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """How late and corrected rides restated each booking day's completed revenue, refresh by refresh."""
    return restated_days(winning_spans(silver_rides_enrich(spark, source_dir)))
