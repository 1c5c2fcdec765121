"""Operational and finance reports over the ride fact.

Every report aggregates first and windows after, so windows run over
aggregated rows (per city, per month, per route), never over raw rides of a
single key. Grouping keys keep NULL as a group of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridestar.functions.bands import with_bands
from ridestar.functions.rides import completed, count_true, money_sum, pct, week_start, year_month
from ridestar.plans.gold import dim_date, fact_rides_upsert, fact_with_zones

SECONDS_PER_HOUR = 3600.0


def heatmap(fact: DataFrame) -> DataFrame:
    """Bookings, completions and cancellations per city, weekday and hour."""
    return (
        fact.where(F.col("booking_timestamp").isNotNull())
        .groupBy("pickup_city_id", F.dayofweek("booking_date").alias("day_of_week"), "booking_hour")
        .agg(F.count(F.lit(1)).alias("rides"),
             count_true("is_completed").alias("completed_rides"),
             count_true("is_cancelled").alias("cancelled_rides"))
        .withColumn("cancellation_rate_pct", pct("cancelled_rides", "rides"))
    )


def hourly_demand_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    return heatmap(fact_rides_upsert(spark, source_dir))


def city_flows(fact: DataFrame) -> DataFrame:
    """Origin-destination matrix between pickup and dropoff cities."""
    return (
        fact.groupBy("pickup_city_id", "dropoff_city_id")
        .agg(F.count(F.lit(1)).alias("rides"),
             count_true("is_completed").alias("completed_rides"),
             money_sum(completed("total_fare")).alias("revenue"),
             F.avg(completed("distance_miles")).alias("avg_distance_miles"))
        .withColumn("same_city", F.col("pickup_city_id") == F.col("dropoff_city_id"))
    )


def city_pair_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    return city_flows(fact_rides_upsert(spark, source_dir))


PAYMENT_COLUMNS = [1, 2, 3, 4, 5]


def payment_mix(fact: DataFrame) -> DataFrame:
    """Completed rides per city pivoted by payment method, plus an other column.

    The pivot values are fixed, so Spark needs no extra pass to find them.
    """
    done = fact.where(F.col("is_completed")).withColumn(
        "_pm",
        F.when(F.col("payment_method_id").isin(PAYMENT_COLUMNS),
               F.concat(F.lit("pm_"), F.col("payment_method_id").cast("string")))
        .otherwise(F.lit("pm_other")),
    )
    names = [f"pm_{i}" for i in PAYMENT_COLUMNS] + ["pm_other"]
    pivoted = done.groupBy("pickup_city_id").pivot("_pm", names).agg(F.count(F.lit(1)))
    return pivoted.select(
        "pickup_city_id",
        *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names],
    ).withColumn("completed_rides", sum((F.col(n) for n in names), F.lit(0)).cast("bigint"))


def payment_mix_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    return payment_mix(fact_rides_upsert(spark, source_dir))


def cancellation_breakdown(fact: DataFrame) -> DataFrame:
    """Cancelled rides per city and reason, with the reason's share of the city."""
    per_reason = (
        fact.where(F.col("is_cancelled"))
        .groupBy("pickup_city_id", "cancellation_reason_id")
        .agg(F.count(F.lit(1)).alias("cancelled_rides"),
             F.min("cancellation_reason_name").alias("_name"),
             F.count("driver_id").alias("with_driver"))
    )
    city_total = F.sum("cancelled_rides").over(Window.partitionBy("pickup_city_id"))
    return per_reason.select(
        "pickup_city_id", "cancellation_reason_id",
        F.when(F.col("cancellation_reason_id").isNull(), F.lit("Not given"))
        .otherwise(F.coalesce("_name", F.lit("Unknown"))).alias("reason_name"),
        "cancelled_rides",
        F.round(pct("cancelled_rides", city_total), 2).alias("share_pct"),
        "with_driver",
    )


def cancellation_reason_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    return cancellation_breakdown(fact_rides_upsert(spark, source_dir))


def driver_scorecard(fact: DataFrame) -> DataFrame:
    """Per driver and month: volumes, completion rate, money and ratings."""
    rows = fact.where(F.col("driver_id").isNotNull() & F.col("booking_date").isNotNull())
    latest = F.struct(F.col("booking_timestamp"), F.col("ride_id"))
    return (
        rows.groupBy("driver_id", year_month("booking_date").alias("year_month"))
        .agg(F.count(F.lit(1)).alias("rides"),
             count_true("is_completed").alias("completed_rides"),
             count_true("is_cancelled").alias("cancelled_rides"),
             money_sum(completed("total_fare")).alias("revenue"),
             money_sum(completed("tip_amount")).alias("tips"),
             F.avg("rating").alias("avg_rider_rating"),
             F.max_by("driver_rating", latest).alias("last_driver_rating"))
        .withColumn("completion_rate", F.col("completed_rides") / F.col("rides"))
        .select("driver_id", "year_month", "rides", "completed_rides", "cancelled_rides",
                "completion_rate", "revenue", "tips", "avg_rider_rating", "last_driver_rating")
    )


def driver_monthly_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    return driver_scorecard(fact_rides_upsert(spark, source_dir))


def months_between_keys(a, b):
    """Whole calendar months from ``yyyy-MM`` ``a`` to ``yyyy-MM`` ``b``."""
    def idx(c):
        return F.substring(c, 1, 4).cast("int") * 12 + F.substring(c, 6, 2).cast("int")
    return (idx(b) - idx(a)).cast("int")


def retention(fact: DataFrame) -> DataFrame:
    """Retention by first-ride month.

    Rides are reduced to distinct (passenger, month) pairs first, so even a
    passenger with a huge number of rides contributes one row per month.
    """
    active = (
        fact.where(F.col("passenger_id").isNotNull() & F.col("booking_date").isNotNull())
        .select("passenger_id", year_month("booking_date").alias("month"))
        .distinct()
    )
    first = active.groupBy("passenger_id").agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (
        active.join(first, "passenger_id")
        .groupBy("cohort_month", months_between_keys(F.col("cohort_month"), F.col("month")).alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_passengers"))
        .join(sizes, "cohort_month")
        .select("cohort_month", "months_since", "cohort_size", "active_passengers",
                pct("active_passengers", "cohort_size").alias("retention_pct"))
    )


def monthly_retention_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    return retention(fact_rides_upsert(spark, source_dir))


def rollup_revenue(fact: DataFrame) -> DataFrame:
    """Completed revenue rolled up month > city > payment method > total."""
    rows = fact.where(F.col("is_completed") & F.col("booking_date").isNotNull()).withColumn(
        "year_month", year_month("booking_date"))
    return (
        rows.rollup("year_month", "pickup_city_id", "payment_method_id")
        .agg(F.count(F.lit(1)).alias("rides"),
             money_sum("total_fare").alias("revenue"),
             F.grouping_id().alias("_gid"))
        .select(
            (3 - F.bit_count(F.col("_gid"))).cast("int").alias("level"),
            "year_month", "pickup_city_id", "payment_method_id", "rides", "revenue",
        )
    )


def revenue_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollup_revenue(fact_rides_upsert(spark, source_dir))


def surge_matrix(fact: DataFrame) -> DataFrame:
    """Cancellation rate by surge band and time of day."""
    return (
        with_bands(fact).groupBy("surge_band", "time_of_day")
        .agg(F.count(F.lit(1)).alias("rides"),
             count_true("is_cancelled").alias("cancelled_rides"),
             F.avg("surge_multiplier").alias("avg_surge"))
        .select("surge_band", "time_of_day", "rides", "cancelled_rides",
                pct("cancelled_rides", "rides").alias("cancellation_rate_pct"), "avg_surge")
    )


def surge_cancellation_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return surge_matrix(fact_rides_upsert(spark, source_dir))


def tipping(fact: DataFrame) -> DataFrame:
    """Tipping by payment method and rider rating over completed rides."""
    tipped = F.col("tip_amount") > 0
    return (
        fact.where(F.col("is_completed"))
        .groupBy("payment_method_id", "rating")
        .agg(F.count(F.lit(1)).alias("completed_rides"),
             count_true(tipped).alias("tipped_rides"),
             F.avg(F.when(tipped, F.col("tip_amount"))).alias("avg_tip"),
             F.avg(F.when(tipped & (F.col("subtotal") > 0),
                          100.0 * F.col("tip_amount") / F.col("subtotal"))).alias("avg_tip_pct_of_subtotal"))
        .select("payment_method_id", "rating", "completed_rides", "tipped_rides",
                pct("tipped_rides", "completed_rides").alias("tip_rate_pct"),
                "avg_tip", "avg_tip_pct_of_subtotal")
    )


def tip_rate_by_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    return tipping(fact_rides_upsert(spark, source_dir))


def repeat_pairs(fact: DataFrame, min_rides: int = 3) -> DataFrame:
    """Driver-passenger pairs with at least ``min_rides`` completed rides together."""
    return (
        fact.where(F.col("is_completed") & F.col("driver_id").isNotNull() & F.col("passenger_id").isNotNull())
        .groupBy("driver_id", "passenger_id")
        .agg(F.count(F.lit(1)).alias("rides"),
             F.min("booking_timestamp").alias("first_booking"),
             F.max("booking_timestamp").alias("last_booking"),
             money_sum("total_fare").alias("revenue"))
        .where(F.col("rides") >= min_rides)
    )


def repeat_driver_passenger_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return repeat_pairs(fact_rides_upsert(spark, source_dir))


def top_routes(fact_zones: DataFrame, top: int = 5) -> DataFrame:
    """The busiest zone-to-zone routes per city, ties kept.

    Routes are counted first; ``rank() <= top`` is planned with a
    per-partition group limit, so each city ships only its candidate routes.
    """
    routes = (
        fact_zones.where(F.col("is_completed") & F.col("pickup_location_id").isNotNull()
                         & F.col("dropoff_location_id").isNotNull())
        .groupBy("pickup_city_id", "pickup_location_id", "dropoff_location_id")
        .agg(F.count(F.lit(1)).alias("rides"), F.avg("total_fare").alias("avg_fare"))
    )
    w = Window.partitionBy("pickup_city_id").orderBy(F.col("rides").desc())
    return (
        routes.withColumn("route_rank", F.rank().over(w).cast("int"))
        .where(F.col("route_rank") <= top)
        .select("pickup_city_id", "pickup_location_id", "dropoff_location_id", "rides",
                "route_rank", "avg_fare")
    )


def top_routes_per_city(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_routes(fact_with_zones(spark, source_dir))


def weekly_kpis(fact: DataFrame) -> DataFrame:
    """Weekly (Monday-based) operating KPIs per pickup city."""
    return (
        fact.where(F.col("booking_date").isNotNull())
        .groupBy(week_start("booking_date").alias("week_start"), "pickup_city_id")
        .agg(F.count(F.lit(1)).alias("rides"),
             count_true("is_completed").alias("completed_rides"),
             count_true("is_cancelled").alias("cancelled_rides"),
             F.coalesce(money_sum(completed("total_fare")), F.lit(0.0)).alias("revenue"),
             F.avg("wait_minutes").alias("avg_wait_minutes"))
        .withColumn("cancellation_rate_pct", pct("cancelled_rides", "rides"))
    )


def weekly_city_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return weekly_kpis(fact_rides_upsert(spark, source_dir))


def rebooking_gaps(fact: DataFrame, chunk_seconds: int = 86_400) -> DataFrame:
    """Gaps between consecutive bookings of each passenger.

    The mean gap telescopes to ``(last - first) / (n - 1)``. The largest gap
    is found per (passenger, day) piece plus the gaps across pieces, so a
    passenger with a huge number of rides is never ordered in one task.
    """
    rows = fact.where(F.col("passenger_id").isNotNull() & F.col("booking_timestamp").isNotNull()).select(
        "passenger_id", F.unix_micros("booking_timestamp").alias("_t"))
    rows = rows.withColumn("_chunk", F.floor(F.col("_t") / F.lit(chunk_seconds * 1_000_000)))
    in_chunk = Window.partitionBy("passenger_id", "_chunk").orderBy("_t")
    pieces = (
        rows.withColumn("_gap", F.col("_t") - F.lag("_t").over(in_chunk))
        .groupBy("passenger_id", "_chunk")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_t").alias("_lo"), F.max("_t").alias("_hi"),
             F.max("_gap").alias("_inner_gap"))
    )
    by_chunk = Window.partitionBy("passenger_id").orderBy("_chunk")
    pieces = pieces.withColumn("_cross_gap", F.col("_lo") - F.lag("_hi").over(by_chunk))
    per = pieces.groupBy("passenger_id").agg(
        F.sum("_n").alias("rides"), F.min("_lo").alias("_first"), F.max("_hi").alias("_last"),
        F.greatest(F.max("_inner_gap"), F.max("_cross_gap")).alias("_max_gap"),
    ).where(F.col("rides") >= 2)
    micros_per_hour = SECONDS_PER_HOUR * 1_000_000
    return per.select(
        "passenger_id", F.col("rides").cast("bigint"),
        ((F.col("_last") - F.col("_first")) / (F.col("rides") - 1) / micros_per_hour).alias("avg_gap_hours"),
        (F.col("_max_gap") / micros_per_hour).alias("max_gap_hours"),
        F.timestamp_micros("_first").alias("first_booking"),
        F.timestamp_micros("_last").alias("last_booking"),
    )


def passenger_rebooking_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return rebooking_gaps(fact_rides_upsert(spark, source_dir))


def cumulative_city_revenue(fact: DataFrame) -> DataFrame:
    """Monthly completed revenue per city, running total and share of the month."""
    monthly = (
        fact.where(F.col("is_completed") & F.col("booking_date").isNotNull())
        .groupBy("pickup_city_id", year_month("booking_date").alias("year_month"))
        .agg(F.coalesce(money_sum("total_fare"), F.lit(0.0)).alias("revenue"))
    )
    running = Window.partitionBy("pickup_city_id").orderBy("year_month").rowsBetween(
        Window.unboundedPreceding, 0)
    month_total = F.sum("revenue").over(Window.partitionBy("year_month"))
    return monthly.select(
        "pickup_city_id", "year_month", "revenue",
        F.sum("revenue").over(running).alias("cumulative_revenue"),
        pct("revenue", month_total).alias("month_share_pct"),
    )


def city_cumulative_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return cumulative_city_revenue(fact_rides_upsert(spark, source_dir))


def city_month_driver_rank(fact: DataFrame, top: int = 10) -> DataFrame:
    """Dense rank of drivers by completed rides within city and month, top ranks only."""
    counts = (
        fact.where(F.col("is_completed") & F.col("driver_id").isNotNull() & F.col("booking_date").isNotNull())
        .groupBy("pickup_city_id", year_month("booking_date").alias("year_month"), "driver_id")
        .agg(F.count(F.lit(1)).alias("completed_rides"))
    )
    w = Window.partitionBy("pickup_city_id", "year_month").orderBy(F.col("completed_rides").desc())
    return counts.withColumn("driver_rank", F.dense_rank().over(w).cast("int")).where(
        F.col("driver_rank") <= top)


def driver_city_monthly_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    return city_month_driver_rank(fact_rides_upsert(spark, source_dir))


def coverage_gaps(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Fact rides booked on days the calendar lacks (or with no booking date)."""
    keys = calendar.select(F.col("date_key").alias("booking_date_key"))
    # The calendar's size is fixed by its bounds.
    outside = fact.join(F.broadcast(keys), "booking_date_key", "left_anti")
    return outside.groupBy(year_month("booking_date").alias("year_month")).agg(
        F.count(F.lit(1)).alias("rides"),
        F.min("booking_date").alias("first_date"),
        F.max("booking_date").alias("last_date"),
    )


def calendar_coverage_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return coverage_gaps(fact_rides_upsert(spark, source_dir), dim_date(spark))


def reconcile_fares(fact: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Completed rides whose fare components do not add up."""
    tip = F.coalesce(F.col("tip_amount"), F.lit(0.0))
    diff = F.col("total_fare") - (F.col("subtotal") + tip)
    problem = (
        F.when(F.col("subtotal").isNull() | F.col("total_fare").isNull(), F.lit("missing_amount"))
        .when(F.col("total_fare") < 0, F.lit("negative_total"))
        .when(F.abs(diff) > tolerance, F.lit("total_mismatch"))
    )
    return (
        fact.where(F.col("is_completed"))
        .select("ride_id", problem.alias("problem"), "subtotal", "tip_amount", "total_fare",
                diff.alias("difference"))
        .where(F.col("problem").isNotNull())
    )


def fare_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return reconcile_fares(fact_rides_upsert(spark, source_dir))


# ------------------------------------------------------------ reference SQL
# DuckDB over the source tables, session time zone UTC.

def _with_fact(zones: bool = False) -> str:
    from ridestar.plans.gold import FACT_RIDES_SQL, FACT_WITH_ZONES_SQL
    return f"WITH fact AS ({FACT_WITH_ZONES_SQL if zones else FACT_RIDES_SQL})"


def _money(expr: str, where: str | None = None) -> str:
    filt = f" FILTER (WHERE {where})" if where else ""
    return f"CAST(sum(CAST({expr} AS DECIMAL(24, 6))){filt} AS DOUBLE)"


def _round(expr: str, places: int) -> str:
    return f"CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38, 18)), {places}) AS DOUBLE)"


HOURLY_DEMAND_HEATMAP_SQL = f"""{_with_fact()}
SELECT pickup_city_id, CAST(dayofweek(booking_date) + 1 AS INTEGER) AS day_of_week, booking_hour,
  count(*) AS rides, count(*) FILTER (WHERE is_completed) AS completed_rides,
  count(*) FILTER (WHERE is_cancelled) AS cancelled_rides,
  100.0 * count(*) FILTER (WHERE is_cancelled) / count(*) AS cancellation_rate_pct
FROM fact WHERE booking_timestamp IS NOT NULL GROUP BY 1, 2, 3
"""

CITY_PAIR_FLOWS_SQL = f"""{_with_fact()}
SELECT pickup_city_id, dropoff_city_id, count(*) AS rides,
  count(*) FILTER (WHERE is_completed) AS completed_rides,
  {_money("total_fare", "is_completed")} AS revenue,
  avg(distance_miles) FILTER (WHERE is_completed) AS avg_distance_miles,
  pickup_city_id = dropoff_city_id AS same_city
FROM fact GROUP BY 1, 2
"""

PAYMENT_MIX_BY_CITY_SQL = f"""{_with_fact()}
SELECT pickup_city_id,
  count(*) FILTER (WHERE payment_method_id = 1) AS pm_1, count(*) FILTER (WHERE payment_method_id = 2) AS pm_2,
  count(*) FILTER (WHERE payment_method_id = 3) AS pm_3, count(*) FILTER (WHERE payment_method_id = 4) AS pm_4,
  count(*) FILTER (WHERE payment_method_id = 5) AS pm_5,
  count(*) FILTER (WHERE payment_method_id IS NULL OR payment_method_id NOT IN (1, 2, 3, 4, 5)) AS pm_other,
  count(*) AS completed_rides
FROM fact WHERE is_completed GROUP BY 1
"""

CANCELLATION_REASON_BREAKDOWN_SQL = f"""{_with_fact()},
g AS (SELECT pickup_city_id, cancellation_reason_id, count(*) AS cancelled_rides,
             min(cancellation_reason_name) AS name, count(driver_id) AS with_driver
      FROM fact WHERE is_cancelled GROUP BY 1, 2)
SELECT pickup_city_id, cancellation_reason_id,
  CASE WHEN cancellation_reason_id IS NULL THEN 'Not given' ELSE coalesce(name, 'Unknown') END AS reason_name,
  cancelled_rides,
  {_round("100.0 * cancelled_rides / sum(cancelled_rides) OVER (PARTITION BY pickup_city_id)", 2)} AS share_pct,
  with_driver
FROM g
"""

DRIVER_MONTHLY_SCORECARD_SQL = f"""{_with_fact()}
SELECT driver_id, strftime(booking_date, '%Y-%m') AS year_month, count(*) AS rides,
  count(*) FILTER (WHERE is_completed) AS completed_rides,
  count(*) FILTER (WHERE is_cancelled) AS cancelled_rides,
  count(*) FILTER (WHERE is_completed) / count(*) AS completion_rate,
  {_money("total_fare", "is_completed")} AS revenue,
  {_money("tip_amount", "is_completed")} AS tips,
  avg(rating) AS avg_rider_rating,
  arg_max(driver_rating, booking_timestamp::VARCHAR || '|' || ride_id) AS last_driver_rating
FROM fact WHERE driver_id IS NOT NULL AND booking_date IS NOT NULL GROUP BY 1, 2
"""

REVENUE_ROLLUP_SQL = f"""{_with_fact()},
f AS (SELECT *, strftime(booking_date, '%Y-%m') AS year_month FROM fact
      WHERE is_completed AND booking_date IS NOT NULL)
SELECT CAST(3 - (grouping(year_month) + grouping(pickup_city_id) + grouping(payment_method_id)) AS INTEGER)
         AS level,
  year_month, pickup_city_id, payment_method_id, count(*) AS rides, {_money("total_fare")} AS revenue
FROM f GROUP BY ROLLUP (year_month, pickup_city_id, payment_method_id)
"""

SURGE_CANCELLATION_MATRIX_SQL = f"""{_with_fact()},
b AS (SELECT *,
  CASE WHEN surge_multiplier <= 1.0 THEN '1 No surge' WHEN surge_multiplier <= 1.5 THEN '2 Low (1.0-1.5x)'
       WHEN surge_multiplier <= 2.0 THEN '3 Medium (1.5-2.0x)' ELSE '4 High (2.0x+)' END AS surge_band,
  CASE WHEN booking_hour BETWEEN 5 AND 9 THEN '1 Morning peak (5-9)'
       WHEN booking_hour BETWEEN 10 AND 15 THEN '2 Midday (10-15)'
       WHEN booking_hour BETWEEN 16 AND 19 THEN '3 Evening peak (16-19)'
       WHEN booking_hour BETWEEN 20 AND 23 THEN '4 Night (20-23)' ELSE '5 Late night (0-4)' END AS time_of_day
  FROM fact)
SELECT surge_band, time_of_day, count(*) AS rides, count(*) FILTER (WHERE is_cancelled) AS cancelled_rides,
  100.0 * count(*) FILTER (WHERE is_cancelled) / count(*) AS cancellation_rate_pct,
  avg(surge_multiplier) AS avg_surge
FROM b GROUP BY 1, 2
"""

TIP_RATE_BY_PAYMENT_SQL = f"""{_with_fact()}
SELECT payment_method_id, rating, count(*) AS completed_rides,
  count(*) FILTER (WHERE tip_amount > 0) AS tipped_rides,
  100.0 * count(*) FILTER (WHERE tip_amount > 0) / count(*) AS tip_rate_pct,
  avg(tip_amount) FILTER (WHERE tip_amount > 0) AS avg_tip,
  avg(100.0 * tip_amount / subtotal) FILTER (WHERE tip_amount > 0 AND subtotal > 0) AS avg_tip_pct_of_subtotal
FROM fact WHERE is_completed GROUP BY 1, 2
"""

REPEAT_DRIVER_PASSENGER_PAIRS_SQL = f"""{_with_fact()}
SELECT driver_id, passenger_id, count(*) AS rides, min(booking_timestamp) AS first_booking,
  max(booking_timestamp) AS last_booking, {_money("total_fare")} AS revenue
FROM fact WHERE is_completed AND driver_id IS NOT NULL AND passenger_id IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 3
"""

TOP_ROUTES_PER_CITY_SQL = f"""{_with_fact(zones=True)},
r AS (SELECT pickup_city_id, pickup_location_id, dropoff_location_id, count(*) AS rides,
             avg(total_fare) AS avg_fare
      FROM fact WHERE is_completed AND pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
      GROUP BY 1, 2, 3),
k AS (SELECT *, CAST(rank() OVER (PARTITION BY pickup_city_id ORDER BY rides DESC) AS INTEGER) AS route_rank
      FROM r)
SELECT pickup_city_id, pickup_location_id, dropoff_location_id, rides, route_rank, avg_fare
FROM k WHERE route_rank <= 5
"""

WEEKLY_CITY_KPIS_SQL = f"""{_with_fact()}
SELECT CAST(date_trunc('week', booking_date) AS DATE) AS week_start, pickup_city_id, count(*) AS rides,
  count(*) FILTER (WHERE is_completed) AS completed_rides,
  count(*) FILTER (WHERE is_cancelled) AS cancelled_rides,
  coalesce({_money("total_fare", "is_completed")}, 0.0) AS revenue,
  avg(wait_minutes) AS avg_wait_minutes,
  100.0 * count(*) FILTER (WHERE is_cancelled) / count(*) AS cancellation_rate_pct
FROM fact WHERE booking_date IS NOT NULL GROUP BY 1, 2
"""

CITY_CUMULATIVE_REVENUE_SQL = f"""{_with_fact()},
m AS (SELECT pickup_city_id, strftime(booking_date, '%Y-%m') AS year_month,
             coalesce({_money("total_fare")}, 0.0) AS revenue
      FROM fact WHERE is_completed AND booking_date IS NOT NULL GROUP BY 1, 2)
SELECT pickup_city_id, year_month, revenue,
  sum(revenue) OVER (PARTITION BY pickup_city_id ORDER BY year_month
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_revenue,
  100.0 * revenue / nullif(sum(revenue) OVER (PARTITION BY year_month), 0) AS month_share_pct
FROM m
"""

DRIVER_CITY_MONTHLY_RANK_SQL = f"""{_with_fact()},
c AS (SELECT pickup_city_id, strftime(booking_date, '%Y-%m') AS year_month, driver_id,
             count(*) AS completed_rides
      FROM fact WHERE is_completed AND driver_id IS NOT NULL AND booking_date IS NOT NULL GROUP BY 1, 2, 3),
k AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY pickup_city_id, year_month ORDER BY completed_rides DESC)
                     AS INTEGER) AS driver_rank FROM c)
SELECT * FROM k WHERE driver_rank <= 10
"""

FARE_RECONCILIATION_SQL = f"""{_with_fact()},
p AS (SELECT ride_id, subtotal, tip_amount, total_fare,
        total_fare - (subtotal + coalesce(tip_amount, 0.0)) AS difference,
        CASE WHEN subtotal IS NULL OR total_fare IS NULL THEN 'missing_amount'
             WHEN total_fare < 0 THEN 'negative_total'
             WHEN abs(total_fare - (subtotal + coalesce(tip_amount, 0.0))) > 0.005 THEN 'total_mismatch'
        END AS problem
      FROM fact WHERE is_completed)
SELECT ride_id, problem, subtotal, tip_amount, total_fare, difference FROM p WHERE problem IS NOT NULL
"""

CALENDAR_COVERAGE_GAPS_SQL = f"""{_with_fact()},
cal AS (SELECT CAST(strftime(CAST(d AS DATE), '%Y%m%d') AS INTEGER) AS date_key
        FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2027-12-31', INTERVAL 1 DAY) t(d))
SELECT strftime(booking_date, '%Y-%m') AS year_month, count(*) AS rides,
  min(booking_date) AS first_date, max(booking_date) AS last_date
FROM fact WHERE booking_date_key IS NULL OR booking_date_key NOT IN (SELECT date_key FROM cal)
GROUP BY 1
"""

MONTHLY_RETENTION_COHORTS_SQL = f"""{_with_fact()},
a AS (SELECT DISTINCT passenger_id, strftime(booking_date, '%Y-%m') AS month FROM fact
      WHERE passenger_id IS NOT NULL AND booking_date IS NOT NULL),
c AS (SELECT passenger_id, min(month) AS cohort_month FROM a GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1),
m AS (SELECT c.cohort_month,
        CAST((CAST(a.month[1:4] AS INTEGER) * 12 + CAST(a.month[6:7] AS INTEGER))
           - (CAST(c.cohort_month[1:4] AS INTEGER) * 12 + CAST(c.cohort_month[6:7] AS INTEGER)) AS INTEGER)
          AS months_since,
        count(*) AS active_passengers
      FROM a JOIN c USING (passenger_id) GROUP BY 1, 2)
SELECT m.cohort_month, months_since, cohort_size, active_passengers,
  100.0 * active_passengers / cohort_size AS retention_pct
FROM m JOIN s USING (cohort_month)
"""

PASSENGER_REBOOKING_GAPS_SQL = f"""{_with_fact()},
g AS (SELECT passenger_id, booking_timestamp,
        epoch(booking_timestamp) - epoch(lag(booking_timestamp) OVER (
          PARTITION BY passenger_id ORDER BY booking_timestamp)) AS gap
      FROM fact WHERE passenger_id IS NOT NULL AND booking_timestamp IS NOT NULL)
SELECT passenger_id, count(*) AS rides, avg(gap) / 3600.0 AS avg_gap_hours, max(gap) / 3600.0 AS max_gap_hours,
  min(booking_timestamp) AS first_booking, max(booking_timestamp) AS last_booking
FROM g GROUP BY 1 HAVING count(*) >= 2
"""
