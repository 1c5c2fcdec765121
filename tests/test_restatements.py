"""Restated revenue and freshness against a fact that is rebuilt in Python after every refresh."""

import os
from collections import defaultdict
from datetime import UTC, datetime

from pyspark.sql import functions as F

from ridestar.functions.rides import ride_event_ts
from ridestar.operators.latest import row_fingerprint
from ridestar.plans.restatements import HISTORY, fact_freshness, freshness, refresh_number, restated_days, revenue_restatements, winning_spans
from ridestar.plans.silver import silver_rides_enrich
from ridestar.schema import SILVER_COLUMNS, STAGING_COLUMNS

COMPLETED = {"completed", "complete", "finished"}


def rebuilt(silver, numbers):
    """For each refresh number in order: the fact as ``{ride_id: observation}``."""
    rows = silver.select("*", ride_event_ts().alias("ts"), row_fingerprint(STAGING_COLUMNS).alias("fp"), refresh_number("kafka_timestamp").alias("number")).collect()
    least = datetime.min
    best = {}
    for number in sorted(numbers):
        for r in rows:
            if r.number != number or r.ride_id is None or r.ts is None:
                continue
            order = (r.ts, r.source == "live", r.kafka_timestamp or least, r.partition or 0, r.offset or 0, r.fp)
            if r.ride_id not in best or order > best[r.ride_id][0]:
                best[r.ride_id] = order, r
        yield number, {i: r for i, (_, r) in best.items()}


def day_of(row):
    done = (row.ride_status or "-").strip(" ").lower() in COMPLETED and row.booking_timestamp
    return row.booking_timestamp.date() if done else None


def check(spark, silver, numbers, fresh, restated):
    wanted_fresh, wanted_days, before = {}, {}, {}
    for number, fact in rebuilt(silver, numbers):
        date = None if number == HISTORY else datetime.fromtimestamp(86_400 * number, UTC).date()
        wanted_fresh[date] = tuple(max((r[c] for r in fact.values() if r[c]), default=None) for c in ("booking_timestamp", "kafka_timestamp"))
        days = defaultdict(dict)
        for i, r in fact.items():
            if day_of(r):
                days[day_of(r)][i] = r.total_fare
        for day in days.keys() | before.keys():
            old, new = before.get(day, {}), days.get(day, {})
            if changed := [i for i in old.keys() | new.keys() if (i in old, old.get(i)) != (i in new, new.get(i))]:
                wanted_days[day, date] = len(new), round(sum(f for f in new.values() if f), 2), len(changed)
        before = dict(days)
    assert {r.refresh_date: (r.newest_booking, r.newest_broker_time) for r in fresh.collect()} == wanted_fresh
    rows = restated.collect()
    assert {(r.booking_date, r.refresh_date): (r.completed_rides, round(r.revenue, 2), r.changed_rides) for r in rows} == wanted_days
    assert len(rows) == len(wanted_days)


def test_both_equal_a_fact_rebuilt_per_refresh(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    topic = spark.read.parquet(f"{source}/ride_stream.parquet").select(refresh_number("timestamp").alias("n")).distinct()
    numbers = {HISTORY, *(r.n for r in topic.collect())}
    check(spark, silver_rides_enrich(spark, source), numbers, fact_freshness(spark, source), revenue_restatements(spark, source))


def test_newest_booking_can_fall_and_rides_can_move(spark, data_dir):
    # Rides made up for the test: (ride, day of the message, status, booking, pickup, fare).
    made_up = [("a", None, "Completed", "2025-04-02 10:00", None, 10.0), ("b", None, "Completed", "2025-04-01 09:00", None, 5.5),
               ("a", "2025-04-03 01:00", "In Progress", None, "2025-04-02 10:05", None),  # lacks its booking time
               ("b", "2025-04-03 02:00", "Completed", "2025-04-02 09:00", None, 5.5),  # booked for another day
               ("b", "2025-04-04 02:00", "Completed", "2025-04-02 09:00", None, None),  # lost its fare
               ("b", "2025-04-05 02:00", "Completed", "2025-04-01 09:00", None, 7.0),  # older than what is known
               ("b", "2025-04-06 02:00", "Cancelled", "2025-04-03 09:00", None, None)]
    rides = spark.createDataFrame([(*r, i) for i, r in enumerate(made_up)],
                                  "ride_id string, k string, ride_status string, b string, p string, total_fare double, offset long")
    given = {"kafka_timestamp": F.col("k").cast("timestamp"), "booking_timestamp": F.col("b").cast("timestamp"), "pickup_timestamp": F.col("p").cast("timestamp"),
             "source": F.when(F.col("k").isNull(), "history").otherwise("live")}
    types = dict(silver_rides_enrich(spark, os.path.join(data_dir, "sf0.001")).dtypes)
    silver = rides.select(*[given[c].alias(c) if c in given else F.col(c) if c in rides.columns else F.lit(None).cast(types[c]).alias(c) for c in SILVER_COLUMNS])
    numbers = {HISTORY, *(r.n for r in silver.where("source = 'live'").select(refresh_number("kafka_timestamp").alias("n")).collect())}
    spans = winning_spans(silver)
    fresh = freshness(spans, spark.createDataFrame([(n,) for n in numbers], "number int"))
    newest = [r.newest_booking for r in sorted(fresh.collect(), key=lambda r: (r.refresh_date is not None, r.refresh_date))]
    assert newest[1] < newest[0]
    check(spark, silver, numbers, fresh, restated_days(spans))
