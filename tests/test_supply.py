"""Supply reports and interval overlaps against brute-force versions, on rows made up here."""

import math
import os
import random
from datetime import UTC, datetime, timedelta

import duckdb

from ridestar.operators.intervals import overlapping_pairs
from ridestar.plans.bronze import decoded_messages, ride_stream_ingest
from ridestar.plans.gold import fact_rides_upsert
from ridestar.plans.supply import EARTH_MILES, SUPPLY_GAPS_SQL, dropped_message_impact, free_drivers_near, supply_gaps

START = datetime(2025, 4, 1)


def miles_between(a, b):
    (la, lo), (ka, ko) = [tuple(map(math.radians, p)) for p in (a, b)]
    h = math.sin((ka - la) / 2) ** 2 + math.cos(la) * math.cos(ka) * math.sin((ko - lo) / 2) ** 2
    return 2 * EARTH_MILES * math.asin(math.sqrt(min(1, h)))


def test_free_drivers_equal_brute_force(spark):
    pick = random.Random(11)
    places = [(40.0, -75.0), (0.0, 0.0), (10.0, 179.99), (10.0, -179.99), (89.99, 20.0), (89.99, -160.0), (-33.0, 151.0)]
    near = lambda: tuple(round(x + pick.uniform(-.06, .06), 4) for x in pick.choice(places))
    rows = []
    for i in range(900):
        begin = START + timedelta(minutes=pick.randrange(600), seconds=pick.choice([0, 0, 30]))
        end = begin + timedelta(minutes=pick.choice([0, 5, 10, 30, 3000, -5])) if pick.random() < .9 else None
        lat, lon = near() if pick.random() < .95 else (None, 1.0)
        rows.append((f"t{i}", 4, 1, None, f"d{pick.randrange(60)}" if pick.random() < .95 else None, None, None, begin, end, lat, lon))
    for i in range(300):
        lat, lon = near() if pick.random() < .95 else (None, None)
        booked = START + timedelta(minutes=pick.randrange(700)) if pick.random() < .95 else None
        rows.append((f"u{i}", 10, 2, booked, None, lat, lon, None, None, None, None))
    fact = spark.createDataFrame(rows, "ride_id string, ride_status_id int, pickup_city_id int, booking_timestamp timestamp, driver_id string, "
                                 "pickup_latitude double, pickup_longitude double, pickup_timestamp timestamp, dropoff_timestamp timestamp, "
                                 "dropoff_latitude double, dropoff_longitude double")
    trips = [r for r in rows if r[4] and r[8] and r[8] >= r[7]]
    wanted = {}
    for ride, status, _, b, _, lat, lon, *_ in rows:
        if status == 10 and b and lat is not None:
            found = {}
            for _, _, _, _, driver, _, _, _, e, dlat, dlon in trips:
                if b - timedelta(minutes=30) <= e <= b and dlat is not None and (far := miles_between((lat, lon), (dlat, dlon))) <= 5:
                    if not any(t[4] == driver and t[7] <= b and t[8] > e for t in trips):
                        found[driver] = min(far, found.get(driver, far))
            wanted[ride] = len(found), round(min(found.values()), 6) if found else None
    got = {r.ride_id: (r.free_drivers, None if r.nearest_miles is None else round(r.nearest_miles, 6)) for r in free_drivers_near(fact).collect()}
    assert got == wanted
    assert sum(n > 0 for n, _ in wanted.values()) > 50


def test_overlaps_with_a_trip_that_ends_in_the_year_9999(spark):
    pick = random.Random(2)
    rows = []
    for i in range(150):
        begin = START + timedelta(minutes=pick.randrange(3000))
        rows.append((pick.choice("ab"), f"r{i:03}", begin, begin + timedelta(minutes=pick.choice([10, 60, 61, 600]))))
    rows += [("a", "wrong", START + timedelta(minutes=100), datetime(9999, 12, 31)), rows[0]]
    trips = spark.createDataFrame(rows, "d string, r string, s timestamp, e timestamp")
    wanted = sorted((x[0], x[1], y[1], (min(x[3], y[3]) - max(x[2], y[2])).total_seconds())
                    for x in rows for y in rows if x[0] == y[0] and x[1] < y[1] and x[2] < y[3] and y[2] < x[3])
    assert sorted(map(tuple, overlapping_pairs(trips, "d", "r", "s", "e").collect())) == wanted


def test_supply_gaps_equal_sql(spark, data_dir):
    live = ride_stream_ingest(spark, os.path.join(data_dir, "sf0.01")).select("ride_id", "driver_id", "ride_status_id", "pickup_city_id", "booking_timestamp")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.register("live", live.toArrow())
    wanted = con.execute(SUPPLY_GAPS_SQL).fetchall()
    got = supply_gaps(live).collect()
    plain = lambda rows: sorted(((h.astimezone(UTC).replace(tzinfo=None) if h.tzinfo else h), c is None, c or 0, r, a) for h, c, r, a in rows)
    assert wanted and plain(got) == plain(wanted)


def test_dropped_messages_equal_a_plain_count(spark, data_dir):
    source = os.path.join(data_dir, "sf0.01")
    fact = {r.ride_id: r.ride_status_id for r in fact_rides_upsert(spark, source).select("ride_id", "ride_status_id").collect()}
    kept, dropped = {}, {}
    for m in decoded_messages(spark, source).collect():
        place = dropped if m.ride_id is None or (m.total_fare is not None and m.total_fare < 0) else kept
        if (ride := m.ride_id or m.event_key) is not None:
            place.setdefault(ride, []).append((m.kafka_timestamp, m.partition, m.offset))
    wanted = set()
    for ride, places in dropped.items():
        last = max(kept.get(ride, []), default=None)
        if after := [p for p in places if last is None or p > last]:
            wanted.add((ride, len(after), max(after)[0], last and last[0], ride in fact, fact.get(ride)))
    assert wanted and set(map(tuple, dropped_message_impact(spark, source).collect())) == wanted
