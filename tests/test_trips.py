"""Shared rides and the open-data release against brute-force versions, on rows made up here."""

import os
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest

from test_supply import miles_between

from ridestar.plans.trips import RELEASE_COLUMNS, RELEASE_LEVELS, released_trips, shareable_trips, trip_data_release

TRIP = ("ride_id string, is_completed boolean, pickup_city_id int, booking_hour int, booking_timestamp timestamp, pickup_latitude double, "
        "pickup_longitude double, dropoff_latitude double, dropoff_longitude double")


@pytest.mark.parametrize("minutes, miles", [(15, 2.0), (0, 2.0), (40, 0.5), (15, 9000.0)])
def test_shareable_trips_equal_all_pairs(spark, minutes, miles):
    pick = random.Random(3)
    places = [(40.0, -75.0), (0.0, 0.0), (10.0, 179.99), (10.0, -179.99), (89.99, 20.0), (89.99, -160.0)]
    near = lambda: tuple(x + pick.uniform(-.04, .04) * (abs(x) < 89) for x in pick.choice(places))
    rows = []
    for i in range(700):
        booked = datetime(2025, 4, 1, 22) + timedelta(minutes=pick.randrange(300), seconds=pick.choice([0, 0, 30]))
        start, end = near(), near()
        if i < 60:  # One busy place and time.
            booked, start, end = datetime(2025, 4, 2), (0.0, 0.0), (0.001, 0.001 * pick.random())
        row = [f"r{i}", pick.random() < .9, pick.choice([1, 2, None]), booked.hour, booked, *start, *end]
        if pick.random() < .05:
            row[pick.randrange(4, 9)] = None
        rows.append(tuple(row))
    trips = [r for r in rows if r[1] and None not in r[4:]]
    wanted = defaultdict(lambda: [0, 0])
    for a in trips:
        match = any(a is not b and abs(a[4] - b[4]) <= timedelta(minutes=minutes) and miles_between(a[5:7], b[5:7]) <= miles
                    and miles_between(a[7:9], b[7:9]) <= miles for b in trips)
        wanted[a[2], a[3]][0] += 1
        wanted[a[2], a[3]][1] += match
    got = shareable_trips(spark.createDataFrame(rows, TRIP), minutes, miles).collect()
    assert {(r.pickup_city_id, r.booking_hour): [r.trips, r.shareable_trips] for r in got} == wanted
    assert len(got) == len(wanted)


def test_no_trips(spark):
    assert shareable_trips(spark.createDataFrame([], TRIP)).count() == 0


def test_release_equals_a_plain_version(spark):
    pick = random.Random(4)
    columns = ["passenger_id", "pickup_location_id", "pickup_city_id", "dropoff_city_id", "booking_date", "distance_miles", "total_fare", "is_completed"]
    rows = [(pick.choice([None, *"abcdefgh"]), pick.choice([None, "A", "B", "C", "D"]), pick.choice([None, 1, 2]), pick.choice([1, 2, 3]),
             pick.choice([None, *[date(2025, m, d) for m in (1, 2, 3) for d in (1, 2, 3)]]), pick.choice([None, 0.5, 2.5]), 7.49,
             pick.random() < .8) for _ in range(600)]
    half_up = {None: None, 0.5: 1.0, 2.5: 3.0}
    rest = [dict(zip(columns, r), year_month=r[4].strftime("%Y-%m"), miles=half_up[r[5]], fare=7.0) for r in rows if r[4] and r[7]]
    wanted = Counter()
    for level, keys in enumerate(RELEASE_LEVELS, 1):
        riders = defaultdict(set)
        for r in rest:
            riders[tuple(r[c] for c in keys)].add(r["passenger_id"])
        out = [r for r in rest if len(riders[tuple(r[c] for c in keys)] - {None}) >= 5]
        shown = {"year_month", "miles", "fare", *keys}
        wanted.update((level, *[r[c] if c in shown else None for c in RELEASE_COLUMNS[1:]]) for r in out)
        rest = [r for r in rest if r not in out]
    kinds = "passenger_id string, pickup_location_id string, pickup_city_id int, dropoff_city_id int, booking_date date, distance_miles double, total_fare double, is_completed boolean"
    got = Counter(tuple(r) for r in released_trips(spark.createDataFrame(rows, kinds)).collect())
    assert got == wanted
    assert {key[0] for key in wanted} == {1, 2, 3} and rest


def test_stored_release_is_sorted_by_what_it_shows(spark, data_dir, scratch_dir):
    path = os.path.join(scratch_dir, "release")
    released = trip_data_release(spark, os.path.join(data_dir, "sf0.001"), k=2, release_dir=path)
    assert released.columns == RELEASE_COLUMNS and released.count() > 0
    for name in (f for f in os.listdir(path) if f.endswith(".parquet")):
        rows = [tuple((v is not None, v) for v in r) for r in spark.read.parquet(os.path.join(path, name)).collect()]
        assert rows == sorted(rows)
