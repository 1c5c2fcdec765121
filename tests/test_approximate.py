"""Queries with approximate or iterative answers, checked against exact
brute-force computations in Python over the same rows."""

import math
import os
from collections import Counter, defaultdict

import pytest

from ridestar.plans import gold, sketches


@pytest.fixture(scope="module")
def source(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def fact_rows(spark, source):
    cols = ["ride_id", "passenger_id", "pickup_city_id", "booking_date", "booking_hour", "is_completed",
            "total_fare", "wait_minutes", "pickup_location_id", "dropoff_location_id"]
    return [r.asDict() for r in gold.fact_with_zones(spark, source).select(*cols).collect()]


def test_distinct_riders_within_five_percent(spark, source, fact_rows):
    exact = defaultdict(set)
    rides = Counter()
    for r in fact_rows:
        if r["passenger_id"] is not None and r["booking_date"] is not None:
            exact[(r["booking_date"], r["pickup_city_id"])].add(r["passenger_id"])
            rides[(r["booking_date"], r["pickup_city_id"])] += 1
    got = sketches.approx_daily_distinct_riders(spark, source).collect()
    assert len(got) == len(exact)
    for g in got:
        k = (g["booking_date"], g["pickup_city_id"])
        assert abs(g["approx_passengers"] - len(exact[k])) <= 0.05 * len(exact[k])
        assert g["rides"] == rides[k]


def _rank_ok(values, v, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return any(abs(r - target) <= 0.01 * n + 1e-9 for r in ranks)


def test_fare_quantiles_rank_error(spark, source, fact_rows):
    fares = defaultdict(list)
    for r in fact_rows:
        if r["is_completed"] and r["total_fare"] is not None:
            fares[r["pickup_city_id"]].append(r["total_fare"])
    for g in sketches.fare_quantiles_by_city(spark, source).collect():
        vals = fares[g["pickup_city_id"]]
        assert g["completed_rides"] == len(vals)
        assert g["p50"] <= g["p90"] <= g["p99"]
        for q, v in ((0.5, g["p50"]), (0.9, g["p90"]), (0.99, g["p99"])):
            assert _rank_ok(vals, v, q)


def test_wait_percentiles_rank_error(spark, source, fact_rows):
    waits = defaultdict(list)
    for r in fact_rows:
        if r["wait_minutes"] is not None:
            waits[(r["pickup_city_id"], r["booking_hour"])].append(r["wait_minutes"])
    got = sketches.wait_time_percentiles(spark, source).collect()
    assert len(got) == len(waits)
    for g in got:
        vals = waits[(g["pickup_city_id"], g["booking_hour"])]
        assert g["rides"] == len(vals)
        assert _rank_ok(vals, g["p50_wait"], 0.5) and _rank_ok(vals, g["p90_wait"], 0.9)


def test_frequent_zones_support(spark, source, fact_rows):
    counts = Counter(r["pickup_location_id"] for r in fact_rows if r["pickup_location_id"] is not None)
    n = sum(counts.values())
    got = {g["pickup_location_id"]: g["est_rides"] for g in sketches.frequent_pickup_zones(spark, source).collect()}
    for zone, c in counts.items():
        if c >= 0.005 * n:
            assert zone in got
        if c < 0.004 * n:
            assert zone not in got
    for zone, est in got.items():
        assert abs(est - counts[zone]) <= 0.001 * n


def test_stratified_sample_sizes_and_weights(spark, source, fact_rows):
    sizes = Counter(r["pickup_city_id"] for r in fact_rows)
    got = sketches.stratified_ride_sample(spark, source).collect()
    assert len({g["ride_id"] for g in got}) == len(got)
    per = Counter(g["pickup_city_id"] for g in got)
    for city, n in sizes.items():
        k = per.get(city, 0)
        assert abs(k - 0.01 * n) <= 3 * math.sqrt(0.01 * n) + 1
    for g in got:
        assert math.isclose(g["sample_weight"], sizes[g["pickup_city_id"]] / per[g["pickup_city_id"]])
