"""Payload quarantine against a plain-Python classification of every message."""

import json
import os
from datetime import datetime

import pyarrow.parquet as pq

from ridestar.plans.bronze import malformed_payload_quarantine
from ridestar.schema import RIDE_FIELDS
from ridestar.sources.stream import decode_events, payload_problems

KINDS = {n: type(t).__name__ for n, t in RIDE_FIELDS}


def _fits(kind, v):
    if kind == "StringType":
        return isinstance(v, str)
    if kind == "IntegerType":
        return isinstance(v, int) and not isinstance(v, bool) and -2**31 <= v < 2**31
    if kind == "DoubleType":
        return isinstance(v, (int, float)) and not isinstance(v, bool)
    if not isinstance(v, str):
        return False
    try:
        datetime.fromisoformat(v.replace("Z", "+00:00"))
        return True
    except ValueError:
        return False


def _classify(value):
    if value is None:
        return "empty", []
    try:
        obj = json.loads(value.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return "not_json", []
    if not isinstance(obj, dict):
        return "not_json", []
    bad = sorted(n for n, k in KINDS.items() if obj.get(n) is not None and not _fits(k, obj[n]))
    if bad:
        return "bad_fields", bad
    if obj.get("ride_id") is None:
        return "no_ride_id", []
    return None, []


def test_quarantine_matches_python(spark, data_dir):
    src = os.path.join(data_dir, "sf0.01")
    topic = pq.read_table(os.path.join(src, "ride_stream.parquet")).to_pylist()
    want = {}
    for m in topic:
        problem, bad = _classify(m["value"])
        if problem:
            want[(m["partition"], m["offset"])] = (problem, bad)
    got = {(r["partition"], r["offset"]): (r["problem"], list(r["bad_fields"]))
           for r in malformed_payload_quarantine(spark, src).collect()}
    assert got == want
    assert {p for p, _ in want.values()} >= {"empty", "not_json", "bad_fields"}


def test_loose_payloads_are_not_accepted(spark):
    # Payloads made up for the test, each with what is wrong with it.
    payloads = [
        (b'{"ride_id": "a", "booking_timestamp": "2025-04-01T10:00:00Z"}', None, []),
        (b'{"ride_id": "a", "booking_timestamp": "2025-04-01T10:00:00.123456Z"}', None, []),
        (b'{"ride_id": "a", "booking_timestamp": "2025-04-01T12:00:00+02:00"}', None, []),
        (b'{"ride_id": "a", "booking_timestamp": "2025-04-01T10:00:00"}', "bad_fields", ["booking_timestamp"]),
        (b'{"ride_id": "a", "total_fare": "NaN"}', "bad_fields", ["total_fare"]),
        (b"{'ride_id': 'a'}", "not_json", []),
        (b'["a"]', "not_json", []),
        (b'"a"', "not_json", []),
        (b"{}", "no_ride_id", []),
        (b'{"ride_id": null, "rating": 4}', "no_ride_id", []),
        (b'{"ride_id": "a", "booking_timestamp": "2025-04-01T10:00Z"}', None, []),
        (b'{"ride_id": "a", "booking_timestamp": "2025-04-01T12:00:00+0200"}', None, []),
        (b'{"ride_id": "a", "booking_timestamp": "2025-04-01T10:00:00.123456789Z"}', None, []),
        (b'{"ride_id": "a", "booking_timestamp": 1743501600}', "bad_fields", ["booking_timestamp"]),
        (b'{"ride_id": 7}', "bad_fields", ["ride_id"]),
        (b'{"ride_id": {"id": "a"}, "driver_name": [1], "rating": "5"}', "bad_fields", ["driver_name", "rating", "ride_id"]),
        (b'{"ride_id": "a"} trailing', "not_json", []),
        (b'{"ride_id": "a"}]', "not_json", []),
        (b'{"ride_id": "a"}{"ride_id": "b"}', "not_json", []),
        (b' {"ride_id": "a", "total_fare": 1e1, "other": [{}]} ', None, []),
    ]
    rows = [(None, value, "t", 0, i, datetime(2025, 4, 1)) for i, (value, _, _) in enumerate(payloads)]
    messages = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    found = {r["offset"]: (r["problem"], r["bad_fields"]) for r in payload_problems(messages).collect()}
    assert found == {i: (problem, fields) for i, (_, problem, fields) in enumerate(payloads)}
    rides = {r["offset"]: r for r in decode_events(messages).collect()}
    assert [i for i, r in rides.items() if r["booking_timestamp"]] == [0, 1, 2, 10, 11, 12]
    assert [i for i, r in rides.items() if r["ride_id"]] == [0, 1, 2, 3, 4, 10, 11, 12, 13, 19]


def test_strings_that_look_like_other_values_are_kept(spark):
    # Payloads made up for the test; only the last one has other values than strings.
    payloads = [b'{"ride_id": "7", "driver_name": "true", "pickup_address": "[1]"}', b'{"ride_id": "a\\n7", "driver_name": "-1.5e3"}',
                b'{"ride_id": "7", "driver_name": true, "pickup_address": [1]}']
    rows = [(None, value, "t", 0, i, datetime(2025, 4, 1)) for i, value in enumerate(payloads)]
    messages = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    found = decode_events(messages).orderBy("offset").select("ride_id", "driver_name", "pickup_address").collect()
    assert [tuple(r) for r in found] == [("7", "true", "[1]"), ("a\n7", "-1.5e3", None), ("7", None, None)]
    assert [r["problem"] for r in payload_problems(messages).orderBy("offset").collect()] == [None, None, "bad_fields"]
