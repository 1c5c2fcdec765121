"""The scalar function jobs on edge values; all rows are made up here."""

import datetime as dt

import pytest

from ridestar.plans import scalars
from ridestar.schema import RIDE_SCHEMA, TOPIC_SCHEMA

UTC = dt.timezone.utc


def at(*parts):
    return dt.datetime(*parts, tzinfo=UTC)


def rides(spark, *rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in RIDE_SCHEMA.fields) for r in rows], RIDE_SCHEMA)


def by_ride(df):
    return {r["ride_id"]: r for r in df.collect()}


@pytest.fixture()
def history(spark, monkeypatch):
    rows = rides(spark, {"ride_id": "new year", "booking_timestamp": at(2024, 12, 30, 23, 59, 59), "pickup_timestamp": at(2024, 12, 31, 0, 1, 29)},
                 {"ride_id": "leap", "booking_timestamp": at(2024, 2, 29), "pickup_timestamp": at(2024, 2, 28, 23, 59)},
                 {"ride_id": "before 1970", "booking_timestamp": at(1969, 12, 31, 23, 59, 59)}, {"ride_id": "none"})
    monkeypatch.setattr(scalars, "history_rows", lambda *_: rows)


@pytest.fixture()
def topic(spark, monkeypatch):
    def use(*rows):
        log = spark.createDataFrame([(k, v, "rides", p, o, at(2025, 5, 31, 23, 59, 59)) for k, v, p, o in rows], TOPIC_SCHEMA)
        monkeypatch.setattr(scalars, "read_event_log", lambda *_: log)
    return use


def test_casts(spark, topic):
    topic((b"R1", None, 0, 2**31 - 1), (None, None, 7, 2**31))
    big, over = sorted(scalars.fn_cast(spark, "").collect(), key=lambda r: r.offset)
    assert (big.event_key, big.offset_int, str(big.kafka_date)) == ("R1", 2**31 - 1, "2025-05-31")
    assert (over.event_key, over.offset_int, over.partition_long) == (None, None, 7)


@pytest.mark.parametrize("payload, expected", [
    (b'{"ride_id": "R1", "ride_status_id": 3, "total_fare": 12, "booking_timestamp": "2025-05-01T10:00Z"}', ("R1", 3, 12.0, True, False)),
    (b'{"ride_id": 5, "ride_status_id": "3", "total_fare": "12.5", "booking_timestamp": 1746093600}', (None, None, None, False, False)),
    (b'{"ride_id": {"a": 1}, "total_fare": null}', (None, None, None, False, False)),
    (b'{"ride_id": "R1"} more', (None, None, None, False, True)),
    (b'{"ride_id": "R1', (None, None, None, False, True)),
    (b"\xff\xfe", (None, None, None, False, True)),
    (None, (None, None, None, False, True)),
])
def test_json_fields_keep_their_kind(spark, topic, payload, expected):
    topic((None, payload, 0, 0))
    row = scalars.fn_json(spark, "").first()
    assert (row.ride_id, row.ride_status_id, row.total_fare, row.booking_timestamp is not None, row.payload_missing) == expected


def test_date_formats(spark, history):
    got = by_ride(scalars.fn_date_format(spark, ""))
    assert set(got) == {"new year", "leap", "before 1970"}
    assert got["leap"][3:] == (20240229, "February", "2024-02", "Thursday")
    assert got["before 1970"].date_key == 19691231


def test_date_parts(spark, history):
    got = by_ride(scalars.fn_date_parts(spark, ""))
    # The Monday before New Year belongs to the first ISO week of 2025.
    assert got["new year"][2:] == (2024, 4, 12, 30, 2, 1, 23)
    assert got["leap"][2:] == (2024, 1, 2, 29, 5, 9, 0)


def test_date_conversions(spark, history):
    got = by_ride(scalars.fn_date_convert(spark, ""))
    assert (str(got["leap"].week_start_date), got["leap"].wait_minutes) == ("2024-02-26", -1.0)
    assert (str(got["new year"].week_start_date), got["new year"].wait_minutes) == ("2024-12-30", 1.5)
    assert got["before 1970"].booking_epoch_seconds == -1
    assert got["none"][1:] == (None,) * 6


def test_month_lengths(spark, history):
    got = {str(r.month_start): (r.days, str(r.month_end)) for r in scalars.fn_array(spark, "").collect()}
    assert got == {"2024-12-01": (31, "2024-12-31"), "2024-02-01": (29, "2024-02-29"), "1969-12-01": (31, "1969-12-31")}


def test_arithmetic(spark, monkeypatch):
    fact = rides(spark, {"ride_id": "a", "total_fare": 10.0, "subtotal": 8.0, "tip_amount": 2.0, "distance_miles": 4.0},
                 {"ride_id": "no miles", "total_fare": 10.0, "distance_miles": 0.0}, {"ride_id": "none"})
    monkeypatch.setattr(scalars, "fact_rides_upsert", lambda *_: fact)
    got = by_ride(scalars.fn_math(spark, ""))
    assert got["a"][5:] == (2.5, 2.5, 2.0, -2.0, 3.333)
    assert got["no miles"].fare_per_mile is None and got["no miles"].extras is None
    assert got["none"][1:] == (None,) * 9


def test_buckets_of_a_box(spark, monkeypatch):
    points = {"low": (0.0, 0.0), "high": (14.0, 10.0), "middle": (7.0, 5.0), "none": (None, 1.0)}
    fact = rides(spark, *[{"ride_id": k, "pickup_longitude": x, "pickup_latitude": y} for k, (x, y) in points.items()])
    monkeypatch.setattr(scalars, "fact_rides_upsert", lambda *_: fact)
    got = {k: (r.lon_bin, r.lat_bin) for k, r in by_ride(scalars.fn_width_bucket(spark, "")).items()}
    assert got == {"low": (1, 1), "high": (15, 11), "middle": (8, 6)}


def test_conditions(spark, monkeypatch):
    columns = ("ride_id string, booking_hour int, distance_miles double, surge_multiplier double, cancellation_reason_name string, "
               "ride_status_id int, pickup_timestamp timestamp, booking_date date, booking_date_key int")
    fact = spark.createDataFrame([("saturday", 9, 0.0, 1.0, None, 3, None, dt.date(2025, 3, 1), 20250301),
                                  ("none", None, None, None, "Late", None, None, None, None)], columns)
    monkeypatch.setattr(scalars, "fact_rides_upsert", lambda *_: fact)
    got = by_ride(scalars.fn_conditional(spark, ""))
    weekend, none = got["saturday"], got["none"]
    assert (weekend.cancellation_reason_name, weekend.distance_or_null, weekend.morning, weekend.open_status, weekend.is_weekend) == (
        "Not cancelled", None, True, True, True)
    assert (none.cancellation_reason_name, none.morning, none.open_status, none.no_pickup, none.is_weekend) == ("Late", None, None, True, None)
