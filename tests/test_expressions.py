from pyspark.sql import functions as F
from ridestar.functions.rides import is_cancelled, is_completed, minutes_between, utc_date, utc_hour


def _values(spark, values, typ, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_status_flags_three_valued(spark):
    # Labels as a lookup might deliver them: padded, mixed case, a trailing tab.
    labels = ["Completed", "  FINISHED ", "complete", "Cancelled\t", "canceled", "Booked", None]
    done = _values(spark, labels, "string", is_completed)
    cancelled = _values(spark, labels, "string", is_cancelled)
    assert done == [True, True, True, False, False, False, None]
    assert cancelled == [False, False, False, False, True, False, None]


def test_utc_parts_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2025-01-01T02:30:00Z",)], "s string").select(
            F.to_timestamp("s").alias("t"))
        row = df.select(utc_date("t").alias("d"), utc_hour("t").alias("h")).first()
        assert str(row["d"]) == "2025-01-01" and row["h"] == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_minutes_between_whole_seconds(spark):
    df = spark.createDataFrame([("2025-01-01 10:00:00.900", "2025-01-01 10:01:00.100")], "a string, b string")
    df = df.select(F.to_timestamp("a").alias("a"), F.to_timestamp("b").alias("b"))
    assert df.select(minutes_between("a", "b")).first()[0] == 1.0


def test_status_labels_as_delivered(spark, data_dir):
    import os

    from ridestar.plans.scalars import fn_string
    rows = {(r["ride_status"], r["is_completed"], r["is_cancelled"])
            for r in fn_string(spark, os.path.join(data_dir, "sf0.01")).collect()}
    assert ("Cancelled\t", False, False) in rows
    assert (" completed ", True, False) in rows
    assert ("FINISHED", True, False) in rows
    assert ("canceled", False, True) in rows
