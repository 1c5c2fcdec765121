import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from ridestar.operators.history import scd2_history
from ridestar.operators.latest import latest_per_key

T0 = datetime(2025, 1, 1)
SCHEMA = "k string, a string, r double, effective_ts timestamp, seq long"


def _dim(spark, rows, chunk_seconds=3600, untracked=("r",)):
    df = spark.createDataFrame(rows, SCHEMA)
    out = scd2_history(df, "k", ["a"], list(untracked), [F.col("seq").desc()], chunk_seconds=chunk_seconds)
    rows = [(r["k"], r["a"], r["__START_AT"], r["__END_AT"], r["r"] if "r" in r else None)
            for r in out.collect()]
    return sorted(rows, key=lambda x: (x[0], x[2]))


def t(h):
    return T0 + timedelta(hours=h)


def test_late_row_splits_history(spark):
    rows = [("d", "A", 1.0, t(1), 1), ("d", "A", 1.0, t(3), 2), ("d", "B", 1.0, t(2), 3)]
    assert [(a, s, e) for _, a, s, e, _ in _dim(spark, rows)] == [
        ("A", t(1), t(2)), ("B", t(2), t(3)), ("A", t(3), None)]


def test_untracked_changes_in_place(spark):
    rows = [("d", "A", 4.5, t(1), 1), ("d", "A", 4.8, t(2), 2)]
    assert _dim(spark, rows) == [("d", "A", t(1), None, 4.8)]


def test_null_is_a_value(spark):
    rows = [("d", "A", 1.0, t(1), 1), ("d", None, 1.0, t(2), 2), ("d", None, 1.0, t(3), 3)]
    got = [(a, s, e) for _, a, s, e, _ in _dim(spark, rows)]
    assert sorted(got, key=lambda x: x[1]) == [("A", t(1), t(2)), (None, t(2), None)]


def test_same_time_keeps_last_arrival(spark):
    rows = [("d", "A", 1.0, t(1), 1), ("d", "B", 1.0, t(1), 2)]
    assert [(a, s, e) for _, a, s, e, _ in _dim(spark, rows)] == [("B", t(1), None)]


def _brute(rows):
    by_key = {}
    for k, a, r, ts, seq in rows:
        cur = by_key.setdefault(k, {})
        if ts not in cur or cur[ts][2] < seq:
            cur[ts] = (a, r, seq)
    out = []
    for k, obs in by_key.items():
        times = sorted(obs)
        versions = []
        for ts in times:
            a, r, _ = obs[ts]
            if not versions or versions[-1][0] != a:
                versions.append([a, ts, r])
            else:
                versions[-1][2] = r
        for i, (a, start, r) in enumerate(versions):
            end = versions[i + 1][1] if i + 1 < len(versions) else None
            out.append((k, a, start, end, r))
    return sorted(out, key=lambda x: (x[0], x[2]))


def test_matches_brute_force_with_hot_key_across_chunks(spark):
    rnd = random.Random(5)
    rows = []
    seq = 0
    for _ in range(400):
        # One key takes most rows, spread over many time chunks.
        k = "hot" if rnd.random() < 0.6 else f"k{rnd.randint(0, 9)}"
        seq += 1
        rows.append((k, rnd.choice(["A", "B", None]), float(seq), t(rnd.randint(0, 200)), seq))
    got = sorted(_dim(spark, rows, chunk_seconds=7200), key=lambda x: (x[0], x[2]))
    assert got == _brute(rows)
    for chunk in (60, 86400 * 30):
        assert sorted(_dim(spark, rows, chunk_seconds=chunk), key=lambda x: (x[0], x[2])) == got


def test_latest_per_key_late_and_tie(spark):
    rows = [("r1", "completed", t(1.5), 1), ("r1", "booked", t(1), 2),
            ("r2", "booked", t(1), 1), ("r2", "cancelled", t(1), 2)]
    df = spark.createDataFrame(rows, "k string, s string, ts timestamp, off long")
    out = latest_per_key(df, ["k"], [F.col("ts").desc(), F.col("off").desc()])
    assert {r["k"]: r["s"] for r in out.collect()} == {"r1": "completed", "r2": "cancelled"}
