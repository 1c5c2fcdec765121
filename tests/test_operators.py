import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F
from ridestar.operators.intervals import overlapping_pairs, union_length
from ridestar.operators.sampling import stratified_sample

T0 = datetime(2025, 1, 1)


def _intervals(n=120, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        s = T0 + timedelta(minutes=rnd.randint(0, 600))
        rows.append((f"d{rnd.randint(0, 3)}", f"r{i:03d}", s, s + timedelta(minutes=rnd.randint(1, 90))))
    return rows


def test_overlapping_pairs_match_brute_force(spark):
    rows = _intervals()
    df = spark.createDataFrame(rows, "d string, r string, s timestamp, e timestamp")
    got = sorted((x["d"], x["r_a"], x["r_b"], x["overlap_seconds"])
                 for x in overlapping_pairs(df, "d", "r", "s", "e", bucket_seconds=1800).collect())
    want = []
    for d1, r1, s1, e1 in rows:
        for d2, r2, s2, e2 in rows:
            if d1 == d2 and r1 < r2 and s1 < e2 and s2 < e1:
                want.append((d1, r1, r2, (min(e1, e2) - max(s1, s2)).total_seconds()))
    assert got == sorted(want)


def test_union_length_matches_brute_force(spark):
    rows = _intervals(80, 9)
    df = spark.createDataFrame(rows, "d string, r string, s timestamp, e timestamp")
    got = {x["d"]: x["union_seconds"] for x in union_length(df, ["d"], "s", "e").collect()}
    for d in got:
        minutes = set()
        for dd, _, s, e in rows:
            if dd == d:
                m = s
                while m < e:
                    minutes.add(m)
                    m += timedelta(minutes=1)
        assert got[d] == len(minutes) * 60


def test_stratified_sample_exact_sizes_with_null_stratum(spark):
    rows = [(f"r{i}", None if i % 7 == 0 else i % 3) for i in range(5000)]
    df = spark.createDataFrame(rows, "id string, city int")
    out = stratified_sample(df, "city", "id", 0.01, buckets=1000)
    sizes = {r["city"]: r["n"] for r in out.groupBy("city").agg(F.count("*").alias("n")).collect()}
    counts = {}
    for _, c in rows:
        counts[c] = counts.get(c, 0) + 1
    assert sizes == {c: round(n * 0.01) for c, n in counts.items()}
    assert out.select("id").distinct().count() == out.count()
