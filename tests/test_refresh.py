"""The incremental pipeline equals the batch computation, across runs."""

import glob
import os
import threading

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from ridestar.plans.bronze import ride_stream_ingest
from ridestar.plans.gold import (
    dim_driver_from_silver,
    dim_passenger_from_silver,
    dim_vehicle_from_silver,
    fact_rides_upsert,
)
from ridestar.plans.silver import silver_rides_enrich
from ridestar.streaming import refresh as steps
from ridestar.streaming.refresh import RefreshConfig, Store, read_table, refresh, update_gold


def _rows(df):
    return sorted(tuple(r) for r in df.select(*sorted(df.columns)).fillna("~").collect())


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_split_topic_and_restart_equal_batch(spark, data_dir, scratch_dir):
    src = os.path.join(data_dir, "sf0.001")
    topic = pq.read_table(os.path.join(src, "ride_stream.parquet"))
    # Deliver the topic in three files, in offset order per partition, the
    # last one arriving after a first refresh has completed.
    order = sorted(range(topic.num_rows), key=lambda i: (topic["offset"][i].as_py(), topic["partition"][i].as_py()))
    parts = [order[: len(order) // 3], order[len(order) // 3: 2 * len(order) // 3], order[2 * len(order) // 3:]]
    topic_dir = os.path.join(scratch_dir, "topic")
    os.makedirs(topic_dir)
    for i, idx in enumerate(parts[:2]):
        pq.write_table(topic.take(idx), os.path.join(topic_dir, f"part-{i}.parquet"))
    store = os.path.join(scratch_dir, "store")
    cfg = RefreshConfig(source_dir=src, store_dir=store, topic=topic_dir, max_messages=100)
    refresh(spark, cfg)
    pq.write_table(topic.take(parts[2]), os.path.join(topic_dir, "part-2.parquet"))
    refresh(spark, cfg)
    counts = {r["table_name"]: r["rows"] for r in refresh(spark, cfg).collect()}

    silver = silver_rides_enrich(spark, src)
    fact = fact_rides_upsert(spark, src)
    _same(read_table(spark, store, "fact_rides"), fact)
    _same(read_table(spark, store, "dim_driver"), dim_driver_from_silver(silver))
    _same(read_table(spark, store, "dim_passenger"), dim_passenger_from_silver(silver))
    _same(read_table(spark, store, "dim_vehicle"), dim_vehicle_from_silver(silver))
    assert counts["silver"] == silver.count()
    assert counts["fact_rides"] == fact.count()
    assert counts["dim_date"] == 1461

    # No micro-batch took more messages than allowed.
    for folder in glob.glob(os.path.join(store, "bronze", "live", "v=*")):
        dropped = folder.replace("bronze", "rejects")
        assert spark.read.parquet(folder).count() + spark.read.parquet(dropped).count() <= 100

    # A run with nothing new changes nothing.
    again = {r["table_name"]: r["rows"] for r in refresh(spark, cfg).collect()}
    assert again == counts
    open_versions = read_table(spark, store, "dim_driver").where(F.col("__END_AT").isNull())
    assert open_versions.groupBy("driver_id").count().where("count > 1").count() == 0


def test_empty_topic_month_change_and_replay(spark, data_dir, scratch_dir):
    topic, store = os.path.join(scratch_dir, "topic"), os.path.join(scratch_dir, "store")
    os.makedirs(topic)
    cfg = RefreshConfig(source_dir=os.path.join(data_dir, "sf0.001"), store_dir=store, topic=topic)
    counts = {r["table_name"]: r["rows"] for r in refresh(spark, cfg).collect()}
    assert counts["bronze_live"] == 0 and counts["fact_rides"] > 0

    # A made-up ride, alone in its booking month, that is then booked for the next month.
    ride = spark.read.parquet(os.path.join(store, "silver", "history")).where("driver_id IS NOT NULL").limit(1)
    before = read_table(spark, store, "fact_rides").count()

    def booked(day):
        return ride.withColumns({"ride_id": F.lit("moved"), "booking_timestamp": F.lit(f"{day} 10:00:00").cast("timestamp"),
                                 "pickup_timestamp": F.lit(None).cast("timestamp"),
                                 "dropoff_timestamp": F.lit(None).cast("timestamp")})

    def stored():
        fact = read_table(spark, store, "fact_rides")
        assert fact.count() == before + 1
        return [str(r["booking_date"]) for r in fact.where("ride_id = 'moved'").collect()], {
            name: _rows(read_table(spark, store, name).select(F.to_json(F.struct("*")).alias("row")))
            for name in ("dim_driver", "dim_passenger", "dim_vehicle")}

    update_gold(spark, cfg, Store(store), booked("2030-01-05"), 2)
    assert stored()[0] == ["2030-01-05"]
    update_gold(spark, cfg, Store(store), booked("2030-02-05"), 4)
    first = stored()
    assert first[0] == ["2030-02-05"]
    update_gold(spark, cfg, Store(store), booked("2030-02-05"), 4)
    assert stored() == first


def test_topic_is_taken_in_beside_the_history(spark, tmp_path, monkeypatch):
    """The history may take long; the topic's micro-batches don't wait for it."""
    begun, done = threading.Event(), []
    monkeypatch.setattr(steps, "load_lookups", lambda *_: None)
    monkeypatch.setattr(steps, "ingest_live", lambda *_: begun.set())
    monkeypatch.setattr(steps, "backfill_history", lambda *_: done.append(begun.wait(30)))
    monkeypatch.setattr(steps, "merge_live", lambda *_, **__: done.append("merge"))
    steps.update(spark, RefreshConfig("unused", str(tmp_path), dimensions=False))
    assert done == [True, "merge"]
