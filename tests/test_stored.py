"""Reports, publishing and erasure on one stored refresh of several micro-batches."""

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F
from ridestar.plans.audits import quality_report
from ridestar.plans.gold import fact_rides_upsert
from ridestar.streaming import  refresh


@pytest.fixture(scope="module")
def source(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def config(source):
    return refresh.RefreshConfig(source, tempfile.mkdtemp(prefix="ridestar-store-"), max_messages=200)


@pytest.fixture(scope="module")
def store(spark, config):
    return refresh.update(spark, config)


def same(a, b):
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def rows(df):
    return sorted(map(str, df.collect()))


def test_date_filters_reach_the_stored_fact(spark, source, store, capsys):
    part = refresh.read_fact(spark, store, "2025-04-10", "2025-05-20")
    same(part, fact_rides_upsert(spark, source).where("booking_date BETWEEN '2025-04-10' AND '2025-05-20'"))
    part.explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(booking_date,2025-04-10)" in plan
    assert {f.split("_month=")[1][:7] for f in part.inputFiles()} == {"2025-04", "2025-05"}


def traces(spark, store, values):
    """Parquet files of the store in which any of ``values`` stands."""
    found = set()
    for folder, _, files in os.walk(store.root):
        if "dashboard" not in folder and "erased" not in folder:
            for file in files:
                if file.endswith(".parquet"):
                    path = os.path.join(folder, file)
                    text = duckdb.sql(f"SELECT string_agg(t::VARCHAR, ' ') FROM '{path}' t").fetchall()[0][0] or ""
                    found |= {path for v in values if v in text}
    return found
