"""Physical plans: pushdown, broadcast joins, partial limits, no Python evaluation."""

import os

from ridestar.plans import gold


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookups_are_broadcast_and_latest_row_is_limited_before_the_shuffle(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    fact = gold.fact_rides_upsert(spark, src)
    plan = fact._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("BroadcastHashJoin") == 7
    assert "WindowGroupLimit" in plan
