"""Physical plans: no cartesian products, no row-at-a-time Python, filters reach the scan."""

import inspect

import pytest

from tripflow.plans import batch

JOBS = [f for name, f in inspect.getmembers(batch, inspect.isfunction)
        if f.__module__ == batch.__name__ and not name.startswith("_")
        and list(inspect.signature(f).parameters)[:2] == ["spark", "tables_dir"]]
# Jobs that run iterative rounds or need actions before they return are planned elsewhere.
ITERATIVE = {"travel_groups", "route_hops", "country_rank", "companion_centrality"}
# The one job that runs pandas inside tasks, on purpose (per-partition candidate counting).
PANDAS_OK = {"approx_frequent_passengers"}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [j for j in JOBS if j.__name__ not in ITERATIVE],
                         ids=lambda j: j.__name__)
def test_plan_shape(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan
    if job.__name__ not in PANDAS_OK:
        assert "ArrowEvalPython" not in plan and "MapInPandas" not in plan


def test_clean_filters_are_pushed_to_the_scan(spark, small_dir):
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = _plan(batch.companions_between_dates(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)
    assert "PushedFilters: [IsNotNull(passenger_id), IsNotNull(teleport_id)" in plan
    assert "GreaterThanOrEqual(teleport_date,1997-01-01)" in plan
    assert "ReadSchema: struct<passenger_id:bigint,teleport_id:bigint,teleport_date:date>" in plan
