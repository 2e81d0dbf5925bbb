"""Physical plans of the batch jobs: no cartesian products, nested-loop joins
or Python UDFs, and windows partitioned by key except over inputs whose size
does not grow with the data."""

from __future__ import annotations

import inspect
import re

import pytest

from feederflow import jobs

# Jobs whose one unpartitioned window runs over a bounded input: the top-k
# rows (most_outages) or one row per landing hour (late_readings).
BOUNDED_GLOBAL_WINDOW = {"most_outages", "late_readings"}
WRITERS = {"grid_refresh", "meter_range_check"}

# Jobs that publish their table; their plans are checked on the computation.
LAZY = {
    "fact_meters": lambda i: i.meters(),
    "fact_transformers": lambda i: i.transformers(),
    "fact_grid_events": lambda i: i.events(),
    "dim_locations": lambda i: i.locations(),
    "dim_tariffs": lambda i: i.tariffs(),
    "area_demand": lambda i: i.area_demand(),
    "transformer_health": lambda i: i.health(),
    "outage_log": lambda i: i.outage_log(),
    "billing_summary": lambda i: i.billing(),
    "billing_by_area": lambda i: i.billing_by_area(),
}

BATCH_JOBS = sorted(
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and name not in WRITERS and name != "publish"
)


def _job(spark, name, folder):
    if name in LAZY:
        return LAZY[name](jobs.Inputs(spark, folder))
    return getattr(jobs, name)(spark, folder)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_shape(spark, data_dir, name):
    plan = _plan(_job(spark, name, f"{data_dir}/sf0.001"))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{name} plans a {bad}"
    unpartitioned = re.findall(r"Window \[[^\n]*\], \[\], \[", plan)
    if name not in BOUNDED_GLOBAL_WINDOW:
        assert not unpartitioned, f"{name} has a window without partition keys"


def test_scans_prune_columns(spark, data_dir):
    plan = _plan(_job(spark, "area_demand", f"{data_dir}/sf0.001"))
    scans = [line for line in plan.splitlines() if "FileScan" in line and "meter_readings" in line]
    assert scans, plan
    for line in scans:
        columns = re.search(r"FileScan parquet \[([^\]]*)\]", line).group(1)
        assert "current_a" not in columns and "ingestion_time" not in columns
        assert "power_kw" in columns


def test_question_queries_push_time_filters_into_the_scan(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    for job, table in (("area_month_cost", "meter_readings"), ("most_outages", "breaker_events")):
        plan = _plan(getattr(jobs, job)(spark, folder))
        scans = [line for line in plan.splitlines() if "FileScan" in line and table in line]
        assert scans and all("PushedFilters: [" in s and "event_time" in s.split("PushedFilters: [")[1]
                             for s in scans), scans
