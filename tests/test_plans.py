"""Physical plans: filters reach the scan, events are summed before any join,
and no plan evaluates Python per row."""

from __future__ import annotations

import datetime as dt
import inspect
import os

import pytest

from wattline.operators import consumption
from wattline.plans import jobs
from wattline.sources.parquet import load_tables


@pytest.fixture(scope="module")
def tables(spark):
    return load_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_trailing_filter_reaches_scan(tables):
    text = plan(consumption.device_trailing(tables, as_of=dt.datetime(2024, 6, 30)))
    assert "GreaterThanOrEqual(created_at" in text


def test_events_summed_before_joining_owners(tables):
    text = consumption.energy_by_model(tables)._jdf.queryExecution().optimizedPlan().toString()
    lines = text.splitlines()
    events_scan = next(i for i, line in enumerate(lines) if "device_events" in line
                       or "eid#" in line and "Relation" in line)
    aggregates = [i for i, line in enumerate(lines) if "Aggregate" in line]
    # The last aggregate listed sits deepest: it sums the events below every join.
    assert aggregates and max(aggregates) < events_scan
    assert "partial_sum" in plan(consumption.energy_by_model(tables))


@pytest.mark.parametrize("job", [consumption.energy_by_model, consumption.location_monthly,
                                 consumption.device_monthly])
def test_no_python_evaluation(tables, job):
    text = plan(job(tables))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_only_the_catalogue_is_hinted_for_broadcast(tables):
    logical = consumption.energy_by_model(tables)._jdf.queryExecution().analyzed().toString()
    assert logical.count("ResolvedHint (strategy=broadcast)") == 1


# Every report job but those that learn or iterate, which run when they are called.
READ_ONLY_JOBS = sorted(
    name for name, job in vars(jobs).items()
    if inspect.isfunction(job) and job.__module__ == jobs.__name__ and name not in {
        "location_load_clusters", "forecast_location_monthly", "classify_device_type",
        "account_clusters", "appliances_used_together"})


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_job_plan_has_no_red_flags(spark, name):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    text = plan(getattr(jobs, name)(spark, root))
    for flag in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert flag not in text, flag
    if name != "top_models_overall":
        assert "Window [" not in text or "], [], [" not in text
