"""The nightly refresh writes the same results as the single reports and
resumes from what an earlier, stopped run committed."""

from __future__ import annotations

import datetime as dt
import tempfile

from tests.seed import rows_of, seed_tables
from wattline.operators import consumption, series
from wattline.operators.consumption import location_monthly
from wattline.plans.dashboard import OUTPUT_NAMES, refresh, run_folder
from wattline.sources.sinks import committed_output, published, write_tables

AS_OF = dt.datetime(2024, 5, 21, 10, 0)


def test_refresh_equals_reports_and_resumes(spark):
    t = seed_tables(spark)
    folder = tempfile.mkdtemp(prefix="wattline-dash-") + "/run"
    # A stopped run that had committed one output already.
    early = committed_output(spark, f"{folder}/location_monthly", location_monthly(t))
    outputs = refresh(t, folder, AS_OF)
    assert outputs["location_monthly"] == early
    assert set(outputs) == set(OUTPUT_NAMES)
    assert published(spark, folder) == outputs
    expected = {
        "energy_share": consumption.energy_share(t),
        "device_monthly": consumption.device_monthly(t),
        "device_trailing": consumption.device_trailing(t, as_of=AS_OF),
        "location_monthly_series": series.location_monthly_series(t),
        "energy_breakdown_series": series.energy_breakdown_series(t),
    }
    for name, df in expected.items():
        assert rows_of(spark.read.parquet(outputs[name])) == rows_of(df), name
    assert refresh(t, folder, AS_OF) == outputs


def test_changed_tables_start_a_new_run(spark):
    root = tempfile.mkdtemp(prefix="wattline-dash-") + "/tables"
    t = seed_tables(spark)
    write_tables(t, root)
    before = run_folder(spark, root, AS_OF)
    assert run_folder(spark, root, AS_OF) == before
    t.device_events.limit(1).write.mode("append").parquet(f"{root}/device_events.parquet/month=2024-03")
    assert run_folder(spark, root, AS_OF) != before
