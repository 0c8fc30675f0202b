"""The nightly dashboard refresh: every customer-facing consumption output in one job.

Events are scanned once into a per-device, per-month base that is written to
the run folder; all monthly and model outputs are derived from that written
base (short lineage, nothing recomputed if an executor is lost).  The
trailing-day totals read only the recent events through a pushed-down filter.
Each output is committed on its own; the run is published, and readers switch
to it, only after every output is committed.  A stopped run started again with
the same input and moment reuses what was committed and writes the rest.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wattline.functions.series import series_json
from wattline.operators import consumption
from wattline.session import shared_dir
from wattline.sources.parquet import Tables, input_digest, load_tables
from wattline.sources.schemas import STORED_TABLES
from wattline.sources.sinks import committed_output, count_rows, publish, published

OUTPUT_NAMES = (
    "energy_by_model",
    "energy_share",
    "location_monthly",
    "device_monthly",
    "device_trailing",
    "energy_breakdown_series",
    "location_monthly_series",
    "device_monthly_series",
)


def run_folder(spark: SparkSession, root: str, as_of: dt.datetime) -> str:
    """A folder named after the input files and the moment, so a restart finds its run
    and changed tables get a new one."""
    files = input_digest(spark, root, STORED_TABLES)
    return f"{shared_dir(spark)}/dashboard/run-{files}-{as_of:%Y%m%dT%H%M%S}"


def refresh(t: Tables, folder: str, as_of: dt.datetime) -> dict[str, str]:
    """Compute and commit every output under ``folder``; returns name -> data path."""
    spark = t.spark
    existing = published(spark, folder)
    if existing:
        return existing
    outputs: dict[str, str] = {}

    def commit(name: str, df: DataFrame) -> DataFrame:
        """Commits an output and reads it back, so that later ones build on its files."""
        outputs[name] = committed_output(spark, f"{folder}/{name}", df)
        return spark.read.parquet(outputs[name])

    base = spark.read.parquet(
        committed_output(spark, f"{folder}/_base", consumption.device_month_base(t)))
    by_model = commit("energy_by_model", consumption.energy_by_model_from(base, t))
    location = commit("location_monthly", consumption.location_monthly_from(base))
    device = commit("device_monthly", consumption.device_monthly_from(base))
    commit("energy_share", consumption.energy_share_from(by_model))
    commit("device_trailing", consumption.device_trailing(t, as_of=as_of))
    for name, df, keys, label, value in (
            ("energy_breakdown_series", by_model, ["cid"], "model_name", "total_energy"),
            ("location_monthly_series", location, ["cid", "lid"], "month_year", "monthly_energy"),
            ("device_monthly_series", device, ["cid", "lid", "dev_id"], "month_year",
             "monthly_energy")):
        commit(name, series_json(df, keys, label, value))
    publish(spark, folder, outputs)
    return published(spark, folder) or outputs


def dashboard_refresh(spark: SparkSession, root: str,
                      as_of: dt.datetime = dt.datetime(2024, 6, 30),
                      folder: str | None = None) -> DataFrame:
    """Run the refresh over the tables under ``root``: (output_name, row_count)."""
    t = load_tables(spark, root)
    outputs = refresh(t, folder or run_folder(spark, root, as_of), as_of)
    return count_rows(spark, outputs)
