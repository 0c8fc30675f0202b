"""Reports that are kept month by month."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from wattline.operators.monthly_report import home_reports
from wattline.session import shared_dir
from wattline.sources.parquet import load_tables
from wattline.sources.sinks import read_text, write_marker, write_parquet
from wattline.sources.versions import latest_number

# Month of the latest report.
REPORT_MONTH = "2024-06"


def _number_path(store: str, month: str, number: int) -> str:
    return f"{store}/{month}/versions/{number:08d}.json"


def keep_month(spark: SparkSession, store: str, month: str, report: DataFrame) -> None:
    """Make ``report`` the month's report.  Readers of an earlier one can finish, and other
    months and stopped runs are left alone."""
    path = write_parquet(report, f"{store}/{month}/report-{uuid.uuid4().hex[:12]}")
    newest = latest_number(spark, f"{store}/{month}")
    number = 0 if newest is None else newest + 1
    while not write_marker(spark, _number_path(store, month, number), path):
        number += 1


def read_month(spark: SparkSession, store: str, month: str) -> DataFrame:
    """The newest report of a month."""
    newest = latest_number(spark, f"{store}/{month}")
    if newest is None:
        raise FileNotFoundError(f"no report of {month} in {store}")
    return spark.read.parquet(read_text(spark, _number_path(store, month, newest)))


def monthly_energy_report(spark: SparkSession, root: str, month: str = REPORT_MONTH,
                          store: str | None = None) -> DataFrame:
    """Write the month's report of each home, in place of an earlier one, and return it."""
    store = store or f"{shared_dir(spark)}/monthly-reports"
    keep_month(spark, store, month, home_reports(load_tables(spark, root), month))
    return read_month(spark, store, month)
