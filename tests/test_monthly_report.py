"""Monthly reports are replaced month by month."""

from __future__ import annotations

from tests.duckdb_compare import normalized
from wattline.plans.reports import keep_month, monthly_energy_report, read_month


def rows(df) -> list:
    return normalized(tuple(r) for r in df.collect())


def test_a_rerun_replaces_its_month_alone(spark, sf001, tmp_path):
    store = str(tmp_path)
    may = rows(monthly_energy_report(spark, sf001, "2024-05", store))
    june = rows(monthly_energy_report(spark, sf001, "2024-06", store))
    assert may and june and may != june
    reading = read_month(spark, store, "2024-06")
    keep_month(spark, store, "2024-06", reading.limit(1))
    assert rows(reading) == june and read_month(spark, store, "2024-06").count() == 1
    assert rows(monthly_energy_report(spark, sf001, "2024-06", store)) == june
    assert rows(read_month(spark, store, "2024-05")) == may
