"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from wattline.operators import analytics
from wattline.operators.consumption import device_monthly_from, device_month_base, models_for_join
from wattline.sources.parquet import load_tables


@pytest.fixture(scope="module")
def tables(spark):
    return load_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


def test_active_devices_estimate(tables):
    base = device_month_base(tables).join(
        tables.service_locations.select("lid", "zcode"), "lid")
    exact = {(r["zcode"], r["m"]): r["n"] for r in base.groupBy(
        "zcode", F.col("month_idx").alias("m")).agg(F.countDistinct("dev_id").alias("n")).collect()}
    approx = analytics.approx_active_devices(tables).collect()
    assert len(approx) == len(exact)
    close = 0
    by_label = {}
    for (z, m), n in exact.items():
        label = None if m is None else f"{m // 12:04d}-{m % 12 + 1:02d}"
        by_label[(z, label)] = n
    for r in approx:
        n = by_label[(r["zcode"], r["month_year"])]
        error = abs(r["n_devices"] - n)
        assert error <= 0.15 * n or (n < 20 and error <= 2)
        close += error <= 0.05 * n
    assert close >= 0.95 * len(approx)


def test_percentiles_are_values_near_target_ranks(tables):
    base = device_monthly_from(device_month_base(tables).where(F.col("mid").isNotNull()))
    typed = (base.join(device_month_base(tables).select("dev_id", "mid").distinct(), "dev_id")
             .join(models_for_join(tables).select("mid", F.lower(F.trim("type")).alias("t")), "mid")
             .where(F.col("month_year").isNotNull() & F.col("monthly_energy").isNotNull()))
    values = {}
    for r in typed.collect():
        values.setdefault(r["t"], []).append(r["monthly_energy"])
    for r in analytics.approx_device_percentiles(tables).collect():
        group = sorted(values[r["appliance_type"]])
        n = len(group)
        assert r["n"] == n
        slack = max(1, 0.01 * n)
        for q, got in ((0.5, r["p50"]), (0.95, r["p95"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(group) if v == got]
            assert ranks and min(abs(rank - target) for rank in ranks) <= slack
