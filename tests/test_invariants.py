"""Invariants on the regular tables: scoping, totals across grains, partitioning,
and loads that account for every input row."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.seed import rows_of
from wattline.operators import consumption, inventory
from wattline.sources.parquet import load_tables


@pytest.fixture(scope="module")
def tables(spark):
    return load_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


def test_scoped_call_equals_filtered_call(tables):
    assert rows_of(consumption.energy_by_model(tables, cid=1)) == \
        rows_of(consumption.energy_by_model(tables).where("cid = 1"))
    assert rows_of(consumption.location_monthly(tables, cid=1, lid=1)) == \
        rows_of(consumption.location_monthly(tables).where("cid = 1 AND lid = 1"))
    assert rows_of(inventory.price_history(tables, zcode=1001)) == \
        rows_of(inventory.price_history(tables).where("zcode = 1001"))
    assert rows_of(consumption.device_trailing(tables, cid=1, as_of=dt.datetime(2024, 6, 30))) == \
        rows_of(consumption.device_trailing(tables, as_of=dt.datetime(2024, 6, 30)).where("cid = 1"))


def test_monthly_grains_agree(tables):
    by_location = consumption.location_monthly(tables).agg(F.sum("monthly_energy")).first()[0]
    by_device = consumption.device_monthly(tables).agg(F.sum("monthly_energy")).first()[0]
    assert by_location == by_device
    per_location = {(r["lid"], r["month_year"]): r["monthly_energy"]
                    for r in consumption.location_monthly(tables).collect()}
    summed = {(r["lid"], r["month_year"]): r["s"] for r in consumption.device_monthly(tables)
              .groupBy("lid", "month_year").agg(F.sum("monthly_energy").alias("s")).collect()}
    assert per_location == summed


def test_partitioning_changes_nothing(tables):
    reshuffled = tables.replace(device_events=tables.device_events.repartition(13, "eid"),
                                devices=tables.devices.repartition(5))
    assert rows_of(consumption.energy_share(tables)) == rows_of(consumption.energy_share(reshuffled))
    assert rows_of(consumption.device_monthly(tables)) == rows_of(consumption.device_monthly(reshuffled))


def test_shares_sum_to_one(tables):
    sums = (consumption.energy_share(tables).groupBy("cid")
            .agg(F.sum("share").alias("s"), F.sum(F.abs(F.coalesce("total_energy", F.lit(0)))).alias("t"))
            .collect())
    assert all(abs(r["s"] - 1.0) < 1e-9 for r in sums if r["t"] != 0)
