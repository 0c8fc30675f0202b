"""Results on the small seed, worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from tests.seed import seed_tables, rows_of
from wattline.operators import consumption, inventory, removal, series
from wattline.operators.ownership import energy_events, owned_events
from wattline.sources.parquet import table_counts
from wattline.sources.schemas import STORED_TABLES


@pytest.fixture(scope="module")
def seed(spark):
    return seed_tables(spark)


def test_energy_by_model_and_share(seed):
    got = rows_of(consumption.energy_share(seed), "mid", "model_name", "total_energy", "share")
    assert [(m, n, e) for m, n, e, _ in got] == [
        (1, "Freezer FZ-20", D(26)),
        (2, "Heat Pump HP-7", D(52)),
        (3, "Oven OV-3", D(3)),
        (4, "Dryer DR-9", D(28)),
    ]
    assert [round(s, 6) for *_, s in got] == [0.238532, 0.477064, 0.027523, 0.256881]


def test_location_monthly(seed):
    got = {(lid, m): int(e) for _, lid, m, e in
           rows_of(consumption.location_monthly(seed), "cid", "lid", "month_year", "monthly_energy")}
    assert got == {
        (1, "2024-03"): 19, (1, "2024-04"): 8, (1, "2024-05"): 9,
        (2, "2024-03"): 6, (2, "2024-04"): 10, (2, "2024-05"): 4,
        (3, "2024-03"): 31, (3, "2024-04"): 10, (3, "2024-05"): 12,
    }


def test_device_monthly(seed):
    got = {(d, m): int(e) for d, m, e in
           rows_of(consumption.device_monthly(seed), "dev_id", "month_year", "monthly_energy")}
    assert got == {(1, "2024-03"): 5, (1, "2024-04"): 8, (2, "2024-03"): 12, (2, "2024-05"): 9,
                   (3, "2024-03"): 2, (4, "2024-03"): 6, (4, "2024-04"): 7, (5, "2024-04"): 3,
                   (5, "2024-05"): 4, (6, "2024-03"): 31, (7, "2024-05"): 1, (8, "2024-04"): 10,
                   (8, "2024-05"): 11}


@pytest.mark.parametrize("as_of, expected", [
    (dt.datetime(2024, 5, 20, 21, 30), {2: 9, 5: 4, 7: 1, 8: 11}),
    (dt.datetime(2024, 5, 20, 21, 30, 1), {2: 9, 5: 4, 8: 11}),
    (dt.datetime(2024, 5, 21, 21, 6), {5: 4}),
    (dt.datetime(2024, 5, 22), {}),
])
def test_device_trailing_bounds(seed, as_of, expected):
    got = {d: int(e) for d, e in rows_of(consumption.device_trailing(seed, as_of=as_of),
                                        "dev_id", "total_energy")}
    assert got == expected


def test_listings(seed):
    prices = rows_of(inventory.price_history(seed), "zcode")
    assert [z for (z,) in prices].count(30301) == 3
    assert [z for (z,) in prices].count(30302) == 4
    assert inventory.customer_locations(seed).count() == 3
    assert inventory.location_options(seed).count() == 3
    assert consumption.model_catalog(seed).count() == 4
    assert inventory.device_inventory(seed).count() == 8
    assert owned_events(seed).count() == 18
    assert energy_events(seed.device_events).count() == 13


def test_series_for_location_one(seed):
    docs = dict(((c, l), j) for c, l, j in rows_of(series.location_monthly_series(seed)))
    assert docs[(1, 1)] == '{"labels":["2024-03","2024-04","2024-05"],"data":[19,8,9]}'


@pytest.mark.parametrize("deleted, expected", [
    ("lid 2", {"customers": 1, "service_locations": 2, "appliance_models": 4, "devices": 6,
               "device_events": 14, "hourly_prices": 9}),
    ("dev_id 2", {"customers": 1, "service_locations": 3, "appliance_models": 4, "devices": 7,
                  "device_events": 14, "hourly_prices": 9}),
    ("mid 1", {"customers": 1, "service_locations": 3, "appliance_models": 3, "devices": 6,
               "device_events": 14, "hourly_prices": 9}),
    ("cid 1", {"customers": 0, "service_locations": 0, "appliance_models": 4, "devices": 0,
               "device_events": 0, "hourly_prices": 9}),
])
def test_cascades(spark, seed, deleted, expected):
    kind, key = deleted.split()
    keys = spark.createDataFrame([(int(key),)], f"{kind} bigint")
    argument = {"lid": "locations", "dev_id": "devices", "mid": "models", "cid": "customers"}[kind]
    changed = removal.cascade(seed, **{argument: keys})
    assert dict(rows_of(table_counts(changed, STORED_TABLES))) == expected


def test_sql_routine_with_bound_values(spark, seed):
    from wattline.plans.routines import call_device_trailing, register_device_trailing
    register_device_trailing(seed)
    got = dict(rows_of(call_device_trailing(spark, 1, dt.datetime(2024, 5, 21, 10))))
    assert got == {2: D(9), 5: D(4), 8: D(11)}
    assert call_device_trailing(spark, 2, dt.datetime(2024, 5, 21, 10)).count() == 0
