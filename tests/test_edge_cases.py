"""Edge cases of the consumption rules, validators, loads and deletes, each on
the seed with a few rows changed.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from tests.seed import CUSTOMERS, DEVICES, EVENTS, LOCATIONS, MODELS, digest, rows_of, seed_tables
from wattline.operators import consumption, inventory, removal
from wattline.operators.sequences import dense_sequence

T = dt.datetime


def totals(df, key="mid"):
    return {r[key]: r["total_energy"] for r in df.collect()}


def test_non_energy_value_changes_nothing(spark):
    extra = EVENTS + [(100, 1, "switched on", D(1000), T(2022, 8, 27, 12))]
    assert totals(consumption.energy_by_model(seed_tables(spark, device_events=extra))) == \
        totals(consumption.energy_by_model(seed_tables(spark)))


def test_label_spellings(spark):
    extra = EVENTS + [(100, 1, "Energy Use", D(5), T(2022, 8, 27, 12)),
                      (101, 1, "énergy use", D(7), T(2022, 8, 27, 12)),
                      (102, 1, "energy use ", D(1000), T(2022, 8, 27, 12)),
                      (103, 1, None, D(1000), T(2022, 8, 27, 12))]
    got = totals(consumption.energy_by_model(seed_tables(spark, device_events=extra)))
    assert got[1] == D(26 + 12)


def test_two_models_with_one_name(spark):
    models = MODELS + [(5, "Oven", "OV-3", "Second oven")]
    devices = DEVICES + [(10, "Second oven", 5, 1)]
    events = EVENTS + [(100, 10, "energy use", D(5), T(2022, 8, 27, 12))]
    got = rows_of(consumption.energy_by_model(
        seed_tables(spark, appliance_models=models, devices=devices, device_events=events)),
        "mid", "model_name", "total_energy")
    assert (3, "Oven OV-3", D(3)) in got and (5, "Oven OV-3", D(5)) in got


def test_device_without_model_counts_monthly_only(spark):
    devices = DEVICES + [(10, "Mystery", None, 1), (11, "Idle", 1, 1), (12, "Blank", 1, 1)]
    events = EVENTS + [(100, 10, "energy use", D(10), T(2022, 8, 27, 12)),
                       (101, 12, "energy use", None, T(2022, 8, 27, 12))]
    t = seed_tables(spark, devices=devices, device_events=events)
    assert sum(totals(consumption.energy_by_model(t)).values()) == 109
    monthly = {(r["dev_id"], r["month_year"]): r["monthly_energy"]
               for r in consumption.device_monthly(t).collect()}
    assert monthly[(10, "2022-08")] == 10
    assert monthly[(12, "2022-08")] is None
    assert not any(d == 11 for d, _ in monthly)
    location = {(r["lid"], r["month_year"]): r["monthly_energy"]
                for r in consumption.location_monthly(t).collect()}
    assert location[(1, "2022-08")] == 10
    assert 10 not in {r["dev_id"] for r in inventory.device_inventory(t).collect()}


def test_null_name_part(spark):
    models = [(m, ty, None if m == 4 else num, p) for m, ty, num, p in MODELS]
    got = rows_of(consumption.energy_by_model(seed_tables(spark, appliance_models=models)),
                  "mid", "model_name", "total_energy")
    assert (4, None, D(28)) in got


def test_months_at_year_boundary_and_before_billing(spark):
    events = EVENTS + [(100, 1, "energy use", D(1), T(2022, 12, 31, 23, 59, 59)),
                       (101, 1, "energy use", D(2), T(2023, 1, 1, 0, 0, 0)),
                       (102, 1, "energy use", D(4), None),
                       (103, 1, "energy use", D(8), T(2021, 12, 31, 12))]
    got = {(r["lid"], r["month_year"]): r["monthly_energy"]
           for r in consumption.location_monthly(seed_tables(spark, device_events=events)).collect()}
    assert got[(1, "2022-12")] == 1 and got[(1, "2023-01")] == 2
    assert got[(1, None)] == 4 and got[(1, "2021-12")] == 8


def test_shares_with_negative_and_zero_totals(spark):
    devices = [(1, "A", 1, 1), (2, "B", 2, 1), (3, "C", 1, 2), (4, "D", 2, 2)]
    locations = LOCATIONS[:1] + [(2, 2, "Unit Z", "9 Side Road", 10001, dt.date(2022, 1, 1),
                                  D(100), 1, 1)]
    customers = CUSTOMERS + [(2, "other", "other@example.com", digest("x"))]
    events = [(1, 1, "energy use", D(30), T(2022, 1, 1)), (2, 2, "energy use", D(-10), T(2022, 1, 1)),
              (3, 3, "energy use", D(0), T(2022, 1, 1)), (4, 4, "energy use", D(0), T(2022, 1, 1))]
    t = seed_tables(spark, devices=devices, service_locations=locations, customers=customers,
                    device_events=events)
    got = {(r["cid"], r["mid"]): r["share"] for r in consumption.energy_share(t).collect()}
    assert got == {(1, 1): 0.75, (1, 2): 0.25, (2, 1): 0.0, (2, 2): 0.0}


def signups(spark, rows):
    return spark.createDataFrame(rows, "request_id bigint, username string, email string, "
                                       "password string, confirm string")


def location_requests(spark, rows):
    return spark.createDataFrame(rows, "request_id bigint, cid bigint, unit string, address string, "
                                       "zcode string, sq_footage string, num_bedrooms string, "
                                       "num_occupants string")


@pytest.mark.parametrize("partitions", [1, 7])
def test_dense_keys_do_not_depend_on_partitioning(spark, partitions):
    rows = spark.createDataFrame([(i * 3,) for i in range(50)], "request_id bigint")
    rows = rows.repartition(partitions)
    start = spark.createDataFrame([(100,)], "start bigint")
    got = rows_of(dense_sequence(rows, "request_id", start, "key", partitions=5),
                  "request_id", "key")
    assert got == [(i * 3, 101 + i) for i in range(50)]


def uploads_frame(spark, rows):
    return spark.createDataFrame(rows, "upload_id bigint, eid bigint, dev_id bigint, label string, "
                                       "value string, created_at string")


def removal_requests(spark, rows):
    return spark.createDataFrame(rows, "request_id bigint, cid bigint, kind string, target_id string")


def test_owner_checked_deletes(spark):
    customers = CUSTOMERS + [(2, "other", "other@example.com", digest("x"))]
    rows = [(1, 2, "location", "1"), (2, 1, "location", "abc"), (3, 1, "location", " 2 "),
            (4, 1, "location", "2"), (5, 1, "device", "5"), (6, 1, "device", "8"),
            (7, 2, "device", "7"), (8, 1, "device", "8")]
    t = seed_tables(spark, customers=customers).replace(removal_requests=removal_requests(spark, rows))
    locs, after_locs = removal.delete_locations(t)
    assert dict(rows_of(locs)) == {1: False, 2: False, 3: True, 4: False}
    assert after_locs.devices.count() == 6 and after_locs.device_events.count() == 14
    devs, _ = removal.delete_devices(t)
    assert dict(rows_of(devs)) == {5: True, 6: True, 7: False, 8: False}
    outcomes, changed = removal.apply_removals(t)
    got = {r["request_id"]: r["deleted"] for r in outcomes.collect()}
    # Device 5 sits at location 2, removed earlier by request 3, so request 5 deletes nothing.
    assert got == {1: False, 2: False, 3: True, 4: False, 5: False, 6: True, 7: False, 8: False}
    assert changed.devices.count() == 5
    again, unchanged = removal.apply_removals(changed)
    assert not any(r["deleted"] for r in again.collect())
    assert unchanged.device_events.count() == changed.device_events.count()
    kept_devices = {r["dev_id"] for r in changed.devices.collect()}
    assert all(r["dev_id"] in kept_devices for r in changed.device_events.collect())


def test_standby_energy_takes_the_latest_switch(spark):
    from wattline.operators.sessions import standby_energy
    rows = [(1, 1, "energy use", D(1), T(2024, 1, 1, 9)),
            (2, 1, "Switched On", D(0), T(2024, 1, 1, 10)),
            (3, 1, "energy use", D(2), T(2024, 1, 1, 10)),
            (4, 1, "switched off", D(0), T(2024, 1, 1, 11)),
            (5, 1, "switched on", D(0), T(2024, 1, 1, 11)),
            (6, 1, "energy use", D(4), T(2024, 1, 1, 12)),
            (7, 1, "switched off", D(0), T(2024, 1, 31, 23)),
            (8, 1, "energy use", D(8), T(2024, 2, 1, 1)),
            (9, 1, "energy use", None, T(2024, 2, 1, 2))]
    got = rows_of(standby_energy(seed_tables(spark, device_events=rows)))
    assert got == [(1, "2024-01", D(6), None, D(1)), (1, "2024-02", None, D(8), None)]


def test_anomalies_use_the_population_deviation(spark):
    from wattline.operators.analytics import usage_anomalies
    # Ten usual days and one of ten times as much: z is the root of ten, 3.16.
    rows = [(i, 1, "energy use", D(10), T(2024, 3, i)) for i in range(1, 11)]
    rows.append((11, 1, "energy use", D(100), T(2024, 3, 11)))
    got = usage_anomalies(seed_tables(spark, device_events=rows)).collect()
    assert [(r["dev_id"], r["day"], r["day_energy"], round(r["z"], 6)) for r in got] == [
        (1, dt.date(2024, 3, 11), D(100), 3.162278)]


def test_rollup_levels_and_locations_without_a_price(spark):
    from wattline.operators.analytics import zip_month_rollup
    t = seed_tables(spark)
    got = rows_of(zip_month_rollup(t))
    assert (2, None, None, D(109)) in got and (1, 30302, None, D(20)) in got
    assert (0, 30303, "2024-03", D(31)) in got and len(got) == 9 + 3 + 1
    unpriced = seed_tables(spark, hourly_prices=[(T(2024, 3, 4, 6), 30301, None),
                                                 (T(2024, 3, 4, 6), 30302, D("0.1"))])
    assert rows_of(inventory.unpriced_locations(unpriced), "lid") == [(1,), (3,)]
