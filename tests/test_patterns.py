"""Shifts in daily use, appliances used together and active devices against plain versions.
All readings are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import statistics
import tempfile
from collections import defaultdict
from decimal import Decimal as D
from itertools import combinations

import duckdb
import numpy as np
import pytest

from tests.seed import DEVICES, frame, rows_of, seed_tables
from wattline.operators import patterns
from wattline.plans import activity
from wattline.sources.parquet import load_tables

T = dt.datetime


def plain_shifts(use, start=0):
    """Every pair of days of every split is compared."""
    n = len(use)
    scores = [abs(sum((a > b) - (a < b) for a in use[:k] for b in use[k:])) for k in range(1, n)]
    if not scores:
        return []
    best = max(scores)
    if 2 * math.exp(-6 * best**2 / (n**3 + n**2)) >= 0.01:
        return []
    k = scores.index(best) + 1
    return plain_shifts(use[:k], start) + [start + k] + plain_shifts(use[k:], start + k)


def test_shifts_equal_comparing_all_pairs():
    rng = random.Random(3)
    for _ in range(40):
        levels = [rng.choice([0, 2, 5, 9]) for _ in range(3)]
        use = [level + rng.randint(0, rng.choice([1, 4])) for level in levels for _ in range(rng.randint(1, 20))]
        assert patterns.shifts(np.array(use)) == plain_shifts(use)
    assert patterns.shifts(np.array([], "i8")) == []


def test_planted_shift_of_a_home(spark):
    first, rng, events = dt.date(2024, 1, 1), random.Random(1), []
    for day in range(60):
        moment = T(2024, 1, 1, 12) + dt.timedelta(days=day)
        # Location 1 uses about twice as much from 10 February on; location 2 never changes.
        events.append((len(events), 1, "Energy Use", D(rng.randint(8, 12) * (2 if day >= 40 else 1)), moment))
        events.append((len(events), 4, "energy use", D(rng.randint(8, 12)), moment))
    events.append((999, 4, "energy use", D(10**6), T(2025, 1, 1)))
    df = patterns.usage_change_points(seed_tables(spark, device_events=events), first, dt.date(2024, 2, 29))
    (row,) = df.collect()
    before = statistics.median(int(e[3]) for e in events[:80:2])
    assert tuple(row)[:4] == (1, 1, dt.date(2024, 2, 10), before)
    assert 16 <= row.energy_after <= 24


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sets_of_appliances_equal_counting_all_subsets(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    con = duckdb.connect()
    for name in ("device_events", "devices", "service_locations", "customers", "appliance_models"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    hours = [set(r[0]) for r in con.execute("""
        SELECT list(DISTINCT lower(trim(m.type, ' ' || chr(9) || chr(10)))) FROM device_events e
        JOIN devices d USING (dev_id) JOIN service_locations l USING (lid)
        JOIN customers c ON c.cid = l.cid JOIN appliance_models m ON m.mid = d.mid
        WHERE lower(strip_accents(e.label)) = 'energy use' AND e.value > 0 AND e.created_at IS NOT NULL
          AND m.type IS NOT NULL
        GROUP BY l.lid, date_trunc('hour', e.created_at)""").fetchall()]
    counts = defaultdict(int)
    for types in hours:
        for size in range(1, len(types) + 1):
            for chosen in combinations(sorted(types), size):
                counts[chosen] += 1
    expected = {c: n for c, n in counts.items() if len(c) > 1 and n * 100 >= len(hours) / 10}
    got = patterns.appliances_used_together(load_tables(spark, root), 1000).collect()
    assert {tuple(r.types): r.n_hours for r in got} == expected
    for r in got:
        chance = math.prod(counts[kind,] / len(hours) for kind in r.types)
        assert r.share == r.n_hours / len(hours) and r.lift == pytest.approx(r.share / chance)


def test_sketches_merge_without_reading_events_again(spark):
    state = tempfile.mkdtemp(prefix="wattline-sketch-") + "/state"
    t = seed_tables(spark)
    activity.store_sketches(t, state, 0)
    later = frame(spark, "device_events", [
        (100, 1, "energy use", D(1), T(2024, 6, 1)), (101, 3, "energy use", None, T(2024, 6, 1)),
        (102, 1, "energy use", D(1), T(2024, 7, 1)), (103, 2, "switched on", D(0), T(2024, 7, 1)),
        (104, 2, "energy use", D(0), None)])
    for _ in range(2):
        activity.store_sketches(t, state, 1, later)
    assert rows_of(activity.active_devices(spark, state)) == [
        (30301, "2024-Q1", 3), (30301, "2024-Q2", 3), (30301, "2024-Q3", 1), (30302, "2024-Q1", 1),
        (30302, "2024-Q2", 2), (30303, "2024-Q1", 1), (30303, "2024-Q2", 2)]
    assert len(DEVICES) == 8


def test_estimates_are_close(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    exact = {(z, q): n for z, q, n in duckdb.sql(f"""
        SELECT l.zcode, year(e.created_at) || '-Q' || quarter(e.created_at), count(DISTINCT e.dev_id)
        FROM '{root}/device_events.parquet' e JOIN '{root}/devices.parquet' d USING (dev_id)
        JOIN '{root}/service_locations.parquet' l USING (lid) JOIN '{root}/customers.parquet' c ON c.cid = l.cid
        WHERE lower(strip_accents(e.label)) = 'energy use' AND e.created_at IS NOT NULL
        GROUP BY ALL""").fetchall()}
    got = {(r.zcode, r.quarter): r.n_devices for r in activity.active_device_sketches(spark, root).collect()}
    assert got.keys() == exact.keys()
    off = [abs(got[k] - n) / n for k, n in exact.items()]
    assert max(off) <= 0.1 and sum(o <= 0.05 for o in off) >= 0.95 * len(off)
