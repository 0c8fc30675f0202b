"""Savings of a home battery against trying every plan.  All use and prices are made up."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from decimal import Decimal

import numpy as np

from tests.seed import seed_tables
from wattline.operators import battery

START = dt.datetime(2024, 3, 1)


def lowest_cost(prices, use, capacity, power):
    """The cheapest of all plans of whole kWh, tried one by one."""
    best = None
    for plan in itertools.product(range(-power, power + 1), repeat=len(prices)):
        charges = list(itertools.accumulate(plan))
        if all(0 <= c <= capacity for c in charges) and all(-m <= u for m, u in zip(plan, use)):
            cost = sum(p * (u + m) for p, u, m in zip(prices, use, plan))
            best = cost if best is None else min(best, cost)
    return best


def test_saving_equals_the_best_plan():
    rng = random.Random(5)
    for _ in range(15):
        prices = np.array([rng.randint(-20, 90) for _ in range(5)])
        use = np.array([[rng.choice([0, 1, 2, 7]) for _ in range(3)] for _ in prices])
        saved = battery.most_saved(prices, use, capacity=4, power=2)
        for home in range(3):
            cost = int((prices * use[:, home]).sum())
            assert cost - saved[home] == lowest_cost(prices.tolist(), use[:, home].tolist(), 4, 2)


def test_savings_per_home(spark, monkeypatch):
    monkeypatch.setattr(battery, "HOMES", 1)
    hours = [START + dt.timedelta(hours=h) for h in range(5)]
    prices = [Decimal(p) for p in ("0.10", "0.50", "-0.02", "0.30", "0.40")]
    use = {1: [2, 5, 0, 1, 0], 4: [0, 0, 0, 0, 3]}
    events = [(i * 10 + h, dev, "Energy Use", Decimal(u), hours[h] + dt.timedelta(minutes=9))
              for i, (dev, all_use) in enumerate(use.items()) for h, u in enumerate(all_use) if u]
    # Outside the period, without a price, and less than nothing: none of these count.
    events += [(90, 1, "energy use", Decimal(50), START - dt.timedelta(hours=1)),
               (91, 4, "energy use", Decimal(8), hours[4] + dt.timedelta(hours=1)),
               (92, 6, "energy use", Decimal(-4), hours[1]), (93, 6, "energy use", None, hours[2])]
    zips = {1: 30301, 4: 30302, 6: 30303}
    t = seed_tables(spark, device_events=events, hourly_prices=[
        (hour, zcode, price) for zcode in zips.values() for hour, price in zip(hours, prices)]
        + [(hours[4] + dt.timedelta(hours=1), 30302, Decimal(p)) for p in ("0.1", "0.2")])
    got = {r.lid: r for r in battery.battery_savings(t, START, START + dt.timedelta(days=1)).collect()}
    assert set(got) == {1, 2}
    for lid, dev in ((1, 1), (2, 4)):
        cost = sum(p * u for p, u in zip(prices, use[dev]))
        assert got[lid].cost == cost and got[lid].battery_cost == lowest_cost(prices, use[dev], 10, 3)
        assert got[lid].saving == cost - got[lid].battery_cost > 0
