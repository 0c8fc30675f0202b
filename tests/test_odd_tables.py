"""Jobs without expected-result SQL run on the small tables with nulls, repeated
rows and repeated keys, and return their documented columns."""

from __future__ import annotations

import os
from decimal import Decimal as D

import pytest

from tests.seed import DEVICES, EVENTS, seed_tables
from wattline.operators.quality import integrity_report


def test_integrity_report_counts_planted_faults(spark):
    events = [*EVENTS, EVENTS[0], (900, 999, "energy use", D(1), None), (901, 1, "x" * 256, D(1), None)]
    t = seed_tables(spark, device_events=events, devices=[*DEVICES, (20, None, 77, 1)])
    counts = {(r.check_name, r.table_name): r.n_violations for r in integrity_report(t).collect()}
    assert {k: n for k, n in counts.items() if n} == {
        ("duplicate_key", "device_events"): 1, ("orphan", "device_events"): 1, ("orphan", "devices"): 1,
        ("column_rule", "device_events"): 1, ("column_rule", "devices"): 1}
