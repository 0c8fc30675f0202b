"""On-periods and door openings: spellings, ties and fractions of a second.  All
messages are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from tests.seed import rows_of, seed_tables
from wattline.operators import quality, sessions

T = dt.datetime


def test_spelling_of_a_label_never_matters(spark):
    rows = [(1, 1, "switched on", D(0), T(2024, 1, 1, 8)), (1, 1, "Switched On", D(0), T(2024, 1, 1, 8)),
            (2, 1, "SWITCHED OFF", D(0), T(2024, 1, 1, 9))]
    got = rows_of(sessions.device_on_sessions(seed_tables(spark, device_events=rows)))
    assert got == [(1, 1, T(2024, 1, 1, 8), T(2024, 1, 1, 9), 3600)]


def test_off_comes_before_on_at_a_tie(spark):
    rows = [(1, 1, "switched on", D(0), T(2024, 1, 1, 8)),
            (5, 1, "Switched on", D(0), T(2024, 1, 1, 9)), (5, 1, "switched off", D(0), T(2024, 1, 1, 9)),
            (6, 1, "switched off", D(0), T(2024, 1, 1, 10))]
    got = rows_of(sessions.device_on_sessions(seed_tables(spark, device_events=rows)))
    assert got == [(1, 1, T(2024, 1, 1, 8), T(2024, 1, 1, 9), 3600),
                   (1, 5, T(2024, 1, 1, 9), T(2024, 1, 1, 10), 3600)]


def test_fractions_are_cut_from_the_difference(spark):
    rows = [(1, 1, "door opened", D(0), T(2024, 1, 1, 8, 0, 0, 900000)),
            (2, 1, "door closed", D(0), T(2024, 1, 1, 8, 0, 2, 100000))]
    got = rows_of(sessions.door_open_sessions(seed_tables(spark, device_events=rows)), "duration_seconds")
    assert got == [(1,)]
    # An hour and half a second before the latest earlier message is late, an hour is not.
    rows = [(1, 1, "energy use", D(0), T(2024, 1, 1, 8)),
            (2, 1, "energy use", D(0), T(2024, 1, 1, 6, 59, 59, 500000)),
            (3, 1, "energy use", D(0), T(2024, 1, 1, 7))]
    late = quality.late_arrivals(seed_tables(spark, device_events=rows), T(2024, 7, 1))
    assert rows_of(late, "eid", "lateness_seconds") == [(2, 3600)]
