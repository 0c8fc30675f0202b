"""A small household data set built by the tests: one customer with three
homes, eight appliances, eighteen messages and nine hourly prices.

All names, addresses and values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal

from pyspark.sql import SparkSession

from wattline.sources.parquet import Tables
from wattline.sources.schemas import SCHEMAS

D = Decimal
T = dt.datetime


def digest(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


CUSTOMERS = [(1, "lbrook", "lena@brook.example", digest("made-up-password"))]
LOCATIONS = [
    (1, 1, "House", "4 Mill Lane", 30301, dt.date(2024, 3, 1), D(1820), 4, 5),
    (2, 1, "Barn", "6 Mill Lane", 30302, dt.date(2024, 3, 8), D(940), 1, 1),
    (3, 1, "Studio", "77 Harbour Walk", 30303, dt.date(2024, 3, 15), D(610), 1, 2),
]
MODELS = [
    (1, "Freezer", "FZ-20", "Chest freezer"),
    (2, "Heat Pump", "HP-7", "Air to water"),
    (3, "Oven", "OV-3", "Built in"),
    (4, "Dryer", "DR-9", "Condenser dryer"),
]
DEVICES = [
    (1, "Cellar freezer", 1, 1), (2, "Hall heat pump", 2, 1), (3, "Kitchen oven", 3, 1),
    (4, "Shed freezer", 1, 2), (5, "Laundry dryer", 4, 2),
    (6, "Loft heat pump", 2, 3), (7, "Studio oven", 3, 3), (8, "Attic dryer", 4, 3),
]
EVENTS = [
    (1, 1, "energy use", D(5), T(2024, 3, 4, 7, 10)),
    (2, 1, "energy use", D(8), T(2024, 4, 2, 18, 40)),
    (3, 2, "switched on", D(0), T(2024, 3, 4, 6, 0)),
    (4, 2, "energy use", D(12), T(2024, 3, 4, 6, 45)),
    (5, 2, "switched off", D(0), T(2024, 3, 4, 8, 15)),
    (6, 2, "energy use", D(9), T(2024, 5, 20, 21, 5)),
    (7, 3, "door opened", D(0), T(2024, 3, 5, 12, 0)),
    (8, 3, "door closed", D(0), T(2024, 3, 5, 12, 3)),
    (9, 3, "energy use", D(2), T(2024, 3, 5, 12, 30)),
    (10, 4, "energy use", D(6), T(2024, 3, 9, 2, 20)),
    (11, 4, "energy use", D(7), T(2024, 4, 9, 2, 20)),
    (12, 5, "energy use", D(3), T(2024, 4, 13, 16, 0)),
    (13, 5, "energy use", D(4), T(2024, 5, 20, 21, 6)),
    (14, 6, "energy use", D(31), T(2024, 3, 17, 5, 55)),
    (15, 6, "switched on", D(0), T(2024, 3, 17, 5, 0)),
    (16, 7, "energy use", D(1), T(2024, 5, 19, 21, 30)),
    (17, 8, "energy use", D(10), T(2024, 4, 28, 10, 10)),
    (18, 8, "energy use", D(11), T(2024, 5, 20, 10, 10)),
]
PRICES = [
    (T(2024, 3, 4, 6), 30301, D("0.11")), (T(2024, 3, 4, 7), 30301, D("0.13")),
    (T(2024, 4, 2, 18), 30301, D("0.29")), (T(2024, 3, 9, 2), 30302, D("0.07")),
    (T(2024, 4, 9, 2), 30302, D("0.08")), (T(2024, 4, 13, 16), 30302, D("0.22")),
    (T(2024, 5, 20, 21), 30302, D("0.19")), (T(2024, 3, 17, 5), 30303, D("0.10")),
    (T(2024, 4, 28, 10), 30303, D("0.17")),
]


def frame(spark: SparkSession, table: str, rows):
    return spark.createDataFrame(rows, SCHEMAS[table])


def seed_tables(spark: SparkSession, **overrides) -> Tables:
    """The seed as a table bundle; ``overrides`` replace whole tables by rows."""
    rows = {
        "customers": CUSTOMERS,
        "service_locations": LOCATIONS,
        "appliance_models": MODELS,
        "devices": DEVICES,
        "device_events": EVENTS,
        "hourly_prices": PRICES,
    }
    rows.update(overrides)
    return Tables.of(spark, **{name: frame(spark, name, r) for name, r in rows.items()})


def _order(row: tuple) -> tuple:
    return tuple((value is not None, value if value is not None else 0) for value in row)


def rows_of(df, *cols) -> list[tuple]:
    """The rows of ``df`` as tuples of ``cols``, sorted with NULLs first."""
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_order)
