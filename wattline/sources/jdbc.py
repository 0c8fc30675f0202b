"""Parallel extract of the six stored tables from the operational database.

Credentials come from the environment (``WATTLINE_DB_USER`` and
``WATTLINE_DB_PASSWORD``), never from code or arguments.  Each table is read
with ``numPartitions`` range queries over its integer key, bounded by the
key's minimum and maximum, so executors pull disjoint slices at once.  The
composite-keyed price table is split by ``zcode``.  Rows arrive typed by the
declared schemas, with labels that mean 'energy use' stored in that spelling,
as the batch load does.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators.uploads import stored_label
from wattline.sources.parquet import Tables
from wattline.sources.schemas import SCHEMAS, STORED_TABLES

# Table names in the operational database, by our table name.
SOURCE_TABLES = {
    "appliance_models": "AvailableModels",
    "customers": "Customers",
    "service_locations": "ServiceLocations",
    "devices": "Devices",
    "device_events": "Events",
    "hourly_prices": "PriceHistory",
}

SPLIT_COLUMNS = {
    "appliance_models": "mid",
    "customers": "cid",
    "service_locations": "lid",
    "devices": "dev_id",
    "device_events": "eid",
    "hourly_prices": "zcode",
}


def credentials() -> dict[str, str]:
    return {"user": os.environ["WATTLINE_DB_USER"],
            "password": os.environ["WATTLINE_DB_PASSWORD"]}


def _bounds(spark: SparkSession, url: str, source: str, column: str, props: dict) -> tuple:
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {source}) bounds"
    row = spark.read.jdbc(url, query, properties=props).first()
    return row["lo"], row["hi"]


def read_source_table(spark: SparkSession, url: str, name: str, num_partitions: int = 64,
                      properties: dict | None = None) -> DataFrame:
    """One stored table, read in ``num_partitions`` parallel key ranges."""
    props = {**credentials(), "fetchsize": "10000", **(properties or {})}
    source, column = SOURCE_TABLES[name], SPLIT_COLUMNS[name]
    lo, hi = _bounds(spark, url, source, column, props)
    if lo is None:
        raw = spark.read.jdbc(url, source, properties=props)
    else:
        raw = spark.read.jdbc(url, source, column=column, lowerBound=int(lo),
                              upperBound=int(hi) + 1, numPartitions=num_partitions,
                              properties=props)
    lowered = {c.lower(): c for c in raw.columns}
    typed = raw.select(*[F.col(lowered[f.name.lower()]).cast(f.dataType).alias(f.name)
                         for f in SCHEMAS[name].fields])
    if name == "device_events":
        typed = typed.withColumn("label", stored_label("label"))
    return typed


def load_jdbc(spark: SparkSession, url: str, num_partitions: int = 64,
              properties: dict | None = None) -> Tables:
    """The six stored tables from a JDBC ``url`` as a table bundle."""
    frames = {name: read_source_table(spark, url, name, num_partitions, properties)
              for name in STORED_TABLES}
    return Tables.of(spark, **frames)
