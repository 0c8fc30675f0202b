"""Named SQL routines over the energy tables, for users who work in Spark SQL.

``register_tables`` exposes the tables as temporary views under their own
names; ``register_device_trailing`` adds ``device_trailing(cid, as_of)``, a
table function returning each of the customer's devices with its energy since
one day before ``as_of``.  Callers pass values as bound parameters, never by
pasting them into the SQL text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wattline.sources.parquet import Tables, load_tables
from wattline.sources.schemas import ALL_TABLES

# The routine's body: energy readings (the store's label rule) of the given
# customer's devices since one day before the given moment, summed per device.
DEVICE_TRAILING_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION device_trailing(p_cid BIGINT, p_as_of TIMESTAMP_NTZ)
RETURNS TABLE (dev_id BIGINT, total_energy DECIMAL(20, 0))
RETURN
  WITH recent AS (
    SELECT dev_id, CAST(SUM(CAST(value AS BIGINT)) AS DECIMAL(20, 0)) AS total_energy
    FROM device_events
    WHERE created_at >= p_as_of - INTERVAL 1 DAY
      AND (label = 'energy use' OR collate(label, 'UNICODE_CI_AI') = 'energy use')
    GROUP BY dev_id
  ), owned AS (
    SELECT d.dev_id
    FROM devices d
    JOIN service_locations l ON d.lid = l.lid
    JOIN customers c ON l.cid = c.cid
    WHERE c.cid = p_cid
  )
  SELECT r.dev_id, r.total_energy FROM recent r JOIN owned o ON r.dev_id = o.dev_id
"""

CALL_DEVICE_TRAILING = "SELECT * FROM device_trailing(:cid, CAST(:as_of AS TIMESTAMP_NTZ))"


def register_tables(t: Tables, names=ALL_TABLES) -> None:
    for name in names:
        t[name].createOrReplaceTempView(name)


def register_device_trailing(t: Tables) -> None:
    register_tables(t, ("device_events", "devices", "service_locations", "customers"))
    t.spark.sql(DEVICE_TRAILING_FUNCTION)


def call_device_trailing(spark: SparkSession, cid: int, as_of: dt.datetime) -> DataFrame:
    """(dev_id, total_energy) for one customer, through the registered routine."""
    return spark.sql(CALL_DEVICE_TRAILING,
                     args={"cid": cid, "as_of": as_of.strftime("%Y-%m-%d %H:%M:%S")})


def device_trailing_sql(spark: SparkSession, root: str, cid: int = 1,
                        as_of: dt.datetime = dt.datetime(2024, 6, 30)) -> DataFrame:
    """Register the routine over the tables under ``root`` and call it."""
    register_device_trailing(load_tables(spark, root))
    return call_device_trailing(spark, cid, as_of)
