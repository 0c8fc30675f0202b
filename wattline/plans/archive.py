"""Shrinks the stored events by combining old energy readings into one per device and hour.

No monthly, hourly or cost figure changes, as all of them sum readings by hour or longer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.labels import ENERGY_USE, is_energy_use
from wattline.functions.time import hour_start, month_year, ntz
from wattline.session import checkpointed, shared_dir
from wattline.sources.parquet import input_digest
from wattline.sources.schemas import ENERGY_TYPE, SCHEMAS, STORED_TABLES
from wattline.sources.versions import (Version, begin_store, latest_number, open_tables, publish,
                                       read_files, read_version, write_files)

# Readings from this moment on keep their own rows.
KEEP_FROM = dt.datetime(2024, 1, 1)
HOUR = ["dev_id", "hour"]


def is_old_reading(keep_from: dt.datetime) -> Column:
    """Whether an event is an energy reading of a known device before ``keep_from``."""
    return F.coalesce((F.col("created_at") < ntz(keep_from)) & F.col("dev_id").isNotNull()
                      & is_energy_use("label"), F.lit(False))


def combined_hours(old: DataFrame) -> DataFrame:
    """The hours whose readings become one row: (dev_id, hour, n, eid, value).

    An hour that is one such row already is left out, and so is one whose sum has more
    digits than a reading may have.
    """
    combined = (F.col("label") == ENERGY_USE) & (F.col("created_at") == F.col("hour"))
    return (old.groupBy(*HOUR)
            .agg(F.count(F.lit(1)).alias("n"), F.min("eid").alias("eid"),
                 F.sum("value").alias("value"), F.bool_and(combined).alias("done"))
            .where((F.col("n") > 1) | ~F.col("done"))
            .where(F.col("value").isNull() | (F.abs("value") < 10**ENERGY_TYPE.precision))
            .drop("done"))


def combine_readings(spark: SparkSession, store: str, keep_from: dt.datetime) -> Version:
    """Publish a version of the store whose old readings are combined.

    Only months with something to combine are written anew; without any, the newest
    version stays.  A stopped run has published nothing and can be started again.  The
    ids of combined readings are kept, so that loads still refuse them.
    """
    number = latest_number(spark, store)
    before = read_version(spark, store, number)
    files = before.files["device_events"]
    is_old = is_old_reading(keep_from)
    hours = checkpointed(combined_hours(
        read_files(spark, "device_events", files).where(is_old).withColumn("hour", hour_start("created_at"))))
    months = {r["month"]: r["fewer"] for r in hours.groupBy(month_year("hour").alias("month"))
              .agg(F.sum(F.col("n") - 1).alias("fewer")).collect()}
    if not months:
        return before
    touched = [f for f in files if any(f"/month={month}/" in f for month in months)]
    events = read_files(spark, "device_events", touched)
    old = events.where(is_old).withColumn("hour", hour_start("created_at"))
    columns = SCHEMAS["device_events"].names
    rows = (events.where(~is_old).select(*columns)
            .unionByName(old.join(hours, HOUR, "left_anti").select(*columns))
            .unionByName(hours.select("eid", "dev_id", F.lit(ENERGY_USE).alias("label"),
                                      F.col("value").cast(ENERGY_TYPE).alias("value"),
                                      F.col("hour").alias("created_at"))))
    gone = old.join(hours.where("n > 1").select(*HOUR), HOUR, "left_semi").select("eid").distinct()
    folder = f"{store}/archive"
    new = {
        "device_events": [f for f in files if f not in set(touched)]
        + write_files(rows, "device_events", folder),
        "archived_eids": before.files.get("archived_eids", [])
        + write_files(gone, "archived_eids", folder)}
    counts = {**before.rows, "device_events": before.rows["device_events"] - sum(months.values())}
    after = Version({**before.files, **new}, counts, before.batch, before.report)
    publish(spark, store, number + 1, after)
    return after


def archive_old_readings(spark: SparkSession, root: str, keep_from: dt.datetime = KEEP_FROM,
                         store: str | None = None) -> DataFrame:
    """Combine the old readings of a store, and return all its events.

    Without ``store``, one is kept for the stored tables under ``root``.
    """
    store = store or f"{shared_dir(spark)}/archive-{input_digest(spark, root, STORED_TABLES)}"
    begin_store(spark, store, root)
    combine_readings(spark, store, keep_from)
    return open_tables(spark, store)["device_events"]
