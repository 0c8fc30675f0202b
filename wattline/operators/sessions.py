"""Periods between paired device messages: on/off runs and door openings.

A device's distinct switch (or door) messages are put in (created_at, eid) order,
'off' before 'on' where both tie; each 'on' message opens a period that the very
next message closes if it is the matching 'off'.  Only a label's meaning counts, not
its spelling.  The next message is found within ranges of (device,
time) with a window and stitched across ranges with one summary row each (see
``sequences.next_row``), so a device with many messages spans many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.labels import (
    DOOR_CLOSED,
    DOOR_OPENED,
    SWITCHED_OFF,
    SWITCHED_ON,
    is_energy_use,
    is_label,
)
from wattline.functions.time import exact_seconds, month_year, ntz, whole_seconds_between
from wattline.operators.sequences import by_bucket, next_row, running_sum, with_bucket
from wattline.sources.parquet import Tables


def _periods(t: Tables, opening: str, closing: str) -> DataFrame:
    """(dev_id, start_eid, start_at, end_at, duration_seconds) for one label pair."""
    rows = (t.device_events
            .where(F.col("dev_id").isNotNull() & F.col("created_at").isNotNull())
            .withColumn("_open", is_label("label", opening))
            .withColumn("_close", is_label("label", closing))
            .where(F.col("_open") | F.col("_close"))
            .select("eid", "dev_id", "created_at", "_open"))
    bucketed = with_bucket(rows, "dev_id", "created_at")
    stitched = next_row(bucketed, "dev_id", ["created_at", "eid", "_open"], ["_open", "created_at"],
                        dedupe=True)
    closed = F.col("next__open").isNotNull() & ~F.col("next__open")
    end_at = F.when(closed, F.col("next_created_at"))
    return (stitched.where(F.col("_open"))
            .select("dev_id", F.col("eid").alias("start_eid"),
                    F.col("created_at").alias("start_at"), end_at.alias("end_at"))
            .withColumn("duration_seconds", whole_seconds_between("end_at", "start_at")))


def device_on_sessions(t: Tables) -> DataFrame:
    """On-periods per device: (dev_id, on_eid, on_at, off_at, duration_seconds).

    off_at is NULL when the next switch message is another 'on' or there is none.
    """
    return _periods(t, SWITCHED_ON, SWITCHED_OFF).select(
        "dev_id", F.col("start_eid").alias("on_eid"), F.col("start_at").alias("on_at"),
        F.col("end_at").alias("off_at"), "duration_seconds")


def door_open_sessions(t: Tables) -> DataFrame:
    """Door-open periods per appliance: (dev_id, open_eid, opened_at, closed_at, duration_seconds)."""
    return _periods(t, DOOR_OPENED, DOOR_CLOSED).select(
        "dev_id", F.col("start_eid").alias("open_eid"), F.col("start_at").alias("opened_at"),
        F.col("end_at").alias("closed_at"), "duration_seconds")


def open_door_alerts(t: Tables, minutes: int = 30) -> DataFrame:
    """Door openings that lasted at least ``minutes`` or were never followed by
    a closing: (dev_id, open_eid, opened_at, closed_at, duration_seconds)."""
    sessions = door_open_sessions(t)
    return sessions.where(F.col("closed_at").isNull()
                          | (F.col("duration_seconds") >= minutes * 60))


def device_runtime_monthly(t: Tables) -> DataFrame:
    """Monthly running time per device from its on-periods, each counted in its start month.

    (dev_id, month_year, n_sessions, n_open, on_seconds)
    """
    sessions = device_on_sessions(t)
    return (sessions.groupBy("dev_id", month_year("on_at").alias("month_year"))
            .agg(F.count(F.lit(1)).alias("n_sessions"),
                 F.sum(F.col("off_at").isNull().cast("bigint")).alias("n_open"),
                 F.coalesce(F.sum("duration_seconds"), F.lit(0)).alias("on_seconds"))
            .select("dev_id", "month_year", F.col("n_sessions").cast("bigint").alias("n_sessions"),
                    F.col("n_open").cast("bigint").alias("n_open"),
                    F.col("on_seconds").cast("bigint").alias("on_seconds")))


def peak_concurrent_devices(t: Tables) -> DataFrame:
    """The most devices ever running at one moment in each home, to size its supply.

    (lid, peak_devices, peak_start, peak_seconds): the largest number of devices in
    an on-period at once, when that many first ran, and for how long in all, in
    whole seconds.  Periods without an end or length do not count, and a device
    switched off as another is switched on does not overlap with it.

    Each period adds one device at its start and takes it away at its end.
    These changes are summed along each home's time over range partitions, so a
    home with very many switches spans many tasks.
    """
    places = (t.devices.select("dev_id", "lid").distinct()
              .join(t.service_locations.select("lid"), "lid", "left_semi"))
    runs = device_on_sessions(t).where(F.col("off_at") > F.col("on_at")).join(places, "dev_id")
    changes = (runs.select("lid", F.explode(F.array(
        F.struct(F.col("on_at").alias("moment"), F.lit(1).alias("change")),
        F.struct(F.col("off_at").alias("moment"), F.lit(-1).alias("change")))).alias("c"))
        .groupBy("lid", "c.moment").agg(F.sum("c.change").alias("change")))
    running = running_sum(with_bucket(changes, "lid", "moment"), "lid", "moment", "change", "devices")
    stretches = next_row(running, "lid", ["moment"], ["moment"])
    levels = stretches.groupBy("lid", "devices").agg(
        F.min("moment").alias("first"),
        F.sum(exact_seconds("next_moment") - exact_seconds("moment")).alias("seconds"))
    return (levels.groupBy("lid").agg(F.max(F.struct("devices", "first", "seconds")).alias("peak"))
            .select("lid", F.col("peak.devices").alias("peak_devices"),
                    F.col("peak.first").alias("peak_start"),
                    F.floor("peak.seconds").cast("bigint").alias("peak_seconds")))


def inactive_devices(t: Tables, as_of: dt.datetime | str, days: int = 30) -> DataFrame:
    """Devices with no message of any kind in the ``days`` before ``as_of``.

    (dev_id, lid, last_event_at); last_event_at is the latest message before
    ``as_of`` (NULL if none).  One partial aggregation per device over events
    before ``as_of``, whose time filter reaches the Parquet scan.
    """
    end = ntz(as_of)
    start = end - F.make_dt_interval(F.lit(days))
    per_device = (t.device_events
                  .where(F.col("dev_id").isNotNull() & (F.col("created_at") < end))
                  .groupBy("dev_id")
                  .agg(F.max("created_at").alias("last_event_at")))
    return (t.devices.select("dev_id", "lid")
            .join(per_device, "dev_id", "left")
            .where(F.col("last_event_at").isNull() | (F.col("last_event_at") < start))
            .select("dev_id", "lid", "last_event_at"))


def switch_states(t: Tables) -> DataFrame:
    """The switch state a device reports at each moment: (dev_id, created_at, is_on).

    Several switch messages at one timestamp resolve to the one with the
    largest eid ('on' winning an exact tie), so each moment has one state.
    """
    is_on = is_label("label", SWITCHED_ON)
    rows = (t.device_events
            .where(F.col("dev_id").isNotNull() & F.col("created_at").isNotNull()
                   & (is_on | is_label("label", SWITCHED_OFF))))
    ranked = F.max(F.col("eid") * 2 + is_on.cast("long"))
    return (rows.groupBy("dev_id", "created_at").agg(ranked.alias("_k"))
            .select("dev_id", "created_at", (F.col("_k") % 2 == 1).alias("is_on")))


def standby_energy(t: Tables) -> DataFrame:
    """Energy read while each device was switched on, switched off, or before
    any switch message: (dev_id, month_year, on_energy, off_energy, unknown_energy).

    Each reading takes the state of the device's latest switch message at or
    before its time, an as-of join.  Readings and switch messages are put in
    one time order per (device, bucket); a window carries the last state
    forward inside each bucket, and one summary row per bucket carries it
    across buckets, which are ranges of (device, time), so no device lands in one
    task.  Sums skip NULL readings; a state without readings in a month is NULL.
    """
    states = switch_states(t).select(
        "dev_id", "created_at", "is_on", F.lit(0).alias("_kind"),
        F.lit(None).cast("decimal(10,0)").alias("value"))
    readings = (t.device_events
                .where(is_energy_use("label") & F.col("dev_id").isNotNull()
                       & F.col("created_at").isNotNull())
                .select("dev_id", "created_at", F.lit(None).cast("boolean").alias("is_on"),
                        F.lit(1).alias("_kind"), "value"))
    rows = by_bucket(with_bucket(states.unionByName(readings), "dev_id", "created_at"), "dev_id")
    upto = (Window.partitionBy("dev_id", "_bucket").orderBy("created_at", "_kind")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("_inner", F.last("is_on", ignorenulls=True).over(upto))
    per_bucket = rows.groupBy("dev_id", "_bucket").agg(
        F.max(F.when(F.col("_kind") == 0, F.struct("created_at", "is_on"))).alias("_last"))
    before = (Window.partitionBy("dev_id").orderBy("_bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    carried = per_bucket.select(
        "dev_id", "_bucket", F.last("_last.is_on", ignorenulls=True).over(before).alias("_carried"))
    classified = (rows.where(F.col("_kind") == 1)
                  .join(carried, ["dev_id", "_bucket"], "left")
                  .withColumn("state", F.coalesce("_inner", "_carried")))
    amount = F.col("value").cast("bigint")

    def total(cond):
        return F.sum(F.when(cond, amount)).cast("decimal(20,0)")

    return (classified.groupBy("dev_id", month_year("created_at").alias("month_year"))
            .agg(total(F.col("state")).alias("on_energy"),
                 total(~F.col("state")).alias("off_energy"),
                 total(F.col("state").isNull()).alias("unknown_energy")))
