"""Warnings of appliance doors left open, while events stream in."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattline.functions.labels import DOOR_CLOSED, DOOR_OPENED, is_label
from wattline.functions.time import epoch_seconds, ntz
from wattline.operators.ownership import owners
from wattline.sources.parquet import Tables
from wattline.sources.sinks import read_text, write_marker
from wattline.streaming.sinks import commit_batch, read_batches

MINUTES = 30
DOOR = "dev_id bigint, eid bigint, created_at timestamp_ntz"
ALERT = ("cid bigint, lid bigint, dev_id bigint, open_eid bigint, opened_at timestamp_ntz, "
         "alert_at timestamp_ntz")
KEY = ["dev_id", "open_eid", "opened_at"]


def closed_in_time(openings: DataFrame, closings: DataFrame, minutes: int = MINUTES) -> DataFrame:
    """The openings (dev_id, eid, created_at) that a closing of their device follows within
    ``minutes``.

    Time is cut into slots of that length.  A closing in time lies in the slot of its
    opening or the next one, so both meet in a join on device and slot, and a busy
    device's messages spread over many keys.
    """
    slot = F.floor(epoch_seconds("created_at") / (60 * minutes))
    opened = openings.withColumn("slot", F.explode(F.array(slot, slot + 1)))
    closed = closings.select("dev_id", slot.alias("slot"), F.col("eid").alias("close_eid"),
                             F.col("created_at").alias("closed_at"))
    later = ((F.col("closed_at") > F.col("created_at"))
             | ((F.col("closed_at") == F.col("created_at")) & (F.col("close_eid") > F.col("eid"))))
    soon = F.col("closed_at") <= F.col("created_at") + F.make_dt_interval(mins=F.lit(minutes))
    return (opened.join(closed, ["dev_id", "slot"]).where(later & soon)
            .select("dev_id", "eid", "created_at").distinct())


def _clock(spark: SparkSession, folder: str, batch_id: int) -> str:
    return read_text(spark, f"{folder}/clock/{batch_id:012d}") or ""


def _as_opening(alerts: DataFrame) -> DataFrame:
    return alerts.select("dev_id", F.col("open_eid").alias("eid"), F.col("opened_at").alias("created_at"))


def start_open_doors(t: Tables, events: DataFrame, folder: str, checkpoint: str, as_of: dt.datetime,
                     minutes: int = MINUTES, trigger: dict | None = None) -> StreamingQuery:
    """Raise an alert once a door has stood open for ``minutes`` by the latest event's time.

    Each batch stores its closings, the openings that still wait, the alerts it raises and
    those that its late closings withdraw.  An opening that arrives late is checked
    against the closings stored before.  All outputs are committed once per batch, so a
    restart neither loses nor repeats an alert.  Devices without a location and customer
    raise none; events after ``as_of`` or without a device or time are ignored.
    """
    chain = owners(t).select("dev_id", "lid", "cid")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        known = batch.where(F.col("dev_id").isNotNull() & (F.col("created_at") <= ntz(as_of)))
        latest = known.agg(F.max("created_at").cast("string")).first()[0] or ""
        write_marker(spark, f"{folder}/clock/{batch_id:012d}",
                     max(latest, _clock(spark, folder, batch_id - 1)))
        clock = _clock(spark, folder, batch_id)

        def doors(label: str) -> DataFrame:
            return known.where(is_label("label", label)).select("dev_id", "eid", "created_at").distinct()

        commit_batch(doors(DOOR_CLOSED), f"{folder}/closings", batch_id)
        closings = read_batches(spark, f"{folder}/closings", DOOR).where(F.col("batch_id") <= batch_id)
        waiting = read_batches(spark, f"{folder}/waiting", DOOR).where(F.col("batch_id") == batch_id - 1)
        raised = (read_batches(spark, f"{folder}/alerts", ALERT).where(F.col("batch_id") < batch_id)
                  .drop("batch_id"))
        openings = doors(DOOR_OPENED).unionByName(waiting.drop("batch_id")).distinct()
        # Closings far from every opening of this batch are skipped by the scan.
        first, last = (F.lit(edge).cast("timestamp_ntz") for edge in openings.agg(
            F.min("created_at").cast("string"), F.max("created_at").cast("string")).first())
        near = closings.where(F.col("created_at").between(
            first, last + F.make_dt_interval(mins=F.lit(minutes))))
        left_open = (openings.join(closed_in_time(openings, near, minutes),
                                   ["dev_id", "eid", "created_at"], "left_anti")
                     .withColumn("alert_at", F.col("created_at") + F.make_dt_interval(mins=F.lit(minutes))))
        due = F.col("alert_at") <= F.lit(clock or None).cast("timestamp_ntz")
        commit_batch(left_open.where(~F.coalesce(due, F.lit(False))).drop("alert_at"),
                     f"{folder}/waiting", batch_id)
        fresh = (left_open.where(due).join(chain, "dev_id")
                 .select("cid", "lid", "dev_id", F.col("eid").alias("open_eid"),
                         F.col("created_at").alias("opened_at"), "alert_at")
                 .join(raised, KEY, "left_anti"))
        commit_batch(fresh.select("cid", "lid", *KEY, "alert_at"), f"{folder}/alerts", batch_id)
        new = closings.where(F.col("batch_id") == batch_id)
        commit_batch(closed_in_time(_as_opening(raised), new, minutes), f"{folder}/withdrawn", batch_id)

    return (events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_open_doors(spark: SparkSession, folder: str) -> DataFrame:
    """The alerts that stand: (cid, lid, dev_id, open_eid, opened_at, alert_at)."""
    alerts = read_batches(spark, f"{folder}/alerts", ALERT).drop("batch_id")
    withdrawn = read_batches(spark, f"{folder}/withdrawn", DOOR).select(
        "dev_id", F.col("eid").alias("open_eid"), F.col("created_at").alias("opened_at"))
    return alerts.join(withdrawn, KEY, "left_anti").select("cid", "lid", *KEY, "alert_at")
