"""The current state of every device, kept up to date as events stream in."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattline.functions.labels import (
    DOOR_CLOSED,
    DOOR_OPENED,
    SWITCHED_OFF,
    SWITCHED_ON,
    is_label,
)
from wattline.functions.time import ntz
from wattline.streaming.sinks import commit_batch, latest, read_batches

STATUS_SCHEMA = ("dev_id bigint, is_on boolean, switched_at timestamp_ntz, is_open boolean, "
                 "door_at timestamp_ntz, last_event_at timestamp_ntz")


def _newest(yes: str, no: str) -> Column:
    """(created_at, eid, state) of the newest of two labels; at a tie ``yes`` wins."""
    state = is_label("label", yes)
    return F.max(F.when(state | is_label("label", no),
                        F.struct("created_at", "eid", state.alias("state"))))


def device_status(events: DataFrame, as_of: dt.datetime) -> DataFrame:
    """(dev_id, is_on, switched_at, is_open, door_at, last_event_at), of a stream or a table.

    Each state is that of the device's newest message by (created_at, eid), so
    neither late nor repeated rows change it.  Rows after ``as_of`` and rows
    without a device or time are ignored.  The state held is one row per device,
    and partial aggregation folds a busy device before the shuffle.
    """
    known = events.where(F.col("dev_id").isNotNull() & (F.col("created_at") <= ntz(as_of)))
    newest = known.groupBy("dev_id").agg(
        _newest(SWITCHED_ON, SWITCHED_OFF).alias("switch"),
        _newest(DOOR_OPENED, DOOR_CLOSED).alias("door"),
        F.max("created_at").alias("last_event_at"))
    return newest.select(
        "dev_id", F.col("switch.state").alias("is_on"), F.col("switch.created_at").alias("switched_at"),
        F.col("door.state").alias("is_open"), F.col("door.created_at").alias("door_at"),
        "last_event_at")


def start_device_status(events: DataFrame, folder: str, checkpoint: str, as_of: dt.datetime,
                        trigger: dict | None = None) -> StreamingQuery:
    """Keep the status table under ``folder`` current; only devices heard from are written."""

    def write(batch: DataFrame, batch_id: int) -> None:
        commit_batch(batch, folder, batch_id)

    return (device_status(events, as_of).writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(write).trigger(**(trigger or {"availableNow": True})).start())


def read_device_status(spark: SparkSession, folder: str) -> DataFrame:
    return latest(read_batches(spark, folder, STATUS_SCHEMA), ["dev_id"])
