"""Stored summaries of which devices were active, kept up to date batch by batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattline.operators.patterns import device_sketches, quarterly_active_devices
from wattline.session import shared_dir
from wattline.sources.parquet import Tables, input_digest, load_tables
from wattline.sources.schemas import STORED_TABLES
from wattline.sources.sinks import committed_output
from wattline.streaming.sinks import read_batches

SKETCHES = "zcode bigint, month_idx int, devices binary"


def store_sketches(t: Tables, state: str, batch: int, events: DataFrame | None = None) -> None:
    """Add the summaries of one batch of events to those under ``state``.

    Earlier summaries stay as they are.  A batch that is stored already is not stored again.
    """
    committed_output(t.spark, f"{state}/batch={batch:012d}", device_sketches(t, events))


def active_devices(spark: SparkSession, state: str) -> DataFrame:
    """Devices active per zip code and quarter, estimated from the stored summaries."""
    return quarterly_active_devices(read_batches(spark, state, SKETCHES))


def active_device_sketches(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Store the summaries of the events under ``root`` and count by quarter from them."""
    state = state or f"{shared_dir(spark)}/active-devices-{input_digest(spark, root, STORED_TABLES)}"
    store_sketches(load_tables(spark, root), state, 0)
    return active_devices(spark, state)
