"""Continuous ingest of meter uploads into the events table, exactly once.

Uploads stream in; each micro-batch is checked by the bulk-load rules, with one
difference for repeated event ids: an id is taken when it is already stored or
was accepted from an earlier upload, and otherwise the first valid upload that
carries it (lowest upload_id) is accepted.  Every later upload of that id is refused
for it, valid or not, in the same batch or another.  Accepted rows and rejects are
committed per batch id, so a restart from the checkpoint replays nothing twice.
The accepted folder is the append log of device_events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattline.functions.text import error_list
from wattline.operators.uploads import coerced, existing_eids, format_errors, stored_row
from wattline.sources.parquet import Tables
from wattline.streaming.sinks import commit_batch, read_batches

ACCEPTED_SCHEMA = ("eid bigint, dev_id bigint, label string, value decimal(10,0), "
                   "created_at timestamp_ntz, upload_id bigint")
REJECTED_SCHEMA = "upload_id bigint, reasons array<string>"


def check_batch(t: Tables, uploads: DataFrame, accepted_before: DataFrame) -> DataFrame:
    """Uploads of one micro-batch with ``reasons`` (empty when accepted)."""
    taken = (existing_eids(t.used_eids, uploads)
             .unionByName(existing_eids(accepted_before, uploads))
             .distinct().withColumn("_taken", F.lit(True)))
    batch_devices = uploads.select("dev_id").where(F.col("dev_id").isNotNull()).distinct()
    orphans = (batch_devices.join(t.devices.select("dev_id"), "dev_id", "left_anti")
               .withColumn("_orphan", F.lit(True)))
    checked = coerced(uploads).join(taken, "eid", "left").join(orphans, "dev_id", "left")
    own = error_list(
        (F.col("eid").isNull(), "eid:required"),
        (F.coalesce("_orphan", F.lit(False)), "dev_id:orphan"),
        *format_errors())
    checked = checked.withColumn("_own", own)
    valid = (F.size("_own") == 0) & ~F.coalesce("_taken", F.lit(False))
    first_valid = (checked.where(valid & F.col("eid").isNotNull())
                   .groupBy("eid").agg(F.min("upload_id").alias("_first")))
    checked = checked.join(first_valid, "eid", "left")
    later = F.coalesce(F.col("upload_id") > F.col("_first"), F.lit(False))
    exists = F.coalesce("_taken", F.lit(False)) | later
    return checked.withColumn("reasons", error_list(
        (F.col("eid").isNull(), "eid:required"),
        (F.col("eid").isNotNull() & exists, "eid:exists"),
        (F.coalesce("_orphan", F.lit(False)), "dev_id:orphan"),
        *format_errors()))


def start_ingest(t: Tables, uploads: DataFrame, folder: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Start ingesting a stream of uploads into ``folder/accepted`` and ``folder/rejected``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = read_batches(spark, f"{folder}/accepted", ACCEPTED_SCHEMA).where(
            F.col("batch_id") < batch_id)
        checked = check_batch(t, batch, before).persist()
        accepted = checked.where(F.size("reasons") == 0).select(*stored_row(), "upload_id")
        rejected = checked.where(F.size("reasons") > 0).select("upload_id", "reasons")
        commit_batch(accepted, f"{folder}/accepted", batch_id)
        commit_batch(rejected, f"{folder}/rejected", batch_id)
        checked.unpersist()

    return (uploads.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(write).trigger(**(trigger or {"availableNow": True})).start())


def read_accepted(spark, folder: str) -> DataFrame:
    """Rows appended to device_events so far: (eid, dev_id, label, value, created_at)."""
    return read_batches(spark, f"{folder}/accepted", ACCEPTED_SCHEMA).select(
        "eid", "dev_id", "label", "value", "created_at")


def read_rejected(spark, folder: str) -> DataFrame:
    return read_batches(spark, f"{folder}/rejected", REJECTED_SCHEMA).select("upload_id", "reasons")
