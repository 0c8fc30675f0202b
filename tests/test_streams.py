"""Streaming jobs: results across restarts equal the batch results, replayed
micro-batches land once, and repeated event ids are settled by upload order."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
from decimal import Decimal as D


from tests.seed import frame, rows_of, seed_tables
from wattline.operators.consumption import location_monthly
from wattline.sources.schemas import SCHEMAS
from wattline.streaming import ingest
from wattline.streaming.status import read_device_status, start_device_status

T = dt.datetime


def stream_of(spark, table, folder):
    return (spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


def test_ingest_settles_repeated_ids_by_upload_order(spark):
    base = tempfile.mkdtemp(prefix="wattline-ingest-")
    t = seed_tables(spark)
    schema = SCHEMAS["meter_uploads"]
    first = [(1, 900, 1, "energy use", "bad", "2024-06-01 10:00:00"),
             (2, 900, 1, "energy use", "3", "2024-06-01 10:00:00"),
             (3, 901, 1, "Energy Use", "1.5", "2024-06-01 11:00:00"),
             (4, 1, 1, "energy use", "1", "2024-06-01 11:00:00")]
    second = [(5, 900, 1, "energy use", "4", "2024-06-02 10:00:00"),
              (6, 902, 2, "energy use", "2", "2024-06-02 10:00:00")]
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(f"{base}/landing/a")
    ingest.start_ingest(t, stream_of(spark, "meter_uploads", f"{base}/landing"),
                        f"{base}/out", f"{base}/cp").awaitTermination()
    spark.createDataFrame(second, schema).coalesce(1).write.parquet(f"{base}/landing/b")
    for _ in range(2):
        ingest.start_ingest(t, stream_of(spark, "meter_uploads", f"{base}/landing"),
                            f"{base}/out", f"{base}/cp").awaitTermination()
    accepted = rows_of(ingest.read_accepted(spark, f"{base}/out"), "eid", "label", "value")
    assert accepted == [(900, "energy use", D(3)), (901, "energy use", D(2)),
                        (902, "energy use", D(2))]
    reasons = dict(rows_of(ingest.read_rejected(spark, f"{base}/out"), "upload_id", "reasons"))
    assert reasons == {1: ["value:number"], 4: ["eid:exists"], 5: ["eid:exists"]}


def test_reject_reasons_do_not_depend_on_batches(spark):
    t, schema = seed_tables(spark), SCHEMAS["meter_uploads"]
    uploads = [(1, 900, 1, "energy use", "3", "2024-06-01 10:00:00"),
               (2, 900, 1, "energy use", "bad", "2024-06-01 10:00:00"),
               (3, None, 1, "energy use", "1", "2024-06-01 10:00:00"),
               (4, 900, 1, "energy use", "4", "2024-06-01 10:00:00")]
    results = []
    for size in (4, 1):
        base = tempfile.mkdtemp(prefix="wattline-batches-")
        for i in range(0, 4, size):
            spark.createDataFrame(uploads[i:i + size], schema).coalesce(1).write.parquet(
                f"{base}/landing/{i}")
            ingest.start_ingest(t, stream_of(spark, "meter_uploads", f"{base}/landing"),
                                f"{base}/out", f"{base}/cp").awaitTermination()
        results.append(dict(rows_of(ingest.read_rejected(spark, f"{base}/out"), "upload_id", "reasons")))
    assert results[0] == results[1] == {
        2: ["eid:exists", "value:number"], 3: ["eid:required"], 4: ["eid:exists"]}


def test_device_status_ignores_late_and_repeated_rows(spark):
    base = tempfile.mkdtemp(prefix="wattline-status-")
    rows = [(1, 1, "switched on", D(0), T(2024, 1, 2)), (2, 1, "door opened", D(0), T(2024, 1, 1)),
            (3, 1, "Switched Off", D(0), T(2024, 1, 1)), (1, 1, "switched on", D(0), T(2024, 1, 2)),
            (4, 2, "energy use", D(5), T(2024, 1, 3)), (5, 2, "switched on", D(0), T(2031, 1, 1)),
            (6, 1, "door closed", D(0), T(2024, 1, 1))]
    for i in range(0, len(rows), 3):
        frame(spark, "device_events", rows[i:i + 3]).coalesce(1).write.parquet(f"{base}/landing/{i}")
        start_device_status(stream_of(spark, "device_events", f"{base}/landing"), f"{base}/out",
                            f"{base}/cp", T(2024, 7, 1)).awaitTermination()
    assert rows_of(read_device_status(spark, f"{base}/out")) == [
        (1, True, T(2024, 1, 2), False, T(2024, 1, 1), T(2024, 1, 2)),
        (2, None, None, None, None, T(2024, 1, 3))]
