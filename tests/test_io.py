"""Typed reads refuse files of another shape; durable writes keep every row."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from tests.seed import seed_tables
from wattline.sources.parquet import SchemaMismatch, load_table_counts, load_tables, read_table
from wattline.sources.sinks import write_tables
from wattline.sources.schemas import STORED_TABLES


def test_counts_of_all_tables(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    counts = dict((r["table_name"], r["row_count"]) for r in load_table_counts(spark, root).collect())
    assert len(counts) == 12 and counts["appliance_models"] == 240


def test_mistyped_and_missing_columns_fail(spark):
    folder = tempfile.mkdtemp(prefix="wattline-io-")
    spark.createDataFrame([(1, "a")], "mid int, type string").write.parquet(
        f"{folder}/appliance_models.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, folder, "appliance_models")


def test_zone_free_timestamps_keep_wall_clock(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    t = load_tables(spark, root)
    assert t.device_events.schema["created_at"].dataType.simpleString() == "timestamp_ntz"
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        first = t.hourly_prices.orderBy("datehour").first()["datehour"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert first == dt.datetime(2023, 7, 1, 0, 0)


def test_write_round_trip_and_refusal(spark):
    t = seed_tables(spark)
    folder = os.path.join(tempfile.mkdtemp(prefix="wattline-io-"), "tables")
    counts = dict((r["table_name"], r["row_count"]) for r in write_tables(t, folder).collect())
    assert counts["device_events"] == 18 and counts["hourly_prices"] == 9
    months = {m[len("month="):] for m in os.listdir(f"{folder}/device_events.parquet") if "=" in m}
    stored = {r[0] and r[0].strftime("%Y-%m") for r in t.device_events.select("created_at").collect()}
    assert months == {m or "__HIVE_DEFAULT_PARTITION__" for m in stored}
    again = load_tables(spark, folder)
    for name in STORED_TABLES:
        assert sorted(again[name].collect()) == sorted(t[name].collect())
    with pytest.raises(FileExistsError):
        write_tables(t, folder)


def test_empty_tables_are_written_and_counted(spark):
    t = seed_tables(spark)
    t = t.replace(device_events=t.device_events.limit(0), customers=t.customers.where("false"))
    folder = os.path.join(tempfile.mkdtemp(prefix="wattline-io-"), "tables")
    counts = dict(tuple(r) for r in write_tables(t, folder).collect())
    assert counts["device_events"] == counts["customers"] == 0 < counts["devices"]
