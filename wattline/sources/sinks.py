"""Durable Parquet outputs with commit markers.

Results are written to fresh folders and made visible by a small marker file
written only after the data is complete, so a reader never sees half a result
and a stopped job can resume: finished outputs keep their marker and are
reused, unfinished ones are written again into a new attempt folder.  Nothing
is ever deleted or overwritten in place.  Files are handled through Hadoop's
FileSystem API, so the same code works on local disks and cluster storage.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wattline.functions.time import month_year
from wattline.sources.parquet import Tables, table_path
from wattline.sources.schemas import STORED_TABLES


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath, jvm = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_marker(spark: SparkSession, path: str, text: str) -> bool:
    """Atomically create ``path`` holding ``text``; False if it already exists.

    The text goes to a uniquely named sibling first and is renamed into place,
    so the marker is either absent or complete.
    """
    fs, hpath, jvm = _fs(spark, path)
    if fs.exists(hpath):
        return False
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.tmp-{uuid.uuid4().hex}")
    stream = fs.create(tmp, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    return bool(fs.rename(tmp, hpath))


def write_parquet(df: DataFrame, path: str) -> str:
    """Write ``df`` to a folder that must not exist yet."""
    df.write.mode("errorifexists").parquet(path)
    return path


def committed_output(spark: SparkSession, folder: str, df: DataFrame) -> str:
    """Write ``df`` once under ``folder`` and return the committed data path.

    If an earlier attempt already committed, its data is reused; otherwise the
    data goes to a new attempt folder and the commit marker names it.
    """
    marker = f"{folder}/COMMITTED"
    done = read_text(spark, marker)
    if done:
        return f"{folder}/{done.strip()}"
    attempt = f"attempt-{uuid.uuid4().hex[:12]}"
    write_parquet(df, f"{folder}/{attempt}")
    if not write_marker(spark, marker, attempt):
        attempt = (read_text(spark, marker) or attempt).strip()
    return f"{folder}/{attempt}"


def publish(spark: SparkSession, folder: str, outputs: dict[str, str]) -> None:
    """Make a set of committed outputs visible to readers in one step."""
    write_marker(spark, f"{folder}/_PUBLISHED", json.dumps(outputs, sort_keys=True))


def published(spark: SparkSession, folder: str) -> dict[str, str] | None:
    text = read_text(spark, f"{folder}/_PUBLISHED")
    return json.loads(text) if text else None


def write_tables(t: Tables, path: str, names: Iterable[str] = STORED_TABLES) -> DataFrame:
    """Write tables durably under a new folder ``path`` and report rows written.

    Each table goes to ``path/<name>.parquet``, readable by ``load_tables``.
    Events lie in one folder per calendar month of created_at, those without a
    time in their own, and are sorted by (dev_id, created_at) inside each file,
    so per-device and time filters skip row groups by their min/max statistics.
    The folder is marked complete only after every table is written; a reader
    should switch to it only then.  Returns (table_name, row_count), counted
    during the write.
    """
    spark = t.spark
    names = list(names)
    if exists(spark, path):
        raise FileExistsError(f"{path} exists; tables are always written to a new folder")
    counts = []
    for name in names:
        written = Observation()
        df = t[name].observe(written, F.count(F.lit(1)).alias("rows"))
        target = table_path(path, name)
        if name == "device_events":
            (df.withColumn("month", month_year("created_at"))
             .sortWithinPartitions("month", "dev_id", "created_at")
             .write.mode("errorifexists").partitionBy("month").parquet(target))
        else:
            write_parquet(df, target)
        counts.append((name, written.get["rows"]))
    write_marker(spark, f"{path}/_TABLES_COMPLETE", json.dumps(names))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def count_rows(spark: SparkSession, outputs: dict[str, str]) -> DataFrame:
    """(output_name, row_count) of written outputs."""
    parts = [spark.read.parquet(path).select(F.lit(name).alias("output_name"))
             for name, path in outputs.items()]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    counted = union.groupBy("output_name").agg(F.count(F.lit(1)).alias("row_count"))
    names = spark.createDataFrame([(n,) for n in outputs], "output_name string")
    return names.join(counted, "output_name", "left").select(
        "output_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))
