"""Integrity and hygiene checks of the stored tables.

Each check returns the offending rows, small by nature, so a nightly job can
write them as detail and count them.  Checks that relate events to devices
first reduce events to their distinct device ids (a partial aggregation), so a
device that sends a large share of all events costs no more than any other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.labels import canonical_label
from wattline.functions.text import error_list
from wattline.functions.time import month_year, ntz, wall_clock_text, whole_seconds_between
from wattline.operators.sequences import running_max_before, with_bucket
from wattline.sources.parquet import Tables
from wattline.sources.schemas import (
    FOREIGN_KEYS,
    PRIMARY_KEYS,
    SCHEMAS,
    STORED_TABLES,
    required_columns,
    text_limit,
)


def key_text(table: str) -> Column:
    """A row's primary key as text: decimal digits, or 'YYYY-MM-DD HH:MM:SS|zcode' for prices."""
    keys = PRIMARY_KEYS[table]
    if table == "hourly_prices":
        return F.concat(wall_clock_text("datehour"), F.lit("|"),
                        F.col("zcode").cast("string"))
    return F.col(keys[0]).cast("string")


def column_errors(table: str) -> Column:
    """Rule codes a stored row breaks, in the table's column order."""
    required = set(required_columns(table))
    checks = []
    for field in SCHEMAS[table].fields:
        if field.name in required:
            checks.append((F.col(field.name).isNull(), f"{field.name}:required"))
        if field.dataType.simpleString() == "string":
            checks.append((F.coalesce(F.length(field.name) > text_limit(table, field.name),
                                      F.lit(False)), f"{field.name}:length"))
    return error_list(*checks)


def check_columns(t: Tables) -> DataFrame:
    """Stored rows breaking NOT NULL or text-length rules: (table_name, row_key, errors)."""
    parts = []
    for table in STORED_TABLES:
        checked = t[table].select(F.lit(table).alias("table_name"),
                                  key_text(table).alias("row_key"),
                                  column_errors(table).alias("errors"))
        parts.append(checked.where(F.size("errors") > 0))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.distinct()


def duplicate_keys(t: Tables) -> DataFrame:
    """Primary-key values held by two or more rows: (table_name, key, n)."""
    parts = []
    for table in STORED_TABLES:
        keys = list(PRIMARY_KEYS[table])
        counted = (t[table].groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
                   .where(F.col("n") > 1))
        parts.append(counted.select(F.lit(table).alias("table_name"),
                                    key_text(table).alias("key"),
                                    F.col("n").cast("bigint").alias("n")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def orphan_rows(t: Tables) -> DataFrame:
    """Rows whose non-NULL foreign key names no parent: (table_name, row_key, fk_column, fk_value)."""
    parts = []
    for child, column, parent, parent_key in FOREIGN_KEYS:
        parent_keys = t[parent].select(F.col(parent_key).alias(column))
        linked = t[child].where(F.col(column).isNotNull())
        missing = (linked.select(column).distinct()
                   .join(parent_keys, column, "left_anti"))
        orphans = linked.join(missing, column, "left_semi")
        parts.append(orphans.select(
            F.lit(child).alias("table_name"), key_text(child).alias("row_key"),
            F.lit(column).alias("fk_column"), F.col(column).cast("bigint").alias("fk_value")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.distinct()


def integrity_report(t: Tables, details: dict[str, DataFrame] | None = None) -> DataFrame:
    """Violation counts per (check_name, table_name) for all checks and stored tables.

    ``details`` may hold already computed (or written) detail frames under
    'duplicate_key', 'orphan' and 'column_rule'.
    """
    details = details or {
        "duplicate_key": duplicate_keys(t),
        "orphan": orphan_rows(t),
        "column_rule": check_columns(t),
    }
    counts = None
    for check, detail in details.items():
        part = detail.groupBy("table_name").agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(check).alias("check_name"), "table_name", "n")
        counts = part if counts is None else counts.unionByName(part)
    grid = t.spark.createDataFrame(
        [(check, table) for check in details for table in STORED_TABLES],
        "check_name string, table_name string")
    return (grid.join(counts, ["check_name", "table_name"], "left")
            .select("check_name", "table_name",
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n_violations")))


def dedupe_events(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Split events into (clean, quarantined) by eid.

    An eid whose rows are all identical (NULLs equal) keeps one row; an eid
    with two or more different rows goes wholly to quarantine.  The test is
    one aggregation per eid comparing the smallest and largest whole row.
    """
    events = t.device_events
    row = F.struct("dev_id", "label", "value", "created_at")
    grouped = events.groupBy("eid").agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    same = F.col("_lo").eqNullSafe(F.col("_hi"))
    clean = grouped.where(same).select(
        "eid", "_lo.dev_id", "_lo.label", "_lo.value", "_lo.created_at")
    conflicting = grouped.where(~same).select("eid")
    quarantined = events.join(conflicting, "eid", "left_semi")
    return clean, quarantined


def label_variants(t: Tables) -> DataFrame:
    """Each distinct stored label with the known label it means: (label, canonical, n_rows)."""
    counted = t.device_events.groupBy("label").agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.select("label", canonical_label("label").alias("canonical"),
                          F.col("n_rows").cast("bigint").alias("n_rows"))


DEFAULT_LOW = dt.datetime(2000, 1, 1)


def clock_outliers(t: Tables, as_of: dt.datetime | str, low: dt.datetime | str = DEFAULT_LOW
                   ) -> DataFrame:
    """Events stamped before ``low`` or after ``as_of``: distinct (eid, dev_id, created_at)."""
    c = F.col("created_at")
    return (t.device_events.where((c < ntz(low)) | (c > ntz(as_of)))
            .select("eid", "dev_id", "created_at").distinct())


def late_arrivals(t: Tables, as_of: dt.datetime | str, tolerance_seconds: int = 3600
                  ) -> DataFrame:
    """Events that arrived after later-stamped events of the same device.

    Event ids rise in arrival order.  A row's high-water mark is the latest
    timestamp (not after ``as_of``) among the device's rows with smaller eid;
    the row is late when stamped more than ``tolerance_seconds`` before it.
    (eid, dev_id, created_at, lateness_seconds, month_year).  The running
    maximum is computed per range of (device, eid) and stitched across ranges, so
    a device with many events is split over many tasks.  Exact repeats share their high-water mark, so
    they are removed only from the (small) set of late rows.
    """
    rows = (t.device_events.where(F.col("dev_id").isNotNull() & F.col("created_at").isNotNull())
            .select("eid", "dev_id", "created_at")
            .withColumn("_capped", F.when(F.col("created_at") <= ntz(as_of), F.col("created_at"))))
    marked = running_max_before(with_bucket(rows, "dev_id", "eid"),
                                "dev_id", "eid", "_capped", "_hwm")
    lateness = whole_seconds_between("_hwm", "created_at")
    late = F.col("created_at") < F.col("_hwm") - F.make_dt_interval(secs=F.lit(tolerance_seconds))
    return (marked.where(late)
            .select("eid", "dev_id", "created_at", lateness.alias("lateness_seconds"),
                    month_year("created_at").alias("month_year"))
            .distinct())
