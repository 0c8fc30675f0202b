"""Batch maintenance jobs that change stored tables and write the result.

A job that loads or removes rows is a step: it adds files for new rows, replaces only
the files that hold removed rows, and leaves the tables it read as they are.  On its
own, a job writes its step to a new folder under the shared folder and returns its
report.  ``nightly_maintenance`` runs six steps one after the other and publishes
their outcome as one new version of all tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from wattline.operators import accounts, household, prices, quality, removal, requests, uploads
from wattline.session import checkpointed, new_run_dir, shared_dir
from wattline.sources.parquet import Tables, input_digest, load_tables
from wattline.sources.schemas import BATCH_TABLES, STORED_TABLES
from wattline.sources.sinks import write_parquet, write_tables
from wattline.sources.versions import (Changes, Step, Version, apply_changes, begin_store, latest_number,
                                       open_files, publish, read_files, read_version,
                                       tables_as_given)

# Billing start of the locations that a load adds.
LOAD_DATE = dt.date(2024, 7, 1)


def persist(t: Tables, names: Iterable[str], purpose: str,
            extra: dict[str, DataFrame] | None = None) -> str:
    """Write the changed tables (and side outputs) to a new folder; return it."""
    folder = new_run_dir(t.spark, purpose)
    write_tables(t, f"{folder}/tables", names)
    for name, df in (extra or {}).items():
        write_parquet(df, f"{folder}/{name}")
    return folder


def write_stored_tables(spark: SparkSession, root: str) -> DataFrame:
    """Write the six stored tables durably to a new folder: (table_name, row_count)."""
    t = load_tables(spark, root)
    folder = new_run_dir(spark, "tables")
    return write_tables(t, f"{folder}/tables", STORED_TABLES)


def _registered(t: Tables) -> Changes:
    added, rejected, _ = accounts.register_customers(t)
    return Changes({"customers": added}, reports={"added": added, "rejected": rejected})


def _new_locations(t: Tables, today: dt.date = LOAD_DATE) -> Changes:
    added, rejected, _ = requests.add_locations(t, today)
    return Changes({"service_locations": added}, reports={"added": added, "rejected": rejected})


def _new_devices(t: Tables) -> Changes:
    added, rejected, _ = requests.add_devices(t)
    return Changes({"devices": added}, reports={"added": added, "rejected": rejected})


def _uploaded(t: Tables) -> Changes:
    checked = checkpointed(uploads.check_uploads(t))
    accepted, rejected = uploads.split_uploads(checked)
    return Changes({"device_events": accepted}, reports={"rejected": rejected})


def _removals(plan: Callable[[Tables], tuple[DataFrame, dict[str, DataFrame]]]
              ) -> Callable[[Tables], Changes]:
    def changes(t: Tables) -> Changes:
        outcomes, removed = plan(t)
        return Changes(removed=removed, reports={"outcomes": outcomes})
    return changes


def _household(t: Tables) -> Changes:
    outcomes, enrolled, removed = household.household_changes(t)
    return Changes({"devices": enrolled}, removed, {"outcomes": outcomes})


def run_step(spark: SparkSession, root: str, purpose: str, changes: Callable[[Tables], Changes]
             ) -> Step:
    """Apply one job's changes to the tables under ``root``, in a new folder."""
    return apply_changes(spark, tables_as_given(spark, root),
                         lambda: changes(load_tables(spark, root)), new_run_dir(spark, purpose))


def _row_counts(spark: SparkSession, step: Step) -> DataFrame:
    return spark.createDataFrame(list(step.rows.items()), "table_name string, row_count bigint")


def register_customers(spark: SparkSession, root: str) -> DataFrame:
    """The accounts that valid sign-up requests open."""
    return spark.read.parquet(
        run_step(spark, root, "register-customers", _registered).reports["added"])


def add_locations(spark: SparkSession, root: str, today: dt.date = LOAD_DATE) -> DataFrame:
    """The service locations that valid requests add."""
    step = run_step(spark, root, "add-locations", lambda t: _new_locations(t, today))
    return spark.read.parquet(step.reports["added"])


def add_devices(spark: SparkSession, root: str) -> DataFrame:
    """The devices that valid requests enrol."""
    return spark.read.parquet(run_step(spark, root, "add-devices", _new_devices).reports["added"])


def bulk_load_events(spark: SparkSession, root: str) -> DataFrame:
    """The readings that the batch of uploads adds to the events."""
    step = run_step(spark, root, "load-events", _uploaded)
    return read_files(spark, "device_events", step.new_files["device_events"])


def bulk_load_prices(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    accepted, quarantined = prices.bulk_load_prices(t)
    folder = persist(t.replace(hourly_prices=accepted), ["hourly_prices"], "load-prices",
                     {"quarantined": quarantined})
    return spark.read.parquet(f"{folder}/tables/hourly_prices.parquet")


def dedupe_events(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    clean, quarantined = quality.dedupe_events(t)
    folder = persist(t.replace(device_events=clean), ["device_events"], "dedupe-events",
                     {"quarantined": quarantined})
    return load_tables(spark, f"{folder}/tables").device_events


def integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts per check and table, after writing each check's detail rows."""
    t = load_tables(spark, root)
    folder = new_run_dir(spark, "integrity")
    details = {
        "duplicate_key": quality.duplicate_keys(t),
        "orphan": quality.orphan_rows(t),
        "column_rule": quality.check_columns(t),
    }
    written = {name: spark.read.parquet(write_parquet(df, f"{folder}/{name}"))
               for name, df in details.items()}
    return quality.integrity_report(t, written)


def delete_locations(spark: SparkSession, root: str) -> DataFrame:
    """Whether each location request deleted anything."""
    step = run_step(spark, root, "delete-locations", _removals(removal.location_removals))
    return spark.read.parquet(step.reports["outcomes"])


def delete_devices(spark: SparkSession, root: str) -> DataFrame:
    """Whether each device request deleted anything."""
    step = run_step(spark, root, "delete-devices", _removals(removal.device_removals))
    return spark.read.parquet(step.reports["outcomes"])


def removal_cascade_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows each stored table keeps after all removal requests: (table_name, row_count)."""
    return _row_counts(spark, run_step(spark, root, "removals", _removals(removal.all_removals)))


def cascade_delete(spark: SparkSession, root: str, table: str = "appliance_models",
                   keys: Iterable[int] = (2, 3)) -> DataFrame:
    """Delete roots with everything depending on them; rows left per table."""
    return _row_counts(spark, run_step(spark, root, "cascade", lambda t: Changes(
        removed=removal.cascade_removals(t, table, keys))))


def apply_household_changes(spark: SparkSession, root: str) -> DataFrame:
    """Work through the queue of household changes: one row per change with its outcome."""
    return spark.read.parquet(
        run_step(spark, root, "household-changes", _household).reports["outcomes"])


# One night's jobs, in order; each works on what the earlier ones left.
NIGHTLY_STEPS: dict[str, Callable[[Tables], Changes]] = {
    "register-customers": _registered,
    "add-locations": _new_locations,
    "add-devices": _new_devices,
    "load-events": _uploaded,
    "removals": _removals(removal.all_removals),
    "household-changes": _household,
}


def maintain(spark: SparkSession, store: str, root: str) -> Version:
    """Apply one night's batches under ``root`` to a store and publish its next version.

    An empty store begins with the stored tables under ``root`` as version 0.  Every
    step is recorded under a name that follows the batches, so a stopped run started
    again goes on after its last finished step, and a night that is published already
    is returned as it is.
    """
    begin_store(spark, store, root)
    number = latest_number(spark, store)
    before = read_version(spark, store, number)
    batch = input_digest(spark, root, (*BATCH_TABLES, "household_changes"))
    if before.batch == batch:
        return before
    folder = f"{store}/nights/{number + 1:08d}-{batch}"
    added, removed = dict.fromkeys(STORED_TABLES, 0), dict.fromkeys(STORED_TABLES, 0)
    state: Version | Step = before
    for name, changes in NIGHTLY_STEPS.items():
        state = apply_changes(spark, state, lambda: changes(open_files(spark, state.files, root)),
                              f"{folder}/{name}")
        for table in STORED_TABLES:
            added[table] += state.added[table]
            removed[table] += state.removed[table]
    report = [[n, before.rows[n], added[n], removed[n], state.rows[n]] for n in STORED_TABLES]
    publish(spark, store, number + 1, Version(state.files, state.rows, batch, report))
    return read_version(spark, store, number + 1)


def nightly_maintenance(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """One night's registrations, additions, uploads, removals and changes, published as one
    version: (table_name, rows_before, rows_added, rows_removed, rows_after).

    ``store`` keeps the versions from night to night; ``versions.open_tables`` reads
    its newest one.  Without it, a store is kept for the stored tables under ``root``.
    """
    store = store or f"{shared_dir(spark)}/energy-{input_digest(spark, root, STORED_TABLES)}"
    return spark.createDataFrame(
        maintain(spark, store, root).report,
        "table_name string, rows_before bigint, rows_added bigint, rows_removed bigint, "
        "rows_after bigint")
