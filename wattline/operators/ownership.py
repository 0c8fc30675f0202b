"""Who owns each event: the device, location and customer chain.

Events are by far the largest table and one device may send a large share of
them, so consumption jobs never join raw events to the owner chain.  They first
sum energy per device (and per time grain) with a partial aggregation, which
collapses a hot device to one row per task, and only then join the owners.  The
owner chain itself is a plain equi-join of dimensions; adaptive execution turns
it into a broadcast where the measured size allows and keeps a shuffle join
with skew splitting where it does not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.labels import is_energy_use
from wattline.sources.parquet import Tables


def owners(t: Tables, *location_columns: str) -> DataFrame:
    """(dev_id, mid, lid, cid, *location_columns) for devices whose location and
    customer both exist; devices with NULL or orphan links drop out."""
    locations = t.service_locations.select("lid", "cid", *location_columns)
    return (t.devices.select("dev_id", "mid", "lid")
            .join(locations, "lid")
            .join(t.customers.select("cid"), "cid")
            .select("dev_id", "mid", "lid", "cid", *location_columns))


def energy_events(events: DataFrame) -> DataFrame:
    """Event rows labelled 'energy use' under the store's comparison rule.

    Repeats are kept and the label's own spelling is unchanged.
    """
    return events.where(F.col("label").isNotNull() & is_energy_use("label"))


def owned_events(t: Tables, cid: int | None = None, lid: int | None = None,
                 dev_id: int | None = None) -> DataFrame:
    """Every event row, any label, with the device's mid, lid and owning cid.

    Each task holds its share of the devices and passes the events by, so that they are
    never sorted.
    """
    chain = scope(owners(t), cid=cid, lid=lid, dev_id=dev_id).hint("shuffle_hash")
    events = t.device_events
    if dev_id is not None:
        events = events.where(F.col("dev_id") == F.lit(dev_id))
    return (events.join(chain, "dev_id")
            .select("cid", "lid", "dev_id", "mid", "eid", "label", "value", "created_at"))


def scope(df: DataFrame, **keys: int | None) -> DataFrame:
    """Keep rows whose key columns equal the given values; None means all."""
    for name, value in keys.items():
        if value is not None:
            df = df.where(F.col(name) == F.lit(value))
    return df


def device_energy(events: DataFrame, *grain: Column, extra: dict[str, Column] | None = None
                  ) -> DataFrame:
    """Energy events summed per dev_id and ``grain``: (dev_id, *grain, energy, n_events, ...).

    ``energy`` skips NULL values and is NULL only for a group of NULLs, so sums
    of these partial sums equal sums over the raw rows.  Whole-kWh readings are
    summed as 64-bit integers, twice as fast as decimal arithmetic and exact
    while one device's sum at this grain stays below 9.2e18 kWh; with ANSI
    mode a larger sum raises an error instead of wrapping.
    """
    total = F.sum(F.col("value").cast("bigint")).cast("decimal(20,0)")
    aggs = [total.alias("energy"), F.count(F.lit(1)).alias("n_events")]
    aggs += [expr.alias(name) for name, expr in (extra or {}).items()]
    return (energy_events(events)
            .where(F.col("dev_id").isNotNull())
            .groupBy("dev_id", *grain)
            .agg(*aggs))


def resum(c: "str | Column", precision: int = 20) -> Column:
    """Sum of partial energy sums, kept at the declared DECIMAL(precision, 0)."""
    return F.sum(c).cast(f"decimal({precision},0)")
