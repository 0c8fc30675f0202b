"""Lasting patterns in how homes use energy: shifts, joint use and active devices."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.time import month_index, ntz
from wattline.operators.analytics import appliance_type
from wattline.operators.ownership import device_energy, energy_events, owners
from wattline.session import checkpointed
from wattline.sources.parquet import Tables

SIGNIFICANCE = 0.01


def shifts(use: np.ndarray, significance: float = SIGNIFICANCE) -> list[int]:
    """The places at which a series moves to another level for good, in order.

    Pettitt's test: the best split is the one after which values are most often lower, or
    most often higher, than those before.  Each value counts the values below it minus
    those above it, and the running sum of these counts is the statistic of every split.
    Both sides of a significant split are then tested alike.
    """
    found, parts = [], [(0, len(use))]
    while parts:
        start, end = parts.pop()
        part, n = use[start:end], end - start
        if n < 2:
            continue
        ordered = np.sort(part)
        above = n - np.searchsorted(ordered, part, "right")
        running = np.abs(np.cumsum(np.searchsorted(ordered, part, "left") - above)[:-1])
        split = int(running.argmax())
        if 2 * np.exp(-6.0 * float(running[split]) ** 2 / (n**3 + n**2)) < significance:
            middle = start + split + 1
            found.append(middle)
            parts += [(start, middle), (middle, end)]
    return sorted(found)


def usage_change_points(t: Tables, first: dt.date, last: dt.date) -> DataFrame:
    """Days on which a home's normal daily use shifted for good.

    (cid, lid, change_day, energy_before, energy_after): the first day of the new level,
    and the median daily energy of the stretches before and after it, each up to the next
    change.  Days without a reading count as 0.  Readings are summed by device and day
    before homes are formed, so a home's series is one row of at most one value a day.
    """
    days = (last - first).days + 1
    day = F.datediff(F.to_date("created_at"), F.lit(first))
    events = t.device_events.where((F.col("created_at") >= ntz(first))
                                   & (F.col("created_at") < ntz(last + dt.timedelta(days=1))))
    series = (device_energy(events, day.alias("day")).join(owners(t), "dev_id")
              .groupBy("cid", "lid", "day").agg(F.sum("energy").cast("bigint").alias("energy"))
              .groupBy("cid", "lid").agg(F.collect_list("day").alias("days"),
                                         F.collect_list(F.coalesce("energy", F.lit(0))).alias("energies")))
    schema = pa.schema([("cid", pa.int64()), ("lid", pa.int64()), ("change_day", pa.date32()),
                        ("energy_before", pa.float64()), ("energy_after", pa.float64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for cid, lid, at, energies in zip(*(c.to_pylist() for c in batch.columns)):
                use = np.zeros(days, "i8")
                use[at] = energies
                edges = [0, *shifts(use), days]
                levels = [float(np.median(use[a:b])) for a, b in zip(edges, edges[1:])]
                rows += [(cid, lid, first + dt.timedelta(days=edge), before, after)
                         for edge, before, after in zip(edges[1:], levels, levels[1:])]
            yield pa.record_batch([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(schema)],
                                  schema=schema)

    return series.mapInArrow(find, "cid bigint, lid bigint, change_day date, energy_before double, "
                                   "energy_after double")


def appliances_used_together(t: Tables, one_in: int = 10_000) -> DataFrame:
    """Sets of appliance types that homes use in the same hour: (types, n_hours, share, lift).

    A type is used in an hour in which any of the home's devices of that type reads more
    than nothing.  Sets of two or more types are listed that occur in at least one in
    ``one_in`` of all home-hours with any use.  ``lift`` compares a set's share of these
    hours with what chance would give.  The sets are found by parallel FP-growth.
    """
    types = F.broadcast(t.appliance_models.where(F.col("type").isNotNull())
                        .select("mid", appliance_type().alias("type")).distinct())
    active = (energy_events(t.device_events)
              .where(F.col("dev_id").isNotNull() & F.col("created_at").isNotNull() & (F.col("value") > 0))
              .select("dev_id", F.to_date("created_at").alias("day"), F.hour("created_at").alias("hour"))
              .distinct())
    hours = checkpointed(active.join(owners(t), "dev_id").join(types, "mid")
                         .groupBy("lid", "day", "hour").agg(F.collect_set("type").alias("items")))
    total = hours.count()
    if not total:
        return t.spark.createDataFrame([], "types array<string>, n_hours bigint, share double, lift double")
    # The search may round the least count up, so it begins a little lower.
    found = checkpointed(FPGrowth(minSupport=(1 - 1e-9) / one_in).fit(hours).freqItemsets
                         .where(F.col("freq") * one_in >= total))
    single = found.where(F.size("items") == 1).select(
        F.col("items")[0].alias("type"), (F.col("freq") / total).alias("alone"))
    sets = found.where(F.size("items") > 1).select(F.array_sort("items").alias("types"), "freq")
    chance = (sets.select("types", F.explode("types").alias("type")).join(single, "type")
              .groupBy("types").agg(F.array_sort(F.collect_list("alone")).alias("shares"))
              .select("types", F.aggregate("shares", F.lit(1.0), lambda a, b: a * b).alias("chance")))
    share = F.col("freq") / total
    return sets.join(chance, "types").select(
        "types", F.col("freq").alias("n_hours"), share.alias("share"), (share / F.col("chance")).alias("lift"))


def device_sketches(t: Tables, events: DataFrame | None = None) -> DataFrame:
    """(zcode, month_idx, devices): for each zip code and month, a sketch of the devices that
    reported energy.

    Sketches of other events, months or zip codes can be merged with these; a device
    counts once however often it is in them.  Readings are first reduced to one row per
    device and month.
    """
    events = (events if events is not None else t.device_events).where(F.col("created_at").isNotNull())
    active = (energy_events(events).where(F.col("dev_id").isNotNull())
              .select("dev_id", month_index("created_at").alias("month_idx")).distinct())
    return (active.join(owners(t, "zcode"), "dev_id").groupBy("zcode", "month_idx")
            .agg(F.hll_sketch_agg("dev_id", F.lit(13)).alias("devices")))


def quarterly_active_devices(sketches: DataFrame) -> DataFrame:
    """(zcode, quarter, n_devices) from stored sketches alone, such as '2024-Q1'."""
    quarter = F.concat(F.floor(F.col("month_idx") / 12).cast("string"), F.lit("-Q"),
                       (F.floor(F.col("month_idx") % 12 / 3) + 1).cast("string"))
    return (sketches.groupBy("zcode", quarter.alias("quarter"))
            .agg(F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("n_devices")))
