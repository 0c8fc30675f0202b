"""What a home battery would have saved at hourly prices."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.time import epoch_seconds, hour_start, ntz
from wattline.operators.ownership import device_energy, owners, resum
from wattline.operators.prices import resolved_prices
from wattline.session import checkpointed
from wattline.sources.parquet import Tables

# Homes of one zip code that a task works through together.
HOMES = 500
# More than any saving, in price units: marks moves that a home's use does not allow.
NEVER = 2**60


def most_saved(prices: np.ndarray, use: np.ndarray, capacity: int, power: int) -> np.ndarray:
    """The most that a battery saves each home, all prices and use known beforehand.

    ``prices`` has one price per hour, ``use`` the whole kWh of each hour and home.  Going
    back from the last hour, the lowest cost from each charge on is known for every home;
    use, capacity and power are whole, so moves of whole kWh reach the lowest cost.
    """
    ahead = np.zeros((capacity + 1, use.shape[1]), "i8")
    for price, used in zip(prices[::-1].tolist(), use[::-1]):
        best = ahead.copy()
        for moved in range(1, min(power, capacity) + 1):
            charge = ahead[moved:] + moved * price
            np.minimum(best[:-moved], charge, out=best[:-moved])
            replace = ahead[:-moved] + np.where(used >= moved, -moved * price, NEVER)
            np.minimum(best[moved:], replace, out=best[moved:])
        ahead = best
    return -ahead[0]


def battery_savings(t: Tables, start: dt.datetime, end: dt.datetime, capacity: int = 10,
                    power: int = 3) -> DataFrame:
    """What each home's energy cost from ``start`` to before ``end``, and would have cost with
    a battery: (cid, lid, cost, battery_cost, saving).

    The battery holds ``capacity`` kWh, takes or gives at most ``power`` kWh an hour without
    losses, begins empty and never feeds the grid.  In hours without a usable price it
    rests, and their energy has no cost.  Homes without priced use have no row.

    The homes of a zip code are divided into blocks, and its prices are sent once to each.
    """
    within = (F.col("hour") >= ntz(start)) & (F.col("hour") < ntz(end))
    number = ((epoch_seconds("hour") - epoch_seconds(ntz(start))) / 3600).cast("int").alias("number")
    prices = (resolved_prices(t).where(F.col("datehour") == hour_start("datehour"))
              .withColumnRenamed("datehour", "hour").where(within))
    moment = F.col("created_at")
    events = t.device_events.where((moment >= ntz(start)) & (moment < ntz(end)))
    used = (device_energy(events, hour_start("created_at").alias("hour"))
            .join(owners(t, "zcode"), "dev_id").groupBy("cid", "lid", "zcode", "hour")
            .agg(resum("energy").alias("energy")).where("energy > 0").join(prices, ["zcode", "hour"]))
    # One row per home, with at most one entry per hour of the period.
    replaceable = F.least("energy", F.lit(power)).cast("int").alias("use")
    homes = checkpointed(
        used.groupBy("cid", "lid", "zcode")
        .agg(F.sum(F.col("energy") * F.col("price")).cast("decimal(29,4)").alias("cost"),
             F.collect_list(F.struct(number, replaceable)).alias("hours"))
        .select("cid", "lid", "zcode", "cost", F.col("hours.number").alias("numbers"),
                F.col("hours.use").alias("uses")))
    blocks = homes.groupBy("zcode").agg(F.ceil(F.count(F.lit(1)) / HOMES).cast("bigint").alias("blocks"))
    placed = homes.join(blocks, "zcode").select(
        "cid", "lid", "numbers", "uses", "zcode", F.pmod(F.xxhash64("cid", "lid"), "blocks").alias("block"))
    known = (prices.select("zcode", number, (F.col("price") * 10_000).cast("bigint").alias("price"))
             .join(blocks, "zcode")
             .select("zcode", "number", "price",
                     F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("block")))

    def save(homes: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        known = known.sort_values("number")
        use = np.zeros((len(known), len(homes)), "i4")
        for home, (numbers, uses) in enumerate(zip(homes.numbers, homes.uses)):
            use[np.searchsorted(known.number, numbers), home] = uses
        return homes[["cid", "lid", "zcode"]].assign(units=most_saved(known.price.to_numpy(), use, capacity, power))

    saved = (placed.groupBy("zcode", "block").cogroup(known.groupBy("zcode", "block"))
             .applyInPandas(save, "cid bigint, lid bigint, zcode bigint, units bigint"))
    saving = (F.col("units").cast("decimal(20,0)") * F.lit(Decimal("0.0001"))).cast("decimal(30,4)")
    return (homes.select("cid", "lid", "zcode", "cost").join(saved, ["cid", "lid", "zcode"])
            .select("cid", "lid", "cost", (F.col("cost") - saving).cast("decimal(29,4)").alias("battery_cost"),
                    saving.alias("saving")))
