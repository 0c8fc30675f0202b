"""The monthly report of each home."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.time import ntz
from wattline.operators.ownership import resum
from wattline.operators.prices import day_prices, device_hours
from wattline.session import checkpointed
from wattline.sources.parquet import Tables


def home_reports(t: Tables, month: str) -> DataFrame:
    """What each home with readings in ``month`` ('yyyy-MM') used, paid and could save.

    (cid, lid, energy, cost, change, zip_median, top_dev_id, top_energy, saving).
    ``change`` is against the calendar month before, ``zip_median`` the middle home of the
    same zip code (the smaller of two), ``top_dev_id`` the device that used most, and
    ``saving`` what the cheapest hour of each day would have saved.  Only two months of
    events are read, once, and summed per device and hour before anything is joined.
    """
    start = dt.datetime.strptime(month, "%Y-%m")
    before = (start - dt.timedelta(days=1)).replace(day=1)
    end = (start + dt.timedelta(days=31)).replace(day=1)

    def within(table: DataFrame, column: str, first: dt.datetime) -> DataFrame:
        return table.where((F.col(column) >= ntz(first)) & (F.col(column) < ntz(end)))

    t = t.replace(device_events=within(t.device_events, "created_at", before),
                  hourly_prices=within(t.hourly_prices, "datehour", start))
    now = F.col("hour") >= ntz(start)
    devices = (device_hours(t).join(day_prices(t), ["zcode", "hour"], "left")
               .groupBy("cid", "lid", "zcode", "dev_id")
               .agg(F.max(now).alias("reported"),
                    resum(F.when(now, F.col("energy"))).alias("energy"),
                    resum(F.when(~now, F.col("energy"))).alias("previous"),
                    F.sum(F.col("energy") * F.col("price")).alias("cost"),
                    F.sum(F.col("energy") * F.col("cheapest")).alias("cheapest_cost")))
    # The larger complement is the smaller id, which wins ties.
    use = F.when(F.col("energy").isNotNull(),
                 F.struct("energy", F.bitwise_not("dev_id").alias("id_complement")))
    homes = checkpointed(
        devices.groupBy("cid", "lid", "zcode")
        .agg(F.max("reported").alias("reported"), resum("energy").alias("energy"),
             resum("previous").alias("previous"), F.max(use).alias("top"),
             *(F.sum(c).cast("decimal(29,4)").alias(c) for c in ("cost", "cheapest_cost")))
        .where("reported"))
    middle = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY energy)")
    medians = (homes.where(F.col("zcode").isNotNull()).groupBy("zcode")
               .agg(middle.cast("decimal(20,0)").alias("zip_median")))
    return homes.join(medians, "zcode", "left").select(
        "cid", "lid", "energy", "cost",
        (F.col("energy") - F.col("previous")).cast("decimal(21,0)").alias("change"), "zip_median",
        F.bitwise_not("top.id_complement").alias("top_dev_id"),
        F.col("top.energy").alias("top_energy"),
        (F.col("cost") - F.col("cheapest_cost")).cast("decimal(30,4)").alias("saving"))
