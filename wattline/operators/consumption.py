"""Energy consumption by model, location, device and time.

Each job sums energy events per device at the needed time grain first (see
``ownership``), joins the much smaller result to the owner chain, and only
then groups by customer, location or model.  Group sums skip NULL readings, and
a group whose readings are all NULL sums to NULL, as SQL's SUM does.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.text import display_name
from wattline.functions.time import month_index, month_label, ntz
from wattline.operators.ownership import device_energy, owners, resum, scope
from wattline.sources.parquet import Tables

DEFAULT_LOOKBACK = dt.timedelta(days=1)


def model_catalog(t: Tables) -> DataFrame:
    """Every appliance model with its display name 'type model_num'."""
    return t.appliance_models.select(
        "mid", "type", "model_num", display_name("type", "model_num").alias("model_name"))


def models_for_join(t: Tables) -> DataFrame:
    """The model catalogue, hinted for broadcast.

    The catalogue is a fixed list of appliance models that does not grow with
    customers, devices or events, so shipping it to every task is always cheap.
    """
    return F.broadcast(model_catalog(t).select("mid", "type", "model_name"))


def energy_by_model(t: Tables, cid: int | None = None) -> DataFrame:
    """All-time kWh per customer and appliance model.

    (cid, mid, model_name, total_energy).  Devices with NULL or unknown mid add
    no row; two models that share a name stay two rows.
    """
    per_device = device_energy(t.device_events)
    chain = scope(owners(t), cid=cid).where(F.col("mid").isNotNull())
    return (per_device.join(chain, "dev_id")
            .join(models_for_join(t), "mid")
            .groupBy("cid", "mid", "model_name")
            .agg(resum("energy").alias("total_energy"))
            .select("cid", "mid", "model_name", "total_energy"))


def energy_share(t: Tables, cid: int | None = None) -> DataFrame:
    """energy_by_model plus each model's share of the customer's absolute total.

    share = |total| / sum of |total| over the customer's models, NULL totals
    counting 0; 0 when that sum is 0 or the row's total is NULL.  A customer has
    at most one row per catalogued model, so the window per cid is small.
    """
    return energy_share_from(energy_by_model(t, cid))


def _monthly(t: Tables, keys: list[str], cid=None, lid=None, dev_id=None) -> DataFrame:
    per_device = device_energy(t.device_events, month_index("created_at").alias("month_idx"))
    chain = scope(owners(t), cid=cid, lid=lid, dev_id=dev_id)
    joined = per_device.join(chain, "dev_id")
    if "dev_id" in keys:
        # The owner chain is a function of dev_id: one row per device and month already.
        grouped = joined.select(*keys, "month_idx", F.col("energy").alias("monthly_energy"))
    else:
        grouped = joined.groupBy(*keys, "month_idx").agg(resum("energy").alias("monthly_energy"))
    return grouped.select(*keys, month_label("month_idx").alias("month_year"), "monthly_energy")


def location_monthly(t: Tables, cid: int | None = None, lid: int | None = None) -> DataFrame:
    """kWh per location and calendar month: (cid, lid, month_year, monthly_energy).

    month_year is 'yyyy-MM'; events without a timestamp form a NULL month.  Only
    months with events appear.
    """
    return _monthly(t, ["cid", "lid"], cid=cid, lid=lid)


def device_monthly(t: Tables, cid: int | None = None, dev_id: int | None = None) -> DataFrame:
    """kWh per device and calendar month: (cid, lid, dev_id, month_year, monthly_energy)."""
    return _monthly(t, ["cid", "lid", "dev_id"], cid=cid, dev_id=dev_id)


def device_trailing(t: Tables, cid: int | None = None, as_of: dt.datetime | str | None = None,
                    lookback: dt.timedelta = DEFAULT_LOOKBACK) -> DataFrame:
    """kWh per device since ``as_of - lookback``: (cid, dev_id, total_energy).

    The lower bound is inclusive and there is no upper bound, so readings dated
    after ``as_of`` count.  Without ``as_of`` the current time is used.  The
    time filter is a plain comparison on the stored column, so it reaches the
    Parquet scan and skips row groups outside the window.
    """
    if as_of is None:
        cutoff = F.localtimestamp().cast("timestamp_ntz") - F.make_dt_interval(
            F.lit(lookback.days), F.lit(0), F.lit(0), F.lit(lookback.seconds))
    else:
        if isinstance(as_of, str):
            as_of = dt.datetime.fromisoformat(as_of)
        cutoff = ntz(as_of - lookback)
    recent = t.device_events.where(F.col("created_at") >= cutoff)
    per_device = device_energy(recent)
    chain = scope(owners(t), cid=cid)
    return (per_device.join(chain, "dev_id")
            .select("cid", "dev_id", F.col("energy").cast("decimal(20,0)").alias("total_energy")))


def customer_summary(t: Tables) -> DataFrame:
    """One row per customer: locations, devices and all-time energy (0 if none).

    (cid, n_locations, n_devices, total_energy).  Devices count when their
    location belongs to the customer, whatever their model.
    """
    per_device = device_energy(t.device_events).select("dev_id", "energy")
    locations = t.service_locations.where(F.col("cid").isNotNull()).select("lid", "cid")
    devices = (t.devices.select("dev_id", "lid").join(locations, "lid")
               .join(per_device, "dev_id", "left"))
    device_totals = devices.groupBy("cid").agg(
        F.count(F.lit(1)).alias("n_devices"), resum("energy").alias("energy"))
    location_counts = locations.groupBy("cid").agg(F.count(F.lit(1)).alias("n_locations"))
    return (t.customers.select("cid")
            .join(location_counts, "cid", "left")
            .join(device_totals, "cid", "left")
            .select("cid",
                    F.coalesce("n_locations", F.lit(0)).cast("bigint").alias("n_locations"),
                    F.coalesce("n_devices", F.lit(0)).cast("bigint").alias("n_devices"),
                    F.coalesce("energy", F.lit(0)).cast("decimal(20,0)").alias("total_energy")))


def device_month_base(t: Tables) -> DataFrame:
    """Energy per owned device and month: (cid, lid, dev_id, mid, month_idx, energy).

    The common base of every consumption output: summing it over months gives
    all-time totals, over devices location totals, so one pass over events
    feeds them all.
    """
    per_device = device_energy(t.device_events, month_index("created_at").alias("month_idx"))
    return per_device.join(owners(t), "dev_id").select(
        "cid", "lid", "dev_id", "mid", "month_idx", "energy")


def energy_by_model_from(base: DataFrame, t: Tables) -> DataFrame:
    """energy_by_model from a ``device_month_base``."""
    return (base.where(F.col("mid").isNotNull())
            .join(models_for_join(t), "mid")
            .groupBy("cid", "mid", "model_name")
            .agg(resum("energy").alias("total_energy"))
            .select("cid", "mid", "model_name", "total_energy"))


def energy_share_from(by_model: DataFrame) -> DataFrame:
    """energy_share from an energy_by_model result."""
    magnitude = F.abs(F.coalesce("total_energy", F.lit(0)))
    whole = F.sum(magnitude).over(Window.partitionBy("cid"))
    share = F.when((whole == 0) | F.col("total_energy").isNull(), F.lit(0.0)).otherwise(
        F.abs("total_energy").cast("double") / whole.cast("double"))
    return by_model.withColumn("share", share)


def location_monthly_from(base: DataFrame) -> DataFrame:
    """location_monthly from a ``device_month_base``."""
    return (base.groupBy("cid", "lid", "month_idx")
            .agg(resum("energy").alias("monthly_energy"))
            .select("cid", "lid", month_label("month_idx").alias("month_year"), "monthly_energy"))


def device_monthly_from(base: DataFrame) -> DataFrame:
    """device_monthly from a ``device_month_base``."""
    return base.select("cid", "lid", "dev_id", month_label("month_idx").alias("month_year"),
                       F.col("energy").cast("decimal(20,0)").alias("monthly_energy"))
