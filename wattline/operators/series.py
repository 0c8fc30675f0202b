"""Chart series of the consumption and price results, one JSON document per owner key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.series import series_json
from wattline.functions.time import wall_clock_text
from wattline.operators.consumption import device_monthly, energy_by_model, location_monthly
from wattline.sources.parquet import Tables


def energy_breakdown_series(t: Tables) -> DataFrame:
    """Each customer's consumption by model as a chart series: (cid, json)."""
    return series_json(energy_by_model(t), ["cid"], "model_name", "total_energy")


def location_monthly_series(t: Tables) -> DataFrame:
    """Each location's monthly consumption as a chart series: (cid, lid, json)."""
    return series_json(location_monthly(t), ["cid", "lid"], "month_year", "monthly_energy")


def device_monthly_series(t: Tables) -> DataFrame:
    """Each device's monthly consumption as a chart series: (cid, lid, dev_id, json)."""
    return series_json(device_monthly(t), ["cid", "lid", "dev_id"], "month_year",
                       "monthly_energy")


def price_series(t: Tables) -> DataFrame:
    """Each zip code's hourly prices as a chart series: (zcode, json).

    Labels are 'yyyy-MM-dd HH:mm:ss' and prices keep four decimals; every
    stored row is one entry, sorted by hour and then price.  A zip code's
    series grows with its hours of history, not with the customer base.
    """
    rows = t.hourly_prices.where(F.col("zcode").isNotNull())
    return series_json(rows, ["zcode"],
                       wall_clock_text("datehour"), F.col("price"),
                       order=["datehour", "price"])
