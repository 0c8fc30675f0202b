"""Listings: locations, models, devices and raw prices, for all customers at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.text import display_name, full_address
from wattline.operators.consumption import model_catalog
from wattline.operators.ownership import scope
from wattline.sources.parquet import Tables

__all__ = [
    "customer_locations",
    "device_inventory",
    "empty_locations",
    "location_options",
    "model_catalog",
    "price_history",
    "unpriced_locations",
]


def customer_locations(t: Tables, cid: int | None = None) -> DataFrame:
    """Every location that names an owner, all nine columns unchanged.

    The owner is not checked against customers; scoped to a cid it gives that
    customer's rows.
    """
    rows = t.service_locations.where(F.col("cid").isNotNull())
    return scope(rows, cid=cid)


def location_options(t: Tables, cid: int | None = None) -> DataFrame:
    """Locations whose owner exists, with the name offered when enrolling a device.

    (cid, lid, unit, address, zcode, location_name); location_name is 'unit address'.
    """
    rows = scope(t.service_locations, cid=cid).join(t.customers.select("cid"), "cid", "left_semi")
    return rows.select("cid", "lid", "unit", "address", "zcode",
                       display_name("unit", "address").alias("location_name"))


def device_inventory(t: Tables, cid: int | None = None) -> DataFrame:
    """Installed devices with model and address, for devices whose location,
    owner and model all exist; devices without events are kept.

    (cid, dev_id, dev_name, type, model_num, unit, address, zcode, full_address)
    """
    locations = (scope(t.service_locations, cid=cid)
                 .select("lid", "cid", "unit", "address", "zcode")
                 .join(t.customers.select("cid"), "cid", "left_semi"))
    models = F.broadcast(t.appliance_models.select("mid", "type", "model_num"))
    return (t.devices.select("dev_id", "dev_name", "mid", "lid")
            .join(locations, "lid")
            .join(models, "mid")
            .select("cid", "dev_id", "dev_name", "type", "model_num", "unit", "address", "zcode",
                    full_address("unit", "address", "zcode").alias("full_address")))


def empty_locations(t: Tables) -> DataFrame:
    """Locations with no device installed: (lid, cid, zcode)."""
    installed = t.devices.select("lid").where(F.col("lid").isNotNull())
    return (t.service_locations.select("lid", "cid", "zcode")
            .join(installed, "lid", "left_anti"))


def price_history(t: Tables, zcode: int | None = None) -> DataFrame:
    """Raw hourly prices as stored, repeats included: (zcode, datehour, price)."""
    rows = t.hourly_prices.where(F.col("zcode").isNotNull())
    return scope(rows, zcode=zcode).select("zcode", "datehour", "price")


def unpriced_locations(t: Tables) -> DataFrame:
    """Locations whose zip code has no price at all, so their use is never costed.

    (lid, cid, zcode); a NULL zip code can never be priced and is included.
    """
    priced = (t.hourly_prices.where(F.col("zcode").isNotNull() & F.col("price").isNotNull())
              .select("zcode").distinct())
    return (t.service_locations.select("lid", "cid", "zcode")
            .join(priced, "zcode", "left_anti")
            .select("lid", "cid", "zcode"))
