"""Owner-checked deletes and the cascades the schema's foreign keys demand.

Requests apply in request_id order, each against the state the earlier ones
leave.  Deletes only remove rows and ownership never changes, so that order
reduces to minimums: a target is removed by the first request that may remove
it, and a device also disappears when its location goes first.  Every step is
a grouped minimum or a semi/anti join; nothing loops over requests.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.parsing import parse_integer
from wattline.sources.parquet import Tables
from wattline.sources.schemas import STORED_TABLES
from wattline.sources.parquet import table_counts


def _requests(t: Tables, kind: str) -> DataFrame:
    return (t.removal_requests.where(F.col("kind") == F.lit(kind))
            .select("request_id", "cid", parse_integer("target_id").alias("target")))


def _location_claims(t: Tables) -> DataFrame:
    """Location requests whose requester owns the target: (request_id, lid)."""
    owned = t.service_locations.select(F.col("lid").alias("target"), "cid")
    return (_requests(t, "location").join(owned, ["target", "cid"])
            .select("request_id", F.col("target").alias("lid")))


def _device_claims(t: Tables) -> DataFrame:
    """Device requests whose ownership is proved through location and customer:
    (request_id, dev_id, lid)."""
    owned = (t.devices.select(F.col("dev_id").alias("target"), "lid")
             .join(t.service_locations.select("lid", "cid"), "lid")
             .join(t.customers.select("cid"), "cid", "left_semi"))
    return (_requests(t, "device").join(owned, ["target", "cid"])
            .select("request_id", F.col("target").alias("dev_id"), "lid"))


def _first_claims(claims: DataFrame, key: str) -> DataFrame:
    return claims.groupBy(key).agg(F.min("request_id").alias("_first"))


def _outcomes(requests: DataFrame, winners: DataFrame) -> DataFrame:
    won = winners.select(F.col("_first").alias("request_id"), F.lit(True).alias("_won"))
    return (requests.select("request_id").join(won, "request_id", "left")
            .select("request_id", F.coalesce("_won", F.lit(False)).alias("deleted")))


def dependants(t: Tables, customers: DataFrame | None = None, locations: DataFrame | None = None,
               models: DataFrame | None = None, devices: DataFrame | None = None
               ) -> dict[str, DataFrame]:
    """The keys that go with the given ones, by table.

    Customer -> location -> device -> event, and model -> device -> event.
    Rows whose foreign key is NULL or orphaned are untouched; prices stay.
    Each argument is a DataFrame holding the key column of that table.  Events go by
    their dev_id.
    """
    removed = {}
    lids = locations.select("lid") if locations is not None else None
    if customers is not None:
        removed["customers"] = customers.select("cid")
        by_owner = t.service_locations.join(customers.select("cid"), "cid", "left_semi").select("lid")
        lids = by_owner if lids is None else lids.unionByName(by_owner)
    devs = devices.select("dev_id") if devices is not None else None
    if lids is not None:
        removed["service_locations"] = lids
        by_location = t.devices.join(lids, "lid", "left_semi").select("dev_id")
        devs = by_location if devs is None else devs.unionByName(by_location)
    if models is not None:
        removed["appliance_models"] = models.select("mid")
        by_model = t.devices.join(models.select("mid"), "mid", "left_semi").select("dev_id")
        devs = by_model if devs is None else devs.unionByName(by_model)
    if devs is not None:
        removed["devices"] = removed["device_events"] = devs.distinct()
    return removed


def without(t: Tables, removed: dict[str, DataFrame]) -> Tables:
    """The bundle without the rows of the removed keys."""
    return t.replace(**{name: t[name].join(keys, keys.columns[0], "left_anti")
                        for name, keys in removed.items()})


def cascade(t: Tables, **keys: DataFrame) -> Tables:
    """Remove the given keys and everything that depends on them (see ``dependants``)."""
    return without(t, dependants(t, **keys))


def location_removals(t: Tables) -> tuple[DataFrame, dict[str, DataFrame]]:
    """What the location removal requests do: ((request_id, deleted), removed keys).

    A request deletes its target when the requester owns it; of several
    requests for one location only the first deletes.  Devices and their
    events go with the location.
    """
    winners = _first_claims(_location_claims(t), "lid")
    return _outcomes(_requests(t, "location"), winners), dependants(t, locations=winners)


def device_removals(t: Tables) -> tuple[DataFrame, dict[str, DataFrame]]:
    """What the device removal requests do: ((request_id, deleted), removed keys).

    Ownership is proved through the device's location and its existing owner.
    """
    winners = _first_claims(_device_claims(t), "dev_id")
    return _outcomes(_requests(t, "device"), winners), dependants(t, devices=winners)


def all_removals(t: Tables) -> tuple[DataFrame, dict[str, DataFrame]]:
    """What all removal requests do, in request order: ((request_id, kind, deleted),
    removed keys).

    A device request succeeds only if it is the first valid request for that
    device and comes before the request that removes the device's location.
    """
    location_winners = _first_claims(_location_claims(t), "lid")
    device_first = _first_claims(_device_claims(t), "dev_id")
    location_gone = location_winners.select("lid", F.col("_first").alias("_lid_gone"))
    device_winners = (device_first
                      .join(t.devices.select("dev_id", "lid"), "dev_id")
                      .join(location_gone, "lid", "left")
                      .where(F.col("_lid_gone").isNull() | (F.col("_first") < F.col("_lid_gone")))
                      .select("dev_id", "_first"))
    outcomes = (_outcomes(t.removal_requests, location_winners.unionByName(
        device_winners.select(F.col("dev_id").alias("lid"), "_first")))
                .join(t.removal_requests.select("request_id", "kind"), "request_id")
                .select("request_id", "kind", "deleted"))
    return outcomes, dependants(t, locations=location_winners, devices=device_winners)


def delete_locations(t: Tables) -> tuple[DataFrame, Tables]:
    """Apply location removal requests: ((request_id, deleted), the changed bundle)."""
    outcomes, removed = location_removals(t)
    return outcomes, without(t, removed)


def delete_devices(t: Tables) -> tuple[DataFrame, Tables]:
    """Apply device removal requests: ((request_id, deleted), the changed bundle)."""
    outcomes, removed = device_removals(t)
    return outcomes, without(t, removed)


def apply_removals(t: Tables) -> tuple[DataFrame, Tables]:
    """Apply all removal requests: ((request_id, kind, deleted), the changed bundle)."""
    outcomes, removed = all_removals(t)
    return outcomes, without(t, removed)


def removal_cascade_counts(t: Tables) -> DataFrame:
    """Rows each stored table keeps after all removal requests: (table_name, row_count)."""
    return table_counts(apply_removals(t)[1], STORED_TABLES)


def cascade_removals(t: Tables, table: str, keys: Iterable[int]) -> dict[str, DataFrame]:
    """The keys that go with customers or appliance models, by table."""
    keys = list(keys)
    if table == "customers":
        return dependants(t, customers=t.customers.select("cid").where(F.col("cid").isin(keys)))
    if table == "appliance_models":
        return dependants(t, models=t.appliance_models.select("mid").where(F.col("mid").isin(keys)))
    raise ValueError(f"cascading deletes start at customers or appliance_models, not {table}")


def cascade_delete(t: Tables, table: str, keys: Iterable[int]) -> Tables:
    """Delete customers or appliance models by key together with their dependants."""
    return without(t, cascade_removals(t, table, keys))


def cascade_delete_counts(t: Tables, table: str, keys: Iterable[int]) -> DataFrame:
    """Rows each stored table keeps after ``cascade_delete``: (table_name, row_count)."""
    return table_counts(cascade_delete(t, table, keys), STORED_TABLES)
