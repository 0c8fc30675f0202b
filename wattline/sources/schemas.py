"""Declared schemas, keys, references and column rules of the energy tables.

The six stored tables mirror the operational database; the six request and
upload batches carry user-typed text that the load and maintenance jobs parse.
Everything that other modules need to know about a table is declared here once.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Energy readings are stored in whole kWh; prices in dollars with four decimals.
ENERGY_TYPE = DecimalType(10, 0)
PRICE_TYPE = DecimalType(8, 4)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


STORED_TABLES = (
    "appliance_models",
    "customers",
    "service_locations",
    "devices",
    "device_events",
    "hourly_prices",
)

BATCH_TABLES = (
    "signup_requests",
    "location_requests",
    "device_requests",
    "removal_requests",
    "login_attempts",
    "meter_uploads",
)

ALL_TABLES = STORED_TABLES + BATCH_TABLES

SCHEMAS: dict[str, StructType] = {
    "appliance_models": _schema(
        ("mid", LongType()), ("type", StringType()), ("model_num", StringType()),
        ("properties", StringType())),
    "customers": _schema(
        ("cid", LongType()), ("username", StringType()), ("email", StringType()),
        ("hashed_password", StringType())),
    "service_locations": _schema(
        ("lid", LongType()), ("cid", LongType()), ("unit", StringType()),
        ("address", StringType()), ("zcode", LongType()), ("billing_begin_date", DateType()),
        ("sq_footage", DecimalType(10, 0)), ("num_bedrooms", ShortType()),
        ("num_occupants", ShortType())),
    "devices": _schema(
        ("dev_id", LongType()), ("dev_name", StringType()), ("mid", LongType()),
        ("lid", LongType())),
    "device_events": _schema(
        ("eid", LongType()), ("dev_id", LongType()), ("label", StringType()),
        ("value", ENERGY_TYPE), ("created_at", TimestampNTZType())),
    "hourly_prices": _schema(
        ("datehour", TimestampNTZType()), ("zcode", LongType()), ("price", PRICE_TYPE)),
    "signup_requests": _schema(
        ("request_id", LongType()), ("username", StringType()), ("email", StringType()),
        ("password", StringType()), ("confirm", StringType())),
    "location_requests": _schema(
        ("request_id", LongType()), ("cid", LongType()), ("unit", StringType()),
        ("address", StringType()), ("zcode", StringType()), ("sq_footage", StringType()),
        ("num_bedrooms", StringType()), ("num_occupants", StringType())),
    "device_requests": _schema(
        ("request_id", LongType()), ("cid", LongType()), ("dev_name", StringType()),
        ("mid", LongType()), ("lid", LongType())),
    "removal_requests": _schema(
        ("request_id", LongType()), ("cid", LongType()), ("kind", StringType()),
        ("target_id", StringType())),
    "login_attempts": _schema(
        ("request_id", LongType()), ("username", StringType()), ("password", StringType())),
    "meter_uploads": _schema(
        ("upload_id", LongType()), ("eid", LongType()), ("dev_id", LongType()),
        ("label", StringType()), ("value", StringType()), ("created_at", StringType())),
    # One ordered queue of customers' changes, apart from the batches above.
    "household_changes": _schema(
        ("change_id", LongType()), ("cid", LongType()), ("action", StringType()),
        ("lid", LongType()), ("dev_id", LongType()), ("dev_name", StringType()),
        ("mid", LongType())),
}

# Primary keys of the stored tables.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "appliance_models": ("mid",),
    "customers": ("cid",),
    "service_locations": ("lid",),
    "devices": ("dev_id",),
    "device_events": ("eid",),
    "hourly_prices": ("datehour", "zcode"),
}

# Foreign keys as (child table, column, parent table, parent key); all cascade on delete.
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("service_locations", "cid", "customers", "cid"),
    ("devices", "mid", "appliance_models", "mid"),
    ("devices", "lid", "service_locations", "lid"),
    ("device_events", "dev_id", "devices", "dev_id"),
)

# Columns declared NOT NULL besides the primary keys.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "customers": ("username", "email", "hashed_password"),
    "devices": ("dev_name",),
}

# Declared text lengths in characters; every other text column is 255.
TEXT_LIMITS: dict[tuple[str, str], int] = {
    ("customers", "username"): 50,
    ("customers", "email"): 100,
    ("devices", "dev_name"): 50,
}
DEFAULT_TEXT_LIMIT = 255


def text_limit(table: str, column: str) -> int:
    return TEXT_LIMITS.get((table, column), DEFAULT_TEXT_LIMIT)


def required_columns(table: str) -> tuple[str, ...]:
    """Key columns first, then the other NOT NULL columns, in table column order."""
    wanted = set(PRIMARY_KEYS.get(table, ())) | set(REQUIRED_COLUMNS.get(table, ()))
    return tuple(f.name for f in SCHEMAS[table].fields if f.name in wanted)
