"""One job per report: ``job(spark, root)`` reads the tables under ``root`` and
returns the report as a DataFrame.

The report moments below are the settings of the nightly run over the
reporting year; every job takes them as keyword arguments to override.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wattline.operators import (
    accounts,
    addresses,
    analytics,
    battery,
    billing,
    consumption,
    homes,
    inventory,
    learning,
    patterns,
    prices,
    quality,
    requests,
    series,
    sessions,
    uploads,
)
from wattline.operators.ownership import energy_events as _energy_events
from wattline.operators.ownership import owned_events as _owned_events
from wattline.sources.parquet import load_table_counts, load_tables

# Moment of the trailing-day dashboard figures.
DASHBOARD_AS_OF = dt.datetime(2024, 6, 30)
# End of the reporting period, for audits of clocks, arrivals and silence.
PERIOD_END = dt.datetime(2024, 7, 1)
# First hour of the weekly price forecast.
FORECAST_START = dt.datetime(2024, 6, 24)
# First and last day on which homes' daily use is examined for shifts.
USAGE_DAYS = (dt.date(2023, 7, 1), dt.date(2024, 6, 30))
# First hour and end of the year for which a home battery is judged.
BATTERY_YEAR = (dt.datetime(2023, 7, 1), dt.datetime(2024, 7, 1))
# Billing start given to locations added by the nightly load.
LOAD_DATE = dt.date(2024, 7, 1)


def load_table_report(spark: SparkSession, root: str) -> DataFrame:
    return load_table_counts(spark, root)


def energy_by_model(spark: SparkSession, root: str, cid: int | None = None) -> DataFrame:
    return consumption.energy_by_model(load_tables(spark, root), cid)


def energy_share(spark: SparkSession, root: str, cid: int | None = None) -> DataFrame:
    return consumption.energy_share(load_tables(spark, root), cid)


def location_monthly(spark: SparkSession, root: str) -> DataFrame:
    return consumption.location_monthly(load_tables(spark, root))


def device_monthly(spark: SparkSession, root: str) -> DataFrame:
    return consumption.device_monthly(load_tables(spark, root))


def device_trailing(spark: SparkSession, root: str, as_of: dt.datetime = DASHBOARD_AS_OF
                    ) -> DataFrame:
    return consumption.device_trailing(load_tables(spark, root), as_of=as_of)


def customer_summary(spark: SparkSession, root: str) -> DataFrame:
    return consumption.customer_summary(load_tables(spark, root))


def owned_events(spark: SparkSession, root: str) -> DataFrame:
    return _owned_events(load_tables(spark, root))


def energy_events(spark: SparkSession, root: str) -> DataFrame:
    return _energy_events(load_tables(spark, root).device_events)


def model_catalog(spark: SparkSession, root: str) -> DataFrame:
    return consumption.model_catalog(load_tables(spark, root))


def customer_locations(spark: SparkSession, root: str) -> DataFrame:
    return inventory.customer_locations(load_tables(spark, root))


def location_options(spark: SparkSession, root: str) -> DataFrame:
    return inventory.location_options(load_tables(spark, root))


def device_inventory(spark: SparkSession, root: str) -> DataFrame:
    return inventory.device_inventory(load_tables(spark, root))


def empty_locations(spark: SparkSession, root: str) -> DataFrame:
    return inventory.empty_locations(load_tables(spark, root))


def price_history(spark: SparkSession, root: str) -> DataFrame:
    return inventory.price_history(load_tables(spark, root))


def unpriced_locations(spark: SparkSession, root: str) -> DataFrame:
    return inventory.unpriced_locations(load_tables(spark, root))


def energy_breakdown_series(spark: SparkSession, root: str) -> DataFrame:
    return series.energy_breakdown_series(load_tables(spark, root))


def location_monthly_series(spark: SparkSession, root: str) -> DataFrame:
    return series.location_monthly_series(load_tables(spark, root))


def device_monthly_series(spark: SparkSession, root: str) -> DataFrame:
    return series.device_monthly_series(load_tables(spark, root))


def price_series(spark: SparkSession, root: str) -> DataFrame:
    return series.price_series(load_tables(spark, root))


def location_monthly_cost(spark: SparkSession, root: str) -> DataFrame:
    return prices.location_monthly_cost(load_tables(spark, root))


def customer_monthly_bill(spark: SparkSession, root: str) -> DataFrame:
    return prices.customer_monthly_bill(load_tables(spark, root))


def device_monthly_cost(spark: SparkSession, root: str) -> DataFrame:
    return prices.device_monthly_cost(load_tables(spark, root))


def cheapest_hour_savings(spark: SparkSession, root: str) -> DataFrame:
    return prices.cheapest_hour_savings(load_tables(spark, root))


def price_forecast(spark: SparkSession, root: str, as_of: dt.datetime = FORECAST_START
                   ) -> DataFrame:
    return prices.price_forecast(load_tables(spark, root), as_of)


def bill_adjustments(spark: SparkSession, root: str) -> DataFrame:
    return billing.bill_adjustments(load_tables(spark, root))


def peak_concurrent_devices(spark: SparkSession, root: str) -> DataFrame:
    return sessions.peak_concurrent_devices(load_tables(spark, root))


def price_hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    return prices.price_hourly_profile(load_tables(spark, root))


def open_door_alerts(spark: SparkSession, root: str) -> DataFrame:
    return sessions.open_door_alerts(load_tables(spark, root))


def price_daily_stats(spark: SparkSession, root: str) -> DataFrame:
    return prices.price_daily_stats(load_tables(spark, root))


def price_gaps(spark: SparkSession, root: str) -> DataFrame:
    return prices.price_gaps(load_tables(spark, root))


def price_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return prices.price_key_conflicts(load_tables(spark, root))



def hourly_load_profile(spark: SparkSession, root: str) -> DataFrame:
    return analytics.hourly_load_profile(load_tables(spark, root))


def customer_peak_hour(spark: SparkSession, root: str) -> DataFrame:
    return analytics.customer_peak_hour(load_tables(spark, root))


def energy_intensity(spark: SparkSession, root: str) -> DataFrame:
    return analytics.energy_intensity(load_tables(spark, root))


def peer_rank_by_zip(spark: SparkSession, root: str) -> DataFrame:
    return analytics.peer_rank_by_zip(load_tables(spark, root))


def events_before_billing(spark: SparkSession, root: str) -> DataFrame:
    return analytics.events_before_billing(load_tables(spark, root))


def top_devices_per_customer(spark: SparkSession, root: str) -> DataFrame:
    return analytics.top_devices_per_customer(load_tables(spark, root))


def top_models_overall(spark: SparkSession, root: str) -> DataFrame:
    return analytics.top_models_overall(load_tables(spark, root))


def model_type_monthly(spark: SparkSession, root: str) -> DataFrame:
    return analytics.model_type_monthly(load_tables(spark, root))


def month_over_month(spark: SparkSession, root: str) -> DataFrame:
    return analytics.month_over_month(load_tables(spark, root))


def cumulative_device_energy(spark: SparkSession, root: str) -> DataFrame:
    return analytics.cumulative_device_energy(load_tables(spark, root))


def rolling_7day_device(spark: SparkSession, root: str) -> DataFrame:
    return analytics.rolling_7day_device(load_tables(spark, root))


def zip_month_rollup(spark: SparkSession, root: str) -> DataFrame:
    return analytics.zip_month_rollup(load_tables(spark, root))


def usage_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return analytics.usage_anomalies(load_tables(spark, root))


def approx_active_devices(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_active_devices(load_tables(spark, root))


def approx_device_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_device_percentiles(load_tables(spark, root))


def check_columns(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_columns(load_tables(spark, root))


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_keys(load_tables(spark, root))


def orphan_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_rows(load_tables(spark, root))



def label_variants(spark: SparkSession, root: str) -> DataFrame:
    return quality.label_variants(load_tables(spark, root))


def clock_outliers(spark: SparkSession, root: str, as_of: dt.datetime = PERIOD_END) -> DataFrame:
    return quality.clock_outliers(load_tables(spark, root), as_of)


def late_arrivals(spark: SparkSession, root: str, as_of: dt.datetime = PERIOD_END) -> DataFrame:
    return quality.late_arrivals(load_tables(spark, root), as_of)


def device_on_sessions(spark: SparkSession, root: str) -> DataFrame:
    return sessions.device_on_sessions(load_tables(spark, root))


def door_open_sessions(spark: SparkSession, root: str) -> DataFrame:
    return sessions.door_open_sessions(load_tables(spark, root))


def standby_energy(spark: SparkSession, root: str) -> DataFrame:
    return sessions.standby_energy(load_tables(spark, root))


def device_runtime_monthly(spark: SparkSession, root: str) -> DataFrame:
    return sessions.device_runtime_monthly(load_tables(spark, root))


def inactive_devices(spark: SparkSession, root: str, as_of: dt.datetime = PERIOD_END
                     ) -> DataFrame:
    return sessions.inactive_devices(load_tables(spark, root), as_of)


def validate_signups(spark: SparkSession, root: str) -> DataFrame:
    return accounts.validate_signups(load_tables(spark, root))



def match_accounts(spark: SparkSession, root: str) -> DataFrame:
    return accounts.match_accounts(load_tables(spark, root))


def account_clusters(spark: SparkSession, root: str) -> DataFrame:
    return accounts.account_clusters(load_tables(spark, root))


def validate_locations(spark: SparkSession, root: str) -> DataFrame:
    return requests.validate_locations(load_tables(spark, root))



def validate_devices(spark: SparkSession, root: str) -> DataFrame:
    return requests.validate_devices(load_tables(spark, root))




def meter_upload_rejects(spark: SparkSession, root: str) -> DataFrame:
    return uploads.meter_upload_rejects(load_tables(spark, root))


def location_load_clusters(spark: SparkSession, root: str) -> DataFrame:
    return learning.location_load_clusters(load_tables(spark, root))


def forecast_location_monthly(spark: SparkSession, root: str, as_of: dt.datetime = PERIOD_END
                              ) -> DataFrame:
    return learning.forecast_location_monthly(load_tables(spark, root), as_of)


def classify_device_type(spark: SparkSession, root: str) -> DataFrame:
    return learning.classify_device_type(load_tables(spark, root))


def usage_change_points(spark: SparkSession, root: str, days: tuple[dt.date, dt.date] = USAGE_DAYS
                        ) -> DataFrame:
    return patterns.usage_change_points(load_tables(spark, root), *days)


def appliances_used_together(spark: SparkSession, root: str) -> DataFrame:
    return patterns.appliances_used_together(load_tables(spark, root))


def similar_addresses(spark: SparkSession, root: str) -> DataFrame:
    return addresses.similar_addresses(load_tables(spark, root))


def similar_homes(spark: SparkSession, root: str) -> DataFrame:
    return homes.similar_homes(load_tables(spark, root))


def battery_savings(spark: SparkSession, root: str,
                    year: tuple[dt.datetime, dt.datetime] = BATTERY_YEAR) -> DataFrame:
    return battery.battery_savings(load_tables(spark, root), *year)
