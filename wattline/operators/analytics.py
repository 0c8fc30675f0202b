"""Derived consumption reports: profiles, intensities, rankings and trends.

All of them start from per-device partial sums (see ``ownership``) at the
finest grain they need, so raw events are never joined to dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.text import SURROUNDING_SPACE
from wattline.functions.time import month_index, month_label
from wattline.operators.consumption import energy_by_model, models_for_join
from wattline.operators.ownership import device_energy, energy_events, owners, resum
from wattline.operators.sequences import partitions_for, rank_within
from wattline.sources.parquet import Tables


def _device_monthly_idx(t: Tables) -> DataFrame:
    """(cid, lid, dev_id, mid, month_idx, energy) with one row per device and month."""
    per_device = device_energy(t.device_events, month_index("created_at").alias("month_idx"))
    return per_device.join(owners(t), "dev_id")


def location_totals(t: Tables) -> DataFrame:
    """All-time energy per owned location: (cid, lid, total_energy)."""
    per_device = device_energy(t.device_events)
    return (per_device.join(owners(t), "dev_id")
            .groupBy("cid", "lid").agg(resum("energy").alias("total_energy")))


def hourly_load_profile(t: Tables) -> DataFrame:
    """Energy by hour of day per location over the whole history.

    (cid, lid, hour_of_day, energy, n_events); events without a timestamp are
    left out.
    """
    events = t.device_events.where(F.col("created_at").isNotNull())
    per_device = device_energy(events, F.hour("created_at").alias("hour_of_day"))
    return (per_device.join(owners(t), "dev_id")
            .groupBy("cid", "lid", "hour_of_day")
            .agg(resum("energy").alias("energy"), F.sum("n_events").alias("n_events"))
            .select("cid", "lid", F.col("hour_of_day").cast("int").alias("hour_of_day"),
                    "energy", F.col("n_events").cast("bigint").alias("n_events")))


def customer_peak_hour(t: Tables) -> DataFrame:
    """The hour of day in which each customer uses the most energy.

    (cid, peak_hour, peak_energy, share); the smallest hour wins ties, and
    share is the peak's part of the customer's total (NULL if that total is 0).
    """
    hourly = (hourly_load_profile(t)
              .groupBy("cid", "hour_of_day").agg(resum("energy").alias("energy"))
              .where(F.col("energy").isNotNull()))
    best = hourly.groupBy("cid").agg(
        F.max(F.struct(F.col("energy"), (-F.col("hour_of_day")).alias("neg_hour"))).alias("best"),
        F.sum("energy").alias("total"))
    return best.select(
        "cid",
        (-F.col("best.neg_hour")).cast("int").alias("peak_hour"),
        F.col("best.energy").cast("decimal(20,0)").alias("peak_energy"),
        F.when(F.col("total") == 0, F.lit(None).cast("double"))
        .otherwise(F.col("best.energy").cast("double") / F.col("total").cast("double"))
        .alias("share"))


def _ratio(num: str, den: str):
    return (F.when(F.col(den).isNull() | (F.col(den) == 0) | F.col(num).isNull(),
                   F.lit(None).cast("double"))
            .otherwise(F.col(num).cast("double") / F.col(den).cast("double")))


def energy_intensity(t: Tables) -> DataFrame:
    """Energy per square foot and per occupant for each location with energy.

    (cid, lid, zcode, total_energy, kwh_per_sqft, kwh_per_occupant); a ratio is
    NULL when its divisor is NULL or 0.
    """
    sizes = t.service_locations.select("lid", "zcode", "sq_footage", "num_occupants")
    return (location_totals(t).join(sizes, "lid")
            .select("cid", "lid", "zcode", "total_energy",
                    _ratio("total_energy", "sq_footage").alias("kwh_per_sqft"),
                    _ratio("total_energy", "num_occupants").alias("kwh_per_occupant")))


def peer_rank_by_zip(t: Tables) -> DataFrame:
    """Rank homes within their zip code by energy per square foot (1 = most frugal).

    (zcode, lid, kwh_per_sqft, rank, n_peers, percentile); ties share a rank.
    The ranking is range partitioned (see ``rank_within``), so a zip code
    holding a large share of all homes is still ranked by many tasks.
    """
    rows = energy_intensity(t).where(
        F.col("zcode").isNotNull() & F.col("kwh_per_sqft").isNotNull())
    ranked = rank_within(rows, "zcode", "kwh_per_sqft", size_out="n_peers")
    return ranked.select(
        "zcode", "lid", "kwh_per_sqft", F.col("rank").cast("int").alias("rank"),
        F.col("n_peers").cast("bigint").alias("n_peers"),
        F.when(F.col("n_peers") == 1, F.lit(0.0))
        .otherwise((F.col("rank") - 1).cast("double") / (F.col("n_peers") - 1).cast("double"))
        .alias("percentile"))


def events_before_billing(t: Tables) -> DataFrame:
    """Energy recorded at a location before its billing began.

    (cid, lid, n_events, energy, first_at) for locations with such readings.
    """
    events = t.device_events.where(F.col("created_at").isNotNull())
    per_day = device_energy(events, F.to_date("created_at").alias("day"),
                            extra={"first_at": F.min("created_at")})
    chain = owners(t, "billing_begin_date")
    return (per_day.join(chain, "dev_id")
            .where(F.col("day") < F.col("billing_begin_date"))
            .groupBy("cid", "lid")
            .agg(F.sum("n_events").cast("bigint").alias("n_events"),
                 resum("energy").alias("energy"),
                 F.min("first_at").alias("first_at")))


def device_totals(t: Tables) -> DataFrame:
    """All-time energy per owned device: (cid, dev_id, total_energy)."""
    per_device = device_energy(t.device_events)
    return per_device.join(owners(t), "dev_id").select(
        "cid", "dev_id", F.col("energy").cast("decimal(20,0)").alias("total_energy"))


def top_devices_per_customer(t: Tables, k: int = 3) -> DataFrame:
    """Each customer's ``k`` largest energy users, ties kept: (cid, dev_id, total_energy, rank).

    Ranked with ``rank_within``, so a customer with a large share of all
    devices does not land in one task.
    """
    totals = device_totals(t).where(F.col("total_energy").isNotNull())
    ranked = rank_within(totals, "cid", "total_energy", descending=True)
    return ranked.where(F.col("rank") <= k).select(
        "cid", "dev_id", "total_energy", F.col("rank").cast("int").alias("rank"))


def top_models_overall(t: Tables, k: int = 10) -> DataFrame:
    """The ``k`` models with the most energy across customers: (rank, mid, model_name, total_energy).

    Equal totals are ordered by the smaller mid.  The ordering is a top-k
    (each task keeps its best ``k``), never a full sort.
    """
    per_model = (energy_by_model(t)
                 .groupBy("mid", "model_name")
                 .agg(resum("total_energy").alias("total_energy"))
                 .where(F.col("total_energy").isNotNull()))
    top = per_model.orderBy(F.col("total_energy").desc(), F.col("mid").asc()).limit(k)
    ordered = Window.orderBy(F.col("total_energy").desc(), F.col("mid").asc())
    return top.select(F.row_number().over(ordered).cast("int").alias("rank"),
                      "mid", "model_name", "total_energy")


def appliance_type(c: str = "type"):
    """A model type with spelling differences merged: lower-cased, without white space around it."""
    return F.lower(F.regexp_replace(c, SURROUNDING_SPACE, ""))


def model_type_monthly(t: Tables) -> DataFrame:
    """Fleet energy per appliance type and month: (appliance_type, month_year, energy, n_devices)."""
    monthly = _device_monthly_idx(t).where(F.col("mid").isNotNull())
    models = models_for_join(t).select("mid", appliance_type().alias("appliance_type"))
    return (monthly.join(models, "mid")
            .groupBy("appliance_type", "month_idx")
            .agg(resum("energy").alias("energy"), F.count(F.lit(1)).alias("n_devices"))
            .select("appliance_type", month_label("month_idx").alias("month_year"),
                    "energy", F.col("n_devices").cast("bigint").alias("n_devices")))


def _location_monthly_idx(t: Tables) -> DataFrame:
    return (_device_monthly_idx(t)
            .groupBy("cid", "lid", "month_idx")
            .agg(resum("energy").alias("monthly_energy")))


def month_over_month(t: Tables) -> DataFrame:
    """Each location's monthly energy against the calendar month before.

    (cid, lid, month_year, monthly_energy, previous_energy, change); a missing
    previous month gives NULL, it is not bridged.
    """
    months = Window.partitionBy("cid", "lid").orderBy("month_idx")
    adjoining = F.lag("month_idx").over(months) == F.col("month_idx") - 1
    return (_location_monthly_idx(t).where(F.col("month_idx").isNotNull())
            .withColumn("previous_energy", F.when(adjoining, F.lag("monthly_energy").over(months)))
            .select("cid", "lid", month_label("month_idx").alias("month_year"),
                    "monthly_energy", "previous_energy",
                    (F.col("monthly_energy") - F.col("previous_energy"))
                    .cast("decimal(21,0)").alias("change")))


def cumulative_device_energy(t: Tables) -> DataFrame:
    """Running total of each device's energy month by month.

    (cid, lid, dev_id, month_year, monthly_energy, cumulative_energy).  The
    window holds one row per month of one device, so its size is bounded by
    the length of the history, not by the device's event count.
    """
    monthly = (_device_monthly_idx(t).where(F.col("month_idx").isNotNull())
               .select("cid", "lid", "dev_id", "month_idx",
                       F.col("energy").cast("decimal(20,0)").alias("monthly_energy")))
    upto = (Window.partitionBy("dev_id").orderBy("month_idx")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.select(
        "cid", "lid", "dev_id", month_label("month_idx").alias("month_year"), "monthly_energy",
        F.sum("monthly_energy").over(upto).cast("decimal(30,0)").alias("cumulative_energy"))


def rolling_7day_device(t: Tables) -> DataFrame:
    """Per device and day, energy over the seven calendar days ending that day.

    (cid, dev_id, day, day_energy, energy_7d).  One row per active day, and the
    range window spans six earlier calendar days, whatever rows exist.  The readings
    decide the number of tasks, so that none has to sum or sort more as they grow.
    """
    n = partitions_for(t.device_events)
    events = energy_events(t.device_events).where(F.col("created_at").isNotNull() & F.col("dev_id").isNotNull())
    daily = device_energy(events.repartition(n, "dev_id", F.to_date("created_at")),
                          F.to_date("created_at").alias("day"))
    daily = (daily.repartition(n, "dev_id").join(owners(t).hint("shuffle_hash"), "dev_id")
             .withColumn("_day_no", F.unix_date("day")))
    week = Window.partitionBy("dev_id").orderBy("_day_no").rangeBetween(-6, 0)
    return daily.select(
        "cid", "dev_id", "day", F.col("energy").cast("decimal(20,0)").alias("day_energy"),
        F.sum("energy").over(week).cast("decimal(20,0)").alias("energy_7d"))


def zip_month_rollup(t: Tables) -> DataFrame:
    """Energy per zip code and month, with zip-code subtotals and a grand total.

    (level, zcode, month_year, energy) where level is 0 for a zip code's month, 1
    for a zip code over all months and 2 for the total; the rollup adds the
    subtotal rows in the same aggregation pass.
    """
    monthly = (_device_monthly_idx(t).select("lid", "month_idx", "energy")
               .join(t.service_locations.select("lid", "zcode"), "lid"))
    rolled = monthly.rollup("zcode", "month_idx").agg(
        resum("energy").alias("energy"), F.grouping_id().alias("_gid"))
    # The grouping id has a bit for each column that a row sums over: 0, 1 or 3.
    level = F.when(F.col("_gid") == 3, 2).otherwise(F.col("_gid")).cast("int")
    return rolled.select(level.alias("level"), "zcode",
                         month_label("month_idx").alias("month_year"), "energy")


def usage_anomalies(t: Tables, threshold: int = 3, min_days: int = 7) -> DataFrame:
    """Device-days whose energy departs sharply from that device's normal day.

    A day is flagged when its energy lies more than ``threshold``
    population standard deviations from the device's mean daily energy, for devices with
    at least ``min_days`` active days and some variation.  (dev_id, day,
    day_energy, mean, stddev, z).  The flag itself is decided exactly: with n days, sum S and
    sum of squares Q, |z| > k  <=>  (n x - S)^2 > k^2 (n Q - S^2), all
    whole numbers, so no rounding can move a day across the threshold.  The
    sums come from one partial aggregation per device, joined back to the days.
    """
    events = t.device_events.where(F.col("created_at").isNotNull())
    daily = (device_energy(events, F.to_date("created_at").alias("day"))
             .where(F.col("energy").isNotNull())
             .join(owners(t), "dev_id")
             .select("dev_id", "day", F.col("energy").cast("decimal(20,0)").alias("day_energy")))
    wide = "decimal(38,0)"
    x = F.col("day_energy").cast(wide)
    stats = daily.groupBy("dev_id").agg(
        F.count(F.lit(1)).cast(wide).alias("_n"),
        F.sum(x).cast(wide).alias("_s"),
        F.sum(x * x).cast(wide).alias("_q"),
        F.avg(F.col("day_energy").cast("double")).alias("mean"),
        F.stddev_pop(F.col("day_energy").cast("double")).alias("stddev"))
    n, total, squares = F.col("_n"), F.col("_s"), F.col("_q")
    spread = n * squares - total * total
    deviation = n * x - total
    flagged = deviation * deviation > F.lit(threshold * threshold) * spread
    z = (F.col("day_energy").cast("double") - F.col("mean")) / F.col("stddev")
    return (daily.join(stats, "dev_id")
            .where((n >= min_days) & (spread > 0) & flagged)
            .select("dev_id", "day", "day_energy", "mean", "stddev", z.alias("z")))


def approx_active_devices(t: Tables, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct reporting devices per zip code and month.

    (zcode, month_year, n_devices).  The estimate is a HyperLogLog++ sketch
    per group, so its memory is fixed however many devices report.
    """
    monthly = _device_monthly_idx(t).select("dev_id", "lid", "month_idx").join(
        t.service_locations.select("lid", "zcode"), "lid")
    return (monthly.groupBy("zcode", "month_idx")
            .agg(F.approx_count_distinct("dev_id", rsd).alias("n_devices"))
            .select("zcode", month_label("month_idx").alias("month_year"),
                    F.col("n_devices").cast("bigint").alias("n_devices")))


def approx_device_percentiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Estimated median and 95th percentile of monthly device energy per appliance type.

    (appliance_type, n, p50, p95); the percentiles come from a mergeable
    quantile summary whose rank error is at most n / ``accuracy``.
    """
    monthly = (_device_monthly_idx(t)
               .where(F.col("month_idx").isNotNull() & F.col("energy").isNotNull()
                      & F.col("mid").isNotNull()))
    models = models_for_join(t).select("mid", appliance_type().alias("appliance_type"))
    values = monthly.join(models, "mid").select(
        "appliance_type", F.col("energy").cast("decimal(20,0)").alias("energy"))
    return (values.groupBy("appliance_type")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("energy", [0.5, 0.95], accuracy).alias("_p"))
            .select("appliance_type", F.col("n").cast("bigint").alias("n"),
                    F.col("_p")[0].cast("decimal(20,0)").alias("p50"),
                    F.col("_p")[1].cast("decimal(20,0)").alias("p95")))
