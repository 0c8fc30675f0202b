"""Time expressions over zone-free timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_year(ts: Column | str) -> Column:
    """'yyyy-MM' of a zone-free timestamp; NULL for NULL.

    Taken from the timestamp's text form, which for a zone-free value is its
    wall clock, so the session time zone never shifts it.
    """
    return F.substring(_col(ts).cast("string"), 1, 7)


def wall_clock_text(ts: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss' of a zone-free timestamp; NULL for NULL.

    The text form of a zone-free value is its wall clock, so the session time
    zone never shifts it; fractions of a second are cut off.
    """
    return F.substring(_col(ts).cast("string"), 1, 19)


def month_index(ts: Column | str) -> Column:
    """Months since year 0 as an integer, a compact grouping key for month_year."""
    ts = _col(ts)
    return F.year(ts) * 12 + F.month(ts) - 1


def month_label(index: Column | str) -> Column:
    """'yyyy-MM' of a month_index value."""
    index = _col(index)
    year = F.floor(index / 12).cast("int")
    month = (index - year * 12 + 1).cast("int")
    return F.concat(F.lpad(year.cast("string"), 4, "0"), F.lit("-"),
                    F.lpad(month.cast("string"), 2, "0"))


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00 of a zone-free timestamp.

    Built from the date and clock fields, which read the wall clock as stored,
    so the result never depends on the session time zone.
    """
    ts = _col(ts)
    return (F.unix_date(F.to_date(ts)).cast("long") * 86400 + F.hour(ts) * 3600
            + F.minute(ts) * 60 + F.second(ts)).cast("long")


def exact_seconds(ts: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00 with their fraction, as DECIMAL."""
    ts = _col(ts)
    return (epoch_seconds(ts) - F.second(ts)).cast("decimal(20,6)") + F.extract(F.lit("SECOND"), ts)


def from_epoch_seconds(seconds: Column | str) -> Column:
    """The zone-free timestamp ``seconds`` after 1970-01-01 00:00."""
    seconds = _col(seconds)
    day = F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))
    rest = seconds - F.floor(seconds / 86400) * 86400
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day),
                                F.floor(rest / 3600).cast("int"),
                                F.floor(rest % 3600 / 60).cast("int"), (rest % 60).cast("int"))


def hour_start(ts: Column | str) -> Column:
    """The timestamp truncated to its hour, computed on the wall clock."""
    ts = _col(ts)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def ntz(value: dt.datetime | dt.date | str) -> Column:
    """A zone-free timestamp literal from wall-clock text or a naive datetime."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    elif isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(str(value)).cast("timestamp_ntz")


def whole_seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """The whole seconds from ``earlier`` to ``later``, as BIGINT, in any time zone."""
    return F.floor(exact_seconds(later) - exact_seconds(earlier)).cast("bigint")
