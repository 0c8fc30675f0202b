"""Chart-ready series: aligned label and value arrays as one compact JSON document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def series_json(df: DataFrame, keys: list[str], label: Column | str, value: Column | str,
                order: list[Column | str] | None = None) -> DataFrame:
    """One row per ``keys`` with ``json`` = {"labels":[...],"data":[...]}.

    Entries are sorted by ``order`` (default: label, then value), ascending with
    NULL first, compared field by field in code-point order.  NULL labels or
    values are JSON null.  Each document holds one series (one customer's
    models, one location's months), so the collected group is as large as the
    chart, not as the table.
    """
    label = F.col(label) if isinstance(label, str) else label
    value = F.col(value) if isinstance(value, str) else value
    order = order or [label, value]
    sort_fields = [(F.col(o) if isinstance(o, str) else o).alias(f"_o{i}")
                   for i, o in enumerate(order)]
    entry = F.struct(*sort_fields, label.alias("l"), value.alias("v"))
    collected = df.groupBy(*keys).agg(F.sort_array(F.collect_list(entry)).alias("_entries"))
    doc = F.struct(F.transform("_entries", lambda e: e["l"]).alias("labels"),
                   F.transform("_entries", lambda e: e["v"]).alias("data"))
    return collected.select(*keys, F.to_json(doc).alias("json"))
