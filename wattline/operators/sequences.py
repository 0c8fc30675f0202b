"""Ordered computations per key that stay parallel when one key is huge.

A window partitioned only by a key sends every row of that key to one task.
One device can send a large share of all events, so the helpers here range
partition all rows by key and order, do the ordered work inside each
partition with a window, and stitch the partitions together with a second,
much smaller window over one summary row per key and partition.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.session import checkpointed


# Rows that one task is to sort at most, so that its memory does not grow with the table.
TASK_ROWS = 500_000


def tasks_for(df: DataFrame) -> int:
    """The number of tasks that the rows of ``df`` need."""
    return max(1, math.ceil(df.count() / TASK_ROWS))


def partitions_for(df: DataFrame) -> int:
    """Shuffle partitions for ordering ``df``: the session's number, or more if it has many rows."""
    return max(_partitions(df, None), tasks_for(df))


def _partitions(df: DataFrame, partitions: int | None) -> int:
    return partitions or max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def with_bucket(df: DataFrame, key: str, position: Column | str,
                partitions: int | None = None) -> DataFrame:
    """Add ``_bucket``, the range partition of a row by (key, position).

    Partitions hold about equal numbers of rows, however many a key has and
    however its positions are spread.  Rows equal in both share a bucket, and a
    key's buckets rise along ``position``.  The result is checkpointed, so that
    all later passes see the same buckets and none reads the input again.
    """
    n = partitions or partitions_for(df)
    bucket = F.spark_partition_id().alias("_bucket", metadata={"buckets": n})
    return checkpointed(df.repartitionByRange(n, F.col(key), position).select("*", bucket))


def by_bucket(df: DataFrame, key: str) -> DataFrame:
    """``df`` dealt out by (key, bucket) over as many tasks as there are buckets."""
    n = df.schema["_bucket"].metadata.get("buckets")
    return df.repartition(n, key, "_bucket") if n else df.repartition(key, "_bucket")


def next_row(df: DataFrame, key: str, order: list[str], carry: list[str],
             dedupe: bool = False) -> DataFrame:
    """Add ``next_<c>`` for each ``c`` in ``carry``: the values of the key's next
    row in ``order`` (NULL for the key's last row).

    ``df`` carries a ``_bucket`` column (see ``with_bucket``) that is
    non-decreasing along ``order`` within a key.  With ``dedupe`` exact repeats
    are dropped first; that happens inside the same (key, bucket) partitions,
    so it costs no extra shuffle.
    """
    b = by_bucket(df, key)
    if dedupe:
        b = b.dropDuplicates()
    inner = Window.partitionBy(key, "_bucket").orderBy(*order)
    b = b.withColumn("_pos", F.row_number().over(inner))
    for c in carry:
        b = b.withColumn(f"next_{c}", F.lead(c).over(inner))
    b = b.withColumn("_is_last", F.lead(F.lit(1)).over(inner).isNull())

    # The first row of every (key, bucket), then of the key's next non-empty bucket.
    firsts = (b.where(F.col("_pos") == 1)
              .select(key, "_bucket", *[F.col(c).alias(f"_first_{c}") for c in carry]))
    across = Window.partitionBy(key).orderBy("_bucket")
    following = firsts.select(
        key, "_bucket",
        *[F.lead(f"_first_{c}").over(across).alias(f"_follow_{c}") for c in carry])
    last_rows = b.where(F.col("_is_last")).drop(*[f"next_{c}" for c in carry])
    last_rows = last_rows.join(following, [key, "_bucket"], "left")
    for c in carry:
        last_rows = last_rows.withColumnRenamed(f"_follow_{c}", f"next_{c}")
    inner_rows = b.where(~F.col("_is_last"))
    cols = [c for c in inner_rows.columns if c not in ("_bucket", "_pos", "_is_last")]
    return inner_rows.select(*cols).unionByName(last_rows.select(*cols))


def running_max_before(df: DataFrame, key: str, order: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the largest ``value`` among the key's rows whose ``order`` is
    strictly smaller.  NULL values are skipped; NULL when there is none.

    ``df`` carries a ``_bucket`` column (see ``with_bucket``) that is
    non-decreasing in ``order``, equal ``order`` values sharing a bucket.
    """
    b = by_bucket(df, key)
    inner = (Window.partitionBy(key, "_bucket").orderBy(order)
             .rangeBetween(Window.unboundedPreceding, -1))
    b = b.withColumn("_within", F.max(value).over(inner))
    per_bucket = b.groupBy(key, "_bucket").agg(F.max(value).alias("_bucket_max"))
    across = (Window.partitionBy(key).orderBy("_bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    prior = per_bucket.select(key, "_bucket", F.max("_bucket_max").over(across).alias("_prior"))
    joined = b.join(prior, [key, "_bucket"], "left")
    return joined.withColumn(out, F.greatest("_within", "_prior")).drop(
        "_bucket", "_within", "_prior")


def running_sum(df: DataFrame, key: str, order: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the key's rows up to this one in ``order``.

    ``df`` carries a ``_bucket`` column (see ``with_bucket``), which is kept;
    ``order`` is unique within a key.
    """
    upto = (Window.partitionBy(key, "_bucket").orderBy(order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earlier = (Window.partitionBy(key).orderBy("_bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    before = (df.groupBy(key, "_bucket").agg(F.sum(value).alias("_sum"))
              .select(key, "_bucket", F.coalesce(F.sum("_sum").over(earlier), F.lit(0))
                      .alias("_before")))
    return (by_bucket(df, key).withColumn("_within", F.sum(value).over(upto)).join(before, [key, "_bucket"])
            .withColumn(out, F.col("_before") + F.col("_within")).drop("_before", "_within"))


def dense_sequence(df: DataFrame, order: str, start: DataFrame, out: str,
                   partitions: int | None = None) -> DataFrame:
    """Number rows 1, 2, ... in ``order`` (unique, non-NULL) and add a start value.

    ``start`` is a one-row DataFrame with a column ``start``, read as a single
    number.  Rows are range partitioned on ``order``; each partition numbers
    its own rows and adds the count of all earlier partitions.  The
    per-partition counts are one row per partition, so they are small at any
    input size.  The range-partitioned input is checkpointed first, so both
    passes see identical partitions even if an executor is lost and a stage is
    recomputed.
    """
    n = _partitions(df, partitions)
    ranged = checkpointed(df.repartitionByRange(n, order)
                          .withColumn("_pid", F.spark_partition_id()))
    local = ranged.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_pid").orderBy(order)))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    first = start.first()
    base = int(first["start"]) if first and first["start"] is not None else 0
    offsets = (counts
               .withColumn("_before", F.coalesce(
                   F.sum("_n").over(Window.orderBy("_pid").rowsBetween(
                       Window.unboundedPreceding, -1)), F.lit(0)))
               .select("_pid", (F.lit(base) + F.col("_before")).alias("_base")))
    return (local.join(F.broadcast(offsets), "_pid")
            .withColumn(out, (F.col("_base") + F.col("_rn")).cast("bigint"))
            .drop("_pid", "_rn", "_base"))


def rank_within(df: DataFrame, group: str, order: str, descending: bool = False,
                out: str = "rank", size_out: str | None = None,
                partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1 + the number of rows of the same ``group`` whose ``order``
    is strictly smaller (strictly larger when ``descending``); ties share a rank.
    ``size_out`` optionally names a column with the group's row count.

    Rows are range partitioned on (group, order), so a large group spans many
    partitions instead of one task; each partition ranks its own rows and adds
    the count of the group's rows in earlier partitions.  Equal keys always
    share a partition, so ties never straddle a boundary.  ``order`` must not
    be NULL.
    """
    n = _partitions(df, partitions)
    direction = F.col(order).desc() if descending else F.col(order).asc()
    ranged = checkpointed(df.repartitionByRange(n, F.col(group), direction)
                          .withColumn("_pid", F.spark_partition_id()))
    local = ranged.withColumn(
        "_local", F.rank().over(Window.partitionBy("_pid", group).orderBy(direction)))
    counts = ranged.groupBy(group, "_pid").agg(F.count(F.lit(1)).alias("_c"))
    earlier = Window.partitionBy(group).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(
        group, "_pid",
        F.coalesce(F.sum("_c").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_c").over(Window.partitionBy(group)).alias("_size"))
    ranked = (local.join(offsets, [group, "_pid"])
              .withColumn(out, (F.col("_before") + F.col("_local")).cast("int")))
    if size_out:
        ranked = ranked.withColumn(size_out, F.col("_size").cast("bigint"))
    return ranked.drop("_pid", "_local", "_before", "_size")
