"""Consistent hashing of documents to shards, with bounded loads."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.session import checkpointed

# Virtual nodes of each shard.
VIRTUAL_NODES = 128


def ring(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all virtual nodes in ring order, and the shard of each.

    A node's position depends on its shard and number alone, so one more shard
    adds nodes and leaves the others in place.
    """
    nodes = sorted((xxhash.xxh64_intdigest(f"{s}/{v}") - 2**63, s)
                   for s in range(shards) for v in range(virtual_nodes))
    return np.array([p for p, _ in nodes], "i8"), np.array([s for _, s in nodes])


def place(arcs: np.ndarray, owners: np.ndarray, capacity: np.ndarray
          ) -> list[tuple[int, int, int, int]]:
    """Divide the keys of the ring among the shards: (first key, end, shard, first slot).

    ``arcs`` counts the keys that lead to each node, clockwise.  A shard takes
    the keys of its own nodes up to its capacity.  Keys beyond it go on
    clockwise, to the next node whose shard has room.
    """
    free, slots = capacity.copy(), np.zeros_like(capacity)
    starts = np.concatenate([[0], np.cumsum(arcs)])
    placed, over = [], []

    def take(first: int, count: int, shard: int) -> int:
        taken = int(min(count, free[shard]))
        if taken:
            placed.append((first, first + taken, int(shard), int(slots[shard])))
            free[shard] -= taken
            slots[shard] += taken
        return taken

    for node, shard in enumerate(owners):
        first, count = int(starts[node]), int(arcs[node])
        taken = take(first, count, shard)
        if taken < count:
            over.append((node, first + taken, count - taken))
    for node, first, count in over:
        while count:
            node = (node + 1) % len(owners)
            taken = take(first, count, owners[node])
            first, count = first + taken, count - taken
    return sorted(placed)


def assign_shards(docs: DataFrame, shards: int, slack: float = 0.0,
                  virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot`` (place in the shard, without gaps).

    Documents lie on a hash ring by doc_id and belong to the next virtual node
    clockwise.  No shard takes more than (1 + ``slack``) times its even share;
    with no slack, the shards' counts differ by one at most.  A document moves
    for a new shard only if that shard takes it or if bounds shift.

    ``docs`` should be narrow: its rows are range partitioned by their place on
    the ring and checkpointed.  The driver sees counts per partition and node
    alone.  Rows that share a doc_id, NULL among them, lie side by side and get
    slots of their own.  Columns named ``shard`` or ``slot`` are replaced, and an
    empty table gives no rows.
    """
    spark = docs.sparkSession
    positions, owners = ring(shards, virtual_nodes)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.drop("shard", "slot")
    names = [F.col(f"`{c}`") for c in docs.columns]
    ranged = checkpointed(
        docs.select(F.xxhash64("doc_id").alias("_place"), F.struct(*names).alias("_row"))
        .repartitionByRange(n, "_place", F.xxhash64("_row"))
        .sortWithinPartitions("_place", F.xxhash64("_row"))
        .withColumn("_part", F.spark_partition_id()))

    def count_arcs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node = np.searchsorted(positions, batch.column(0).to_numpy()) % len(owners)
            pairs, counts = np.unique(
                np.stack([batch.column(1).to_numpy(), node]), axis=1, return_counts=True)
            yield pa.record_batch([pairs[0].astype("i8"), pairs[1].astype("i8"), counts],
                                  ["part", "node", "n"])

    counted = (ranged.select("_place", "_part")
               .mapInArrow(count_arcs, "part bigint, node bigint, n bigint")
               .groupBy("part", "node").agg(F.sum("n").alias("n")).toPandas())
    arcs = np.bincount(counted.node, counted.n, len(owners)).astype("i8")
    total = int(arcs.sum())
    even = np.full(shards, total // shards) + (np.arange(shards) < total % shards)
    capacity = np.maximum(even, np.ceil(total / shards * (1 + slack)).astype("i8")) if slack else even
    sizes = counted.groupby("part").n.sum().sort_index()
    bases = dict(zip(sizes.index, np.concatenate([[0], np.cumsum(sizes.to_numpy())[:-1]])
                     if len(sizes) else []))
    # Keys behind the last node lead to the first one, so the count begins with them.
    behind = ranged.where(F.col("_place") > int(positions[-1])).count()
    segments = place(arcs, owners, capacity)
    firsts = np.array([s[0] for s in segments] or [0])
    shard_of = np.array([s[2] for s in segments] or [0])
    slot_of = np.array([s[3] for s in segments] or [0])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        for batch in batches:
            first = bases[batch.column(1)[0].as_py()] + seen
            rank = (first + np.arange(len(batch)) + behind) % total
            at = np.searchsorted(firsts, rank, "right") - 1
            seen += len(batch)
            yield pa.record_batch([batch.column(0), pa.array(shard_of[at].astype("i4")),
                                   pa.array(slot_of[at] + rank - firsts[at])],
                                  ["_row", "shard", "slot"])

    schema = ranged.select("_row", F.lit(0).alias("shard"), F.lit(0).cast("bigint").alias("slot")).schema
    return ranged.select("_row", "_part").mapInArrow(assign, schema).select("_row.*", "shard", "slot")
