"""Approximate nearest neighbours on shifted space-filling curves."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.session import checkpointed

# Each curve runs through a projection to AXES dimensions of 2^BITS cells each.
AXES = 8
BITS = 6

# Vectors in a block of a curve.
BLOCK_ROWS = 4096


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The places on a Hilbert curve of integer cells, one row each, below 2**bits.

    The cells' coordinates are turned into the curve's transposed index by
    undoing its rotations from the coarsest bit down (Skilling, 2004), and the
    index bits are then interleaved.
    """
    axes = [column.astype("i8") for column in cells.T]
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i, axis in enumerate(axes):
            inside = (axis >> level & 1).astype(bool)
            swap = np.where(inside, 0, (axes[0] ^ axis) & low)
            axes[0] = axes[0] ^ np.where(inside, low, swap)
            axes[i] = axes[i] ^ swap
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turned = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        turned ^= np.where(axes[-1] >> level & 1, (1 << level) - 1, 0)
    key = np.zeros_like(turned)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | ((axis ^ turned) >> level & 1)
    return key


def curve_keys(vectors: np.ndarray, curve: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of vectors on one curve, which has its own projection and shift.

    Directions alone are projected, so that every length of vector uses the
    whole grid.  The second array orders vectors of the same place: it is a
    projection of the vectors themselves, another one for each curve, so that no
    two curves cut a crowded place into the same parts.
    """
    size = vectors.shape[1]
    random = np.random.default_rng([curve, size])
    axes = np.linalg.qr(random.normal(size=(size, min(size, AXES))))[0]
    scale = np.abs(vectors).max(1, keepdims=True)
    unit = vectors / scale
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    spread = 3 / np.sqrt(size)
    places = (unit @ axes / spread + 1) / 2 * 0.75 + random.random(axes.shape[1]) / 4
    keys = hilbert_keys(np.clip(places * 2**BITS, 0, 2**BITS - 1).astype("i8"), BITS)
    return keys, vectors @ random.normal(size=size)


def usable(vector: str) -> Column:
    """Whether a vector has components, all of them finite and not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def _nearest(queries: np.ndarray, rows: np.ndarray, first_ids: np.ndarray, k: int
             ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query, the ``k`` nearest rows and their distances; ties by first id."""
    squares = (rows**2).sum(1)
    for i in range(0, len(queries), 256):
        part = queries[i:i + 256]
        rough = squares - 2 * part @ rows.T + (part**2).sum(1)[:, None]
        for j, query in enumerate(part):
            near = np.arange(len(rows))
            if len(rows) > k:
                slack = 1e-9 * (squares.max() + (query**2).sum())
                near = np.flatnonzero(rough[j] <= np.partition(rough[j], k - 1)[k - 1] + slack)
            exact = np.sqrt(((rows[near] - query)**2).sum(1))
            order = np.lexsort([first_ids[near], exact])[:k]
            yield i + j, near[order], exact[order]


def blocks_beside(blocks: float, reach: float) -> int:
    """Blocks to visit on each side of a query's own, so that all span ``2 * reach`` of a curve."""
    return max(1, int(np.ceil(reach * blocks - 0.5)))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, curves: int = 8,
                       reach: float = 0.1875) -> DataFrame:
    """(query_id, rank, vec_id, score): the nearest rows found for each query row.

    ``vectors`` has vec_id and embedding; ``is_query`` selects the queries among
    its rows.  Every row but the query itself can be found.  ``score`` is the
    Euclidean distance in double precision, ranks begin at 1, and ties go to the
    smaller vec_id.

    All vectors are sorted along several Hilbert curves, each through its own
    random projection, by range partitioning.  A query is compared with the rows
    about ``reach`` of a curve before and behind it, the same share of a table of
    any size, and the finds of all curves are merged by exact distance.  More reach or curves find more: with the
    defaults about 97 % of the true neighbours of directions that have no
    structure at all; clustered vectors need far less reach.

    Equal vectors are searched once and stand for all their rows, so a vector
    that fills a third of the table costs no more than another.  Vectors that are
    NULL, empty, zero, or hold NULL or non-finite components take no part, nor do
    rows without a vec_id; vectors are compared with those of their own length.
    Rows that share a vec_id count once per distinct vector.  Other columns are
    ignored, and a table without queries gives no rows.
    """
    rows = (vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"),
                           F.col("embedding").cast("array<double>").alias("embedding"),
                           is_query.alias("asks"))
            .where(F.col("vec_id").isNotNull() & usable("embedding")))
    # A query drops itself from its finds, so one more is kept of everything.
    first = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = checkpointed(
        rows.select("vec_id", "embedding").distinct()
        .withColumn("n", F.row_number().over(first))
        .where(F.col("n") <= k + 1).groupBy("embedding")
        .agg(F.array_sort(F.collect_set("vec_id")).alias("ids"))
        .withColumn("node", F.monotonically_increasing_id()))
    asking = checkpointed(rows.where("asks").select("vec_id", "embedding").distinct()
                          .join(distinct.select("embedding", "node"), "embedding")
                          .select("node", F.col("vec_id").alias("query_id")))
    # Blocks hold several times the wanted rows, so a small table is one block.
    size = distinct.count()
    blocks = max(1, min(max(8, -(-size // BLOCK_ROWS)), size // (8 * (k + 1))))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            sizes = lists.value_lengths().to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                values = part.column(2).flatten().to_numpy().reshape(-1, size)
                for curve in range(curves):
                    yield pa.record_batch(
                        [*part.columns, pa.array(np.full(len(part), curve)),
                         *map(pa.array, curve_keys(values, curve))],
                        ["node", "first_id", "embedding", "curve", "place", "within"])

    placed = checkpointed(
        distinct.select("node", F.col("ids")[0].alias("first_id"), "embedding")
        .mapInArrow(place, "node bigint, first_id bigint, embedding array<double>, "
                           "curve bigint, place bigint, within double")
        .repartitionByRange(blocks * curves, F.size("embedding"), "curve", "place", "within",
                            "node")
        .withColumn("block", F.spark_partition_id()))
    made = placed.agg(F.max("block")).first()[0] or 0
    around = blocks_beside((made + 1) / curves, reach)
    visits = (placed.join(asking.select("node").distinct(), "node", "left_semi")
              .select(F.col("node").alias("query"), F.col("curve").alias("on"),
                      F.col("embedding").alias("vector"), F.explode(F.sequence(
                          F.col("block") - around, F.col("block") + around)).alias("visited")))

    def search(block: pd.DataFrame, visitors: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(block) and len(visitors):
            kinds = [block.curve, block.embedding.map(len)]
            asked = dict(list(visitors.groupby([visitors.on, visitors.vector.map(len)])))
            for kind, part in block.groupby(kinds):
                if kind in asked:
                    queries = asked[kind]
                    nodes = part.node.to_numpy()
                    for i, near, scores in _nearest(
                            np.stack(queries.vector), np.stack(part.embedding),
                            part.first_id.to_numpy(), k + 1):
                        found.append(pd.DataFrame({
                            "query": queries["query"].iloc[i], "node": nodes[near], "score": scores}))
        return pd.concat(found) if found else pd.DataFrame(
            {"query": pd.Series(dtype="i8"), "node": pd.Series(dtype="i8"),
             "score": pd.Series(dtype="f8")})

    found = (placed.groupBy("block").cogroup(visits.groupBy("visited"))
             .applyInPandas(search, "query bigint, node bigint, score double")
             .groupBy("query", "node").agg(F.min("score").alias("score")))
    nearest = Window.partitionBy("query").orderBy("score", F.col("ids")[0])
    best = (found.join(distinct.select("node", "ids"), "node")
            .withColumn("n", F.row_number().over(nearest)).where(F.col("n") <= k + 1)
            .select(F.col("query").alias("node"), "score", F.explode("ids").alias("vec_id")))
    ranked = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (asking.join(best, "node").where(F.col("vec_id") != F.col("query_id"))
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
