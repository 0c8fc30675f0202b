"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.llm.memory import make_room
from wattline.operators.components import connected_components
from wattline.session import checkpointed

# Documents hashed at once; bounds the memory of a very long text.
CHUNK = 100_000


def fingerprint(text: str, shingle: int = 4) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    Words are runs without ASCII white space, with A-Z in lower case.  A bit is
    set if it is set in over half the shingles' hashes.  A text of fewer words
    is one shingle; a text without words has the fingerprint 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    lengths = np.fromiter(map(len, words), "i8", len(words)) + 1
    ends = np.cumsum(lengths) - 1
    starts = ends - lengths + 1
    last = max(1, len(words) - shingle + 1)
    ends = ends[-last:] if len(words) >= shingle else ends[-1:]
    ones = np.zeros(64, "i8")
    digest = xxhash.xxh64_intdigest
    for i in range(0, last, CHUNK):
        hashes = np.array([digest(line[a:b], 42) for a, b in zip(
            starts[i:min(i + CHUNK, last)].tolist(), ends[i:i + CHUNK].tolist())], "<u8")
        ones += np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1,
                              bitorder="little").sum(0, dtype="i8")
    return int(np.packbits(2 * ones > last, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """(doc_id, fingerprint): a BIGINT with the bits of each document's SimHash."""

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make_room("simhash")
        for batch in batches:
            prints = [fingerprint(t.as_py() or "", shingle) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), np.array(prints, "u8").view("i8")],
                                  ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(hash_texts, "doc_id bigint, fingerprint bigint")


def block_masks(distance: int, spare: int = 2) -> list[int]:
    """Masks of which close fingerprints agree on at least one.

    The 64 bits are cut into ``distance + spare`` blocks.  Fingerprints that
    differ in ``distance`` bits at most agree on ``spare`` whole blocks or more,
    so every choice of ``spare`` blocks gives a mask.
    """
    edges = [round(64 * i / (distance + spare)) for i in range(distance + spare + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, spare)]
    return [m - 2**64 if m >= 2**63 else m for m in masks]


def _first_shared(masks: list[int], a: Column, b: Column) -> Column:
    """The number of the first mask on which two fingerprints agree."""
    different = a.bitwiseXOR(b)
    return F.coalesce(*[F.when(different.bitwiseAND(F.lit(m)) == 0, F.lit(i))
                        for i, m in enumerate(masks)])


def close_pairs(prints: DataFrame, distance: int = 4) -> DataFrame:
    """(a, b): the nodes of all fingerprints that differ in 1 to ``distance`` bits.

    ``prints`` has one row per fingerprint: fingerprint and node.  Pairs meet in
    a join on their shared blocks and are checked by their Hamming distance
    inside the join, which returns each pair once.
    """
    masks = block_masks(distance)
    blocks = prints.select("fingerprint", "node", F.explode(F.array(*[
        F.struct(F.lit(i).alias("mask"),
                 F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
        for i, m in enumerate(masks)])).alias("block")).select("fingerprint", "node", "block.*")
    a, b = blocks.alias("a"), blocks.alias("b")
    x, y = F.col("a.fingerprint"), F.col("b.fingerprint")
    return a.join(b, (F.col("a.mask") == F.col("b.mask")) & (F.col("a.bits") == F.col("b.bits"))
                  & (x < y) & (F.bit_count(x.bitwiseXOR(y)) <= distance)
                  & (_first_shared(masks, x, y) == F.col("a.mask"))
                  ).select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id): groups of near-duplicate documents.

    Documents are linked if their fingerprints differ in ``distance`` bits at
    most, and component_id is the smallest doc_id that a document reaches over
    links, itself included.  Equal fingerprints are merged before the search,
    so a group of exact copies, however large, costs one row there.

    NULL and empty texts have the fingerprint 0 and are linked like any other.
    Rows with a NULL doc_id belong to their group but never name it; a group of
    such rows alone has the component_id NULL.  Repeated rows are returned each
    time, other columns are ignored, and an empty table gives no rows.
    """
    prints = checkpointed(fingerprints(docs, shingle))
    # A fingerprint is its own node, so doc_ids of any size can name a group.
    nodes = checkpointed(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
                         .withColumn("node", F.col("fingerprint")))
    groups = connected_components(close_pairs(nodes, distance))
    placed = nodes.join(groups, "node", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "node").alias("group"))
    named = placed.groupBy("group").agg(F.min("first_id").alias("component_id"))
    return (prints.join(placed.join(named, "group").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))


def keep_one_per_group(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """The rows of ``docs`` that name their group of near-duplicates, all columns.

    Of repeated rows one stays.  Different texts that share a doc_id all stay unless
    another document names their group.  Rows without a doc_id cannot name a group; they
    all stay.  An empty table gives no rows.
    """
    groups = near_duplicates(docs, shingle, distance)
    kept = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id")
    named = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return named.unionByName(docs.where(F.col("doc_id").isNull()))
