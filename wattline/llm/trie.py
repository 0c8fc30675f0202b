"""The prefix tree of conversations: which ones begin alike, and what sharing would save."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.ordered import groups, joined_sha256, record_batches
from wattline.session import checkpointed

# Conversations whose bitmaps are searched together.
SHARD = 1024

ROOT = b"\0" * 16
WORD = r"[^\x20\x09-\x0D]+"

NODE_SCHEMA = pa.schema([("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()),
                         ("conv_id", pa.int64()), ("n_convs", pa.int64()), ("words", pa.int64()),
                         ("ends", pa.list_(pa.int64()))])
NODE_COLUMNS = ("node binary, parent binary, depth bigint, conv_id bigint, n_convs bigint, "
                "words bigint, ends array<bigint>")


def _search(convs: list[int], paths: list[list[tuple[bytes, int]]]) -> Iterator[tuple]:
    """The nodes of one shard, from its root down.

    ``postings`` maps each (position, turn) to the bitmap of the conversations that have
    that turn there.  The members of a node are those of its parent that also have its
    turn, so one intersection gives a child, and its bits are the child's members.
    """
    postings: dict[tuple[int, bytes], int] = {}
    lengths: dict[int, int] = {}
    for bit, path in enumerate(paths):
        lengths[len(path)] = lengths.get(len(path), 0) | 1 << bit
        for position, (turn, _) in enumerate(path):
            key = position, turn
            postings[key] = postings.get(key, 0) | 1 << bit
    stack = [(ROOT, None, 0, (1 << len(convs)) - 1, 0)]
    while stack:
        node, parent, depth, members, words = stack.pop()
        ended, ends = members & lengths.get(depth, 0), []
        going = members & ~ended
        lowest = (members & -members).bit_length() - 1
        while ended:
            bit = ended & -ended
            ends.append(convs[bit.bit_length() - 1])
            ended ^= bit
        yield node, parent, depth, convs[lowest], members.bit_count(), words, ends or None
        while going:
            turn, count = paths[(going & -going).bit_length() - 1][depth]
            child = going & postings[depth, turn]
            name = hashlib.sha256(node + turn).digest()[:16]
            stack.append((name, node, depth + 1, child, count))
            going &= ~child


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def nodes():
        convs, paths = [], []
        for conv, members in groups(batches):
            convs.append(conv)
            paths.append([(turn, words) for _, turn, words in members if turn is not None])
            if len(convs) == SHARD:
                yield from _search(convs, paths)
                convs, paths = [], []
        if convs:
            yield from _search(convs, paths)
    return record_batches(nodes(), NODE_SCHEMA)


def _subtree_sums(nodes: DataFrame) -> DataFrame:
    """(node, n_leaves, saved): the leaves and savings of each node's whole subtree.

    After k rounds a node has the sums of all nodes less than 2**k levels below it, and
    knows its ancestor 2**k levels up, to which it then hands its sums.  The rounds
    follow the logarithm of the deepest level.
    """
    sums = checkpointed(nodes.select(
        "node", "depth", F.col("parent").alias("up"),
        (F.col("n_children") == 0).cast("bigint").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved")))
    deepest = sums.agg(F.max("depth")).first()[0] or 0
    step = 1
    while step <= deepest:
        handed = (sums.where(F.col("depth") >= step).groupBy(F.col("up").alias("node"))
                  .agg(F.sum("n_leaves").alias("more_leaves"), F.sum("saved").alias("more_saved")))
        # Only nodes that have an ancestor twice as far up look for it.
        upper = sums.select(F.col("node").alias("up"), F.col("up").alias("far_up"))
        far = F.col("depth") >= 2 * step
        climbing = sums.where(far).join(upper, "up").withColumn("up", F.col("far_up")).drop("far_up")
        resting = sums.where(~far).withColumn("up", F.lit(None).cast("binary"))
        sums = checkpointed(
            climbing.unionByName(resting).join(handed, "node", "left")
            .select("node", "depth", "up",
                    (F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
                    (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved")))
        step *= 2
    return sums.select("node", "n_leaves", F.col("saved").alias("saved_tokens"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of a conversation, the empty one included.

    ``turns`` has conv_id, turn, role and text; turns are taken by their number, NULL
    first, then by role and text.  ``conversations`` may name further conv_ids, which
    have no turns.  Returns (node, parent, depth, conv_id, parent_conv_id, n_convs,
    n_children, n_leaves, saved_tokens, ends_sha256): a node's members are the
    conversations that begin with its turns, and conv_id is the smallest of them;
    saved_tokens are the words that its whole subtree need not repeat if each beginning
    is stored once; ends_sha256 is the hash of the members that have no further turn.

    NULL roles and texts count as empty, rows without a conv_id are ignored, repeated rows
    are turns of their own, and other columns play no part.  Without conversations there
    are no rows.

    Conversations are searched in shards of neighbouring conv_ids, each by bitmaps of
    its own, and equal nodes of different shards are then added up, so a beginning that
    very many conversations share costs one row per shard.  Only hashes of the turns are
    shuffled.  A task holds the turns' hashes of one shard.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", role.alias("role"), F.substring(text, 1, 32).alias("opening"),
        F.unhex(F.substring(F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256), 1, 32))
        .alias("digest"), F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("words"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where(F.col("conv_id").isNotNull()).select("conv_id"),
                                allowMissingColumns=True)
    parts = (rows.repartitionByRange("conv_id")
             .sortWithinPartitions("conv_id", "turn", "role", "opening", "digest")
             .select("conv_id", "digest", "words").mapInArrow(_shards, NODE_COLUMNS))
    parts = checkpointed(parts)
    nodes = parts.groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"),
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"),
        F.first("words").alias("words"))
    # Shards hold ascending conv_ids, so their lists of ends follow one another.
    ends = joined_sha256(
        parts.where(F.col("ends").isNotNull()).select(
            "node", F.array_join("ends", ",").alias("ids"), F.col("ends")[0].alias("first")),
        "node", "ids", ",", ["first"])
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = checkpointed(nodes.join(children, "node", "left")
                         .withColumn("n_children", F.coalesce("n_children", F.lit(0))))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(_subtree_sums(nodes), "node").join(parents, "parent", "left")
            .join(ends.withColumnRenamed("sha256", "ends_sha256"), "node", "left")
            .select("node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children",
                    "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
