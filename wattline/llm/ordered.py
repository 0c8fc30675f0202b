"""Rows of a group read one after the other, in order, without holding the group."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_type

# Rows per record batch that is given back to Spark.
BATCH_ROWS = 5000


def groups(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """(key, rows) for each run of rows with one value in the first column."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    return groupby(rows, itemgetter(0))


def record_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The rows as record batches of bounded size."""
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == BATCH_ROWS:
            yield _batch(held, schema)
            held = []
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def joined_sha256(df: DataFrame, key: str, part: str, separator: str, order: list[Column | str] | None
                  ) -> DataFrame:
    """(key, sha256): the lowercase SHA-256 of each key's texts ``part``, joined in order.

    The texts pass through the hash one by one, so a key of any size takes no more
    memory than a small one.  NULL texts are left out, and a key with nothing else has
    the hash of the empty text.  With ``order`` None the rows must lie in order already,
    all rows of a key in one task.
    """
    kind = df.schema[key].dataType
    schema = pa.schema([(key, to_arrow_type(kind)), ("sha256", pa.string())])

    def hash_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for name, members in groups(batches):
                digest, first = hashlib.sha256(), True
                for _, text in members:
                    if text is not None:
                        digest.update((text if first else separator + text).encode("utf-8", "surrogatepass"))
                        first = False
                yield name, digest.hexdigest()
        return record_batches(rows(), schema)

    if order is not None:
        df = df.repartition(key).sortWithinPartitions(key, *order)
    return df.select(key, part).mapInArrow(
        hash_groups, f"`{key}` {kind.simpleString()}, sha256 string")
