"""Token ids in flat binary files that training jobs map into memory."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.llm.tokens import library_encoder, share_definition

NO_ID = np.iinfo("<i8").min


def _open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder given as a path or as a URI."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 0,
                      partitions: int | None = None) -> None:
    """Write every document's token ids, in ascending doc_id order, below ``folder``.

    Each part is three files of little-endian integers:

    - ``<part>.ids``: the ids of its documents end to end, each document closed
      by ``end_id``; 16 bits if the vocabulary allows it, else 32
    - ``<part>.offsets``: where each document begins in ``.ids``, and the end,
      as 64-bit counts of ids
    - ``<part>.docs``: the documents' 64-bit doc_ids

    ``<folder>/parts`` lists the parts (Parquet: part, name, bits, documents,
    tokens).  A part belongs to the data only if it is listed there.  A task
    that runs twice writes under a new name, and the list names the attempt
    that counted, so lost executors and repeated tasks do no harm.

    ``folder`` must be new, and on storage that every executor reaches.  A NULL
    or empty text gives ``end_id`` alone; a NULL doc_id comes first and is
    stored as the smallest 64-bit integer; rows that share a doc_id are ordered
    by text; an empty table gives an empty list of parts.
    """
    spark = docs.sparkSession
    definition = share_definition(tokenizer_file)
    model = json.loads(definition.value)
    largest = max([end_id, *model["model"]["vocab"].values(),
                   *(t["id"] for t in model.get("added_tokens", []))])
    bits = 16 if largest < 2**16 else 32
    end = end_id.to_bytes(4, "little")
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def write_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(definition)
        store, path = _open_folder(folder)
        name, out, doc_ids, offsets = uuid.uuid4().hex, None, [], [0]
        part = None
        for batch in batches:
            part = batch.column(0)[0].as_py()
            if out is None:
                store.create_dir(path, recursive=True)
                out = store.open_output_stream(f"{path}/{name}.ids")
            doc_ids += batch.column(1).to_pylist()
            for text in batch.column(2):
                ids = np.frombuffer(encoder.encode(text.as_py() or "") + end, "<u4")
                out.write(ids.astype(f"<u{bits // 8}").tobytes())
                offsets.append(offsets[-1] + len(ids))
        if out is None:
            return
        out.close()
        numbers = [NO_ID if d is None else d for d in doc_ids]
        for ending, values in (("offsets", offsets), ("docs", numbers)):
            with store.open_output_stream(f"{path}/{name}.{ending}") as file:
                file.write(np.array(values, "<i8").tobytes())
        yield pa.record_batch([[part], [name], [bits], [len(doc_ids)], [offsets[-1]]],
                              ["part", "name", "bits", "documents", "tokens"])

    (docs.select("doc_id", "text").repartitionByRange(n, "doc_id")
     .sortWithinPartitions("doc_id", "text")
     .select(F.spark_partition_id().cast("bigint").alias("part"), "doc_id", "text")
     .mapInArrow(write_part,
                 "part bigint, name string, bits bigint, documents bigint, tokens bigint")
     .write.parquet(f"{folder}/parts"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder written by ``write_token_files``.

    Returns doc_id, start (ids of all documents before it, over all parts),
    n_tokens and tokens (little-endian unsigned 32-bit ids).  The parts' own
    starts are prefix sums over the list of parts, which has one row per part.
    """
    parts = spark.read.parquet(f"{folder}/parts")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = parts.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open_folder(folder)
        local = isinstance(store, fs.LocalFileSystem)

        def mapped(name: str, kind: str) -> np.ndarray:
            if local:
                return np.memmap(f"{path}/{name}", kind, "r")
            with store.open_input_file(f"{path}/{name}") as file:
                return np.frombuffer(file.read(), kind)

        for row in (r for batch in batches for r in batch.to_pylist()):
            ids = mapped(f"{row['name']}.ids", f"<u{row['bits'] // 8}")
            offsets = mapped(f"{row['name']}.offsets", "<i8")
            doc_ids = mapped(f"{row['name']}.docs", "<i8")
            for i in range(0, len(doc_ids), 1000):
                ends = offsets[i:i + 1001].astype("i8")
                yield pa.record_batch([
                    pa.array(doc_ids[i:i + 1000], mask=doc_ids[i:i + 1000] == NO_ID),
                    pa.array(row["base"] + ends[:-1]), pa.array(np.diff(ends)),
                    pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(ends, ends[1:])],
                             pa.binary())], ["doc_id", "start", "n_tokens", "tokens"])

    tasks = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return (placed.select("name", "bits", "base").repartition(tasks)
            .mapInArrow(read_parts,
                        "doc_id bigint, start bigint, n_tokens bigint, tokens binary"))
