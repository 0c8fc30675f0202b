"""Harmonic packing of token sequences for training."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from wattline.llm.tokens import library_encoder, share_definition

PIECES = ("doc_id bigint, start bigint, length bigint, tokens binary, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")

# A piece: document, its start there, its ids (4 bytes each), the document's length.
Piece = tuple[int, int, bytes, int]


class HarmonicPacker:
    """Packs pieces into sequences of ``capacity`` ids, class by class.

    Class k takes pieces of at most capacity / k ids, and each of its
    sequences holds exactly k of them, so a piece needs no search for a place.
    A document gives whole sequences first.  What is left goes whole into its
    class if it fills at least ``fill`` of its share, and is otherwise cut at
    the share of the next class.  ``finish`` joins the pieces of unfinished
    sequences end to end, so that only the last sequence is short.
    """

    def __init__(self, capacity: int, fill: float = 0.98):
        self.capacity = capacity
        self.fill = fill
        self.open: dict[int, list[Piece]] = {}

    def cut(self, length: int) -> Iterator[tuple[int, int]]:
        """(class, ids) of the pieces of a document, in order."""
        while length > 0:
            k = max(1, self.capacity // length)
            share = self.capacity // k
            if length > share:
                taken = share
            elif length >= self.fill * share:
                taken = length
            else:
                k += 1
                taken = self.capacity // k
            yield k, taken
            length -= taken

    def add(self, doc_id: int, ids: bytes) -> Iterator[list[Piece]]:
        """The sequences that a document completes."""
        total, start = len(ids) // 4, 0
        for k, taken in self.cut(total):
            waiting = self.open.setdefault(k, [])
            waiting.append((doc_id, start, ids[4 * start:4 * (start + taken)], total))
            start += taken
            if len(waiting) == k:
                yield self.open.pop(k)

    def finish(self) -> Iterator[list[Piece]]:
        sequence, room = [], self.capacity
        for k in sorted(self.open):
            for doc_id, start, ids, total in self.open[k]:
                while ids:
                    part, ids = ids[:4 * room], ids[4 * room:]
                    sequence.append((doc_id, start, part, total))
                    start += len(part) // 4
                    room -= len(part) // 4
                    if not room:
                        yield sequence
                        sequence, room = [], self.capacity
        if sequence:
            yield sequence
        self.open = {}


def _rows(sequences: list[tuple[int, list[Piece]]], schema: pa.Schema) -> pa.RecordBatch:
    columns: list[list] = [[] for _ in schema]
    for number, pieces in sequences:
        offset = 0
        for doc_id, start, ids, total in pieces:
            length = len(ids) // 4
            for column, value in zip(columns, (doc_id, start, length, ids, total, number, offset)):
                column.append(value)
            offset += length
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 1
         ) -> DataFrame:
    """Every document's tokens packed into sequences of at most ``capacity`` ids.

    Returns one row per piece: doc_id, start (ids of the document before the
    piece), length, tokens (little-endian unsigned 32-bit ids), doc_tokens (the
    document's ids, with ``end_id`` after its text), sequence_id, and offset
    (place in the sequence, without gaps from 0).  A reader pads a sequence
    shorter than ``capacity`` at its end.

    Each partition fills its own sequences, so nothing is shuffled; padding is
    at most 2 % inside full classes, plus one short sequence per partition.
    Memory is bounded by one document and one open sequence per class.

    A NULL or empty text is a document of ``end_id`` alone; a NULL doc_id is
    kept; repeated rows are packed each time; other columns are ignored; an
    empty table gives no rows.
    """
    definition = share_definition(tokenizer_file)
    end = end_id.to_bytes(4, "little")
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                        ("tokens", pa.binary()), ("doc_tokens", pa.int64()),
                        ("sequence_id", pa.int64()), ("offset", pa.int64())])

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = library_encoder(definition), HarmonicPacker(capacity)
        number = TaskContext.get().partitionId() << 33
        done: list[tuple[int, list[Piece]]] = []
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for sequence in packer.add(doc_id, encoder.encode(text.as_py() or "") + end):
                    done.append((number, sequence))
                    number += 1
                if len(done) >= 2000:
                    yield _rows(done, schema)
                    done = []
        for sequence in packer.finish():
            done.append((number, sequence))
            number += 1
        if done:
            yield _rows(done, schema)

    return docs.select("doc_id", "text").mapInArrow(pack_partition, PIECES)
