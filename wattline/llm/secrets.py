"""Secrets in texts, also under layers of encoding."""

from __future__ import annotations

import binascii
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.memory import make_room

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                    r"([A-Za-z0-9+/_.=-]+)")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")

# Escaped characters, of URLs and of Unicode, and encoded parts.
ESCAPE = re.compile(r"%[0-9A-Fa-f]{2}|\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}")
# What makes an escape again of the sign that another one stands for.
GOES_ON = {"%": re.compile(r"[0-9A-Fa-f]{2}"), "\\": re.compile(r"u[0-9A-Fa-f]{4}|x[0-9A-Fa-f]{2}")}
# Base64 in one line, and wrapped over several, which may be indented.
_RUN, _WRAP = "[A-Za-z0-9+/_-]", r"[ \t\r]*+\n[ \t]*+"
BASE64 = (re.compile(_RUN + "{16,}={0,2}"),
          re.compile(rf"(?<!{_RUN}){_RUN}++(?:{_WRAP}{_RUN}++)++={{0,2}}"))
# How zlib and gzip data begin, as bytes and in base64.
PACKED = (b"\x1f\x8b", b"x\x01", b"x\x5e", b"x\x9c", b"x\xda")
PACKED_BASE64 = ("H4s", "eA", "eF", "eJ", "eN")

# Bytes that are unpacked at once.
PIECE = 2**20
# Text up to the last character that no secret and no encoded part can hold.
WHOLE_PARTS = re.compile(r"""(?s:.*)[^A-Za-z0-9+/_.=%\\"':\x20\t\r\n-]""")

SPANS = "array<struct<kind:string,start:int,end:int,depth:int>>"


class Span(NamedTuple):
    """Code points ``start`` to ``end`` (exclusive) of the text; depth 0: in plain sight."""

    kind: str
    start: int
    end: int
    depth: int


class Layer(NamedTuple):
    """A decoded part: each character's first and last + 1 code point in the text."""

    text: str
    starts: np.ndarray
    ends: np.ndarray
    depth: int


def matches(text: str) -> Iterator[tuple[str, int, int]]:
    """(kind, start, end) of the secrets that a text shows as it is."""
    for m in ASSIGN.finditer(text):
        if m.end(2) - m.start(2) >= 12:
            yield "assign", m.start(), m.end()
    for kind, pattern in (("access", ACCESS), ("hex", HEX)):
        for m in pattern.finditer(text):
            yield kind, m.start(), m.end()


def _unescape(text: str) -> tuple[str, np.ndarray, np.ndarray]:
    """A text with its escapes decoded, and where each character came from.

    Every escaped byte gives one character, which is right for ASCII; secrets
    are made of nothing else.  An escaped escape, as in "%252541", is decoded at once to
    its last character, so that any number of them takes one pass.
    """
    parts, first, at = [], np.ones(len(text), bool), 0
    while m := ESCAPE.search(text, at):
        start, end = m.span()
        char = chr(int(m.group().lstrip("%\\ux"), 16))
        while char in GOES_ON and (m := GOES_ON[char].match(text, end)):
            end, char = m.end(), chr(int(m.group().lstrip("ux"), 16))
        parts += [text[at:start], char]
        first[start + 1:end] = False
        at = end
    parts.append(text[at:])
    starts = np.flatnonzero(first)
    return "".join(parts), starts, np.append(starts[1:], len(text))


def _inflate(pieces: Iterable[bytes], unused: list[bytes]) -> Iterator[bytes]:
    """Compressed bytes unpacked, up to their end or first fault; ``unused`` gets what follows."""
    unpacker = zlib.decompressobj(47)
    for piece in pieces:
        plain = b""
        while piece or len(plain) == PIECE:
            try:
                plain = unpacker.decompress(piece, PIECE)
            except zlib.error:
                return
            if plain:
                yield plain
            piece = unpacker.unconsumed_tail
            if unpacker.eof:
                piece = unpacker.unused_data
                if piece[:2] != PACKED[0]:
                    unused.append(piece)
                    return
                # Gzip files may be joined.
                unpacker, plain = zlib.decompressobj(47), b""


def _unpack(data: bytes) -> Iterator[bytes]:
    """Compressed bytes, piece by piece, with all layers of compression taken off."""
    pieces, seen = _inflate([data], []), {data[:PIECE]}
    while True:
        first = next(pieces, b"")
        while len(first) < 2 and (more := next(pieces, b"")):
            first += more
        pieces = chain([first], pieces)
        if first[:2] not in PACKED or first in seen or not any(_inflate([first], [])):
            return pieces
        seen.add(first)
        pieces = _inflate(pieces, [])


def _texts(pieces: Iterable[bytes]) -> Iterator[str]:
    """Bytes as texts that end where no secret and no encoded part goes on."""
    kept: list[str] = []
    for piece in pieces:
        text = piece.decode("latin-1")
        if whole := WHOLE_PARTS.match(text):
            yield "".join([*kept, whole.group()])
            kept, text = [], text[whole.end():]
        kept.append(text)
    yield "".join(kept)


def _base64_layers(m: re.Match) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """The texts in a base64 part, as from ``layers_in``.

    Lines before or after wrapped base64 may look like it.  So its lines are
    decoded from the first one on and again from each that begins at another of
    the four places in a group of characters: one of these texts holds the
    encoded one.  Compressed data are unpacked from the line where they begin.
    """
    lines = m.group().rstrip("=").split()
    run = "".join(lines).replace("-", "+").replace("_", "/")
    if len(run) < 16:
        return
    places, tried = None, set()
    for start in accumulate(map(len, lines[:-1]), initial=0):
        packed = run.startswith(PACKED_BASE64, start)
        if start % 4 in tried and not packed:
            continue
        size = len(run) - start
        size -= size % 4 == 1
        data = binascii.a2b_base64(run[start:start + size] + "=" * (-size % 4))
        packed = packed and data[:2] in PACKED
        text = "" if start % 4 in tried else data.decode("latin-1")
        tried.add(start % 4)
        telling = any(p.search(text) for p in (ASSIGN, ACCESS, HEX, ESCAPE, *BASE64))
        if not telling and not packed:
            continue
        if places is None:
            codes = np.frombuffer(m.group().encode(), "u1")
            places = m.start() + np.flatnonzero((codes > 32) & (codes != ord("=")))

        def end_of(count: np.ndarray | int) -> np.ndarray:
            """Where the first so many bytes end, padding included."""
            ends = places[start - (-count * 4 // 3) - 1] + 1
            return np.where(count == len(data), m.end(), ends)

        if telling:
            count = np.arange(len(data))
            yield text, places[start + count * 4 // 3], end_of(count + 1)
        if packed:
            unused: list[bytes] = []
            for _ in _inflate([data], unused):
                pass
            end = end_of(len(data) - sum(map(len, unused)))
            for text in _texts(_unpack(data)):
                yield (text, np.broadcast_to(places[start], len(text)),
                       np.broadcast_to(end, len(text)))


def layers_in(text: str) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """The encoded parts of a text, decoded, and each character's first and last + 1 place there.

    Escapes are decoded within the whole text, as a secret may be escaped in part.
    """
    if ESCAPE.search(text):
        yield _unescape(text)
    for pattern in BASE64:
        for m in pattern.finditer(text):
            yield from _base64_layers(m)


def _inside(layer: Layer) -> Iterator[Layer]:
    """The layers right below one, with their characters' places in the whole text."""
    for decoded, starts, ends in layers_in(layer.text):
        if decoded:
            yield Layer(decoded, layer.starts[starts], layer.ends[ends - 1], layer.depth + 1)


def scan_text(text: str) -> list[Span]:
    """All secrets of a text, by start, then kind.

    Plain matches come from the text itself.  A worklist then unwraps every
    encoded part (URL escapes, Unicode escapes, base64, compressed base64),
    scans it, and looks for further parts inside, until none is left.  A part
    that decodes to a text already seen at its place, under no more layers, ends
    there, so cycles end.  Each match is mapped back to the code points that
    encode it.
    """
    places = np.arange(len(text) + 1)
    # Layers are made one by one, so that large unpacked data are never held whole.
    work = [iter([Layer(text, places[:-1], places[1:], 0)])]
    spans: dict[tuple[str, int, int], int] = {}
    seen: dict[tuple[int, int, int], int] = {}
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
            continue
        if not layer.text:
            continue
        key = hash(layer.text), len(layer.text), int(layer.starts[0])
        if seen.get(key, layer.depth + 1) <= layer.depth:
            continue
        seen[key] = layer.depth
        for kind, a, b in matches(layer.text):
            found = kind, int(layer.starts[a]), int(layer.ends[b - 1])
            spans[found] = min(layer.depth, spans.get(found, layer.depth))
        work.append(_inside(layer))
    order = sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))
    return [Span(*found, spans[found]) for found in order]


def redact_text(text: str, spans: list[Span], mark: str = "[secret]") -> str:
    """A text with every span replaced by ``mark``; spans that overlap share one."""
    parts, at = [], 0
    for span in spans:
        if span.start >= at:
            parts += [text[at:span.start], mark]
        at = max(at, span.end)
    return "".join(parts) + text[at:]


def scan_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, spans, redacted) for every document.

    ``spans`` lists the secrets by start, then kind: kind (``assign``: a named
    secret with its value; ``access``: an access key id; ``hex``: a long
    hexadecimal number), start and end in code points, and depth, the layers of
    encoding around it.  ``redacted`` is the text without them, NULL if it has
    none.

    NULL and empty texts have no spans; NULL doc_ids and repeated rows are kept;
    other columns are ignored; an empty table gives no rows.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make_room("secrets")
        for batch in batches:
            found, redacted = [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                spans = scan_text(text)
                found.append([s._asdict() for s in spans])
                redacted.append(redact_text(text, spans) if spans else None)
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()),
                                       ("end", pa.int32()), ("depth", pa.int32())]))
            yield pa.record_batch([batch.column(0), pa.array(found, kind),
                                   pa.array(redacted, pa.string())],
                                  ["doc_id", "spans", "redacted"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id bigint, spans {SPANS}, redacted string")


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a mark, all other columns as they were.

    NULL and empty texts stay as they are, repeated rows stay repeated, and an empty table
    gives no rows.
    """

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make_room("secrets")
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = [t if t is None else redact_text(t, scan_text(t))
                     for t in batch.column(at).to_pylist()]
            yield batch.set_column(at, "text", pa.array(texts, pa.string()))

    redacted = docs.mapInArrow(redact, docs.schema)
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return redacted
