"""Byte-pair encoding by an automaton over token arcs."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame

from wattline.llm.memory import kept
from wattline.llm.tokens import WordMemory, byte_letters, share_definition

# The word pattern of byte-level BPE tokenizers, with white space as Unicode defines it.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

# What a worker remembers, about 40 MB each: arcs, single words, and words with the marks
# around them.
REMEMBERED_ARCS = 500_000
REMEMBERED_WORDS = 150_000
REMEMBERED_PARTS = 300_000
# Texts encoded and decoded at once.
PASS_ROWS = 500


class TokenAutomaton:
    """The deterministic automaton whose paths are the token sequences of BPE.

    It begins as one state with an arc for every byte.  Each merge (u, v) -> w,
    in order, adds one gadget: the state that u leads to is copied without its
    arc v, u now leads to the copy, and wherever u could be followed by v there
    is an arc w to where v led.  At the end every word has exactly one path.

    All arcs of a token lead to one state, so a state is known by the token read
    last.  A copy is stored as what it inherits, not arc by arc: ``behind[t]``
    lists the tokens whose removed arcs bind the state that t leads to, each
    with the merge until which it was bound, and ``ahead[t]`` the tokens from
    which t's own arcs descend.  ``arc`` works out an arc from both, once.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self.vocabulary = vocabulary
        # The longest token by its first four letters; without an entry it has three at most.
        self.longest: dict[str, int] = {}
        for token in vocabulary:
            self.longest[token[:4]] = max(len(token), self.longest.get(token[:4], 3))
        self.removed: dict[tuple[int, int], int] = {}
        never = len(merges) + 1
        self.behind = {t: [(t, never)] for t in vocabulary.values()}
        self.ahead = {t: [(t, never)] for t in vocabulary.values()}
        for time, (left, right) in enumerate(merges):
            u, v, w = vocabulary[left], vocabulary[right], vocabulary[left + right]
            if (u, v) in self.removed:
                continue
            self.removed[u, v] = time
            self.behind[w] = [(w, never)] + [(t, min(time, end)) for t, end in self.behind[v]]
            self.ahead[w] = [(w, never)] + [(t, min(time, end)) for t, end in self.ahead[u]]
        # The transition table, filled as arcs are asked for: token read last -> next token.
        self.arcs: dict[int, dict[int, bool]] = {t: {} for t in vocabulary.values()}
        self.known_arcs = 0

    def arc(self, last: int, token: int) -> bool:
        """Whether ``token`` can follow ``last``."""
        known = self.arcs[last].get(token)
        if known is None:
            known = not any(
                (time := self.removed.get((u, v))) is not None and time < bound and time <= made
                for u, bound in self.behind[last] for v, made in self.ahead[token])
            if self.known_arcs >= REMEMBERED_ARCS:
                self.known_arcs = 0
                for following in self.arcs.values():
                    following.clear()
            self.known_arcs += 1
            self.arcs[last][token] = known
        return known

    def encode(self, word: str) -> list[int]:
        """The tokens on the path of a word written in byte letters.

        From each state the longest arcs are tried first.  At a dead end the last
        arc is taken back for a shorter one.  Only one path leads to each place in
        the word, so no place is entered twice.
        """
        tokens, longest, arcs, size = self.vocabulary.get, self.longest.get, self.arcs, len(word)
        path: list[int] = []
        starts: list[int] = []
        start, end = 0, min(size, longest(word[:4], 3))
        while start < size:
            token = tokens(word[start:end])
            if token is not None and (not path or arcs[path[-1]].get(token)
                                      or self.arc(path[-1], token)):
                path.append(token)
                starts.append(start)
                start, end = end, min(size, end + longest(word[end:end + 4], 3))
                continue
            end -= 1
            while end == start:
                path.pop()
                start, end = starts.pop(), start - 1
        return path


class BpeCodec:
    """Encodes texts with the automaton of a byte-level tokenizer and decodes ids."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m)
                  for m in model["model"]["merges"]]
        vocabulary = model["model"]["vocab"]
        self.automaton = TokenAutomaton(vocabulary, merges)
        self.letters = byte_letters()
        self.table = {b: letter for b, letter in enumerate(self.letters)}
        byte_of = {letter: b for b, letter in enumerate(self.letters)}
        self.special = {t["content"]: t["id"] for t in model.get("added_tokens", [])}
        labels = {i: bytes(byte_of[c] for c in t) for t, i in vocabulary.items()
                  if t not in self.special}
        labels |= {i: t.encode() for t, i in self.special.items()}
        self.labels = [labels.get(i, b"") for i in range(max(labels, default=-1) + 1)]
        self.marks = regex.compile("|".join(
            f"({regex.escape(t)})" for t in sorted(self.special, key=len, reverse=True)) or r"(?!)")
        self.memory = WordMemory(lambda texts: [self._encode(t) for t in texts], REMEMBERED_PARTS)
        self.encode_word = lru_cache(REMEMBERED_WORDS)(self._encode_word)

    def _encode_word(self, word: str) -> list[int]:
        return self.automaton.encode(word.encode().decode("latin-1").translate(self.table))

    def _encode(self, text: str) -> list[int]:
        ids: list[int] = []
        for part in self.marks.split(text) if self.special else [text]:
            if part in self.special:
                ids.append(self.special[part])
                continue
            for word in SPLIT.findall(part or ""):
                ids += self.encode_word(word)
        return ids

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(self.memory.encode(text), "<u4")

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.labels.__getitem__, ids)).decode("utf-8", "replace")


def _codec(definition: Broadcast) -> BpeCodec:
    """The worker's codec for a tokenizer definition, compiled on first use."""
    return kept("bpe", hash(definition.value), lambda: BpeCodec(definition.value))


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, ids): the token ids of every whole text, without end marks.

    ``tokenizer_file`` defines a byte-level BPE tokenizer.  NULL and empty texts
    have no ids; NULL doc_ids and repeated rows are kept; other columns are
    ignored; an empty table gives no rows.
    """
    definition = share_definition(tokenizer_file)

    def encode_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(definition)
        for batch in batches:
            ids = [codec.encode(t.as_py() or "") for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), _lists(ids)], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode_texts, "doc_id bigint, ids array<int>")


def _lists(ids: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, ids)]).astype("i4")
    return pa.ListArray.from_arrays(ends, np.concatenate(ids).astype("i4") if ids else np.array([], "i4"))


def encode_and_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, ids, text): ``decode`` of ``encode`` in one pass, which needs one automaton
    a worker instead of two.  Odd rows are treated as there."""
    definition = share_definition(tokenizer_file)

    def there_and_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(definition)
        for batch in batches:
            for i in range(0, len(batch), PASS_ROWS):
                part = batch.slice(i, PASS_ROWS)
                ids = [codec.encode(t.as_py() or "") for t in part.column(1)]
                texts = [codec.decode(found.tolist()) for found in ids]
                yield pa.record_batch([part.column(0), _lists(ids), pa.array(texts, pa.string())],
                                      ["doc_id", "ids", "text"])

    return docs.select("doc_id", "text").mapInArrow(
        there_and_back, "doc_id bigint, ids array<int>, text string")


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with ``text``, the texts that the ids stand for.

    Bytes that are not UTF-8 become U+FFFD.  A NULL list of ids gives the empty
    text.
    """
    definition = share_definition(tokenizer_file)

    def decode_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(definition)
        for batch in batches:
            texts = [codec.decode(ids.values.to_numpy().tolist() if ids.is_valid else [])
                     for ids in batch.column(1)]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                  ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(
        decode_ids, "doc_id bigint, ids array<int>, text string")
