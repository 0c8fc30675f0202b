"""Token ids of whole texts, with every word encoded once per worker."""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from struct import pack

from pyspark import SparkContext
from pyspark.broadcast import Broadcast

from wattline.llm.memory import kept

# A run of blanks with the word behind it.  Tokenizers that split at white space
# never join a word to the blanks after it, so these parts can be encoded alone.
WORD = re.compile(r"[ \n]*[^ \n]+|[ \n]+")

# Words remembered per worker: about 150 bytes each.
REMEMBERED_WORDS = 1_500_000


class WordMemory:
    """Encodes texts word by word and remembers the ids of each word.

    ``encode_many`` maps texts to lists of ids.  ``encode`` returns a text's
    ids as little-endian unsigned 32-bit integers, equal to encoding the text
    in one piece.  A text in which other white space touches a blank is
    encoded in one piece, because there the split could change its tokens.
    """

    def __init__(self, encode_many: Callable[[list[str]], list[list[int]]],
                 most: int = REMEMBERED_WORDS):
        self.encode_many = encode_many
        self.most = most
        # False marks a word that may not be encoded alone.
        self.known: dict[str, bytes | bool] = {}

    def encode(self, text: str) -> bytes:
        words = WORD.findall(text)
        found = list(map(self.known.get, words))
        new = list({word for word, ids in zip(words, found) if ids is None})
        if new:
            if len(self.known) + len(new) > self.most:
                self.known.clear()
            for word, ids in zip(new, self.encode_many(new)):
                bare = word.strip(" \n")
                self.known[word] = pack(f"<{len(ids)}I", *ids) if bare == bare.strip() else False
            found = [self.known[word] if ids is None else ids for word, ids in zip(words, found)]
        try:
            return b"".join(found)
        except TypeError:
            ids = self.encode_many([text])[0]
            return pack(f"<{len(ids)}I", *ids)


def byte_letters() -> list[str]:
    """The letter by which byte-level vocabularies write each byte.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


# A Latin word, with the blank before it and the marks behind it (ASCII, no apostrophe).
LATIN_WORD = re.compile(r"([ \n]?)([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]{0,8})")


class LibraryWords:
    """Encodes lists of words with a tokenizer of the tokenizers library.

    Splitting and normalizing takes the library longer than the merges.  A Latin
    word needs neither: it is one unit, and so are the marks behind it, so both go
    straight to the library's model.  This is done only if sample words come out
    as from the whole tokenizer; all other words take the whole way.
    """

    SAMPLES = [" Straße", "Été", " token,", "Ÿ", " ANYWAY!!", "a.", "\nñandú?%"]

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.letters = dict(enumerate(byte_letters()))
        self.lower = self._whole(["Word"]) == self._whole(["word"])
        self.blank = self._whole([" word"]) != self._whole(["word"])
        self.marks: dict[str, list[int]] = {"": []}
        self.latin = self._direct(self.SAMPLES) == self._whole(self.SAMPLES)

    def _whole(self, words: list[str]) -> list[list[int]]:
        encoded = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [e.ids for e in encoded]

    def _unit(self, text: str) -> list[int]:
        letters = text.encode().decode("latin-1").translate(self.letters)
        return [t.id for t in self.tokenizer.model.tokenize(letters)]

    def _direct(self, words: list[str]) -> list[list[int]]:
        found, others = [], []
        for word in words:
            if match := LATIN_WORD.fullmatch(word):
                blank, name, marks = match.groups()
                if self.lower:
                    name = name.lower()
                if marks not in self.marks:
                    self.marks[marks] = self._unit(marks)
                if not self.blank:
                    found.append(self._unit(name) + self.marks[marks])
                elif blank == "\n":
                    found.append(self._unit(blank) + self._unit(name) + self.marks[marks])
                else:
                    found.append(self._unit(blank + name) + self.marks[marks])
            else:
                found.append(None)
                others.append(word)
        rest = iter(self._whole(others) if others else [])
        return [next(rest) if ids is None else ids for ids in found]

    def __call__(self, words: list[str]) -> list[list[int]]:
        return self._direct(words) if self.latin else self._whole(words)


def library_encoder(definition: Broadcast) -> WordMemory:
    """The worker's encoder for a tokenizer definition (JSON text), made on first use."""

    def make() -> WordMemory:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return WordMemory(LibraryWords(tokenizer))

    return kept("tokens", hash(definition.value), make)


def share_definition(path: str) -> Broadcast:
    """A tokenizer file of the driver's machine, sent once to each executor."""
    with open(path, encoding="utf-8") as file:
        return SparkContext.getOrCreate().broadcast(file.read())
