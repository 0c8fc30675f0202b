"""A quality classifier: support vectors on naive Bayes features."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wattline.llm.labelled import Calibration, calibrate
from wattline.llm.memory import make_room

# Hashed n-grams: as many as fit 2**N_GRAM_BITS slots.
N_GRAM_BITS = 20
REMEMBERED_WORDS = 500_000

LETTERS = ((re.compile(r"[^\W\d_]*[a-zß-ÿ][^\W\d_]*"), "a"), (re.compile(r"[^\W\d_a]+"), "A"),
           (re.compile(r"\d+"), "0"))


def word_form(word: str) -> int:
    """A number for how a word is written: letters, capitals, digits, and its signs as they are."""
    for pattern, mark in LETTERS:
        word = pattern.sub(mark, word)
    return zlib.crc32(word.encode("utf-8", "surrogatepass"))


class NGrams:
    """Distinct n-grams of texts, as sorted slot numbers.

    Counted are single words in lower case, and runs of one to three word forms.
    A word that repeats the word before it has a form of its own.
    """

    def __init__(self):
        self.known: dict[str, int] = {}

    def _number(self, word: str) -> int:
        if len(self.known) >= REMEMBERED_WORDS:
            self.known.clear()
        number = word_form(word) << 32 | zlib.crc32(word.lower().encode("utf-8", "surrogatepass"))
        self.known[word] = number
        return number

    def __call__(self, text: str) -> np.ndarray:
        words = text.split()
        if not words:
            return np.array([], "i8")
        known = self.known
        numbers = np.array([known.get(w) or self._number(w) for w in words], "u8")
        forms, names = numbers >> np.uint64(32), numbers & np.uint64(2**32 - 1)
        forms[1:][names[1:] == names[:-1]] = 1
        runs, grams = forms, [names * np.uint64(0x9E3779B97F4A7C15), forms * np.uint64(0xC2B2AE3D27D4EB4F)]
        for n in (2, 3):
            if len(words) < n:
                break
            runs = runs[:-1] * np.uint64(0x100000001B3) + forms[n - 1:]
            grams.append(runs * np.uint64(0xC2B2AE3D27D4EB4F))
        return np.unique(np.concatenate(grams) >> np.uint64(64 - N_GRAM_BITS)).astype("i8")


@dataclass
class QualityModel:
    """Weights of n-gram slots, and the calibration of their sum."""

    weights: np.ndarray
    bias: float
    calibration: Calibration

    def score(self, slots: np.ndarray) -> float:
        norm = np.sqrt(max(len(slots), 1))
        return self.calibration(self.bias + float(self.weights[slots].sum()) / norm)


def fit_hinge(rows: list[np.ndarray], ratios: np.ndarray, labels: np.ndarray, cost: np.ndarray,
              rounds: int = 12) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear hinge-loss model, by dual coordinate descent.

    Row i has the features ``ratios[rows[i]]`` over the root of their number, and
    a constant 1.  Each step solves the dual problem for one row's multiplier,
    which lies between 0 and the row's cost.
    """
    weights, bias = np.zeros(len(ratios)), 0.0
    signs, multipliers = np.where(labels, 1.0, -1.0), np.zeros(len(rows))
    features = [ratios[r] / np.sqrt(max(len(r), 1)) for r in rows]
    squares = np.array([f @ f + 1 for f in features])
    random = np.random.default_rng(1)
    for _ in range(rounds):
        for i in random.permutation(len(rows)):
            margin = signs[i] * (weights[rows[i]] @ features[i] + bias)
            new = min(max(multipliers[i] + (1 - margin) / squares[i], 0.0), cost[i])
            step = (new - multipliers[i]) * signs[i]
            if step:
                multipliers[i] = new
                weights[rows[i]] += step * features[i]
                bias += step
    return weights, bias


def train_quality(texts: list[str], labels: np.ndarray) -> QualityModel:
    """A model of good texts (label 1) against poor ones.

    Each n-gram's indicator is scaled by the log ratio of its smoothed share in
    good and in poor texts; the hinge-loss model is fitted on that.  Classes have
    equal total cost.  Without both labels every text scores the share of good
    ones, or 1 if there are no labels at all.
    """
    n_grams = NGrams()
    rows = [n_grams(t) for t in texts]
    good = labels.astype(bool)
    if good.all() or not good.any():
        share = float(good.mean()) if len(good) else 1.0
        return QualityModel(np.zeros(2**N_GRAM_BITS), 0.0, Calibration(0.0, 0.0, share))
    counts = np.stack([np.bincount(np.concatenate([rows[i] for i in np.flatnonzero(good == side)]),
                                   minlength=2**N_GRAM_BITS) for side in (True, False)]) + 1.0
    ratios = np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())
    ratios[counts.sum(0) < 5] = 0
    cost = np.where(good, 0.5 / good.mean(), 0.5 / (1 - good.mean()))

    def fitted(chosen: np.ndarray) -> tuple[np.ndarray, float]:
        return fit_hinge([rows[i] for i in chosen], ratios, good[chosen], cost[chosen])

    def margins(chosen: np.ndarray, weights: np.ndarray, bias: float) -> list[float]:
        return [bias + float(weights[rows[i]] @ ratios[rows[i]]) / np.sqrt(max(len(rows[i]), 1))
                for i in chosen]

    weights, bias = fitted(np.arange(len(rows)))
    # Margins of rows that the weights have not seen set the calibration.
    folds = np.arange(len(rows)) % 3
    unseen = np.zeros(len(rows))
    for fold in range(3):
        unseen[folds == fold] = margins(np.flatnonzero(folds == fold),
                                        *fitted(np.flatnonzero(folds != fold)))
    return QualityModel(weights * ratios, bias, calibrate(unseen, good))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score): how likely each whole text is good, from 0 to 1.

    NULL and empty texts are scored by the model's bias; NULL doc_ids and repeated
    rows are kept; other columns are ignored; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make_room("quality")
        n_grams = NGrams()
        for batch in batches:
            scores = [shared.value.score(n_grams(t.as_py() or "")) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(scores, pa.float64())],
                                  ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id bigint, score double")


def keep_good(docs: DataFrame, model: QualityModel, threshold: float) -> DataFrame:
    """The rows of ``docs``, all columns, whose texts score ``threshold`` or more.

    NULL texts count as empty, repeated rows stay or go together, and an empty table gives
    no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make_room("quality")
        n_grams = NGrams()
        for batch in batches:
            yield batch.filter(pa.array([
                shared.value.score(n_grams(t.as_py() or "")) >= threshold
                for t in batch.column("text")], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
