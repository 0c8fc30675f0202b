"""Labelled texts for training, and calibrated scores."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(buckets: int) -> Column:
    """A row's fold, from 0: its doc_id's checksum by the number of folds."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % buckets


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int
                   ) -> tuple[list[str], np.ndarray]:
    """Texts and labels (0 or 1) of documents to train on, at most ``most`` of each label.

    They are those whose doc_ids hash lowest, the same in every run.  Rows without
    a label or doc_id are left out; a doc_id with both labels counts as 0.
    """
    by_hash = [F.xxhash64("doc_id"), F.col("doc_id")]
    known = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.min(label).alias("_label")))
    poor, good = [known.where(F.col("_label") == side).orderBy(*by_hash).limit(most)
                  for side in (0, 1)]
    chosen = poor.unionByName(good)
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .orderBy(*by_hash).toPandas())
    return rows.text.fillna("").tolist(), rows._label.to_numpy("i8")


@dataclass
class Calibration:
    """Turns a model's margin into the likelihood of label 1, were both labels as common."""

    slope: float
    shift: float
    constant: float | None = None

    def __call__(self, margin: float) -> float:
        if self.constant is not None:
            return self.constant
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -30, 30))))


def calibrate(margins: np.ndarray, labels: np.ndarray, rounds: int = 50) -> Calibration:
    """A logistic curve fitted to margins by Newton steps, with smoothed labels (Platt).

    Both labels weigh the same, however many rows they have.
    """
    positives, negatives = labels.sum(), (~labels).sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    weights = np.where(labels, 0.5 / positives, 0.5 / negatives) * len(labels)
    features = np.stack([margins, np.ones(len(labels))])
    curve = np.zeros(2)
    for _ in range(rounds):
        likely = 1 / (1 + np.exp(-np.clip(curve @ features, -30, 30)))
        slope = features @ (weights * (likely - targets)) + 1e-2 * curve
        bend = (features * (weights * likely * (1 - likely) + 1e-6)) @ features.T + 1e-2 * np.eye(2)
        step = np.clip(np.linalg.solve(bend, slope), -2, 2)
        curve -= step
        if np.abs(step).max() < 1e-6:
            break
    return Calibration(*map(float, curve))
