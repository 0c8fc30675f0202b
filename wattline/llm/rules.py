"""Quality rules over document statistics, learned as gradient-boosted trees."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"
REPEATED_RUN = 8

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_distinct_words", "n_echoes", "n_capitals", "n_marks")

# What the trees see, and whether more of it may only lower the score (-1) or go either way (0).
FEATURES = {"log_words": 0, "word_length": 0, "symbols": -1, "dup_lines": -1, "repeat_words": -1,
            "distinct_words": 0, "echoes": -1, "capitals": 0, "marks": 0}

_CAPITALS = string.ascii_uppercase.encode()


def repeated_words(words: list[bytes], run: int = REPEATED_RUN) -> int:
    """Words that lie in a run of ``run`` words found twice or more, the first time included."""
    if len(words) <= run:
        return 0
    hashes = np.fromiter(map(hash, words), "i8", len(words)).view("u8")
    windows = np.zeros(len(words) - run + 1, "u8")
    for i in range(run):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + len(windows)]
    order = np.argsort(windows)
    same = windows[order][1:] == windows[order][:-1]
    if not same.any():
        return 0
    covered = np.zeros(len(words) + 1, "i8")
    repeated = np.zeros(len(windows), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    starts = np.flatnonzero(repeated)
    covered[starts] += 1
    np.subtract.at(covered, starts + run, 1)
    return int((np.cumsum(covered)[:-1] > 0).sum())


def count_text(text: str) -> tuple[int, ...]:
    """The COUNTS of one text.

    Words are runs without ASCII white space, word_chars their code points.
    n_dup_lines counts lines with a word that equal an earlier line, and n_echoes
    words that equal the word before them.
    """
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return (len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), len(lines), len(set(words)),
            sum(map(bytes.__eq__, words, words[1:])),
            len(raw) - len(raw.translate(None, _CAPITALS)), sum(map(text.count, ".,!?")))


def features(counts: np.ndarray) -> np.ndarray:
    """FEATURES of documents from their COUNTS, one row each."""
    n = dict(zip(COUNTS, counts.T.astype("f8")))
    words, chars = np.maximum(n["n_words"], 1), np.maximum(n["word_chars"], 1)
    return np.stack([np.log1p(n["n_words"]), n["word_chars"] / words, n["n_symbols"] / words,
                     n["n_dup_lines"] / np.maximum(n["n_lines"], 1), n["n_repeat_words"] / words,
                     n["n_distinct_words"] / words, n["n_echoes"] / words,
                     n["n_capitals"] / chars, n["n_marks"] / words], 1)


@dataclass
class BoostedTrees:
    """Complete binary trees in flat arrays, one row per tree.

    Node i asks whether its feature exceeds its limit and leads to node 2i + 1
    (no) or 2i + 2 (yes); the nodes of the last level hold the values.
    """

    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The likelihood of label 1 for each row, all rows and trees level by level."""
        node = np.zeros((len(rows), len(self.feature)), "i8")
        trees, inner = np.arange(len(self.feature)), self.feature.shape[1]
        while len(self.feature) and node[0:1].size and node[0, 0] < inner:
            above = rows[np.arange(len(rows))[:, None], self.feature[trees, node]] > self.limit[trees, node]
            node = 2 * node + 1 + above
        total = self.base + self.value[trees, node - inner].sum(1) if len(trees) else self.base
        return 1 / (1 + np.exp(-np.clip(total, -30, 30))) * np.ones(len(rows))


def _best_split(bins: np.ndarray, slope: np.ndarray, bend: np.ndarray, limits: int,
                signs: np.ndarray, low: float, high: float, least: float
                ) -> tuple[float, int, int, float, float]:
    """(gain, feature, bin, value below, value above) of a node's best allowed split."""
    best = (0.0, 0, limits, 0.0, 0.0)
    total_slope, total_bend = slope.sum(), bend.sum()
    for f, sign in enumerate(signs):
        below_slope = np.cumsum(np.bincount(bins[:, f], slope, limits + 1))[:-1]
        below_bend = np.cumsum(np.bincount(bins[:, f], bend, limits + 1))[:-1]
        above_slope, above_bend = total_slope - below_slope, total_bend - below_bend
        below = np.clip(-below_slope / (below_bend + 1), low, high)
        above = np.clip(-above_slope / (above_bend + 1), low, high)
        gain = (-(below * below_slope + above * above_slope)
                - (below**2 * (below_bend + 1) + above**2 * (above_bend + 1)) / 2
                - total_slope**2 / (total_bend + 1) / 2)
        gain[(below_bend < least) | (above_bend < least) | (sign * (above - below) < 0)] = 0
        if (i := int(gain.argmax())) >= 0 and gain[i] > best[0] + 1e-9:
            best = (float(gain[i]), f, i, float(below[i]), float(above[i]))
    return best


def fit_trees(rows: np.ndarray, labels: np.ndarray, signs: np.ndarray, trees: int = 60,
              depth: int = 3, rate: float = 0.2, bins: int = 32) -> BoostedTrees:
    """Boosted trees for the log loss, with both labels weighing the same.

    ``signs`` constrains features: with 1 (or -1) the score never falls (rises)
    as the feature grows.  A split that breaks this is not taken, and its two
    sides are kept apart further down by the middle of their values.  Without
    both labels every row scores the share of label 1, or 1 if there are no rows.
    """
    positive = labels.astype(bool)
    empty = np.zeros((0, 2**depth - 1))
    if positive.all() or not positive.any():
        share = np.clip(positive.mean() if len(positive) else 1.0, 1e-9, 1 - 1e-9)
        return BoostedTrees(empty.astype("i8"), empty, np.zeros((0, 2**depth)),
                            float(np.log(share / (1 - share))))
    edges = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(e, column, "left") for e, column in zip(edges.T, rows.T)], 1)
    weights = np.where(positive, 0.5 / positive.mean(), 0.5 / (1 - positive.mean()))
    margin = np.zeros(len(rows))
    built = []
    for _ in range(trees):
        likely = 1 / (1 + np.exp(-margin))
        slope, bend = weights * (likely - positive), weights * likely * (1 - likely)
        asked, limit = np.zeros(2**depth - 1, "i8"), np.full(2**depth - 1, np.inf)
        value = np.zeros(2**depth)
        nodes = {0: (np.arange(len(rows)), 0.0, -np.inf, np.inf)}
        for node in range(2**depth - 1):
            own, current, low, high = nodes.pop(node)
            gain, f, cut, below, above = _best_split(
                binned[own], slope[own], bend[own], bins - 1, signs, low, high, 1.0)
            if gain <= 0:
                nodes[2 * node + 1] = own, current, low, high
                nodes[2 * node + 2] = own[:0], current, low, high
                continue
            asked[node], limit[node] = f, edges[cut, f]
            over, middle = binned[own, f] > cut, (below + above) / 2
            bounds = {1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle)),
                      0: ((low, high), (low, high))}[int(signs[f])]
            nodes[2 * node + 1] = own[~over], below, *bounds[0]
            nodes[2 * node + 2] = own[over], above, *bounds[1]
        for node, (own, current, _, _) in nodes.items():
            value[node - len(asked)] = rate * current
            margin[own] += rate * current
        built.append((asked, limit, value))
    return BoostedTrees(*map(np.stack, zip(*built)), 0.0)


def train_rules(texts: list[str], labels: np.ndarray) -> BoostedTrees:
    """Trees that tell good texts (label 1) from poor ones by their statistics."""
    counts = np.array([count_text(t) for t in texts], "i8").reshape(-1, len(COUNTS))
    return fit_trees(features(counts), labels, np.array(list(FEATURES.values())))


def apply_rules(docs: DataFrame, model: BoostedTrees, threshold: float = 0.3) -> DataFrame:
    """(doc_id, the COUNTS, base_failed, score, kept) of every whole text.

    A text fails the base rules with fewer than 20 words, or with over 30 % of
    its words in repeated runs.  Others are kept if the model scores them at
    ``threshold`` or more.  NULL and empty texts have no words; NULL doc_ids and
    repeated rows are kept; other columns are ignored; an empty table gives no
    rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.array([count_text(t.as_py() or "") for t in batch.column(1)], "i8")
            counts = counts.reshape(-1, len(COUNTS))
            words, repeated = counts[:, 0], counts[:, COUNTS.index("n_repeat_words")]
            failed = (words < 20) | (100 * repeated > 30 * words)
            scores = shared.value.score(features(counts))
            yield pa.record_batch(
                [batch.column(0), *map(pa.array, counts.T.copy()), pa.array(failed),
                 pa.array(scores), pa.array(~failed & (scores >= threshold))],
                ["doc_id", *COUNTS, "base_failed", "score", "kept"])

    return docs.select("doc_id", "text").mapInArrow(
        judge, f"doc_id bigint, {', '.join(f'{c} bigint' for c in COUNTS)}, "
               "base_failed boolean, score double, kept boolean")
