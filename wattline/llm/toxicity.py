"""A toxicity classifier: a bidirectional gated recurrent network with attention."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from wattline.llm.labelled import Calibration, calibrate
from wattline.llm.memory import make_room

# Words of a window; the next window begins half a window later.
WINDOW = 32
HIDDEN = 8
# Words whose inputs a worker remembers, and words scored at once.
REMEMBERED_WORDS = 250_000
BATCH_WORDS = 100_000

EDGES = re.compile(r"^\W+|\W+$")
# Words within a joined word, as in "one-two.three".
JOINED = re.compile(r"[^\W_]+(?:['’][^\W_]+)*")
# Characters of a piece whose n-grams are read, and their sizes.
PIECE = 16
SIZES = range(3, 7)
# Multiplier of the n-gram hashes, and pieces hashed at once.
FACTOR = np.uint64(0x9E3779B97F4A7C15)
BATCH_PIECES = 10_000
# Numbers in the learned vector of a word or n-gram.
WIDTH = 2
# Inputs of a piece: the vector of all of it, the highest of each size's n-grams, and the mean.
INPUTS = WIDTH * (len(SIZES) + 2)


def pieces_of(word: str) -> list[str]:
    """A word without the punctuation around it, then the words joined in it and its
    overlapping cuts, so that the n-grams of a word of any length are all read."""
    word = word.lower()
    if len(word) <= PIECE and word.isalnum():
        return [word]
    word = EDGES.sub("", word)
    cuts = [word[i:i + PIECE] for i in range(0, len(word) - PIECE // 2, PIECE // 2)]
    return list(dict.fromkeys([word, *JOINED.findall(word), *cuts]))


def hash_parts(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each piece's parts, and how many there are of each kind.

    The parts are the piece itself, then its character n-grams by size, its ends marked.
    A piece that is cut further has no n-grams of its own.  The hash 0 stands for a size
    without n-grams, and for the empty piece.
    """
    marked = [f"^{p}$" if len(p) <= PIECE else "" for p in pieces]
    signs = np.array(marked, f"U{PIECE + 2}").view("u4").reshape(len(marked), -1).astype("u8")
    lengths = np.array([len(m) for m in marked])[:, None]
    hashes = [np.array([[xxhash.xxh64_intdigest(p) if p else 0] for p in pieces], "u8")]
    present = [np.ones((len(pieces), 1), bool)]
    rolled = signs
    for size in range(2, SIZES.stop):
        rolled = rolled[:, :-1] * FACTOR + signs[:, size - 1:]
        if size in SIZES:
            inside = np.arange(rolled.shape[1]) <= lengths - size
            hashes.append(np.where(inside, rolled, np.uint64(0)))
            inside[:, 0] = True
            present.append(inside)
    sizes = np.stack([p.sum(1) for p in present], 1).ravel()
    return np.concatenate(hashes, 1)[np.concatenate(present, 1)], sizes


@dataclass
class Vectors:
    """The learned vectors of words and character n-grams by ascending hash; row 0, whose
    hash is 0, is for unknown ones."""

    hashes: np.ndarray
    table: np.ndarray

    def rows(self, hashes: np.ndarray) -> np.ndarray:
        found = np.searchsorted(self.hashes, hashes, "right") - 1
        return np.where(self.hashes[found] == hashes, found, 0)


class Pool:
    """Joins the vectors of each piece's parts into the inputs of the piece."""

    def __init__(self, rows: np.ndarray, sizes: np.ndarray):
        self.rows, self.sizes = rows, sizes
        self.starts = np.cumsum(sizes) - sizes
        self.first = self.starts[::len(SIZES) + 1]
        self.counts = sizes.reshape(-1, len(SIZES) + 1).sum(1)

    def rows_of(self, pieces: np.ndarray) -> np.ndarray:
        """The rows of the chosen pieces, one piece after the other."""
        counts = self.counts[pieces]
        moved = self.first[pieces] - np.cumsum(counts) + counts
        return self.rows[moved.repeat(counts) + np.arange(counts.sum())]

    def some(self, pieces: np.ndarray) -> Pool:
        """The pool of the chosen pieces alone."""
        return Pool(self.rows_of(pieces), self.sizes.reshape(-1, len(SIZES) + 1)[pieces].ravel())

    def inputs(self, vectors: np.ndarray) -> np.ndarray:
        """Inputs of each piece from the vectors of ``rows``."""
        highest = np.maximum.reduceat(vectors, self.starts)
        mean = (np.add.reduceat(vectors, self.first) - vectors[self.first]) / (self.counts[:, None] - 1)
        return np.concatenate([highest.reshape(len(self.first), -1), mean], 1).astype(vectors.dtype)

    def gradient(self, vectors: np.ndarray, error: np.ndarray) -> np.ndarray:
        """The gradient of each of ``rows`` from that of the inputs."""
        highest = np.maximum.reduceat(vectors, self.starts).repeat(self.sizes, 0)
        to_highest = error[:, :-WIDTH].reshape(-1, WIDTH).repeat(self.sizes, 0)
        to_mean = (error[:, -WIDTH:] / (self.counts[:, None] - 1)).repeat(self.counts, 0)
        to_mean[self.first] = 0
        return np.where(vectors == highest, to_highest, 0) + to_mean


class Words:
    """Numbers the pieces of words.  Number 0 fills the windows of texts shorter than one."""

    def __init__(self) -> None:
        self.known: dict[str, int] = {}
        self.pieces: dict[str, int] = {"": 0}
        # A word of several pieces, or of none, has a negative number, which leads to theirs.
        self.several: list[list[int]] = [[]]
        self.new = [""]

    def _number(self, piece: str) -> int:
        number = self.pieces.get(piece)
        if number is None:
            number = self.pieces[piece] = len(self.pieces)
            self.new.append(piece)
        return number

    def _add(self, word: str) -> int:
        numbers = [self._number(p) for p in pieces_of(word) if p]
        if len(numbers) == 1:
            self.known[word] = numbers[0]
        else:
            self.known[word] = -len(self.several)
            self.several.append(numbers)
        return self.known[word]

    def numbers(self, text: str) -> np.ndarray:
        known = self.known
        found = [known.get(w) or self._add(w) for w in text.split()]
        if found and min(found) < 0:
            found = [n for f in found for n in (self.several[-f] if f < 0 else (f,))]
        return np.array(found, "i4")

    def take_new(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Hashed parts of the pieces numbered since the last call, in order."""
        new, self.new = self.new, []
        for i in range(0, len(new), BATCH_PIECES):
            yield hash_parts(new[i:i + BATCH_PIECES])


def windows(numbers: np.ndarray) -> np.ndarray:
    """All overlapping windows of a text, the last one ending with it; one at least."""
    if len(numbers) <= WINDOW:
        return np.pad(numbers, (0, WINDOW - len(numbers)))[None]
    starts = np.arange(0, len(numbers) - WINDOW, WINDOW // 2)
    starts = np.append(starts, len(numbers) - WINDOW)
    return numbers[starts[:, None] + np.arange(WINDOW)]


class Evidence:
    """How strongly each piece and n-gram marks toxic texts, counted in labelled ones.

    That is the log ratio of the part's odds to the average odds, from which the learned
    vectors start.  Parts in fewer than ``least`` texts have no vector; ``weight`` average
    texts are added to each count.  The texts are counted in folds, so that a fold can be
    left out.
    """

    def __init__(self, texts: list[np.ndarray], words: Words, labels: np.ndarray, folds: int = 3,
                 least: int = 3):
        hashes, sizes = map(np.concatenate, zip(*words.take_new()))
        hashes, rows = np.unique(hashes, return_inverse=True)
        pool = Pool(rows, sizes)
        counts = np.zeros((folds, 2, len(hashes)), "i4")
        for i, (numbers, toxic) in enumerate(zip(texts, labels)):
            # A part that is named several times here still counts once.
            counts[i % folds, 0 if toxic else 1, pool.rows_of(np.unique(numbers))] += 1
        often = counts.sum((0, 1)) >= least
        often[0] = True
        self.hashes, self.counts = hashes[often], counts[..., often]
        self.pool = Pool(np.where(often, np.cumsum(often) - 1, 0)[rows], sizes)
        self.share = float(labels.mean())

    def without(self, fold: int | None, weight: float = 2.0) -> np.ndarray:
        """The evidence of each part from all folds but one, or from all; row 0 is no part."""
        toxic, clean = self.counts.sum(0) - (0 if fold is None else self.counts[fold])
        odds = (toxic + weight * self.share) / (clean + weight * (1 - self.share))
        found = np.log(odds * (1 - self.share) / self.share).astype("f4")
        found[0] = 0
        return found


def _sums(rows: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """The sums of all values of each row."""
    return np.stack([np.bincount(rows, column, count) for column in values.T], 1).astype("f4")


class Shown:
    """Windows to learn from, and the vectors that are learned with the network.

    A window belongs to a fold and sees each vector as its start without that fold, plus
    what was learned, which all folds share.
    """

    def __init__(self, windows: list[np.ndarray], labels: list[int], folds: list[int],
                 pool: Pool, starts: np.ndarray, learned: np.ndarray):
        numbers = np.stack(windows, 1)
        self.real, self.labels = numbers > 0, np.array(labels, "f4")
        self.pool, self.starts, self.learned = pool, starts, learned
        self.places = numbers.astype("i8") * len(starts) + folds

    def batch(self, chosen: np.ndarray) -> tuple[np.ndarray, Callable[[np.ndarray, float], None]]:
        """The inputs of the chosen windows, and how to learn from the inputs' gradient."""
        seen, places = np.unique(self.places[:, chosen], return_inverse=True)
        pieces, folds = np.divmod(seen, len(self.starts))
        pool = self.pool.some(pieces)
        vectors = self.learned[pool.rows]
        vectors[:, 0] += self.starts[folds.repeat(pool.counts), pool.rows]

        def learn(gradient: np.ndarray, rate: float) -> None:
            error = _sums(places.ravel(), gradient.swapaxes(1, 2).reshape(-1, INPUTS), len(seen))
            self.learned -= rate * _sums(pool.rows, pool.gradient(vectors, error), len(self.learned))
            self.learned[0] = 0

        return pool.inputs(vectors)[places.reshape(-1, len(chosen))].swapaxes(1, 2), learn


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Network:
    """Word inputs, a gated recurrent unit in each direction, attention, and a logit.

    At each word, an update gate z and a reset gate r blend the state h with a
    candidate c: h' = z h + (1 - z) c.  The states of both directions are
    averaged by a softmax attention over the words, and weighed into one logit.
    Inputs and states have the axes (word, unit, window).
    """

    def __init__(self, seed: int = 1):
        random = np.random.default_rng(seed)

        def normal(*shape: int) -> np.ndarray:
            return (random.normal(size=shape) / np.sqrt(shape[-1])).astype("f4")

        self.values = {
            "attention": np.zeros(2 * HIDDEN, "f4"), "out": normal(2 * HIDDEN),
            "bias": np.zeros(1, "f4")}
        for side in ("ahead", "back"):
            self.values |= {f"{side}_in": normal(3 * HIDDEN, INPUTS),
                            f"{side}_state": normal(3 * HIDDEN, HIDDEN),
                            f"{side}_bias": np.zeros((3 * HIDDEN, 1), "f4")}

    def _run(self, side: str, x: np.ndarray, keep: list | None) -> np.ndarray:
        """States after each word."""
        gates = self.values[f"{side}_in"] @ x + self.values[f"{side}_bias"]
        weights = self.values[f"{side}_state"]
        state = np.zeros((HIDDEN, x.shape[2]), "f4")
        states = np.empty((len(x), *state.shape), "f4")
        for t in range(len(x)) if side == "ahead" else reversed(range(len(x))):
            before = weights @ state
            both = _sigmoid(gates[t, :2 * HIDDEN] + before[:2 * HIDDEN])
            z, r = both[:HIDDEN], both[HIDDEN:]
            c = np.tanh(gates[t, 2 * HIDDEN:] + r * before[2 * HIDDEN:])
            if keep is not None:
                keep.append((t, state, z, r, c, before[2 * HIDDEN:]))
            state = c + z * (state - c)
            states[t] = state
        return states

    def _attend(self, states: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        heed = np.where(real, self.values["attention"] @ states, np.float32(-1e9))
        heed = np.exp(heed - heed.max(0))
        heed /= heed.sum(0)
        return heed, (heed[:, None] * states).sum(0)

    def logits(self, x: np.ndarray, real: np.ndarray) -> np.ndarray:
        """A logit for each window; ``real`` (word, window) tells which words are."""
        states = np.concatenate([self._run(s, x, None) for s in ("ahead", "back")], 1)
        return self.values["out"] @ self._attend(states, real)[1] + self.values["bias"]

    def highest(self, texts: list[np.ndarray], inputs: np.ndarray) -> np.ndarray:
        """The highest logit of each text's windows, given the inputs of all pieces."""
        numbers, logits = np.concatenate(texts).T, []
        for i in range(0, numbers.shape[1], BATCH_WORDS // WINDOW):
            part = numbers[:, i:i + BATCH_WORDS // WINDOW]
            logits.append(self.logits(inputs[part].swapaxes(1, 2), part > 0))
        starts = np.cumsum([0, *map(len, texts[:-1])])
        return np.clip(np.maximum.reduceat(np.concatenate(logits), starts), -8, 8)

    def gradients(self, x: np.ndarray, real: np.ndarray, labels: np.ndarray
                  ) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss over windows, by backpropagation through time:
        of all values, and of the inputs."""
        v, grads = self.values, {}
        kept: dict[str, list] = {"ahead": [], "back": []}
        states = np.concatenate([self._run(s, x, kept[s]) for s in kept], 1)
        heed, pooled = self._attend(states, real)
        error = (_sigmoid(v["out"] @ pooled + v["bias"]) - labels) / len(labels)
        grads["out"], grads["bias"] = pooled @ error, error.sum(keepdims=True)
        to_pooled = v["out"][:, None] * error
        to_heed = heed * ((states * to_pooled).sum(1) - (pooled * to_pooled).sum(0))
        grads["attention"] = np.einsum("tb,thb->h", to_heed, states)
        to_states = heed[:, None] * to_pooled + to_heed[:, None] * v["attention"][:, None]
        for i, side in enumerate(kept):
            weights, to_weights = v[f"{side}_state"], np.zeros_like(v[f"{side}_state"])
            to_gates = np.zeros((len(x), 3 * HIDDEN, x.shape[2]), "f4")
            later = np.zeros((HIDDEN, x.shape[2]), "f4")
            for t, state, z, r, c, before in reversed(kept[side]):
                later = later + to_states[t, i * HIDDEN:(i + 1) * HIDDEN]
                to_c = later * (1 - z) * (1 - c * c)
                gate = np.concatenate([later * (state - c) * z * (1 - z),
                                       to_c * before * r * (1 - r), to_c])
                to_gates[t] = gate
                gate = np.concatenate([gate[:2 * HIDDEN], to_c * r])
                to_weights += gate @ state.T
                later = later * z + weights.T @ gate
            grads[f"{side}_state"] = to_weights
            grads[f"{side}_in"] = np.tensordot(to_gates, x, ((0, 2), (0, 2)))
            grads["inputs"] = grads.get("inputs", 0) + v[f"{side}_in"].T @ to_gates
            grads[f"{side}_bias"] = to_gates.sum((0, 2))[:, None]
        return grads

    def fit(self, shown: Shown, steps: int, rate: float = 0.015, vector_rate: float = 1.0,
            batch: int = 256) -> None:
        """Fits all values, and the vectors of words and n-grams, on random batches of windows:
        the values with Adam steps, the vectors, most of which a batch lacks, with plain ones."""
        random = np.random.default_rng(2)
        means = {k: np.zeros_like(a) for k, a in self.values.items()}
        squares = {k: np.zeros_like(a) for k, a in self.values.items()}
        for step in range(1, steps + 1):
            part = random.integers(len(shown.labels), size=min(batch, len(shown.labels)))
            x, learn = shown.batch(part)
            grads = self.gradients(x, shown.real[:, part], shown.labels[part])
            learn(grads.pop("inputs"), vector_rate)
            for k, g in grads.items():
                means[k] += 0.1 * (g - means[k])
                squares[k] += 0.001 * (g * g - squares[k])
                self.values[k] -= (rate * means[k] / (1 - 0.9**step)
                                   / (np.sqrt(squares[k] / (1 - 0.999**step)) + 1e-8))


@dataclass
class ToxicityModel:
    """A fitted network with its vectors; a text is as toxic as its worst window."""

    vectors: Vectors
    network: Network | None
    calibration: Calibration


class Scorer:
    """Scores texts, and remembers the inputs of the pieces it has seen."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.reset()

    def reset(self) -> None:
        self.words, self.inputs = Words(), np.zeros((0, INPUTS), "f4")

    def scores(self, texts: Iterable[str]) -> Iterator[float]:
        """The likelihood of each text being toxic, from all its overlapping windows."""
        if self.model.network is None:
            yield from (self.model.calibration.constant for _ in texts)
            return
        group, size = [], 0
        for text in texts:
            group.append(windows(self.words.numbers(text)))
            size += group[-1].size
            if size >= BATCH_WORDS or len(self.words.pieces) > REMEMBERED_WORDS:
                yield from self._score(group)
                group, size = [], 0
                if len(self.words.pieces) > REMEMBERED_WORDS:
                    self.reset()
        if group:
            yield from self._score(group)

    def _score(self, group: list[np.ndarray]) -> Iterator[float]:
        vectors, new = self.model.vectors, [self.inputs]
        for hashes, sizes in self.words.take_new():
            pool = Pool(vectors.rows(hashes), sizes)
            new.append(pool.inputs(vectors.table[pool.rows]))
        self.inputs = np.concatenate(new) if len(new) > 1 else self.inputs
        return map(self.model.calibration, self.model.network.highest(group, self.inputs))


def train_toxicity(texts: list[str], labels: np.ndarray, steps: int = 200, folds: int = 3
                   ) -> ToxicityModel:
    """A model of toxic texts (label 1).

    A toxic text is rarely toxic all through, so the network learns from the two
    windows of each text that hold the strongest evidence, toxic or not, and from
    a random one of each clean text.  Equal texts count once.  Without both
    labels every text scores the share of toxic ones, or 0 if there are no labels.
    """
    random = np.random.default_rng(3)
    chosen = random.permutation(sorted({t: i for i, t in reversed(list(enumerate(texts)))}.values()))
    texts, labels = [texts[i] for i in chosen], labels[chosen.astype(int)]
    if not len(labels) or labels.all() or not labels.any():
        share = float(labels.mean()) if len(labels) else 0.0
        return ToxicityModel(Vectors(np.zeros(1, "u8"), np.zeros((1, WIDTH), "f4")), None,
                             Calibration(0, 0, share))
    words = Words()
    numbered = [words.numbers(text) for text in texts]
    evidence = Evidence(numbered, words, labels, folds)
    pool, found = evidence.pool, [windows(numbers) for numbers in numbered]
    learned = (0.1 * random.normal(size=(len(evidence.hashes), WIDTH))).astype("f4")
    learned[0] = learned[:, 0] = 0

    def table(fold: int | None) -> np.ndarray:
        return learned + np.stack([evidence.without(fold), np.zeros(len(learned), "f4")], 1)

    # Each fold is shown with the evidence of the others, as an unseen text would be.
    strongest = [pool.inputs(table(fold)[pool.rows])[:, ::WIDTH].max(1) for fold in range(folds)]
    shown, targets, sides = [], [], []
    for i, toxic in enumerate(labels):
        strength = strongest[i % folds][found[i]].max(1)
        picked = {int(i) for i in np.argsort(-strength, kind="stable")[:2]}
        if toxic:
            picked = {i for i in picked if strength[i] >= 0.7 * strength.max()}
        else:
            picked.add(int(random.integers(len(found[i]))))
        shown += [found[i][j] for j in sorted(picked)]
        targets += [toxic] * len(picked)
        sides += [i % folds] * len(picked)
    network = Network()
    starts = np.stack([evidence.without(fold) for fold in range(folds)])
    network.fit(Shown(shown, targets, sides, pool, starts, learned), steps)
    margins = np.zeros(len(texts))
    for fold in range(min(folds, len(texts))):
        margins[fold::folds] = network.highest(found[fold::folds], pool.inputs(table(fold)[pool.rows]))
    return ToxicityModel(Vectors(evidence.hashes, table(None)), network,
                         calibrate(margins, labels.astype(bool)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score): how likely each whole text is toxic, from 0 to 1.

    NULL and empty texts are scored as an empty window; NULL doc_ids and repeated
    rows are kept; other columns are ignored; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make_room("toxicity")
        scorer = Scorer(shared.value)
        for batch in batches:
            scores = list(scorer.scores(t.as_py() or "" for t in batch.column(1)))
            yield pa.record_batch([batch.column(0), pa.array(scores, pa.float64())],
                                  ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id bigint, score double")


def keep_clean(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """The rows of ``docs``, all columns, whose texts score below ``threshold``.

    NULL texts count as empty, repeated rows stay or go together, and an empty table gives
    no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make_room("toxicity")
        scorer = Scorer(shared.value)
        for batch in batches:
            texts = (t.as_py() or "" for t in batch.column("text"))
            yield batch.filter(pa.array([s < threshold for s in scorer.scores(texts)],
                                        pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
