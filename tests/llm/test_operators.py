"""Every operator on small tables with odd rows, against plain versions of itself.

All texts, credentials and vectors are made up for the tests.
"""

from __future__ import annotations

import base64
import os
import random
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wattline.llm import (bpe, neighbours, packing, quality, rules, secrets, sharding, simhash,
                          token_files, toxicity)
from wattline.session import new_run_dir

BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

WORDS = ("river stone lamp Über café token's quiet 12 walk, under — forest!! then 漢字 "
         "meadow\n the of\tand é <|endoftext|>").split(" ")


def prose(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


TEXTS = [None, "", " \n ", prose(1, 30), prose(1, 30), prose(2, 4000), "one", "x" * 5000,
         *(prose(i, i % 90) for i in range(3, 40))]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows first: no text, no doc_id, a repeated row; columns with clashing names."""
    rows = [(i, t, "a", 1, 2) for i, t in enumerate(TEXTS)]
    rows += [(None, "no id", "b", None, 2), (3, TEXTS[3], "a", 1, 2)]
    schema = "doc_id bigint, text string, shard string, `start` int, tokens int"
    return spark.createDataFrame(rows, schema).repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def library_ids(path: str, text: str | None) -> list[int]:
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_packing_keeps_every_token_once(docs, empty):
    pieces = packing.pack(docs, WORD_BPE, capacity=256).toPandas()
    assert len(packing.pack(empty, WORD_BPE).collect()) == 0
    for doc_id in (0, 2, 5, 7, 12):
        own = pieces[pieces.doc_id == doc_id].sort_values("start")
        ids = library_ids(WORD_BPE, TEXTS[doc_id]) + [1]
        assert b"".join(own.tokens) == np.array(ids, "<u4").tobytes()
        assert list(own.start) == [0, *np.cumsum(own.length)[:-1]]
    placed = pieces.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert (placed.length.cumsum() - pieces.length == pieces.offset).all()
    assert placed.length.sum().max() <= 256
    assert pieces.length.sum() / (256 * len(placed)) > 0.9


def test_harmonic_classes_hold_a_fixed_count():
    packer = packing.HarmonicPacker(100)
    full = [s for i in range(30) for s in packer.add(i, bytes(4 * 33))]
    assert [len(s) for s in full] == [3] * 10 and not list(packer.finish())


def test_token_files_give_back_all_ids(spark, docs, empty):
    folder = new_run_dir(spark, "tokens")
    token_files.write_token_files(docs, BYTE_BPE, folder, partitions=4)
    rows = token_files.read_token_files(spark, folder).orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, *sorted([3, *range(len(TEXTS))])]
    start = 0
    for row in rows:
        text = "no id" if row.doc_id is None else TEXTS[row.doc_id]
        ids = library_ids(BYTE_BPE, text) + [0]
        assert (row.start, row.n_tokens, zlib.crc32(row.tokens)) == (start, len(ids), crc(ids))
        start += len(ids)
    folder = new_run_dir(spark, "tokens")
    token_files.write_token_files(empty, BYTE_BPE, folder)
    assert token_files.read_token_files(spark, folder).count() == 0


def test_shards_are_even_and_moves_limited(spark, docs, empty):
    rows = sharding.assign_shards(docs, 8).toPandas()
    assert len(rows) == docs.count() and "text" in rows
    counts = rows.groupby("shard").size()
    assert counts.max() - counts.min() <= 1
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in rows.groupby("shard"))
    assert sharding.assign_shards(empty, 8).count() == 0
    keys = spark.range(4000).withColumnRenamed("id", "doc_id")
    before, after = (sharding.assign_shards(keys, n, slack=0.1).toPandas()
                     .set_index("doc_id").shard for n in (8, 9))
    assert before.value_counts().max() <= np.ceil(500 * 1.1)
    assert (before != after[before.index]).mean() < 0.3


def test_near_duplicates_are_the_linked_groups(spark, docs, empty):
    base = prose(50, 400).split(" ")
    near = [(1000 + i, " ".join(base[:i] + ["changed"] + base[i + 1:])) for i in range(0, 60, 3)]
    table = docs.select("doc_id", "text").unionByName(
        spark.createDataFrame(near, "doc_id bigint, text string"))
    rows = [r for r in simhash.near_duplicates(table).collect() if r.doc_id is not None]
    prints = {r.doc_id: r.fingerprint % 2**64 for r in rows}
    group = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4 and group[b] < group[a]:
                    group[a], changed = group[b], True
    assert {r.doc_id: r.component_id for r in rows} == group
    assert prints[0] == prints[1] == prints[2] == 0 and group[2] == 0
    assert simhash.near_duplicates(empty).count() == 0
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert ids.count(3) == 1 and ids.count(None) == 1 and 4 not in ids


def test_close_fingerprints_share_a_block():
    masks = simhash.block_masks(4)
    random.seed(1)
    for _ in range(500):
        flipped = sum(1 << b for b in random.sample(range(64), 4))
        assert any(flipped & m % 2**64 == 0 for m in masks)


def test_automaton_encodes_as_the_library(docs, empty):
    encoded = bpe.encode(docs, BYTE_BPE)
    rows = bpe.decode(encoded, BYTE_BPE).collect()
    for row in rows:
        text = "no id" if row.doc_id is None else TEXTS[row.doc_id] or ""
        assert row.ids == library_ids(BYTE_BPE, text) and row.text == text
    assert len(rows) == docs.count() and bpe.encode(empty, BYTE_BPE).count() == 0


def test_merge_gadgets_leave_one_path():
    letters = {"a": 0, "b": 1, "aa": 2, "ab": 3, "aab": 4}
    automaton = bpe.TokenAutomaton(letters, [("a", "a"), ("a", "b"), ("a", "ab")])
    assert automaton.encode("aaab") == [2, 3]
    assert not automaton.arc(0, 2) and automaton.arc(2, 0)


def labelled(seed: int, n: int = 240) -> tuple[list[str], np.ndarray]:
    """Made-up texts; label 1 ends with a made-up rude word, or has few signs."""
    rng = random.Random(seed)
    plain = "river stone lamp quiet walk under forest then meadow the of and hill".split()
    texts, labels = [], []
    for i in range(n):
        words = rng.choices(plain, k=rng.randint(20, 120))
        if i % 3 == 0:
            words[rng.randrange(len(words))] = rng.choice(["grumbolt", "grumbolty", "snarfle"])
        texts.append(" ".join(words))
        labels.append(int(i % 3 == 0))
    return texts, np.array(labels)


def test_toxicity_on_held_out_texts(spark, docs, empty):
    model = toxicity.train_toxicity(*labelled(1), steps=80)
    texts, labels = labelled(2)
    scores = np.array(list(toxicity.Scorer(model).scores(texts)))
    assert ((scores >= 0.7) == labels).mean() > 0.95
    assert toxicity.score_toxicity(docs, model).where("score between 0 and 1").count() == docs.count()
    assert toxicity.keep_clean(empty, model, 0.7).columns == docs.columns
    unlearned = toxicity.train_toxicity([], np.array([], int))
    assert toxicity.keep_clean(docs, unlearned, 0.7).count() == docs.count()


def test_toxic_words_are_read_inside_joined_ones():
    model = toxicity.train_toxicity(*labelled(1), steps=80)
    plain = "river stone lamp quiet walk under forest then meadow hill " * 3
    # Made-up rude words, joined to others, and in a text without blanks.
    texts = [plain + "stone.Grumbolt!walk", plain + "quiet-snarfle-river " + plain,
             "-".join((plain + "snarfle " + plain).split()), plain + "stone.Lamp!walk",
             "-".join((plain + plain).split())]
    scores = list(toxicity.Scorer(model).scores(texts))
    assert [s >= 0.7 for s in scores] == [True, True, True, False, False]


def test_network_gradients():
    rng, network = np.random.default_rng(0), toxicity.Network()
    network.values = {k: v + rng.normal(size=v.shape) / 4 for k, v in network.values.items()}
    x, real, labels = rng.normal(size=(5, toxicity.INPUTS, 3)), np.ones((5, 3), bool), np.array([1.0, 0, 1])
    real[3:, 0] = False

    def loss() -> float:
        p = 1 / (1 + np.exp(-network.logits(x, real)))
        return float(-(labels * np.log(p) + (1 - labels) * np.log(1 - p)).mean())

    for name, gradient in network.gradients(x, real, labels).items():
        values = x if name == "inputs" else network.values[name]
        at = tuple(rng.integers(s) for s in gradient.shape)
        values[at] += 1e-3
        above = loss()
        values[at] -= 2e-3
        assert gradient[at] == pytest.approx((above - loss()) / 2e-3, abs=1e-4)
        values[at] += 1e-3


def test_gradients_of_word_and_ngram_vectors():
    rng = np.random.default_rng(1)
    hashes, sizes = toxicity.hash_parts(["river", "drive", "a-word-too-long-for-ngrams"])
    known = np.unique(np.append(hashes[[0, 1, 3, 7, 11]], np.uint64(0)))
    vectors = toxicity.Vectors(known, rng.normal(size=(len(known), toxicity.WIDTH)))
    pool, table = toxicity.Pool(vectors.rows(hashes), sizes), vectors.table
    assert set(pool.rows) == set(range(len(known)))
    error = rng.normal(size=(3, toxicity.INPUTS))
    gradient = pool.gradient(table[pool.rows], error)
    for row in range(1, len(known)):
        step = np.zeros_like(table)
        step[row, 1] = 1e-5
        above, below = (pool.inputs((table + s)[pool.rows]) for s in (step, -step))
        expected = ((above - below) * error).sum() / 2e-5
        assert gradient[pool.rows == row, 1].sum() == pytest.approx(expected, abs=1e-6)


def test_parts_are_words_and_their_ngrams():
    pieces = ["river", "drive", "", "ab", "Größe", "sixteen-letters!", "seventeen-letters"]
    names = []
    for piece in pieces:
        marked = f"^{piece}$" if len(piece) <= toxicity.PIECE else ""
        grams = [[marked[i:i + n] for i in range(len(marked) - n + 1)] for n in toxicity.SIZES]
        names += [[("word", piece) if piece else None], *(g or [None] for g in grams)]
    hashes, sizes = toxicity.hash_parts(pieces)
    assert sizes.tolist() == [len(group) for group in names]
    flat = [name for group in names for name in group]
    assert len(set(zip(flat, hashes.tolist()))) == len(set(flat)) == len(set(hashes.tolist()))
    assert all((name is None) == (value == 0) for name, value in zip(flat, hashes))


def graded(seed: int) -> tuple[list[str], np.ndarray]:
    texts, labels = labelled(seed)
    return [t if good else t.replace(" ", " | ") for t, good in zip(texts, labels)], labels


def test_quality_and_rules_on_held_out_texts(spark, docs, empty):
    texts, labels = graded(4)
    model = quality.train_quality(*graded(3))
    scores = np.array([model.score(quality.NGrams()(t)) for t in texts])
    assert ((scores >= 0.3) == labels).mean() > 0.95
    assert quality.score_quality(docs, model).where("score between 0 and 1").count() == docs.count()
    assert quality.keep_good(empty, model, 0.3).count() == 0
    trees = rules.train_rules(*graded(3))
    counts = np.array([rules.count_text(t) for t in texts])
    assert ((trees.score(rules.features(counts)) >= 0.3) == labels).mean() > 0.95
    assert rules.apply_rules(empty, trees).count() == 0
    unlearned = rules.train_rules([], np.array([], int))
    assert rules.apply_rules(docs, unlearned).where("kept = (not base_failed)").count() == docs.count()


def test_constrained_trees_never_rise():
    rng = np.random.default_rng(5)
    rows = rng.random((600, 2))
    labels = (np.sin(9 * rows[:, 0]) + rows[:, 1] + rng.normal(size=600) / 3 > 0.6).astype(int)
    trees = rules.fit_trees(rows, labels, np.array([-1, 0]))
    for other in (0.1, 0.5, 0.9):
        line = np.stack([np.linspace(0, 1, 200), np.full(200, other)], 1)
        assert (np.diff(trees.score(line)) <= 1e-12).all()


def test_repeated_words_are_counted_once():
    words = "a b c d e f g h i a b c d e f g h j".encode().split()
    runs = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    covered = {j for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1
               for j in range(i, i + 8)}
    assert rules.repeated_words(words) == len(covered) == 16


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(600, 16)).astype("f4")
    vectors[100:300] = vectors[7]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    rows += [(9000, None, 0), (9010, [0.0] * 16, 0), (9020, [float("nan")] * 16, 0), (9030, [], 0)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, node int")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 10 == 0).toPandas()
    exact, hits = vectors.astype("f8"), 0
    assert set(found["query_id"]) == set(range(0, 600, 10))
    for query, own in found.groupby("query_id"):
        distances = np.sqrt(((exact - exact[query])**2).sum(1))
        distances[query] = np.inf
        best = np.lexsort([np.arange(600), distances])[:10]
        own = own.sort_values("rank")
        assert np.allclose(own.score, distances[own.vec_id])
        hits += len(set(best) & set(own.vec_id))
        if 100 <= query < 300:
            assert list(own.vec_id) == list(best)
    assert hits / len(found) >= 0.9
    assert neighbours.nearest_neighbours(table.where("false"), F.lit(True)).count() == 0


def test_queries_visit_the_same_share_of_any_table():
    for blocks in (8, 9, 20, 64, 1000):
        visited = 2 * neighbours.blocks_beside(blocks, 0.1875) + 1
        assert 0.375 <= visited / blocks < 0.375 + 2 / blocks


def test_neighbours_in_a_crowd_of_near_copies(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(900, 16))
    vectors[:600] = vectors[0] + rng.normal(size=(600, 16)) * 1e-7
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)],
                                  "vec_id bigint, embedding array<double>")
    asks = (F.col("vec_id") < 600) & (F.col("vec_id") % 10 == 0)
    found = neighbours.nearest_neighbours(table, asks).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        distances = ((vectors - vectors[query])**2).sum(1)
        distances[query] = np.inf
        hits += len(set(np.argsort(distances)[:10]) & set(own.vec_id))
    assert len(found) == 600 and hits / len(found) >= 0.9


def test_repeated_rows_hide_no_equal_vector(spark):
    rows = [(1, [1.0, 2.0])] * 11 + [(2, [1.0, 2.0]), (3, [5.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") == 1).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(2, 0.0), (3, 17**0.5)]


def test_hilbert_curve_steps_to_neighbours():
    grid = np.stack(np.meshgrid(*[range(8)] * 3), -1).reshape(-1, 3)
    keys = neighbours.hilbert_keys(grid, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def url(text: str) -> str:
    return "".join(f"%{b:02X}" for b in text.encode())


@pytest.mark.parametrize("wrap, depth", [
    (lambda s: s, 0), (url, 1), (lambda s: base64.b64encode(s.encode()).decode(), 1),
    (lambda s: "".join(f"\\u{ord(c):04x}" for c in s), 1),
    (lambda s: base64.b64encode(zlib.compress(s.encode())).decode(), 1),
    (lambda s: url(base64.b64encode(s.encode()).decode()), 2)])
def test_wrapped_secrets_are_found_and_masked(wrap, depth):
    hidden = wrap("password=madeup-value-123")
    text = f"é before {hidden} after"
    spans = [s for s in secrets.scan_text(text) if s.kind == "assign"]
    assert [(s.start, s.end, s.depth) for s in spans] == [(9, 9 + len(hidden), depth)]
    assert secrets.redact_text(text, spans) == "é before [secret] after"


@pytest.mark.parametrize("hidden", [
    'token = "my%56alue-xyz-123', r'token = "my\u0056alue-xyz-123', 'tok%65n = "my\\x56alue-xyz-123'])
def test_secrets_escaped_in_part_are_masked_whole(hidden):
    # Made-up credentials; blanks part the name from the value.
    text = f'é 5%20 before {hidden}" after'
    assert secrets.redact_text(text, secrets.scan_text(text)) == 'é 5%20 before [secret]" after'


def packed(data: bytes) -> str:
    return base64.b64encode(zlib.compress(data)).decode()


def wrapped(text: str, width: int = 20) -> str:
    return "\n  ".join(text[i:i + width] for i in range(0, len(text), width))


# Made-up credentials in layers of encoding.
@pytest.mark.parametrize("hidden", [
    packed(b"some text, " * 2_000_000 + b"password=madeup-value-123"),
    base64.b64encode("\u00a0password=madeup-value-123".encode()).decode(),
    wrapped(packed(b"(password=madeup-value-123)")),
    wrapped(base64.b64encode(b"one, two, three, password=madeup-value-123, four").decode())])
def test_large_unprintable_and_wrapped_layers_are_read(hidden):
    text = f"Attached,\nfile\n{hidden}\nas promised."
    spans = secrets.scan_text(text)
    assert {(s.kind, s.depth) for s in spans} == {("assign", 1)}
    start, end = text.index(hidden), text.index(hidden) + len(hidden)
    assert any(start <= s.start < s.end <= end for s in spans)
    masked = secrets.redact_text(text, spans)
    assert masked.startswith("Attached,\nfile\n") and masked.endswith(" promised.")


def test_secret_scan_of_odd_rows(docs, empty):
    assert secrets.scan_secrets(docs).where("size(spans) = 0").count() == docs.count()
    assert secrets.redact_secrets(docs).exceptAll(docs).count() == 0
    assert secrets.scan_secrets(empty).count() == 0


@pytest.mark.parametrize("size", [2, 5, 9, 11, 30, 50, 200, 400])
def test_neighbours_in_small_tables(spark, size):
    vectors = np.random.default_rng(size).normal(size=(size, 6))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)],
                               "vec_id bigint, embedding array<double>").repartition(4)
    found = neighbours.nearest_neighbours(df, F.col("vec_id") % 3 == 0).collect()
    true = 0
    for query in range(0, size, 3):
        got = [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query]
        apart = np.linalg.norm(vectors - vectors[query], axis=1)
        apart[query] = np.inf
        best = np.argsort(apart)[:min(10, size - 1)].tolist()
        assert len(got) == len(best)
        assert got == best or size > 170
        true += len(set(got) & set(best)) / len(best)
    assert true >= 0.9 * len(range(0, size, 3))


def test_groups_of_documents_with_large_ids(spark):
    rows = [(2**63 - 1, prose(1, 60)), (2**63 - 2, prose(1, 60)), (2**62, prose(2, 60)), (-5, prose(3, 60)),
            (7, prose(4, 60)), (7, prose(5, 60)), (7, prose(5, 60))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    groups = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert groups == {(2**63 - 1, 2**63 - 2), (2**63 - 2, 2**63 - 2), (2**62, 2**62), (-5, -5), (7, 7)}
    # Two texts share doc_id 7, and both stay.
    kept = sorted(r.doc_id for r in simhash.keep_one_per_group(docs).collect())
    assert kept == [-5, 7, 7, 2**62, 2**63 - 2]


@pytest.mark.parametrize("escape", ["25", "5cx25", "5cu0025"])
def test_deeply_nested_escapes_end_soon(escape):
    # A made-up key whose first letter is escaped a great many times over.
    secret = "%" + escape * (2**20 // len(escape)) + "41KIA0123456789ABCDEF"
    begun = time.monotonic()
    spans = secrets.scan_text(f"see {secret} here")
    assert time.monotonic() - begun < 20
    assert ("access", 4, 4 + len(secret)) in {span[:3] for span in spans}
