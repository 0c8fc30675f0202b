"""The jobs over a folder's tables, and the whole pipeline, on the small tables with odd rows."""

from __future__ import annotations

import os
import re
import zlib
from hashlib import sha256

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from wattline.llm import queries

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts(spark):
    rows = spark.read.parquet(f"{FOLDER}/documents.parquet").collect()
    assert len({r.doc_id for r in rows}) == len(rows)
    return {r.doc_id: r.text or "" for r in rows}


def by_doc(df):
    return {r.doc_id: r for r in df.collect()}


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_jobs_equal_the_library(spark, texts):
    tokenizer = Tokenizer.from_file(queries.tokenizer("byte_bpe_50k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    ids = {d: tokenizer.encode(t, add_special_tokens=False).ids for d, t in texts.items()}
    written, start = by_doc(queries.write_token_ids(spark, FOLDER)), 0
    for doc in sorted(ids):
        row = written[doc]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids[doc]) + 1, crc(ids[doc] + [0]))
        start += len(ids[doc]) + 1
    coded = by_doc(queries.encode_by_automaton(spark, FOLDER))
    for doc, found in ids.items():
        assert coded[doc].ids_sha256 == sha256(",".join(map(str, found)).encode()).hexdigest()
        text = tokenizer.decode(found, skip_special_tokens=False)
        assert coded[doc].decoded_sha256 == sha256(text.encode()).hexdigest()


def test_fingerprints_equal_a_plain_version(spark, texts):
    rows = by_doc(queries.group_near_duplicates(spark, FOLDER))
    prints = {}
    for doc, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[doc] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert rows[doc].fingerprint == f"{prints[doc]:016x}"
    # The smallest id of each group, spread over links until nothing changes.
    group, changed = {d: d for d in prints}, True
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    assert {d: r.component_id for d, r in rows.items()} == group


def test_statistics_and_plain_secrets(spark, texts):
    stats, found = (by_doc(job(spark, FOLDER)) for job in (queries.apply_quality_rules, queries.find_secrets))
    for doc, text in texts.items():
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = {w for w in windows if windows.count(w) > 1} if len(set(windows)) < len(windows) else set()
        repeated = {i + j for i, w in enumerate(windows) if w in often for j in range(8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        row = stats[doc]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (row.base_failed and row.kept)
        spans = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in re.finditer(
            r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text)
            if len(m[1]) >= 12]
        spans += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text)
                  if len(m[0]) >= 18]
        spans += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text)
                  if len(m[0]) >= 16]
        assert found[doc].base_sha256 == sha256(",".join(s for *_, s in sorted(spans)).encode()).hexdigest()


@pytest.mark.parametrize("job, folds, unseen, threshold", [
    (queries.score_quality, 5, 0, 0.3), (queries.score_toxicity, 3, 1, 0.7)])
def test_scores(spark, texts, job, folds, unseen, threshold):
    rows = by_doc(job(spark, FOLDER))
    assert rows.keys() == texts.keys()
    for doc, row in rows.items():
        assert row.held_out == (zlib.crc32(str(doc).encode()) % folds == unseen)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= threshold)


def test_pipeline(spark, texts):
    pieces = corpus_pipeline.run(spark, FOLDER).collect()
    kept = {p.doc_id for p in pieces}
    assert len(texts) / 4 < len(kept) < len(texts)
    for doc in kept:
        own = sorted((p.start, p.length) for p in pieces if p.doc_id == doc)
        assert own[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(own, own[1:]))
    assert max(p.offset + p.length for p in pieces) <= 2048
