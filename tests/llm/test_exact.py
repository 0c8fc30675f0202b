"""Equal texts against plain grouping, on rows made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from wattline.llm import exact

DOCS = "doc_id bigint, text string, digest string, row int, keep_id int"


@pytest.mark.parametrize("most_places", [2**28, 64])
def test_groups_equal_plain_grouping(spark, monkeypatch, most_places):
    # With 64 places every text is suspected, as in a table far larger than the filter.
    monkeypatch.setattr(exact, "MOST_PLACES", most_places)
    rng = random.Random(1)
    rows = [(i, rng.choice(["one  text", "one\ttext", f"text {rng.randint(0, 900)}", f" {i}", None, ""]))
            for i in rng.sample(range(2**62, 2**62 + 10**6), 2000)]
    got = {r[0]: tuple(r)[1:] for r in exact.exact_duplicates(
        spark.createDataFrame([(*r, "d", 1, 2) for r in rows], DOCS)).collect()}
    groups = {}
    for doc, text in rows:
        groups.setdefault(re.sub("[\x20\x09-\x0D]+", " ", text or ""), []).append(doc)
    assert got == {doc: (min(docs), len(docs), doc == min(docs), hashlib.sha256(text.encode()).hexdigest())
                   for text, docs in groups.items() for doc in docs}


def test_filter_suspects_all_repeats_and_few_others(spark):
    from pyspark.sql import functions as F
    rows = spark.range(20000).select(F.unhex(F.sha2(F.when(F.col("id") < 50, 1).otherwise(F.col("id"))
                                                    .cast("string"), 256)).alias("digest"), "id")
    marked = exact.possibly_repeated(rows, 2**19)
    assert marked.where("id < 50 and not suspect").count() == 0
    assert marked.where("suspect").count() < 1000


def test_repeated_rows_and_missing_ids(spark):
    rows = [(5, "a"), (5, "a"), (None, "a"), (None, "b"), (None, "b"), (7, "a" * 10**6)]
    got = exact.exact_duplicates(spark.createDataFrame([(*r, "d", 1, 2) for r in rows], DOCS)).collect()
    found = sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in got), key=str)
    assert found == sorted([(5, 5, 3, True), (5, 5, 3, False), (None, 5, 3, False), (None, None, 2, True),
                            (None, None, 2, False), (7, 7, 1, True)], key=str)
    assert exact.exact_duplicates(spark.createDataFrame([], DOCS)).count() == 0
