"""Misspelled addresses are found among many others.  All addresses are made up."""

from __future__ import annotations

import random

from tests.seed import rows_of, seed_tables
from wattline.operators.addresses import similar_addresses


def place(lid, unit, address, zcode=30301):
    return lid, 1, unit, address, zcode, None, None, None, None


def test_planted_misspellings(spark):
    rng = random.Random(4)
    streets = ["Harbour Walk", "Mill Lane", "Old Chapel Road", "Ridgeway Crescent", "Zephyr Close"]
    rows = [place(i, f"Unit {rng.choice('ABCDEFGH')}", f"{rng.randint(100, 999)} {rng.choice(streets)}",
                  rng.randint(10000, 99999)) for i in range(300)]
    rows += [place(1000, "Unit Q", "4711 Juniper Boulevard"), place(1001, "unit  q", " 4711 Junipr BOULEVARD "),
             place(1002, "Unit Q", "4712 Juniper Boulevard"), place(1003, "UNIT Q", "4711 Juniper\tBoulevard"),
             place(1004, None, "4711 Juniper Boulevard"), place(1005, "Unit Q", "4711 Juniper Boulevard", None)]
    got = similar_addresses(seed_tables(spark, service_locations=rows))
    pairs = {(a, b): (s, same) for a, b, s, same in rows_of(got) if a >= 1000}
    assert {pair: same for pair, (_, same) in pairs.items()} == {
        (1000, 1001): True, (1000, 1002): False, (1000, 1003): True,
        (1001, 1003): True, (1002, 1003): False}
    assert pairs[1000, 1003][0] == 1.0 and pairs[1000, 1001][0] < 1

    def grams(row):
        text = " ".join(f"{row[2]}, {row[3]}, {row[4]}".lower().split())
        return {text[i:i + 3] for i in range(len(text) - 2)}
    sets = [(r[0], grams(r)) for r in rows[:300]]
    expected = {(a, b) for a, x in sets for b, y in sets if a < b and 10 * len(x & y) >= 7 * len(x | y)}
    assert {(r.lid, r.similar_lid) for r in got.where("similar_lid < 1000").collect()} == expected


def test_no_text_with_its_trigrams_is_broadcast(spark, tmp_path):
    """Stored places are far smaller than their trigrams, which must not all reach one process."""
    rows = [place(i, f"Unit {i % 7}", f"{100 + i} Mill Lane", 10000 + i % 3) for i in range(60)]
    seed_tables(spark, service_locations=rows).service_locations.write.parquet(f"{tmp_path}/places")
    stored = seed_tables(spark).replace(service_locations=spark.read.parquet(f"{tmp_path}/places"))
    plan = similar_addresses(stored)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan
