"""Conversation repairs and prefix trees on small made-up conversations."""

from __future__ import annotations

import random

import pytest

from wattline.llm import repair, trie

TURNS = "conv_id bigint, turn bigint, role string, text string, audit string"


def plainly(symbols):
    """All ways turn by turn, with their letters: the least (cost, letters)."""
    ways = {"": (0, "")}

    def spread(ways):
        for _ in range(2):
            for last, (cost, audit) in list(ways.items()):
                role = "a" if last == "u" else "u"
                ways[role] = min(ways.get(role, (10**9, "")), (cost + 2, audit + "I"))
        return ways

    for symbol in symbols:
        after = {}
        for last, (cost, audit) in spread(ways).items():
            steps = [(last, 3, "D")]
            if symbol != "x":
                extra = symbol in "SUA+"
                steps.append(("a" if last == "u" else "u", 2 + extra, "R"))
                if symbol.lower() in {"": "su", "s": "u", "u": "a", "a": "u"}[last]:
                    steps.append((symbol.lower(), int(extra), "K"))
            for state, price, letter in steps:
                after[state] = min(after.get(state, (10**9, "")), (cost + price, audit + letter))
        ways = after
    ways = spread(ways)
    return min(ways[last] for last in ("", "a") if last in ways)


def test_runs_equal_single_turns():
    rng = random.Random(5)
    for _ in range(300):
        runs = [(rng.choice("suaSUA-+x"), rng.choice([1, 1, 1, 2, 3, 7, 20])) for _ in range(rng.randint(0, 6))]
        symbols = "".join(s * n for s, n in runs)
        assert repair.cheapest_edits(tuple(runs)) == plainly(symbols), symbols


def test_repaired_turns(spark):
    rows = [(1, 2, "assistant", "Yes.", "x"), (1, 0, "system", "Be kind.", "x"), (1, 1, "user", "Is it?", "x"),
            (2, 0, "assistant", "Hello.", None), (2, 0, "assistant", "Hello.", None), (2, None, None, None, None),
            (3, 0, "user", " \n", None), (None, 0, "user", "Lost.", None)]
    turns = spark.createDataFrame(rows, TURNS)
    more = spark.createDataFrame([(1,), (4,), (None,)], "conv_id bigint")
    plans = repair.plan_repairs(turns, more)
    assert sorted(map(tuple, plans.collect())) == [
        (1, 0, 0, 0, 0, 0, 0, "KKK"), (2, 0, 1, 1, 0, 2, 8, "DIKD"),
        (3, 0, 1, 0, 0, 0, 3, "D"), (4, 0, 0, 0, 0, 0, 0, "")]
    got = repair.repair_turns(turns, plans).collect()
    assert sorted(map(tuple, got), key=str) == [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Is it?"), (1, 2, "assistant", "Yes."),
        (2, 0, "user", ""), (2, 1, "assistant", "Hello."), (3, None, None, None), (4, None, None, None)]
    assert repair.plan_repairs(turns.limit(0)).count() == 0


@pytest.mark.parametrize("shard", [1, 3, 1024])
def test_trie_does_not_depend_on_shards(spark, monkeypatch, shard):
    monkeypatch.setattr(trie, "SHARD", shard)
    rng = random.Random(2)
    convs = {c: tuple(rng.choice("ab") for _ in range(rng.choice([0, 1, 2, 5, 9]))) for c in range(60)}
    turns = spark.createDataFrame([(c, i, "user", f"{t} word", None) for c, ts in convs.items()
                                   for i, t in enumerate(ts)], TURNS)
    nodes = trie.conversation_trie(turns, spark.createDataFrame([(c,) for c in convs], "conv_id bigint"))
    got = {(r.conv_id, r.depth): r for r in nodes.collect()}
    begins = {}
    for c, ts in convs.items():
        for d in range(len(ts) + 1):
            begins.setdefault(ts[:d], []).append(c)
    assert len(got) == len(begins)
    for path, members in begins.items():
        row = got[min(members), len(path)]
        below = [p for p in begins if p[:len(path)] == path]
        assert row.n_convs == len(members)
        assert row.n_leaves == sum(not any(q[:-1] == p for q in begins if q) for p in below)
        assert row.saved_tokens == sum(2 * (len(begins[p]) - 1) for p in below if p)


def test_trie_of_odd_rows(spark):
    rows = [(1, None, None, None, "x"), (1, None, None, None, "x"), (2, 5, "", "", "y"), (None, 1, "user", "b", "z")]
    nodes = trie.conversation_trie(spark.createDataFrame(rows, TURNS))
    assert sorted((r.depth, r.conv_id, r.n_convs, r.n_children) for r in nodes.collect()) == [
        (0, 1, 2, 1), (1, 1, 2, 1), (2, 1, 1, 0)]
    assert trie.conversation_trie(spark.createDataFrame([], TURNS)).count() == 0
