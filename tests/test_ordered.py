"""The bucketed ordered helpers equal a brute-force evaluation, including a key
that holds most of the rows and buckets that are empty for some keys."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tests.seed import seed_tables
from wattline.operators import sequences
from wattline.operators.analytics import rolling_7day_device
from wattline.operators.ownership import owned_events
from wattline.operators.sequences import next_row, running_max_before, running_sum, with_bucket


def random_rows(seed: int, n: int = 600):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = 1 if rng.random() < 0.6 else rng.randint(2, 12)
        rows.append((key, rng.randint(0, 5000), rng.choice([None] + list(range(100)))))
    return rows


def test_next_row_matches_brute_force(spark):
    rows = random_rows(1)
    # Order (pos, id) is unique per key, as (created_at, eid) is for distinct events.
    rows = [(k, p, v, i) for i, (k, p, v) in enumerate(rows)]
    df = spark.createDataFrame(rows, "k long, pos long, v long, id long")
    # Twenty ranges make the busy key span many buckets.
    got = next_row(with_bucket(df, "k", "pos", 20), "k", ["pos", "id"],
                   ["v", "pos"])
    got = {r["id"]: (r["next_v"], r["next_pos"]) for r in got.collect()}
    expected = {}
    for key in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[3]))
        for a, b in zip(ordered, ordered[1:] + [None]):
            expected[a[3]] = (b[2], b[1]) if b else (None, None)
    assert got == expected


def test_next_row_drops_exact_repeats(spark):
    rows = [(1, 5, 1, 10), (1, 5, 1, 10), (1, 7, 2, 11), (2, 1, 3, 12)]
    df = spark.createDataFrame(rows, "k long, pos long, v long, id long")
    got = next_row(with_bucket(df, "k", "pos", 4), "k", ["pos", "id"], ["v"],
                   dedupe=True)
    assert sorted((r["id"], r["next_v"]) for r in got.collect()) == [(10, 2), (11, None), (12, None)]


def test_stray_dates_do_not_fill_a_bucket(spark):
    """A busy key whose first and last rows lie decades away from the others."""
    rows = [(1, 0), (1, 2_000_000_000)] + [(1, 1_700_000_000 + p) for p in range(3000)] + [(2, 5)]
    buckets = (with_bucket(spark.createDataFrame(rows, "k long, pos long"), "k", "pos", 10)
               .groupBy("_bucket").count().collect())
    assert len(buckets) >= 9 and max(r["count"] for r in buckets) < 1000


def test_running_max_matches_brute_force(spark):
    rows = random_rows(2)
    df = spark.createDataFrame(rows, "k long, pos long, v long")
    got = running_max_before(with_bucket(df, "k", "pos", 20),
                             "k", "pos", "v", "m")
    got = sorted((r["k"], r["pos"], r["v"], r["m"]) for r in got.collect())
    expected = []
    for k, p, v in rows:
        earlier = [w for kk, pp, w in rows if kk == k and pp < p and w is not None]
        expected.append((k, p, v, max(earlier) if earlier else None))
    assert got == sorted(expected)


def test_running_sum_crosses_buckets(spark):
    rows = [(k, p, (p * 7 + k) % 5 - 2) for k, n in ((1, 300), (2, 10)) for p in range(n)]
    got = running_sum(with_bucket(spark.createDataFrame(rows, "k long, pos long, v long"),
                                  "k", "pos", 12), "k", "pos", "v", "s").collect()
    assert {(r["k"], r["pos"]): r["s"] for r in got} == {
        (k, p): sum(v for kk, pp, v in rows if kk == k and pp <= p) for k, p, _ in rows}


def test_rank_within_matches_brute_force(spark):
    import random as _random

    from wattline.operators.sequences import rank_within
    rng = _random.Random(4)
    rows = [(1 if rng.random() < 0.7 else rng.randint(2, 6), rng.randint(0, 40), i)
            for i in range(400)]
    df = spark.createDataFrame(rows, "g long, v long, id long")
    for descending in (False, True):
        got = rank_within(df, "g", "v", descending=descending, size_out="n", partitions=6)
        got = {r["id"]: (r["rank"], r["n"]) for r in got.collect()}
        for g, v, i in rows:
            peers = [w for gg, w, _ in rows if gg == g]
            beaten = sum(1 for w in peers if (w > v if descending else w < v))
            assert got[i] == (1 + beaten, len(peers))


def test_many_rows_are_ordered_by_more_tasks(spark, monkeypatch):
    """The session's number of partitions does not bound how finely a large table is dealt out."""
    monkeypatch.setattr(sequences, "TASK_ROWS", 50)
    df = spark.range(1000).select((F.col("id") % 3).alias("k"), F.col("id").alias("pos"))
    bucketed = with_bucket(df, "k", "pos")
    assert bucketed.select("_bucket").distinct().count() == 20
    got = next_row(bucketed, "k", ["pos"], ["pos"])
    assert "hashpartitioning(k" in (plan := got._jdf.queryExecution().executedPlan().toString())
    assert ", 20), REPARTITION_BY_NUM" in plan
    assert got.where("next_pos = pos + 3").count() == 997


def test_events_are_not_sorted_to_find_their_owners(spark):
    plan = owned_events(seed_tables(spark))._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert "ShuffledHashJoin" in joins[0]


def test_daily_sums_are_dealt_out_by_readings(spark, monkeypatch):
    monkeypatch.setattr(sequences, "TASK_ROWS", 1)
    plan = rolling_7day_device(seed_tables(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count(", 18), REPARTITION_BY_NUM") == 2
    assert "Exchange hashpartitioning(dev_id" in plan and plan.count("HashAggregate") == 2
