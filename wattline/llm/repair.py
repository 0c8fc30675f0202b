"""Repairs the structure of conversations at the least cost.

A repaired conversation is empty, or has an optional system turn and then pairs of a
user and an assistant turn.  Each turn is kept, given another role or deleted, and
empty turns may be inserted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.llm.ordered import groups, record_batches

DELETE_COST, REROLE_COST, INSERT_COST, TRUNCATED_COST = 3, 2, 2, 1

# What a conversation has come to: nothing yet, or the role of its last turn.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
ENDS = (START, ASSISTANT)
# Where a turn of each role may stand, and the role that has to follow each state.
ALLOWED = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER},
           "a": {USER: ASSISTANT}}
FOLLOWING = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}

# A turn as the search sees it: 'x' if it must go, else its role's initial, in upper
# case if its text is truncated.  Roles that fit nowhere have the initial '-'.
FAULTY = "x"

# A way from one state to another: its cost and its choices, letters or pairs of ways.
Way = tuple[int, object]
Steps = list[list[Way | None]]

WHITE = " \t\n\v\f\r"


def letters(choices: object) -> str:
    """The choices of a way written out: Keep, Rerole, Delete and Insert by initial."""
    out, left = [], [choices]
    while left:
        part = left.pop()
        if isinstance(part, str):
            out.append(part)
        else:
            left += [part[1], part[0]]
    return "".join(out)


def _better(a: Way | None, b: Way | None) -> Way | None:
    """The cheaper way; of equal ones, the one whose letters come first in ASCII order.

    Ways of one cost over the same turns never begin with one another, because more
    letters are more insertions.  So the order of two parts decides that of the whole.
    """
    if a is None or b is None:
        return a or b
    if a[0] != b[0]:
        return min(a, b, key=lambda way: way[0])
    return min(a, b, key=lambda way: letters(way[1]))


def _row(before: list[Way | None], steps: Steps) -> list[Way | None]:
    """The best ways to each state: ``before`` and then one of ``steps``."""
    after: list[Way | None] = [None] * 4
    for way, onward in zip(before, steps):
        if way is not None:
            for state, step in enumerate(onward):
                if step is not None:
                    after[state] = _better(after[state], (way[0] + step[0], (way[1], step[1])))
    return after


def _product(a: Steps, b: Steps) -> Steps:
    return [_row(row, b) for row in a]


def _insertions() -> Steps:
    """No insertion, one or two; more would go round in a circle."""
    steps: Steps = [[None] * 4 for _ in STATES]
    for state in STATES:
        steps[state][state] = (0, "")
        once = FOLLOWING[state]
        steps[state][once] = _better(steps[state][once], (INSERT_COST, "I"))
        twice = FOLLOWING[once]
        steps[state][twice] = _better(steps[state][twice], (2 * INSERT_COST, "II"))
    return steps


INSERTIONS = _insertions()


@lru_cache(None)
def powers(symbol: str, doublings: int) -> Steps:
    """The best ways over 2 ** ``doublings`` equal turns, insertions before each included."""
    if doublings:
        half = powers(symbol, doublings - 1)
        return _product(half, half)
    steps: Steps = [[None] * 4 for _ in STATES]
    for state in STATES:
        steps[state][state] = (DELETE_COST, "D")
        if symbol != FAULTY:
            extra = TRUNCATED_COST if symbol.isupper() or symbol == "+" else 0
            steps[state][FOLLOWING[state]] = (REROLE_COST + extra, "R")
            kept = ALLOWED.get(symbol.lower(), {}).get(state)
            if kept is not None:
                steps[state][kept] = _better(steps[state][kept], (extra, "K"))
    return _product(INSERTIONS, steps)


def cheapest_edits(runs: tuple[tuple[str, int], ...]) -> tuple[int, str]:
    """The least cost of a repair and its edits; ties go to the first in ASCII order.

    ``runs`` are the turns' symbols with their numbers of repeats.  A run of n turns
    takes about log2(n) steps.
    """
    ways: list[Way | None] = [(0, ""), None, None, None]
    for symbol, length in runs:
        for doublings in range(length.bit_length()):
            if length >> doublings & 1:
                ways = _row(ways, powers(symbol, doublings))
    ways = _row(ways, INSERTIONS)
    best = None
    for state in ENDS:
        best = _better(best, ways[state])
    return best[0], letters(best[1])


_remembered = lru_cache(50_000)(cheapest_edits)


def _ordered(turns: DataFrame) -> DataFrame:
    """Turns with NULL roles and texts empty, and what orders those of one number."""
    turns = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    return turns.withColumn("opening", F.substring("text", 1, 32)).withColumn(
        "digest", F.unhex(F.sha2("text", 256)))


ORDER = ["turn", "role", "opening", "digest"]


def _symbol() -> Column:
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("-")
    return (F.when(F.col("fault").isin("blank", "duplicate"), FAULTY)
            .when(F.col("fault") == "truncated", F.translate(initial, "sua-", "SUA+"))
            .otherwise(initial))


def plan_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation and its cheapest repair.

    ``turns`` has conv_id, turn, role and text; turns are taken by their number, NULL
    first.  ``conversations`` may name further conv_ids, which have no turns.  Returns
    (conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit): missing numbers
    between the first and the last turn, turns by their first fault, neighbours whose
    roles do not follow one another, and the cost and edits of the repair.

    NULL roles and texts count as empty, rows without a conv_id are ignored, repeated
    rows are duplicates, and other columns play no part.  No conversation gives no row;
    one without turns has zeros and no edits.  A task reads a conversation turn by turn
    and keeps only its runs of equal symbols.
    """
    rows = _ordered(turns)
    rows = rows.select("conv_id", *ORDER,
                       F.substring(F.rtrim("text", F.lit(WHITE)), -1, 1).alias("last"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where(F.col("conv_id").isNotNull()).select("conv_id"),
                                allowMissingColumns=True)
    again = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    rows = (rows.repartition("conv_id").withColumn("times", F.row_number().over(again))
            .withColumn("fault", F.when(F.col("last") == "", "blank").when(F.col("times") > 1, "duplicate")
                        .when(~F.col("last").isin(".", "!", "?"), "truncated"))
            .sortWithinPartitions("conv_id", *ORDER, "times")
            .select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "fault",
                    F.when(F.col("role").isNotNull(), _symbol()).alias("symbol")))
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in counts),
                        ("audit", pa.string())])

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return record_batches((_plan(conv, members) for conv, members in groups(batches)), schema)

    return rows.mapInArrow(repair, "conv_id bigint, " + ", ".join(f"{c} bigint" for c in counts)
                           + ", audit string")


def _plan(conv: int, members: Iterator[tuple]) -> tuple:
    faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    first = last = before = None
    numbers = illegal = 0

    def symbols() -> Iterator[str]:
        nonlocal first, last, before, numbers, illegal
        for _, turn, initial, fault, symbol in members:
            if symbol is None:
                continue
            if turn is not None and turn != last:
                first, last, numbers = turn if first is None else first, turn, numbers + 1
            illegal += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
            if fault:
                faults[fault] += 1
            yield symbol

    runs = tuple((symbol, sum(1 for _ in run)) for symbol, run in groupby(symbols()))
    cost, audit = (_remembered if len(runs) <= 64 else cheapest_edits)(runs)
    gaps = 0 if first is None else last - first + 1 - numbers
    return conv, gaps, *faults.values(), illegal, cost, audit


def repair_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: (conv_id, position, role, text), positions from 0.

    ``plans`` come from ``plan_repairs`` over the same turns.  Each conversation lies in
    order in one task; one that has no turn left has one row, whose position, role and
    text are NULL.
    """
    rows = _ordered(turns).withColumn("audit", F.lit(None).cast("string")).unionByName(
        plans.select("conv_id", "audit"), allowMissingColumns=True)
    # The plan of a conversation comes before its turns.
    rows = (rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER)
            .select("conv_id", "audit", "role", "text"))
    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()),
                        ("text", pa.string())])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return record_batches((row for conv, members in groups(batches)
                               for row in _repaired(conv, members)), schema)

    return rows.mapInArrow(apply, "conv_id bigint, position bigint, role string, text string")


def _repaired(conv: int, members: Iterator[tuple]) -> Iterator[tuple]:
    state, position = START, 0
    for edit in next(members)[1]:
        role, text = ("", "") if edit == "I" else next(members)[2:]
        if edit == "D":
            continue
        if edit == "K":
            state = ALLOWED[role[:1]][state]
        else:
            state = FOLLOWING[state]
            role = ROLE_NAMES[state]
        yield conv, position, role, text
        position += 1
    if not position:
        yield conv, None, None, None
