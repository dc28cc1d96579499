"""Repair of conversations whose turns are missing, repeated, cut off or misattributed.

A sound conversation has an optional system turn, then user and assistant
turns in pairs.  The cheapest edits to one are a shortest path: row by row,
through four states that say which turn came last.  Hirschberg's method finds
it in linear space.  Costs from the front and from the back meet in the middle
of the conversation, the best crossing splits it, and each half is solved in
the same way.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourbook.llm.components import written
from hourbook.session import ship_package

WHITE_SPACE = " \t\n\v\f\r"
DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
TRUNCATED_COST = 3
# The states: nothing yet, or the role of the last turn.  A user turn may follow all but itself.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWING = (USER, USER, ASSISTANT, USER)
ROLES = "?sua"
# What a row is: its role (START for any other), and whether it is truncated or has to go.
TRUNCATED, UNUSABLE = 4, 8
KINDS = 12
_NEVER = 1 << 60
Step = tuple[int, str, str]


@functools.cache
def _step(kind: int, before: int, after: int) -> Step | None:
    """The cheapest edits that take in one row and lead from one state to the other: cost, edits, roles written."""
    found = []
    inserted, state, roles = 0, before, ""
    while inserted < 3:
        cost, letters = inserted * COSTS[INSERT], INSERT * inserted
        if state == after:
            found.append((cost + COSTS[DELETE], letters + DELETE, roles + "-"))
        if kind < UNUSABLE:
            cost += TRUNCATED_COST * (kind >= TRUNCATED)
            role = kind % TRUNCATED
            if role == after and role != START and (role == FOLLOWING[state] or (role, state) == (SYSTEM, START)):
                found.append((cost + COSTS[KEEP], letters + KEEP, roles + ROLES[role]))
            if FOLLOWING[state] == after:
                found.append((cost + COSTS[REROLE], letters + REROLE, roles + ROLES[after]))
        state = FOLLOWING[state]
        inserted, roles = inserted + 1, roles + ROLES[state]
    return min(found, default=None)


# Edits after the last row that complete a conversation, from each state.
ENDINGS = ((0, "", ""), (2 * COSTS[INSERT], 2 * INSERT, "ua"), (COSTS[INSERT], INSERT, "a"), (0, "", ""))


@functools.cache
def _steps(kind: int) -> list[tuple[int, int, int, str]]:
    steps = ((before, after, _step(kind, before, after)) for before in range(4) for after in range(4))
    return [(before, after, step[0], step[1]) for before, after, step in steps if step]


def _forward(kinds: bytes, start: int) -> tuple[list[int], list[int]]:
    """The cost of reaching each state over some rows, and the states' order by their least edits.

    Edits that take in the same rows and end in one of them never begin with
    one another, so the order decides between any continuations.
    """
    costs, order = [_NEVER] * 4, [0] * 4
    costs[start] = 0
    for kind in kinds:
        best: list[tuple] = [(_NEVER,)] * 4
        for before, after, cost, letters in _steps(kind):
            if costs[before] < _NEVER:
                best[after] = min(best[after], (costs[before] + cost, order[before], letters))
        costs = [x[0] for x in best]
        ranked = sorted(x[1:] for x in best if x[0] < _NEVER)
        order = [ranked.index(x[1:]) if x[0] < _NEVER else 4 for x in best]
    return costs, order


def _backward(kinds: bytes, end: int) -> list[int]:
    """The cost of getting from each state to ``end`` over some rows."""
    costs = [_NEVER] * 4
    costs[end] = 0
    for kind in reversed(kinds):
        found = [_NEVER] * 4
        for before, after, cost, _ in _steps(kind):
            found[before] = min(found[before], cost + costs[after])
        costs = found
    return costs


def cheapest_edits(kinds: bytes) -> tuple[int, str, str]:
    """The cost, the edits and the roles written for rows of these kinds; of equally cheap edits the least in ASCII."""
    costs, order = _forward(kinds, START)
    end = min(range(4), key=lambda x: (costs[x] + ENDINGS[x][0], order[x]))
    edits, roles = [], []
    parts = [(0, len(kinds), START, end)] if kinds else []
    while parts:
        first, last, start, stop = parts.pop()
        if last - first == 1:
            _, letters, written_roles = _step(kinds[first], start, stop)
            edits.append(letters)
            roles.append(written_roles)
            continue
        middle = (first + last) // 2
        reached, order = _forward(kinds[first:middle], start)
        left = _backward(kinds[middle:last], stop)
        crossing = min(range(4), key=lambda x: (reached[x] + left[x], order[x]))
        parts += [(middle, last, crossing, stop), (first, middle, start, crossing)]
    return costs[end] + ENDINGS[end][0], "".join(edits) + ENDINGS[end][1], "".join(roles) + ENDINGS[end][2]


_short_edits = functools.lru_cache(maxsize=50_000)(cheapest_edits)


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From sorted rows, the edits of every conversation; one byte per row is held."""
    current, kinds = None, bytearray()

    def planned(done: list[tuple[int, bytes]]) -> pa.RecordBatch:
        found = [(conv_id, *(_short_edits if len(x) <= 32 else cheapest_edits)(x)) for conv_id, x in done]
        columns = zip(*found, strict=True) if found else [[]] * 4
        types = [pa.int64(), pa.int64(), pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types, strict=True)], names=["conv_id", "cost", "audit", "roles"])

    for batch in batches:
        done = []
        for conv_id, kind in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if conv_id != current:
                if kinds:
                    done.append((current, bytes(kinds)))
                current, kinds = conv_id, bytearray()
            kinds.append(kind)
        yield planned(done)
    if kinds:
        yield planned([(current, bytes(kinds))])


def _fault(text: Column, copy: Column) -> Column:
    trimmed = F.rtrim(text, F.lit(WHITE_SPACE))
    return F.when(trimmed == "", "blank").when(copy > 1, "duplicate").when(~F.substring(trimmed, -1, 1).isin(".", "!", "?"), "truncated")


def repair_conversations(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repaired turns, and a report with one row per conversation.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other
    columns are ignored.  Rows are taken in the order of ``turn``, nulls
    first, then of role and text.  A null role or text counts as empty.  A
    row's role is told by its first letter: s, u or a.

    A row is blank, or else a duplicate of an earlier one in role and text, or
    else truncated, if no end of a sentence closes it.  Blank rows and
    duplicates are deleted.  Any row may be deleted or given the role that is
    due, and empty turns may be inserted, whatever is cheapest in all.

    Turns: ``conv_id``, ``step``, ``edit`` (D, I, K or R), ``turn``, ``role``,
    ``text``, deleted ones included; an inserted turn has a null ``turn``.
    Report: ``conv_id``, ``gaps`` (missing turn numbers), the faults
    ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbours whose
    roles can't follow one another), ``cost`` and ``audit``, the edits in
    order.  An empty table gives two empty ones.

    A conversation's rows pass through one task, sorted and as a stream.
    """
    spark = conversations.sparkSession
    ship_package(spark)
    role, text = (F.coalesce(x, F.lit("")).alias(x) for x in ("role", "text"))
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    rows = conversations.select("conv_id", "turn", role, text).withColumn("place", F.row_number().over(in_order).cast("bigint"))
    rows = rows.withColumn("copy", F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")))
    initial = F.substring("role", 1, 1)
    rows = rows.select("conv_id", "turn", "place", "role", "text", initial.alias("initial"), _fault(F.col("text"), F.col("copy")).alias("fault"))
    rows = written(spark, rows, "marked-turns")

    state = F.when(F.col("initial") == "s", SYSTEM).when(F.col("initial") == "u", USER).when(F.col("initial") == "a", ASSISTANT).otherwise(START)
    kind = F.when(F.col("fault").isin("blank", "duplicate"), UNUSABLE).when(F.col("fault") == "truncated", state + TRUNCATED).otherwise(state)
    kinds = rows.select("conv_id", "place", kind.alias("kind")).repartition("conv_id").sortWithinPartitions("conv_id", "place")
    plans = kinds.select("conv_id", "kind").mapInArrow(_plans, "conv_id bigint, cost bigint, audit string, roles string")
    plans = written(spark, plans, "edits")

    pair = F.concat(F.lag("initial").over(Window.partitionBy("conv_id").orderBy("place")), "initial")
    faults = rows.select("conv_id", "turn", "fault", (~pair.isin("su", "ua", "au")).alias("illegal"))
    turns_met = faults.groupBy("conv_id", "turn").agg(
        *(F.count_if(F.col("fault") == x).alias(x) for x in ("blank", "duplicate", "truncated")), F.count_if("illegal").alias("illegal")
    )
    report = turns_met.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"),
        *(F.sum(x).alias(x) for x in ("blank", "duplicate", "truncated", "illegal")),
    )
    report = report.join(plans.select("conv_id", "cost", "audit"), "conv_id")

    letters = F.arrays_zip(F.split("audit", "").alias("edit"), F.split("roles", "").alias("due"))
    steps = plans.select("conv_id", F.posexplode(letters).alias("step", "letter")).select("conv_id", "step", "letter.*").where("edit <> ''")
    so_far = Window.partitionBy("conv_id").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    place = F.when(F.col("edit") != INSERT, F.count_if(F.col("edit") != INSERT).over(so_far))
    due = F.when(F.col("edit").isin(INSERT, REROLE), F.when(F.col("due") == "u", "user").otherwise("assistant"))
    steps = steps.select("conv_id", "step", "edit", due.alias("due"), place.alias("place"))
    turns = steps.join(rows.select("conv_id", "place", "turn", "role", "text"), ["conv_id", "place"], "left").select(
        "conv_id", "step", "edit", "turn", F.coalesce("due", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return turns, report
