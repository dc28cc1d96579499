"""Conversation repair, the prefix trie and list ranking against brute force; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hourbook.llm import digests, prefix_trie, tours, turn_repair

TURNS = "conv_id bigint, turn bigint, role string, text string, edit string, depth bigint"
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


def _cheapest(rows: list[tuple[str, bool, bool]]) -> tuple[int, str]:
    """The cheapest edits by trying them all, best first: rows are (role, unusable, truncated)."""
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, state = heapq.heappop(heap)
        if at == len(rows) and state in ("", "a"):
            return cost, edits
        if (cost, at, state) in done:
            continue
        done.add((cost, at, state))
        heapq.heappush(heap, (cost + 3, edits + "I", at, NEXT[state]))
        if at < len(rows):
            role, unusable, truncated = rows[at]
            heapq.heappush(heap, (cost + 4, edits + "D", at + 1, state))
            if not unusable:
                extra, first = 3 * truncated, role[:1]
                if first == NEXT[state] or (first, state) == ("s", ""):
                    heapq.heappush(heap, (cost + extra, edits + "K", at + 1, first))
                heapq.heappush(heap, (cost + extra + 3, edits + "R", at + 1, NEXT[state]))


def test_edits_are_the_cheapest_and_least():
    rng = random.Random(3)
    for _ in range(3000):
        rows = [(rng.choice(["system", "user", "assistant", "tool", ""]), rng.random() < 0.25, rng.random() < 0.25) for _ in range(rng.randrange(9))]
        kinds = bytes(8 if unusable else {"s": 1, "u": 2, "a": 3}.get(role[:1], 0) + 4 * cut for role, unusable, cut in rows)
        assert turn_repair.cheapest_edits(kinds)[:2] == _cheapest(rows), rows


def test_repair_of_odd_conversations(spark):
    rows = [
        (1, 0, "user", "Hello there."), (1, 1, "assistant", "Hi."), (1, 1, "assistant", "Hi."), (1, 4, "user", "And then"),
        (2, None, None, None), (2, None, "tool", "Ran it."), (3, 5, "system", "Be brief."), (4, 0, "user", "word " * 50_000 + "."), (4, 1, "assistant", "Yes!"),
    ]
    turns, report = turn_repair.repair_conversations(spark.createDataFrame([(*r, "x", 9) for r in rows], TURNS))
    assert {tuple(r) for r in report.collect()} == {
        (1, 2, 0, 1, 1, 1, 8, "KKDD"), (2, 0, 1, 0, 0, 1, 8, "DD"), (3, 0, 0, 0, 0, 0, 4, "D"), (4, 0, 0, 0, 0, 0, 0, "KK"),
    }
    kept = turns.where("edit <> 'D'").select("conv_id", "step", "role", F.length("text")).collect()
    assert {tuple(r) for r in kept} == {(1, 0, "user", 12), (1, 1, "assistant", 3), (4, 0, "user", 250_001), (4, 1, "assistant", 4)}
    empty = turn_repair.repair_conversations(spark.createDataFrame([], TURNS))
    assert [x.count() for x in empty] == [0, 0]


@pytest.mark.parametrize("short", [40, 10_000])
def test_sums_along_lists(spark, short):
    rng = random.Random(1)
    arcs, rows, want = rng.sample(range(10**12), 300), [], {}
    for first, last in ((0, 1), (1, 90), (90, 300)):
        total = 0
        for i in range(last - 1, first - 1, -1):
            value = rng.randrange(9)
            total += value
            want[arcs[i]] = total
            rows.append((arcs[i], arcs[i + 1] if i + 1 < last else None, value))
    rng.shuffle(rows)
    links = spark.createDataFrame(rows, "arc bigint, next bigint, value bigint")
    assert {r[0]: r[1] for r in tours.sums_to_end(spark, links, ["value"], short).collect()} == want


def _trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    below, children = {}, defaultdict(list)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)
    for prefix in sorted(members, key=len, reverse=True):
        own = (len(members[prefix]) - 1) * len(prefix[-1][1]) if prefix else 0
        below[prefix] = (sum(below[x][0] for x in children[prefix]) or 1, own + sum(below[x][1] for x in children[prefix]))
    found = set()
    for prefix, ids in members.items():
        ends = ",".join(str(x) for x in sorted(ids) if len(conversations[x]) == len(prefix))
        parent = min(members[prefix[:-1]]) if prefix else None
        found.add((min(ids), len(prefix), parent, len(ids), len(children[prefix]), *below[prefix], hashlib.sha256(ends.encode()).hexdigest()))
    return found


@pytest.mark.parametrize("short", [16, 10_000])
def test_trie_matches_brute_force(spark, short):
    rng = random.Random(2)
    conversations = {i * 977 % 10_007: [(rng.choice("ua"), rng.choice(["é", "bb", ""])) for _ in range(rng.randrange(6))] for i in range(1, 90)}
    conversations |= {20_000 + i: [("u", "same"), ("a", "opening")] for i in range(40)}
    rows = [(i, n, role or None, text or None, "x", 7) for i, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    everyone = spark.createDataFrame([(i,) for i in conversations], "conv_id bigint")
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS), everyone, short).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == _trie(conversations)


def test_trie_without_turns(spark):
    none = spark.createDataFrame([], TURNS)
    assert prefix_trie.prefix_trie(none).count() == 0
    found = prefix_trie.prefix_trie(none, spark.createDataFrame([(5,), (3,)], "conv_id bigint")).collect()
    assert {tuple(r) for r in found} == _trie({5: [], 3: []})


def test_joined_digests(spark):
    rows = [(i % 3, -i, None if i == 4 else f"é{i}") for i in range(50)]
    found = digests.joined_digests(spark.createDataFrame(rows, "k bigint, o bigint, p string"), ["k"], "o", "p", ", ")
    want = {k: ", ".join(p or "" for _, _, p in sorted((x for x in rows if x[0] == k), key=lambda x: x[1])) for k in range(3)}
    assert {r.k: r.digest for r in found.collect()} == {k: hashlib.sha256(x.encode()).hexdigest() for k, x in want.items()}
