"""Conversation tries against dictionaries of prefixes.  The turns are made up for the tests."""

import hashlib
import random

import pytest

from loomgraph.llm import prefix_trie
from loomgraph.llm.prefix_trie import build_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def expected(talks: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    nodes: dict[tuple, list[int]] = {}
    for conv, turns in sorted(talks.items()):
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv)
    out = []
    for prefix, members in nodes.items():
        below = [p for p in nodes if p[: len(prefix)] == prefix]
        ends = ",".join(str(c) for c in members if len(talks[c]) == len(prefix))
        out.append((members[0], len(prefix), nodes[prefix[:-1]][0] if prefix else None, len(members),
                    sum(len(p) == len(prefix) + 1 for p in below),
                    sum(not any(q[:-1] == p and q for q in below) for p in below),
                    sum((len(nodes[p]) - 1) * len(p[-1][1]) for p in below if p), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("shard_turns", [40, 200_000])
def test_matches_counting_prefixes(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard_turns)
    rng = random.Random(2)
    talks = {c: [(rng.choice(["user", "bot"]), rng.choice(["hi", "yes é", ""])) for _ in range(rng.randrange(6))] for c in range(150)}
    talks |= {c: [("user", "hello"), ("bot", "same answer")] for c in range(1000, 1100)}
    talks |= {2000: [("user", "long " * 20000)], 2001: [("user", "again")] * 300, 12: [], -5: [("user", "hi")]}
    rows = [(c, i, role or None, text or None, "x") for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nobody", "x")], SCHEMA).repartition(5)
    found = build_trie(turns, spark.createDataFrame([(c,) for c in talks], "conv_id long")).collect()
    assert sorted((tuple(r) for r in found), key=str) == expected(talks)


def test_null_turns_come_first_and_no_rows_give_no_nodes(spark):
    turns = spark.createDataFrame([(1, 0, "user", "b", ""), (1, None, "user", "a", ""), (2, 5, "user", "a", "")], SCHEMA)
    assert {(r["conv_id"], r["depth"], r["n_convs"]) for r in build_trie(turns).collect()} == {(1, 0, 2), (1, 1, 2), (1, 2, 1)}
    assert build_trie(turns.limit(0)).count() == 0
