"""The trie of shared prefixes against one built from whole rebuilt conversations. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from fareindex.llm.prefix_trie import prefix_trie
from fareindex.llm.tables import spread_join

TURNS = "conv_id long, turn long, role string, text string"
FORKS = "conv_id long, base_id long, n_head int"


def brute_trie(turns, forks):
    stored = defaultdict(list)
    for conv, turn, role, text in turns:
        stored[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    stored = {c: [t[1:] for t in sorted(rows, key=lambda t: t[0])] for c, rows in stored.items()}
    members, ends, children, leaves, saved = (defaultdict(x) for x in (list, list, int, int, int))
    for conv, base, n in forks:
        turns_of = tuple(stored.get(base, [])[:n] + stored.get(conv, [])[n:])
        ends[turns_of].append(conv)
        for depth in range(len(turns_of) + 1):
            members[turns_of[:depth]].append(conv)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, inside in members.items():
        for depth in range(len(node) + 1):
            saved[node[:depth]] += (len(inside) - 1) * len(node[-1][1].encode()) if node else 0
            leaves[node[:depth]] += not children[node]
    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return {
        (min(m), len(v), min(members[v[:-1]]) if v else None, len(m), children[v], leaves[v], saved[v], digest(ends[v]))
        for v, m in members.items()
    }


def check(spark, turns, forks, **options):
    found = [tuple(r) for r in prefix_trie(spark.createDataFrame(turns, TURNS), spark.createDataFrame(forks, FORKS), **options).collect()]
    assert len(found) == len(set(found))
    assert set(found) == brute_trie(turns, forks)


def conversations():
    """Ten openings shared by many conversations, some without a role, text or turn number, and one long one."""
    turns = []
    for conv in range(60):
        for turn in range(conv % 7):
            turns.append((conv, turn, "user" if turn % 2 == 0 else None, f"ä{conv % (turn + 2)}" if conv % 11 else None))
    turns += [(70, None, "system", "first"), (70, 0, "user", "second"), (71, 5, "system", "first"), (71, 9, "user", "second")]
    turns += [(80, t, "user", "again") for t in range(300)]
    forks = [(c, c - c % 5, c % 4) for c in range(65)] + [(70, 70, 0), (71, None, 0), (80, 999, 3), (5000, 80, 200), (-3, 80, 2)]
    return turns, forks


def test_trie_equals_one_built_from_whole_conversations(spark):
    check(spark, *conversations())


def test_weak_fingerprints_are_noticed(spark):
    turns, forks = conversations()
    check(spark, [t for t in turns if t[0] < 15], [f for f in forks if f[0] < 15 and f[0] >= 0], hash_bits=9)
    with pytest.raises(ValueError, match="colliding"):
        prefix_trie(spark.createDataFrame(turns, TURNS), spark.createDataFrame(forks, FORKS), hash_bits=1)


def test_repeated_and_missing_ids_and_empty_tables(spark):
    turns = spark.createDataFrame([(1, 0, "user", "hello"), (None, 0, "user", "lost")], TURNS)
    forks = spark.createDataFrame([(1, 1, 0), (1, 1, 0), (None, 1, 1)], FORKS)
    rows = prefix_trie(turns, forks).orderBy("depth").collect()
    assert [(r.conv_id, r.depth, r.n_convs) for r in rows] == [(1, 0, 1), (1, 1, 1)]
    assert prefix_trie(turns, forks.limit(0)).count() == 0
    assert [(r.conv_id, r.depth) for r in prefix_trie(turns.limit(0), forks).collect()] == [(1, 0)]


def test_many_ids_end_in_one_node(spark):
    turns = [(c * 3, 0, "user", "same") for c in range(9000)]
    rows = prefix_trie(spark.createDataFrame(turns, TURNS), spark.createDataFrame([(t[0], t[0], 0) for t in turns], FORKS)).collect()
    ids = ",".join(str(t[0]) for t in turns)
    assert {r.depth: r.ends_sha256 for r in rows}[1] == hashlib.sha256(ids.encode()).hexdigest()


def test_spread_join_equals_a_plain_join(spark):
    rows = spark.createDataFrame([(1 if i % 3 else i, i) for i in range(6000)] + [(None, -1)], "k long, v long")
    lookup = spark.createDataFrame([(i, f"n{i % 9}") for i in range(0, 6000, 2)] + [(1, "a"), (1, "b")], "k long, name string")
    joined = spread_join(rows, lookup, ["k"])
    assert sorted(joined.collect()) == sorted(rows.join(lookup, "k").collect())
