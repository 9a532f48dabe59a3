"""The trie of conversation openings against one built in plain Python. All turns are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from carelake.llm import prefix_trie as trie


def brute_force(conversations):
    """Nodes of ``conversations``, pairs of an id and a list of (role, text)."""
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations:
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append((conv_id, len(turns) == depth))
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        ids = [i for i, _ in members[node]]
        own = (len(ids) - 1) * len(node[-1][1].encode()) if node else 0
        leaves[node] = sum(leaves[n] for n in below) or 1
        saved[node] = sum(saved[n] for n in below) + own
        ends = ",".join(str(i) for i, last in sorted(members[node]) if last)
        rows.append((min(ids), len(node), min(i for i, _ in members[node[:-1]]) if node else None, len(ids),
                     len(below), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def found(spark, conversations):
    table = spark.createDataFrame([(i, t, "x") for i, t in conversations],
                                  "conv_id long, turns array<struct<role:string,text:string>>, depth string")
    return sorted(map(tuple, trie.prefix_trie(table).collect()), key=str)


def sample(size=400):
    pick = random.Random(4)
    turns = [("user", "hello"), ("assistant", "hello"), ("user", ""), ("user", "é" * 9), ("", "hello")]
    rows = [(i * 7919 - 5000, [turns[min(4, int(pick.expovariate(1)))] for _ in range(pick.randrange(7))])
            for i in range(size)]
    return rows + [(10 ** 7 + i, [("user", "very common"), ("assistant", "answer")]) for i in range(300)]


def test_equals_brute_force(spark):
    long_one = (10 ** 8, [("user", f"turn {i}") for i in range(3000)])
    conversations = sample() + [long_one, (10 ** 8 + 1, long_one[1][:1500])]
    assert found(spark, conversations) == brute_force(conversations)


def test_result_does_not_depend_on_the_sketch(spark, monkeypatch):
    conversations = sample(60)
    monkeypatch.setattr(trie, "_crowded_cells", lambda paths, width: trie.np.full(width // 4, 255, trie.np.uint8))
    assert found(spark, conversations) == brute_force(conversations)


@pytest.mark.parametrize("conversations", [[], [(5, [])], [(5, []), (3, [])], [(1, [("a", "b")])]])
def test_small_tables(spark, conversations):
    assert found(spark, conversations) == (brute_force(conversations) if conversations else [])


def test_missing_values_count_as_empty(spark):
    table = spark.createDataFrame([(1, [(None, None)]), (2, [("", "")]), (3, None), (None, [("", "")])],
                                  "conv_id long, turns array<struct<role:string,text:string>>")
    nodes = {r.depth: r for r in trie.prefix_trie(table).collect()}
    assert (nodes[0].n_convs, nodes[1].n_convs, nodes[1].conv_id) == (4, 3, None)
    assert nodes[1].ends_sha256 == hashlib.sha256(b"1,2").hexdigest()


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "b", "second"), (1, None, None, "first"), (1, 2, "a", None), (2, 1, "a", "x"), (2, 1, "a", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in trie.gather_turns(table).collect()}
    assert got == {1: [("", "first"), ("a", ""), ("b", "second")], 2: [("a", "x"), ("a", "x")]}
