"""The prefix trie against a plain trie of nested dictionaries, over conversations made up for the tests."""

import hashlib
import random

import numpy as np
import pytest

from reelsim.llm import prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(conversations):
    """{prefix: row} for {conv_id: [(role, text), ...]}."""
    members, ends = {}, {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
        ends.setdefault(tuple(turns), []).append(conv_id)
    rows = {}
    for prefix, ids in members.items():
        below = [p for p in members if p[:len(prefix)] == prefix]
        parents = {p[:-1] for p in below if p}
        rows[prefix] = (min(ids), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(ids), sum(len(p) == len(prefix) + 1 for p in below),
                        sum(p not in parents for p in below), sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p),
                        hashlib.sha256(",".join(map(str, sorted(ends.get(prefix, [])))).encode()).hexdigest())
    return sorted(map(repr, rows.values()))


def trie(spark, conversations, without_turns=None):
    rows = [(c, i if i else None, role or None, text or None, "x", 1) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, key string, depth int")
    return sorted(repr(tuple(r[c] for c in COLUMNS)) for r in prefix_trie.prefix_trie(table, without_turns).collect())


@pytest.fixture(params=[3, 10000])
def block_rows(spark, request):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(name, request.param)
    yield request.param
    spark.conf.unset(name)


def test_trie_matches_plain_version(spark, block_rows):
    rng = random.Random(2)
    texts = ["", "hi", "how are you", "été \U0001f600", "x" * 5000]
    talk = lambda n: [(rng.choice(["user", "assistant", ""]), rng.choice(texts)) for _ in range(n)]
    conversations = {i: talk(rng.randint(1, 5)) for i in range(0, 240, 2)}
    common = talk(4)
    conversations |= {i: common for i in range(1, 161, 2)}  # many copies
    conversations |= {i: common[:2] for i in range(161, 201, 2)}
    conversations |= {1001: common + talk(150), 1002: common * 40, 1003: common * 41, 10**12: common}
    assert trie(spark, conversations) == plain_trie(conversations)


def test_trie_of_odd_tables(spark, block_rows):
    assert trie(spark, {}) == []
    assert trie(spark, {7: [("", "")]}) == plain_trie({7: [("", "")]})
    more = spark.createDataFrame([(5,), (9,), (7,), (None,), (9,)], "conv_id long")
    assert trie(spark, {7: [("a", "b")]}, more) == plain_trie({7: [("a", "b")], 5: [], 9: []})
    assert trie(spark, {}, more) == plain_trie({5: [], 7: [], 9: []})


def test_searches_find_all_members():
    rng = np.random.default_rng(3)
    shared = rng.integers(0, 5, 100)
    table = prefix_trie.sparse_table(shared)
    rows, depths = np.arange(100), rng.integers(0, 6, 100)
    for row, depth, last, first in zip(rows, depths, prefix_trie.last_members(table, rows, depths), prefix_trie.first_members(table, rows, depths)):
        a = b = row
        while b < 99 and shared[b + 1] >= depth:
            b += 1
        while a and shared[a] >= depth:
            a -= 1
        assert (first, last) == (a, b)
