"""The conversation trie against one that is built in memory from the same turns."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from starmart.llm import prefix_trie as T

SCHEMA = "conv_id long, turn int, role string, text string, depth string, node int"


def plain_trie(conversations):
    """{turns so far: members} for every opening, then the columns from their definitions."""
    members = {}
    for i, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(i)
    out = []
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = {n for n in below if len(n) == len(node) + 1}
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode().split()) for n in below if n)
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        out.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children),
                    len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def built(spark, conversations, named=True):
    """The turns in any order, with gaps in their numbers and columns whose names the operator uses itself."""
    rows = [(i, 3 * n if n else None, role or None, text or None, "own", 7)
            for i, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long") if named else None
    out = T.conversation_trie(spark.createDataFrame(rows, SCHEMA).repartition(3), ids)
    assert out.columns == list(T.NODE)
    return sorted(map(tuple, out.collect()), key=str)


@pytest.fixture(scope="module")
def made_up():
    """Made-up chats: random openings from a few turns, copies, and one long conversation."""
    rng = random.Random(3)
    turns = [("user", "hello there"), ("user", "hello"), ("assistant", "what\tcan I do"), ("", ""), ("user", "é " * 5)]
    chats = {i: [turns[min(int(rng.expovariate(0.8)), 4)] for _ in range(rng.randrange(6))] for i in range(120)}
    chats |= {1000 + i: [turns[0], turns[2], ("user", "the same question")] for i in range(60)}
    chats |= {2000 + i: [turns[1], ("user", f"own question {i}"), turns[2], turns[2]] for i in range(20)}
    return chats | {-5: [("user", f"turn {i}") for i in range(300)]}


def test_equals_a_trie_in_memory(spark, made_up, monkeypatch):
    monkeypatch.setattr(T, "HEAVY", 8)  # so that some prefixes count as heavy and some do not
    monkeypatch.setattr(T, "LISTED", 7)
    assert built(spark, made_up) == plain_trie(made_up)


def test_a_full_sketch_changes_nothing(spark, made_up, monkeypatch):
    full = np.full((T.SKETCH_ROWS, T.MIN_CELLS // 8), 255, np.uint8)
    monkeypatch.setattr(T.Screen, "of", classmethod(lambda cls, rows: cls(full)))
    few = dict(list(made_up.items())[::5])
    assert built(spark, few) == plain_trie(few)


def test_small_tables(spark):
    assert built(spark, {}) == []
    for chats in ({7: []}, {7: [], 3: []}, {7: [("", "")]}, {7: [("", "")], 8: []}):
        assert built(spark, chats) == plain_trie(chats)
    assert built(spark, {4: [("a", "b c")]}, named=False) == plain_trie({4: [("a", "b c")]})


def test_most_unshared_prefixes_stay_local(spark):
    rows = [(i, n, "user", f"{i if n else 'hello'} {n}", "own", 7) for i in range(50) for n in range(9)]
    found = T.prefixes(spark.createDataFrame(rows, SCHEMA))
    assert found.where(T._exact_flag(found)).count() <= 2 * 50 + 5
