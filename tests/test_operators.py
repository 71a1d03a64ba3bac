"""Hierarchy closure, exact top-n and refresh laws against brute force."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from starmart.operators.hierarchy import ancestor_closure
from starmart.operators.scd import append_numbered, scd0_refresh, scd1_refresh
from starmart.operators.topk import top_n_per_group


def brute_chain(parents):
    out = set()
    for node in parents:
        seen, cur, depth = {node}, parents[node], 0
        while cur is not None and cur in parents and cur not in seen:
            depth += 1
            out.add((node, cur, depth))
            seen.add(cur)
            cur = parents[cur]
    return out


def test_closure_handles_cycles_self_loops_and_unknown_parents(spark):
    # made-up reporting lines: a tree, a self-loop, a 3-cycle, an unknown and a null manager
    parents = {1: 1, 2: 1, 3: 2, 4: 3, 5: 99, 6: None, 7: 8, 8: 9, 9: 7, 10: 4, 11: 5}
    df = spark.createDataFrame(list(parents.items()), "EmployeeId bigint, ReportsTo bigint")
    got = {tuple(r) for r in ancestor_closure(df, "EmployeeId", "ReportsTo").collect()}
    assert got == brute_chain(parents)


def test_closure_on_random_forest(spark):
    rng = random.Random(7)
    parents = {i: (rng.choice([None, rng.randrange(1, i)]) if i > 1 else None) for i in range(1, 300)}
    df = spark.createDataFrame(list(parents.items()), "EmployeeId bigint, ReportsTo bigint")
    got = {tuple(r) for r in ancestor_closure(df, "EmployeeId", "ReportsTo").collect()}
    assert got == brute_chain(parents)


def test_top_n_per_group_is_exact_with_a_huge_group(spark):
    rng = random.Random(3)
    rows = [(0 if i % 3 else rng.randrange(1, 5), i, rng.choice([None, rng.randrange(0, 50)]))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "g bigint, id bigint, v bigint")
    got = {(r.g, r.rank, r.id) for r in top_n_per_group(
        df, ["g"], [F.desc_nulls_last("v"), F.asc("id")], "id", 4, salt=8).collect()}
    want = set()
    for g in {r[0] for r in rows}:
        members = sorted([r for r in rows if r[0] == g],
                         key=lambda r: (r[2] is None, -(r[2] or 0), r[1]))[:4]
        want |= {(g, i + 1, r[1]) for i, r in enumerate(members)}
    assert got == want


def test_refresh_laws(spark):
    cur = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k bigint, v string")
    inc = spark.createDataFrame([(2, "B"), (3, "C"), (None, "N")], "k bigint, v string")
    once0 = scd0_refresh(cur, inc, ["k"])
    assert sorted(map(tuple, once0.collect()), key=str) == sorted(
        [(1, "a"), (2, "b"), (None, "n"), (3, "C")], key=str)
    assert sorted(map(tuple, scd0_refresh(once0, inc, ["k"]).collect()), key=str) == \
        sorted(map(tuple, once0.collect()), key=str)
    once1 = scd1_refresh(cur, inc, ["k"])
    assert sorted(map(tuple, once1.collect()), key=str) == sorted(
        [(1, "a"), (2, "B"), (3, "C"), (None, "N")], key=str)
    assert sorted(map(tuple, scd1_refresh(once1, inc, ["k"]).collect()), key=str) == \
        sorted(map(tuple, once1.collect()), key=str)


def test_append_numbered_continues_after_stored_maximum(spark):
    cur = spark.createDataFrame([(1, "x"), (2, "y")], "id bigint, nk string")
    inc = spark.createDataFrame([("z", 2), ("y", 1), ("w", 3), ("z", 1)], "nk string, o bigint")
    out = append_numbered(cur, inc, "id", ["nk"], ["nk"]).orderBy("id").collect()
    assert [(r.id, r.nk) for r in out] == [(1, "x"), (2, "y"), (3, "w"), (4, "z")]
