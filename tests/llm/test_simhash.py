from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from starmart.llm import simhash
from starmart.operators.components import connected_components
from starmart.llm.simhash import close_links, drop_near_copies, simhash_groups


def plain_fingerprint(text):
    """One shingle and one bit at a time."""
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in lowered.translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def smallest_reachable(ids, linked):
    label = dict(zip(ids, ids, strict=True))
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_groups_equal_brute_force(docs_of):
    rng = random.Random(3)
    words = [f"Wört{i}" for i in range(30)] + ["THE", "the", " x", "Ä"]
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "one"), (5, "One"), (6, "one two")]
    for i in range(7, 60):
        base = [rng.choice(words) for _ in range(rng.choice([3, 40, 400]))]
        rows += [(i * 3, " ".join(base)), (i * 3 + 1, "\n".join(base)), (i * 3 + 2, " ".join(base[1:] + ["end"]))]
    expected = {i: plain_fingerprint(t) for i, t in rows}
    linked = [(a, b) for a in expected for b in expected if (expected[a] ^ expected[b]).bit_count() <= 2]
    component = smallest_reachable(list(expected), linked)
    got = simhash_groups(docs_of(rows)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {
        i: (f"{expected[i]:016x}", component[i]) for i in expected}


@pytest.mark.parametrize("dense_from", [500, 3])
def test_dense_buckets_give_the_same_components(spark, monkeypatch, dense_from):
    monkeypatch.setattr(simhash, "DENSE_BUCKET", dense_from)
    rng = np.random.default_rng(1)
    centre = int(rng.integers(1 << 62))
    fps = {centre ^ int(sum(1 << int(b) for b in rng.choice(64, 3, replace=False))) for _ in range(150)}
    signed = [simhash._signed(f) for f in fps]
    linked = [(a, b) for a in signed for b in signed if ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 2]
    expected = smallest_reachable(signed, linked)
    links = close_links(spark.createDataFrame([(f,) for f in signed], "fp long"))
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert {f: got.get(f, f) for f in signed} == expected


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (5, 4)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "x long, y long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}}


def test_one_document_of_each_group_stays(docs_of):
    text = " ".join(f"w{i}" for i in range(50))
    docs = docs_of([(5, text), (3, text), (3, text), (9, "something else here"), (None, text), (None, text)])
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.component_id) for r in kept.collect()) == [(0, "own"), (0, "own"), (3, "own"), (9, "own")]


def test_empty_table(docs_of):
    assert simhash_groups(docs_of([])).count() == 0
    assert drop_near_copies(docs_of([])).count() == 0
