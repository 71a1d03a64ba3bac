from __future__ import annotations

import random

from starmart.llm.decontamination import drop_contaminated, find_items


def plain_shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_hits_equal_exact_containment(spark, docs_of):
    rng = random.Random(4)

    def word():
        return f"w{rng.randrange(500)}"

    items = [(i, " ".join(word() for _ in range(rng.choice([3, 5, 6, 20, 60])))) for i in range(40)] + [(90, None), (91, "")]
    docs = [(0, None), (1, ""), (2, items[0][1]), (3, "W1 w2")]
    for i in range(4, 120):
        words = [word() for _ in range(rng.choice([0, 30, 3000]))]
        copy = items[i % 40][1].upper().split()
        for _ in range(rng.randrange(4)):
            copy[rng.randrange(len(copy))] = "changed"
        at = rng.randrange(len(words) + 1)
        docs.append((i, "\n".join(words[:at] + copy + words[at:])))
    sets = {i: plain_shingles(t) for i, t in items}
    expected = {}
    for d, text in docs:
        own = plain_shingles(text)
        for i, s in sets.items():
            if s and len(s & own) >= 0.8 * len(s):
                expected[d, i] = len(s & own) / len(s)
    items = spark.createDataFrame(items, "item_id long, text string")
    for block in (1, 1 << 20):
        got = {(r.doc_id, r.item_id): r.containment for r in find_items(docs_of(docs), items, block_bytes=block).collect()}
        assert got == expected
    kept = drop_contaminated(docs_of(docs), items)
    assert sorted(r.doc_id for r in kept.collect()) == sorted({d for d, _ in docs} - {d for d, _ in expected})


def test_empty_tables(spark, docs_of):
    items = spark.createDataFrame([], "item_id long, text string")
    docs = docs_of([(1, "a b"), (None, None)])
    assert find_items(docs, items).count() == 0
    assert drop_contaminated(docs, items).count() == 2
    assert find_items(docs.limit(0), items).count() == 0
