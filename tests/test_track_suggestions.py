"""Track suggestions against scores summed over every customer and track."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from starmart.plans import analytics as A


def _expected(baskets, buyers, n):
    held = Counter(t for b in baskets.values() for t in b)
    together = Counter(p for b in baskets.values() for p in permutations(b, 2))
    own = defaultdict(set)
    for invoice, tracks in baskets.items():
        own[buyers[invoice]] |= tracks
    out = []
    for customer, tracks in own.items():
        lifts = defaultdict(list)
        for (a, b), count in together.items():
            if count >= 2 and a in tracks and b not in tracks:
                lifts[b].append(count * len(baskets) / (held[a] * held[b]))
        best = sorted((-round(sum(x), 6), t, len(x)) for t, x in lifts.items())[:n]
        out += [(customer, i, t, -score, count) for i, (score, t, count) in enumerate(best, 1)]
    return sorted(out)


@pytest.mark.parametrize("many", [A.MANY_PARTNERS, 12, 0])
def test_hits_score_like_other_tracks(spark, monkeypatch, many):
    rng = random.Random(3)
    # tracks 1 and 2 are hits, which most invoices hold
    baskets = {i: {t for t in (1, 2) if rng.random() < 0.6} | {int(rng.paretovariate(0.7)) % 40 + 3 for _ in range(4)}
               for i in range(150)}
    buyers = {i: rng.randrange(40) for i in baskets}
    lines = spark.createDataFrame([(i, t) for i, b in baskets.items() for t in b], "InvoiceId long, TrackId long")
    invoices = spark.createDataFrame(list(buyers.items()), "InvoiceId long, CustomerId long")
    monkeypatch.setattr(A, "MANY_PARTNERS", many)
    got = sorted(map(tuple, A.track_suggestions(lines, invoices, 5).collect()))
    want = _expected(baskets, buyers, 5)
    assert [(*r[:3], r[4]) for r in got] == [(*r[:3], r[4]) for r in want]
    assert [r[3] for r in got] == pytest.approx([r[3] for r in want], abs=2e-6)


def test_a_hit_is_not_paired_with_each_of_its_buyers(spark):
    """3,000 customers have the hit, which sells together with 12,000 tracks: 36 million scores if each had their own."""
    lines = spark.range(24_000).selectExpr("id as InvoiceId", "explode(array(0L, 1 + id % 12000)) as TrackId")
    invoices = spark.range(24_000).selectExpr("id as InvoiceId", "id % 3000 as CustomerId")
    found = A.track_suggestions(lines, invoices, 2)
    assert found.count() == 6_000
    # the scores that the hit gives are read from a table of one row per track
    assert "shared_score" in found._jdf.queryExecution().optimizedPlan().toString()


def test_more_lines_are_paired_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(A, "BASKET_TASK_ROWS", 10)
    # track 0 is on all 20 invoices, tracks 1 to 4 on 5 each; one line is repeated
    lines = spark.range(20).selectExpr("id as InvoiceId", "explode(array(0L, 1 + id % 4)) as TrackId")
    found = A.tracks_sold_together(lines.union(lines.limit(1)))
    assert sorted(map(tuple, found.collect())) == [(0, b, 5, 20, 5, 1.0) for b in range(1, 5)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression [InvoiceId" in plan and "], 5" in plan
