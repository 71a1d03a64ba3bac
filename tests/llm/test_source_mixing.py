"""The mix against targets worked out by hand, and what must hold for every mix."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from starmart.llm.source_mixing import cycled_weights, mix_sources, word_count

SCHEMA = "doc_id long, source string, words long, text string, taken string, size string"


def mixed(spark, rows, cycle=(5.0, 2.0, 1.0), **options):
    docs = spark.createDataFrame([(i, s, w, "text", "own", "own") for i, s, w in rows], SCHEMA)
    return mix_sources(docs, "words", "source", cycled_weights(docs, "source", cycle), **options).collect()


def filled(sizes, weights, budget, passes):
    """Targets by hand: share the budget by weight, stop sources at their supply, share out the rest."""
    targets, open_ = {}, set(sizes)
    while open_:
        rest = budget - sum(targets.values())
        total = sum(weights[s] for s in open_)
        full = {s for s in open_ if weights[s] * rest / total >= passes * sizes[s]}
        if not full:
            return targets | {s: weights[s] * rest / total for s in open_}
        targets |= {s: passes * sizes[s] for s in full}
        open_ -= full
    return targets


@pytest.mark.parametrize("share,passes", [(1.5, 2), (0.3, 1), (2.0, 2), (2.5, 3)])
def test_sources_meet_their_targets(spark, share, passes):
    rows = [(i, ["big", "big", "big", "b", "c", "é", "Z", None][i % 8], i * i % 97) for i in range(3000)]
    rows += [(5000, "tiny", 3), (5001, "empty", 0), (5001, "empty", None)]
    names = ["Z", "b", "big", "c", "empty", "tiny", "é", None]  # by code point, null last
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    sizes = Counter()
    for _, s, w in rows:
        sizes[s] += w or 0
    want = filled({s: sizes[s] for s in names}, weights, share * sum(sizes.values()), passes)
    out = mixed(spark, rows, share=share, passes=passes)
    assert Counter((r.row.doc_id, r["size"]) for r in out) == Counter((i, w or 0) for i, _, w in rows)
    taken = Counter()
    for r in out:
        assert 0 <= r.taken <= passes * r["size"] and r.source_size == sizes[r.row.source]
        assert r.target == pytest.approx(want[r.row.source])
        taken[r.row.source] += r.taken
    assert all(abs(taken[s] - want[s]) <= 0.5 + 1e-6 for s in names)
    assert [r.finish for r in out] == sorted(r.finish for r in out)
    assert out == mixed(spark, rows[::-1], share=share, passes=passes)
    cut = Counter(r.row.source for r in out if r["size"] and r.taken % r["size"])
    assert max(cut.values(), default=0) <= 1  # only the document that is served at the end


def test_the_start_of_the_mix_has_its_proportions(spark):
    rows = [(i, "ab"[i % 2], 10) for i in range(4000)]
    out = mixed(spark, rows, cycle=(3.0, 1.0))[:800]
    assert sum(r.row.source == "a" for r in out) == pytest.approx(600, abs=2)


def test_empty_and_repeated_rows(spark):
    assert mixed(spark, []) == []
    assert [r.taken for r in mixed(spark, [(1, "a", 0), (None, None, None)])] == [0, 0]
    assert sum(r.taken for r in mixed(spark, [(1, "a", 4)] * 6)) == 36


def test_a_source_without_weight_is_an_error(spark):
    docs = spark.createDataFrame([(1, "a", 4), (2, "b", 4)], "doc_id long, source string, words long")
    with pytest.raises(Exception, match="no weight"):
        mix_sources(docs, "words", "source", spark.createDataFrame([("a", 1.0)], "source string, weight double"))


def test_words_end_at_ascii_white_space(spark):
    texts = [None, "", " \t", "a b", "\x0ba b\r\nc ", "é" * 9]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r[0] for r in df.select(word_count(F.col("text"))).collect()] == [0, 0, 0, 2, 2, 1]
