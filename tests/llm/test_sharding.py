from __future__ import annotations

import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from starmart.llm.sharding import kd_shards


def check(rows, texts, tolerance):
    assert sorted((r.doc_id or -1, r.size, r.text_crc32) for r in rows) == sorted(
        (i or -1, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in texts)
    shards = defaultdict(list)
    for r in rows:
        shards[r.shard].append(r)
    assert set(shards) <= set(range(16))
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())
    if tolerance:
        share = sum(r.size for r in rows) / 16
        assert all(abs(sum(r.size for r in shards[k]) / share - 1) < tolerance for k in range(16))
    return shards


def test_shards_are_even_and_keep_equal_texts_together(docs_of):
    texts = [(i, f"{'é' * (i % 7)} text {i // 3} " * (1 + i * i % 40)) for i in range(6000)]
    texts += [(10_000 + i, texts[i][1]) for i in range(0, 6000, 5)]
    shards = check(kd_shards(docs_of(texts)).collect(), texts, 0.05)
    homes = defaultdict(set)
    for shard, rows in shards.items():
        for r in rows:
            homes[r.size, r.text_crc32].add(shard)
    assert max(map(len, homes.values())) == 1


def test_a_group_of_half_the_corpus_is_split(docs_of):
    texts = [(i, "the same text" if i % 2 else f"text number {i}") for i in range(8000)]
    check(kd_shards(docs_of(texts)).collect(), texts, 0.1)


def test_odd_rows(docs_of):
    texts = [(None, None), (None, ""), (1, "a"), (1, "a"), (2, None)]
    check(kd_shards(docs_of(texts)).collect(), texts, None)
    assert kd_shards(docs_of([])).count() == 0


def test_given_metadata_decides(docs_of):
    texts = [(i, "x" * 99) for i in range(1600)]
    rows = kd_shards(docs_of(texts), {"age": F.col("doc_id") / 1600}, n_shards=4).collect()
    spans = sorted((min(r.doc_id for r in rows if r.shard == s), max(r.doc_id for r in rows if r.shard == s)) for s in range(4))
    assert spans == [(0, 399), (400, 799), (800, 1199), (1200, 1599)]
