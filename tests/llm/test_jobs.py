"""What the ready-made jobs return for whole tables, against plain computations over the same rows."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from starmart.llm import jobs


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet").collect()


def test_toxicity_holds_out_every_fifth_checksum(spark, folder, docs):
    rows = jobs.toxicity(spark, folder).collect()
    assert Counter((r.doc_id, r.held_out) for r in rows) == Counter(
        (d.doc_id, d.doc_id is not None and crc32(str(d.doc_id).encode()) % 5 == 0) for d in docs)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)


def test_packed_pieces_carry_checksums_of_their_ids(spark, folder, docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = defaultdict(list)
    for d in docs:
        ids[d.doc_id].append(np.array([*tokenizer.encode(d.text or "", add_special_tokens=False).ids, 2], "<u4"))
    pieces = jobs.packed_sequences(spark, folder).collect()
    assert sum(p.length for p in pieces) == sum(len(i) for own in ids.values() for i in own)
    for p in pieces:
        assert any(len(own) == p.doc_tokens and crc32(own[p.start:p.start + p.length].tobytes()) == p.ids_crc32
                   for own in ids[p.doc_id])


def test_shards_number_all_documents(spark, folder, docs):
    rows = jobs.balanced_shards(spark, folder).collect()
    texts = [(d.doc_id, (d.text or "").encode()) for d in docs]
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == Counter((i, len(t) + 1, crc32(t)) for i, t in texts)
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert set(slots) <= set(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_mix_counts_words_and_sources(spark, folder, docs):
    sizes = [(d.doc_id, d.source, len(re.findall(r"[^\x20\x09-\x0D]+", d.text or ""))) for d in docs]
    supply = Counter()
    for _, source, size in sizes:
        supply[source] += size
    rows = jobs.source_mix(spark, folder).collect()
    assert Counter((r.doc_id, r["size"], r.source_size) for r in rows) == Counter((i, n, supply[s]) for i, s, n in sizes)
    assert sum(r.taken for r in rows) == pytest.approx(1.5 * sum(supply.values()), abs=len(supply))


def test_page_texts_count_code_points(spark, folder):
    rows = jobs.page_texts(spark, folder).collect()
    assert len(rows) == spark.read.parquet(f"{folder}/pages.parquet").count()
    assert all(r.n_chars == len(r.text) for r in rows)
