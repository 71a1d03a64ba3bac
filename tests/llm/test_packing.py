from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from starmart.llm.packing import Bm25Index, Statistics, pack, pack_documents, tokenized


def test_every_id_lies_in_one_piece(docs_of):
    texts = [None, "", " \n ", "One two,three", "Ünïcode ΑΣ ß it's 12ab\x1cx y!!", "<|endoftext|> inside<|endoftext|>"]
    texts += [" ".join(f"word{(i * j) % 97}" for j in range(i * 7)) for i in range(60)] + ["long text, " * 9000]
    rows = list(enumerate(texts))
    pieces = pack_documents(docs_of(rows)).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        documents[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    for i, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        own = sorted(documents[i], key=lambda p: p.start)
        assert np.frombuffer(b"".join(p.ids for p in own), dtype="<u4").tolist() == ids
        assert [p.start for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist()
        assert {p.doc_tokens for p in own} == {len(ids)}
    sizes = []
    for own in sequences.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist()
        sizes.append(sum(p.length for p in own))
    assert max(sizes) <= 4096 and sum(s < 4096 for s in sizes) <= 1


def test_repeated_rows_and_empty_table(docs_of):
    rows = pack_documents(docs_of([(1, "same"), (1, "same"), (None, None)])).collect()
    assert sorted((r.doc_id or 0, r.length) for r in rows) == [(0, 1), (1, 2), (1, 2)]
    assert pack_documents(docs_of([])).count() == 0


def test_neighbours_are_ranked_by_bm25():
    rng = np.random.default_rng(0)
    docs = [rng.integers(0, 30, rng.integers(5, 60)).astype("<u4") for _ in range(25)]
    index = Bm25Index(docs)
    mean = np.mean([len(d) for d in docs])
    for seed in range(0, 25, 6):
        scores = []
        for doc in docs:
            score = 0.0
            for term in set(docs[seed].tolist()):
                having = sum(term in d for d in docs)
                count = int((doc == term).sum())
                score += max(np.log((25 - having + 0.5) / (having + 0.5)), 0) * count * 2.2 / (
                    count + 1.2 * (0.25 + 0.75 * len(doc) / mean))
            scores.append(score)
        ranked = [scores[d] for d in index.neighbours(seed)]
        assert np.allclose(ranked, sorted(scores, reverse=True))


def test_related_documents_share_a_sequence():
    topics = [np.arange(t * 100, t * 100 + 100, dtype="<u4") for t in range(8)]
    docs = [topics[i % 8] for i in range(64)]
    homes = defaultdict(set)
    for doc, _, _, sequence, _ in pack(docs, room=400):
        homes[sequence].add(doc % 8)
    assert all(len(h) == 1 for h in homes.values())


def test_copies_meet_in_a_corpus_of_many_shards(docs_of):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(2000)]
    texts = [" ".join(["the of and to", *rng.choices(words, k=25)]) for _ in range(2500)]
    homes = defaultdict(set)
    for p in pack_documents(docs_of(list(enumerate(texts * 2)))).collect():
        homes[p.doc_id].add(p.sequence_id)
    assert sum(bool(homes[i] & homes[i + 2500]) for i in range(2500)) > 0.95 * 2500


def test_terms_are_weighed_by_all_documents(docs_of):
    rng = random.Random(4)
    texts = [" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(i)) for i in range(60)]
    rows = tokenized(docs_of(list(enumerate(texts))), os.environ["TOKENIZER_DIR"]).repartition(7)
    docs = [np.frombuffer(r.ids, dtype=f"<u{len(r.ids) // r.doc_tokens}") for r in rows.collect()]
    counted, expected = Statistics.count(rows), Statistics.of(docs)
    assert (counted.docs, counted.tokens) == (expected.docs, expected.tokens)
    assert counted.having.tolist() == expected.having.tolist()
    # where all documents of a shard share a rare term, the term keeps its weight
    term = int(np.flatnonzero(counted.having > 1)[counted.having[counted.having > 1].argmin()])
    shard = [d for d in docs if term in d]
    assert not Bm25Index(shard).useful[term]
    assert Bm25Index(shard, counted).useful[term]
