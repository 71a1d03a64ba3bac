from __future__ import annotations

import hashlib
import random

import pytest

from starmart.llm.phrase_dedup import remove_repeated_passages


def plain(texts, window):
    """Every window of every text, one by one."""
    first = {}
    split = [(i, (t or "").encode().split()) for i, t in texts]
    for i, words in split:
        for k in range(len(words) - window + 1):
            key = tuple(words[k:k + window])
            first[key] = min(first.get(key, i), i) if i is not None else first.get(key, 1 << 60)
    out = []
    for i, words in split:
        gone = set()
        for k in range(len(words) - window + 1):
            if i is not None and first[tuple(words[k:k + window])] < i:
                gone |= set(range(k, k + window))
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        out.append((i or -1, len(words), len(gone), hashlib.sha256(kept).hexdigest()))
    return sorted(out)


@pytest.mark.parametrize("window", [50, 21])
def test_removal_equals_plain_scan(docs_of, window):
    rng = random.Random(window)
    words = ["é", "x y", "A", "a", *(f"w{i}" for i in range(200))]
    passages = [[rng.choice(words) for _ in range(n)] for n in (window - 1, window, window + 1, 90, 300)]
    passages.append(["la"] * 130)
    texts = [(1, None), (2, ""), (3, " \n"), (None, " ".join(passages[3]))]
    for i in range(4, 90):
        parts = []
        for _ in range(rng.randrange(5)):
            parts += [rng.choice(words) for _ in range(rng.choice([0, 1, 30]))]
            passage = rng.choice(passages)
            parts += passage[rng.choice([0, 0, 7]):]
        texts.append((i * 3 % 97, rng.choice([" ", "\n", "\t "]).join(parts)))
    texts += [texts[20], texts[20], (texts[30][0], texts[40][1])]
    got = remove_repeated_passages(docs_of(texts), window=window, phrase=min(20, window)).collect()
    assert sorted((r.doc_id or -1, r.n_words, r.n_removed, r.kept_sha256) for r in got) == plain(texts, window)


def test_empty_table(docs_of):
    assert remove_repeated_passages(docs_of([])).count() == 0
