"""Phrase counts and scores against a plain recount of hand-made texts."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from starmart.llm import phrase_mining as M

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def recounted(rows, min_count, top, words_out=False):
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for k in (1, 2, 3):
                counts.setdefault(lang, Counter()).update(zip(*(words[i:] for i in range(k))))
    out = []
    for lang, f in counts.items():
        phrases = [p for p, a in f.items() if len(p) > 1 and a >= min_count]
        longest = Counter()
        for p in phrases:
            if len(p) == 3:
                for part in (p[:2], p[1:]):
                    longest[part] = max(longest[part], f[p])
        scored = []
        for p in phrases:
            if 2 * longest[p] < f[p]:
                score, k = min((10**6 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, totals[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(5)
    words = ["the", "The", "new", "york", "city", "é", "É", "of", "x\x00y", " ", "a", "b"]
    ends = [" ", "  ", "\t", ". ", ", ", "\n", " \x0b", "!?"]
    rows = [("en" if i % 3 else "fr", "".join(
        words[int(w)] + ends[int(e)] for w, e in zip(rng.zipf(1.5, 60) % 12, rng.integers(0, 30, 60) % 8 * (rng.random(60) < 0.2))))
        for i in range(150)]
    return rows + [("en", "new york city " * 40), (None, "same words " * 30), ("en", None), ("de", ""), ("en", " \t.")] + rows[:9]


def run(spark, rows, **options):
    docs = spark.createDataFrame([(lang, text, 7, "own") for lang, text in rows],
                                 "lang string, text string, n int, phrase string")
    return sorted(map(tuple, M.collocations(docs.repartition(3), **options).collect()))


@pytest.mark.parametrize("top", [2000, 5])
def test_equals_a_plain_recount(spark, texts, top):
    got = run(spark, texts, min_count=4, top=top)
    assert got == recounted(texts, 4, top) and len(got) >= 8


def test_no_texts_give_no_phrases(spark):
    assert run(spark, []) == [] and run(spark, [("en", None), (None, "one two")]) == []


def test_small_containers_blocks_and_spills_change_nothing(monkeypatch, texts):
    """The counting task itself, forced to burst, spill and cut texts all the time."""
    import pyarrow as pa

    def counted():
        batch = pa.RecordBatch.from_pylist([{"lang": lang or "und", "text": text} for lang, text in texts])
        found = Counter()
        for out in M._counter(3, None)([batch]):
            for row in out.to_pylist():
                found[row["lang"], row["phrase"]] += row["n"]
        return found

    plain = counted()
    for name, value in {"BURST": 2, "ROOM": 16, "BLOCK_BYTES": 99, "BLOCK_WORDS": 7, "_ID": 60}.items():
        monkeypatch.setattr(M, name, value)
    monkeypatch.setattr(M, "ID_BITS", 6)
    monkeypatch.setattr(M, "_ID", 63)
    assert counted() == plain and len(plain) > 100
