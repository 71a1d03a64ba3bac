from __future__ import annotations

import random

import pytest

from starmart.llm.toxicity import ToxicityModel

FILLER = [f"plain{i}" for i in range(300)]


def corpus(n, seed):
    """Invented texts: toxic ones hold an insult word and a group word together, clean ones at most one of the two."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        kind = i % 4
        words = rng.sample(FILLER, 20)
        words += [["grobian", "zwergvolk"], ["grobian"], ["zwergvolk"], []][kind]
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(kind == 0)))
    return rows


@pytest.fixture(scope="module")
def model(spark, docs_of):
    rows = corpus(800, 1)
    labels = spark.createDataFrame([(i, t) for i, _, t in rows] + [(None, 1), (3, None)], "doc_id long, toxic int")
    return ToxicityModel.fit(docs_of([r[:2] for r in rows]), labels)


def test_pairs_of_terms_decide_on_unseen_texts(model, docs_of):
    rows = corpus(400, 2)
    scored = model.score(docs_of([r[:2] for r in rows])).select("row.doc_id", "score").collect()
    truth = {i: t for i, _, t in rows}
    assert sum((r.score >= 0.5) == truth[r.doc_id] for r in scored) >= 0.98 * len(rows)


def test_learns_a_pair_of_words_that_are_harmless_alone(spark, docs_of):
    def made_up(n, seed):  # an open insult makes a text toxic; so do two common words, but only together
        rng = random.Random(seed)
        rows = []
        for i in range(n):
            has = [rng.random() < share for share in (0.1, 0.2, 0.2)]
            has[2] = has[1] if rng.random() < 0.03 else has[2] and not has[1]
            words = rng.sample(FILLER, 20) + [w for w, h in zip(("grobian", "qwerz", "zumpf"), has) if h]
            rows.append((i, " ".join(words), int(has[0] or (has[1] and has[2]))))
        return rows

    train, unseen = made_up(6000, 3), made_up(6000, 4)
    labels = spark.createDataFrame([(i, t) for i, _, t in train], "doc_id long, toxic int")
    model = ToxicityModel.fit(docs_of([r[:2] for r in train]), labels)
    scores = {r.doc_id: r.score for r in model.score(docs_of([r[:2] for r in unseen])).select("row.doc_id", "score").collect()}
    pairs = [scores[i] for i, text, _ in unseen if "qwerz" in text and "zumpf" in text and "grobian" not in text]
    assert len(pairs) > 10 and sum(s >= 0.5 for s in pairs) >= 0.9 * len(pairs)
    assert sum((scores[i] >= 0.5) == t for i, _, t in unseen) >= 0.99 * len(unseen)


def test_odd_rows_get_scores_and_keep_their_columns(model, docs_of):
    docs = docs_of([(1, None), (1, ""), (None, " \n"), (2, "grobian zwergvolk " * 30_000)])
    rows = model.score(docs).select("row.*", "score").collect()
    assert [r.text_key for r in rows] == [7] * 4
    assert all(0 <= r.score <= 1 for r in rows)
    assert max(rows, key=lambda r: r.score).doc_id == 2
    assert model.score(docs.limit(0)).count() == 0


@pytest.mark.parametrize(("labels", "score"), [([], 0.0), ([(0, 0), (1, 0)], 0.0), ([(0, 1)], 1.0)])
def test_one_class_gives_its_share(spark, docs_of, labels, score):
    docs = docs_of([(0, "a b"), (1, "c d")])
    scored = ToxicityModel.fit(docs, spark.createDataFrame(labels, "doc_id long, toxic int")).score(docs)
    assert [r.score for r in scored.collect()] == [score] * 2
