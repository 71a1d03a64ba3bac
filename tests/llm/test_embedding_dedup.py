from __future__ import annotations

import numpy as np
import pytest

from starmart.llm import embedding_dedup
from starmart.llm.embedding_dedup import similarity_groups


@pytest.mark.parametrize(("dims", "task_vectors"), [(12, 16_384), (12, 20), (2, 16_384), (1, 16_384)])
def test_links_equal_brute_force(spark, monkeypatch, dims, task_vectors):
    monkeypatch.setattr(embedding_dedup, "TASK_VECTORS", task_vectors)
    rng = np.random.default_rng(dims)
    centres = rng.standard_normal((12, dims))
    vectors = [c + 0.12 * rng.standard_normal(dims) for c in centres for _ in range(10)]
    vectors += [vectors[0], vectors[0] * 3, vectors[5], -vectors[5]]
    vectors = [v.astype(np.float32) for v in vectors]
    units = np.stack(vectors).astype(float)
    units /= np.linalg.norm(units, axis=1)[:, None]
    linked = units @ units.T >= 0.95
    label = np.arange(len(vectors))
    while (new := np.array([label[row].min() for row in linked])).tolist() != label.tolist():
        label = new
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    got = similarity_groups(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {
        i: (int(linked[i].sum()) - 1, label[i], label[i] == i) for i in range(len(vectors))}


def test_unusable_vectors_link_with_nothing(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (2, [1.0, 0.0]), (3, None), (4, []), (5, [0.0, 0.0]), (6, [1.0, None]),
            (7, [1.0, float("nan")]), (8, [float("inf"), 0.0]), (9, [1.0, 0.0, 0.0]), (None, [1.0, 0.0]), (10, [1e-300, 0.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = sorted((r.vec_id or 0, r.n_links, r.component_id, r.kept) for r in similarity_groups(frame).collect())
    assert got == [(0, 0, None, False), (1, 3, 1, True), (2, 3, 1, False), (2, 3, 1, False),
                   *((i, 0, i, True) for i in range(3, 10)), (10, 3, 1, False)]
    assert similarity_groups(frame.limit(0)).count() == 0
