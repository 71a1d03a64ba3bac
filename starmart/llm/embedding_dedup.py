"""Near-duplicate embeddings by a similarity join over subspaces."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import stored
from starmart.operators.components import connected_components

MIN_COSINE = 0.95
SUBSPACES = 4
# Vectors of one side of a comparison task, at most on average; denser slices are compared part by part.
TASK_VECTORS = 16_384
_ROWS, _COLUMNS, _PAIRS = 512, 2048, 1 << 16


@lru_cache
def geometry(dims: int) -> tuple[np.ndarray, list[slice]]:
    """A fixed random rotation, and the blocks that its coordinates are split into."""
    rotation = np.linalg.qr(np.random.default_rng(5).standard_normal((dims, dims)))[0]
    cuts = np.linspace(0, dims, min(SUBSPACES, dims) + 1).astype(int)
    return rotation, [slice(a, b) for a, b in zip(cuts, cuts[1:], strict=False)]


def _units(data: pd.Series | list, dtype: str) -> np.ndarray:
    """Unit vectors in double precision."""
    vectors = np.frombuffer(b"".join(data), dtype=dtype).reshape(len(data), -1).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # so that no square under- or overflows
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _budget(block: slice, dims: int, min_cosine: float) -> float:
    """The squared distance that a block may take up: its share, by dimensions, of what a link allows."""
    return 2 * (1 - min_cosine) * (block.stop - block.start) / dims + 1e-9


def _pack(batches, dtype: str):
    """Vectors as bytes; null where a vector is null, empty, zero or holds null or non-finite components."""
    for batch in batches:
        data = []
        for value in batch.column("embedding").to_pylist():
            vector = None if not value or None in value else np.array(value, dtype=dtype)
            usable = vector is not None and np.isfinite(vector).all() and vector.any()
            # adding zero turns -0.0 into 0.0, so that equal vectors have equal bytes
            data.append((vector + 0).astype(dtype).tobytes() if usable else None)
        yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(data, pa.binary())], ["vec_id", "data"])


def _slices(batches, dtype: str, min_cosine: float):
    """Each vector in every subspace: in its slice along the block's first axis, and as a visitor in the next.

    Slices are as wide as the budget allows two linked vectors to lie apart.
    """
    for batch in batches:
        by_size: dict[int, list[int]] = {}
        data = batch.column("data").to_pylist()
        for i, vector in enumerate(data):
            by_size.setdefault(len(vector), []).append(i)
        for rows in by_size.values():
            units = _units([data[i] for i in rows], dtype)
            dims = units.shape[1]
            rotation, blocks = geometry(dims)
            for part, block in enumerate(blocks):
                width = np.sqrt(_budget(block, dims, min_cosine)) * (1 + 1e-9)
                home = np.floor(units @ rotation[:, block.start] / width).astype(np.int64)
                for visitor in (False, True):
                    take = pa.array(rows)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(c).take(take) for c in ("id", "copies", "data")]
                        + [pa.array(np.full(len(rows), dims)), pa.array(np.full(len(rows), part)),
                           pa.array(home + visitor), pa.array(np.full(len(rows), visitor))],
                        ["id", "copies", "data", "dims", "part", "slice", "visitor"])


def _candidates(near: np.ndarray, homes: int, limit: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs within ``limit`` of each other in one block; the first ``homes`` rows are paired with all later rows."""
    norms, ones = (near * near).sum(axis=1, keepdims=True), np.ones((len(near), 1), dtype=np.float32)
    # one product gives |x|^2 + |y|^2 - 2xy
    left, right = np.hstack([near, norms, ones]), np.hstack([-2 * near, ones, norms]).T.copy()
    for row in range(0, homes, _ROWS):
        for column in range(row, len(near), _COLUMNS):
            apart = left[row:min(row + _ROWS, homes)] @ right[:, column:column + _COLUMNS]
            i, j = np.divmod(np.flatnonzero(apart.ravel() <= limit + 1e-5), apart.shape[1])
            i, j = i + row, j + column
            yield i[i < j], j[i < j]


def _links(units: np.ndarray, part: int, homes: int, side: np.ndarray | None,
           min_cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Linked pairs of a task's vectors that this task answers for; the first ``homes`` are at home in its slice.

    Candidates are within the block's budget. Of the subspaces in which a pair is,
    the first answers for it, and there the slice in which one of the two is at home.
    """
    dims = units.shape[1]
    rotation, blocks = geometry(dims)
    rotated = units @ rotation
    limits = [_budget(b, dims, min_cosine) for b in blocks]
    for left, right in _candidates(rotated[:, blocks[part]].astype(np.float32), homes, limits[part]):
        if side is not None:
            keep = side[left] != side[right]
            left, right = left[keep], right[keep]
        for at in range(0, len(left), _PAIRS):
            i, j = left[at:at + _PAIRS], right[at:at + _PAIRS]
            linked = np.einsum("ij,ij->i", units[i], units[j]) >= min_cosine
            i, j = i[linked], j[linked]
            mine = np.ones(len(i), dtype=bool)
            for k in range(part + 1):
                apart_k = np.zeros(len(i))
                for axis in range(blocks[k].start, blocks[k].stop):
                    apart_k += (rotated[i, axis] - rotated[j, axis]) ** 2
                mine &= (apart_k <= limits[k]) == (k == part)
            yield i[mine], j[mine]


def _merge(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Join the trees of linked vectors; every root is its tree's smallest position."""
    while len(i):
        a, b = root[i], root[j]
        low = np.minimum(a, b)
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        while (root[root] != root).any():
            root[:] = root[root]
        open_pairs = root[i] != root[j]
        i, j = i[open_pairs], j[open_pairs]


def similarity_groups(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    Two vectors are linked if their cosine is at least ``min_cosine``, computed in
    double precision. ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the smallest vec_id reachable over links, and the vector
    that it names is kept.

    Unit vectors are rotated and cut into blocks of coordinates. The squared
    distance of a linked pair is bounded, so in some block it stays within that
    block's share: a range join per block meets every linked pair, and
    candidates are verified on the whole vectors. Equal vectors are joined once,
    with their number. Tasks return counts and a spanning forest, never pairs.

    Vectors that are null, zero or hold null or non-finite components, and rows
    without a vec_id, link with nothing; neither do vectors of different length.
    Repeated rows count as vectors of their own. Only ``vec_id`` and
    ``embedding`` are read.
    """
    dtype = "<f4" if dict(vectors.dtypes)["embedding"] == "array<float>" else "<f8"
    rows = stored(vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(
        lambda b: _pack(b, dtype), "vec_id long, data binary"), "vectors")
    usable = rows.where("vec_id is not null and data is not null")
    distinct = stored(usable.groupBy("data").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "distinct")

    placed = distinct.select("id", "copies", "data").mapInArrow(
        lambda b: _slices(b, dtype, min_cosine),
        "id long, copies long, data binary, dims long, part long, slice long, visitor boolean")
    place = ["dims", "part", "slice"]
    parts = placed.groupBy(*place).agg(F.ceil(F.count("*") / TASK_VECTORS).alias("parts"))
    # a slice of several parts is compared part against part, each pair of parts in a task of its own
    tasks = (placed.join(parts, place).withColumn("own", F.pmod(F.xxhash64("id"), "parts"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
             .withColumn("a", F.least("own", "other")).withColumn("b", F.greatest("own", "other")))

    def compare(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("visitor")
        ids, copies = group["id"].to_numpy(), group["copies"].to_numpy()
        units, homes = _units(group["data"].tolist(), dtype), int((~group["visitor"]).sum())
        side = group["own"].to_numpy() if key[3] != key[4] else None
        links, root = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
        for i, j in _links(units, int(key[1]), homes, side, min_cosine):
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
            _merge(root, i, j)
        found = links > 0
        return pd.DataFrame({"id": ids[found], "links": links[found], "root": ids[root[found]]})

    found = stored(tasks.groupBy(*place, "a", "b").applyInPandas(compare, "id long, links long, root long"), "links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    labels = (distinct.join(links, "id", "left")
              .join(connected_components(found.select("id", "root")), F.col("id") == F.col("node"), "left")
              .select("data", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "id").alias("component_id")))
    joined = usable.join(labels, "data").select("vec_id", "n_links", "component_id")
    alone = rows.where("vec_id is null or data is null").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return joined.union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
