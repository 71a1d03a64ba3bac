"""A trie of conversations: which openings they share, and how many tokens sharing them saves."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.common import stored

# Counters per row of the sketch: four per prefix between these bounds.
MIN_CELLS, MAX_CELLS = 1 << 16, 1 << 25
SKETCH_ROWS = 2
SEGMENT = 1 << 16  # counters that are merged together
# Prefixes with a greater share of all rows than one in so many get their totals by broadcast.
HEAVY = 1000
# Conversation ids that are joined to one text before they are hashed.
LISTED = 1 << 14

DIGEST_BYTES = 16
NODE = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def _turns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes, bytes]]:
    for batch in batches:
        role, text = (batch.column(c).cast(pa.large_binary()) for c in ("role", "text"))
        for conv, r, t in zip(batch.column("conv_id").to_pylist(), role, text, strict=True):
            yield conv, r.as_py(), t.as_py()


def prefixes(turns: DataFrame) -> DataFrame:
    """One row per turn: conv_id, depth, a digest of all turns up to it and one of those before it, words, ends.

    Turns stream through in order with one running hash, whatever the length of a conversation.
    """
    def run(batches):
        rows = []
        for conv, members in groupby(_turns(batches), key=lambda turn: turn[0]):
            seen, parent, held = hashlib.sha256(), b"", None
            for depth, (_, role, text) in enumerate(members, 1):
                seen.update(b"%d %d " % (len(role), len(text)) + role + text)
                node = seen.copy().digest()[:DIGEST_BYTES]
                if held:
                    rows.append((*held, False))
                held, parent = (conv, depth, node, parent, len(text.split())), node
                if len(rows) >= 10_000:
                    yield _batch(rows)
                    rows = []
            rows.append((*held, True))
        if rows:
            yield _batch(rows)

    def _batch(rows):
        types = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
            ["conv_id", "depth", "node", "parent", "words", "ends"])

    known = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    ordered = known.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(
        run, "conv_id long, depth long, node binary, parent binary, words long, ends boolean")


def _cells(digests: list[bytes], cells: int) -> np.ndarray:
    """The counter of each digest in each row of the sketch."""
    halves = np.frombuffer(b"".join(digests), "<u8").reshape(-1, SKETCH_ROWS)
    return (halves & np.uint64(cells - 1)).astype(np.int64).T


class Screen:
    """A count-min sketch of prefix digests whose counters stop at two.

    That is all it takes to tell prefixes that only one conversation has: an
    estimate of one is proof, since counters never count too little.
    """

    def __init__(self, bits: np.ndarray):
        self.bits = bits  # per row of the sketch, one bit per counter: whether it reached two

    def may_be_shared(self, digests: list[bytes]) -> np.ndarray:
        if not digests:
            return np.zeros(0, bool)
        found = np.ones(len(digests), bool)
        for row, cell in zip(self.bits, _cells(digests, self.bits.shape[1] * 8), strict=True):
            found &= (row[cell >> 3] >> (cell & 7).astype(np.uint8)) & 1 > 0
        return found

    @classmethod
    def of(cls, rows: DataFrame) -> Screen:
        """Count all of ``rows`` (node): each task on its own, then segment by segment in one shuffle."""
        cells, wanted = MIN_CELLS, 4 * rows.count()
        while cells < min(wanted, MAX_CELLS):
            cells *= 2

        def count(batches):
            counters = np.zeros((SKETCH_ROWS, cells), np.uint8)
            for batch in batches:
                if batch.num_rows:
                    for row, cell in zip(counters, _cells(batch.column("node").to_pylist(), cells), strict=True):
                        cell, n = np.unique(cell, return_counts=True)
                        row[cell] = np.minimum(row[cell] + np.minimum(n, 2), 2)
            for i, part in enumerate(counters.reshape(-1, SEGMENT)):
                if part.any():
                    once, twice = (np.packbits(part >= k, bitorder="little").tobytes() for k in (1, 2))
                    yield pa.RecordBatch.from_pylist([{"segment": i, "once": once, "twice": twice}])

        def merge(batches):
            found = {}
            for batch in batches:
                for row in batch.to_pylist():
                    new = np.frombuffer(row["once"] + row["twice"], np.uint8).reshape(2, -1)
                    old = found.get(row["segment"], np.zeros_like(new))
                    found[row["segment"]] = np.stack([old[0] | new[0], old[1] | new[1] | (old[0] & new[0])])
            for segment, (_, twice) in found.items():
                yield pa.RecordBatch.from_pylist([{"segment": segment, "twice": twice.tobytes()}])

        parts = rows.select("node").mapInArrow(count, "segment long, once binary, twice binary")
        bits = np.zeros((SKETCH_ROWS * cells // SEGMENT, SEGMENT // 8), np.uint8)
        for row in parts.repartition("segment").mapInArrow(merge, "segment long, twice binary").collect():
            bits[row["segment"]] = np.frombuffer(row["twice"], np.uint8)
        return cls(bits.reshape(SKETCH_ROWS, -1))


def _exact_flag(rows: DataFrame) -> Column:
    """Whether a prefix needs the exact grouping: the one before it may be shared, so others may have it too."""
    screen = rows.sparkSession.sparkContext.broadcast(Screen.of(rows))

    @F.pandas_udf("boolean")
    def may_be_shared(parents: pd.Series) -> pd.Series:
        found = np.ones(len(parents), bool)  # the root is shared by all
        below_root = (parents.str.len() > 0).to_numpy()
        found[below_root] = screen.value.may_be_shared(parents[below_root].tolist())
        return pd.Series(found)

    return may_be_shared("parent")


def _hashed_lists(members: DataFrame) -> DataFrame:
    """(node, ends_sha256): the SHA-256 of each node's conversation ids, ascending and comma-joined.

    Ids become texts in parallel ranges. The hash of a list is sequential by
    nature, so its texts then stream through one task, which keeps only the hash.
    """
    def listed(batches):
        ids = ((n, i) for b in batches for n, i in zip(b["node"].to_pylist(), b["conv_id"].to_pylist(), strict=True))
        for node, group in groupby(ids, key=lambda pair: pair[0]):
            part = []
            for _, i in group:
                part.append(i)
                if len(part) == LISTED:
                    yield row(node, part)
                    part = []
            if part:
                yield row(node, part)

    def row(node, part):
        return pa.RecordBatch.from_pylist([{"node": node, "first": part[0], "ids": ",".join(map(str, part))}])

    def hashed(batches):
        texts = ((n, t) for b in batches for n, t in zip(b["node"].to_pylist(), b["ids"].to_pylist(), strict=True))
        for node, group in groupby(texts, key=lambda pair: pair[0]):
            seen = hashlib.sha256(next(group)[1].encode())
            for _, text in group:
                seen.update(b"," + text.encode())
            yield pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": seen.hexdigest()}])

    texts = (members.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
             .mapInArrow(listed, "node binary, first long, ids string"))
    return texts.repartition("node").sortWithinPartitions("node", "first").select("node", "ids").mapInArrow(
        hashed, "node binary, ends_sha256 string")


def _with_totals(rows: DataFrame) -> DataFrame:
    """``rows`` with their prefix's members: how many, the smallest, how many end there, and one of those."""
    totals = stored(rows.groupBy("node").agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("top"), F.count_if("ends").alias("n_ends"),
        F.min(F.when(F.col("ends"), F.col("conv_id"))).alias("ender")), "prefix-totals")
    limit = rows.count() / HEAVY
    heavy = F.broadcast(totals.where(F.col("n_convs") > limit))  # fewer than HEAVY prefixes can have so many
    light = totals.where(F.col("n_convs") <= limit)
    return rows.join(heavy, "node").unionByName(
        rows.join(heavy.select("node"), "node", "left_anti").join(light, "node"))


def _shared_nodes(rows: DataFrame, root: int) -> DataFrame:
    """The nodes of ``rows``, grouped exactly.

    Every node is represented by its smallest conversation, which also has all
    prefixes of that node. What a subtree sums up can therefore be summed along
    each conversation from its end, and then over the members of each prefix.
    """
    found = stored(_with_totals(rows), "prefix-members")
    upwards = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    stands = F.col("top") == F.col("conv_id")
    deepest = F.lag("depth").over(upwards).isNull()
    leaf = deepest & stands & (~F.col("ends") | (F.col("n_ends") == F.col("n_convs")))
    # below the last row of a conversation that goes on, its own tail hangs as one more child
    sums = (found.withColumn("stands", stands).withColumn("leaf", leaf.cast("long"))
            .withColumn("child", F.when(F.lag("depth").over(upwards).isNull(), ~F.col("ends"))
                        .otherwise(F.lag(stands).over(upwards)).cast("long"))
            .withColumn("saved", F.when(stands, (F.col("n_convs") - 1) * F.col("words")).otherwise(0))
            .withColumn("above", F.coalesce(F.lead("top").over(upwards), F.lit(root)))
            .withColumn("leaves", F.sum("leaf").over(upwards)).withColumn("saved", F.sum("saved").over(upwards))
            .where("stands or leaves + saved + child > 0"))
    one = F.when(F.col("stands"), F.struct("top", "depth", "above", "n_convs", "n_ends", "ender"))
    nodes = sums.groupBy("node").agg(
        F.max(one).alias("n"), F.sum("child").alias("n_children"), F.sum("leaves").alias("n_leaves"),
        F.sum("saved").alias("saved_tokens"))
    lists = _hashed_lists(found.where("ends and n_ends > 1").select("node", "conv_id"))
    few = F.sha2(F.coalesce(F.col("n.ender").cast("string"), F.lit("")), 256)
    return nodes.join(lists, "node", "left").select(
        F.col("n.top").alias("conv_id"), "n.depth", F.col("n.above").alias("parent_conv_id"), "n.n_convs",
        "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", few).alias("ends_sha256"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations, from the empty one (depth 0) down.

    ``turns`` has conv_id, turn, role and text; turns are ordered by ``turn``
    (null first), then role and text. Conversations without turns can be named in
    ``conversations`` (conv_id). Null roles and texts are empty, rows without a
    conv_id are left out, other columns are ignored. No conversations, no rows.

    Columns: conv_id, the smallest that starts so; depth, its turns;
    parent_conv_id, the conv_id of the opening one turn shorter (null at depth 0);
    n_convs, how many start so; n_children, distinct openings one turn longer;
    n_leaves, openings below it, itself included, that nobody continues;
    saved_tokens, words that need not be read again if each opening below it,
    itself included, is read once for all conversations that have it;
    ends_sha256, the hash of the ids of those that end here.

    A sketch screens the openings first. Where it proves that only one
    conversation has an opening, everything after it is that conversation's own
    and is reported from there; only the others are shuffled and grouped.
    """
    rows = stored(prefixes(turns), "prefixes")
    with_turns = rows.where("ends").select("conv_id")
    empty = with_turns.limit(0)
    if conversations is not None:
        empty = stored(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
                       .join(with_turns, "conv_id", "left_anti"), "without-turns")
    total, root = with_turns.unionByName(empty).agg(F.count("*"), F.min("conv_id")).first()

    rows = rows.withColumn("exact", _exact_flag(rows))
    ends = F.when(F.col("ends"), F.col("conv_id").cast("string")).otherwise("")
    tails = rows.where("not exact").select(
        "conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), F.lit(1).cast("long").alias("n_convs"),
        (~F.col("ends")).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"),
        F.lit(0).cast("long").alias("saved_tokens"), F.sha2(ends, 256).alias("ends_sha256"))
    shared = stored(rows.where("exact").drop("exact", "parent"), "maybe-shared")
    nodes = stored(_shared_nodes(shared, root), "trie-nodes")

    silent = _hashed_lists(empty.withColumn("node", F.lit(b""))).agg(F.max("ends_sha256").alias("listed"))
    top = nodes.where("depth = 1").agg(
        F.count("*").alias("n_children"), F.coalesce(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"),
        F.coalesce(F.sum("saved_tokens"), F.lit(0)).alias("saved_tokens")).join(F.broadcast(silent))  # one row each
    first = top.where(F.lit(total > 0)).select(
        F.lit(root).cast("long").alias("conv_id"), F.lit(0).cast("long").alias("depth"),
        F.lit(None).cast("long").alias("parent_conv_id"), F.lit(total).cast("long").alias("n_convs"),
        "n_children", "n_leaves", "saved_tokens", F.coalesce("listed", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    return first.unionByName(nodes).unionByName(tails).select(*NODE)
