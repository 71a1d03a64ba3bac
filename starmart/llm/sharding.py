"""Balanced shards of a corpus by a k-d tree over document metadata."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.common import stored

N_SHARDS = 16
# A split may leave a group of equal texts whole if that moves it off the median by this share of a shard.
GROUP_SLACK = 0.05
# Bits of a key that one pass resolves; a pass returns at most 2^PASS_BITS sums per tree node.
PASS_BITS = 11
# Bits of a metadata coordinate, of the hash that orders texts at one coordinate, and of the doc_id's hash.
POINT_BITS = 22
# Rows of a shard are numbered in so many independent runs.
NUMBERING_RUNS = 1024


@dataclass
class Node:
    """A leaf of the growing tree: the rows that meet ``where``, to be cut into ``leaves`` shards."""

    where: Column
    leaves: int
    first: int


def text_metadata(text: Column) -> dict[str, Column]:
    """Measures of a text between 0 and 1: its size, its script and the length of its lines.

    They depend on the text alone, so equal texts lie at one point of the tree.
    """
    size, chars = F.octet_length(text), F.char_length(text)
    lines = chars - F.char_length(F.replace(text, F.lit("\n"), F.lit(""))) + 1
    return {
        "size": F.log2(1.0 + size) / 32,
        "script": (size - chars) / F.greatest(size, F.lit(1)),
        "line": F.log2(1.0 + chars / lines) / 32,
    }


def _hash_bits(column: Column) -> Column:
    return F.xxhash64(column).bitwiseAND(F.lit((1 << POINT_BITS) - 1))


def _widest(rows: DataFrame, nodes: list[Node], dims: list[str]) -> list[str]:
    """The dimension along which each node's rows spread most."""
    spread = [F.array(*(F.max(F.when(n.where, F.col(d))) - F.min(F.when(n.where, F.col(d))) for d in dims))
              for n in nodes]
    found = rows.agg(*(s.alias(f"n{i}") for i, s in enumerate(spread))).first()
    return [max(dims, key=lambda d, f=f: f[dims.index(d)] or 0) for f in found]


class _Median:
    """The search for one node's weighted median, a few bits of the sort key at a time."""

    def __init__(self, node: Node, dim: str, shard_bytes: float):
        self.node, self.shard_bytes = node, shard_bytes
        self.key, self.bits, self.low = F.col(dim), 2 * POINT_BITS, 0
        self.inside, self.same, self.before = node.where, None, F.lit(False)
        self.left, self.aim, self.cut = 0, None, None

    def digit(self) -> Column:
        return F.shiftright(self.key - F.lit(self.low), max(self.bits - PASS_BITS, 0))

    def narrow(self, sums: list[tuple[int, int]]) -> None:
        """Take in the bytes per digit: settle the cut, or go on inside the digit that holds the median."""
        if self.aim is None:
            self.aim = sum(size for _, size in sums) * (self.node.leaves // 2) / self.node.leaves
        shift = max(self.bits - PASS_BITS, 0)
        slack = self.shard_bytes * (GROUP_SLACK if shift == 0 else GROUP_SLACK / 10)
        digit = 0
        for digit, size in sums:
            below, above = self.aim - self.left, self.left + size - self.aim
            if above < 0:
                self.left += size
                continue
            if min(below, above) > slack and (shift or self.same is None):
                self._descend(digit, shift)
            else:
                self._settle(self.low + ((digit + (above < below)) << shift))
            return
        self._settle(self.low + ((digit + 1) << shift))

    def _descend(self, digit: int, shift: int) -> None:
        self.low += digit << shift
        self.bits = shift
        width = F.lit(self.low + (1 << shift))
        self.inside = self.node.where & (self.key >= F.lit(self.low)) & (self.key < width)
        if shift == 0:  # one group of equal texts holds the median: go on by the doc_id's hash
            self.before, self.same = self.key < F.lit(self.low), self.key == F.lit(self.low)
            self.inside = self.node.where & self.same
            self.key, self.bits, self.low = F.col("doc_hash"), POINT_BITS, 0
        elif self.same is not None:
            self.inside = self.inside & self.same

    def _settle(self, at: int) -> None:
        side = self.key < F.lit(at)
        self.cut = side if self.same is None else self.before | (self.same & side)


def _split(rows: DataFrame, nodes: list[Node], dims: list[str], shard_bytes: float) -> list[Node]:
    """Cut each node at its weighted median (or at the share its leaves ask for), all nodes at once."""
    searches = [_Median(n, d, shard_bytes) for n, d in zip(nodes, _widest(rows, nodes, dims), strict=True)]
    while active := [i for i, s in enumerate(searches) if s.cut is None]:
        node = digit = F.lit(None).cast("long")
        for i in active:
            node = F.when(searches[i].inside, F.lit(i)).otherwise(node)
            digit = F.when(searches[i].inside, searches[i].digit()).otherwise(digit)
        sums = (rows.select(node.alias("node"), digit.alias("digit"), "size").where("node is not null")
                .groupBy("node", "digit").agg(F.sum("size").alias("bytes")).orderBy("node", "digit").collect())
        for i in active:
            searches[i].narrow([(r.digit, r.bytes) for r in sums if r.node == i])
    out = []
    for s in searches:
        n, half = s.node, s.node.leaves // 2
        out += [Node(n.where & s.cut, half, n.first), Node(n.where & ~s.cut, n.leaves - half, n.first + half)]
    return out


def _numbered(placed: DataFrame) -> DataFrame:
    """``placed`` with ``slot``: each shard's rows numbered from 0, in parallel runs whose offsets are summed."""
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("shard", "run").agg(F.count("*").alias("n"))
    # at most NUMBERING_RUNS rows per shard
    offsets = counts.select("shard", "run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("shard", "run").orderBy("doc_id", "text_crc32", "size")
    return (placed.withColumn("place", F.row_number().over(within) - 1).join(F.broadcast(offsets), ["shard", "run"])
            .withColumn("slot", F.col("offset") + F.col("place")))


def kd_shards(docs: DataFrame, metadata: dict[str, Column] | None = None, n_shards: int = N_SHARDS) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, law, shard, slot, grown_shard.

    ``size`` is the text's UTF-8 bytes plus one (null: none), and shards hold
    nearly equal sums of it (law ``bytes``). The corpus is split recursively at
    weighted medians along whichever metadata dimension spreads most, until a
    leaf holds one shard's share. Medians are found over all rows by sums per
    digit of the coordinate, so the driver sees a bounded histogram and never a
    row. Ties are ordered by the text's hash: equal texts share a shard, unless
    their group is so large that a shard's share demands a cut through it.

    ``metadata`` maps names to measures between 0 and 1 (null counts as 0);
    by default they come from the text alone. ``slot`` numbers a shard's rows
    without gaps from 0. Repeated rows and rows without a doc_id each get a slot
    of their own. ``grown_shard`` is null under this law.
    """
    text = F.coalesce("text", F.lit(""))
    metadata = metadata or text_metadata(text)
    points = [F.least(F.greatest(F.coalesce(m.cast("double"), F.lit(0.0)), F.lit(0.0)), F.lit(1.0))
              * ((1 << POINT_BITS) - 1) for m in metadata.values()]
    dims = [f"d{i}" for i in range(len(points))]
    rows = stored(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), _hash_bits("doc_id").alias("doc_hash"),
        *((F.shiftleft(p.cast("long"), POINT_BITS) + _hash_bits(text)).alias(d)
          for d, p in zip(dims, points, strict=True))), "shard-metadata")

    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    leaves, open_nodes = [], [Node(F.lit(True), n_shards, 0)]
    while open_nodes:
        leaves += [n for n in open_nodes if n.leaves == 1]
        open_nodes = [n for n in open_nodes if n.leaves > 1]
        if open_nodes:
            open_nodes = _split(rows, open_nodes, dims, total / n_shards)
    shard = F.lit(0)
    for leaf in leaves:
        shard = F.when(leaf.where, F.lit(leaf.first)).otherwise(shard)
    placed = stored(rows.select("doc_id", "size", "text_crc32", shard.alias("shard"),
                                F.pmod("doc_hash", F.lit(NUMBERING_RUNS)).alias("run")), "placed")
    return _numbered(placed).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
