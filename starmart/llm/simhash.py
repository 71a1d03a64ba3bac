"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import raw_texts, stored
from starmart.operators.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
# Fingerprints per bucket up to which all its pairs are compared. Larger buckets are linked
# through shared one-bit variants instead, which finds the same components in linear work.
DENSE_BUCKET = 500

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_PLACE = np.arange(8, dtype=np.int64) * 256
_BLOCK = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a UTF-8 text as a signed integer.

    Letters A-Z are lower-cased, words end at ASCII white space, shingles count
    as often as they occur. Shorter texts are one shingle; a text without words
    gives zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    total = len(words) - n + 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n)), strict=False))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    seen = np.zeros(2048, dtype=np.int64)
    for start in range(0, total, _BLOCK):
        block = np.fromiter(hashes, dtype="<u8", count=min(_BLOCK, total - start))
        seen += np.bincount((block.view(np.uint8).reshape(-1, 8) + _BYTE_PLACE).ravel(), minlength=2048)
    ones = (seen.reshape(8, 256) @ _BITS_OF_BYTE).ravel()
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp): every row's fingerprint over its whole text."""
    def run(batches):
        for batch in batches:
            fps = [fingerprint(t, shingle_words) for t in raw_texts(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(fps, pa.int64())], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fp long")


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def close_links(fps: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints ``fp`` at most ``max_bits`` bits apart.

    The 64 bits are cut into ``max_bits + 2`` blocks. Fingerprints that close
    differ in at most ``max_bits`` blocks, so two whole blocks agree: joining on
    each pair of blocks meets every close pair, and keys of two blocks stay
    selective. Pairs are then verified by their Hamming distance.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    cuts = [64 * i // (max_bits + 2) for i in range(max_bits + 3)]
    masks = [(1 << hi) - (1 << lo) for lo, hi in zip(cuts, cuts[1:], strict=False)]
    keys = [F.struct(F.lit(i).alias("part"), F.col("fp").bitwiseAND(F.lit(_signed(a | b))).alias("bits"))
            for i, (a, b) in enumerate(combinations(masks, 2))]
    blocks = fps.select("fp", F.explode(F.array(*keys)).alias("k")).select("fp", "k.part", "k.bits")
    sizes = blocks.groupBy("part", "bits").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(blocks.join(sizes, ["part", "bits"]), "blocks")

    sparse = members.where(F.col("n") <= DENSE_BUCKET)
    pairs = (sparse.select("part", "bits", F.col("fp").alias("a"))
             .join(sparse.select("part", "bits", F.col("fp").alias("b")), ["part", "bits"])
             .where("a < b").where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
             .select("a", "b").distinct())

    # two fingerprints are within max_bits exactly if flipping max_bits / 2 bits of each can make them equal
    flips = F.array(F.lit(0).cast("long"), *(F.lit(_signed(1 << i)) for i in range(64)))
    variants = members.where(F.col("n") > DENSE_BUCKET).select("fp", F.col("fp").alias("v")).distinct()
    for _ in range(max_bits // 2):
        variants = (variants.withColumn("flip", F.explode(flips))
                    .select("fp", F.col("v").bitwiseXOR(F.col("flip")).alias("v")).distinct())
    centres = variants.groupBy("v").agg(F.min("fp").alias("b"))
    dense = variants.join(centres, "v").where("fp != b").select(F.col("fp").alias("a"), "b").distinct()
    return pairs.union(dense)


def simhash_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest doc_id reachable over links, itself
    included. Null texts count as empty; texts without words share fingerprint
    zero and are linked like any other. A row without a doc_id takes part and is
    labelled, but never names a component. Repeated rows are returned as often as
    they occur. Only ``doc_id`` and ``text`` are read.
    """
    rows = stored(fingerprints(docs, shingle_words), "fingerprints")
    groups = stored(rows.groupBy("fp").agg(F.min("doc_id").alias("first")), "fingerprint-groups")
    roots = connected_components(close_links(groups.select("fp"), max_bits))
    linked = (groups.join(roots, groups.fp == roots.node, "left")
              .select("fp", "first", F.coalesce("component", "fp").alias("root")))
    smallest = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = linked.join(smallest, "root").select("fp", "component_id")
    return rows.join(labels, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest doc_id.

    Rows without a doc_id cannot be told apart and stay. Rows that share a doc_id
    are told apart by their fingerprints, so a text that no other row is close to
    stays whatever its doc_id. Columns are unchanged.
    """
    named = docs.where("doc_id is not null")
    groups = stored(simhash_groups(named), "near-copies")
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_id"), F.col("fingerprint").alias("_fp"))
    repeated = groups.groupBy(F.col("doc_id").alias("_id")).agg(F.count("*").alias("_n")).where("_n > 1").select("_id")

    @F.pandas_udf("string")
    def hex_fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([f"{fingerprint((t or '').encode()) & (1 << 64) - 1:016x}" for t in texts], dtype=object)

    same_id = named.doc_id == F.col("_id")
    alone = named.join(first, same_id, "left_semi").join(repeated, same_id, "left_anti")
    shared = (named.join(repeated, same_id, "left_semi").withColumn("_print", hex_fingerprint("text"))
              .join(first, same_id & (F.col("_print") == F.col("_fp")), "left_semi")
              .dropDuplicates(["doc_id", "_print"]).drop("_print"))
    return alone.unionByName(shared).unionByName(docs.where("doc_id is null"))
