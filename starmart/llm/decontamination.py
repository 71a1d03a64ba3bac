"""Search for benchmark items inside training documents."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import raw_texts

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
# UTF-8 bytes of item texts that one pass over the documents searches for; it bounds what is broadcast.
BLOCK_BYTES = 16 << 20


def shingles(text: bytes, n: int = SHINGLE_WORDS) -> set[bytes]:
    """The distinct runs of ``n`` lower-cased words; a shorter text is one shingle, one without words none."""
    words = text.lower().split()
    if len(words) < n:
        return {b" ".join(words)} if words else set()
    return set(map(b" ".join, zip(*(words[i:] for i in range(n)), strict=False)))


def _codes(words: list[bytes], n: int) -> np.ndarray:
    """32-bit codes of a text's shingles, in order; equal shingles have equal codes."""
    if not words:
        return np.zeros(0, dtype=np.uint32)
    n = min(n, len(words))
    each = np.fromiter(map(zlib.crc32, words), dtype=np.uint32, count=len(words)) + np.uint32(1)
    out = np.zeros(len(words) - n + 1, dtype=np.uint32)
    for i in range(n):
        out = (out ^ each[i:len(each) - n + 1 + i]) * np.uint32(0x01000193)
        out ^= out >> np.uint32(15)
    return out


class ItemIndex:
    """Bottom-k MinHash sketches of items, sized so that none contained in a document is missed.

    An item of ``s`` distinct shingles that is contained to ``threshold`` misses at
    most ``s - ceil(threshold * s)`` of them. Its sketch therefore takes one more:
    the k shingles with the smallest hashes. The sketch grows with the item's size
    class, not with the document, which is why short items are found inside
    documents of any length.
    """

    def __init__(self, items: list[tuple], threshold: float, n: int):
        self.items, self.threshold, self.n = items, threshold, n
        self.sets = [shingles(text, n) for _, text in items]
        self.need = [max(1, int(np.ceil(threshold * len(s) - 1e-9))) for s in self.sets]
        self.owners: dict[int, list[int]] = {}
        for i, (shingle_set, need) in enumerate(zip(self.sets, self.need, strict=True)):
            ranked = sorted(shingle_set, key=xxhash.xxh64_intdigest)
            for shingle in ranked[:len(ranked) - need + 1]:
                code = int(_codes(shingle.split(), n)[0])
                self.owners.setdefault(code, []).append(i)
        codes = np.fromiter(self.owners, dtype=np.uint32, count=len(self.owners))
        # one flag for each value of a code's low 24 bits passes over most of a text at once
        self.flags = np.zeros(1 << 24, dtype=bool)
        self.flags[codes & np.uint32(0xFFFFFF)] = True

    def search(self, text: bytes) -> Iterator[tuple[int, float]]:
        """(item number, containment) of every item held by the text."""
        codes = _codes(text.lower().split(), self.n)
        hits = codes[self.flags[codes & np.uint32(0xFFFFFF)]]
        near = {i for code in set(hits.tolist()) for i in self.owners.get(code, ())}
        if near:
            own = shingles(text, self.n)
            for i in sorted(near):
                shared = len(self.sets[i] & own)
                if shared >= self.need[i]:
                    yield i, shared / len(self.sets[i])


def _blocks(items: DataFrame, block_bytes: int) -> Iterator[list[tuple]]:
    """The items in runs of at most ``block_bytes`` of text (or one item)."""
    block, size = [], 0
    for item in items.toLocalIterator():
        text = (item.text or "").encode()
        if block and size + len(text) > block_bytes:
            yield block
            block, size = [], 0
        block.append((item.item_id, text))
        size += len(text)
    yield block


def find_items(docs: DataFrame, items: DataFrame, threshold: float = CONTAINMENT, shingle_words: int = SHINGLE_WORDS,
               block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(doc_id, item_id, containment) for every item that a document contains.

    An item is contained if at least ``threshold`` of its distinct five-word
    shingles occur in the document, checked on the shingles themselves after a
    sketch search. Letters A-Z compare without case and words end at ASCII white
    space. Items under five words match documents made of just these words; items
    and documents without words match nothing. Items are searched block by block,
    each broadcast under ``block_bytes``; documents are never shuffled. Repeated
    rows give repeated results, and a row without a doc_id is reported with null.
    """
    def search_block(block: list[tuple]) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches):
            index = ItemIndex(shared.value, threshold, shingle_words)
            for batch in batches:
                found = [(row, index.items[i][0], share) for row, text in enumerate(raw_texts(batch))
                         for i, share in index.search(text)]
                rows = pa.array([f[0] for f in found], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(rows), pa.array([f[1] for f in found], pa.int64()),
                     pa.array([f[2] for f in found], pa.float64())], ["doc_id", "item_id", "containment"])

        return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            run, "doc_id long, item_id long, containment double")

    ordered = items.select(F.col("item_id").cast("long"), "text")
    return reduce(DataFrame.union, map(search_block, _blocks(ordered, block_bytes)))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain an item; columns and all other rows are unchanged.

    The documents are judged where they lie, so rows that repeat a doc_id or have none are each judged by their text.
    """
    for block in _blocks(items.select(F.col("item_id").cast("long"), "text"), BLOCK_BYTES):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def clean(batches, shared=shared):
            index = ItemIndex(shared.value, CONTAINMENT, SHINGLE_WORDS)
            for batch in batches:
                keep = [next(index.search(text), None) is None for text in raw_texts(batch)]
                yield batch.filter(pa.array(keep, pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
