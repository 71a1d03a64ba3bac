"""Removal of long passages that an earlier document already holds."""

from __future__ import annotations

import hashlib
import zlib

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import raw_texts, stored

WINDOW_WORDS = 50
# Words of the short phrases that stand for a passage while recurring passages are searched.
PHRASE_WORDS = 20

# Odd, so that it has an inverse modulo 2^64 and prefix sums give every phrase's polynomial hash.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def phrase_hashes(words: list[bytes], n: int) -> np.ndarray:
    """A 64-bit hash of every run of ``n`` words."""
    if len(words) < n:
        return np.zeros(0, dtype=np.uint64)
    codes = np.fromiter(map(zlib.crc32, words), dtype=np.uint64, count=len(words)) + np.uint64(1)
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(codes * _powers(_BASE, len(words)), out=sums[1:])
    out = (sums[n:] - sums[:-n]) * _powers(_INVERSE, len(words) - n + 1)
    return (out ^ (out >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)


def _sliding(reduce, values: np.ndarray, span: int) -> np.ndarray:
    """``reduce`` over every run of ``span`` values, from runs of doubling length."""
    out, length = values, 1
    while length * 2 <= span:
        out, length = reduce(out[:-length], out[length:]), length * 2
    if length < span:
        out = reduce(out[:len(values) - span + 1], out[span - length:])
    return out


def anchors(words: list[bytes], window: int = WINDOW_WORDS, phrase: int = PHRASE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the phrases that stand for the windows of a text.

    Every window of ``window`` words picks the phrase in it with the smallest
    hash. The choice depends on the window's words alone, so equal windows pick
    equal phrases wherever they occur, and few phrases cover a text.
    """
    if len(words) < window:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    hashes = phrase_hashes(words, phrase)
    span = window - phrase + 1
    lowest = _sliding(np.minimum, hashes, span)
    edge = np.zeros(span - 1, dtype=np.uint64)
    # a phrase is picked if it is the smallest of some window that holds it
    highest = _sliding(np.maximum, np.concatenate([edge, lowest, edge]), span)
    at = np.flatnonzero(highest == hashes)
    return at, hashes[at]


def _describe(batches, window: int, phrase: int):
    for batch in batches:
        digests, places, keys = [], [], []
        for text in raw_texts(batch):
            words = text.split()
            at, hashes = anchors(words, window, phrase)
            digests.append(xxhash.xxh3_128_digest(b" ".join(words)))
            places.append(at.astype(np.int32))
            keys.append(hashes.view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"),
             pa.array(digests, pa.binary()), pa.array(places, pa.list_(pa.int32())), pa.array(keys, pa.list_(pa.int64()))],
            ["doc_id", "text_key", "digest", "places", "phrases"])


def _locate(batches, window: int, phrase: int):
    """Windows of each text that hold a recurring phrase, as rows (doc_id, text_key, start, key)."""
    for batch in batches:
        texts = [t.split() for t in raw_texts(batch)]
        automaton = ahocorasick.Automaton()
        for words, places in zip(texts, batch.column("places").to_pylist(), strict=True):
            for i in places or ():
                automaton.add_word((b" " + b" ".join(words[i:i + phrase]) + b" ").decode("latin-1"), True)
        if not len(automaton):
            continue
        automaton.make_automaton()
        rows, starts, high, low = [], [], [], []
        for row, words in enumerate(texts):
            joined = b" " + b" ".join(words) + b" "
            edges = np.cumsum([0] + [len(w) + 1 for w in words])  # the space before each word, and the last one
            ends = np.fromiter((end for end, _ in automaton.iter(joined.decode("latin-1"))), dtype=np.int64)
            last = np.searchsorted(edges, ends)  # words before the space that ends the phrase
            covered = np.zeros(len(words) + 2, dtype=np.int64)
            np.add.at(covered, np.maximum(last - window, 0), 1)
            np.add.at(covered, last - phrase + 1, -1)
            found = np.flatnonzero(np.cumsum(covered)[:max(len(words) - window + 1, 0)] > 0)
            for s in found.tolist():
                key = xxhash.xxh3_128_intdigest(joined[edges[s]:edges[s + window]])
                high.append(key >> 64)
                low.append(key & 0xFFFFFFFFFFFFFFFF)
            starts.append(found)
            rows.append(np.full(len(found), row))
        if not high:
            continue
        rows = pa.array(np.concatenate(rows))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(rows), batch.column("text_key").take(rows),
             pa.array(np.concatenate(starts).astype(np.int32)),
             pa.array(np.array(high, dtype=np.uint64).view(np.int64)),
             pa.array(np.array(low, dtype=np.uint64).view(np.int64))],
            ["doc_id", "text_key", "start", "k1", "k2"])


def _cut(batches, window: int):
    """Remove the covered words of each text."""
    for batch in batches:
        n_words, removed, kept, digests = [], [], [], []
        columns = zip(raw_texts(batch), batch.column("copy").to_pylist(), batch.column("starts").to_pylist(), strict=True)
        for text, copy, starts in columns:
            words = text.split()
            total = len(words)
            if copy and total >= window:
                words = []
            elif starts:
                cover = np.zeros(total + 1, dtype=np.int64)
                np.add.at(cover, np.array(starts), 1)
                np.add.at(cover, np.array(starts) + window, -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(cover[:-1]) == 0).tolist()]
            joined = b" ".join(words)
            n_words.append(total)
            removed.append(total - len(words))
            kept.append(joined)
            digests.append(hashlib.sha256(joined).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(kept, pa.binary()).cast(pa.string()), pa.array(digests, pa.string())],
            ["doc_id", "n_words", "n_removed", "kept_text", "kept_sha256"])


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, phrase: int = PHRASE_WORDS) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, kept_text, kept_sha256.

    A word goes if it lies in a window of ``window`` consecutive words that also
    starts in a document with a smaller doc_id; windows are judged on the input.
    Words end at ASCII white space and are compared unchanged; ``kept_text`` joins
    the kept ones by one space.

    1. Each text is reduced to few short phrases that every window must contain
       one of; phrases found in two documents mark passages that may recur.
    2. The recurring phrases of each batch of documents are compiled into one
       Aho-Corasick automaton, a shard bounded by the batch, and every marked
       document is streamed through it to locate all their occurrences.
    3. Windows around an occurrence are matched over all documents by a 128-bit
       digest, and the smallest doc_id that holds a window owns it.

    Documents whose words all equal an earlier document's skip steps 2 and 3. A
    null text has no words. A row without a doc_id neither loses words nor
    counts as earlier. Rows that repeat a doc_id are judged alike. Only
    ``doc_id`` and ``text`` are read.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))
    described = stored(texts.mapInArrow(
        lambda batches: _describe(batches, window, phrase),
        "doc_id long, text_key long, digest binary, places array<int>, phrases array<long>"), "phrases")
    named = described.where("doc_id is not null")

    first = named.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    copies = (named.join(first.where("first < last"), "digest").where("doc_id > first")
              .select("doc_id", "text_key", F.lit(True).alias("copy")).distinct())
    originals = named.join(copies, ["doc_id", "text_key"], "left_anti")
    spots = originals.select("doc_id", "text_key", F.explode(F.arrays_zip("places", "phrases")).alias("p")).select(
        "doc_id", "text_key", F.col("p.places").alias("place"), F.col("p.phrases").alias("phrase"))
    # stored, so that the join below can split a phrase that very many documents share
    recurring = stored(spots.groupBy("phrase").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                       .where("first < last").select("phrase"), "recurring-phrases")
    marks = (spots.join(recurring, "phrase").groupBy("doc_id", "text_key")
             .agg(F.collect_set("place").alias("places")))

    marked = stored(texts.join(marks, ["doc_id", "text_key"]), "marked")
    windows = stored(marked.mapInArrow(lambda batches: _locate(batches, window, phrase),
                                       "doc_id long, text_key long, start int, k1 long, k2 long"), "windows")
    owners = (windows.groupBy("k1", "k2").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
              .where("first < last").select("k1", "k2", "first"))
    covered = (windows.join(owners, ["k1", "k2"]).where("doc_id > first").groupBy("doc_id", "text_key")
               .agg(F.collect_set("start").alias("starts")))

    verdicts = (copies.withColumn("starts", F.lit(None).cast("array<int>"))
                .unionByName(covered.withColumn("copy", F.lit(False))))
    rows = texts.join(verdicts, ["doc_id", "text_key"], "left")
    return rows.mapInArrow(lambda batches: _cut(batches, window),
                           "doc_id long, n_words long, n_removed long, kept_text string, kept_sha256 string")
