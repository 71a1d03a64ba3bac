"""Training sequences packed from lexically related documents."""

from __future__ import annotations

import os
import string
import struct
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from starmart.llm.common import raw_texts, stored

SEQUENCE_TOKENS = 4096
TOKENIZER = "word_bpe_49k.json"
END_ID = 2
# Documents and tokens of one index shard, at most (a longer document is a shard of its own), and tokens of a partition.
SHARD_DOCS = 1024
SHARD_TOKENS = 4 << 20
PARTITION_TOKENS = 8 << 20
# Words whose ids a Python worker remembers.
CACHE_WORDS = 600_000
BM25_K1, BM25_B = 1.2, 0.75
# Terms of a document that decide where it is sorted.
KEY_TERMS = 6
PUNCTUATION = string.punctuation.encode()
# Letters below this code point are lower-cased alike by every Unicode version.
LATIN_END = 0x250


class WordTokenizer:
    """Token ids of whole texts by a tokenizer that never joins words over white space; known words are remembered."""

    _open: dict[str, WordTokenizer] = {}

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.code = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.dtype = np.dtype(self.code).newbyteorder("<")
        # the byte-level spelling of Latin letters, in which the model takes a word
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelling = {c: spell(chr(c))[0][0] for c in range(ord("a"), LATIN_END) if chr(c).isalpha()}
        self.known: dict[bytes, bytes] = {}

    @classmethod
    def get(cls, path: str) -> WordTokenizer:
        """One per Python worker, kept from task to task."""
        if path not in cls._open:
            cls._open[path] = cls(path)
        return cls._open[path]

    def encode(self, text: bytes) -> bytes:
        """Little-endian ids of ``dtype``."""
        words = text.split()
        found = list(map(self.known.get, words))
        if None in found:
            if len(self.known) > CACHE_WORDS:
                self.known.clear()
            for i, ids in enumerate(found):
                if ids is None:
                    found[i] = self.known.get(words[i]) or self._learn(words[i])
        return b"".join(found)

    def _learn(self, word: bytes) -> bytes:
        """The ids of an unknown word; the punctuation after a letters-only word is a unit of its own."""
        core = word.rstrip(PUNCTUATION)
        letters = unicodedata.normalize("NFC", core.decode()).lower()
        if letters.isalpha() and ord(max(letters)) < LATIN_END:
            if tail := word[len(core):]:
                ids = (self.known.get(core) or self._learn(core)) + (self.known.get(tail) or self._learn(tail))
            else:
                # such a word passes the tokenizer's own splitting whole, so the model can have it directly
                tokens = self.tokenizer.model.tokenize(letters.translate(self.spelling))
                ids = struct.pack(f"<{len(tokens)}{self.code}", *(t.id for t in tokens))
        else:
            ids = np.array(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids, self.dtype).tobytes()
        self.known[word] = ids
        return ids


def tokenized(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """(doc_id, doc_tokens, ids): ids of each text and the end id."""
    path = os.path.join(tokenizer_dir, TOKENIZER)

    def run(batches):
        tokenizer = WordTokenizer.get(path)
        end = np.array([END_ID], dtype=tokenizer.dtype).tobytes()
        for batch in batches:
            ids = [tokenizer.encode(t) + end for t in raw_texts(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(i) // tokenizer.dtype.itemsize for i in ids], pa.int64()),
                 pa.array(ids, pa.binary())], ["doc_id", "doc_tokens", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, doc_tokens long, ids binary")


def _arrays(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The token ids of each row; they take two bytes each where the vocabulary allows it."""
    for n_tokens, data in zip(batch.column("doc_tokens").to_pylist(), batch.column("ids"), strict=True):
        data = data.as_py()
        yield np.frombuffer(data, dtype=f"<u{len(data) // n_tokens}")


@dataclass
class Statistics:
    """What BM25 needs to know of a collection: documents, tokens, and for each term the documents that have it."""

    docs: int
    tokens: int
    having: np.ndarray

    @classmethod
    def of(cls, docs: list[np.ndarray]) -> Statistics:
        return cls(len(docs), sum(map(len, docs)), np.bincount(np.concatenate([np.unique(d) for d in docs])))

    @classmethod
    def count(cls, rows: DataFrame) -> Statistics:
        """Over all rows of ``tokenized``. Only one number per term of the vocabulary reaches the driver."""
        def run(batches):
            having = np.zeros(0, dtype=np.int64)
            for batch in batches:
                if batch.num_rows:
                    found = np.bincount(np.concatenate([np.unique(d) for d in _arrays(batch)]), minlength=len(having))
                    found[:len(having)] += having
                    having = found
            terms = np.flatnonzero(having)
            yield pa.RecordBatch.from_arrays([pa.array(terms, pa.int64()), pa.array(having[terms], pa.int64())],
                                             ["term", "n"])

        docs, tokens = rows.agg(F.count("*"), F.coalesce(F.sum("doc_tokens"), F.lit(0))).first()
        found = (rows.select("doc_tokens", "ids").mapInArrow(run, "term long, n long")
                 .groupBy("term").agg(F.sum("n").alias("n")).collect())
        having = np.zeros(max((r.term for r in found), default=0) + 1, dtype=np.int64)
        having[[r.term for r in found]] = [r.n for r in found]
        return cls(docs, tokens, having)

    def term_weights(self) -> np.ndarray:
        # a term in over half of the documents tells none apart: its weight is not positive
        return np.maximum(np.log((self.docs - self.having + 0.5) / (self.having + 0.5)), 0.0)

    def length_factor(self, sizes):
        """What a document's length adds to its term counts in the BM25 formula."""
        return BM25_K1 * (1 - BM25_B + BM25_B * sizes * self.docs / self.tokens)


def with_key(rows: DataFrame, statistics: Statistics) -> DataFrame:
    """``rows`` and a lexical sort key: each document's terms of the highest BM25 weight, the highest first.

    Terms that no other document has lead to no neighbour and are left out.
    """
    def run(batches):
        weights = np.where(statistics.having > 1, statistics.term_weights(), 0.0)
        for batch in batches:
            keys = []
            for doc in _arrays(batch):
                terms, counts = np.unique(doc, return_counts=True)
                scores = weights[terms] * counts / (counts + statistics.length_factor(len(doc)))
                top = np.argsort(-scores, kind="stable")[:KEY_TERMS]
                keys.append(terms[top[scores[top] > 0]].astype(">u4").tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.binary())],
                                             [*batch.schema.names, "key"])

    return rows.mapInArrow(run, "doc_id long, doc_tokens long, ids binary, key binary")


class Bm25Index:
    """An inverted index over the token ids of one shard's documents.

    Terms are weighed by the ``statistics`` of the whole collection; by default the shard is all of it.
    """

    def __init__(self, docs: list[np.ndarray], statistics: Statistics | None = None):
        statistics = statistics or Statistics.of(docs)
        counted = [np.unique(d, return_counts=True) for d in docs]
        self.terms = [terms for terms, _ in counted]
        sizes = np.array([len(d) for d in docs], dtype=np.float64)
        owner = np.repeat(np.arange(len(docs)), [len(t) for t in self.terms])
        terms = np.concatenate(self.terms)
        counts = np.concatenate([c for _, c in counted]).astype(np.float64)
        order = np.argsort(terms, kind="stable")
        self.posted = owner[order]
        self.first = np.zeros(len(statistics.having) + 1, dtype=np.int64)
        np.cumsum(np.bincount(terms, minlength=len(self.first) - 1), out=self.first[1:])
        weight = statistics.term_weights()
        length = statistics.length_factor(sizes)
        self.weights = (weight[terms] * counts * (BM25_K1 + 1) / (counts + length[owner]))[order]
        self.useful = weight > 0
        self.n = len(docs)

    def neighbours(self, doc: int) -> np.ndarray:
        """All documents, those that score highest for the terms of ``doc`` first."""
        terms = self.terms[doc]
        terms = terms[self.useful[terms]]
        starts, sizes = self.first[terms], self.first[terms + 1] - self.first[terms]
        at = np.repeat(starts - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
        scores = np.bincount(self.posted[at], weights=self.weights[at], minlength=self.n)
        return np.argsort(-scores, kind="stable")


def pack(docs: list[np.ndarray], room: int = SEQUENCE_TOKENS,
         statistics: Statistics | None = None) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that fill sequences of ``room`` tokens.

    A seed document opens a sequence, and the unused documents most like it fill
    it. The last one is cut where the sequence is full, and its rest is the
    next seed, so only the last sequence has padding.
    """
    index = Bm25Index(docs, statistics)
    unused = np.ones(len(docs), dtype=bool)
    sequence = offset = 0
    seed, done = 0, 0
    while True:
        unused[seed] = False
        ranked = None
        queue = [(seed, done)]
        while queue:
            doc, start = queue.pop()
            length = min(room - offset, len(docs[doc]) - start)
            yield doc, start, length, sequence, offset
            offset += length
            if offset == room:
                sequence, offset = sequence + 1, 0
                if start + length < len(docs[doc]):
                    seed, done = doc, start + length
                    break
            if ranked is None:
                ranked = iter(index.neighbours(seed))
            doc = next((d for d in ranked if unused[d]), None)
            if doc is None:
                return
            if offset == 0:
                seed, done = int(doc), 0
                break
            unused[doc] = False
            queue.append((int(doc), 0))


def _shards(batches) -> Iterator[tuple[list, list[np.ndarray]]]:
    """A partition's documents in runs of one shard each."""
    ids, docs, tokens = [], [], 0
    for batch in batches:
        for doc_id, doc in zip(batch.column("doc_id").to_pylist(), _arrays(batch), strict=True):
            if docs and (len(docs) == SHARD_DOCS or tokens + len(doc) > SHARD_TOKENS):
                yield ids, docs
                ids, docs, tokens = [], [], 0
            ids.append(doc_id)
            docs.append(doc)
            tokens += len(doc)
    if docs:
        yield ids, docs


def _pack_partition(batches, statistics: Statistics):
    sequence_id = TaskContext.get().partitionId() << 40
    for ids, docs in _shards(batches):
        pieces = list(pack(docs, statistics=statistics))
        for at in range(0, len(pieces), 2048):
            rows = pieces[at:at + 2048]
            yield pa.RecordBatch.from_arrays(
                [pa.array([ids[d] for d, *_ in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
                 pa.array([r[2] for r in rows], pa.int64()),
                 pa.array([docs[d][s:s + n].astype("<u4").tobytes() for d, s, n, *_ in rows], pa.binary()),
                 pa.array([len(docs[d]) for d, *_ in rows], pa.int64()),
                 pa.array([sequence_id + r[3] for r in rows], pa.int64()), pa.array([r[4] for r in rows], pa.int64())],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
        sequence_id += pieces[-1][3] + 1


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """One row per piece: doc_id, start, length, ids, doc_tokens, sequence_id, offset.

    Every text is tokenized whole and closed by an end id; null and empty texts
    are just that id. Documents are sorted by their highest-weighted terms, so that
    copies and texts about the same rare terms lie together, and dealt into shards.
    Each shard has a BM25 index over its documents, with the term weights of all
    documents, from which the neighbours of a seed fill its sequence of 4,096
    tokens. A neighbour that other terms sort into another shard is not found: a
    search of every shard for every seed would grow with the square of the corpus.
    Each id lies in
    exactly one piece; a shard's last sequence alone is left to be padded. ``ids``
    are little-endian 32-bit numbers, ``start`` counts the document's ids before
    the piece, ``offset`` the sequence's. Repeated rows and rows without a doc_id
    are packed like any other. ``tokenizer_dir`` defaults to TOKENIZER_DIR.
    """
    rows = stored(tokenized(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"]), "tokenized")
    statistics = Statistics.count(rows)
    # the second key keeps copies together, the third deals them out, however many
    order = ["key", F.crc32("ids"), F.xxhash64("doc_id")]
    return (with_key(rows, statistics).repartitionByRange(statistics.tokens // PARTITION_TOKENS + 1, *order)
            .sortWithinPartitions(*order)
            .mapInArrow(lambda batches: _pack_partition(batches, statistics),
                        "doc_id long, start long, length long, ids binary, doc_tokens long, "
                        "sequence_id long, offset long"))
