"""Word phrases that occur together far more often than chance, per language."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import raw_texts, stored
from starmart.operators.topk import top_n_per_group

MAX_WORDS = 3
MIN_COUNT = 10
TOP = 2000
# A phrase goes if a longer one that holds it has this share of its occurrences.
INSIDE_SHARE = 0.5

# A word's id takes this many bits, so that a phrase of three words is one 64-bit code.
ID_BITS = 21
_ID = (1 << ID_BITS) - 1
# Phrases in a hash container before it bursts into one container per next word.
BURST = 4096
# Phrases one task counts before it spills its largest subtrees.
ROOM = 1 << 20
# Texts are joined up to so many bytes and then turned into ids by so many words at once.
BLOCK_BYTES, BLOCK_WORDS = 1 << 22, 1 << 19
# Most bits of the filter of frequent phrases that every task gets (32 MB).
FILTER_BITS = 1 << 28
_BITMAP = 1 << 15  # bits of one value of bitmap_construct_agg

_BREAK = b"\xff"  # no UTF-8 text holds this byte
_CLEAN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r",
                         b"abcdefghijklmnopqrstuvwxyz " + 10 * _BREAK)


class _Words(dict):
    """Word ids of one language; a new word gets the next id of the shared vocabulary."""

    def __init__(self, vocabulary: Vocabulary, lang: str):
        super().__init__({_BREAK: 0})
        self.vocabulary, self.lang, self.seed = vocabulary, lang, xxhash.xxh64_intdigest(lang.encode(), 42)

    def __missing__(self, word: bytes) -> int:
        v = self.vocabulary
        self[word] = found = len(v.words)
        v.words.append(word)
        v.langs.append(self.lang)
        v.hashes.append(xxhash.xxh64_intdigest(word, self.seed))  # equals Spark's xxhash64(lang, word)
        return found


class Vocabulary:
    """The words one task has met: id 0 stands for the end of a piece of text."""

    def __init__(self):
        self.words, self.langs, self.hashes, self.by_lang = [b""], [""], array("Q", [0]), {}

    def ids(self, lang: str, words: list[bytes]) -> np.ndarray:
        if lang not in self.by_lang:
            self.by_lang[lang] = _Words(self, lang)
        return np.fromiter(map(self.by_lang[lang].__getitem__, words), np.int64, len(words))


class PhraseTrie:
    """Phrase counts: a trie over the first word ids whose leaves are hash containers.

    Phrases are codes of ``length`` ids, the first in the highest bits. A container
    that outgrows ``BURST`` becomes a node with one container per next word.
    """

    def __init__(self, length: int):
        self.length, self.root, self.size = length, {}, 0

    def add(self, codes: np.ndarray) -> None:
        codes, counts = np.unique(codes, return_counts=True)
        if len(codes):
            self._insert(self.root, 1, codes, counts)

    def _insert(self, node: dict, depth: int, codes: np.ndarray, counts: np.ndarray) -> None:
        prefixes = codes >> ID_BITS * (self.length - depth)
        starts = np.flatnonzero(np.diff(prefixes, prepend=-1))
        codes_of, counts_of = codes.tolist(), counts.tolist()
        ends = [*starts[1:].tolist(), len(codes_of)]
        for prefix, start, end in zip(prefixes[starts].tolist(), starts.tolist(), ends, strict=True):
            burst, child = node.get(prefix) or (False, {})
            if burst:
                self._insert(child, depth + 1, codes[start:end], counts[start:end])
                continue
            before = len(child)
            for i in range(start, end):
                code = codes_of[i]
                child[code] = child.get(code, 0) + counts_of[i]
            self.size += len(child) - before
            if len(child) > BURST and depth + 1 < self.length:
                burst, child = True, self._split(child, depth + 1)
            node[prefix] = burst, child

    def _split(self, container: dict, depth: int) -> dict:
        node = {}
        for code, n in container.items():
            node.setdefault(code >> ID_BITS * (self.length - depth), (False, {}))[1][code] = n
        return node

    def _entries(self, burst: bool, child: dict) -> Iterator[tuple[int, int]]:
        if not burst:
            yield from child.items()
            return
        for below in child.values():
            yield from self._entries(*below)

    def _weight(self, burst: bool, child: dict) -> int:
        return sum(self._weight(*below) for below in child.values()) if burst else len(child)

    def spill(self, keep: int = 0) -> Iterator[np.ndarray]:
        """Take out whole subtrees, largest first, until ``keep`` phrases are left: sorted runs of (code, count)."""
        run = []
        for prefix in sorted(self.root, key=lambda p: self._weight(*self.root[p]), reverse=True):
            if self.size <= keep:
                break
            subtree = self.root.pop(prefix)
            self.size -= self._weight(*subtree)
            run += self._entries(*subtree)
            if len(run) > ROOM // 8:
                yield self._sorted(run)
                run = []
        if run:
            yield self._sorted(run)

    @staticmethod
    def _sorted(run: list[tuple[int, int]]) -> np.ndarray:
        rows = np.array(run, dtype=np.int64)
        return rows[np.argsort(rows[:, 0])]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Texts of one language joined to blocks of bounded size (a longer text is a block of its own)."""
    held: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), raw_texts(batch), strict=True):
            held.setdefault(lang, []).append(text)
            sizes[lang] = sizes.get(lang, 0) + len(text)
            if sizes[lang] > BLOCK_BYTES:
                yield lang, _BREAK.join(held.pop(lang))
                sizes[lang] = 0
        if sum(sizes.values()) > 8 * BLOCK_BYTES:  # many languages
            yield from ((lang, _BREAK.join(texts)) for lang, texts in held.items())
            held, sizes = {}, {}
    yield from ((lang, _BREAK.join(texts)) for lang, texts in held.items())


def _word_blocks(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[str, list[bytes]]]:
    """The words of all texts in blocks; one that continues a text repeats the last ``length - 1`` words."""
    for lang, text in _blocks(batches):
        words = text.translate(_CLEAN).replace(_BREAK, b" \xff ").split()
        for start in range(0, len(words), BLOCK_WORDS):
            yield lang, words[start:start + BLOCK_WORDS + length - 1]


def _mixed(high, low):
    """The hash of a phrase from that of all its words but the last, and the last one's."""
    return (high << 5) ^ (high >> 13) ^ low


def _candidates(ids: np.ndarray, hashes: np.ndarray, length: int, frequent: np.ndarray | None) -> np.ndarray:
    """Codes of all phrases of ``length`` words whose two parts of one word less are both frequent."""
    if len(ids) < length:
        return np.empty(0, np.int64)
    n = len(ids) - length + 1
    fits, codes = np.ones(n, bool), np.zeros(n, np.int64)
    for i in range(length):
        word = ids[i:i + n]
        fits &= word > 0
        codes = (codes << ID_BITS) | word
    if frequent is not None:
        digest = hashes[ids]
        part = digest[:n + 1]
        for i in range(1, length - 1):
            part = _mixed(part, digest[i:i + n + 1])
        cell = part & np.uint64(len(frequent) * 8 - 1)
        known = (frequent[cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8)) & 1 > 0
        fits &= known[:-1] & known[1:]
    return codes[fits]


def _counter(length: int, frequent) -> Callable:
    """The task that counts phrases of ``length`` words and returns its counts as sorted runs."""
    def rows(run: np.ndarray, words: pa.Array, langs: pa.Array) -> pa.RecordBatch:
        ids = [(run[:, 0] >> ID_BITS * (length - 1 - i)) & _ID for i in range(length)]
        phrase = pc.binary_join_element_wise(*(words.take(pa.array(i)) for i in ids), pa.scalar(b" ", pa.binary()))
        return pa.RecordBatch.from_arrays(
            [langs.take(pa.array(ids[0])), phrase.cast(pa.string()), pa.array(run[:, 1])], ["lang", "phrase", "n"])

    def run(batches):
        vocabulary, trie = Vocabulary(), PhraseTrie(length)

        def spilled(keep: int = 0):
            words, langs = pa.array(vocabulary.words, pa.binary()), pa.array(vocabulary.langs)
            for part in trie.spill(keep):
                yield rows(part, words, langs)

        for lang, words in _word_blocks(batches, length):
            if len(vocabulary.words) + len(words) > _ID:  # all words of a block may be new
                yield from spilled()
                vocabulary, trie = Vocabulary(), PhraseTrie(length)
            ids = vocabulary.ids(lang, words)
            trie.add(_candidates(ids, np.frombuffer(vocabulary.hashes, np.uint64), length,
                                 None if frequent is None else frequent.value))
            if trie.size > ROOM:
                yield from spilled(ROOM // 2)
        yield from spilled()

    return run


def phrase_counts(docs: DataFrame, length: int, frequent=None) -> DataFrame:
    """(lang, phrase, n): occurrences of every phrase of ``length`` words, or of those ``frequent`` lets pass."""
    runs = docs.mapInArrow(_counter(length, frequent), "lang string, phrase string, n long")
    # the shuffle brings the runs together by prefix, so that they merge where they arrive
    prefix = F.substring_index("phrase", " ", 2)
    return (runs.withColumn("prefix", prefix).repartition("lang", "prefix")
            .groupBy("lang", "prefix", "phrase").agg(F.sum("n").alias("n")).drop("prefix"))


def _frequent_filter(counts: DataFrame):
    """A broadcast bit set of the hashed phrases of ``counts``: it may let others pass, but drops none of them."""
    size = _BITMAP
    wanted = 32 * counts.count()
    while size < min(wanted, FILTER_BITS):
        size *= 2
    hashes = F.transform(F.split("phrase", " "), lambda w: F.xxhash64("lang", w))
    digest = F.aggregate(F.slice(hashes, 2, MAX_WORDS), F.get(hashes, F.lit(0)), lambda high, low: F.shiftleft(
        high, 5).bitwiseXOR(F.shiftrightunsigned(high, 13)).bitwiseXOR(low))
    cells = counts.select((digest.bitwiseAND(F.lit(size - 1)) + 1).alias("cell"))
    maps = cells.groupBy(F.bitmap_bucket_number("cell").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits")).collect()
    bits = np.zeros(size // 8, np.uint8)
    for row in maps:
        start = (row["part"] - 1) * _BITMAP // 8
        bits[start:start + _BITMAP // 8] = np.frombuffer(row["bits"], np.uint8)
    return counts.sparkSession.sparkContext.broadcast(bits)


def _parts(words: int) -> list[tuple[int, int]]:
    """(start, length) of every shorter phrase of two words or more inside one of ``words`` words."""
    return [(start, n) for n in range(2, words) for start in range(1, words - n + 2)]


def _scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """``phrases`` (lang, phrase, a, words) with l, r and score of their weakest cut."""
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))

    def counted(part: str) -> DataFrame:
        return counts.select("lang", F.col("phrase").alias(part), F.col("a").alias(f"{part}_n"))

    sides = (cuts.withColumn("first", F.expr("substring_index(phrase, ' ', cut)"))
             .withColumn("rest", F.expr("substring_index(phrase, ' ', cut - words)"))
             .join(counted("first"), ["lang", "first"]).join(counted("rest"), ["lang", "rest"]))
    a, left, right = (F.col(c).cast("decimal(15,0)") for c in ("a", "first_n", "rest_n"))  # products pass 64 bits
    score = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (a * a), left * right)
    return (sides.groupBy("lang", "phrase", "a")
            .agg(F.min(F.struct(score.alias("score"), "cut", F.col("first_n").alias("l"), F.col("rest_n").alias("r")))
                 .alias("weakest"))
            .select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score"))


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP,
                 inside_share: float = INSIDE_SHARE) -> DataFrame:
    """Each language's ``top`` phrases of two and three words: lang, rank, phrase, a, l, r, n, score.

    A phrase lies within one piece of text between ``.,;:!?`` and line ends, with
    A-Z lower-cased. It scores a*a/(l*r) in millionths: ``a`` counts its
    occurrences, ``l`` and ``r`` those of its two parts where it is cut so that
    the score is lowest; ``n`` counts all words of the language. Phrases below
    ``min_count`` do not take part; neither do those of whose occurrences
    ``inside_share`` or more lie within one longer phrase that does.

    Phrases are counted exactly over all texts, one length after the other. Each
    task counts in a trie of hash containers and spills whole subtrees, so its
    memory is bounded. A phrase can only reach ``min_count`` if its parts do: a
    bit set of the frequent parts keeps most rare phrases out of the shuffle.
    A null text is empty, a null language counts as ``und``; repeated rows count
    each time, other columns are ignored. Counts may reach 10^15.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    words = stored(phrase_counts(texts, 1), "word-counts")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    levels, frequent = [words.where(F.col("n") >= min_count)], None
    for length in range(2, MAX_WORDS + 1):
        frequent = _frequent_filter(levels[-1])
        levels.append(stored(phrase_counts(texts, length, frequent).where(F.col("n") >= min_count), "phrase-counts"))
    counts = levels[0]
    for level in levels[1:]:
        counts = counts.unionByName(level)
    counts = counts.withColumnRenamed("n", "a")

    phrases = counts.withColumn("words", F.size(F.split("phrase", " "))).where("words > 1")
    inside = [phrases.where(F.col("words") == n).select("lang", "a", F.array_join(F.slice(
        F.split("phrase", " "), start, size), " ").alias("phrase"))
        for n in range(3, MAX_WORDS + 1) for start, size in _parts(n)]
    longer = inside[0]
    for part in inside[1:]:
        longer = longer.unionByName(part)
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    hidden = F.coalesce(F.col("longer") >= F.lit(inside_share) * F.col("a"), F.lit(False))
    kept = phrases.join(longer, ["lang", "phrase"], "left").where(~hidden).drop("longer")
    best = top_n_per_group(_scored(kept, counts), ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")],
                           "phrase", top)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


__all__ = ["PhraseTrie", "Vocabulary", "collocations", "phrase_counts"]
