"""Removal of multi-line passages that repeat across a corpus."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starmart.llm.common import raw_texts, stored


def filled(lines: list[bytes]) -> list[int]:
    """The places of the lines that hold more than white space."""
    return [i for i, line in enumerate(lines) if line.strip()]


def pair_hashes(text: bytes) -> np.ndarray:
    """A rolling hash over every two neighbouring lines of a text; lines of white space are passed over."""
    hashes = np.fromiter((xxhash.xxh64_intdigest(x) for x in text.split(b"\n") if x.strip()), dtype=np.uint64)
    rolling = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:]
    return rolling ^ (rolling >> np.uint64(29))


def _list_pairs(batches):
    for batch in batches:
        keys = [pair_hashes(text).view(np.int64) for text in raw_texts(batch)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), pa.array(keys, pa.list_(pa.int64()))],
            ["doc_id", "text_key", "pairs"])


def _read_pairs(batches):
    """The bytes of each text's listed pairs, with all that lies between the two lines."""
    for batch in batches:
        row, number, chunks = [], [], []
        for i, (text, listed) in enumerate(zip(raw_texts(batch), batch.column("numbers").to_pylist(), strict=True)):
            lines = text.split(b"\n")
            at = filled(lines)
            for k in listed:
                row.append(i)
                number.append(k)
                chunks.append(b"\n".join(lines[at[k]:at[k + 1] + 1]))
        row = pa.array(row, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(row), batch.column("text_key").take(row), pa.array(number, pa.int32()),
             pa.array(chunks, pa.binary())], ["doc_id", "text_key", "number", "chunk"])


@F.pandas_udf(StringType())
def _without_pairs(texts: pd.Series, drops: pd.Series) -> pd.Series:
    """Each text without the pairs of lines whose numbers are listed; null where nothing is listed."""
    def cut(text, drop):
        lines = text.encode().split(b"\n")
        at, keep = filled(lines), np.ones(len(lines), dtype=bool)
        for k in drop.tolist():
            keep[at[k]:at[k + 1] + 1] = False
        return b"\n".join(lines[i] for i in np.flatnonzero(keep).tolist()).decode()

    return pd.Series([None if d is None else cut(t, d) for t, d in zip(texts, drops, strict=True)], dtype=object)


def remove_repeated_chunks(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated multi-line passages cut from ``text``; all other columns pass through.

    A line goes if it lies in a pair of neighbouring lines that an earlier place
    in the corpus (smaller doc_id, then position) holds too. The pairs of a
    repeated passage overlap, so it goes as a whole, wherever it lies and from
    two lines on. Pairs are judged on the input, and a pair that overlaps its own
    first occurrence is no repeat. The first occurrence of every line stays.

    Pairs meet by a 64-bit rolling hash, and one goes only if its bytes equal the
    first occurrence's. Lines of white space do not count as lines: they go
    inside a repeated passage and stay elsewhere. Lines that repeat alone stay.
    Every document is kept, with an empty text if all of it was repeated; null
    texts stay null. A row without a doc_id stays whole and counts for nothing;
    rows that repeat both doc_id and text are treated alike.
    """
    texts = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    listed = stored(texts.mapInArrow(_list_pairs, "doc_id long, text_key long, pairs array<long>"), "line-pairs")
    pairs = listed.select("doc_id", "text_key", F.posexplode("pairs").alias("number", "pair"))
    # stored, as are the first places below, so that the joins can split a pair that very many documents share
    repeated = stored(pairs.groupBy("pair").agg(F.count("*").alias("n")).where("n > 1").select("pair"), "repeated-pairs")
    marks = pairs.join(repeated, "pair").groupBy("doc_id", "text_key").agg(F.collect_set("number").alias("numbers"))
    found = stored(texts.join(marks, ["doc_id", "text_key"]).mapInArrow(
        _read_pairs, "doc_id long, text_key long, number int, chunk binary"), "pair-texts")

    # grouping by the bytes themselves tells pairs apart whose hashes collide
    place = F.struct("doc_id", "text_key", "number")
    first = stored(found.groupBy("chunk").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                   .where("first < last").select("chunk", "first"), "first-places")
    overlaps = place == F.struct("first.doc_id", "first.text_key", (F.col("first.number") + 1).alias("number"))
    drops = (found.join(first, "chunk").where((place > F.col("first")) & ~overlaps)
             .groupBy("doc_id", "text_key").agg(F.collect_set("number").alias("drop")))
    rows = (docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"))
            .join(drops, ["doc_id", "text_key"], "left"))
    text = F.col("row.text")
    cut = _without_pairs(F.when(F.col("drop").isNotNull(), text), "drop")
    return rows.withColumn("cut", cut).select(
        *(F.coalesce("cut", text).alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns))
