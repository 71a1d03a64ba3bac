"""Ready-made jobs over a corpus folder: each takes a session and the folder of parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import table
from starmart.llm.decontamination import find_items
from starmart.llm.embedding_dedup import similarity_groups
from starmart.llm.html_extraction import extract_main_text
from starmart.llm.line_dedup import remove_repeated_chunks
from starmart.llm.packing import pack_documents
from starmart.llm.phrase_dedup import remove_repeated_passages
from starmart.llm.phrase_mining import collocations
from starmart.llm.secret_scan import FORMS, find_secrets, listed
from starmart.llm.sharding import kd_shards
from starmart.llm.simhash import simhash_groups
from starmart.llm.source_mixing import cycled_weights, mix_sources, word_count
from starmart.llm.toxicity import ToxicityModel

# One document in so many is held out of training, chosen by a checksum of its id.
FOLDS = 5


def simhash_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by SimHash fingerprints at most two bits apart."""
    return simhash_groups(table(spark, sf_dir, "documents"))


def _held_out() -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(FOLDS)) == 0


def toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """The toxicity model fitted on the labelled documents that are not held out."""
    labels = table(spark, sf_dir, "labels").where(~_held_out()).select("doc_id", "toxic")
    return ToxicityModel.fit(table(spark, sf_dir, "documents"), labels)


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's toxicity score: doc_id, held_out, score (0 to 1), predicted (1 from a score of 0.5)."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    return toxicity_model(spark, sf_dir).score(docs).select(
        "row.doc_id", "score").select(
        "doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def line_chunk_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents (doc_id, text) without the multi-line chunks that an earlier place in the corpus holds."""
    return remove_repeated_chunks(table(spark, sf_dir, "documents").select("doc_id", "text"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, one row per pair: doc_id, item_id, containment."""
    return find_items(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))


def passage_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's words after removing 50-word passages that a document with a smaller doc_id holds."""
    return remove_repeated_passages(table(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", "kept_sha256")


def embedding_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings by cosine: vec_id, n_links, component_id, kept."""
    return similarity_groups(table(spark, sf_dir, "embeddings"))


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents dealt into 16 shards of nearly equal bytes, each row with its slot."""
    return kd_shards(table(spark, sf_dir, "documents"))


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts of the known forms, a digest of their places, and all places as text."""
    found = find_secrets(table(spark, sf_dir, "documents"))
    known = F.filter("secrets", lambda s: s["kind"] != "entropy")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, FORMS), F.sha2(listed(known), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into token sequences, one row per piece with a checksum of its ids."""
    return pack_documents(table(spark, sf_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each language's 2,000 strongest phrases of two and three words: lang, rank, phrase, a, l, r, n, score."""
    return collocations(table(spark, sf_dir, "documents"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A mix of all documents that weighs the sources 5, 2, 1 in turn and holds half as many words again."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("words"))
    mixed = mix_sources(docs, "words", "source", cycled_weights(docs, "source", (5.0, 2.0, 1.0)))
    return mixed.select("row.doc_id", "size", "source_size", "target", "taken", "finish")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page: page_id, url, text, n_chars."""
    return extract_main_text(table(spark, sf_dir, "pages"))
