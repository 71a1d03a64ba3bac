"""From raw documents to packed training sequences.

Each stage is a function of (session, documents, corpus folder). All but the last
return documents with the columns they got. ``run`` writes every stage's result
to the shared work folder, so a stage that fails loses only its own work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import stored, table
from starmart.llm.decontamination import drop_contaminated
from starmart.llm.jobs import toxicity_model
from starmart.llm.line_dedup import remove_repeated_chunks
from starmart.llm.packing import pack_documents
from starmart.llm.simhash import drop_near_copies


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity model scores at 0.5 or more; labels of one kind teach it nothing to drop."""
    model = toxicity_model(spark, sf_dir)
    return model.score(docs).where("score < 0.5").select("row.*") if model.machine else docs


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut multi-line chunks that an earlier place in the corpus holds, and count the characters left."""
    cut = remove_repeated_chunks(docs)
    if "n_chars" not in docs.columns:
        return cut
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints lie close."""
    return drop_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of related texts: one row per piece with its token ids."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_repeated_lines),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of all documents that pass every stage."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
