"""Small helpers the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starmart.session import fresh_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One parquet table of a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the cluster's shared work folder and read it back.

    Used where several later steps read the same intermediate rows: it cuts the
    lineage, and a lost executor costs no recomputation of earlier steps.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def raw_texts(batch: pa.RecordBatch, column: str = "text") -> Iterator[bytes]:
    """The UTF-8 bytes of a string column; null counts as empty."""
    for value in batch.column(column).cast(pa.large_binary()):
        yield value.as_py() or b""
