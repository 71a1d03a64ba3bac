"""Dimension refresh jobs over staged sources and stored dimensions.

Each job writes the refreshed dimension to a new folder and then points the
catalog at it, so readers switch from one complete version to the next.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import scd
from starmart.plans import dimensions as D
from starmart.plans import facts as FX
from starmart.session import path_exists, written
from starmart.sources.staging import SourceSet


def publish_version(spark: SparkSession, df: DataFrame, root: str, table: str,
                    namespace: str | None = None) -> DataFrame:
    """Write ``df`` as a new version folder of ``table`` and make it current."""
    path = f"{root.rstrip('/')}/{table}/{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    if namespace:
        name = f"{namespace}.{table}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
        if spark.catalog.tableExists(name):
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            spark.sql(f"REFRESH TABLE {name}")
        else:
            spark.catalog.createTable(name, path=path, source="parquet")
    return spark.read.parquet(path)


def album_revision_rows(src: SourceSet) -> DataFrame:
    """The newer album extract in the shape of the album dimension."""
    return src["album_revision"].select(
        "AlbumId", F.col("Title").alias("album_title"), F.col("ArtistId").alias("artistId"))


def refresh_albums(current: DataFrame, incoming: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Type-1 album refresh; returns (refreshed dimension, rejected incoming rows).

    An album id that arrives with two different rows is ambiguous: it is
    rejected and its stored rows stay as they are.
    """
    accepted, rejected = scd.reject_ambiguous(incoming, ["AlbumId"])
    return scd.scd1_refresh(current, accepted, ["AlbumId"]).distinct(), rejected


def refresh_dates(current: DataFrame, invoices: DataFrame) -> DataFrame:
    """Append the new invoice dates to a date dimension after its largest dateId."""
    dates = D.invoice_dates(invoices)
    added = scd.append_numbered(current.select("dateId", "date"), dates, "dateId", ["date"],
                                ["date"], bounded=True)
    return D.with_date_parts(added)


def refresh_times(current: DataFrame, invoices: DataFrame) -> DataFrame:
    """Append the new times of day to a time dimension after its largest timeId."""
    times = D.invoice_times(invoices)
    return scd.append_numbered(current, times, "timeId", ["hour", "minute", "second"],
                               ["hour", "minute", "second"], bounded=True)


def refresh_addresses(current: DataFrame, employees: DataFrame) -> DataFrame:
    """Append addresses of incoming employees with an unseen natural key."""
    rows = D.address_rows(employees)
    natural = ["street", "postal_code", "city", "state"]
    added = scd.append_numbered(
        current.select("adressId", *natural),
        rows.select(*natural, "Address", "EmployeeId"),
        "adressId", natural, ["Address", "EmployeeId"])
    return added


def finished_batches(spark: SparkSession, fact_path: str) -> list[str]:
    """The ids of the batches that were appended to a stored fact as a whole."""
    record = f"{fact_path.rstrip('/')}-batches"
    if not path_exists(spark, record):
        return []
    return [r.batch for r in spark.read.schema("batch string").json(record).distinct().collect()]


def stored_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    """The rows of a stored fact's finished batches; a batch that was cut short stays invisible."""
    # declared, or a batch id such as 001 would be read as a number
    fact = spark.read.schema(f"{FX.FACT_SCHEMA}, batch string").parquet(fact_path)
    return fact.where(F.col("batch").isin(finished_batches(spark, fact_path)))


def append_fact_batch(spark: SparkSession, fact_path: str, rows: DataFrame, batch_id: str
                      ) -> DataFrame:
    """Append one batch of fact rows (``facts.fact_rows`` shape) to a stored fact.

    Each batch lands in its own partition folder ``batch=<id>``. A finished
    batch is recorded next to the fact, and appending it again, in whatever
    order, changes nothing. A batch that was cut short is written anew. New
    salesIds continue after the largest finished one, in the fact's order. The
    rows are stored before they are numbered, which reads them several times.
    """
    done = finished_batches(spark, fact_path)
    if batch_id in done:
        return stored_fact(spark, fact_path)
    last = stored_fact(spark, fact_path).agg(F.max("salesId")).first()[0] if done else 0  # one scalar
    needed = dict.fromkeys((*FX.FACT_ORDER, *FX.FACT_COLUMNS[1:]))
    rows = written(spark, rows.select(*needed), "fact-batch")
    numbered = FX.with_row_key(rows, "salesId", FX.FACT_ORDER,
                               start=(last or 0) + 1).select(*FX.FACT_COLUMNS)
    (numbered.withColumn("batch", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch").parquet(fact_path))
    spark.createDataFrame([(batch_id,)], "batch string").write.mode("append").json(f"{fact_path.rstrip('/')}-batches")
    return stored_fact(spark, fact_path)
