"""Staging: raw extracts under their declared schemas.

Staging applies three rules to every source:

* columns are bound by position to the declared names and cast to the declared
  types;
* a text value equal to exactly the null marker (``NULL`` by default) becomes a
  real null, every other text is kept byte for byte;
* a row in which any text value is longer, in characters, than its column's
  declared length is rejected and quarantined with the name of the failing
  column.

Everything here is a narrow projection or filter, so it runs inside the scan's
whole-stage-codegen span and never shuffles.
"""

from __future__ import annotations

from copy import copy

from pyspark.sql import Column as SparkColumn
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.schemas import SOURCES, key_column, struct_type, text_limits

NULL_MARKER = "NULL"


def source_path(source_dir: str, source: str) -> str:
    return f"{source_dir.rstrip('/')}/{source}.parquet"


def read_raw(spark: SparkSession, source_dir: str, source: str) -> DataFrame:
    """Read one raw parquet extract under its declared schema.

    Parquet columns bind by name, so the declared schema is handed to the
    reader: no schema inference, and every later projection prunes the scan.
    (CSV extracts bind by position; see ``starmart.sources.csv_io``.)
    """
    return spark.read.schema(struct_type(source)).parquet(source_path(source_dir, source))


def null_marker_to_null(df: DataFrame, source: str, marker: str = NULL_MARKER) -> DataFrame:
    """Turn text cells equal to exactly ``marker`` into nulls; other text is untouched."""
    text_cols = {name for name, _ in text_limits(source)}
    return df.select(
        *[
            F.when(F.col(c) == F.lit(marker), F.lit(None).cast("string")).otherwise(F.col(c)).alias(c)
            if c in text_cols else F.col(c)
            for c in df.columns
        ]
    )


def violation_list(source: str) -> SparkColumn:
    """Array of (column_name, max_length, actual_length) for the over-long values of a row."""
    limits = text_limits(source)
    if not limits:
        return F.array().cast("array<struct<column_name:string,max_length:bigint,actual_length:bigint>>")
    entries = [
        F.when(
            F.length(F.col(name)) > F.lit(n),
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(n).cast("bigint").alias("max_length"),
                F.length(F.col(name)).cast("bigint").alias("actual_length"),
            ),
        )
        for name, n in limits
    ]
    return F.array_compact(F.array(*entries))


def is_over_long(source: str) -> SparkColumn:
    """True when any text value of the row exceeds its declared length."""
    limits = text_limits(source)
    if not limits:
        return F.lit(False)
    cond = None
    for name, n in limits:
        c = F.coalesce(F.length(F.col(name)) > F.lit(n), F.lit(False))
        cond = c if cond is None else (cond | c)
    return cond


def cleaned(spark: SparkSession, source_dir: str, source: str,
            marker: str = NULL_MARKER) -> DataFrame:
    """Raw rows under the declared schema with the null marker turned into nulls."""
    return null_marker_to_null(read_raw(spark, source_dir, source), source, marker)


def staged(spark: SparkSession, source_dir: str, source: str,
           marker: str = NULL_MARKER) -> DataFrame:
    """Staged rows: cleaned rows that respect every declared length."""
    return cleaned(spark, source_dir, source, marker).where(~is_over_long(source))


def rejected(spark: SparkSession, source_dir: str, source: str,
             marker: str = NULL_MARKER) -> DataFrame:
    """Quarantined rows with the table name and the failing columns."""
    df = cleaned(spark, source_dir, source, marker)
    return (
        df.where(is_over_long(source))
        .select(
            F.lit(source).alias("source_table"),
            F.col(key_column(source)).cast("bigint").alias("row_id"),
            F.concat_ws(",", F.transform(violation_list(source), lambda v: v["column_name"]))
            .alias("failing_columns"),
            F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row_json"),
        )
    )


def length_violations(spark: SparkSession, source_dir: str, source: str,
                      marker: str = NULL_MARKER) -> DataFrame:
    """One row per (source row, over-long column) of one source."""
    df = cleaned(spark, source_dir, source, marker)
    return (
        df.select(F.col(key_column(source)).cast("bigint").alias("row_id"),
                  F.explode(violation_list(source)).alias("v"))
        .select(
            F.lit(source).alias("source_table"),
            "row_id",
            F.col("v.column_name").alias("column_name"),
            F.col("v.max_length").alias("max_length"),
            F.col("v.actual_length").alias("actual_length"),
        )
    )


def staging_summary(spark: SparkSession, source_dir: str, sources=None,
                    marker: str = NULL_MARKER) -> DataFrame:
    """(source_table, rows_read, rows_staged, rows_rejected) computed in one scan per source."""
    parts = []
    for source in sources or SOURCES:
        df = cleaned(spark, source_dir, source, marker)
        bad = is_over_long(source)
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("rows_read"),
                F.count(F.when(~bad, F.lit(1))).alias("rows_staged"),
                F.count(F.when(bad, F.lit(1))).alias("rows_rejected"),
            ).select(F.lit(source).alias("source_table"), "rows_read", "rows_staged", "rows_rejected")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class SourceSet:
    """Staged sources, either derived on the fly from raw extracts or read from
    staging tables that a pipeline run has written.

    ``table(name)`` always returns the staged rows of one source as a lazy
    DataFrame, so every builder downstream is agnostic of where they live.
    """

    def __init__(self, spark: SparkSession, raw_dir: str | None = None,
                 staging_dir: str | None = None, marker: str = NULL_MARKER):
        if (raw_dir is None) == (staging_dir is None):
            raise ValueError("give exactly one of raw_dir and staging_dir")
        self.spark = spark
        self.raw_dir = raw_dir
        self.staging_dir = staging_dir
        self.marker = marker
        self._frames: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        # One DataFrame per source: files are listed once, and repeated uses
        # share one plan subtree, which lets Spark reuse its exchanges.
        if name not in self._frames:
            self._frames[name] = self._load(name)
        return self._frames[name]

    def _load(self, name: str) -> DataFrame:
        if self.staging_dir is not None:
            return self.spark.read.schema(struct_type(name)).parquet(
                source_path(self.staging_dir, name))
        return staged(self.spark, self.raw_dir, name, self.marker)

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name)

    def replacing(self, name: str, rows: DataFrame) -> SourceSet:
        """The same sources with other staged rows for one of them."""
        other = copy(self)
        other._frames = self._frames | {name: rows}
        return other


class FrameSources(SourceSet):
    """Staged sources from raw DataFrames already in hand (for example rows a
    job received from another system); the staging rules apply as for files."""

    def __init__(self, spark: SparkSession, frames: dict[str, DataFrame],
                 marker: str = NULL_MARKER):
        self.spark = spark
        self.frames = frames
        self.marker = marker
        self.raw_dir = None
        self.staging_dir = None
        self._frames = {}

    def _load(self, name: str) -> DataFrame:
        raw = self.frames[name]
        declared = struct_type(name)
        bound = raw.select(*[F.col(f"`{have}`").cast(f.dataType).alias(f.name)
                             for have, f in zip(raw.columns, declared.fields)])
        return null_marker_to_null(bound, name, self.marker).where(~is_over_long(name))
