"""The nightly star build: stage, build the star, drop staging, publish views.

Layout under a root folder on shared storage::

    <root>/runs/<run_id>/staging/<source>/__status=staged|rejected/
    <root>/runs/<run_id>/progress/<step>/            one JSON row per finished step
    <root>/tables/<table>/part=run-<run_id>/         the table as this run built it
    <root>/states/                                   which parts make up the star

Every table is written to its own new folder, and one new state makes them all
current after the last one, the fact, is written (see ``star_store``). Until
then readers see the previous star, also while a stopped run waits to be
resumed; at no time do they see a mix of both.

Restarts: a step records (step, path, rows) only after its write committed.
Re-running with the same ``run_id`` skips recorded steps and redoes the rest
anew, so an interrupted write is never read and nothing is written twice. Every builder is deterministic for a given input and run date
(surrogate keys included), so a resumed run produces the same star as an
uninterrupted one.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from starmart.plans import dimensions as D
from starmart.plans import facts as FX
from starmart.plans.report_views import REPORT_NAMES, view_sql
from starmart.plans.star_store import StarStore
from starmart.sources import staging as S
from starmart.sources.schemas import STAR_SOURCES, struct_type

STAR_TABLES = (
    "dim_albums", "dim_artist", "dim_customers", "dim_employees", "dim_track_genre",
    "dim_tracks", "dim_genres", "dim_addresses", "dim_time", "dim_date", "fact_sales",
)

_PROGRESS_SCHEMA = T.StructType([
    T.StructField("step", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("rows", T.StringType()),
])


class StopRequested(RuntimeError):
    """Raised when a run is asked to stop after a given step (restart drills)."""


@dataclass
class BuildResult:
    run_id: str
    root: str
    counts: dict[str, int]


def _staged_schema(source: str) -> T.StructType:
    return T.StructType(
        struct_type(source).fields
        + [T.StructField("failing_columns", T.StringType()),
           T.StructField("__status", T.StringType())]
    )


def write_staging(spark: SparkSession, source_dir: str, staging_dir: str, source: str,
                  marker: str = S.NULL_MARKER, read=S.read_raw) -> None:
    """Stage one source in a single scan: accepted and rejected rows go to two
    partitions of one write, rejected rows with the names of their failing columns."""
    df = S.null_marker_to_null(read(spark, source_dir, source), source, marker)
    violations = S.violation_list(source)
    failing = F.concat_ws(",", F.transform(violations, lambda v: v["column_name"]))
    (
        df.withColumn("failing_columns", F.when(F.size(violations) > 0, failing))
        .withColumn("__status", F.when(F.size(violations) > 0, F.lit("rejected"))
                    .otherwise(F.lit("staged")))
        .write.mode("overwrite").partitionBy("__status").parquet(f"{staging_dir}/{source}")
    )


def _staging_rows(spark: SparkSession, staging_dir: str, source: str) -> DataFrame:
    return spark.read.schema(_staged_schema(source)).parquet(f"{staging_dir}/{source}")


class StagingSet(S.SourceSet):
    """Staged sources read back from a pipeline's staging folder."""

    def __init__(self, spark: SparkSession, staging_dir: str):
        super().__init__(spark, staging_dir=staging_dir)

    def _load(self, name: str) -> DataFrame:
        rows = _staging_rows(self.spark, self.staging_dir, name)
        return rows.where(F.col("__status") == "staged").select(
            *[f.name for f in struct_type(name).fields])

    def quarantine(self, name: str) -> DataFrame:
        rows = _staging_rows(self.spark, self.staging_dir, name)
        return rows.where(F.col("__status") == "rejected").select(
            F.lit(name).alias("source_table"), "failing_columns",
            F.to_json(F.struct(*[f.name for f in struct_type(name).fields])).alias("row_json"))


def staging_counts(spark: SparkSession, staging_dir: str, sources) -> DataFrame:
    """(source_table, rows_read, rows_staged, rows_rejected) of written staging tables."""
    out = None
    for source in sources:
        part = _staging_rows(spark, staging_dir, source).agg(
            F.count(F.lit(1)).alias("rows_read"),
            F.count(F.when(F.col("__status") == "staged", F.lit(1))).alias("rows_staged"),
            F.count(F.when(F.col("__status") == "rejected", F.lit(1))).alias("rows_rejected"),
        ).select(F.lit(source).alias("source_table"), "rows_read", "rows_staged", "rows_rejected")
        out = part if out is None else out.unionByName(part)
    return out


# Independent writes (sources, dimensions) are submitted as concurrent Spark jobs.
PARALLEL_WRITES = 8


def stage_all(spark: SparkSession, source_dir: str, staging_dir: str, sources=None,
              read=S.read_raw) -> DataFrame:
    """Stage every source and write the quarantine table; returns the staging counts.

    ``read`` loads one raw source: ``staging.read_raw`` for parquet extracts,
    ``csv_io.read_delivery`` for a delivery of CSV folders.

    The sources are independent, so their writes run as concurrent jobs.
    """
    sources = tuple(sources or S.SOURCES)
    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        list(pool.map(lambda s: write_staging(spark, source_dir, staging_dir, s, read=read), sources))
    staged = StagingSet(spark, staging_dir)
    quarantine = None
    for source in sources:
        q = staged.quarantine(source)
        quarantine = q if quarantine is None else quarantine.unionByName(q)
    quarantine.write.mode("overwrite").parquet(f"{staging_dir}/_quarantine")
    return staging_counts(spark, staging_dir, sources)


def delete_path(spark: SparkSession, path: str) -> None:
    """Remove a folder this run created, through the Hadoop file system API."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(jpath, True)


class StarBuild:
    """One run of the star build, resumable by ``run_id``."""

    def __init__(self, spark: SparkSession, source_dir: str, root: str, run_id: str | None = None,
                 as_of=None, literal: bool = False, star_namespace: str = "etl_staging",
                 reporting_namespace: str = "analysis", read=S.read_raw):
        self.spark = spark
        self.source_dir = source_dir
        self.root = root.rstrip("/")
        self.run_id = run_id or uuid.uuid4().hex[:16]
        self.as_of = as_of
        self.literal = literal
        self.star_ns = star_namespace
        self.report_ns = reporting_namespace
        self.read = read
        self.run_dir = f"{self.root}/runs/{self.run_id}"
        self.staging_dir = f"{self.run_dir}/staging"
        self.store = StarStore(spark, root)

    # ---------------------------------------------------------- progress log

    def _progress(self) -> dict[str, tuple[str, int]]:
        try:
            rows = self.spark.read.schema(_PROGRESS_SCHEMA).json(f"{self.run_dir}/progress/*")
            # One row per finished step: bounded by the number of steps.
            return {r.step: (r.path, int(r.rows)) for r in rows.collect()}
        except AnalysisException:
            return {}

    def _record(self, step: str, path: str, rows: int) -> None:
        self.spark.createDataFrame([(step, path, str(rows))], _PROGRESS_SCHEMA) \
            .coalesce(1).write.mode("overwrite").json(f"{self.run_dir}/progress/{step}")

    # ---------------------------------------------------------- catalog

    def table(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.star_ns}.{name}")

    # ---------------------------------------------------------- steps

    def _write_new(self, table: str, df: DataFrame) -> tuple[str, int]:
        """Write one table to a new part of the store and record it; returns (part, rows)."""
        part = f"run-{self.run_id}"
        written = self.store.write(table, part, df)
        rows = (written.agg(F.sum("w")).first()[0] if table == "fact_sales" and self.literal
                else written.count())
        self._record(table, part, int(rows or 0))
        return part, int(rows or 0)

    def _write_versions(self, tables: list[str], builders: dict, done: dict) -> None:
        """Write the unfinished tables concurrently."""
        todo = [t for t in tables if t not in done]
        with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
            results = list(pool.map(lambda t: (t, self._write_new(t, builders[t]())), todo))
        for table, written in results:
            done[table] = written

    def run(self, stop_after: str | None = None) -> BuildResult:
        spark = self.spark
        done = self._progress()

        def checkpoint(step: str) -> None:
            if stop_after == step:
                raise StopRequested(step)

        if "staging" not in done:
            stage_all(spark, self.source_dir, self.staging_dir, STAR_SOURCES, self.read)
            self._record("staging", self.staging_dir, 0)
            done["staging"] = (self.staging_dir, 0)
        checkpoint("staging")
        src = StagingSet(spark, self.staging_dir)

        def saved(table: str) -> DataFrame:
            return self.store.read(table, [done[table][0]])

        builders = {
            "dim_albums": lambda: D.dim_albums(src["album"]),
            "dim_artist": lambda: D.dim_artist(src["artist"]),
            "dim_customers": lambda: D.dim_customers(src["store_customer"]),
            "dim_employees": lambda: D.dim_employees(src["employee"], self.as_of),
            "dim_track_genre": lambda: D.dim_track_genre(src["track"], src["genre"]),
            "dim_tracks": lambda: D.dim_tracks(src["track"], saved("dim_albums")),
            "dim_genres": lambda: D.dim_genres(src["genre"]),
            "dim_addresses": lambda: D.dim_addresses(src["employee"]),
            "dim_time": lambda: (D.dim_time_literal(src["invoice"]) if self.literal
                                 else D.dim_time(src["invoice"])),
            "dim_date": lambda: (D.dim_date_literal(src["invoice"]) if self.literal
                                 else D.dim_date(src["invoice"])),
        }
        first_wave = [t for t in builders if t != "dim_tracks"]
        self._write_versions(first_wave, builders, done)
        for table in first_wave:
            checkpoint(table)
        self._write_versions(["dim_tracks"], builders, done)  # reads the saved dim_albums
        checkpoint("dim_tracks")

        self._write_versions(["fact_sales"], {"fact_sales": lambda: self._fact(src, saved)}, done)
        if "published" not in done:  # a finished run that is started again must not undo later refreshes
            self.store.publish({t: [done[t][0]] for t in STAR_TABLES})
            self._record("published", self.root, 0)
        shown = (*FX.FACT_COLUMNS, "w") if self.literal else FX.FACT_COLUMNS
        self.store.create_views(self.star_ns, {"fact_sales": shown})
        checkpoint("fact_sales")

        if "drop_staging" not in done:
            delete_path(spark, self.staging_dir)
            self._record("drop_staging", self.staging_dir, 0)
        self.publish_views()
        counts = {t: done[t][1] for t in STAR_TABLES}
        return BuildResult(self.run_id, self.root, counts)

    def _fact(self, src: S.SourceSet, saved) -> DataFrame:
        dims = {n: saved(n) for n in ("dim_date", "dim_time", "dim_addresses")}
        if not self.literal:
            return FX.fact_sales(src, dims, with_line_ids=True)
        # Literal grain, stored as weighted lines: each surviving line once, with
        # its multiplicity w and keys of the first matching literal date and time
        # rows (all rows it matches share that date and that time of day).
        weights = FX.literal_invoice_weights(src, dims["dim_addresses"])
        dims["dim_date"] = dims["dim_date"].groupBy("date").agg(F.min("dateId").alias("dateId"))
        dims["dim_time"] = dims["dim_time"].groupBy("hour", "minute", "second").agg(
            F.min("timeId").alias("timeId"))
        return FX.fact_sales(src, dims, weights, with_line_ids=True)

    def publish_views(self) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.report_ns}")
        for report in REPORT_NAMES:
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self.report_ns}.{report} AS "
                + view_sql(report, self.star_ns, weighted=self.literal))

    def view(self, report: str) -> DataFrame:
        return self.spark.table(f"{self.report_ns}.{report}")


def counts_frame(spark: SparkSession, counts: dict[str, int], literal: bool = False) -> DataFrame:
    """(table_name, row_count) for the star tables of a finished run."""
    count_type = T.DecimalType(38, 0) if literal else T.LongType()
    from decimal import Decimal
    rows = [(t, Decimal(counts[t]) if literal else int(counts[t])) for t in STAR_TABLES]
    schema = T.StructType([T.StructField("table_name", T.StringType()),
                           T.StructField("row_count", count_type)])
    return spark.createDataFrame(rows, schema)


def table_profiles(build: StarBuild) -> DataFrame:
    """(table_name, row_count, null_values, text_characters) of each table of a finished build.

    The figures change with any lost row, value or character, so two builds can be compared by them.
    """
    out = None
    for name in STAR_TABLES:
        df = build.table(name)
        nulls = sum((F.col(c).isNull().cast("bigint") for c in df.columns), F.lit(0))
        texts = [F.coalesce(F.char_length(c).cast("bigint"), F.lit(0)) for c, kind in df.dtypes if kind == "string"]
        part = df.agg(F.count(F.lit(1)).alias("row_count"), F.coalesce(F.sum(nulls), F.lit(0)).alias("null_values"),
                      F.coalesce(F.sum(sum(texts, F.lit(0))), F.lit(0)).cast("bigint").alias("text_characters"))
        part = part.select(F.lit(name).alias("table_name"), *part.columns)
        out = part if out is None else out.unionByName(part)
    return out
