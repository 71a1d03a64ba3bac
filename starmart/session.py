"""Session helpers: the settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job of this package assumes; none of them changes results.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # streaming state (seen line rows, running aggregates) lives in RocksDB, off-heap
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", app: str = "starmart",
                  shuffle_partitions: int = 8) -> SparkSession:
    """A session for local runs and tests (the UI stays off)."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.ui.showConsoleProgress", "false")
        # checkpointed copies (surrogate-key numbering, hierarchy rounds) are removed
        # once the DataFrames that use them are garbage collected
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def is_local(master: str) -> bool:
    """Whether a master URL runs driver and executors as one process."""
    return re.fullmatch(r"local(\[[^]]*\])?", master) is not None


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder: the session's checkpoint directory.

    On a cluster ``spark.checkpoint.dir`` names a folder every executor can
    reach; jobs write intermediate tables and streaming checkpoints below it.
    Where it is unset, a local run (as in tests) gets a fresh folder; on a
    cluster each executor would write to a disk of its own, so that is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        conf = spark.conf.get("spark.checkpoint.dir", None)
        if conf:
            sc.setCheckpointDir(conf)
        elif not is_local(sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        else:
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-"))
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the shared work folder."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def written(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write a job's table to a new folder below the shared work folder and read it back."""
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


def _on_file_system(spark: SparkSession, path: str):
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the Hadoop file system API."""
    fs, jpath = _on_file_system(spark, path)
    return fs.exists(jpath)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path is a single file, not a folder."""
    fs, jpath = _on_file_system(spark, path)
    return fs.exists(jpath) and fs.getFileStatus(jpath).isFile()
