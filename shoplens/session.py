"""Session settings and shared scratch space.

Every job in this library assumes a UTC session: epoch columns are turned into
timestamps with ``timestamp_seconds``/``timestamp_millis`` and day boundaries
are UTC days.  Jobs that write intermediate or final data (sinks, upserts,
streaming checkpoints) put it below the folder named by
``spark.checkpoint.dir``; on a cluster that must be a shared file system.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str = "local[8]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app_name: str = "shoplens",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect.

    ``shuffle_partitions`` should be sized to the data: about one partition per
    100-200 MB of shuffled data on a cluster; AQE then coalesces small ones and
    splits skewed join partitions.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_KEY, checkpoint_dir)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``.  Only a local-mode session without the
    setting gets a fresh private folder (as in tests); a cluster session must
    name a shared folder itself.
    """
    path = spark.conf.get(CHECKPOINT_KEY, None)
    if not path:
        path = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not path:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_KEY} to a shared folder before running jobs that write data")
        path = tempfile.mkdtemp(prefix="shoplens-")
        spark.conf.set(CHECKPOINT_KEY, path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(path, "rdd-checkpoints"))
    return path


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared folder for one run of one job."""
    return os.path.join(shared_dir(spark), "work", f"{name}-{uuid.uuid4().hex[:12]}")


def store_rows(rows: DataFrame, path: str) -> DataFrame:
    """Write an intermediate table and read it back.

    Its shuffle files go as soon as it is written.  Spark would keep them until
    the driver collects garbage, so a job of many steps would need disk for all of
    them at once.
    """
    spark = rows.sparkSession
    before = spark.conf.get(SHUFFLE_CLEANUP_KEY, "false")
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        # large dictionaries: values that repeat, such as numbers of words, take few bits each
        rows.write.options(compression="zstd", **{"parquet.dictionary.page.size": 16 << 20}).parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, before)
    return spark.read.parquet(path)


class Scratch:
    """Intermediate tables of one run, in a new folder of their own; each can go once no later step reads it."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, os.path.join(folder, uuid.uuid4().hex[:12])

    def store(self, rows: DataFrame, name: str) -> DataFrame:
        return store_rows(rows, f"{self.folder}/{name}")

    def drop(self, *names: str) -> None:
        for name in names:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
