"""Reading the shop's tables.

Every table is one Parquet dataset ``<folder>/<name>.parquet``.  Readers return
lazy DataFrames, so column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: the jobs' days, hours and windows are UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(table_path(folder, name))


def read_stream_table(spark: SparkSession, folder: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table folder as an unbounded stream of Parquet files.

    The schema is taken from the existing files once and then fixed, as a
    streaming source requires.
    """
    use_utc(spark)
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path if _is_dir(spark, path) else _single_file_glob(path))


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).isDirectory()


def _single_file_glob(path: str) -> str:
    """A glob matching exactly one file, so a stream can watch it (a file source needs a folder or glob)."""
    return f"{path[:-1]}[{path[-1]}]"
