"""File-level sources and sinks: whole files, packed small files, inventories and delimited text.

- ``key_value_counts``: split each line at its first separator and count lines per key.
- ``whole_files``: one ``(path, content)`` row per file, never split.
- ``pack_small_files``: many small files packed into a SequenceFile of path -> bytes and read
  back (the RDD API is the only Spark writer of SequenceFiles).
- ``file_inventory``: a recursive listing with sizes; file contents are not read.
- ``delimited_to_json``: fixed-position delimited lines as named JSON objects plus constant fields.
- ``merge_small_files``: many small files of lines merged into few of a useful size, per host and path.
- ``write_delimited``: rows written as delimited lines with an optional prefix and suffix.

Files are listed by Spark's own file index (in parallel for large trees), so,
as in every Spark file scan, zero-length files yield no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.sequence import running_scan


def key_value_counts(lines: DataFrame, sep: str = " ", col: str = "value") -> DataFrame:
    """Lines per key, the key being the text before the first ``sep`` (the whole line without one)."""
    kv = F.split(F.col(col), sep, 2)
    return lines.select(F.get(kv, 0).alias("key")).groupBy("key").agg(F.count(F.lit(1)).alias("lines"))


def whole_files(spark: SparkSession, path: str, pattern: str | None = None) -> DataFrame:
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.load(path).select("path", F.col("content").cast("string").alias("content"))


def pack_small_files(spark: SparkSession, src: str, dst: str) -> DataFrame:
    """Pack every file below ``src`` into one SequenceFile dataset at ``dst``; return what it holds."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(src)
    files.select("path", "content").rdd.map(lambda r: (r.path, bytearray(r.content))) \
        .saveAsSequenceFile(dst)
    packed = spark.sparkContext.sequenceFile(dst).map(lambda kv: (kv[0], len(kv[1])))
    return packed.toDF("path string, bytes long")


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root`` with its size and modification time (contents are pruned)."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return files.select("path", "length", "modificationTime")


def delimited_to_json(lines: DataFrame, names: Sequence[str], sep: str = "\t",
                      constants: dict[str, str] | None = None, col: str = "value") -> DataFrame:
    """Named JSON objects from delimited lines; empty lines are dropped, missing fields are null."""
    parts = F.split(F.col(col), sep, -1)
    fields = [F.get(parts, i).alias(n) for i, n in enumerate(names)]
    fields += [F.lit(v).alias(k) for k, v in (constants or {}).items()]
    return lines.where(F.length(col) > 0).select(F.to_json(F.struct(*fields)).alias("json"))


def write_delimited(df: DataFrame, path: str, sep: str = ",", prefix: str = "", suffix: str = "") -> None:
    line = F.concat(F.lit(prefix), F.concat_ws(sep, *[F.col(c).cast("string") for c in df.columns]),
                    F.lit(suffix))
    df.select(line.alias("value")).write.mode("overwrite").text(path)


MERGED = "host string, path string, file string, line string"


def merge_small_files(spark: SparkSession, src: str, dst: str, most_bytes: int = 1 << 20) -> DataFrame:
    """Merge Parquet files of collected lines (host, path, hour, line) into files of at most ``most_bytes`` at ``dst``.

    A line has the bytes of its text and one for its end.  The lines of a host
    and path are laid end to end, hour by hour, and a new file begins with every
    half of ``most_bytes``, so that the last line still fits; a line longer than
    half has a file of its own.  Returns the lines with the name of their file.
    """
    lines = spark.read.parquet(src).select(
        "host", "path", F.col("hour").cast("long").alias("hour"), "line", F.col("_metadata.file_path").alias("from"),
        F.col("_metadata.row_index").alias("row"), (F.octet_length("line") + 1).cast("long").alias("size"))
    half = most_bytes // 2
    short = running_scan(lines.where(F.col("size") <= half), ["host", "path"], ["hour", "from", "row"], "hour", 1, sums=["size"])
    merged = short.withColumn("file", F.floor((F.col("run_size") - F.col("size")) / half).cast("string")).drop("run_size").unionByName(
        lines.where(F.col("size") > half).withColumn("file", F.concat_ws("-", F.lit("line"), "hour", F.xxhash64("from"), "row")))
    merged.select("host", "path", "file", "line").repartition("host", "path", "file").write.partitionBy("host", "path", "file").parquet(dst)
    # Empty names are stored as nulls.
    return spark.read.schema(MERGED).parquet(dst).select(
        F.coalesce("host", F.lit("")).alias("host"), F.coalesce("path", F.lit("")).alias("path"),
        F.col("_metadata.file_path").alias("file"), "line")
