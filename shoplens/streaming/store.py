"""Versioned snapshot tables for exactly-once ``foreachBatch`` sinks.

Without a transactional table format, a sink that must upsert keeps its state
as Parquet snapshots ``<path>/v=<batch_id>``.  Batch ``b`` reads the newest
complete snapshot older than ``b``, merges its rows and writes ``v=b``; a
``_SUCCESS`` marker makes a snapshot visible.  Re-running a batch after a
failure rewrites the same version from the same inputs, so replays are
idempotent, and a batch whose snapshot is already complete is skipped.
Snapshots are listed through the Hadoop file system API, so the path may be
on any shared file system.

``SnapshotStore`` writes the whole table for every batch and suits small state.
``PartStore`` divides the table by an expression, such as the hour of an event or
a hash of the key, and a batch rewrites only the parts that its rows belong to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


class SnapshotStore:
    """A table kept as one complete Parquet snapshot per micro-batch."""

    def __init__(self, spark: SparkSession, path: str, schema: str | StructType, partition_by: list[str] | None = None):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by or []

    def versions(self) -> list[int]:
        out = []
        for name in list_dirs(self.spark, self.path):
            if name.startswith("v=") and exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                out.append(int(name[2:]))
        return sorted(out)

    def has(self, version: int) -> bool:
        return version in self.versions()

    def read(self, before: int | None = None) -> DataFrame:
        """The newest complete snapshot older than ``before`` (all versions if None); empty if none."""
        vs = [v for v in self.versions() if before is None or v < before]
        if not vs:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/v={vs[-1]}")

    def write(self, df: DataFrame, version: int) -> None:
        w = df.write.mode("overwrite")
        if self.partition_by:
            w = w.partitionBy(*self.partition_by)
        w.parquet(f"{self.path}/v={version}")

    def replace(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version and read it; until it is complete, readers find the one before."""
        self.write(df, max(self.versions(), default=-1) + 1)
        return self.read()


def replace_table(rows: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Store a job's result in place of its previous one, and read it back."""
    return SnapshotStore(rows.sparkSession, path, rows.schema, partition_by).replace(rows)


def time_part(time: Column, hours: int = 6) -> Column:
    """The first hour, in UTC, of the ``hours`` that an epoch time in milliseconds lies in, as a part's name."""
    return F.date_format(F.timestamp_millis(time - F.pmod(time, F.lit(hours * 3_600_000))), "yyyyMMddHH")


def hash_part(parts: int, *keys: str) -> Column:
    """One of ``parts`` names, by a hash of the key columns."""
    return F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("string")


class PartStore:
    """A table in parts, of which each micro-batch writes new versions only where it has rows.

    Version ``b`` of a part lies in ``<path>/v=<b>/part=<name>``, and the table
    consists of the newest version of every part.  A part should be small enough
    for one task to read.  What batch ``b`` replaced stays readable until the next
    batch is complete, so ``b`` can be run again; then this object deletes it if it
    wrote it itself.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | StructType, part: Column):
        self.spark, self.path, self.schema, self.part = spark, path, schema, part
        self._complete: dict[int, set[str]] = {}
        self._written: set[tuple[int, str]] = set()

    def _versions(self) -> dict[int, set[str]]:
        """The parts of every complete version, by number."""
        for name in list_dirs(self.spark, self.path):
            if name.startswith("v=") and int(name[2:]) not in self._complete and exists(
                    self.spark, f"{self.path}/{name}/_SUCCESS"):
                self._complete[int(name[2:])] = {
                    p[5:] for p in list_dirs(self.spark, f"{self.path}/{name}") if p.startswith("part=")}
        return dict(sorted(self._complete.items()))

    def has(self, version: int) -> bool:
        return version in self._versions()

    def parts_of(self, rows: DataFrame) -> list[str]:
        """Names of the parts that rows belong to."""
        return [r[0] for r in rows.select(self._name()).distinct().collect()]

    def _name(self) -> Column:
        return F.coalesce(self.part, F.lit("none")).alias("part")

    def files(self, before: int | None = None, parts: Sequence[str] | None = None) -> dict[str, str]:
        """The folder of each part's newest version, older than ``before`` if given."""
        newest = {p: v for v, held in self._versions().items() if before is None or v < before for p in held}
        return {p: f"{self.path}/v={v}/part={p}" for p, v in newest.items() if parts is None or p in parts}

    def read(self, before: int | None = None, parts: Sequence[str] | None = None) -> DataFrame:
        """The table, or only some parts of it; read it before two more batches are written."""
        folders = sorted(self.files(before, parts).values())
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def replace(self, rows: DataFrame, version: int) -> None:
        """Write new versions of the parts that rows belong to; ``rows`` must hold these parts whole."""
        rows.withColumn("part", self._name()).hint("rebalance", "part").write.mode("overwrite").partitionBy(
            "part").parquet(f"{self.path}/v={version}")
        self._written.update((version, p) for p in self._versions()[version])
        self._remove_replaced(version)

    def _remove_replaced(self, version: int) -> None:
        needed = set(self.files(version).values()) | set(self.files().values())
        for v, p in sorted(self._written):
            folder = f"{self.path}/v={v}/part={p}"
            if folder not in needed:
                fs, target = _fs(self.spark, folder)
                fs.delete(target, True)
                self._written.discard((v, p))
                self._complete[v].discard(p)


def unseen(batch: DataFrame, keys: Sequence[str], seen: PartStore, version: int) -> DataFrame:
    """The rows of a batch whose keys no earlier batch had, one for each key.

    Copies may come at any time after the first.  They share the event time, so
    only the keys of the parts that the batch touches are compared.  ``seen`` keeps
    the keys; keys are never null.
    """
    rows = batch.dropDuplicates(list(keys))
    before = seen.read(version, seen.parts_of(rows))
    new = rows.join(before.select(*keys), list(keys), "left_anti").select(*batch.columns)
    if not seen.has(version):
        seen.replace(before.unionByName(new.select(*before.columns)), version)
    return new
