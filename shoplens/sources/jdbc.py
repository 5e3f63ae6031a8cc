"""Relational tables: parallel range reads and batched appends over JDBC.

A read is split into ``num_partitions`` ranges of a numeric column; the
bounds come from one ``min``/``max`` query pushed to the database, so each
task reads its own range and no task reads the whole table.  Appends insert
in batches of ``batch_size`` rows, one connection per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_partitioned(spark: SparkSession, url: str, table: str, column: str, num_partitions: int,
                     properties: dict | None = None) -> DataFrame:
    props = dict(properties or {})
    bounds = (spark.read.format("jdbc").option("url", url)
              .option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}")
              .options(**props).load().first())
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**props)
    if bounds is None or bounds["lo"] is None:
        return reader.load()
    return (reader.option("partitionColumn", column).option("lowerBound", str(bounds["lo"]))
            .option("upperBound", str(bounds["hi"])).option("numPartitions", str(num_partitions)).load())


def append(df: DataFrame, url: str, table: str, batch_size: int = 1000, properties: dict | None = None) -> None:
    (df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
     .option("batchsize", str(batch_size)).options(**(properties or {})).save())


def export_table(spark: SparkSession, src_url: str, src_table: str, dst_url: str, dst_table: str,
                 column: str = "id", num_partitions: int = 8, batch_size: int = 1000,
                 properties: dict | None = None) -> DataFrame:
    """Copy a table between databases in parallel ranges; returns the rows read."""
    rows = read_partitioned(spark, src_url, src_table, column, num_partitions, properties)
    append(rows, dst_url, dst_table, batch_size, properties)
    return rows
