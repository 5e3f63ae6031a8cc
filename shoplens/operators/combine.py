"""Small combinators used with batch and streaming frames alike.

- ``same_window_join``: rows of two inputs with the same key in the same
  tumbling event-time window (on streams, give both sides a watermark).
- ``connect``: two differently shaped inputs, each mapped by its own
  projection, as one frame (missing columns are null).
- ``two_level_aggregate``: an inner aggregate per (key, bucket) folded by an
  outer aggregate per key, e.g. the sum of per-bucket maxima.
- ``partition_profile``: rows and maximum per physical partition, for
  checking a layout.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def same_window_join(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str,
                     size: str = "5 seconds", how: str = "inner") -> DataFrame:
    lw = left.withColumn("_lw", F.window(left_ts, size).start)
    rw = right.withColumn("_rw", F.window(right_ts, size).start).withColumnRenamed(key, "_rk")
    j = lw.join(rw, (lw[key] == rw["_rk"]) & (lw["_lw"] == rw["_rw"]), how)
    return j.withColumn("window_start", F.coalesce("_lw", "_rw")).drop("_lw", "_rw", "_rk")


def connect(a: DataFrame, b: DataFrame, map_a: Sequence[Column], map_b: Sequence[Column]) -> DataFrame:
    return a.select(*map_a).unionByName(b.select(*map_b), allowMissingColumns=True)


def two_level_aggregate(df: DataFrame, key: str, bucket: Column | str, value: str,
                        inner: Callable[[str], Column] = F.max, outer: Callable[[str], Column] = F.sum,
                        zero: float | int | None = 0) -> DataFrame:
    b = F.col(bucket) if isinstance(bucket, str) else bucket
    per = df.groupBy(key, b.alias("_b")).agg(inner(value).alias("_i"))
    if zero is not None:
        per = per.withColumn("_i", F.greatest(F.lit(zero), F.col("_i")))
    return per.groupBy(key).agg(outer("_i").alias("value"))


def partition_profile(df: DataFrame, col: str) -> DataFrame:
    return (df.groupBy(F.spark_partition_id().alias("partition"))
            .agg(F.count(F.lit(1)).alias("rows"), F.max(col).alias("max")))
