"""Set operations with semantics Spark has no single call for.

- ``subtract_keep_duplicates``: rows of ``a`` with no equal row in ``b``, every
  copy in ``a`` kept (``DataFrame.subtract`` drops copies, ``exceptAll`` removes
  only as many as ``b`` holds).  Nulls compare equal.
- ``zip_by_position``: pair the i-th rows of two frames in a given order.
  Positions come from per-partition counts and their prefix sums (one small
  row per partition), not from a window over the whole frame.
- ``cogroup``: for every key in any input, each input's list of values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def subtract_keep_duplicates(a: DataFrame, b: DataFrame) -> DataFrame:
    cond = [a[c].eqNullSafe(b[c]) for c in a.columns]
    return a.join(b.distinct(), cond, "left_anti")


def with_position(df: DataFrame, order: Sequence[Column], name: str = "pos") -> DataFrame:
    """Add a 0-based position in ``order``, computed from range partitions and their offsets."""
    parts = max(df.rdd.getNumPartitions(), 1)
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("_p", F.spark_partition_id())
    sizes = tagged.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_p", (F.sum("_n").over(Window.orderBy("_p")) - F.col("_n")).alias("_off"))
    inside = Window.partitionBy("_p").orderBy(*order)
    # offsets hold one row per partition
    return (tagged.withColumn("_i", F.row_number().over(inside) - 1)
            .join(F.broadcast(offsets), "_p")
            .withColumn(name, F.col("_off") + F.col("_i")).drop("_p", "_i", "_off"))


def zip_by_position(a: DataFrame, b: DataFrame, order_a: Sequence[Column], order_b: Sequence[Column],
                    prefix_a: str = "a_", prefix_b: str = "b_") -> DataFrame:
    """The i-th row of ``a`` beside the i-th row of ``b``; the frames must have the same length."""
    pa = with_position(a, order_a).select("pos", *[F.col(c).alias(prefix_a + c) for c in a.columns])
    pb = with_position(b, order_b).select("pos", *[F.col(c).alias(prefix_b + c) for c in b.columns])
    return pa.join(pb, "pos", "full")


def cogroup(frames: dict[str, DataFrame], key: str, value: str) -> DataFrame:
    """Per key, one sorted list of ``value`` per named input (empty when the key is missing there)."""
    out = None
    for name, df in frames.items():
        g = df.groupBy(key).agg(F.sort_array(F.collect_list(value)).alias(name))
        out = g if out is None else out.join(g, key, "full")
    return out.select(key, *[F.coalesce(F.col(n), F.array().cast(out.schema[n].dataType)).alias(n)
                             for n in frames])
