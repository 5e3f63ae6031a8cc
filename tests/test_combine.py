"""Combinators on small rows, and the same-window join on a two-batch stream."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from shoplens.operators.combine import connect, partition_profile, same_window_join, two_level_aggregate


def _t(s):
    return dt.datetime.fromisoformat(s)


def test_same_window_join_batch_and_stream(spark):
    left = spark.createDataFrame([(1, _t("2024-01-01 00:00:01"), "a"), (1, _t("2024-01-01 00:00:06"), "b"),
                                  (2, _t("2024-01-01 00:00:02"), "c")], "k long, lt timestamp, lv string")
    right = spark.createDataFrame([(1, _t("2024-01-01 00:00:04"), "x"), (2, _t("2024-01-01 00:00:05"), "y")],
                                  "k long, rt timestamp, rv string")
    got = sorted((r.k, r.lv, r.rv) for r in same_window_join(left, right, "k", "lt", "rt").collect())
    assert got == [(1, "a", "x")]
    root = tempfile.mkdtemp(prefix="swj-")
    left.write.parquet(os.path.join(root, "l"))
    right.write.parquet(os.path.join(root, "r"))
    ls = spark.readStream.schema(left.schema).parquet(os.path.join(root, "l")).withWatermark("lt", "10 seconds")
    rs = spark.readStream.schema(right.schema).parquet(os.path.join(root, "r")).withWatermark("rt", "10 seconds")
    q = (same_window_join(ls, rs, "k", "lt", "rt").writeStream.format("memory").queryName("swj")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    assert sorted((r.k, r.lv, r.rv) for r in spark.table("swj").collect()) == [(1, "a", "x")]


def test_connect_two_level_and_profile(spark):
    temps = spark.createDataFrame([(1, 20.5)], "id long, temp double")
    smoke = spark.createDataFrame([(2, "high")], "id long, level string")
    c = connect(temps, smoke, [F.col("id"), F.lit("warning").alias("kind"), F.col("temp")],
                [F.col("id"), F.lit("alarm").alias("kind")])
    assert sorted(tuple(r) for r in c.collect()) == [(1, "warning", 20.5), (2, "alarm", None)]
    df = spark.createDataFrame([("a", 0, 1), ("a", 0, 5), ("a", 1, 3), ("b", 0, -2)], "k string, b int, v long")
    assert {r.k: r.value for r in two_level_aggregate(df, "k", "b", "v").collect()} == {"a": 8, "b": 0}
    prof = partition_profile(spark.range(0, 100, numPartitions=4), "id").collect()
    assert sum(r.rows for r in prof) == 100 and max(r.max for r in prof) == 99
