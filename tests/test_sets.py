"""Set operations on small rows with repeats and nulls."""

from __future__ import annotations

from pyspark.sql import functions as F

from shoplens.operators.sets import cogroup, subtract_keep_duplicates, zip_by_position


def test_subtract_keeps_copies_and_matches_nulls(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None), (3, "z")], "k long, v string")
    b = spark.createDataFrame([(2, None), (3, "y")], "k long, v string")
    assert sorted(tuple(r) for r in subtract_keep_duplicates(a, b).collect()) == [(1, "x"), (1, "x"), (3, "z")]


def test_zip_by_position_pairs_in_order(spark):
    a = spark.range(0, 100).select((F.col("id") * 7 % 100).alias("x")).repartition(5)
    b = spark.range(0, 100).select((F.col("id") * 3).alias("y")).repartition(3)
    got = sorted((r.a_x, r.b_y) for r in zip_by_position(a, b, [F.col("x")], [F.col("y")]).collect())
    assert got == [(i, 3 * i) for i in range(100)]


def test_cogroup_lists_every_key(spark):
    a = spark.createDataFrame([(1, 5), (1, 3), (2, 9)], "k long, v long")
    b = spark.createDataFrame([(2, 1), (3, 4)], "k long, v long")
    got = {r.k: (r.a, r.b) for r in cogroup({"a": a, "b": b}, "k", "v").collect()}
    assert got == {1: ([3, 5], []), 2: ([9], [1]), 3: ([], [4])}
