"""Intermediate tables."""

from __future__ import annotations

from shoplens.llm.components import components
from shoplens.session import SHUFFLE_CLEANUP_KEY, store_rows


def test_stored_rows_leave_no_shuffle_files(spark, tmp_path):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    before, setting = disk.getAllFiles().size(), spark.conf.get(SHUFFLE_CLEANUP_KEY)
    rows = store_rows(spark.range(1000).repartition(4, "id"), f"{tmp_path}/rows")
    assert disk.getAllFiles().size() <= before
    assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == setting
    assert sorted(r.id for r in rows.collect()) == list(range(1000))


def test_rounds_of_components_leave_few_shuffle_files(spark, tmp_path):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    before = disk.getAllFiles().size()
    links = spark.range(3000).selectExpr("id AS a", "id + 1 AS b").where("a % 30 < 29")
    found = components(links, f"{tmp_path}/rounds")
    rounds = len(list((tmp_path / "rounds").iterdir()))
    assert disk.getAllFiles().size() - before <= 2 * rounds  # those of each round's checksum
    assert {(r.node, r.component) for r in found.collect()} == {(i, i - i % 30) for i in range(3000)}
