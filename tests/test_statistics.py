"""Statistics that must stay small in memory: what is sorted, grouped and kept, and that results are whole."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shoplens.operators.ranking import top_counts_per_group
from shoplens.operators.windows import sliding_sums
from shoplens.plans import visits, warehouse


def test_top_counts_with_ties_and_small_groups(spark):
    rows = [(1, i, i % 7) for i in range(1, 500)] + [(2, 9, 1), (2, 4, 1)] + [(3, i, 1) for i in range(50, 0, -1)]
    counts = spark.createDataFrame(rows, "g long, item long, c long")
    got = {(r.g, r["rank"]): (r.item, r.c) for r in top_counts_per_group(counts, "g", "c", "item", 3).collect()}
    assert got == {(1, 1): (6, 6), (1, 2): (13, 6), (1, 3): (20, 6), (2, 1): (4, 1), (2, 2): (9, 1),
                   (3, 1): (1, 1), (3, 2): (2, 1), (3, 3): (3, 1)}


def test_visitor_batches_keep_only_fields_that_count(spark, sf0001, tmp_path, monkeypatch):
    kept = []
    monkeypatch.setattr(visits, "run_available", lambda log, handle, checkpoint: kept.extend(log.columns))
    visits.visitor_stats_stream(spark.read.parquet(f"{sf0001}/app_log.parquet"), str(tmp_path))
    assert kept and not {"common", "page", "displays", "start"} & set(kept)


def test_product_stats_count_each_order_once_without_copying_rows(spark):
    log = spark.createDataFrame([], (
        "kafka_partition int, kafka_offset bigint, ts bigint, page struct<page_id:string,item_type:string,item:string>, "
        "displays array<struct<item:string,item_type:string>>"))
    changes = spark.createDataFrame([], "database string, table_name string, op_type string, seq bigint, ts bigint, data string, old string")
    lines = spark.createDataFrame(
        [(1, 10, 5, 2, Decimal("3.00"), "2026-03-02 00:00:01"), (2, 10, 5, 1, Decimal("1.50"), "2026-03-02 00:00:02"),
         (2, 10, 5, 1, Decimal("1.50"), "2026-03-02 00:00:02"), (3, 11, 5, 1, Decimal("1.00"), "2026-03-02 00:00:09")],
        "id long, order_id long, sku_id long, sku_num long, split_total_amount decimal(16,2), create_time string")
    paid = spark.createDataFrame([(7, 10, "2026-03-02 00:00:12")], "id long, order_id long, callback_time string")
    products = spark.createDataFrame([(5, " Mug ", Decimal("1.00"), 1, "T", 2)],
                                     "product_id long, name string, price decimal(10,2), spu_id long, tm_name string, category3_id long")
    stats = warehouse.product_stats(log, changes, lines, paid, products)
    got = [(r.window_start, r.order_ct, r.order_sku_num, r.order_amount, r.paid_order_ct, r.payment_amount, r.sku_name)
           for r in stats.orderBy(F.col("window_start")).collect()]
    start = dt.datetime(2026, 3, 2)
    assert got == [(start, 2, 4, Decimal("5.50"), 0, Decimal("0.00"), "Mug"),
                   (start + dt.timedelta(seconds=10), 0, 0, Decimal("0.00"), 1, Decimal("4.50"), "Mug")]
    assert "Expand" not in stats._jdf.queryExecution().toString()


def test_sliding_sums_group_rows_once(spark):
    # with windows of 3 slots, the last window of slot 0 ends where the first of slot 3 begins
    rows = spark.createDataFrame([("a", 0, 1), ("a", 3, 5), ("a", 3, 2), ("b", 1, 4)], "k string, t long, v long")
    sums = sliding_sums(rows, "t", 3, 1, ["k"], {"v": F.sum("v")})
    assert sorted((r.k, r.window_start, r.cnt, r.v) for r in sums.collect()) == [
        ("a", -2, 1, 1), ("a", -1, 1, 1), ("a", 0, 1, 1), ("a", 1, 2, 7), ("a", 2, 2, 7), ("a", 3, 2, 7),
        ("b", -1, 1, 4), ("b", 0, 1, 4), ("b", 1, 1, 4)]
    assert sums._jdf.queryExecution().optimizedPlan().toString().count("Aggregate") == 1
