"""Streams whose rows arrive late, out of order and more than once give the result of one batch over all rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from oracle import duck, rows_of_spark, rows_of_sql
from shoplens.plans import ads, conversion, matching, orders, streams, visits, warehouse, weblogs
from shoplens.sources.tables import read_table
from shoplens.streaming.store import PartStore, hash_part, time_part, unseen

FILES = 3


def shuffled_stream(spark, table, folder):
    """The table's rows in random order, as a stream that reads one of ``FILES`` files at a time; the last repeats some."""
    for k in range(FILES):
        part = table.where(F.pmod(F.xxhash64(F.to_json(F.struct("*"))), F.lit(FILES)) == k)
        if k == FILES - 1:
            part = part.union(table.limit(40))
        part.coalesce(1).write.mode("append").parquet(folder)
    return spark.readStream.schema(table.schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_untouched_parts_keep_their_files(spark, tmp_path):
    store = PartStore(spark, f"{tmp_path}/store", "k long, n long", hash_part(4, "k"))
    first = spark.range(40).select(F.col("id").alias("k"), F.lit(1).cast("long").alias("n"))
    store.replace(first, 0)
    before = store.files()
    assert len(before) == 4
    change = first.where("k = 7")
    part = store.parts_of(change)
    for version in (1, 2, 3):
        store.replace(store.read(version, part).withColumn("n", F.when(F.col("k") == 7, version).otherwise(F.col("n")).cast("long")), version)
    after = store.files()
    assert {p for p in before if before[p] != after[p]} == set(part)
    assert {r.k: r.n for r in store.read().collect()} == {k: 3 if k == 7 else 1 for k in range(40)}
    # the version before the newest one can still be read, older ones are gone
    assert [os.path.exists(f"{tmp_path}/store/v={v}/part={part[0]}") for v in range(4)] == [False, False, True, True]
    assert PartStore(spark, f"{tmp_path}/store", "k long, n long", hash_part(4, "k")).files() == after


def test_copies_are_dropped_however_late(spark, tmp_path):
    seen = PartStore(spark, f"{tmp_path}/seen", "id long, ts long", time_part(F.col("ts")))
    batches = [[(1, 0, "a"), (1, 0, "a"), (2, 5_000_000, "b")], [(3, 0, "c")], [(2, 5_000_000, "b"), (1, 0, "a"), (4, 0, "d")]]
    found = []
    for version, rows in enumerate(batches):
        batch = spark.createDataFrame(rows, "id long, ts long, x string")
        for _ in range(2):  # a batch that runs again gives the same rows
            new = sorted(r.id for r in unseen(batch, ["id"], seen, version).collect())
        found.append(new)
    assert found == [[1, 2], [3], [4]]


def test_visitor_windows(spark, sf0001, tmp_path):
    log = read_table(spark, sf0001, "app_log")
    visits.visitor_stats_stream(shuffled_stream(spark, log, f"{tmp_path}/in"), f"{tmp_path}/out")
    assert rows_of_spark(visits.visitor_windows(spark, f"{tmp_path}/out")) == rows_of_spark(warehouse.visitor_stats(log))


def test_log_lines(spark, sf0001, tmp_path):
    lines = read_table(spark, sf0001, "log_lines")
    streams.app_log_collect_stream(spark, shuffled_stream(spark, lines, f"{tmp_path}/in"), f"{tmp_path}/out")
    found = streams.read_batches(spark, f"{tmp_path}/out/collected")
    expected = weblogs.app_log_collect(lines.dropDuplicates(["line_no"]))
    assert rows_of_spark(found.select("line_no", "topic", "reason")) == rows_of_spark(expected.select("line_no", "topic", "reason"))


def test_ad_rollup(spark, sf0001, tmp_path):
    clicks = read_table(spark, sf0001, "ad_clicks")
    streams.ad_rollup_stream(shuffled_stream(spark, clicks.distinct(), f"{tmp_path}/in"), f"{tmp_path}/out")
    stream_input = spark.read.parquet(f"{tmp_path}/in")
    assert rows_of_spark(streams.ad_rollup(spark, f"{tmp_path}/out")) == rows_of_spark(ads.ad_click_rollup(stream_input))


def test_running_sales(spark, sf0001, tmp_path):
    details = read_table(spark, sf0001, "order_detail")
    streams.running_sales_stream(shuffled_stream(spark, details, f"{tmp_path}/in"), f"{tmp_path}/out")
    expected = orders.running_sales_by_product(details)
    assert rows_of_spark(streams.running_sales(spark, f"{tmp_path}/out").select(*expected.columns)) == rows_of_spark(expected)


def test_log_split(spark, sf0001, tmp_path):
    log = read_table(spark, sf0001, "app_log")
    streams.app_log_split_stream(spark, shuffled_stream(spark, log, f"{tmp_path}/in"), f"{tmp_path}/out")
    expected = warehouse.app_log_split(log)
    assert rows_of_spark(streams.split_records(spark, f"{tmp_path}/out").select(*expected.columns)) == rows_of_spark(expected)


def test_order_lines_with_present_and_past_dimensions(spark, sf0001, tmp_path):
    tables = {t: read_table(spark, sf0001, t) for t in ("order_info", "order_detail", "products", "db_changes")}
    past = tables["db_changes"].approxQuantile("ts", [0.5], 0.0)[0]
    for name, as_of in (("now", None), ("past", int(past))):
        out = f"{tmp_path}/{name}"
        streams.lookup_stream(shuffled_stream(spark, tables["db_changes"], f"{out}/changes"), out)
        streams.order_wide_stream(spark, shuffled_stream(spark, tables["order_info"], f"{out}/orders_in"),
                                  shuffled_stream(spark, tables["order_detail"], f"{out}/lines_in"), tables["products"], out, as_of=as_of)
        known = tables["db_changes"].where(F.col("ts") <= as_of) if as_of else tables["db_changes"]
        expected = orders.order_wide(tables["order_info"], tables["order_detail"], tables["products"], known)
        assert rows_of_spark(streams.wide_messages(spark, out)) == rows_of_spark(expected)


def test_orders_without_a_payment_in_time(spark, sf0001, tmp_path):
    created, paid = read_table(spark, sf0001, "order_info"), read_table(spark, sf0001, "payment_info")
    out = f"{tmp_path}/out"
    matching.order_timeout_stream(shuffled_stream(spark, created, f"{tmp_path}/a"), shuffled_stream(spark, paid, f"{tmp_path}/b"), out)
    assert rows_of_spark(matching.order_outcomes(spark, out)) == rows_of_spark(orders.order_timeout(created, paid))


def test_a_late_receipt_corrects_the_unmatched_payment(spark, tmp_path):
    second = 1_000_000
    source, out = f"{tmp_path}/in", f"{tmp_path}/out"
    batches = [  # made-up transactions: t1's receipt comes after its wait is over, t2's is a second too far, t3 has none
        [("first", "t1", 10 * second), ("first", "t2", 10 * second), ("second", "t2", 15 * second), ("first", None, 5)],
        [("first", "t3", 100 * second), ("second", "t4", 90 * second)],
        [("second", "t1", 6 * second), ("second", "t1", 6 * second), ("first", "t4", 94 * second)]]
    states = []
    for rows in batches:
        spark.createDataFrame(rows, "side string, key string, at long").coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema("side string, key string, at long").parquet(source)
        matching.reconcile_stream(stream, out)
        states.append({(r.tx_id, r.status) for r in matching.reconciled(spark, out).collect()})
    lost = {("t2", "unmatched_pay"), ("t2", "unmatched_receipt")}
    assert states == [lost | {("t1", "unmatched_pay")},
                      lost | {("t1", "unmatched_pay"), ("t3", "unmatched_pay"), ("t4", "unmatched_receipt")},
                      lost | {("t1", "matched"), ("t3", "unmatched_pay"), ("t4", "matched")}]


def test_ad_conversion(spark, sf0001, tmp_path):
    out = f"{tmp_path}/out"
    conversion.ad_conversion_stream(shuffled_stream(spark, read_table(spark, sf0001, "ad_clicks"), f"{tmp_path}/a"),
                                    shuffled_stream(spark, read_table(spark, sf0001, "user_behavior"), f"{tmp_path}/b"), out)
    found = conversion.ad_conversion(spark, out)
    assert rows_of_spark(found) == rows_of_sql(duck(sf0001), conversion.AD_CONVERSION_SQL, found.columns)


def test_clicks_over_the_cap(spark, tmp_path):
    # made-up clicks: user 1 clicks ad 5 twelve times on one day, in three batches, and once on the next
    rows = [(day * 86_400_000 + t, "north", "p", None, user, 5) for day, t, user in
            [*((0, t, 1) for t in range(12)), (1, 0, 1), *((0, t, 2) for t in range(4))]]
    schema, source, out = "ts long, area string, province string, city string, user_id long, ad_id long", f"{tmp_path}/in", f"{tmp_path}/out"
    for k in (2, 0, 1):
        spark.createDataFrame(rows[k::3], schema).coalesce(1).write.mode("append").parquet(source)
    streams.click_cap_stream(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source), out, 10)
    counts = {(r.user_id, str(r.day)): (r.clicks, r.passed, r.blacklisted) for r in streams.capped_counts(spark, out, 10).collect()}
    assert counts == {(1, "1970-01-01"): (12, 10, True), (1, "1970-01-02"): (1, 1, False), (2, "1970-01-01"): (4, 4, False)}
    passed = streams.read_batches(spark, f"{out}/passed").groupBy("user_id").count().collect()
    assert {r.user_id: r["count"] for r in passed} == {1: 11, 2: 4}
    assert [r.user_id for r in streams.read_batches(spark, f"{out}/warnings").collect()] == [1]


def test_payments_with_order_lines(spark, sf0001, tmp_path):
    paid = read_table(spark, sf0001, "payment_info")
    wide = orders.order_wide(*(read_table(spark, sf0001, t) for t in ("order_info", "order_detail", "products", "db_changes")))
    streams.payment_wide_stream(shuffled_stream(spark, paid, f"{tmp_path}/paid"), shuffled_stream(spark, wide, f"{tmp_path}/wide"),
                                f"{tmp_path}/out")
    found = rows_of_spark(streams.payment_messages(spark, f"{tmp_path}/out"))
    assert found and found == rows_of_spark(orders.payment_wide(paid, wide))
