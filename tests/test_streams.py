"""Streaming jobs: stop and resume from a checkpoint, batch replays, and stream equal to batch."""

from __future__ import annotations

import os
import tempfile
import threading
import time

from pyspark.sql import functions as F

from shoplens.plans import streams
from shoplens.streaming.store import SnapshotStore


def _write_lines(spark, folder, start, n):
    rows = [("h1" if i % 3 else "h2", "/a.log" if i % 2 else "/b.log", i, f"line {i}") for i in range(start, start + n)]
    spark.createDataFrame(rows, "host string, path string, line_no long, line string") \
        .write.mode("append").parquet(folder)


def test_line_count_resumes_without_loss_or_repeats(spark):
    work = tempfile.mkdtemp(prefix="lines-")
    src, out = os.path.join(work, "src"), os.path.join(work, "out")
    _write_lines(spark, src, 0, 50)
    schema = "host string, path string, line_no long, line string"

    def stream():
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)

    streams.line_count_stream(stream(), out)
    first = {(r.host, r.path): r.lines for r in streams.line_counts(spark, out).collect()}
    assert sum(first.values()) == 50
    _write_lines(spark, src, 50, 30)
    streams.line_count_stream(stream(), out)
    # a run with nothing new changes nothing
    streams.line_count_stream(stream(), out)
    final = {(r.host, r.path): r.lines for r in streams.line_counts(spark, out).collect()}
    assert sum(final.values()) == 80
    want = {}
    for i in range(80):
        k = ("h1" if i % 3 else "h2", "/a.log" if i % 2 else "/b.log")
        want[k] = want.get(k, 0) + 1
    assert final == want


def test_line_count_stops_when_asked(spark, tmp_path):
    source, out, stop = f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/stop"
    for k in range(6):
        _write_lines(spark, source, 10 * k, 10)
    schema = "host string, path string, line_no long, line string"

    def total():
        return sum(r.lines for r in streams.line_counts(spark, out).collect())

    def ask_after_the_first_batch():
        while not os.path.exists(f"{out}/totals/v=0/_SUCCESS"):
            time.sleep(0.2)
        open(stop, "w").close()

    def stream():
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", 8).parquet(source)

    asking = threading.Thread(target=ask_after_the_first_batch, daemon=True)
    asking.start()
    streams.line_count_stream(stream(), out, stop)
    asking.join()
    assert 0 < total() < 60
    streams.line_count_stream(stream(), out)
    assert total() == 60


def test_snapshot_store_versions_and_skip(spark):
    path = tempfile.mkdtemp(prefix="store-")
    store = SnapshotStore(spark, path, "k string, n long")
    assert store.read().count() == 0
    store.write(spark.createDataFrame([("a", 1)], "k string, n long"), 0)
    store.write(spark.createDataFrame([("a", 2)], "k string, n long"), 1)
    assert store.versions() == [0, 1] and store.has(1)
    assert store.read(before=1).first().n == 1 and store.read().first().n == 2


def test_ad_stream_over_several_batches_equals_batch(spark):
    from shoplens.plans import ads

    work = tempfile.mkdtemp(prefix="ads-")
    src, out = os.path.join(work, "src"), os.path.join(work, "out")
    base = 1_772_409_600_000
    # made-up clicks: user 13 is a bot clicking ad 5 forty times, the rest click normally
    rows = [(base + i * 6000, "north", "p1", None, 13, 5) for i in range(40)]
    rows += [(base + i * 7000, "south", "p2", "c2", 20 + i % 3, 1 + i % 4) for i in range(60)]
    df = spark.createDataFrame(rows, "ts long, area string, province string, city string, user_id long, ad_id long")
    # clicks arrive in time order, in four files
    for part in range(4):
        df.where(F.floor((F.col("ts") - base) / 120_000) == part).coalesce(1).write.mode("append").parquet(src)
    stream = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(src)
    streams.ad_click_stream(stream, out)
    got = {tuple(r) for r in SnapshotStore(spark, f"{out}/daily_counts", streams.DAILY).read().collect()}
    want = {tuple(r) for r in ads.ad_daily_counts(df, ads.dynamic_blacklist(df)).collect()}
    assert got == want
    bans = SnapshotStore(spark, f"{out}/blacklist", streams.BLACKLIST).read().collect()
    assert [(b.user_id, b.ad_id) for b in bans] == [(13, 5)]


def test_app_log_split_stream_ignores_arrival_order(spark, sf001):
    from shoplens.plans import warehouse
    from shoplens.sources.tables import read_table

    work = tempfile.mkdtemp(prefix="split-")
    src, out = os.path.join(work, "src"), os.path.join(work, "out")
    log = read_table(spark, sf001, "app_log")
    # newest events arrive first: four files in descending event time
    edges = log.approxQuantile("ts", [0.25, 0.5, 0.75], 0.0)
    bounds = [float("inf")] + edges[::-1] + [float("-inf")]
    for hi, lo in zip(bounds, bounds[1:]):
        log.where((F.col("ts") < hi) & (F.col("ts") >= lo)).coalesce(1).write.mode("append").parquet(src)
    # broker times run backwards here too, so copies are dropped without a watermark
    stream = (spark.readStream.schema(log.schema).option("maxFilesPerTrigger", 1).parquet(src)
              .dropDuplicates(["kafka_partition", "kafka_offset"]))
    streams.app_log_split_stream(spark, stream, out)
    got = sorted(map(tuple, streams.split_records(spark, out).collect()), key=repr)
    want = sorted(map(tuple, warehouse.app_log_split(log).collect()), key=repr)
    assert got == want


def _page(mid, offset, ts_ms, page_id, item_type, item):
    return (0, offset, None, {"mid": mid, "is_new": "0"}, None,
            {"page_id": page_id, "item_type": item_type, "item": item, "last_page_id": None, "during_time": 1},
            None, ts_ms)


def test_keyword_windows_follow_every_search(spark):
    from shoplens.plans import warehouse

    schema = ("kafka_partition int, kafka_offset long, kafka_ts timestamp, common struct<mid:string,is_new:string>, "
              "start struct<entry:string>, page struct<page_id:string,item_type:string,item:string,"
              "last_page_id:string,during_time:long>, displays array<struct<item:string>>, ts long")
    base = 1_772_409_600_000
    # made-up search pages; offset 3 is a redelivered copy of offset 2
    rows = [_page("m1", 1, base + 1000, "good_list", "keyword", "Blue  kettle"),
            _page("m2", 2, base + 4000, "good_list", "keyword", "blue,Tea"),
            _page("m2", 2, base + 4000, "good_list", "keyword", "blue,Tea"),
            _page("m3", 3, base + 12000, "good_list", "keyword", "tea"),
            _page("m3", 4, base + 13000, "good_detail", "sku_id", "7")]
    # made-up searches of an hour later, and then one that comes late for the first window
    closing = [[_page("m9", 99, base + 3_600_000, "good_list", "keyword", "close")],
               [_page("m9", 100, base + 2000, "good_list", "keyword", "tea")]]
    work = tempfile.mkdtemp(prefix="kw-")
    src, out = os.path.join(work, "src"), os.path.join(work, "out")
    df = spark.createDataFrame(rows, schema)
    df.coalesce(1).write.mode("append").parquet(src)
    for c in closing:
        spark.createDataFrame(c, schema).coalesce(1).write.mode("append").parquet(src)
    stream = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(src)
    streams.keyword_window_stream(stream, out)
    got = sorted(map(tuple, streams.stored_windows(spark, out, streams.KEYWORD_STATS).collect()))
    want = sorted(map(tuple, warehouse.search_keyword_stats(spark.createDataFrame(rows + sum(closing, []), schema)).collect()))
    assert got == want


def test_province_windows_count_distinct_orders(spark):
    import datetime as dt
    import decimal

    from shoplens.plans import orders

    schema = ("detail_id long, order_id long, province_id long, province_name string, split_total_amount decimal(16,2), "
              "order_create_time timestamp")
    t0, ids = dt.datetime(2026, 3, 2, 0, 0, 0), iter(range(100))

    def line(order, prov, amount, sec):
        return (next(ids), order, prov, f"P{prov}", decimal.Decimal(amount), t0 + dt.timedelta(seconds=sec))

    rows = [line(1, 1, "1.10", 1), line(1, 1, "2.20", 1), line(2, 1, "3.00", 4), line(3, 2, "5.55", 8),
            line(4, 1, "1.00", 12)]
    closing = [[line(90, 9, "0", 3600)], [line(2, 1, "7.00", 4)]]
    work = tempfile.mkdtemp(prefix="prov-")
    src, out = os.path.join(work, "src"), os.path.join(work, "out")
    df = spark.createDataFrame(rows, schema)
    df.coalesce(1).write.mode("append").parquet(src)
    for c in closing:
        spark.createDataFrame(c, schema).coalesce(1).write.mode("append").parquet(src)
    stream = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(src)
    streams.province_window_stream(stream, out)
    got = sorted(map(tuple, streams.stored_windows(spark, out, streams.PROVINCE_STATS).collect()))
    want = sorted(map(tuple, orders.province_stats(spark.createDataFrame(rows + sum(closing, []), schema)).collect()))
    assert got == want
