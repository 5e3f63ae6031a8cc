"""Visitor statistics kept up to date while page logs arrive in any order.

A late page changes more than its own window.  It can show that an earlier entry
page was no bounce, and it can be a device's first visit of the day in place
of one already counted elsewhere.  Every batch therefore works out what its rows
change, as differences with a sign, and adds those to the stored windows.  No
row is ever too late; a message delivered again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.plans import warehouse
from shoplens.plans.streams import run_available
from shoplens.session import new_work_dir
from shoplens.sources.tables import read_stream_table
from shoplens.streaming.store import PartStore, time_part, unseen

PAGES = ("kafka_partition int, kafka_offset bigint, ts bigint, mid string, uid string, ar string, ch string, vc string, "
         "is_new string, page_id string, last_page_id string, during_time bigint")
WINDOWS = ("window_start timestamp, window_end timestamp, vc string, ch string, ar string, is_new string, "
           "pv bigint, uv bigint, entries bigint, bounces bigint, duration_ms bigint")
#: First visits of a day lie in so many parts, by device.
DEVICE_PARTS = 16


def _window_store(spark: SparkSession, out: str) -> PartStore:
    return PartStore(spark, f"{out}/windows", WINDOWS, time_part(F.unix_millis("window_start")))


def visitor_windows(spark: SparkSession, out: str) -> DataFrame:
    """The statistics of all windows as they are now."""
    return _window_store(spark, out).read()


def visitor_stats_stream(log: DataFrame, out: str, size_s: int = 10, within_s: int = 10) -> None:
    """Keep the windows below ``out`` equal to ``visitor_stats`` of all messages so far.

    Page rows are stored in parts of some hours.  Whether a page cancels a bounce is decided by
    the rows of its device within ``within_s`` seconds, so a batch reads the
    parts that its rows and those seconds fall in, and writes the windows of the
    parts where something changed.
    """
    spark, within = log.sparkSession, within_s * 1000
    pages = PartStore(spark, f"{out}/pages", PAGES, time_part(F.col("ts")))
    device_day = F.concat(F.date_format(F.timestamp_millis("ts"), "yyyyMMdd"), F.lit("-"),
                          F.pmod(F.xxhash64("mid"), F.lit(DEVICE_PARTS)))
    firsts = PartStore(spark, f"{out}/first_visits", PAGES, device_day)
    windows = _window_store(spark, out)

    def bounce_changes(new: DataFrame, batch_id: int) -> DataFrame:
        around = new.select(F.explode(F.array(F.col("ts") - within, F.col("ts"), F.col("ts") + within)).alias("ts"))
        stored = pages.read(batch_id, pages.parts_of(around))
        devices = new.select(F.col("mid").alias("_mid")).distinct()
        before = stored.join(devices, F.col("mid").eqNullSafe(F.col("_mid")), "left_semi")
        return warehouse.bounce_measures(warehouse.bounces(before.unionByName(new), within)).unionByName(
            warehouse.bounce_measures(warehouse.bounces(before, within), -1))

    def visitor_changes(new: DataFrame, batch_id: int) -> DataFrame:
        entries = new.where(F.col("last_page_id").isNull())
        before = firsts.read(batch_id, firsts.parts_of(entries))
        after = warehouse.first_visits(before.unionByName(entries)).select(*before.columns)
        if not firsts.has(batch_id):
            firsts.replace(after, batch_id)
        return warehouse.visitor_measures(after).unionByName(warehouse.visitor_measures(before, -1))

    def handle(batch: DataFrame, batch_id: int) -> None:
        if windows.has(batch_id):
            return
        new = unseen(batch, warehouse.MSG_KEY, pages, batch_id).persist()
        changes = warehouse.visit_windows(
            warehouse.page_measures(new).unionByName(visitor_changes(new, batch_id)).unionByName(
                bounce_changes(new, batch_id)), size_s).where(
            " or ".join(f"{m} <> 0" for m in warehouse.VISIT_MEASURES)).persist()
        before = windows.read(batch_id, windows.parts_of(changes))
        keys = ["window_start", "window_end", *warehouse.VISIT_DIMENSIONS]
        after = before.unionByName(changes).groupBy(*keys).agg(
            *[F.sum(m).cast("long").alias(m) for m in warehouse.VISIT_MEASURES])
        windows.replace(after.where(warehouse.has_visits()), batch_id)
        changes.unpersist()
        new.unpersist()

    # batches are kept in memory while they are handled, so only the fields that count go in
    run_available(warehouse.page_fields(log), handle, f"{out}/_checkpoint")


def run_visitor_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Visitor statistics of the app log, read as a stream."""
    out = new_work_dir(spark, "visitor_stats")
    visitor_stats_stream(read_stream_table(spark, folder, "app_log"), out)
    return visitor_windows(spark, out)
