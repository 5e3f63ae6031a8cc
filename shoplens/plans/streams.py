"""Streaming forms of the jobs whose input arrives continuously.

Each job reads its table folder as a Structured Streaming file source, runs
with ``trigger(availableNow=True)`` (process everything present, then stop;
the same query runs continuously with a processing-time trigger), and writes
through ``foreachBatch`` into outputs keyed by batch id, so a batch replayed
after a failure overwrites its own output instead of duplicating it.  State
that must outlive a batch (blacklists, running totals, dimension rows,
first-seen dates) lives in tables of ``shoplens.streaming``, not in the query's
own state, so nothing expires: rows count however late they arrive.  The batch functions of
the other modules do the per-batch work, so a stream and a batch run give the
same rows.  The ``run_*`` jobs stream a folder of tables into a new work
folder and return what the sinks hold.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.plans import ads, calls, cdc, orders, warehouse, weblogs
from shoplens.session import new_work_dir
from shoplens.sources.tables import read_stream_table, read_table, table_path
from shoplens.streaming.dimensions import DimensionStores
from shoplens.streaming.store import PartStore, SnapshotStore, exists, hash_part, list_dirs, time_part, unseen


@dataclass(frozen=True)
class Delivery:
    """What identifies a row that can be delivered again: its keys, and its event time in milliseconds.

    ``time_column`` is the column that ``time`` reads.
    """

    keys: tuple[str, ...]
    time_column: str
    time: Column

    def store(self, stream: DataFrame, path: str) -> PartStore:
        columns = dict.fromkeys((*self.keys, self.time_column))
        schema = ", ".join(f"{c} {stream.schema[c].dataType.simpleString()}" for c in columns)
        return PartStore(stream.sparkSession, path, schema, time_part(self.time))


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                  name: str | None = None, once: Delivery | None = None) -> None:
    """Process all available input through ``handler(batch, batch_id)``, then stop.

    Each micro-batch is persisted while its handler runs, so writing several
    outputs from it computes it once.  With ``once``, rows delivered before are
    left out, in whatever batch they came.  Progress lives in ``checkpoint``;
    running again later resumes after the last committed batch.
    """
    seen = once.store(stream, f"{checkpoint}-delivered") if once else None

    def each(batch: DataFrame, batch_id: int) -> None:
        if seen is not None:
            batch = unseen(batch, once.keys, seen, batch_id)
        # handlers use their batch several times; compute it once
        batch = batch.persist()
        try:
            handler(batch, batch_id)
        finally:
            batch.unpersist()

    w = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    q = w.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def run_until_asked(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, stop_path: str,
                    every: str = "1 second") -> None:
    """Process input as it comes until something exists at ``stop_path``, then stop between two batches.

    The batch that is running ends first.  One that would begin while the query
    stops fails without a trace, and a later run starts with it.
    """
    spark, busy, asked = stream.sparkSession, threading.Lock(), threading.Event()

    def each(batch: DataFrame, batch_id: int) -> None:
        with busy:
            if asked.is_set():
                raise RuntimeError("the query was asked to stop before this batch")
            handler(batch, batch_id)

    query = (stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
             .trigger(processingTime=every).start())
    while not query.awaitTermination(1):
        if exists(spark, stop_path):
            with busy:
                asked.set()
            query.stop()
            return


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Union of the per-batch outputs below ``path`` (``batch_id=<n>`` folders)."""
    r = spark.read
    if schema:
        r = r.schema(schema)
    if not list_dirs(spark, path):
        return spark.createDataFrame([], schema) if schema else spark.read.parquet(path)
    return r.parquet(path).drop("batch_id")


def _write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None,
                 fmt: str = "parquet") -> None:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.format(fmt).save(f"{path}/batch_id={batch_id}")


# log lines --------------------------------------------------------------------

def line_delivery() -> Delivery:
    return Delivery(("line_no",), "collected_at", F.unix_millis("collected_at"))


def app_log_collect_stream(spark: SparkSession, lines: DataFrame, out: str) -> None:
    """Validate app log lines; route valid ones to per-topic folders; count rejects per reason."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        c = weblogs.app_log_collect(batch).persist()
        _write_batch(c.drop("line"), f"{out}/collected", batch_id)
        valid = c.where("valid").select("topic", F.col("line").alias("value"))
        _write_batch(valid, f"{out}/topics", batch_id, ["topic"], fmt="text")
        rejected = c.where("NOT valid").groupBy("reason").agg(F.count(F.lit(1)).alias("lines"))
        _write_batch(rejected, f"{out}/rejected", batch_id)
        c.unpersist()

    run_available(lines, handle, f"{out}/_checkpoint", once=line_delivery())


def run_app_log_collect(spark: SparkSession, folder: str) -> DataFrame:
    out = new_work_dir(spark, "app_log_collect")
    app_log_collect_stream(spark, read_stream_table(spark, folder, "log_lines"), out)
    return read_batches(spark, f"{out}/collected",
                        "line_no bigint, log_type string, valid boolean, reason string, topic string")


def rating_log_extract_stream(spark: SparkSession, lines: DataFrame, out: str) -> None:
    """Publish parsed rating events as JSON messages, one folder per batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = weblogs.rating_log_extract(batch)
        _write_batch(parsed.select(F.col("line_no").cast("string").alias("key"),
                                   F.to_json(F.struct(*parsed.columns)).alias("value")),
                     f"{out}/topic", batch_id, fmt="json")

    run_available(lines, handle, f"{out}/_checkpoint", once=line_delivery())


def run_rating_log_extract(spark: SparkSession, folder: str) -> DataFrame:
    out = new_work_dir(spark, "rating_log_extract")
    rating_log_extract_stream(spark, read_stream_table(spark, folder, "log_lines"), out)
    schema = "line_no bigint, user_id bigint, product_id bigint, score double, ts bigint"
    msgs = spark.read.schema("key string, value string").json(f"{out}/topic")
    return msgs.select(F.from_json("value", schema).alias("m")).select("m.*")


def line_count_stream(lines: DataFrame, out: str, stop_path: str | None = None) -> None:
    """Lines per host and file; each batch adds its counts to the stored totals.

    With ``stop_path`` the count goes on until something exists there.
    """
    spark = lines.sparkSession
    store = SnapshotStore(spark, f"{out}/totals", "host string, path string, lines bigint")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if store.has(batch_id):
            return
        counts = batch.groupBy("host", "path").agg(F.count(F.lit(1)).alias("lines"))
        merged = store.read(before=batch_id).unionByName(counts).groupBy("host", "path").agg(
            F.sum("lines").cast("long").alias("lines"))
        store.write(merged, batch_id)

    if stop_path:
        run_until_asked(lines, handle, f"{out}/_checkpoint", stop_path)
    else:
        run_available(lines, handle, f"{out}/_checkpoint")


def line_counts(spark: SparkSession, out: str) -> DataFrame:
    return SnapshotStore(spark, f"{out}/totals", "host string, path string, lines bigint").read()


RESUMABLE_LOG_COUNT_SQL = "SELECT host, path, count(*) AS lines FROM log_lines GROUP BY 1, 2"


# ad clicks ----------------------------------------------------------------------

FIRST_CLICKS = "user_id bigint, ad_id bigint, day date, ts array<bigint>"
BLACKLIST = "user_id bigint, blacklisted_at timestamp, ad_id bigint, day date"
DAILY = "day date, area string, city string, ad_id bigint, cnt bigint"


def ad_click_stream(clicks: DataFrame, out: str, threshold: int = 30) -> None:
    """Blacklist and daily counts over a click stream.

    Per user, ad and day only the first ``threshold`` click times are kept
    (bounded state); the click that reaches the threshold bans the user for
    good.  Each batch's clicks not made after their user's ban are added to
    the stored daily totals.  Batches already applied are skipped.
    """
    spark = clicks.sparkSession
    first = SnapshotStore(spark, f"{out}/first_clicks", FIRST_CLICKS)
    bans = SnapshotStore(spark, f"{out}/blacklist", BLACKLIST)
    totals = SnapshotStore(spark, f"{out}/daily_counts", DAILY)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if totals.has(batch_id):
            return
        b = batch.withColumn("day", F.to_date(F.timestamp_millis("ts")))
        in_order = Window.partitionBy("user_id", "ad_id", "day").orderBy("ts")
        earliest = b.withColumn("_n", F.row_number().over(in_order)).where(F.col("_n") <= threshold)
        new = earliest.groupBy("user_id", "ad_id", "day").agg(F.collect_list("ts").alias("ts"))
        merged = (first.read(before=batch_id).unionByName(new).groupBy("user_id", "ad_id", "day")
                  .agg(F.slice(F.array_sort(F.flatten(F.collect_list("ts"))), 1, threshold).alias("ts")))
        merged = merged.checkpoint()
        first.write(merged, batch_id)
        offences = merged.where(F.size("ts") >= threshold).select(
            "user_id", "ad_id", "day", F.element_at("ts", threshold).alias("_t"))
        found = offences.groupBy("user_id").agg(
            F.min_by(F.struct("ad_id", "day"), F.struct("_t", "ad_id")).alias("o"), F.min("_t").alias("_t"))
        banned = found.select("user_id", F.timestamp_millis("_t").alias("blacklisted_at"),
                              F.col("o.ad_id").alias("ad_id"), F.col("o.day").alias("day"))
        bans.write(banned, batch_id)
        daily = ads.ad_daily_counts(batch, banned)
        merged_totals = (totals.read(before=batch_id).unionByName(daily)
                         .groupBy("day", "area", "city", "ad_id").agg(F.sum("cnt").cast("long").alias("cnt")))
        totals.write(merged_totals, batch_id)

    run_available(clicks, handle, f"{out}/_checkpoint")


CAPPED = "user_id bigint, ad_id bigint, day date, clicks bigint"


def _cap_store(spark: SparkSession, out: str) -> PartStore:
    return PartStore(spark, f"{out}/clicks", CAPPED, F.concat_ws("-", F.date_format("day", "yyyyMMdd"), F.pmod(F.xxhash64("user_id"), F.lit(4))))


def click_cap_stream(clicks: DataFrame, out: str, cap: int = 100) -> None:
    """Send a user's first ``cap`` clicks on an ad each day on, drop the rest, and warn once when there are more.

    Clicks are taken batch by batch and by time within a batch; a late click
    counts for its own day.  Passed clicks and warnings have an output each.
    """
    counts, keys = _cap_store(clicks.sparkSession, out), ["user_id", "ad_id", "day"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        if counts.has(batch_id):
            return
        batch = batch.withColumn("day", F.to_date(F.timestamp_millis("ts")))
        new = batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("new"))
        before = counts.read(batch_id, counts.parts_of(new)).withColumnRenamed("clicks", "before")
        both = before.join(new, keys, "full").fillna(0, ["before", "new"]).persist()
        first = batch.withColumn("_n", F.row_number().over(Window.partitionBy(*keys).orderBy("ts"))).where(F.col("_n") <= cap)
        passed = first.join(both.where(F.col("before") < cap), keys).where(F.col("_n") + F.col("before") <= cap)
        _write_batch(passed.select(*clicks.columns), f"{out}/passed", batch_id)
        over = both.where((F.col("before") <= cap) & (F.col("before") + F.col("new") > cap))
        _write_batch(over.select(*keys, ads.cap_warning(cap).alias("warning")), f"{out}/warnings", batch_id)
        counts.replace(both.select(*keys, (F.col("before") + F.col("new")).alias("clicks")), batch_id)
        both.unpersist()

    run_available(clicks, handle, f"{out}/_checkpoint")


def capped_counts(spark: SparkSession, out: str, cap: int = 100) -> DataFrame:
    """All clicks per user, ad and day, how many passed, and whether there were too many."""
    return _cap_store(spark, out).read().select(
        "user_id", "ad_id", "day", "clicks", F.least("clicks", F.lit(cap).cast("long")).alias("passed"), (F.col("clicks") > cap).alias("blacklisted"))


def run_click_cap(spark: SparkSession, folder: str) -> DataFrame:
    out = new_work_dir(spark, "click_cap")
    click_cap_stream(read_stream_table(spark, folder, "ad_clicks"), out)
    return capped_counts(spark, out)


def _ad_stream_run(spark, folder):
    out = new_work_dir(spark, "ad_clicks")
    ad_click_stream(read_stream_table(spark, folder, "ad_clicks"), out)
    return out


def run_ad_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    out = _ad_stream_run(spark, folder)
    return SnapshotStore(spark, f"{out}/daily_counts", DAILY).read()


def run_dynamic_blacklist(spark: SparkSession, folder: str) -> DataFrame:
    out = _ad_stream_run(spark, folder)
    return SnapshotStore(spark, f"{out}/blacklist", BLACKLIST).read()


ROLLUP = "minute timestamp, area string, province string, city string, ad_id bigint, clicks bigint, users bigint"


USER_CLICKS = "minute timestamp, area string, province string, city string, ad_id bigint, user_id bigint, clicks bigint"


def _rollup_store(spark: SparkSession, out: str) -> PartStore:
    return PartStore(spark, f"{out}/rollup", ROLLUP, time_part(F.unix_millis("minute")))


def ad_rollup_stream(clicks: DataFrame, out: str, granularity_s: int = 60) -> None:
    """Per-minute clicks and distinct users by area, province, city and ad.

    Clicks are stored per minute and user, which makes both the clicks and the
    distinct users of a minute exact however late a click comes.  A batch
    writes only the parts of the rollup that its minutes lie in.
    """
    spark, g = clicks.sparkSession, granularity_s * 1000
    users = PartStore(spark, f"{out}/user_clicks", USER_CLICKS, time_part(F.unix_millis("minute")))
    rollup = _rollup_store(spark, out)
    keys = ["minute", "area", "province", "city", "ad_id"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        minute = F.timestamp_millis(F.col("ts") - F.pmod("ts", F.lit(g)))
        new = batch.withColumn("minute", minute).groupBy(*keys, "user_id").agg(F.count(F.lit(1)).alias("clicks"))
        parts = users.parts_of(new)
        if not users.has(batch_id):
            both = users.read(batch_id, parts).unionByName(new)
            users.replace(both.groupBy(*keys, "user_id").agg(F.sum("clicks").alias("clicks")), batch_id)
        if not rollup.has(batch_id):
            rollup.replace(users.read(batch_id + 1, parts).groupBy(*keys).agg(
                F.sum("clicks").alias("clicks"), F.count("user_id").alias("users")), batch_id)

    run_available(clicks, handle, f"{out}/_checkpoint")


def ad_rollup(spark: SparkSession, out: str) -> DataFrame:
    """The stored rollup."""
    return _rollup_store(spark, out).read()


def run_ad_click_rollup(spark: SparkSession, folder: str) -> DataFrame:
    out = new_work_dir(spark, "ad_click_rollup")
    ad_rollup_stream(read_stream_table(spark, folder, "ad_clicks"), out)
    return ad_rollup(spark, out)


# calls -----------------------------------------------------------------------------

MIRROR = "phone string, other string, call_time timestamp, duration int, flag int"


def call_mirror_stream(spark: SparkSession, calls_stream: DataFrame, out: str) -> None:
    """Set aside invalid records; store each valid call twice under phone, month and bucket."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(calls.invalid_calls(batch), f"{out}/rejected", batch_id)
        mirror = calls.call_mirror(batch)
        (mirror.withColumn("month", F.date_format("call_time", "yyyyMM").cast("int"))
         .withColumn("bucket", calls.phone_bucket(F.col("phone")))
         .write.mode("overwrite").partitionBy("month", "bucket").parquet(f"{out}/calls/batch_id={batch_id}"))

    time = F.unix_millis(F.try_to_timestamp("call_time", F.lit("yyyyMMddHHmmss")))
    run_available(calls_stream, handle, f"{out}/_checkpoint",
                  once=Delivery(("caller", "callee", "call_time", "duration"), "call_time", time))


def run_call_mirror(spark: SparkSession, folder: str) -> DataFrame:
    out = new_work_dir(spark, "call_mirror")
    call_mirror_stream(spark, read_stream_table(spark, folder, "call_log"), out)
    stored = spark.read.parquet(f"{out}/calls")
    return stored.select("phone", "other", "call_time", "duration", "flag")


# orders ------------------------------------------------------------------------------

SALES = "sku_id bigint, units bigint, amount decimal(26,2), orders bigint, lines bigint"
PAIRS = "sku_id bigint, order_id bigint"


def _sales_store(spark: SparkSession, out: str) -> PartStore:
    return PartStore(spark, f"{out}/totals", SALES, hash_part(16, "sku_id"))


def running_sales_stream(details: DataFrame, out: str) -> None:
    """Running per-product totals; each batch emits the products it changed.

    Distinct orders per product are counted from a stored set of
    (product, order) pairs: a batch adds only pairs not seen before.  The changed
    products are written before the totals, so a batch that runs again writes
    them again.
    """
    spark = details.sparkSession
    totals = _sales_store(spark, out)
    pairs = PartStore(spark, f"{out}/pairs", PAIRS, hash_part(16, "order_id"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        if totals.has(batch_id):
            return
        d = orders.details(batch)
        lines = d.groupBy("sku_id").agg(
            F.sum("sku_num").cast("long").alias("units"),
            F.sum("split_total_amount").cast("decimal(26,2)").alias("amount"),
            F.lit(0).cast("long").alias("orders"), F.count(F.lit(1)).alias("lines"))
        new_orders = unseen(d.select("sku_id", "order_id"), ["sku_id", "order_id"], pairs, batch_id).groupBy("sku_id").agg(
            F.lit(0).cast("long").alias("units"), F.lit(0).cast("decimal(26,2)").alias("amount"),
            F.count(F.lit(1)).alias("orders"), F.lit(0).cast("long").alias("lines"))
        merged = (totals.read(batch_id, totals.parts_of(d)).unionByName(lines).unionByName(new_orders)
                  .groupBy("sku_id").agg(F.sum("units").cast("long").alias("units"),
                                         F.sum("amount").cast("decimal(26,2)").alias("amount"),
                                         F.sum("orders").cast("long").alias("orders"),
                                         F.sum("lines").cast("long").alias("lines"))).persist()
        _write_batch(merged.join(d.select("sku_id").distinct(), "sku_id", "left_semi"), f"{out}/updates", batch_id)
        totals.replace(merged, batch_id)
        merged.unpersist()

    run_available(details, handle, f"{out}/_checkpoint",
                  once=Delivery(("id",), "create_time", F.unix_millis(orders.ts("create_time"))))


def running_sales(spark: SparkSession, out: str) -> DataFrame:
    """The stored totals."""
    return _sales_store(spark, out).read()


def run_running_sales_by_product(spark: SparkSession, folder: str) -> DataFrame:
    out = new_work_dir(spark, "running_sales")
    running_sales_stream(read_stream_table(spark, folder, "order_detail"), out)
    return running_sales(spark, out)


WIDE = ("detail_id bigint, order_id bigint, user_id bigint, province_id bigint, province_name string, "
        "user_age int, user_gender string, sku_id bigint, sku_name string, spu_id bigint, tm_name string, "
        "category3_id bigint, order_price decimal(16,2), sku_num bigint, split_total_amount decimal(16,2), "
        "order_status string, order_create_time timestamp, detail_create_time timestamp")


ORDERS = "order_id bigint, user_id bigint, province_id bigint, order_status string, order_create_time timestamp"
LINES = ("detail_id bigint, _oid bigint, sku_id bigint, sku_name string, order_price decimal(16,2), sku_num bigint, "
         "split_total_amount decimal(16,2), detail_create_time timestamp")


def lookup_stream(changes: DataFrame, out: str, tables: tuple[str, ...] = ("base_province", "user_info")) -> None:
    """Keep the dimension tables that order lines look up, each in its own store, with all versions."""
    stores = DimensionStores(changes.sparkSession, f"{out}/lookups")
    run_available(changes, lambda batch, batch_id: stores.apply(cdc.row_changes(batch, tables), batch_id),
                  f"{out}/_lookup_checkpoint", once=change_delivery())


def order_wide_stream(spark: SparkSession, order_info: DataFrame, order_detail: DataFrame, products: DataFrame,
                      out: str, within_s: int = 5, as_of: int | None = None) -> None:
    """Orders and order lines as two streams, joined within ``within_s`` seconds, then enriched.

    Both sides are stored by creation time.  New lines meet all orders near
    them in time, and new orders the lines that came before, so every pair is
    found once, whichever side is late.  Provinces and users are looked up in the
    stores that ``lookup_stream`` keeps below ``out``: as they are when the batch
    runs, or as they were at ``as_of`` (epoch milliseconds).  The wide rows are
    written as JSON messages.
    """
    stores = DimensionStores(spark, f"{out}/lookups")
    order_store = PartStore(spark, f"{out}/orders", ORDERS, time_part(F.unix_millis("order_create_time")))
    line_store = PartStore(spark, f"{out}/lines", LINES, time_part(F.unix_millis("detail_create_time")))
    both = orders.order_side(order_info).select(F.struct("*").alias("an_order")).unionByName(
        orders.detail_side(order_detail).select(F.struct("*").alias("a_line")), allowMissingColumns=True)

    def near(store: PartStore, column: str, rows: DataFrame, time: str, batch_id: int) -> DataFrame:
        """Stored rows of the parts that hold the times around those of ``rows``."""
        times = [F.col(time) + F.make_dt_interval(secs=F.lit(s)) for s in (-within_s, 0, within_s)]
        return store.read(batch_id, store.parts_of(rows.select(F.explode(F.array(*times)).alias(column))))

    def dimension(table: str) -> DataFrame:
        return stores.rows(table, as_of).select(F.col("id").try_cast("long").alias("id"), F.col("data").alias("row"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        o = unseen(batch.where("an_order is not null").select("an_order.*"), ["order_id"], order_store, batch_id).persist()
        d = unseen(batch.where("a_line is not null").select("a_line.*"), ["detail_id"], line_store, batch_id).persist()
        old_orders = near(order_store, "order_create_time", d, "detail_create_time", batch_id)
        old_lines = near(line_store, "detail_create_time", o, "order_create_time", batch_id)
        joined = orders.join_lines_to_orders(o.unionByName(old_orders), d, within_s).unionByName(
            orders.join_lines_to_orders(o, old_lines, within_s))
        wide = orders.enrich_order_lines(joined, products, dimension)
        _write_batch(wide.select(F.col("detail_id").cast("string").alias("key"),
                                 F.to_json(F.struct(*wide.columns)).alias("value")),
                     f"{out}/topic", batch_id, fmt="json")
        o.unpersist()
        d.unpersist()

    run_available(both, handle, f"{out}/_checkpoint")


def wide_messages(spark: SparkSession, out: str) -> DataFrame:
    """The wide rows in the topic."""
    messages = spark.read.schema("key string, value string").json(f"{out}/topic")
    return messages.select(F.from_json("value", WIDE).alias("m")).select("m.*")


def run_order_wide(spark: SparkSession, folder: str) -> DataFrame:
    out = new_work_dir(spark, "order_wide")
    lookup_stream(read_stream_table(spark, folder, "db_changes"), out)
    order_wide_stream(spark, read_stream_table(spark, folder, "order_info"), read_stream_table(spark, folder, "order_detail"),
                      read_table(spark, folder, "products"), out)
    return wide_messages(spark, out)


# windows of keywords and provinces ------------------------------------------------------------------------

KEYWORD_STATS = "window_start timestamp, window_end timestamp, keyword string, source string, ct bigint"
PROVINCE_STATS = ("window_start timestamp, window_end timestamp, province_id bigint, province_name string, "
                  "order_count bigint, order_amount decimal(26,2)")


def window_stream(rows: DataFrame, keys: list[str], time: str, stats: Callable[[DataFrame], DataFrame], schema: str,
                  out: str) -> None:
    """Keep the windows below ``out`` equal to ``stats`` of all rows so far.

    Rows are stored by ``time``, a timestamp or epoch milliseconds, in parts that
    hold whole windows.  A batch computes the windows of the parts that its new
    rows lie in, so a late row corrects its window and a copy changes nothing.
    """
    millis = F.unix_millis(time) if rows.schema[time].dataType.typeName() == "timestamp" else F.col(time)
    stored = PartStore(rows.sparkSession, f"{out}/rows", rows.schema, time_part(millis))
    windows = _windows(rows.sparkSession, out, schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not windows.has(batch_id):
            touched = stored.parts_of(batch)
            unseen(batch, keys, stored, batch_id)
            windows.replace(stats(stored.read(batch_id + 1, touched)), batch_id)

    run_available(rows, handle, f"{out}/_checkpoint")


def _windows(spark: SparkSession, out: str, schema: str) -> PartStore:
    return PartStore(spark, f"{out}/windows", schema, time_part(F.unix_millis("window_start")))


def stored_windows(spark: SparkSession, out: str, schema: str) -> DataFrame:
    return _windows(spark, out, schema).read()


def keyword_window_stream(log: DataFrame, out: str, size_s: int = 10) -> None:
    """Search keywords per tumbling window of message time."""
    window_stream(warehouse.searches(log), warehouse.MSG_KEY, "ts", lambda rows: warehouse.keyword_windows(rows, size_s),
                  KEYWORD_STATS, out)


def province_window_stream(wide: DataFrame, out: str, size_s: int = 10) -> None:
    """Distinct orders and amount per province and tumbling window of order time."""
    columns = ["detail_id", "order_id", "province_id", "province_name", "split_total_amount", "order_create_time"]
    window_stream(wide.select(*columns), ["detail_id"], "order_create_time", lambda rows: orders.province_stats(rows, size_s),
                  PROVINCE_STATS, out)


def run_search_keyword_stats(spark: SparkSession, folder: str) -> DataFrame:
    out = new_work_dir(spark, "search_keywords")
    keyword_window_stream(read_stream_table(spark, folder, "app_log"), out)
    return stored_windows(spark, out, KEYWORD_STATS)


def _wide_topic(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """The topic of wide order rows, filled from the tables, as a stream."""
    lookup_stream(read_stream_table(spark, folder, "db_changes"), out)
    order_wide_stream(spark, read_stream_table(spark, folder, "order_info"), read_stream_table(spark, folder, "order_detail"),
                      read_table(spark, folder, "products"), out)
    messages = spark.readStream.schema("key string, value string").json(f"{out}/topic")
    return messages.select(F.from_json("value", WIDE).alias("m")).select("m.*")


def run_province_stats(spark: SparkSession, folder: str) -> DataFrame:
    out = new_work_dir(spark, "province_stats")
    province_window_stream(_wide_topic(spark, folder, f"{out}/wide"), out)
    return stored_windows(spark, out, PROVINCE_STATS)


# payments with their order lines -----------------------------------------------------------

PAYMENT_WIDE = ("payment_id bigint, detail_id bigint, order_id bigint, user_id bigint, payment_type string, "
                "payment_amount decimal(16,2), callback_time timestamp, sku_id bigint, sku_name string, "
                "split_total_amount decimal(16,2), province_name string, tm_name string, category3_id bigint, "
                "order_create_time timestamp")


def payment_wide_stream(payment_info: DataFrame, wide: DataFrame, out: str, lookback_s: int = 1800) -> None:
    """Payments and wide order lines as two streams, joined when the order came up to ``lookback_s`` before the payment.

    Both sides are stored by time, and every batch joins its new rows with those
    stored near them, so a pair is found once whichever side is late.  The joined
    rows are written as JSON messages.
    """
    spark = payment_info.sparkSession
    paid = payment_info.where(orders.ts("callback_time").isNotNull()).select(
        "id", "order_id", "user_id", "payment_type", "total_amount", "callback_time")
    columns = ["detail_id", "order_id", "sku_id", "sku_name", "split_total_amount", "province_name", "tm_name", "category3_id",
               "order_create_time"]
    lines = wide.select("user_id", *columns)
    payment_time, line_time = F.unix_millis(orders.ts("callback_time")), F.unix_millis("order_create_time")
    payment_store = PartStore(spark, f"{out}/payments", paid.schema, time_part(payment_time))
    line_store = PartStore(spark, f"{out}/lines", lines.schema, time_part(line_time))
    both = paid.select(F.struct("*").alias("a_payment")).unionByName(
        lines.select(F.struct("*").alias("a_line")), allowMissingColumns=True)

    def near(store: PartStore, rows: DataFrame, time: Column, first_s: int, last_s: int, batch_id: int) -> DataFrame:
        """Stored rows of the parts that hold the times from ``first_s`` to ``last_s`` seconds after those of ``rows``."""
        low, high = time + first_s * 1000, time + last_s * 1000
        hours = F.explode(F.array_append(F.sequence(low, high, F.lit(3_600_000)), high))
        parts = [r[0] for r in rows.select(hours.alias("t")).select(time_part(F.col("t"))).distinct().collect()]
        return store.read(batch_id, parts)

    def handle(batch: DataFrame, batch_id: int) -> None:
        p = unseen(batch.where("a_payment is not null").select("a_payment.*"), ["id"], payment_store, batch_id).persist()
        d = unseen(batch.where("a_line is not null").select("a_line.*"), ["detail_id"], line_store, batch_id).persist()
        old_lines = near(line_store, p, payment_time, -lookback_s, 0, batch_id)
        old_payments = near(payment_store, d, line_time, 0, lookback_s, batch_id)
        joined = orders.payment_wide(p, d.unionByName(old_lines), lookback_s).unionByName(
            orders.payment_wide(old_payments, d, lookback_s))
        _write_batch(joined.select(F.concat_ws("-", "payment_id", "detail_id").alias("key"),
                                   F.to_json(F.struct(*joined.columns)).alias("value")), f"{out}/topic", batch_id, fmt="json")
        p.unpersist()
        d.unpersist()

    run_available(both, handle, f"{out}/_checkpoint")


def payment_messages(spark: SparkSession, out: str) -> DataFrame:
    """The joined payments in the topic."""
    messages = spark.read.schema("key string, value string").json(f"{out}/topic")
    return messages.select(F.from_json("value", PAYMENT_WIDE).alias("m")).select("m.*")


def run_payment_wide(spark: SparkSession, folder: str) -> DataFrame:
    out = new_work_dir(spark, "payment_wide")
    payment_wide_stream(read_stream_table(spark, folder, "payment_info"), _wide_topic(spark, folder, f"{out}/wide"), out)
    return payment_messages(spark, out)


# change data ------------------------------------------------------------------------

ROUTED = "seq bigint, sink_type string, sink_table string, op_type string, data map<string,string>, ts bigint"
ROUTED_BY_TIME = "seq bigint, rule_from bigint, " + ROUTED.removeprefix("seq bigint, ")


def change_delivery() -> Delivery:
    return Delivery(("seq",), "ts", F.col("ts"))


def cdc_stream(spark: SparkSession, changes: DataFrame, rules_path: str, out: str,
               versions_path: str | None = None, namespace: str = "dim") -> None:
    """Route changes by configured rules: facts to topic folders, dimension rows to a store for each table.

    The rules are read again for every batch, so changed rules need no restart.
    With ``versions_path``, a table of later rule versions, each change meets the
    rule in force at its own time.  Every dimension table is readable in SQL as
    ``<namespace>.<sink_table>``, with its rule's columns, from the first batch
    on in which a rule names it.
    """
    stores = DimensionStores(spark, f"{out}/dimensions")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{out}/catalog/{namespace}.db'")
    published: dict[str, list[str]] = {}

    def handle(batch: DataFrame, batch_id: int) -> None:
        rules = spark.read.parquet(rules_path)
        if versions_path:
            rules = cdc.rules_in_force(rules, spark.read.parquet(versions_path))
            routed = cdc.route_by_time(batch, rules).persist()
            dimension_rows = routed.where("sink_type = 'hbase'").select("seq", "sink_table", "op_type", "data", "ts", "id").union(
                cdc.deletes_by_time(batch, rules)).where("id is not null")
            _write_batch(routed.drop("id"), f"{out}/routed", batch_id)
        else:
            rules = cdc.rule_columns(rules)
            routed = cdc.cdc_route(batch, rules).persist()
            dimension_rows = cdc.dimension_changes(batch, rules)
            _write_batch(routed, f"{out}/routed", batch_id)
        facts = routed.where(F.col("sink_type") == "kafka").select(
            F.col("sink_table").alias("topic"), F.to_json("data").alias("value"))
        _write_batch(facts, f"{out}/topics", batch_id, ["topic"], fmt="text")
        written = stores.apply(dimension_rows, batch_id)
        for r in rules.where("sink_type = 'hbase'").groupBy("sink_table").agg(
                F.array_sort(F.array_distinct(F.flatten(F.collect_list("_cols")))).alias("columns"),
                F.max("sink_pk").alias("key"), F.max("sink_extend").alias("extend")).collect():
            if r.sink_table in written or published.get(r.sink_table) != r.columns:
                stores.publish(r.sink_table, r.columns, namespace, {"primary_key": r.key, "extend": (r.extend or "").strip()})
                published[r.sink_table] = r.columns
        routed.unpersist()

    run_available(changes, handle, f"{out}/_checkpoint", once=change_delivery())


def dimension_rows(spark: SparkSession, out: str) -> DataFrame:
    """(sink_table, id, data, seq): the present rows of all dimension tables, each read from its own store."""
    stores = DimensionStores(spark, f"{out}/dimensions")
    rows = spark.createDataFrame([], "sink_table string, id string, data map<string,string>, seq bigint")
    for table in stores.tables():
        rows = rows.unionByName(stores.rows(table).withColumn("sink_table", F.lit(table)))
    return rows


def _cdc_run(spark, folder, versions=None):
    out = new_work_dir(spark, "cdc")
    cdc_stream(spark, read_stream_table(spark, folder, "db_changes"), table_path(folder, "table_rules"), out,
               versions and table_path(folder, versions))
    return out


def run_cdc_route(spark: SparkSession, folder: str) -> DataFrame:
    return read_batches(spark, f"{_cdc_run(spark, folder)}/routed", ROUTED)


def run_cdc_route_rule_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Changes routed by rules that have later versions, each by the rule in force at its time."""
    return read_batches(spark, f"{_cdc_run(spark, folder, 'rule_versions')}/routed", ROUTED_BY_TIME)


def run_cdc_dimension_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return dimension_rows(spark, _cdc_run(spark, folder))


# app log split --------------------------------------------------------------------------

FIRST_NEW = "mid string, _first_new date"
SPLIT = ("route string, kafka_partition int, kafka_offset bigint, display_pos int, mid string, uid string, "
         "ts timestamp, is_new string, page_id string, last_page_id string, item string, item_type string")


def app_log_split_stream(spark: SparkSession, log: DataFrame, out: str) -> None:
    """Split messages into start, page and display outputs and set dirty ones aside.

    Records are stored with the flag as sent; each device's first-new date is
    kept in a snapshot store merged with every batch.  ``split_records``
    applies the repair when the outputs are read, so a late message that moves
    a device's first-new date earlier also corrects records stored before it
    arrived: the result depends on event dates only, not on arrival order.
    """
    firsts = SnapshotStore(spark, f"{out}/first_new", FIRST_NEW)
    none_yet = spark.createDataFrame([], FIRST_NEW)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not firsts.has(batch_id):
            new = warehouse.first_new_dates(batch).withColumnRenamed("_first_new", "_d")
            merged = (firsts.read(before=batch_id).withColumnRenamed("_first_new", "_d").unionByName(new)
                      .groupBy("mid").agg(F.min("_d").alias("_first_new")))
            firsts.write(merged, batch_id)
        raw = warehouse.app_log_split_with(batch, none_yet).withColumnRenamed("is_new", "is_new_raw")
        _write_batch(raw, f"{out}/records", batch_id, ["route"])
        _write_batch(batch.where(warehouse.is_dirty()), f"{out}/dirty", batch_id)

    run_available(log, handle, f"{out}/_checkpoint",
                  once=Delivery(("kafka_partition", "kafka_offset"), "ts", F.col("ts")))


def split_records(spark: SparkSession, out: str) -> DataFrame:
    """The stored start, page and display records with the new-visitor flag repaired."""
    records = spark.read.schema(SPLIT.replace("is_new string", "is_new_raw string") + ", batch_id int") \
        .parquet(f"{out}/records").drop("batch_id")
    firsts = SnapshotStore(spark, f"{out}/first_new", FIRST_NEW).read()
    j = records.join(firsts, "mid", "left")
    raw = F.col("is_new_raw")
    fixed = F.when((raw == "1") & (F.to_date("ts") > F.col("_first_new")), F.lit("0")).otherwise(raw)
    return j.select("route", "kafka_partition", "kafka_offset", "display_pos", "mid", "uid", "ts",
                    fixed.alias("is_new"), "page_id", "last_page_id", "item", "item_type")


def run_app_log_split(spark: SparkSession, folder: str) -> DataFrame:
    out = new_work_dir(spark, "app_log_split")
    app_log_split_stream(spark, read_stream_table(spark, folder, "app_log"), out)
    return split_records(spark, out)


# statistics store ----------------------------------------------------------------------

TRANSIENT = ["_loaded_at", "_source_batch"]


def load_stats(stats: DataFrame, exclude: list[str], url: str | None = None, table: str | None = None,
               path: str | None = None, batch_size: int = 10_000) -> None:
    """Append statistics rows to a columnar store, leaving out transient columns.

    With a JDBC ``url`` rows go to ``table`` in inserts of ``batch_size`` rows,
    one connection per partition; otherwise to Parquet files of at most
    ``batch_size`` rows under ``path``.
    """
    rows = stats.drop(*exclude)
    if url:
        (rows.write.mode("append").option("batchsize", batch_size).option("isolationLevel", "NONE")
         .jdbc(url, table))
    else:
        rows.write.mode("append").option("maxRecordsPerFile", batch_size).parquet(path)


def run_stats_store_load(spark: SparkSession, folder: str) -> DataFrame:
    """Visitor statistics, tagged with load-time columns that the store leaves out."""
    out = new_work_dir(spark, "stats_store")
    stats = (warehouse.visitor_stats(read_table(spark, folder, "app_log"))
             .withColumn("_loaded_at", F.current_timestamp()).withColumn("_source_batch", F.lit(0)))
    load_stats(stats, TRANSIENT, path=f"{out}/visitor_stats")
    return spark.read.parquet(f"{out}/visitor_stats")
