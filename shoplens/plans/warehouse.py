"""Real-time warehouse layers over the app log: split, visits, bounces and statistics.

Input is the app log as read from its topic: ``kafka_partition``,
``kafka_offset``, ``kafka_ts``, the ``common`` struct (device ``mid``, user
``uid``, ``is_new``, version ``vc``, channel ``ch``, area ``ar``, ...), one of
``start`` / ``page`` (with ``displays``), and ``ts`` in epoch milliseconds.  A
message delivered twice has the same partition and offset and is used once.
Days and windows are UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.sequence import with_neighbor
from shoplens.operators.windows import tumbling_start
from shoplens.sources.tables import read_table

MSG_KEY = ["kafka_partition", "kafka_offset"]
PAGE_ORDER = ["ts", "kafka_partition", "kafka_offset"]
# the purchase path, in order
PURCHASE_PATH = ["home", "good_list", "good_detail", "cart", "trade", "payment"]
NEIGHBOR_BUCKET_MS = 60_000


def messages(app_log: DataFrame) -> DataFrame:
    return app_log.dropDuplicates(MSG_KEY)


def pages(app_log: DataFrame) -> DataFrame:
    return messages(app_log).where(F.col("page").isNotNull())


def _date(ts_ms):
    return F.to_date(F.timestamp_millis(ts_ms))


# new-visitor flag and log split -----------------------------------------------

def first_new_dates(msgs: DataFrame) -> DataFrame:
    """Per device, the first UTC date it reported itself new (one small row per device)."""
    return (msgs.where(F.col("common.is_new") == "1")
            .groupBy(F.col("common.mid").alias("mid")).agg(F.min(_date(F.col("ts"))).alias("_first_new")))


def repaired_is_new(msgs: DataFrame, firsts: DataFrame | None = None) -> DataFrame:
    """Add ``is_new``: '0' for a '1' reported on a date after the device's first-new date.

    The per-device dates (``mid, _first_new``) are aggregated first and joined
    back, so a crawler device costs one row in the aggregate; the join lets
    adaptive execution split a hot device's partition.
    """
    firsts = first_new_dates(msgs) if firsts is None else firsts
    j = msgs.join(firsts, msgs["common.mid"] == firsts["mid"], "left").drop("mid")
    raw = F.col("common.is_new")
    fixed = F.when((raw == "1") & (_date(F.col("ts")) > F.col("_first_new")), F.lit("0")).otherwise(raw)
    return j.withColumn("is_new", fixed).drop("_first_new")


def repair_new_visitor_flag(app_log: DataFrame) -> DataFrame:
    # project before de-duplicating so only the needed nested fields are read
    slim = app_log.select(*MSG_KEY, "ts", F.struct(F.col("common.mid").alias("mid"),
                                                   F.col("common.is_new").alias("is_new")).alias("common"))
    r = repaired_is_new(messages(slim))
    return r.select(*MSG_KEY, F.col("common.mid").alias("mid"), F.timestamp_millis("ts").alias("ts"),
                    F.col("common.is_new").alias("is_new_raw"), "is_new")


def is_dirty(c=None):
    return (F.col("common.mid").isNull() | F.col("ts").isNull()
            | (F.col("start").isNull() & F.col("page").isNull()))


def app_log_split(app_log: DataFrame) -> DataFrame:
    """Start, page and display records (``route`` column) of clean messages, is_new repaired."""
    msgs = messages(app_log)
    return app_log_split_with(msgs, first_new_dates(msgs))


def app_log_split_with(msgs: DataFrame, firsts: DataFrame) -> DataFrame:
    """The split of distinct messages given each device's first-new date."""
    clean = repaired_is_new(msgs.where(~is_dirty()), firsts)
    base = [*MSG_KEY, F.col("common.mid").alias("mid"), F.col("common.uid").alias("uid"),
            F.timestamp_millis("ts").alias("ts"), "is_new"]
    starts = clean.where(F.col("start").isNotNull()).select(
        F.lit("start").alias("route"), F.lit(0).alias("display_pos"), *base,
        F.lit(None).cast("string").alias("page_id"), F.lit(None).cast("string").alias("last_page_id"),
        F.lit(None).cast("string").alias("item"), F.lit(None).cast("string").alias("item_type"))
    page_rows = clean.where(F.col("start").isNull())
    page_out = page_rows.select(
        F.lit("page").alias("route"), F.lit(0).alias("display_pos"), *base,
        F.col("page.page_id").alias("page_id"), F.col("page.last_page_id").alias("last_page_id"),
        F.col("page.item").alias("item"), F.col("page.item_type").alias("item_type"))
    displays = page_rows.select(*base, F.col("page.page_id").alias("page_id"),
                                F.col("page.last_page_id").alias("last_page_id"),
                                F.posexplode("displays").alias("_p", "_d")).select(
        F.lit("display").alias("route"), (F.col("_p") + 1).alias("display_pos"), *MSG_KEY,
        "mid", "uid", "ts", "is_new", "page_id", "last_page_id",
        F.col("_d.item").alias("item"), F.col("_d.item_type").alias("item_type"))
    cols = ["route", *MSG_KEY, "display_pos", "mid", "uid", "ts", "is_new", "page_id",
            "last_page_id", "item", "item_type"]
    return (starts.select(*cols).unionByName(page_out.select(*cols)).unionByName(displays.select(*cols))
            .withColumn("display_pos", F.col("display_pos").cast("int")))


def dirty_messages(app_log: DataFrame) -> DataFrame:
    return messages(app_log).where(is_dirty())


def write_split(split: DataFrame, dirty: DataFrame, path: str) -> None:
    """Three outputs by route (one folder each) and one for dirty messages."""
    split.write.mode("append").partitionBy("route").parquet(f"{path}/records")
    dirty.write.mode("append").parquet(f"{path}/dirty")


# visits -------------------------------------------------------------------------

def page_fields(app_log: DataFrame) -> DataFrame:
    """Page messages with only the fields that the visit jobs use, copies included."""
    return app_log.where(F.col("page").isNotNull()).select(
        *MSG_KEY, "ts", F.col("common.mid").alias("mid"), F.col("common.uid").alias("uid"),
        F.col("common.ar").alias("ar"), F.col("common.ch").alias("ch"), F.col("common.vc").alias("vc"),
        F.col("common.is_new").alias("is_new"), F.col("page.page_id").alias("page_id"),
        F.col("page.last_page_id").alias("last_page_id"), F.col("page.during_time").alias("during_time"))


def page_rows(app_log: DataFrame) -> DataFrame:
    """Distinct page messages with the fields the visit jobs use (projected before de-duplication)."""
    return page_fields(app_log).dropDuplicates(MSG_KEY)


def first_visits(rows: DataFrame) -> DataFrame:
    entries = rows.where(F.col("last_page_id").isNull())
    first = entries.groupBy("mid", _date(F.col("ts")).alias("visit_date")).agg(
        F.min_by(F.struct(*[c for c in entries.columns if c != "mid"]),
                 F.struct(*PAGE_ORDER)).alias("r"))
    return first.select("mid", "visit_date", "r.*")


def daily_first_visit(app_log: DataFrame) -> DataFrame:
    """Each device's first entry page per UTC day (smallest ts, then partition and offset)."""
    f = first_visits(page_rows(app_log))
    return f.select("mid", "visit_date", F.timestamp_millis("ts").alias("ts"), "page_id", "uid", "ar",
                    "ch", "is_new", *MSG_KEY)


def bounces(rows: DataFrame, within_ms: int) -> DataFrame:
    n = with_neighbor(rows, ["mid"], PAGE_ORDER, "ts", NEIGHBOR_BUCKET_MS, ["ts"], "next")
    return n.where(F.col("last_page_id").isNull()
                   & (F.col("next_ts").isNull() | (F.col("next_ts") - F.col("ts") > within_ms)))


def bounce_detect(app_log: DataFrame, within_s: int = 10) -> DataFrame:
    """Entry pages after which the device shows no further page within ``within_s`` seconds."""
    b = bounces(page_rows(app_log), within_s * 1000)
    return b.select(*MSG_KEY, "mid", F.timestamp_millis("ts").alias("ts"), "page_id", "uid")


def page_conversion(app_log: DataFrame, path: list[str] | None = None) -> DataFrame:
    """Share of views of each purchase-path page followed directly by the next page in the session.

    A session is a device and UTC day.  The next page is found over all page
    rows (a page off the path breaks a move); moves and views are two
    aggregates joined to the path's page pairs.
    """
    path = path or PURCHASE_PATH
    rows = page_rows(app_log).withColumn("_day", _date(F.col("ts")))
    n = with_neighbor(rows, ["mid", "_day"], PAGE_ORDER, "ts", NEIGHBOR_BUCKET_MS, ["page_id"], "next")
    pairs = path_pairs(rows.sparkSession, path)
    moves = (n.groupBy(F.col("page_id").alias("from_page"), F.col("next_page_id").alias("to_page"))
             .agg(F.count(F.lit(1)).alias("moves")))
    views = rows.groupBy(F.col("page_id").alias("from_page")).agg(F.count(F.lit(1)).alias("views"))
    out = (pairs.join(moves, ["from_page", "to_page"], "left").join(views, "from_page", "left")
           .select("from_page", "to_page", F.coalesce("moves", F.lit(0)).cast("long").alias("moves"),
                   F.coalesce("views", F.lit(0)).cast("long").alias("views")))
    return out.withColumn("rate", F.when(F.col("views") > 0, F.col("moves") / F.col("views")))


def path_pairs(spark: SparkSession, path: list[str]) -> DataFrame:
    """The adjacent (from, to) pairs of a page path (a parameter, not data)."""
    return spark.createDataFrame(list(zip(path[:-1], path[1:])), "from_page string, to_page string")


# keyword and visitor statistics ------------------------------------------------------

KEYWORD = r"[\p{L}\p{N}]+"


def searches(app_log: DataFrame) -> DataFrame:
    """(message key, ts, item): what was typed on product-list pages."""
    return app_log.where((F.col("page.page_id") == "good_list") & (F.col("page.item_type") == "keyword")
                         & F.col("page.item").isNotNull()).select(*MSG_KEY, "ts", F.col("page.item").alias("item"))


def search_keyword_stats(app_log: DataFrame, size_s: int = 10) -> DataFrame:
    """Search keywords on product-list pages per tumbling window."""
    return keyword_windows(searches(app_log), size_s)


def keyword_windows(typed: DataFrame, size_s: int = 10) -> DataFrame:
    words = typed.dropDuplicates(MSG_KEY).select(
        tumbling_start(F.col("ts"), size_s * 1000).alias("_w"),
        F.explode(F.regexp_extract_all(F.lower("item"), F.lit(KEYWORD), 0)).alias("keyword"))
    c = words.groupBy("_w", "keyword").agg(F.count(F.lit(1)).alias("ct"))
    return c.select(F.timestamp_millis("_w").alias("window_start"),
                    F.timestamp_millis(F.col("_w") + size_s * 1000).alias("window_end"),
                    "keyword", F.lit("SEARCH").alias("source"), "ct")


VISIT_DIMENSIONS = ["vc", "ch", "ar", "is_new"]
VISIT_MEASURES = ["pv", "uv", "entries", "bounces", "duration_ms"]


def _measures(rows: DataFrame, sign: int = 1, **values) -> DataFrame:
    return rows.select("ts", *VISIT_DIMENSIONS, *[
        (sign * values.get(m, F.lit(0))).cast("long").alias(m) for m in VISIT_MEASURES])


def page_measures(rows: DataFrame) -> DataFrame:
    return _measures(rows, pv=F.lit(1), entries=F.col("last_page_id").isNull().cast("int"),
                     duration_ms=F.coalesce("during_time", F.lit(0)))


def visitor_measures(firsts: DataFrame, sign: int = 1) -> DataFrame:
    return _measures(firsts, sign, uv=F.lit(1))


def bounce_measures(bounced: DataFrame, sign: int = 1) -> DataFrame:
    return _measures(bounced, sign, bounces=F.lit(1))


def visit_windows(measures: DataFrame, size_s: int = 10) -> DataFrame:
    """Measures summed per window of event time, version, channel, area and new flag."""
    g = measures.groupBy(tumbling_start(F.col("ts"), size_s * 1000).alias("_w"), *VISIT_DIMENSIONS).agg(
        *[F.sum(m).cast("long").alias(m) for m in VISIT_MEASURES])
    return g.select(F.timestamp_millis("_w").alias("window_start"),
                    F.timestamp_millis(F.col("_w") + size_s * 1000).alias("window_end"),
                    *VISIT_DIMENSIONS, *VISIT_MEASURES)


def has_visits():
    return (F.col("pv") > 0) | (F.col("uv") > 0) | (F.col("entries") > 0) | (F.col("bounces") > 0)


def visitor_stats(app_log: DataFrame, size_s: int = 10, within_s: int = 10) -> DataFrame:
    """PV, UV, entries, bounces and time on page per window, version, channel, area and new flag.

    The three inputs (page rows, first visits, bounces) are zero-filled to one
    shape and unioned, then summed once per window and dimensions.
    """
    rows = page_rows(app_log)
    measures = page_measures(rows).unionByName(visitor_measures(first_visits(rows))).unionByName(
        bounce_measures(bounces(rows, within_s * 1000)))
    return visit_windows(measures, size_s).where(has_visits())


# product statistics -------------------------------------------------------------------

PRODUCT_MEASURES = ["click_ct", "display_ct", "favor_ct", "cart_ct", "order_sku_num", "order_amount",
                    "payment_amount", "refund_amount", "comment_ct", "good_comment_ct",
                    "order_ct", "paid_order_ct", "refund_order_ct"]
# the appraisal code of a good comment
GOOD_COMMENT = "1201"


def _measure_rows(t_ms, sku, **values):
    """One statistics row shape: window time, product, every measure (zero unless given)."""
    cols = [t_ms.alias("_t"), sku.try_cast("long").alias("sku_id")]
    for m in PRODUCT_MEASURES:
        v = values.get(m)
        kind = "decimal(26,2)" if m.endswith("amount") else "long"
        cols.append((v if v is not None else F.lit(0)).cast(kind).alias(m))
    return cols


def _order_rows(rows: DataFrame, size: int, t_ms, sku, order, count: str, **sums) -> DataFrame:
    """Statistics rows of order lines, one per window, product and order, so that ``count`` counts each order once."""
    per = rows.groupBy(tumbling_start(t_ms, size).alias("_t"), sku.try_cast("long").alias("sku_id"),
                       order.cast("long").alias("_order")).agg(*[F.sum(v).alias(m) for m, v in sums.items()])
    return per.select(*_measure_rows(F.col("_t"), F.col("sku_id"), **{m: F.col(m) for m in sums},
                                     **{count: F.col("_order").isNotNull()}))


def product_stats(app_log: DataFrame, changes: DataFrame, order_detail: DataFrame,
                  payment_info: DataFrame, products: DataFrame, size_s: int = 10) -> DataFrame:
    """Per product and tumbling window: clicks, displays, favourites, carts, orders, payments,
    refunds and comments, with the product's attributes.

    Every source is mapped to one zero-filled row shape and unioned, so the
    whole statistic is one aggregate of sums and one join to the catalog.  Only
    order lines are grouped by order first, to count each order once.
    """
    from shoplens.plans import cdc as C
    from shoplens.plans import orders as O

    pg = app_log.where(F.col("page").isNotNull()).select(
        *MSG_KEY, "ts", F.struct(F.col("page.page_id").alias("page_id"), F.col("page.item_type").alias("item_type"),
                                 F.col("page.item").alias("item")).alias("page"), "displays").dropDuplicates(MSG_KEY)
    clicks = pg.where((F.col("page.page_id") == "good_detail") & (F.col("page.item_type") == "sku_id")) \
        .select(*_measure_rows(F.col("ts"), F.col("page.item").try_cast("long"), click_ct=F.lit(1)))
    shown = pg.select("ts", F.explode("displays").alias("d")).where(F.col("d.item_type") == "sku_id") \
        .select(*_measure_rows(F.col("ts"), F.col("d.item").try_cast("long"), display_ct=F.lit(1)))
    ch = C.parsed_changes(changes).where(F.col("op_type") == "insert")
    row, size = F.col("row"), size_s * 1000

    def table(name):
        return ch.where(F.col("table_name") == name)

    favs = table("favor_info").select(*_measure_rows(F.col("ts"), row["sku_id"], favor_ct=F.lit(1)))
    carts = table("cart_info").select(*_measure_rows(F.col("ts"), row["sku_id"], cart_ct=F.lit(1)))
    refunds = _order_rows(table("order_refund_info"), size, F.col("ts"), row["sku_id"], row["order_id"], "refund_order_ct",
                          refund_amount=row["refund_amount"].try_cast("decimal(26,2)"))
    comments = table("comment_info").select(*_measure_rows(
        F.col("ts"), row["sku_id"], comment_ct=F.lit(1),
        good_comment_ct=(row["appraise"] == GOOD_COMMENT).cast("long")))
    d = O.details(order_detail)
    ordered = _order_rows(d, size, F.unix_millis(O.ts("create_time")), F.col("sku_id"), F.col("order_id"), "order_ct",
                          order_sku_num=F.col("sku_num"), order_amount=F.col("split_total_amount"))
    paid = O.payments(payment_info).where(F.col("callback_time").isNotNull()).select(
        "order_id", F.unix_millis(O.ts("callback_time")).alias("_pt"))
    paid_lines = _order_rows(paid.join(d.select("order_id", "sku_id", "split_total_amount"), "order_id"), size,
                             F.col("_pt"), F.col("sku_id"), F.col("order_id"), "paid_order_ct",
                             payment_amount=F.col("split_total_amount"))
    allrows = clicks
    for part in [shown, favs, carts, refunds, comments, ordered, paid_lines]:
        allrows = allrows.unionByName(part)
    g = allrows.where("sku_id IS NOT NULL AND _t IS NOT NULL").groupBy(
        tumbling_start(F.col("_t"), size).alias("_w"), "sku_id").agg(
        *[F.sum(m).alias(m) for m in PRODUCT_MEASURES])
    cat = products.dropDuplicates(["product_id"]).select(
        F.col("product_id").alias("sku_id"), F.regexp_replace("name", r"^\s+|\s+$", "").alias("sku_name"),
        F.col("price").alias("sku_price"), "spu_id", "tm_name", "category3_id")
    return g.join(cat, "sku_id", "left").select(
        F.timestamp_millis("_w").alias("window_start"), F.timestamp_millis(F.col("_w") + size).alias("window_end"),
        "sku_id", "sku_name", "sku_price", "spu_id", "tm_name", "category3_id",
        *PRODUCT_MEASURES)


def product_keyword_stats(stats: DataFrame) -> DataFrame:
    """Each product's click, cart and order counts spread over the keywords of its name.

    One row per window, product, keyword and source with a positive count; rows
    are not re-aggregated over products.
    """
    words = stats.select("window_start", "window_end", "sku_id", "click_ct", "cart_ct", "order_ct",
                         F.explode(F.array_distinct(F.regexp_extract_all(F.lower("sku_name"), F.lit(KEYWORD), 0)))
                         .alias("keyword"))
    long = words.select("window_start", "window_end", "sku_id", "keyword", F.inline(F.array(
        F.struct(F.lit("CLICK").alias("source"), F.col("click_ct").alias("ct")),
        F.struct(F.lit("CART").alias("source"), F.col("cart_ct").alias("ct")),
        F.struct(F.lit("ORDER").alias("source"), F.col("order_ct").alias("ct")))))
    return long.where(F.col("ct") > 0)


def app_log_replay(app_log: DataFrame, since) -> DataFrame:
    """Per partition, every message from the first offset whose broker time is at or after ``since``.

    The start offsets are one row per topic partition, a table whose size is
    bounded by the topic layout, joined back to the messages.
    """
    msgs = messages(app_log.select(*MSG_KEY, "kafka_ts", "ts", F.col("common.mid").alias("_mid")))
    starts = (msgs.where(F.col("kafka_ts") >= F.lit(since).cast("timestamp"))
              .groupBy("kafka_partition").agg(F.min("kafka_offset").alias("_start")))
    j = msgs.join(F.broadcast(starts), "kafka_partition").where(F.col("kafka_offset") >= F.col("_start"))
    return j.select(*MSG_KEY, "kafka_ts", F.col("_mid").alias("mid"), F.timestamp_millis("ts").alias("ts"))


# jobs -----------------------------------------------------------------------------

REPLAY_SINCE = "2026-03-05 00:00:00"


def _log(spark, folder):
    return read_table(spark, folder, "app_log")


def run_repair_new_visitor_flag(spark: SparkSession, folder: str) -> DataFrame:
    return repair_new_visitor_flag(_log(spark, folder))


def run_app_log_split(spark: SparkSession, folder: str) -> DataFrame:
    return app_log_split(_log(spark, folder))


def run_daily_first_visit(spark: SparkSession, folder: str) -> DataFrame:
    return daily_first_visit(_log(spark, folder))


def run_bounce_detect(spark: SparkSession, folder: str) -> DataFrame:
    return bounce_detect(_log(spark, folder))


def run_page_conversion(spark: SparkSession, folder: str) -> DataFrame:
    return page_conversion(_log(spark, folder))


def run_search_keyword_stats(spark: SparkSession, folder: str) -> DataFrame:
    return search_keyword_stats(_log(spark, folder))


def run_visitor_stats(spark: SparkSession, folder: str) -> DataFrame:
    return visitor_stats(_log(spark, folder))


def _product_stats(spark, folder):
    return product_stats(_log(spark, folder), read_table(spark, folder, "db_changes"),
                         read_table(spark, folder, "order_detail"), read_table(spark, folder, "payment_info"),
                         read_table(spark, folder, "products"))


def run_product_stats(spark: SparkSession, folder: str) -> DataFrame:
    return _product_stats(spark, folder)


def run_product_keyword_stats(spark: SparkSession, folder: str) -> DataFrame:
    return product_keyword_stats(_product_stats(spark, folder))


def run_app_log_replay(spark: SparkSession, folder: str) -> DataFrame:
    return app_log_replay(_log(spark, folder), REPLAY_SINCE)


_MSGS = "(SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM app_log)"

_ROWS = f"""
rows AS (SELECT kafka_partition, kafka_offset, ts, common.mid AS mid, common.uid AS uid, common.ar AS ar,
                common.ch AS ch, common.vc AS vc, common.is_new AS is_new, page.page_id AS page_id,
                page.last_page_id AS last_page_id, page.during_time AS during_time
         FROM {_MSGS} WHERE page IS NOT NULL)
"""

REPAIR_NEW_VISITOR_FLAG_SQL = f"""
WITH m AS {_MSGS},
f AS (SELECT common.mid AS mid, min(CAST(epoch_ms(ts) AS DATE)) AS d FROM m WHERE common.is_new = '1' GROUP BY 1)
SELECT kafka_partition, kafka_offset, m.common.mid AS mid, epoch_ms(ts) AS ts, m.common.is_new AS is_new_raw,
       CASE WHEN m.common.is_new = '1' AND CAST(epoch_ms(ts) AS DATE) > f.d THEN '0' ELSE m.common.is_new END AS is_new
FROM m LEFT JOIN f ON m.common.mid = f.mid
"""

DAILY_FIRST_VISIT_SQL = f"""
WITH {_ROWS},
r AS (SELECT *, CAST(epoch_ms(ts) AS DATE) AS visit_date,
             row_number() OVER (PARTITION BY mid, CAST(epoch_ms(ts) AS DATE)
                                ORDER BY ts, kafka_partition, kafka_offset) AS k
      FROM rows WHERE last_page_id IS NULL)
SELECT mid, visit_date, epoch_ms(ts) AS ts, page_id, uid, ar, ch, is_new, kafka_partition, kafka_offset
FROM r WHERE k = 1
"""

BOUNCE_DETECT_SQL = f"""
WITH {_ROWS},
n AS (SELECT *, lead(ts) OVER (PARTITION BY mid ORDER BY ts, kafka_partition, kafka_offset) AS nts FROM rows)
SELECT kafka_partition, kafka_offset, mid, epoch_ms(ts) AS ts, page_id, uid
FROM n WHERE last_page_id IS NULL AND (nts IS NULL OR nts - ts > 10000)
"""

PAGE_CONVERSION_SQL = f"""
WITH {_ROWS},
n AS (SELECT page_id, lead(page_id) OVER (PARTITION BY mid, CAST(epoch_ms(ts) AS DATE)
                                          ORDER BY ts, kafka_partition, kafka_offset) AS nxt FROM rows),
pairs AS (SELECT * FROM (VALUES ('home', 'good_list'), ('good_list', 'good_detail'), ('good_detail', 'cart'),
                                ('cart', 'trade'), ('trade', 'payment')) t(from_page, to_page)),
mv AS (SELECT page_id AS from_page, nxt AS to_page, count(*) AS moves FROM n GROUP BY 1, 2),
vw AS (SELECT page_id AS from_page, count(*) AS views FROM rows GROUP BY 1)
SELECT p.from_page, p.to_page, coalesce(mv.moves, 0)::BIGINT AS moves, coalesce(vw.views, 0)::BIGINT AS views,
       CASE WHEN coalesce(vw.views, 0) > 0 THEN coalesce(mv.moves, 0) / vw.views END AS rate
FROM pairs p LEFT JOIN mv USING (from_page, to_page) LEFT JOIN vw USING (from_page)
"""

VISITOR_STATS_SQL = f"""
WITH {_ROWS},
fv AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY mid, CAST(epoch_ms(ts) AS DATE)
                                                   ORDER BY ts, kafka_partition, kafka_offset) AS k
                      FROM rows WHERE last_page_id IS NULL) WHERE k = 1),
bo AS (SELECT * FROM (SELECT *, lead(ts) OVER (PARTITION BY mid ORDER BY ts, kafka_partition, kafka_offset) AS nts
                      FROM rows) WHERE last_page_id IS NULL AND (nts IS NULL OR nts - ts > 10000)),
u AS (
  SELECT ts, vc, ch, ar, is_new, 1 AS pv, 0 AS uv, CASE WHEN last_page_id IS NULL THEN 1 ELSE 0 END AS entries,
         0 AS bounces, coalesce(during_time, 0) AS duration_ms FROM rows
  UNION ALL SELECT ts, vc, ch, ar, is_new, 0, 1, 0, 0, 0 FROM fv
  UNION ALL SELECT ts, vc, ch, ar, is_new, 0, 0, 0, 1, 0 FROM bo)
SELECT epoch_ms(ts - ts % 10000) AS window_start, epoch_ms(ts - ts % 10000 + 10000) AS window_end,
       vc, ch, ar, is_new, sum(pv)::BIGINT AS pv, sum(uv)::BIGINT AS uv, sum(entries)::BIGINT AS entries,
       sum(bounces)::BIGINT AS bounces, sum(duration_ms)::BIGINT AS duration_ms
FROM u GROUP BY ts - ts % 10000, vc, ch, ar, is_new
"""

SEARCH_KEYWORD_STATS_SQL = f"""
WITH p AS (SELECT ts, page.item AS item FROM {_MSGS}
           WHERE page.page_id = 'good_list' AND page.item_type = 'keyword' AND page.item IS NOT NULL),
k AS (SELECT ts - ts % 10000 AS w, unnest(regexp_extract_all(lower(item), '[\\p{{L}}\\p{{N}}]+')) AS keyword FROM p)
SELECT epoch_ms(w) AS window_start, epoch_ms(w + 10000) AS window_end, keyword, 'SEARCH' AS source,
       count(*) AS ct
FROM k GROUP BY w, keyword
"""

APP_LOG_REPLAY_SQL = f"""
WITH m AS {_MSGS},
s AS (SELECT kafka_partition, min(kafka_offset) AS so FROM m
      WHERE kafka_ts >= TIMESTAMPTZ '{REPLAY_SINCE}+00' GROUP BY 1)
SELECT m.kafka_partition, m.kafka_offset, m.kafka_ts, m.common.mid AS mid, epoch_ms(m.ts) AS ts
FROM m JOIN s ON m.kafka_partition = s.kafka_partition AND m.kafka_offset >= s.so
"""

_SPLIT_BASE = "kafka_partition, kafka_offset"
APP_LOG_SPLIT_SQL = f"""
WITH m AS {_MSGS},
f AS (SELECT common.mid AS mid, min(CAST(epoch_ms(ts) AS DATE)) AS d FROM m WHERE common.is_new = '1' GROUP BY 1),
c AS (SELECT m.*, CASE WHEN m.common.is_new = '1' AND CAST(epoch_ms(ts) AS DATE) > f.d THEN '0'
                       ELSE m.common.is_new END AS fixed
      FROM m LEFT JOIN f ON m.common.mid = f.mid
      WHERE m.common.mid IS NOT NULL AND m.ts IS NOT NULL AND NOT (m.start IS NULL AND m.page IS NULL))
SELECT 'start' AS route, {_SPLIT_BASE}, 0 AS display_pos, common.mid AS mid, common.uid AS uid,
       epoch_ms(ts) AS ts, fixed AS is_new, NULL AS page_id, NULL AS last_page_id, NULL AS item, NULL AS item_type
FROM c WHERE start IS NOT NULL
UNION ALL
SELECT 'page', {_SPLIT_BASE}, 0, common.mid, common.uid, epoch_ms(ts), fixed, page.page_id, page.last_page_id,
       page.item, page.item_type
FROM c WHERE start IS NULL
UNION ALL
SELECT 'display', {_SPLIT_BASE}, CAST(generate_subscripts(displays, 1) AS INT), common.mid, common.uid,
       epoch_ms(ts), fixed, page.page_id, page.last_page_id,
       unnest(displays).item, unnest(displays).item_type
FROM c WHERE start IS NULL AND displays IS NOT NULL
"""
