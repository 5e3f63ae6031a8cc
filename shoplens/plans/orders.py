"""Orders, order lines and payments: de-duplication, timeouts and wide tables.

Times in the order tables are ``yyyy-MM-dd HH:mm:ss`` strings in UTC.  Every
table may carry redelivered copies, which share the row's ``id`` and are used
once.  Money stays decimal end to end.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.windows import tumbling_start
from shoplens.plans.cdc import dimension_table
from shoplens.sources.tables import read_table

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def ts(c: str):
    return F.try_to_timestamp(F.col(c), F.lit(TIME_FORMAT))


def orders(order_info: DataFrame) -> DataFrame:
    return order_info.dropDuplicates(["id"])


def details(order_detail: DataFrame) -> DataFrame:
    return order_detail.dropDuplicates(["id"])


def payments(payment_info: DataFrame) -> DataFrame:
    return payment_info.dropDuplicates(["id"])


def order_feed_dedupe(order_info: DataFrame) -> DataFrame:
    return orders(order_info).select("id", "user_id", "province_id", "order_status", "total_amount",
                                     ts("create_time").alias("create_time"))


def max_item_per_order(order_detail: DataFrame) -> DataFrame:
    """The highest-priced line per order; ties go to the smaller line id."""
    best = details(order_detail).groupBy("order_id").agg(
        F.max_by(F.struct("order_price", "id", "sku_id"),
                 F.struct(F.col("order_price"), (-F.col("id")).alias("_neg"))).alias("b"))
    return best.select("order_id", F.col("b.order_price").alias("max_price"),
                       F.col("b.id").alias("detail_id"), F.col("b.sku_id").alias("sku_id"))


def order_line_product_names(order_detail: DataFrame, products: DataFrame) -> DataFrame:
    """Every order line with its catalog product name (null when the product is unknown)."""
    names = products.dropDuplicates(["product_id"]).select(
        F.col("product_id").alias("sku_id"), F.regexp_replace("name", r"^\s+|\s+$", "").alias("product_name"))
    return (details(order_detail).join(names, "sku_id", "left")
            .select(F.col("id").alias("detail_id"), "order_id", "sku_id", "product_name", "sku_num"))


# payment timing ---------------------------------------------------------------

def _creates(order_info):
    return orders(order_info).select(F.col("id").alias("order_id"), ts("create_time").alias("create_time"))


def _pays(payment_info):
    return (payments(payment_info).where(F.col("callback_time").isNotNull())
            .select("order_id", ts("callback_time").alias("pay_time")).where("pay_time IS NOT NULL"))


def order_timeout(order_info: DataFrame, payment_info: DataFrame, within_s: int = 900) -> DataFrame:
    """Per created order: 'paid' with the earliest pay in ``[create, create + within)``, else 'timeout'."""
    c = _creates(order_info)
    p = _pays(payment_info)
    j = c.join(p, (c.order_id == p.order_id) & (p.pay_time >= c.create_time)
               & (p.pay_time < c.create_time + F.make_dt_interval(secs=F.lit(within_s))), "left")
    first = j.groupBy(c.order_id, c.create_time).agg(F.min("pay_time").alias("pay_time"))
    return first.select("order_id", "create_time", "pay_time",
                        F.when(F.col("pay_time").isNotNull(), "paid").otherwise("timeout").alias("status"))


def order_payment_status(order_info: DataFrame, payment_info: DataFrame, within_s: int = 900) -> DataFrame:
    """Paid in time, paid late, timed out, or paid without a known creation, by timestamps alone."""
    c = _creates(order_info)
    p = _pays(payment_info).groupBy("order_id").agg(F.min("pay_time").alias("pay_time"))
    j = c.join(p, "order_id", "full")
    deadline = F.col("create_time") + F.make_dt_interval(secs=F.lit(within_s))
    status = (F.when(F.col("create_time").isNull(), "pay_without_create")
              .when(F.col("pay_time").isNull(), "timeout")
              .when(F.col("pay_time") < deadline, "paid").otherwise("paid_late"))
    return j.select("order_id", "create_time", "pay_time", status.alias("status"))


def running_sales_by_product(order_detail: DataFrame) -> DataFrame:
    """Units, amount, distinct orders and lines per product."""
    d = details(order_detail)
    return d.groupBy("sku_id").agg(
        F.sum("sku_num").cast("long").alias("units"),
        F.sum("split_total_amount").cast("decimal(26,2)").alias("amount"),
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"))


# wide tables --------------------------------------------------------------------

def order_side(order_info: DataFrame) -> DataFrame:
    return order_info.select(F.col("id").alias("order_id"), "user_id", "province_id", "order_status",
                             ts("create_time").alias("order_create_time"))


def detail_side(order_detail: DataFrame) -> DataFrame:
    return order_detail.select(
        F.col("id").alias("detail_id"), F.col("order_id").alias("_oid"), "sku_id", "sku_name",
        "order_price", "sku_num", "split_total_amount", ts("create_time").alias("detail_create_time"))


def join_lines_to_orders(o: DataFrame, d: DataFrame, within_s: int = 5) -> DataFrame:
    """Equi-join on the order id with ``|line time - order time| <= within_s``.

    The time condition is a range on both event-time columns, so on streams
    with watermarks Spark bounds the join state by it.
    """
    w = F.make_dt_interval(secs=F.lit(within_s))
    return o.join(d, (o.order_id == d._oid)
                  & d.detail_create_time.between(o.order_create_time - w, o.order_create_time + w)).drop("_oid")


def enrich_order_lines(j: DataFrame, products: DataFrame, dimension: Callable[[str], DataFrame]) -> DataFrame:
    """Add product, province and user attributes (left joins; a miss keeps the line).

    ``dimension`` gives the rows (id, row) of a source table by its name.
    """
    prod = products.dropDuplicates(["product_id"]).select(
        F.col("product_id").alias("sku_id"), "spu_id", "tm_name", "category3_id")
    prov = dimension("base_province").select(
        F.col("id").alias("province_id"), F.col("row")["name"].alias("province_name"))
    users = dimension("user_info").select(
        F.col("id").alias("user_id"), F.col("row")["gender"].alias("user_gender"),
        F.try_to_date(F.col("row")["birthday"]).alias("_birthday"))
    w = j.join(prod, "sku_id", "left").join(prov, "province_id", "left").join(users, "user_id", "left")
    age = F.floor(F.datediff(F.to_date("order_create_time"), F.col("_birthday")) / 365).cast("int")
    return w.select("detail_id", "order_id", "user_id", "province_id", "province_name",
                    age.alias("user_age"), "user_gender", "sku_id", "sku_name", "spu_id", "tm_name",
                    "category3_id", "order_price", "sku_num", "split_total_amount", "order_status",
                    "order_create_time", "detail_create_time")


def order_wide(order_info: DataFrame, order_detail: DataFrame, products: DataFrame,
               changes: DataFrame, within_s: int = 5) -> DataFrame:
    """Order lines joined to their order within ``within_s`` seconds, with user, province and product.

    Dimensions (products, provinces, users) are left joins; the planner
    broadcasts them only when their measured size is small.
    """
    j = join_lines_to_orders(order_side(orders(order_info)), detail_side(details(order_detail)), within_s)
    return enrich_order_lines(j, products, lambda table: dimension_table(changes, table))


def payment_wide(payment_info: DataFrame, wide: DataFrame, lookback_s: int = 1800) -> DataFrame:
    """Confirmed payments joined to the wide order lines created up to ``lookback_s`` before the callback."""
    p = payments(payment_info).where(F.col("callback_time").isNotNull()).select(
        F.col("id").alias("payment_id"), F.col("order_id").alias("_oid"), "user_id", "payment_type",
        F.col("total_amount").alias("payment_amount"), ts("callback_time").alias("callback_time"))
    w = wide.drop("user_id")
    back = F.unix_micros("callback_time") - F.unix_micros("order_create_time")
    j = p.join(w, (p._oid == w.order_id) & back.between(0, lookback_s * 1_000_000))
    return j.select("payment_id", "detail_id", "order_id", "user_id", "payment_type", "payment_amount",
                    "callback_time", "sku_id", "sku_name", "split_total_amount", "province_name",
                    "tm_name", "category3_id", "order_create_time")


def province_stats(wide: DataFrame, size_s: int = 10) -> DataFrame:
    """Distinct orders and order amount per province in tumbling windows of order time."""
    t = F.unix_seconds("order_create_time")
    g = wide.withColumn("_w", tumbling_start(t, size_s)).groupBy("_w", "province_id").agg(
        F.max("province_name").alias("province_name"),
        F.count_distinct("order_id").alias("order_count"),
        F.sum("split_total_amount").cast("decimal(26,2)").alias("order_amount"))
    return g.select(F.timestamp_seconds("_w").alias("window_start"),
                    F.timestamp_seconds(F.col("_w") + size_s).alias("window_end"),
                    "province_id", "province_name", "order_count", "order_amount")


def sales_rollup(order_detail: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, units, distinct orders and amount per day, category and brand, with the subtotals of every level.

    Lines are first summed per order, so all levels together read each order
    of a group once; an order with products of several brands still counts once
    in the levels above.
    """
    catalog = products.dropDuplicates(["product_id"]).select(F.col("product_id").alias("sku_id"), "category3_id", "tm_name")
    levels = ["day", "category3_id", "tm_name"]
    per_order = details(order_detail).withColumn("day", F.to_date(ts("create_time"))).join(catalog, "sku_id", "left").groupBy(
        *levels, "order_id").agg(F.count(F.lit(1)).alias("lines"), F.sum("sku_num").alias("units"), F.sum("split_total_amount").alias("amount"))
    totals = per_order.rollup(*levels).agg(
        F.grouping_id().alias("_g"), F.sum("lines").alias("lines"), F.sum("units").cast("long").alias("units"),
        F.count_distinct("order_id").alias("orders"), F.sum("amount").cast("decimal(26,2)").alias("amount"))
    # The grouping number has a bit for each column that a level leaves out.
    return totals.select((3 - F.bit_count("_g")).cast("int").alias("level"), "day", F.col("category3_id").cast("long").alias("category3_id"),
                         "tm_name", "lines", "units", "orders", "amount")


# jobs ---------------------------------------------------------------------------

def _t(spark, folder, name):
    return read_table(spark, folder, name)


def run_order_feed_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    return order_feed_dedupe(_t(spark, folder, "order_info"))


def run_max_item_per_order(spark: SparkSession, folder: str) -> DataFrame:
    return max_item_per_order(_t(spark, folder, "order_detail"))


def run_order_line_product_names(spark: SparkSession, folder: str) -> DataFrame:
    return order_line_product_names(_t(spark, folder, "order_detail"), _t(spark, folder, "products"))


def run_order_timeout(spark: SparkSession, folder: str) -> DataFrame:
    return order_timeout(_t(spark, folder, "order_info"), _t(spark, folder, "payment_info"))


def run_order_payment_status(spark: SparkSession, folder: str) -> DataFrame:
    return order_payment_status(_t(spark, folder, "order_info"), _t(spark, folder, "payment_info"))


def run_running_sales_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return running_sales_by_product(_t(spark, folder, "order_detail"))


def _wide(spark, folder):
    return order_wide(_t(spark, folder, "order_info"), _t(spark, folder, "order_detail"),
                      _t(spark, folder, "products"), _t(spark, folder, "db_changes"))


def run_order_wide(spark: SparkSession, folder: str) -> DataFrame:
    return _wide(spark, folder)


def run_payment_wide(spark: SparkSession, folder: str) -> DataFrame:
    return payment_wide(_t(spark, folder, "payment_info"), _wide(spark, folder))


def run_province_stats(spark: SparkSession, folder: str) -> DataFrame:
    return province_stats(_wide(spark, folder))


def run_sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return sales_rollup(_t(spark, folder, "order_detail"), _t(spark, folder, "products"))


SALES_ROLLUP_SQL = """
WITH p AS (SELECT DISTINCT ON (product_id) * FROM products),
d AS (SELECT DISTINCT ON (id) *, try_strptime(create_time, '%Y-%m-%d %H:%M:%S')::DATE AS day FROM order_detail),
j AS (SELECT d.*, p.category3_id, p.tm_name FROM d LEFT JOIN p ON d.sku_id = p.product_id)
SELECT 3 AS level, day, category3_id, tm_name, count(*) AS lines, sum(sku_num) AS units, count(DISTINCT order_id) AS orders,
       sum(split_total_amount) AS amount FROM j GROUP BY day, category3_id, tm_name
UNION ALL SELECT 2, day, category3_id, NULL, count(*), sum(sku_num), count(DISTINCT order_id), sum(split_total_amount)
FROM j GROUP BY day, category3_id
UNION ALL SELECT 1, day, NULL, NULL, count(*), sum(sku_num), count(DISTINCT order_id), sum(split_total_amount) FROM j GROUP BY day
UNION ALL SELECT 0, NULL, NULL, NULL, count(*), sum(sku_num), count(DISTINCT order_id), sum(split_total_amount) FROM j
"""

ORDER_FEED_DEDUPE_SQL = """
SELECT DISTINCT ON (id) id, user_id, province_id, order_status, total_amount,
       strptime(create_time, '%Y-%m-%d %H:%M:%S') AS create_time
FROM order_info
"""

MAX_ITEM_PER_ORDER_SQL = """
WITH d AS (SELECT DISTINCT ON (id) * FROM order_detail),
r AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY order_price DESC, id) AS k FROM d)
SELECT order_id, order_price AS max_price, id AS detail_id, sku_id FROM r WHERE k = 1
"""

ORDER_LINE_PRODUCT_NAMES_SQL = """
WITH d AS (SELECT DISTINCT ON (id) * FROM order_detail),
p AS (SELECT DISTINCT ON (product_id) product_id, regexp_replace(name, '^\\s+|\\s+$', '', 'g') AS name FROM products)
SELECT d.id AS detail_id, d.order_id, d.sku_id, p.name AS product_name, d.sku_num
FROM d LEFT JOIN p ON d.sku_id = p.product_id
"""

_EVENTS = """
c AS (SELECT DISTINCT ON (id) id AS order_id, try_strptime(create_time, '%Y-%m-%d %H:%M:%S') AS create_time
      FROM order_info),
p AS (SELECT order_id, try_strptime(callback_time, '%Y-%m-%d %H:%M:%S') AS pay_time
      FROM (SELECT DISTINCT ON (id) * FROM payment_info)
      WHERE callback_time IS NOT NULL AND try_strptime(callback_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
"""

ORDER_TIMEOUT_SQL = f"""
WITH {_EVENTS},
m AS (SELECT c.order_id, c.create_time, min(p.pay_time) AS pay_time
      FROM c LEFT JOIN p ON c.order_id = p.order_id AND p.pay_time >= c.create_time
                         AND p.pay_time < c.create_time + INTERVAL 900 SECOND
      GROUP BY 1, 2)
SELECT order_id, create_time, pay_time, CASE WHEN pay_time IS NULL THEN 'timeout' ELSE 'paid' END AS status
FROM m
"""

ORDER_PAYMENT_STATUS_SQL = f"""
WITH {_EVENTS},
fp AS (SELECT order_id, min(pay_time) AS pay_time FROM p GROUP BY 1)
SELECT coalesce(c.order_id, fp.order_id) AS order_id, c.create_time, fp.pay_time,
       CASE WHEN c.create_time IS NULL THEN 'pay_without_create'
            WHEN fp.pay_time IS NULL THEN 'timeout'
            WHEN fp.pay_time < c.create_time + INTERVAL 900 SECOND THEN 'paid'
            ELSE 'paid_late' END AS status
FROM c FULL JOIN fp ON c.order_id = fp.order_id
"""

RUNNING_SALES_BY_PRODUCT_SQL = """
SELECT sku_id, sum(sku_num)::BIGINT AS units, sum(split_total_amount)::DECIMAL(26,2) AS amount,
       count(DISTINCT order_id) AS orders, count(*) AS lines
FROM (SELECT DISTINCT ON (id) * FROM order_detail) GROUP BY 1
"""

_WIDE = """
o AS (SELECT DISTINCT ON (id) id AS order_id, user_id, province_id, order_status,
             strptime(create_time, '%Y-%m-%d %H:%M:%S') AS order_create_time FROM order_info),
d AS (SELECT DISTINCT ON (id) id AS detail_id, order_id, sku_id, sku_name, order_price, sku_num,
             split_total_amount, strptime(create_time, '%Y-%m-%d %H:%M:%S') AS detail_create_time
      FROM order_detail),
ch AS (SELECT DISTINCT ON (seq) * FROM db_changes
       WHERE table_name IS NOT NULL AND data IS NOT NULL AND json_valid(data) AND json_type(data) = 'OBJECT'),
dim AS (SELECT table_name, CAST(json_extract_string(data, '$.id') AS BIGINT) AS id, op_type, data,
               row_number() OVER (PARTITION BY table_name, CAST(json_extract_string(data, '$.id') AS BIGINT)
                                  ORDER BY seq DESC) AS k
        FROM ch WHERE table_name IN ('base_province', 'user_info')),
prov AS (SELECT id, json_extract_string(data, '$.name') AS province_name FROM dim
         WHERE table_name = 'base_province' AND k = 1 AND op_type <> 'delete'),
usr AS (SELECT id, json_extract_string(data, '$.gender') AS user_gender,
               TRY_CAST(json_extract_string(data, '$.birthday') AS DATE) AS birthday FROM dim
        WHERE table_name = 'user_info' AND k = 1 AND op_type <> 'delete'),
pr AS (SELECT DISTINCT ON (product_id) product_id, spu_id, tm_name, category3_id FROM products),
wide AS (
  SELECT d.detail_id, o.order_id, o.user_id, o.province_id, prov.province_name,
         CAST(floor(date_diff('day', usr.birthday, CAST(o.order_create_time AS DATE)) / 365) AS INT) AS user_age,
         usr.user_gender, d.sku_id, d.sku_name, pr.spu_id, pr.tm_name, pr.category3_id, d.order_price,
         d.sku_num, d.split_total_amount, o.order_status, o.order_create_time, d.detail_create_time
  FROM o JOIN d ON o.order_id = d.order_id
              AND abs(epoch_us(d.detail_create_time) - epoch_us(o.order_create_time)) <= 5000000
  LEFT JOIN pr ON d.sku_id = pr.product_id
  LEFT JOIN prov ON o.province_id = prov.id
  LEFT JOIN usr ON o.user_id = usr.id)
"""

ORDER_WIDE_SQL = f"WITH {_WIDE} SELECT * FROM wide"

PAYMENT_WIDE_SQL = f"""
WITH {_WIDE},
p AS (SELECT DISTINCT ON (id) id AS payment_id, order_id, user_id, payment_type, total_amount AS payment_amount,
             strptime(callback_time, '%Y-%m-%d %H:%M:%S') AS callback_time
      FROM payment_info WHERE callback_time IS NOT NULL)
SELECT p.payment_id, w.detail_id, w.order_id, p.user_id, p.payment_type, p.payment_amount, p.callback_time,
       w.sku_id, w.sku_name, w.split_total_amount, w.province_name, w.tm_name, w.category3_id,
       w.order_create_time
FROM p JOIN wide w ON p.order_id = w.order_id
  AND epoch_us(p.callback_time) - epoch_us(w.order_create_time) BETWEEN 0 AND 1800000000
"""

PROVINCE_STATS_SQL = f"""
WITH {_WIDE},
t AS (SELECT *, epoch(order_create_time)::BIGINT - epoch(order_create_time)::BIGINT % 10 AS w FROM wide)
SELECT make_timestamp(w * 1000000) AS window_start, make_timestamp((w + 10) * 1000000) AS window_end,
       province_id, max(province_name) AS province_name, count(DISTINCT order_id) AS order_count,
       sum(split_total_amount)::DECIMAL(26,2) AS order_amount
FROM t GROUP BY w, province_id
"""
