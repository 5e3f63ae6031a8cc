"""Behaviour-log analytics: page views, unique visitors and hot items.

Input is the behaviour log ``(user_id, item_id, category_id, behavior, ts)``
with ``ts`` in epoch seconds.  Only rows whose behaviour is exactly ``'pv'``
are views; ``'PV'`` or ``'pv '`` are not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.ranking import top_counts_per_group, top_n_per_group
from shoplens.operators.windows import sliding_sums, tumbling_start
from shoplens.session import shared_dir
from shoplens.sources.tables import read_table

HOUR = 3600


def views(behavior: DataFrame) -> DataFrame:
    return behavior.where(F.col("behavior") == "pv")


def hot_items(behavior: DataFrame, size: int = HOUR, slide: int = 300, n: int = 3) -> DataFrame:
    """Top ``n`` items by views per sliding window (1 h sliding by 5 min)."""
    counts = sliding_sums(views(behavior).select("item_id", "ts"), "ts", size, slide, ["item_id"])
    ranked = top_counts_per_group(counts, "window_end", "cnt", "item_id", n)
    return ranked.select(F.timestamp_seconds("window_end").alias("window_end"),
                         F.col("rank").cast("int"), "item_id", F.col("cnt").alias("pv"))


def _hourly(pv: DataFrame) -> DataFrame:
    return pv.withColumn("_w", tumbling_start(F.col("ts"), HOUR))


def _window_cols():
    return [F.timestamp_seconds("_w").alias("window_start"),
            F.timestamp_seconds(F.col("_w") + HOUR).alias("window_end")]


def hourly_page_views(behavior: DataFrame) -> DataFrame:
    """Views per tumbling hour."""
    return (_hourly(views(behavior)).groupBy("_w").agg(F.count(F.lit(1)).alias("pv"))
            .select(*_window_cols(), "pv"))


def hourly_unique_visitors(behavior: DataFrame) -> DataFrame:
    """Exact distinct viewing users per tumbling hour.

    Written as two aggregates (window, user) then window, so each step is a
    partial + final hash aggregate and a hot user or hour never gathers a set.
    """
    pairs = _hourly(views(behavior)).select("_w", "user_id").distinct()
    return pairs.groupBy("_w").agg(F.count(F.lit(1)).alias("uv")).select(*_window_cols(), "uv")


def hourly_unique_visitors_bitmap(behavior: DataFrame, bits: int = 1 << 29) -> DataFrame:
    """Approximate distinct viewing users per hour from a bitmap of hashed ids.

    Each user id is hashed (xxhash64 of its text) to one of ``bits`` slots; the
    estimate is the number of slots set in the window's bitmap, so it can only
    undercount.  The set bits are counted as distinct (window, slot) pairs: a
    partial and a final hash aggregate, equal to the bitmap's population count
    without materialising sparse bitmap chunks.
    """
    slot = F.pmod(F.xxhash64(F.col("user_id").cast("string")), F.lit(bits))
    slots = _hourly(views(behavior)).select("_w", slot.alias("_slot")).distinct()
    return (slots.groupBy("_w").agg(F.count(F.lit(1)).alias("uv_estimate"))
            .select(*_window_cols(), "uv_estimate"))


def hourly_unique_visitors_bitmap_chunks(behavior: DataFrame, bits: int = 1 << 29) -> DataFrame:
    """The same estimate from Spark's chunked bitmap aggregates (32768-bit chunks OR-ed across tasks).

    Memory per window is bounded by ``bits / 8`` bytes however many rows it
    holds, which suits dense windows; sparse windows pay 4 KB per touched chunk.
    """
    slot = F.pmod(F.xxhash64(F.col("user_id").cast("string")), F.lit(bits)) + 1
    slots = _hourly(views(behavior)).select("_w", slot.alias("_slot"))
    chunks = (slots.groupBy("_w", F.expr("bitmap_bucket_number(_slot)").alias("_chunk"))
              .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(_slot))").alias("_bm")))
    return (chunks.groupBy("_w").agg(F.sum(F.expr("bitmap_count(_bm)")).alias("uv_estimate"))
            .select(*_window_cols(), F.col("uv_estimate").cast("long")))


def top_visitors_per_shop(behavior: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most frequent viewers of each shop (a category), ties cut by user id."""
    visits = views(behavior).groupBy("category_id", "user_id").agg(F.count(F.lit(1)).alias("visits"))
    ranked = top_n_per_group(visits, ["category_id"], [F.desc("visits"), F.asc("user_id")], n)
    return ranked.select("category_id", F.col("rank").cast("int"), "user_id", "visits")


def behavior_sample(behavior: DataFrame, fraction: float = 0.01, seed: int = 42,
                    with_replacement: bool = False) -> DataFrame:
    """A reproducible Bernoulli sample (or Poisson, with replacement)."""
    return behavior.sample(withReplacement=with_replacement, fraction=fraction, seed=seed)


# catalog table --------------------------------------------------------------

BEHAVIOR_COLUMNS = "user_id BIGINT, item_id BIGINT, category_id INT, behavior STRING, ts BIGINT"


def load_behavior_table(spark: SparkSession, behavior: DataFrame, table: str = "shop.user_behavior",
                        location: str | None = None) -> DataFrame:
    """Create the namespace and table if missing, replace its rows, read it back by name."""
    namespace = table.split(".")[0]
    base = location or f"{shared_dir(spark)}/warehouse"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{base}/{namespace}.db'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({BEHAVIOR_COLUMNS}) USING parquet")
    behavior.select("user_id", "item_id", "category_id", "behavior", "ts") \
        .write.mode("overwrite").insertInto(table, overwrite=True)
    return spark.table(table)


def list_tables(spark: SparkSession, namespace: str = "shop") -> list[str]:
    return [t.name for t in spark.catalog.listTables(namespace)]


def drop_table(spark: SparkSession, table: str = "shop.user_behavior") -> None:
    spark.sql(f"DROP TABLE IF EXISTS {table}")


# jobs over a folder of tables -----------------------------------------------

def _behavior(spark, folder):
    return read_table(spark, folder, "user_behavior")


def run_hot_items(spark: SparkSession, folder: str) -> DataFrame:
    return hot_items(_behavior(spark, folder))


def run_hourly_page_views(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_page_views(_behavior(spark, folder))


def run_hourly_unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_unique_visitors(_behavior(spark, folder))


def run_hourly_unique_visitors_bitmap(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_unique_visitors_bitmap(_behavior(spark, folder))


def run_top_visitors_per_shop(spark: SparkSession, folder: str) -> DataFrame:
    return top_visitors_per_shop(_behavior(spark, folder))


def run_behavior_sample(spark: SparkSession, folder: str) -> DataFrame:
    return behavior_sample(_behavior(spark, folder))


def run_behavior_table_load(spark: SparkSession, folder: str) -> DataFrame:
    return load_behavior_table(spark, _behavior(spark, folder))


BEHAVIOR_TABLE_LOAD_SQL = "SELECT user_id, item_id, category_id, behavior, ts FROM user_behavior"

HOT_ITEMS_SQL = """
WITH pv AS (SELECT item_id, ts FROM user_behavior WHERE behavior = 'pv'),
w AS (
  SELECT item_id, (ts - ts % 300) + 300 * k AS window_end
  FROM pv, range(1, 13) r(k)
),
c AS (SELECT window_end, item_id, count(*) AS pv FROM w GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY pv DESC, item_id) AS rank FROM c)
SELECT make_timestamp(window_end * 1000000) AS window_end, rank::INT AS rank, item_id, pv FROM r WHERE rank <= 3
"""

HOURLY_PAGE_VIEWS_SQL = """
SELECT make_timestamp((ts - ts % 3600) * 1000000) AS window_start, make_timestamp((ts - ts % 3600 + 3600) * 1000000) AS window_end,
       count(*) AS pv
FROM user_behavior WHERE behavior = 'pv' GROUP BY 1, 2
"""

HOURLY_UNIQUE_VISITORS_SQL = """
SELECT make_timestamp((ts - ts % 3600) * 1000000) AS window_start, make_timestamp((ts - ts % 3600 + 3600) * 1000000) AS window_end,
       count(DISTINCT user_id) AS uv
FROM user_behavior WHERE behavior = 'pv' GROUP BY 1, 2
"""

TOP_VISITORS_PER_SHOP_SQL = """
WITH c AS (SELECT category_id, user_id, count(*) AS visits FROM user_behavior
           WHERE behavior = 'pv' GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY visits DESC, user_id) AS rank FROM c)
SELECT category_id, rank::INT AS rank, user_id, visits FROM r WHERE rank <= 3
"""
