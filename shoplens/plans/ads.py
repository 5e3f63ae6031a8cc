"""Ad-click analytics: rankings, click caps, blacklists and rolling counts.

Input is the ad click log ``(ts, area, province, city, user_id, ad_id)`` with
``ts`` in epoch milliseconds; days and hours are UTC.  Text columns are used as
given (``'Beijing '`` and ``'beijing'`` are different provinces) and a null
city is its own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.operators.ranking import top_n_per_group
from shoplens.operators.windows import sliding_sums
from shoplens.session import new_work_dir
from shoplens.sources.tables import read_table


def _day(ts_ms):
    return F.to_date(F.timestamp_millis(ts_ms))


def top_ads_per_province(clicks: DataFrame, n: int = 3) -> DataFrame:
    counts = clicks.groupBy("province", "ad_id").agg(F.count(F.lit(1)).alias("clicks"))
    ranked = top_n_per_group(counts, ["province"], [F.desc("clicks"), F.asc("ad_id")], n)
    return ranked.select("province", F.col("rank").cast("int"), "ad_id", "clicks")


def top_ads_per_province_hour(clicks: DataFrame, n: int = 3) -> DataFrame:
    counts = (clicks.withColumn("hour", F.hour(F.timestamp_millis("ts")))
              .groupBy("province", "hour", "ad_id").agg(F.count(F.lit(1)).alias("clicks")))
    ranked = top_n_per_group(counts, ["province", "hour"], [F.desc("clicks"), F.asc("ad_id")], n)
    return ranked.select("province", F.col("hour").cast("int"), F.col("rank").cast("int"),
                         "ad_id", "clicks")


# click cap -------------------------------------------------------------------

def _numbered(clicks: DataFrame, limit: int) -> DataFrame:
    """Number each user's clicks on one ad per day by time and keep the first ``limit``.

    The ``row_number() <= limit`` filter is planned as a group limit applied
    before and after the shuffle, so a click bot's hot group shrinks to
    ``limit`` rows per task before it moves.
    """
    w = Window.partitionBy("user_id", "ad_id", "day").orderBy(
        "ts", "province", "area", "city")
    return (clicks.withColumn("day", _day(F.col("ts")))
            .withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= limit))


def capped_clicks(clicks: DataFrame, cap: int = 100) -> DataFrame:
    """The clicks that pass the cap: the first ``cap`` per user, ad and UTC day."""
    return _numbered(clicks, cap).drop("_n", "day")


def click_cap(clicks: DataFrame, cap: int = 100) -> DataFrame:
    """Per user, ad and day: all clicks, the ones passed, and whether the cap was passed."""
    per = (clicks.groupBy("user_id", "ad_id", _day(F.col("ts")).alias("day"))
           .agg(F.count(F.lit(1)).alias("clicks")))
    return per.select("user_id", "ad_id", "day", "clicks",
                      F.least(F.col("clicks"), F.lit(cap)).cast("long").alias("passed"),
                      (F.col("clicks") > cap).alias("blacklisted"))


def cap_warning(cap: int):
    return F.format_string("user %d clicked ad %d more than %d times on %s", "user_id", "ad_id", F.lit(cap), F.col("day").cast("string"))


def click_cap_warnings(clicks: DataFrame, cap: int = 100) -> DataFrame:
    """The side output: one warning row per user, ad and day over the cap."""
    return (click_cap(clicks, cap).where("blacklisted")
            .select("user_id", "ad_id", "day", cap_warning(cap).alias("warning")))


def ad_clicks_by_province(clicks: DataFrame, size_s: int = 3600, slide_s: int = 5,
                          cap: int = 100) -> DataFrame:
    """Capped clicks per province in sliding windows (1 h sliding by 5 s)."""
    passed = capped_clicks(clicks, cap).select("province", "ts")
    counts = sliding_sums(passed, "ts", size_s * 1000, slide_s * 1000, ["province"])
    return counts.select(F.timestamp_millis("window_start").alias("window_start"),
                         F.timestamp_millis("window_end").alias("window_end"),
                         "province", "cnt")


# blacklist -------------------------------------------------------------------

def dynamic_blacklist(clicks: DataFrame, threshold: int = 30) -> DataFrame:
    """Users whose clicks on one ad in one day reach ``threshold``, with the first offence."""
    offences = _numbered(clicks, threshold).where(F.col("_n") == threshold)
    first = offences.groupBy("user_id").agg(
        F.min_by(F.struct("ad_id", "day"), F.struct("ts", "ad_id")).alias("o"),
        F.min("ts").alias("ts"))
    return first.select("user_id", F.timestamp_millis("ts").alias("blacklisted_at"),
                        F.col("o.ad_id").alias("ad_id"), F.col("o.day").alias("day"))


def ad_daily_counts(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Clicks per day, area, city and ad, leaving out clicks made after the user's ban.

    The blacklist holds one row per banned user; the join lets adaptive
    execution broadcast it when its measured size is small and fall back to a
    shuffle join otherwise.
    """
    bans = blacklist.select("user_id", F.unix_millis("blacklisted_at").alias("_ban"))
    kept = (clicks.join(bans, "user_id", "left")
            .where(F.col("_ban").isNull() | (F.col("_ban") >= F.col("ts"))))
    return (kept.groupBy(_day(F.col("ts")).alias("day"), "area", "city", "ad_id")
            .agg(F.count(F.lit(1)).alias("cnt")))


def ad_click_trend(clicks: DataFrame, bucket_s: int = 10, span_s: int = 60) -> DataFrame:
    """Per trailing window of ``span_s`` (sliding by ``bucket_s``), the count of each bucket in it."""
    b = bucket_s * 1000
    per_bucket = (clicks.groupBy((F.col("ts") - F.pmod("ts", F.lit(b))).alias("_b"))
                  .agg(F.count(F.lit(1)).alias("cnt")))
    # a bucket starting at s lies in the windows ending at s + b, ..., s + span
    spread = per_bucket.select(
        F.explode(F.sequence(F.col("_b") + b, F.col("_b") + span_s * 1000, F.lit(b))).alias("_e"),
        "_b", "cnt")
    return spread.select(F.timestamp_millis("_e").alias("window_end"),
                         F.timestamp_millis("_b").alias("bucket_start"), "cnt")


def ad_click_rollup(clicks: DataFrame, granularity_s: int = 60) -> DataFrame:
    """Clicks and distinct users per minute, area, province, city and ad."""
    g = granularity_s * 1000
    minute = F.timestamp_millis(F.col("ts") - F.pmod("ts", F.lit(g)))
    return (clicks.groupBy(minute.alias("minute"), "area", "province", "city", "ad_id")
            .agg(F.count(F.lit(1)).alias("clicks"), F.count_distinct("user_id").alias("users")))


def store_rollup_by_day(rollup: DataFrame, path: str) -> None:
    """Write the rollup as Parquet partitioned by UTC day (replacing earlier contents)."""
    (rollup.withColumn("day", F.to_date("minute"))
     .write.mode("overwrite").partitionBy("day").parquet(path))


# jobs ------------------------------------------------------------------------

def _clicks(spark, folder):
    return read_table(spark, folder, "ad_clicks")


def run_top_ads_per_province(spark: SparkSession, folder: str) -> DataFrame:
    return top_ads_per_province(_clicks(spark, folder))


def run_top_ads_per_province_hour(spark: SparkSession, folder: str) -> DataFrame:
    return top_ads_per_province_hour(_clicks(spark, folder))


def run_click_cap(spark: SparkSession, folder: str) -> DataFrame:
    return click_cap(_clicks(spark, folder))


def run_ad_clicks_by_province(spark: SparkSession, folder: str) -> DataFrame:
    return ad_clicks_by_province(_clicks(spark, folder))


def run_dynamic_blacklist(spark: SparkSession, folder: str) -> DataFrame:
    return dynamic_blacklist(_clicks(spark, folder))


def run_ad_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    clicks = _clicks(spark, folder)
    return ad_daily_counts(clicks, dynamic_blacklist(clicks))


def run_ad_click_trend(spark: SparkSession, folder: str) -> DataFrame:
    return ad_click_trend(_clicks(spark, folder))


def run_ad_click_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up, store by day in a new folder, and return what was stored."""
    path = new_work_dir(spark, "ad_click_rollup")
    store_rollup_by_day(ad_click_rollup(_clicks(spark, folder)), path)
    stored = spark.read.parquet(path)
    return stored.select("minute", "area", "province", "city", "ad_id", "clicks", "users")


TOP_ADS_PER_PROVINCE_SQL = """
WITH c AS (SELECT province, ad_id, count(*) AS clicks FROM ad_clicks GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY province ORDER BY clicks DESC, ad_id) AS rank FROM c)
SELECT province, rank::INT AS rank, ad_id, clicks FROM r WHERE rank <= 3
"""

TOP_ADS_PER_PROVINCE_HOUR_SQL = """
WITH c AS (SELECT province, hour(epoch_ms(ts)) AS hour, ad_id, count(*) AS clicks
           FROM ad_clicks GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY province, hour ORDER BY clicks DESC, ad_id) AS rank FROM c)
SELECT province, hour::INT AS hour, rank::INT AS rank, ad_id, clicks FROM r WHERE rank <= 3
"""

CLICK_CAP_SQL = """
SELECT user_id, ad_id, CAST(epoch_ms(ts) AS DATE) AS day, count(*) AS clicks,
       least(count(*), 100) AS passed, count(*) > 100 AS blacklisted
FROM ad_clicks GROUP BY 1, 2, 3
"""

AD_CLICKS_BY_PROVINCE_SQL = """
WITH n AS (
  SELECT province, ts, row_number() OVER (PARTITION BY user_id, ad_id, CAST(epoch_ms(ts) AS DATE)
                                          ORDER BY ts, province, area, city) AS rn
  FROM ad_clicks),
p AS (SELECT province, ts - ts % 5000 AS pane, count(*) AS c FROM n WHERE rn <= 100 GROUP BY ALL),
w AS (SELECT province, pane - 5000 * k AS ws, c FROM p, range(0, 720) r(k))
SELECT epoch_ms(ws) AS window_start, epoch_ms(ws + 3600000) AS window_end, province, sum(c)::BIGINT AS cnt
FROM w GROUP BY ALL
"""

DYNAMIC_BLACKLIST_SQL = """
WITH n AS (
  SELECT user_id, ad_id, ts, CAST(epoch_ms(ts) AS DATE) AS day,
         row_number() OVER (PARTITION BY user_id, ad_id, CAST(epoch_ms(ts) AS DATE)
                            ORDER BY ts, province, area, city) AS rn
  FROM ad_clicks),
o AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, ad_id) AS k FROM n WHERE rn = 30)
SELECT user_id, epoch_ms(ts) AS blacklisted_at, ad_id, day FROM o WHERE k = 1
"""

AD_DAILY_COUNTS_SQL = """
WITH n AS (
  SELECT user_id, ad_id, ts,
         row_number() OVER (PARTITION BY user_id, ad_id, CAST(epoch_ms(ts) AS DATE)
                            ORDER BY ts, province, area, city) AS rn
  FROM ad_clicks),
b AS (SELECT user_id, min(ts) AS ban FROM n WHERE rn = 30 GROUP BY 1)
SELECT CAST(epoch_ms(c.ts) AS DATE) AS day, area, city, ad_id, count(*) AS cnt
FROM ad_clicks c LEFT JOIN b USING (user_id)
WHERE b.ban IS NULL OR b.ban >= c.ts
GROUP BY ALL
"""

AD_CLICK_TREND_SQL = """
WITH b AS (SELECT ts - ts % 10000 AS b, count(*) AS cnt FROM ad_clicks GROUP BY 1)
SELECT epoch_ms(b + 10000 * k) AS window_end, epoch_ms(b) AS bucket_start, cnt
FROM b, range(1, 7) r(k)
"""

AD_CLICK_ROLLUP_SQL = """
SELECT epoch_ms(ts - ts % 60000) AS minute, area, province, city, ad_id,
       count(*) AS clicks, count(DISTINCT user_id) AS users
FROM ad_clicks GROUP BY ALL
"""
