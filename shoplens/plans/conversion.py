"""Which share of the users who click an ad buy something in the same hour, from two streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.plans.streams import run_available
from shoplens.session import new_work_dir
from shoplens.sources.tables import read_stream_table
from shoplens.streaming.store import PartStore, time_part, unseen

CLICKERS = "ad_id bigint, user_id bigint, window_ms bigint"
BUYERS = "user_id bigint, window_ms bigint"
COUNTS = "ad_id bigint, window_ms bigint, clickers bigint, buyers bigint"
HOUR_MS = 3_600_000


def ad_conversion_stream(clicks: DataFrame, behavior: DataFrame, out: str, size_ms: int = HOUR_MS) -> None:
    """Count per ad and window the users who clicked and those of them who bought, whichever came first.

    The distinct users of both sides are stored by window.  A batch adds the
    users that are new to it: new clickers meet all buyers of their window, and
    new buyers the clickers from before, so each pair counts once and a late
    row changes only its own window.
    """
    spark = clicks.sparkSession
    part = time_part(F.col("window_ms"))
    clicker_store, buyer_store = PartStore(spark, f"{out}/clickers", CLICKERS, part), PartStore(spark, f"{out}/buyers", BUYERS, part)
    counts = _count_store(spark, out)

    def window(ms):
        return (ms - F.pmod(ms, F.lit(size_ms))).alias("window_ms")

    both = clicks.select(F.col("ad_id").cast("long").alias("ad_id"), "user_id", window(F.col("ts"))).unionByName(
        behavior.where("behavior = 'buy'").select(F.lit(None).cast("long").alias("ad_id"), "user_id", window(F.col("ts") * 1000)))

    def handle(batch: DataFrame, batch_id: int) -> None:
        if counts.has(batch_id):
            return
        clicked = unseen(batch.where("ad_id is not null"), ["ad_id", "user_id", "window_ms"], clicker_store, batch_id).persist()
        bought = unseen(batch.where("ad_id is null").select("user_id", "window_ms"), ["user_id", "window_ms"], buyer_store, batch_id).persist()
        buyers = buyer_store.read(batch_id, buyer_store.parts_of(clicked)).unionByName(bought)
        clickers = clicker_store.read(batch_id, clicker_store.parts_of(bought))
        converted = clicked.join(buyers, ["user_id", "window_ms"], "left_semi").unionByName(
            clickers.join(bought, ["user_id", "window_ms"], "left_semi"), allowMissingColumns=True)
        changes = clicked.select("ad_id", "window_ms", F.lit(1).alias("clickers"), F.lit(0).alias("buyers")).unionByName(
            converted.select("ad_id", "window_ms", F.lit(0).alias("clickers"), F.lit(1).alias("buyers"))).groupBy("ad_id", "window_ms").agg(
            F.sum("clickers").alias("clickers"), F.sum("buyers").alias("buyers")).persist()
        counts.replace(counts.read(batch_id, counts.parts_of(changes)).unionByName(changes).groupBy("ad_id", "window_ms").agg(
            F.sum("clickers").alias("clickers"), F.sum("buyers").alias("buyers")), batch_id)
        for rows in (clicked, bought, changes):
            rows.unpersist()

    run_available(both, handle, f"{out}/_checkpoint")


def _count_store(spark: SparkSession, out: str) -> PartStore:
    return PartStore(spark, f"{out}/conversion", COUNTS, time_part(F.col("window_ms")))


def ad_conversion(spark: SparkSession, out: str, size_ms: int = HOUR_MS) -> DataFrame:
    """The stored counts of all windows with a click, and the share of buyers."""
    return _count_store(spark, out).read().select(
        "ad_id", F.timestamp_millis("window_ms").alias("window_start"), F.timestamp_millis(F.col("window_ms") + size_ms).alias("window_end"),
        "clickers", "buyers", (F.col("buyers") / F.col("clickers")).alias("rate"))


def run_ad_conversion(spark: SparkSession, folder: str) -> DataFrame:
    out = new_work_dir(spark, "ad_conversion")
    ad_conversion_stream(read_stream_table(spark, folder, "ad_clicks"), read_stream_table(spark, folder, "user_behavior"), out)
    return ad_conversion(spark, out)


AD_CONVERSION_SQL = """
WITH c AS (SELECT DISTINCT ad_id, user_id, ts - ts % 3600000 AS w FROM ad_clicks),
b AS (SELECT DISTINCT user_id, 1000 * (ts - ts % 3600) AS w FROM user_behavior WHERE behavior = 'buy')
SELECT ad_id, make_timestamp(w * 1000) AS window_start, make_timestamp((w + 3600000) * 1000) AS window_end,
       count(*) AS clickers, count(b.user_id) AS buyers, count(b.user_id) / count(*) AS rate
FROM c LEFT JOIN b USING (user_id, w) GROUP BY ad_id, w
"""
