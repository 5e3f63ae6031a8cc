"""Hot categories and their most active sessions.

Input is a visit-action table ``(user_id, ts timestamp, category_id, action)``
with action 'click', 'order' or 'pay'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.ranking import top_n, top_n_per_group


def hot_categories(actions: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` categories by clicks, then orders, then payments (one scan, three counts)."""
    c = actions.groupBy("category_id").agg(
        F.count_if(F.col("action") == "click").alias("clicks"),
        F.count_if(F.col("action") == "order").alias("orders"),
        F.count_if(F.col("action") == "pay").alias("payments"))
    c = c.where((F.col("clicks") + F.col("orders") + F.col("payments")) > 0)
    top = top_n(c, [F.desc("clicks"), F.desc("orders"), F.desc("payments"), F.asc("category_id")], n)
    return top.select(F.col("rank").cast("int"), "category_id", "clicks", "orders", "payments")


def hot_category_sessions(actions: DataFrame, hot: DataFrame, m: int = 10) -> DataFrame:
    """In each hot category, the ``m`` sessions (user and UTC day) with most clicks."""
    clicks = actions.where((F.col("action") == "click") & F.col("user_id").isNotNull())
    # `hot` is a top-n list, so its size is bounded by n
    inhot = clicks.join(F.broadcast(hot.select("category_id")), "category_id", "left_semi")
    per = inhot.groupBy("category_id", "user_id", F.to_date("ts").alias("session_date")).agg(
        F.count(F.lit(1)).alias("clicks"))
    ranked = top_n_per_group(per, ["category_id"],
                             [F.desc("clicks"), F.asc("user_id"), F.asc("session_date")], m)
    return ranked.select("category_id", F.col("rank").cast("int"), "user_id", "session_date", "clicks")
