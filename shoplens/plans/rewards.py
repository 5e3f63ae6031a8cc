"""Reward points: redemption leaderboard and streaks of high-scoring days.

Input is a points table ``(event_id, user_id, day date, points bigint)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.ranking import top_n


def redemption_leaderboard(points: DataFrame, start=None, cutoff=None, fixed: int = 215,
                           unit: int = 19, n: int = 10) -> DataFrame:
    """Top ``n`` users by rewards ``floor((total - fixed) / unit)`` (0 below ``fixed``), with their lead.

    The lead is over the user ranked next, so ``n + 1`` users are ranked.
    """
    p = points
    if start is not None:
        p = p.where(F.col("day") >= F.lit(start).cast("date"))
    if cutoff is not None:
        p = p.where(F.col("day") <= F.lit(cutoff).cast("date"))
    totals = p.groupBy("user_id").agg(F.sum("points").cast("long").alias("total"))
    rewards = F.when(F.col("total") < fixed, F.lit(0)).otherwise(
        F.floor((F.col("total") - fixed) / unit)).cast("long")
    top = top_n(totals.withColumn("rewards", rewards), [F.desc("rewards"), F.asc("user_id")], n + 1)
    nxt = F.lead("rewards").over(Window.orderBy("rank"))
    out = top.withColumn("lead", F.coalesce(F.col("rewards") - nxt, F.col("rewards")))
    return out.where(F.col("rank") <= n).select(F.col("rank").cast("int"), "user_id", "total", "rewards", "lead")


def consecutive_day_streaks(points: DataFrame, year: int | None = None, threshold: int = 100,
                            days: int = 3, inclusive: bool = False) -> DataFrame:
    """Rows of users on days inside runs of ``days`` or more consecutive qualifying days.

    A day qualifies when its points sum exceeds ``threshold`` (or reaches it if
    ``inclusive``).  Runs are found by the gaps-and-islands rule: consecutive
    days minus their row number share one anchor date.
    """
    p = points if year is None else points.where(F.year("day") == year)
    daily = p.groupBy("user_id", "day").agg(F.sum("points").alias("_sum"))
    ok = F.col("_sum") >= threshold if inclusive else F.col("_sum") > threshold
    q = daily.where(ok)
    w = Window.partitionBy("user_id").orderBy("day")
    q = q.withColumn("_anchor", F.date_sub("day", F.row_number().over(w).cast("int")))
    runs = q.withColumn("_len", F.count(F.lit(1)).over(Window.partitionBy("user_id", "_anchor")))
    good = runs.where(F.col("_len") >= days).select("user_id", "day")
    return p.join(good, ["user_id", "day"], "left_semi").select("event_id", "user_id", "day", "points")
