"""Video site statistics over raw tab-separated video records.

A raw record is one text line: video id, uploader, age, categories
(``'a & b'``), length, views, rate, ratings, comments, then any number of
related video ids.  ``video_etl`` cleans the lines; the other jobs rank the
cleaned videos.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.ranking import top_n, top_n_per_group

MIN_FIELDS = 9


def video_etl(lines: DataFrame) -> DataFrame:
    """Drop lines with fewer than 9 fields, remove spaces from categories, fold related ids with '&'."""
    f = F.split(F.col("line"), "\t")
    v = lines.select(f.alias("f")).where(F.size("f") >= MIN_FIELDS)
    return v.select(
        F.get("f", 0).try_cast("long").alias("video_id"), F.get("f", 1).alias("uploader"),
        F.get("f", 2).try_cast("int").alias("age"),
        F.regexp_replace(F.get("f", 3), " ", "").alias("categories"),
        F.get("f", 4).try_cast("int").alias("length"), F.get("f", 5).try_cast("long").alias("views"),
        F.get("f", 6).try_cast("double").alias("rate"), F.get("f", 7).try_cast("long").alias("ratings"),
        F.get("f", 8).try_cast("long").alias("comments"),
        F.array_join(F.slice("f", MIN_FIELDS + 1, F.greatest(F.size("f") - MIN_FIELDS, F.lit(0))), "&")
        .alias("related"))


def _categories(videos: DataFrame) -> DataFrame:
    """One row per (video, category), each category once per video."""
    return videos.select("*", F.explode(F.array_distinct(F.split("categories", "&"))).alias("category"))


def _by_views(videos: DataFrame, n: int) -> DataFrame:
    return top_n(videos, [F.desc("views"), F.asc("video_id")], n)


def video_top_views(videos: DataFrame, n: int = 10) -> DataFrame:
    return _by_views(videos, n).select(F.col("rank").cast("int"), "video_id", "uploader", "views")


def video_category_heat(videos: DataFrame, n: int = 10) -> DataFrame:
    """Categories with most videos (heat = video count), ties by name."""
    heat = _categories(videos).groupBy("category").agg(F.count(F.lit(1)).alias("heat"))
    return top_n(heat, [F.desc("heat"), F.asc("category")], n).select(
        F.col("rank").cast("int"), "category", "heat")


def video_top_categories(videos: DataFrame, n: int = 20) -> DataFrame:
    """Categories of the ``n`` most viewed videos, with how many of them are in each."""
    return _categories(_by_views(videos, n)).groupBy("category").agg(F.count(F.lit(1)).alias("videos"))


def video_related_category_rank(videos: DataFrame, n: int = 50) -> DataFrame:
    """Rank the categories of the videos related to the ``n`` most viewed (ties share a rank)."""
    top = _by_views(videos, n)
    rel = (top.select(F.explode(F.split("related", "&")).alias("_r"))
           .select(F.col("_r").try_cast("long").alias("video_id")).where("video_id IS NOT NULL").distinct())
    # the related set has at most n * (related per video) ids
    related = videos.join(F.broadcast(rel), "video_id", "left_semi")
    per = _categories(related).groupBy("category").agg(F.count_distinct("video_id").alias("videos"))
    return per.withColumn("rank", F.rank().over(Window.orderBy(F.desc("videos"))).cast("int"))


def video_top_per_category(videos: DataFrame, metric: str = "views", n: int = 10) -> DataFrame:
    """The ``n`` top videos of each category by ``metric`` ('views' or 'ratings')."""
    if metric not in ("views", "ratings"):
        raise ValueError("metric must be 'views' or 'ratings'")
    c = _categories(videos)
    ranked = top_n_per_group(c, ["category"], [F.desc(metric), F.asc("video_id")], n)
    return ranked.select("category", F.col("rank").cast("int"), "video_id",
                         F.col(metric).cast("long").alias("value"))


def video_top_uploaders(videos: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` uploaders with most videos, and each of their videos."""
    up = videos.groupBy("uploader").agg(F.count(F.lit(1)).alias("uploads"))
    top = top_n(up, [F.desc("uploads"), F.asc("uploader")], n, rank_col="uploader_rank")
    # the uploader list has n rows
    j = videos.join(F.broadcast(top), "uploader")
    return j.select("uploader", F.col("uploader_rank").cast("int"), "uploads", "video_id", "views")
