"""Top-k per group and global top-k.

``top_n_per_group`` uses ``row_number``/``rank`` filtered to ``<= n``; Spark plans
that as a ``WindowGroupLimit`` that keeps only the top rows of each group on the
map side before the shuffle, so the shuffle carries at most ``n`` rows per group
and task, however large a group is.  Each task has to sort its rows for that.
``top_counts_per_group`` sorts only the rows that can be among the top, for groups
much larger than ``n``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank", ties: str = "cut") -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order``.

    ``ties='cut'`` numbers rows 1..n (the order must be total for a stable
    answer); ``ties='share'`` gives tied rows the same rank and may keep more
    than ``n`` rows (``rank() <= n``).
    """
    w = Window.partitionBy(*group).orderBy(*order)
    fn = F.row_number() if ties == "cut" else F.rank()
    return df.withColumn(rank_col, fn.over(w)).where(F.col(rank_col) <= n)


def top_counts_per_group(counts: DataFrame, group: str, count: str, item: str, n: int, rank_col: str = "rank") -> DataFrame:
    """The ``n`` items with the largest counts in each group, ties by smaller item.

    ``counts`` has one row per group and item.  Items are dealt into buckets by
    their hash, and the n-th largest of a group's bucket maxima is a count that at
    least ``n`` items reach.  Rows below it are left out before any sorting; ties
    stay.  The bounds are one row per group, so there should be few groups.
    """
    bucket = F.pmod(F.xxhash64(item), F.lit(16 * n))
    best = counts.groupBy(group, bucket.alias("_bucket")).agg(F.max(count).alias("_best"))
    bounds = best.groupBy(group).agg(F.sort_array(F.collect_list("_best"), asc=False).alias("_best")).select(
        group, F.coalesce(F.get("_best", F.lit(n - 1)), F.lit(0)).alias("_bound"))
    rows = counts.join(F.broadcast(bounds), group).where(F.col(count) >= F.col("_bound")).drop("_bound")
    return top_n_per_group(rows, [group], [F.desc(count), F.asc(item)], n, rank_col)


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """Global top ``n`` rows, numbered 1..n.

    ``orderBy().limit()`` becomes ``TakeOrderedAndProject``: each task keeps its
    local top ``n`` and only those reach the single final task.
    """
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    # the window below sees at most n rows
    return top.withColumn(rank_col, F.row_number().over(w))
