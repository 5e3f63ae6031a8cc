"""Neighbouring rows within a key, without one task per key.

``lead``/``lag`` over ``partitionBy(key)`` sends all of a key's rows to one
task, so a hot key (a crawler device, a bot user) becomes one huge sort.  Here
the key is split into time buckets: the neighbour inside a bucket comes from a
window over ``(key, bucket)``, and the neighbour across a bucket edge comes
from a small table holding only the first and last row of each
``(key, bucket)``.  Each window partition is bounded by one bucket of one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_neighbor(df: DataFrame, keys: Sequence[str], order: Sequence[str], time_col: str,
                  bucket: int, cols: Sequence[str], direction: str = "next",
                  prefix: str | None = None) -> DataFrame:
    """Add ``<prefix><c>`` holding column ``c`` of the next (or previous) row of the same key.

    ``order`` must start with ``time_col`` (a long) and be a total order
    within the key; ``bucket`` is the bucket width in units of ``time_col``.
    """
    prefix = prefix if prefix is not None else f"{direction}_"
    nxt = direction == "next"
    b = F.floor(F.col(time_col) / bucket).cast("long")
    d = df.withColumn("_bk", b)
    w = Window.partitionBy(*keys, "_bk").orderBy(*order)
    fn = F.lead if nxt else F.lag
    inside = d.select("*", *[fn(c).over(w).alias(f"_in_{c}") for c in cols],
                      fn(F.lit(1)).over(w).alias("_has"))
    # first (for next) or last (for previous) row of each bucket, as a struct ordered by `order`
    edge = F.min_by if nxt else F.max_by
    order_key = F.struct(*[F.col(o) for o in order])
    edges = d.groupBy(*keys, "_bk").agg(edge(F.struct(*[F.col(c) for c in cols]), order_key).alias("_e"))
    kw = Window.partitionBy(*keys).orderBy("_bk")
    across = edges.select(*keys, "_bk", fn("_e").over(kw).alias("_x"))
    j = inside.join(across, [*keys, "_bk"], "left")
    out = j.select(*df.columns, *[
        F.when(F.col("_has").isNotNull(), F.col(f"_in_{c}")).otherwise(F.col("_x")[c]).alias(f"{prefix}{c}")
        for c in cols])
    return out


def running_scan(df: DataFrame, keys: Sequence[str], order: Sequence[str], time_col: str, bucket: int,
                 sums: Sequence[str] = (), maxes: Sequence[str] = ()) -> DataFrame:
    """Running sums and maxima per key in ``order``, without one task per key.

    Adds ``run_<c>`` for every column in ``sums`` (sum up to and including the
    row) and in ``maxes`` (greatest value so far; structs compare field by
    field, so a struct of (value, time, id) gives the latest row holding the
    maximum).  Inside each (key, time bucket) a window computes the running
    value; a small table of per-bucket totals gives each bucket the total of
    the key's earlier buckets, which is added (or compared) in.
    """
    b = F.floor(F.col(time_col) / bucket).cast("long")
    d = df.withColumn("_bk", b)
    inside = Window.partitionBy(*keys, "_bk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    d = d.select("*", *[F.sum(c).over(inside).alias(f"_is_{c}") for c in sums],
                 *[F.max(c).over(inside).alias(f"_im_{c}") for c in maxes])
    totals = df.withColumn("_bk", b).groupBy(*keys, "_bk").agg(
        *[F.sum(c).alias(f"_ts_{c}") for c in sums], *[F.max(c).alias(f"_tm_{c}") for c in maxes])
    before = Window.partitionBy(*keys).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    prior = totals.select(*keys, "_bk", *[F.sum(f"_ts_{c}").over(before).alias(f"_ps_{c}") for c in sums],
                          *[F.max(f"_tm_{c}").over(before).alias(f"_pm_{c}") for c in maxes])
    j = d.join(prior, [*keys, "_bk"])
    out = j.select(*df.columns,
                   *[(F.col(f"_is_{c}") + F.coalesce(F.col(f"_ps_{c}"), F.lit(0))).alias(f"run_{c}") for c in sums],
                   *[F.coalesce(F.greatest(F.col(f"_im_{c}"), F.col(f"_pm_{c}")), F.col(f"_im_{c}"))
                     .alias(f"run_{c}") for c in maxes])
    return out
