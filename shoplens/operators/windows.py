"""Event-time windows over batch data.

Windows are epoch-aligned and half-open, ``[start, end)``; times are whole
units (seconds or milliseconds) given as a long column.

Sliding windows are computed from *panes*: rows are first aggregated per key
and slot of ``slide`` units (a map-side partial aggregate, so a hot key costs
one row per slot and task), and only those pane sums are spread over the
``size / slide`` windows that contain them.  Raw rows are never copied once per
window.  For keyed counts, ``sliding_sums`` goes further and uses a sweep:
each pane adds its sums at the first window that contains it and removes them
after the last, so the work is proportional to the number of output windows
rather than to ``panes * size / slide``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def tumbling_start(t: Column, size: int) -> Column:
    """Start of the tumbling window of ``size`` units holding ``t`` (a long)."""
    return t - F.pmod(t, F.lit(size))


def sliding_sums(df: DataFrame, t: str, size: int, slide: int, keys: Sequence[str],
                 measures: dict[str, Column] | None = None) -> DataFrame:
    """Count (``cnt``) and sum measures per key and sliding window.

    ``t`` is a long column of time units; ``size`` must be a multiple of
    ``slide``.  Returns ``keys + [window_start, window_end, cnt, *measures]`` in
    the same units, one row per window holding at least one row of the key.
    """
    if size % slide:
        raise ValueError("size must be a multiple of slide")
    measures = measures or {}
    per = size // slide
    slot = F.floor(F.col(t) / slide).cast("long")
    panes = (df.groupBy(*keys, slot.alias("_slot"))
             .agg(F.count(F.lit(1)).alias("cnt"), *[e.alias(n) for n, e in measures.items()]))
    names = ["cnt", *measures]
    if not keys:
        # no key to spread the sweep over: spread the pane sums instead
        spread = panes.select(
            F.explode(F.sequence(F.col("_slot") - per + 1, F.col("_slot"))).alias("_start"),
            *names)
        out = spread.groupBy("_start").agg(*[F.sum(n).alias(n) for n in names])
    else:
        # a window start can come twice, as one pane's first and after another's last; both rows then
        # have the sums of both, and only the last of them reaches to the next start
        deltas = panes.select(*keys, F.inline(F.array(
            F.struct((F.col("_slot") - per + 1).alias("_s"), *[F.col(n).alias(n) for n in names]),
            F.struct((F.col("_slot") + 1).alias("_s"), *[(-F.col(n)).alias(n) for n in names]))))
        w = Window.partitionBy(*keys).orderBy("_s")
        running = deltas.select(
            *keys, "_s", F.lead("_s").over(w).alias("_next"),
            *[F.sum(n).over(w.rangeBetween(Window.unboundedPreceding, Window.currentRow)).alias(n) for n in names])
        out = running.where((F.col("cnt") > 0) & (F.col("_next") > F.col("_s"))).select(
            *keys, F.explode(F.sequence(F.col("_s"), F.col("_next") - 1)).alias("_start"), *names)
    return out.select(*keys, (F.col("_start") * slide).alias("window_start"),
                      ((F.col("_start") * slide) + size).alias("window_end"), *names)


def sliding_panes(df: DataFrame, t: str, size: int, slide: int, keys: Sequence[str],
                  pane_aggs: dict[str, Column], roll_aggs: dict[str, Column]) -> DataFrame:
    """General sliding-window aggregate for measures that merge (min, max, sum).

    ``pane_aggs`` aggregate raw rows per pane of ``gcd(size, slide)`` units;
    ``roll_aggs`` merge pane results per window.  Each pane is copied to the
    ``size / pane`` windows holding it.
    """
    from math import gcd

    pane = gcd(size, slide)
    p = F.floor(F.col(t) / pane).cast("long")
    panes = df.groupBy(*keys, p.alias("_pane")).agg(*[e.alias(n) for n, e in pane_aggs.items()])
    # window starts are multiples of slide with start <= pane_start < start + size
    pane_start = F.col("_pane") * pane
    first = F.floor((pane_start - size) / slide).cast("long") + 1
    last = F.floor(pane_start / slide).cast("long")
    spread = panes.select(*keys, F.explode(F.sequence(first, last)).alias("_w"), *pane_aggs)
    out = spread.groupBy(*keys, "_w").agg(*[e.alias(n) for n, e in roll_aggs.items()])
    return out.select(*keys, (F.col("_w") * slide).alias("window_start"),
                      (F.col("_w") * slide + size).alias("window_end"), *roll_aggs)


def seconds_ts(c: Column) -> Column:
    return F.timestamp_seconds(c)


def millis_ts(c: Column) -> Column:
    return F.timestamp_millis(c)
