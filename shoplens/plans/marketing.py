"""App marketing events per channel and behaviour in sliding windows.

Input is ``(ts timestamp, channel, behavior)``; UNINSTALL events are excluded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.windows import sliding_sums

US = 1_000_000


def _windows(events: DataFrame, keys, size_s, slide_s) -> DataFrame:
    e = events.where(F.col("behavior") != "UNINSTALL").withColumn("_t", F.unix_micros("ts"))
    c = sliding_sums(e.select(*keys, "_t"), "_t", size_s * US, slide_s * US, keys)
    return c.select(F.timestamp_micros("window_start").alias("window_start"),
                    F.timestamp_micros("window_end").alias("window_end"), *keys, "cnt")


def marketing_by_channel(events: DataFrame, size_s: int = 3600, slide_s: int = 10) -> DataFrame:
    return _windows(events, ["channel", "behavior"], size_s, slide_s)


def marketing_total(events: DataFrame, size_s: int = 3600, slide_s: int = 10) -> DataFrame:
    return _windows(events, [], size_s, slide_s)
