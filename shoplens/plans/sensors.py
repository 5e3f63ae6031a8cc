"""Sensor time series: windows, per-sensor sequences and alerts.

Input is a readings table ``(event_id, sensor_id, ts timestamp, value double)``.
Per-sensor order is ``(ts, event_id)``.  Times are handled as microseconds
since the epoch, so sub-second readings keep their order and windows are
exactly epoch-aligned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.operators.sequence import running_scan, with_neighbor
from shoplens.operators.windows import sliding_panes, tumbling_start
from shoplens.streaming.store import PartStore, replace_table, time_part

US = 1_000_000
SEQ_BUCKET_US = 60 * US
ORDER = ["_t", "event_id"]


def _us(df: DataFrame) -> DataFrame:
    return df.withColumn("_t", F.unix_micros("ts"))


def _ts(c):
    return F.timestamp_micros(c)


def sensor_window_stats(readings: DataFrame, size_s: int = 15) -> DataFrame:
    size = size_s * US
    g = _us(readings).groupBy("sensor_id", tumbling_start(F.col("_t"), size).alias("_w")).agg(
        F.count(F.lit(1)).alias("cnt"), F.sum("value").alias("total"), F.avg("value").alias("mean"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"))
    return g.select("sensor_id", _ts("_w").alias("window_start"), _ts(F.col("_w") + size).alias("window_end"),
                    "cnt", "total", "mean", "min_value", "max_value")


def window_min_row(readings: DataFrame, size_s: int = 15) -> DataFrame:
    """The whole reading holding each sensor's minimum per window (ties: earlier ts, smaller id)."""
    size = size_s * US
    g = _us(readings).groupBy("sensor_id", tumbling_start(F.col("_t"), size).alias("_w")).agg(
        F.min_by(F.struct("event_id", "ts", "value"), F.struct("value", "_t", "event_id")).alias("r"))
    return g.select("sensor_id", _ts("_w").alias("window_start"), "r.event_id", "r.ts", "r.value")


def sliding_window_min(readings: DataFrame, size_s: int = 10, slide_s: int = 3) -> DataFrame:
    """Minimum and count per sensor over overlapping windows (panes of gcd(size, slide))."""
    out = sliding_panes(_us(readings), "_t", size_s * US, slide_s * US, ["sensor_id"],
                        {"_min": F.min("value"), "_cnt": F.count(F.lit(1))},
                        {"min_value": F.min("_min"), "cnt": F.sum("_cnt").cast("long")})
    return out.select("sensor_id", _ts("window_start").alias("window_start"),
                      _ts("window_end").alias("window_end"), "min_value", "cnt")


def session_window_counts(readings: DataFrame, gap_s: int = 60) -> DataFrame:
    """Readings per burst of activity; a gap of ``gap_s`` or more starts a new session.

    A reading starts a session when the previous reading of its sensor is at
    least ``gap_s`` earlier (or absent); the session number is the running
    count of starts.  Both steps are bucketed, so a busy sensor is spread over
    many tasks.
    """
    gap = gap_s * US
    n = with_neighbor(_us(readings), ["sensor_id"], ORDER, "_t", SEQ_BUCKET_US, ["_t"], "prev")
    n = n.withColumn("_start", (F.col("prev__t").isNull() | (F.col("_t") - F.col("prev__t") >= gap)).cast("long"))
    s = running_scan(n, ["sensor_id"], ORDER, "_t", SEQ_BUCKET_US, sums=["_start"])
    g = s.groupBy("sensor_id", "run__start").agg(F.min("_t").alias("_a"), F.max("_t").alias("_z"),
                                                 F.count(F.lit(1)).alias("cnt"))
    return g.select("sensor_id", _ts("_a").alias("session_start"), _ts(F.col("_z") + gap).alias("session_end"), "cnt")


def count_window_mean(readings: DataFrame, size: int = 10, slide: int = 2) -> DataFrame:
    """On every ``slide``-th reading of a sensor, the mean of its last ``size`` readings.

    Readings are numbered by a bucketed running count with a running sum of
    values; the sum ``size`` readings back comes from an equi-join on
    (sensor, number), so no window holds a whole sensor.
    """
    d = _us(readings).withColumn("_one", F.lit(1).cast("long"))
    r = running_scan(d, ["sensor_id"], ORDER, "_t", SEQ_BUCKET_US, sums=["_one", "value"])
    r = r.select("sensor_id", "ts", F.col("run__one").alias("seq"), F.col("run_value").alias("_cum"))
    picked = r.where(F.col("seq") % slide == 0)
    back = r.select("sensor_id", (F.col("seq") + size).alias("seq"), F.col("_cum").alias("_prev"))
    j = picked.join(back, ["sensor_id", "seq"], "left")
    cnt = F.least(F.col("seq"), F.lit(size))
    return j.select("sensor_id", "seq", "ts",
                    ((F.col("_cum") - F.coalesce("_prev", F.lit(0.0))) / cnt).alias("mean"), cnt.alias("cnt"))


def late_data_routing(readings: DataFrame, size_s: int = 15, delay_s: int = 2,
                      lateness_s: int = 60, arrival_bucket: int = 100_000) -> DataFrame:
    """Label readings on time, late (window still updated) or too late, in arrival order.

    Arrival order is ``event_id``.  The largest event time seen before each
    reading is a two-level scan: maxima per block of ``arrival_bucket`` ids, a
    prefix maximum over the (small) block table, and a running maximum inside
    each block.
    """
    d = _us(readings).withColumn("_blk", F.floor(F.col("event_id") / arrival_bucket))
    blocks = d.groupBy("_blk").agg(F.max("_t").alias("_m"))
    prior = blocks.withColumn("_prev", F.max("_m").over(
        Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1))).select("_blk", "_prev")
    # readings sharing an id arrive together: only strictly smaller ids are earlier
    inside = Window.partitionBy("_blk").orderBy("event_id").rangeBetween(Window.unboundedPreceding, -1)
    seen = d.withColumn("_in", F.max("_t").over(inside)).join(prior, "_blk")
    wm = F.greatest("_in", "_prev") - delay_s * US
    size = size_s * US
    end = tumbling_start(F.col("_t"), size) + size
    status = (F.when(wm.isNull() | (wm < end), "on_time")
              .when(wm < end + lateness_s * US, "late").otherwise("too_late"))
    return seen.select("event_id", "sensor_id", "ts", "value", _ts(end).alias("window_end"), status.alias("status"))


def store_late_routing(routed: DataFrame, out: str, size_s: int = 15) -> DataFrame:
    """Send readings to their outputs and keep the windows that late ones still change; returns the routed readings.

    Below ``out``, ``readings`` has a folder per status, of which ``too_late`` is
    the side output.  ``windows`` first gets the statistics of readings in
    time; then the parts with late readings are written anew.
    """
    sent = replace_table(routed, f"{out}/readings", ["status"])
    used = sent.where("status <> 'too_late'")
    windows = late_windows(routed.sparkSession, out)
    windows.replace(sensor_window_stats(used.where("status = 'on_time'"), size_s), 0)
    late = used.where("status = 'late'").select(_ts(tumbling_start(F.unix_micros("ts"), size_s * US)).alias("window_start"))
    touched = windows.parts_of(late)
    all_windows = sensor_window_stats(used, size_s)
    windows.replace(all_windows.where(windows.part.isin(touched)), 1)
    return sent


def late_windows(spark: SparkSession, out: str) -> PartStore:
    schema = ("sensor_id bigint, window_start timestamp, window_end timestamp, cnt bigint, total double, mean double, "
              "min_value double, max_value double")
    return PartStore(spark, f"{out}/windows", schema, time_part(F.unix_millis("window_start")))


def value_jump_alert(readings: DataFrame, threshold: float = 10.0, inclusive: bool = True) -> DataFrame:
    """Readings whose change from the sensor's previous reading reaches ``threshold``."""
    n = with_neighbor(_us(readings), ["sensor_id"], ORDER, "_t", SEQ_BUCKET_US, ["value"], "prev")
    diff = F.abs(F.col("value") - F.col("prev_value"))
    hit = diff >= threshold if inclusive else diff > threshold
    return n.where(F.col("prev_value").isNotNull() & hit).select(
        "sensor_id", "event_id", "ts", F.col("prev_value").alias("previous"), F.col("value").alias("current"))


def sustained_rise_alert(readings: DataFrame, duration_s: int = 10) -> DataFrame:
    """Alerts when readings keep from falling for ``duration_s`` after a rise.

    A rise sets a timer when none is pending; a fall before the timer cancels
    it; a timer fires at its time (or at end of input).  Readings split into
    runs at each fall; within a run, timers chain greedily over the run's rise
    times, and a timer survives only if it is due no later than the fall that
    ends the run.  Each run is folded with ``aggregate`` over its rise times.
    """
    dur = duration_s * US
    n = with_neighbor(_us(readings), ["sensor_id"], ORDER, "_t", SEQ_BUCKET_US, ["value"], "prev")
    n = n.withColumn("_fall", F.coalesce((F.col("value") < F.col("prev_value")).cast("int"), F.lit(0))) \
         .withColumn("_rise", F.col("value") > F.col("prev_value"))
    n = running_scan(n, ["sensor_id"], ORDER, "_t", SEQ_BUCKET_US, sums=["_fall"]) \
        .withColumnRenamed("run__fall", "_run")
    runs = n.groupBy("sensor_id", "_run").agg(
        F.sort_array(F.collect_list(F.when(F.col("_rise"), F.col("_t")))).alias("_rises"),
        F.min(F.when(F.col("_fall") == 1, F.col("_t"))).alias("_start_fall"))
    # a run ends at the fall that starts the next run
    nxt = runs.select("sensor_id", (F.col("_run") - 1).alias("_run"), F.col("_start_fall").alias("_end"))
    ends = runs.join(nxt, ["sensor_id", "_run"], "left")
    init = F.struct(F.lit(None).cast("long").alias("due"), F.array().cast("array<long>").alias("alerts"))

    def step(acc, r):
        can_set = acc["due"].isNull() | (r >= acc["due"])
        survives = F.col("_end").isNull() | (r + dur <= F.col("_end"))
        return F.when(can_set & survives, F.struct((r + dur).alias("due"),
                                                   F.array_append(acc["alerts"], r).alias("alerts"))) \
            .when(can_set, F.struct(F.lit(9_223_372_036_854_775_807).alias("due"), acc["alerts"].alias("alerts"))) \
            .otherwise(acc)

    folded = ends.select("sensor_id", F.aggregate("_rises", init, step)["alerts"].alias("a"))
    return folded.select("sensor_id", F.explode("a").alias("r")).select(
        "sensor_id", _ts("r").alias("rise_ts"), _ts(F.col("r") + dur).alias("alert_ts"))


def rolling_aggregate(readings: DataFrame) -> DataFrame:
    """Per reading: running count, sum and maximum, and the latest reading holding the maximum.

    A bucketed running scan: structs of (value, time, id) compare field by
    field, so their running maximum is the latest reading with the largest value.
    """
    d = _us(readings).withColumn("_one", F.lit(1).cast("long")) \
        .withColumn("_m", F.struct("value", "_t", "event_id", "ts"))
    r = running_scan(d, ["sensor_id"], ORDER, "_t", SEQ_BUCKET_US, sums=["_one", "value"], maxes=["_m"])
    return r.select("event_id", "sensor_id", "ts", "value", F.col("run__one").alias("cnt"),
                    F.col("run_value").alias("total"), F.col("run__m.value").alias("max_value"),
                    F.col("run__m.event_id").alias("max_event_id"), F.col("run__m.ts").alias("max_ts"))


def moving_average(readings: DataFrame, preceding: int = 2) -> DataFrame:
    """Mean of each reading with up to ``preceding`` earlier readings of its sensor.

    Previous readings come from the bucketed neighbour operator applied
    ``preceding`` times, so no window holds a whole sensor.
    """
    d = _us(readings)
    cols = ["value"]
    cur = "value"
    for i in range(1, preceding + 1):
        d = with_neighbor(d, ["sensor_id"], ORDER, "_t", SEQ_BUCKET_US, [cur], "prev", prefix=f"_p{i}_")
        cur = f"_p{i}_{cur}"
        cols.append(cur)
    vals = F.array(*[F.col(c) for c in cols])
    present = F.filter(vals, lambda x: x.isNotNull())
    return d.select("event_id", "sensor_id", "ts", F.size(present).cast("long").alias("cnt"),
                    (F.aggregate(present, F.lit(0.0), lambda a, x: a + x) / F.size(present)).alias("avg"))


def temperature_routing(readings: DataFrame, threshold: float = 30.0) -> DataFrame:
    route = F.when(F.col("value") > threshold, "high").otherwise("low")
    return readings.select("event_id", "sensor_id", "ts", "value", route.alias("route"))


def store_routes(routed: DataFrame, out: str) -> DataFrame:
    """Write the readings of each route to an output of its own, ``route=high`` being the side output; returns all."""
    return replace_table(routed, out, ["route"])
