"""Collected log lines: web access logs, app logs and service logs.

Input is ``log_lines (host, path, line_no, line, collected_at)``; a line
collected twice keeps its ``line_no``.  Parsing uses only built-in expressions
(``split``, ``get``, ``try_cast``, ``try_to_timestamp``, JSON functions), so
malformed lines become nulls and are filtered, never raising, and the whole
job stays inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.operators.ranking import top_counts_per_group
from shoplens.operators.windows import sliding_sums
from shoplens.session import new_work_dir
from shoplens.sources.tables import read_table
from shoplens.streaming.store import replace_table

ACCESS_LOG = "/var/log/web/access.log"
APP_LOG = "/data/applog/app.log"
RATING_MARKER = "PRODUCT_RATING_PREFIX:"
# keys of the common ('cm') object of an app event log, in output order
APP_COMMON_KEYS = ["mid", "uid", "vc", "vn", "l", "sr", "os", "ar", "md", "ba", "sv", "g",
                   "hw", "t", "nw", "ln", "la"]


def fields(line: Column) -> Column:
    """Split on single spaces, ignoring trailing empty fields."""
    return F.split(F.regexp_replace(line, " +$", ""), " ")


def trim_ws(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def access_time(f: Column) -> Column:
    """Request time from field 3 (``[dd/MMM/yyyy:HH:mm:ss``), null when unparsable."""
    return F.try_to_timestamp(F.regexp_replace(F.get(f, 3), r"^\[", ""),
                              F.lit("dd/MMM/yyyy:HH:mm:ss"))


def access_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("path") == ACCESS_LOG)


# access logs -----------------------------------------------------------------

def log_field_filter(lines: DataFrame, min_fields: int = 12,
                     observation: Observation | None = None) -> DataFrame:
    """Lines with at least ``min_fields`` fields; kept and dropped counts are observed in the same pass."""
    n = F.size(fields(F.col("line")))
    tagged = access_lines(lines).withColumn("_keep", n >= min_fields)
    if observation is not None:
        tagged = tagged.observe(observation, F.count_if("_keep").alias("kept"),
                                F.count_if(~F.col("_keep")).alias("dropped"))
    return tagged.where("_keep").select("line_no", "line")


def access_log_etl(lines: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Parse access lines into fields; drop short lines, unparsable ones and status >= 400."""
    f = fields(F.col("line"))
    parsed = access_lines(lines).dropDuplicates(["line_no"]).select(
        "line_no", F.size(f).alias("_n"),
        F.get(f, 0).alias("remote_addr"), F.get(f, 1).alias("remote_user"),
        access_time(f).alias("time_local"), F.get(f, 6).alias("url"),
        F.get(f, 8).try_cast("int").alias("status"),
        F.get(f, 9).try_cast("long").alias("body_bytes"),
        F.regexp_replace(F.get(f, 10), r'^"|"$', "").alias("referer"),
        F.concat_ws(" ", F.get(f, 11), F.get(f, 12)).alias("user_agent"))
    keep = ((F.col("_n") > 11) & F.col("time_local").isNotNull() & F.col("status").isNotNull()
            & F.col("body_bytes").isNotNull() & (F.col("status") < 400))
    tagged = parsed.withColumn("_keep", F.coalesce(keep, F.lit(False)))
    if observation is not None:
        tagged = tagged.observe(observation, F.count_if("_keep").alias("kept"),
                                F.count_if(~F.col("_keep")).alias("dropped"))
    return tagged.where("_keep").drop("_n", "_keep")


def store_filtered(kept: DataFrame, counts: Observation, path: str) -> DataFrame:
    """Store the lines a filter keeps, and how many it kept and dropped; returns the stored lines.

    ``counts`` observes the filter, so both come from one pass.
    """
    stored = replace_table(kept, f"{path}/lines")
    found = counts.get
    replace_table(kept.sparkSession.createDataFrame([(found["kept"], found["dropped"])], "kept bigint, dropped bigint"),
                  f"{path}/counts")
    return stored


def access_log_hourly(lines: DataFrame, day: str | None = None) -> DataFrame:
    """Requests per hour of day (0-23), optionally for one UTC date."""
    t = access_lines(lines).select(access_time(fields(F.col("line"))).alias("t")).where("t IS NOT NULL")
    if day is not None:
        t = t.where(F.to_date("t") == F.lit(day).cast("date"))
    return t.groupBy(F.hour("t").cast("int").alias("hour")).agg(F.count(F.lit(1)).alias("requests"))


def hot_urls(lines: DataFrame, size_s: int = 600, slide_s: int = 5, n: int = 5,
             delay_s: int = 1, lateness_s: int = 60) -> DataFrame:
    """Top ``n`` URLs per sliding window, ignoring rows later than delay + lateness.

    A row is late when its time is earlier than the largest time of rows that
    arrived before it (by ``collected_at, line_no``) minus ``delay + lateness``.
    That running maximum is computed as a two-level scan: a maximum per arrival
    second (small, one row per second of the collection span), a prefix maximum
    over seconds, and a running maximum inside each second.  No window spans
    the whole table.
    """
    f = fields(F.col("line"))
    rows = access_lines(lines).select(
        "collected_at", "line_no", F.get(f, 6).alias("url"),
        F.unix_seconds(access_time(f)).alias("t")).where("t IS NOT NULL AND url IS NOT NULL")
    rows = rows.withColumn("_sec", F.unix_seconds(F.date_trunc("second", "collected_at")))
    per_sec = rows.groupBy("_sec").agg(F.max("t").alias("_m"))
    before = per_sec.withColumn(
        "_prev", F.max("_m").over(Window.orderBy("_sec").rowsBetween(Window.unboundedPreceding, -1)))
    inside = Window.partitionBy("_sec").orderBy("collected_at", "line_no").rowsBetween(
        Window.unboundedPreceding, -1)
    seen = (rows.withColumn("_in", F.max("t").over(inside))
            .join(before.select("_sec", "_prev"), "_sec"))
    mx = F.greatest("_in", "_prev")
    on_time = seen.where(mx.isNull() | (F.col("t") >= mx - (delay_s + lateness_s)))
    counts = sliding_sums(on_time.select("url", "t"), "t", size_s, slide_s, ["url"])
    ranked = top_counts_per_group(counts, "window_end", "cnt", "url", n)
    return ranked.select(F.timestamp_seconds("window_end").alias("window_end"),
                         F.col("rank").cast("int"), "url", F.col("cnt").alias("requests"))


# app logs --------------------------------------------------------------------

def app_log_collect(lines: DataFrame) -> DataFrame:
    """Tag each app log line start/event, validate it and name its topic or reject reason."""
    line = F.col("line")
    parts = F.split(line, r"\|")
    body = trim_ws(F.get(parts, 1))
    trimmed = trim_ws(line)
    is_start = line.contains("start")
    reason = (F.when(line.rlike(r"^\s*$"), "empty")
              .when(is_start & ~(trimmed.startswith("{") & trimmed.endswith("}")), "not_json")
              .when(is_start, None)
              .when(F.size(parts) != 2, "bad_split")
              .when(~F.get(parts, 0).rlike("^[0-9]{13}$"), "bad_timestamp")
              .when(~(body.startswith("{") & body.endswith("}")), "not_json"))
    out = (lines.where(F.col("path") == APP_LOG).dropDuplicates(["line_no"])
           .select("line_no", "line", F.when(is_start, "start").otherwise("event").alias("log_type"),
                   reason.alias("reason")))
    return out.select("line_no", "line", "log_type", F.col("reason").isNull().alias("valid"), "reason",
                      F.when(F.col("reason").isNull(), F.concat(F.lit("topic_"), "log_type"))
                      .alias("topic"))


def route_app_log(collected: DataFrame, path: str) -> DataFrame:
    """Write valid lines to one folder per topic; return rejected counts per reason."""
    (collected.where("valid").select("topic", F.col("line").alias("value"))
     .write.mode("append").partitionBy("topic").text(path))
    return collected.where("NOT valid").groupBy("reason").agg(F.count(F.lit(1)).alias("lines"))


def app_log_base_fields(collected: DataFrame) -> DataFrame:
    """Common fields, server time and raw event list of valid event lines."""
    ev = collected.where(F.col("valid") & (F.col("log_type") == "event"))
    body = F.substring_index(F.col("line"), "|", -1)
    parsed = ev.select("line_no", F.get(F.split("line", r"\|"), 0).cast("long").alias("server_time"),
                       body.alias("_b")).where(F.json_object_keys("_b").isNotNull())
    cm = parsed.select("line_no", "server_time", "_b",
                       F.json_tuple(F.get_json_object("_b", "$.cm"), *APP_COMMON_KEYS))
    renamed = cm.toDF("line_no", "server_time", "_b", *APP_COMMON_KEYS)
    return renamed.select("line_no", "server_time",
                          *[F.coalesce(F.col(k), F.lit("")).alias(k) for k in APP_COMMON_KEYS],
                          F.coalesce(F.get_json_object("_b", "$.et"), F.lit("")).alias("et_json"))


def store_base_fields(base: DataFrame, path: str) -> DataFrame:
    """Store the table partitioned by ``dt``, the UTC date of the server time, and read it back."""
    dated = base.withColumn("dt", F.to_date(F.timestamp_millis("server_time")))
    return replace_table(dated.hint("rebalance", "dt"), path, ["dt"])


def app_log_explode_events(base: DataFrame) -> DataFrame:
    """One row per event object with a non-empty string name in each line's event list."""
    arr = F.when(F.trim(F.col("et_json")).startswith("["),
                 F.from_json("et_json", "array<string>"))
    ex = base.select("line_no", "mid", "server_time", F.posexplode(arr).alias("pos", "e"))
    v = F.try_parse_json(F.col("e"))
    typed = ex.select("line_no", "pos", "mid", "server_time", "e", v.alias("_v"))
    ok = (F.schema_of_variant("_v").startswith("OBJECT")
          & (F.schema_of_variant(F.try_variant_get("_v", "$.en", "variant")) == "STRING"))
    name = F.try_variant_get("_v", "$.en", "string")
    return typed.where(ok & (name != "")).select(
        "line_no", F.col("pos").cast("int"), "mid", "server_time", name.alias("event_name"),
        F.try_variant_get("_v", "$.ett", "string").try_cast("long").alias("event_time"),
        F.col("e").alias("event_json"))


# service logs ----------------------------------------------------------------

def rating_log_extract(lines: DataFrame, marker: str = RATING_MARKER) -> DataFrame:
    """Parse ``user|product|score|epoch_s`` after the first marker of each marked line."""
    rest = F.substring(F.col("line"), F.instr(F.col("line"), marker) + len(marker), 1 << 30)
    f = F.split(rest, r"\|")
    parts = [trim_ws(F.get(f, i)) for i in range(4)]
    integer = "^[+-]?[0-9]+$"
    out = (lines.where(F.col("line").contains(marker)).dropDuplicates(["line_no"])
           .select("line_no", F.size(f).alias("_n"), *[p.alias(f"_{i}") for i, p in enumerate(parts)]))
    ok = ((F.col("_n") >= 4) & F.col("_0").rlike(integer) & F.col("_1").rlike(integer)
          & F.col("_3").rlike(integer) & F.col("_2").try_cast("double").isNotNull())
    return out.where(ok).select(
        "line_no", F.col("_0").try_cast("long").alias("user_id"),
        F.col("_1").try_cast("long").alias("product_id"),
        F.col("_2").try_cast("double").alias("score"), F.col("_3").try_cast("long").alias("ts")) \
        .where("user_id IS NOT NULL AND product_id IS NOT NULL AND ts IS NOT NULL")


# storage ---------------------------------------------------------------------

def recompress_logs(spark: SparkSession, lines: DataFrame, path: str, codec: str = "gzip") -> DataFrame:
    """Write lines as compressed text files, one folder per host, and read them back.

    The reader picks the codec from the file extension; lines are split only
    at ``\\n`` so carriage returns inside a line survive.
    """
    (lines.select("host", F.col("line").alias("value"))
     .write.mode("overwrite").option("compression", codec).partitionBy("host").text(path))
    back = spark.read.schema("value string, host string").option("lineSep", "\n").text(path)
    return back.select("host", F.col("value").alias("line"))


# jobs ------------------------------------------------------------------------

def _lines(spark, folder):
    return read_table(spark, folder, "log_lines")


def run_access_log_etl(spark: SparkSession, folder: str) -> DataFrame:
    counts = Observation("access_log_etl")
    return store_filtered(access_log_etl(_lines(spark, folder), counts), counts, new_work_dir(spark, "access_log_etl"))


def run_log_field_filter(spark: SparkSession, folder: str) -> DataFrame:
    counts = Observation("log_field_filter")
    return store_filtered(log_field_filter(_lines(spark, folder), observation=counts), counts, new_work_dir(spark, "log_field_filter"))


def run_access_log_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return access_log_hourly(_lines(spark, folder))


def run_hot_urls(spark: SparkSession, folder: str) -> DataFrame:
    return hot_urls(_lines(spark, folder))


def run_app_log_collect(spark: SparkSession, folder: str) -> DataFrame:
    return app_log_collect(_lines(spark, folder)).drop("line")


def run_app_log_base_fields(spark: SparkSession, folder: str) -> DataFrame:
    base = app_log_base_fields(app_log_collect(_lines(spark, folder)))
    return store_base_fields(base, new_work_dir(spark, "app_log_base")).drop("dt")


def run_app_log_explode_events(spark: SparkSession, folder: str) -> DataFrame:
    return app_log_explode_events(app_log_base_fields(app_log_collect(_lines(spark, folder))))


def run_rating_log_extract(spark: SparkSession, folder: str) -> DataFrame:
    return rating_log_extract(_lines(spark, folder))


def run_log_recompress(spark: SparkSession, folder: str) -> DataFrame:
    return recompress_logs(spark, _lines(spark, folder), new_work_dir(spark, "log_recompress"))


_ACCESS_FIELDS = """
  SELECT *, string_split(regexp_replace(line, ' +$', ''), ' ') AS f FROM log_lines
  WHERE path = '/var/log/web/access.log'
"""

LOG_FIELD_FILTER_SQL = f"""
WITH a AS ({_ACCESS_FIELDS}) SELECT line_no, line FROM a WHERE len(f) >= 12
"""

ACCESS_LOG_HOURLY_SQL = f"""
WITH a AS ({_ACCESS_FIELDS}),
t AS (SELECT try_strptime(regexp_replace(f[4], '^\\[', ''), '%d/%b/%Y:%H:%M:%S') AS t FROM a)
SELECT hour(t)::INT AS hour, count(*) AS requests FROM t WHERE t IS NOT NULL GROUP BY 1
"""

ACCESS_LOG_ETL_SQL = f"""
WITH a AS (SELECT DISTINCT ON (line_no) * FROM ({_ACCESS_FIELDS})),
p AS (
  SELECT line_no, len(f) AS n, f[1] AS remote_addr, f[2] AS remote_user,
         try_strptime(regexp_replace(f[4], '^\\[', ''), '%d/%b/%Y:%H:%M:%S') AS time_local,
         f[7] AS url, TRY_CAST(f[9] AS INT) AS status, TRY_CAST(f[10] AS BIGINT) AS body_bytes,
         regexp_replace(f[11], '^"|"$', '', 'g') AS referer, concat_ws(' ', f[12], f[13]) AS user_agent
  FROM a)
SELECT line_no, remote_addr, remote_user, time_local, url, status, body_bytes, referer, user_agent
FROM p WHERE n > 11 AND time_local IS NOT NULL AND status IS NOT NULL AND body_bytes IS NOT NULL
  AND status < 400
"""

APP_LOG_COLLECT_SQL = """
WITH l AS (SELECT DISTINCT ON (line_no) line_no, line FROM log_lines WHERE path = '/data/applog/app.log'),
c AS (
  SELECT line_no, CASE WHEN contains(line, 'start') THEN 'start' ELSE 'event' END AS log_type,
         string_split(line, '|') AS p,
         regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS tl, line FROM l),
r AS (
  SELECT line_no, log_type,
    CASE WHEN regexp_matches(line, '^\\s*$') THEN 'empty'
         WHEN log_type = 'start' THEN CASE WHEN NOT (starts_with(tl, '{') AND ends_with(tl, '}'))
                                           THEN 'not_json' END
         WHEN len(p) <> 2 THEN 'bad_split'
         WHEN NOT regexp_matches(p[1], '^[0-9]{13}$') THEN 'bad_timestamp'
         WHEN NOT (starts_with(regexp_replace(p[2], '^\\s+|\\s+$', '', 'g'), '{')
                   AND ends_with(regexp_replace(p[2], '^\\s+|\\s+$', '', 'g'), '}')) THEN 'not_json'
    END AS reason
  FROM c)
SELECT line_no, log_type, reason IS NULL AS valid, reason,
       CASE WHEN reason IS NULL THEN 'topic_' || log_type END AS topic
FROM r
"""

RATING_LOG_EXTRACT_SQL = """
WITH l AS (SELECT DISTINCT ON (line_no) line_no, line FROM log_lines
           WHERE contains(line, 'PRODUCT_RATING_PREFIX:')),
s AS (SELECT line_no, string_split(substr(line, instr(line, 'PRODUCT_RATING_PREFIX:') + 22), '|') AS f FROM l),
t AS (SELECT line_no, len(f) AS n,
             regexp_replace(f[1], '^\\s+|\\s+$', '', 'g') AS u, regexp_replace(f[2], '^\\s+|\\s+$', '', 'g') AS p,
             regexp_replace(f[3], '^\\s+|\\s+$', '', 'g') AS sc, regexp_replace(f[4], '^\\s+|\\s+$', '', 'g') AS t
      FROM s)
SELECT line_no, CAST(u AS BIGINT) AS user_id, CAST(p AS BIGINT) AS product_id, CAST(sc AS DOUBLE) AS score,
       CAST(t AS BIGINT) AS ts
FROM t WHERE n >= 4 AND regexp_matches(u, '^[+-]?[0-9]+$') AND regexp_matches(p, '^[+-]?[0-9]+$')
  AND regexp_matches(t, '^[+-]?[0-9]+$') AND TRY_CAST(sc AS DOUBLE) IS NOT NULL
"""

LOG_RECOMPRESS_SQL = "SELECT host, line FROM log_lines"
