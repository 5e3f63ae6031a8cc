"""Inboxes of the social feed over time: which posts a member's inbox held, from when to when, and why.

A follow opens an interval in which the author's two newest posts lie in the
follower's inbox.  A post's stay ends when the second post after it comes or when
the interval ends, so both ends follow from the interval and from the times of
the author's next posts; nothing has to be replayed action by action.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.operators.sequence import with_neighbor
from shoplens.session import new_work_dir
from shoplens.sources.tables import read_table
from shoplens.streaming.store import PartStore, hash_part

DAY_MS = 86_400_000
INBOX = "user_id bigint, author_id bigint, post_id bigint, follow_id bigint, entered_at timestamp"


def follow_intervals(actions: DataFrame) -> DataFrame:
    """(follow_id, user_id, author_id, start, end) of each time that a member followed an author; no end if they still do.

    Only a follow by someone who does not follow yet, and an unfollow by
    someone who does, changes anything.
    """
    acts = actions.dropDuplicates(["action_id"]).where(F.col("action").isin("follow", "unfollow") & (F.col("user_id") != F.col("author_id")))
    order = Window.partitionBy("user_id", "author_id").orderBy("ts", "action_id")
    changes = acts.withColumn("before", F.lag("action", 1, "unfollow").over(order)).where(F.col("before") != F.col("action"))
    return changes.withColumn("end", F.lead("ts").over(order)).where("action = 'follow'").select(
        F.col("action_id").alias("follow_id"), "user_id", "author_id", F.col("ts").alias("start"), "end")


def inbox_stays(posts: DataFrame, actions: DataFrame) -> DataFrame:
    """One row per stay of a post in an inbox.

    At equal times actions come before posts, then the smaller id decides.  The
    author's posts are put in order in stretches of a day, and the join of a much
    followed author can be split, as it needs no more than each row's own times.
    """
    rows = posts.dropDuplicates(["post_id"]).select("author_id", "post_id", "ts")
    # The next row's next time is the time of the second post after a row.
    for column, prefix in (("ts", "next_"), ("next_ts", "second_")):
        rows = with_neighbor(rows, ["author_id"], ["ts", "post_id"], "ts", DAY_MS, [column], "next", prefix)
    follows = follow_intervals(actions)
    leaves = F.col("second_next_ts")
    stays = follows.join(rows, "author_id").where(
        (F.col("end").isNull() | (F.col("ts") < F.col("end"))) & (leaves.isNull() | (leaves >= F.col("start"))))
    pushed = leaves.isNotNull() & (F.col("end").isNull() | (leaves < F.col("end")))
    return stays.select(
        "follow_id", "user_id", "author_id", "post_id",
        F.timestamp_millis(F.greatest("ts", "start")).alias("entered_at"),
        F.when(F.col("ts") < F.col("start"), "follow").otherwise("post").alias("entered_by"),
        F.timestamp_millis(F.when(pushed, leaves).otherwise(F.col("end"))).alias("left_at"),
        F.when(pushed, "newer_post").when(F.col("end").isNotNull(), "unfollow").alias("left_by"))


def inbox_store(spark: SparkSession, path: str) -> PartStore:
    """What every member's inbox holds now, in parts by member."""
    return PartStore(spark, path, INBOX, hash_part(16, "user_id"))


def run_feed_inbox_actions(spark: SparkSession, folder: str) -> DataFrame:
    """All stays of posts in inboxes; the present inboxes are kept in a store."""
    out = new_work_dir(spark, "inbox")
    inbox_stays(read_table(spark, folder, "posts"), read_table(spark, folder, "follow_actions")).write.parquet(f"{out}/stays")
    stays = spark.read.parquet(f"{out}/stays")
    inbox_store(spark, f"{out}/inboxes").replace(
        stays.where("left_at is null").select("user_id", "author_id", "post_id", "follow_id", "entered_at"), 0)
    return stays


FEED_INBOX_ACTIONS_SQL = """
WITH a AS (SELECT DISTINCT ON (action_id) * FROM follow_actions
           WHERE action IN ('follow', 'unfollow') AND user_id <> author_id),
c AS (SELECT *, lag(action, 1, 'unfollow') OVER (PARTITION BY user_id, author_id ORDER BY ts, action_id) AS before FROM a),
f AS (SELECT *, lead(ts) OVER (PARTITION BY user_id, author_id ORDER BY ts, action_id) AS until FROM c WHERE before <> action),
p AS (SELECT *, lead(ts, 2) OVER (PARTITION BY author_id ORDER BY ts, post_id) AS pushed
      FROM (SELECT DISTINCT ON (post_id) * FROM posts))
SELECT f.action_id AS follow_id, f.user_id, f.author_id, p.post_id, make_timestamp(greatest(p.ts, f.ts) * 1000) AS entered_at,
       CASE WHEN p.ts < f.ts THEN 'follow' ELSE 'post' END AS entered_by,
       make_timestamp(CASE WHEN pushed < coalesce(until, pushed + 1) THEN pushed ELSE until END * 1000) AS left_at,
       CASE WHEN pushed < coalesce(until, pushed + 1) THEN 'newer_post' WHEN until IS NOT NULL THEN 'unfollow' END AS left_by
FROM f JOIN p USING (author_id)
WHERE f.action = 'follow' AND p.ts < coalesce(until, p.ts + 1) AND coalesce(pushed, f.ts) >= f.ts
"""
