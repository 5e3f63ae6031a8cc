"""Rebuilding conversations from messages that quote one another.

Quoted lines begin with ``>``, once per level.  What a message quotes at the
first level, what that passage quotes itself, and so on, make a chain, which is
normalised, hashed and joined to the latest earlier message that begins with the
same chain.  Of a message that quotes only some paragraphs, or paragraphs of
several messages, each is looked up by itself, and the message that says most of
them is answered.  Following replies back to their root gives the conversation.
Everything runs as built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.sequence import running_scan

#: The marks before a quoted line: any number of > with single spaces between.
QUOTE_MARKS = r"^(?:> ?)+"
#: So many messages in a row are searched at once for a text; a common text is spread over many such searches.
BLOCK = 4096


def _level(line: Column) -> Column:
    marks = F.regexp_extract(line, QUOTE_MARKS, 0)
    return F.length(marks) - F.length(F.replace(marks, F.lit(">"), F.lit("")))


def leveled_lines(text: Column) -> Column:
    """The lines with their quote levels, without their marks."""
    return F.transform(F.split(text, "\n"), lambda line: F.struct(
        _level(line).alias("level"), F.regexp_replace(line, QUOTE_MARKS, "").alias("words")))


def passage(lines: Column, level: Column) -> Column:
    """The lines of one quote level."""
    return F.array_join(F.transform(F.filter(lines, lambda line: line["level"] == level), lambda line: line["words"]), "\n")


def _normal(text: Column) -> Column:
    """Without differences in case and white space, which mail programs change."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def _numbers(texts: Column) -> Column:
    return F.transform(texts, lambda t: F.struct(F.xxhash64(t).alias("key"), F.crc32(t).alias("check"), (t != "").alias("said")))


def chain(lines: Column) -> Column:
    """Numbers for the passages of all quote levels, the message's own text first."""
    levels = F.array_sort(F.array_union(F.array(F.lit(0)), F.transform(lines, lambda line: line["level"])))
    return _numbers(F.transform(levels, lambda level: _normal(passage(lines, level))))


def paragraphs(lines: Column, level: int) -> Column:
    """Numbers for the different paragraphs of one level; blank lines and lines of other levels end a paragraph."""
    own = F.array_join(F.transform(lines, lambda line: F.when(line["level"] == level, line["words"]).otherwise("")), "\n")
    return F.filter(_numbers(F.array_distinct(F.transform(F.split(own, r"\n\s*\n"), _normal))), lambda p: p["said"])


def _single(numbers: Column) -> Column:
    """Like ``_beginnings`` for paragraphs, which count less than any whole passage."""
    return F.transform(numbers, lambda p: F.struct(F.lit(0).alias("depth"), p["key"].alias("key"), p["check"].alias("check")))


def _beginnings(numbers: Column) -> Column:
    """(depth, key, check) for the first passage, the first two, and so on, as far as they have any text."""
    every = F.transform(numbers, lambda _, i: F.slice(numbers, 1, i + 1))
    return F.transform(F.filter(every, lambda part: F.exists(part, lambda x: x["said"])), lambda part: F.struct(
        F.size(part).alias("depth"), F.xxhash64(part).alias("key"), F.hash(part).cast("long").alias("check")))


def link_quotes(messages: DataFrame, folder: str) -> DataFrame:
    """Per message: ``parent_id`` (the message that it answers), ``conversation_id``, ``depth`` and ``reply``.

    ``conversation_id`` is the id of the first message, ``depth`` the number of
    replies up to it, and ``reply`` the text without quotes.  Sorted by
    conversation, depth and id, answers follow what they answer.  A quotation
    belongs to the earlier message that agrees with it in the most levels, and
    of several to the latest.  If no message says all that is quoted, each
    paragraph speaks for the latest that says it, the more the fewer have said
    it.  Messages without a quotation, or with one of an unknown text, begin a
    conversation.  Repeated ids give
    one row, the one with the least text; rows with a null id are left out, and
    a null text is empty.  Columns besides ``message_id`` and ``text`` are
    ignored.  ``folder`` takes the links, one table per round.
    """
    spark = messages.sparkSession
    one_each = messages.where("message_id is not null").groupBy(F.col("message_id").cast("long").alias("message_id")).agg(
        F.coalesce(F.min(F.col("text").cast("string")), F.lit("")).alias("text"))
    parts = one_each.orderBy("message_id").select(
        "message_id", F.monotonically_increasing_id().alias("place"), leveled_lines(F.col("text")).alias("lines"))
    lines = F.col("lines")
    parts.select("message_id", "place", passage(lines, F.lit(0)).alias("reply"), chain(lines).alias("chain"), paragraphs(lines, 0).alias("own"),
                 paragraphs(lines, 1).alias("quoted")).write.parquet(f"{folder}/messages")
    said = spark.read.parquet(f"{folder}/messages")

    def texts(says: int, passages: Column, single: str) -> DataFrame:
        return said.select("message_id", "place", F.lit(says).alias("says"), F.inline(F.concat(_beginnings(passages), _single(F.col(single)))))

    # a message looks for its quotations before it says its own text, so it never answers itself
    every = texts(0, F.slice("chain", 2, F.size("chain")), "quoted").unionByName(texts(1, F.col("chain"), "own")).withColumn(
        "by", F.when(F.col("says") == 1, F.col("message_id")))
    found = running_scan(every, ["depth", "key", "check"], ["place", "says"], "place", BLOCK, sums=["says"], maxes=["by"]).where(
        "says = 0 and run_by is not null")
    votes = found.groupBy("message_id", "depth", "run_by").agg(F.sum(F.expr("1000000000000 div run_says")).alias("weight"))
    parent = votes.groupBy("message_id").agg(F.max(F.struct("depth", "weight", "run_by")).alias("best"))
    said.select("message_id").join(parent, "message_id", "left").select("message_id", F.col("best.run_by").alias("parent_id")).write.parquet(
        f"{folder}/parents")
    parents = spark.read.parquet(f"{folder}/parents")

    # every round doubles the distance that a message looks back, until all see a root
    back = parents.select("message_id", F.coalesce("parent_id", "message_id").alias("seen"),
                          F.col("parent_id").isNotNull().cast("int").alias("depth"))
    for k in range(64):
        further = back.select(F.col("message_id").alias("seen"), F.col("seen").alias("next"), F.col("depth").alias("more"))
        back.join(further, "seen").select("message_id", F.col("next").alias("seen"), (F.col("depth") + F.col("more")).alias("depth"),
                                          (F.col("more") > 0).alias("moved")).write.parquet(f"{folder}/round-{k}")
        moved = spark.read.parquet(f"{folder}/round-{k}")
        back = moved.drop("moved")
        if moved.where("moved").isEmpty():
            break
    return said.select("message_id", "reply").join(parents, "message_id").join(
        back.withColumnRenamed("seen", "conversation_id"), "message_id").select(
        "conversation_id", "depth", "message_id", "parent_id", "reply")
