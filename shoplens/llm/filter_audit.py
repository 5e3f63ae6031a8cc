"""How filters interact: what each of them removes in every order in which they can be applied.

Each text is read once and leaves one mask with a bit per filter that it fails.
Documents of one part and mask behave alike, so a part has at most one cell per
mask.  Every cell is folded across the array of all orders, each step of an
order giving a struct of counts, and the cells of a part are merged by summing
their structs element by element.  Everything runs as built-in column expressions.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.rules import words_of
from shoplens.session import new_work_dir
from shoplens.sources.tables import read_table

LEAST_WORDS = 100
#: A text fails if fewer than this many of 100 words are distinct.
LEAST_DISTINCT = 80
#: A text fails if more than this many of 100 characters are capitals A to Z.
MOST_CAPITALS = 10
SYMBOL = r"[#$%&*|]"
FILTERS = "ABCDE"
#: Set by the filter for copies, which needs the whole table.
COPY_BIT = 1 << FILTERS.index("E")
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
ORDERS = ["".join(p) for p in permutations(FILTERS)]


def text_mask(text: Column) -> Column:
    """One bit for each filter that judges a text by itself: words, variety, capitals, symbols."""
    # An array of one element gives the split text a name, so that it is split once.
    sizes = F.transform(F.array(words_of(text)), lambda words: F.struct(
        F.size(words).cast("long").alias("words"), F.size(F.array_distinct(words)).cast("long").alias("distinct")))[0]
    return F.transform(F.array(sizes), lambda n: _bits(text, n["words"], n["distinct"]))[0]


def _bits(text: Column, words: Column, distinct: Column) -> Column:
    fails = (
        words < LEAST_WORDS,
        100 * distinct < LEAST_DISTINCT * words,
        100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")).cast("long") > MOST_CAPITALS * F.length(text).cast("long"),
        text.rlike(SYMBOL),
    )
    return sum((F.when(f, 1 << k).otherwise(0) for k, f in enumerate(fails)), F.lit(0))


def failure_masks(docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, part, mask) per row, ``mask`` with the bits of all failed filters.

    ``part`` is the language; a null one, like a null text, is empty.  A text
    counts as a copy if a smaller id has the same text, by its SHA-256; rows
    that repeat one id and text are therefore copies together or not at all, and
    a row with a null id is no copy.  What the texts gave is written to ``folder``.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
        text_mask(text).alias("mask"), F.unhex(F.sha2(text, 256)).alias("digest")).write.parquet(folder)
    judged = docs.sparkSession.read.parquet(folder)
    firsts = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("copy", F.lit(0))
    copy = F.when(F.col("doc_id").isNull(), 0).otherwise(F.coalesce("copy", F.lit(COPY_BIT)))
    return judged.join(firsts, ["doc_id", "digest"], "left").select(
        "doc_id", "part", F.col("mask").bitwiseOR(copy).alias("mask"))


def _marked(labels: DataFrame) -> DataFrame:
    """(doc_id, good, toxic) with 0 or 1: whether any label of the document says so."""
    def any_is_one(name: str) -> Column:
        return F.max(F.when(F.col(name) == 1, 1).otherwise(0)).alias("good" if name == "quality" else name)

    return labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(any_is_one("quality"), any_is_one("toxic"))


def _step(seen: Column, bit: Column) -> Column:
    """What one filter does to a cell after those in ``seen``, weighted by the cell's documents."""
    mask = F.col("mask")
    gone, fails = mask.bitwiseAND(seen) != 0, mask.bitwiseAND(bit) != 0

    def weight(condition: Column, column: str) -> Column:
        return F.when(condition, F.col(column)).otherwise(F.lit(0).cast("long"))

    counts = (weight(~gone & ~fails, "n"), weight(~gone & fails, "n"), weight(gone & fails, "n"), weight(mask == bit, "n"),
              weight(~gone & fails, "good"), weight(~gone & fails, "toxic"))
    return F.struct(*(c.alias(name) for name, c in zip(COUNTS, counts)))


def audit(cells: DataFrame) -> DataFrame:
    """One row per part, order and step, from ``cells`` (part, mask, n, good, toxic) with one row per part and mask.

    ``kept``, ``removed`` and ``redundant`` are the documents that the step
    keeps, removes or would remove had an earlier one not done so.
    ``unique_fails`` fail this filter only.  ``shapley`` is what the filter
    removes in all orders together.  Counts of zero have rows too.
    """
    steps = f"array<struct<{','.join(c + ':bigint' for c in COUNTS)}>>"
    orders = F.array(*(F.array(*(F.lit(1 << FILTERS.index(f)) for f in order)) for order in ORDERS))

    def fold(order: Column) -> Column:
        return F.aggregate(
            order, F.struct(F.lit(0).alias("seen"), F.array().cast(steps).alias("steps")),
            lambda so_far, bit: F.struct(so_far["seen"].bitwiseOR(bit).alias("seen"),
                                         F.concat(so_far["steps"], F.array(_step(so_far["seen"], bit))).alias("steps")),
            lambda end: end["steps"])

    def add(a: Column, b: Column) -> Column:
        return F.struct(*((a[c] + b[c]).alias(c) for c in COUNTS))

    folded = cells.select("part", F.flatten(F.transform(orders, fold)).alias("steps"))
    nothing = F.array_repeat(F.struct(*(F.lit(0).cast("long").alias(c) for c in COUNTS)), len(ORDERS) * len(FILTERS)).cast(steps)
    # A part has at most one cell per mask, 32 in all.
    merged = folded.groupBy("part").agg(F.collect_list("steps").alias("cells")).select(
        "part", F.aggregate("cells", nothing, lambda a, b: F.zip_with(a, b, add)).alias("steps"))
    names = F.array(*(F.lit(order) for order in ORDERS))
    rows = merged.select("part", F.posexplode("steps").alias("at", "counts")).select(
        "part", names[F.floor(F.col("at") / len(FILTERS)).cast("int")].alias("filter_order"),
        (F.col("at") % len(FILTERS) + 1).cast("int").alias("step"), "counts.*")
    rows = rows.withColumn("filter", F.expr("substring(filter_order, step, 1)"))
    shapley = F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley")
    return rows.select("part", "filter_order", "step", *COUNTS, shapley, "filter")


def filter_interactions(docs: DataFrame, labels: DataFrame, folder: str) -> DataFrame:
    """The audit of all documents; an empty table gives no rows, a document without labels is neither good nor toxic."""
    masks = failure_masks(docs, folder).join(_marked(labels), "doc_id", "left")
    cells = masks.groupBy("part", "mask").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
        F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))
    return audit(cells)


def run_filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from the documents of each language, in every order and at every step."""
    return filter_interactions(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"),
                               new_work_dir(spark, "filter-masks"))
