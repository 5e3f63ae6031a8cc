"""Removing lines that nearly repeat an earlier line, by an exact set-similarity join.

A line is the set of its words.  Lines with equal sets form a class, and only
classes are compared.  The words of a set are ordered by length, as long words
are rare in most languages.  Two sets with a Jaccard similarity of 0.8 or more
differ in so few words that three neighbours in this order, among the first three
fifths of each, are neighbours in both: the prefix filter.  Single words or pairs
would do with a shorter prefix, but unrelated lines share those far more often.
Sizes and the places of the shared run exclude more, bitmaps of the words exclude
most others, and the rest are verified.  A line is removed if any earlier line, by
document id and line number, is that similar.
Everything runs as built-in column expressions.  Texts are split only once; after
that, words are known by numbers, which two different words share about once
in two billion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.rules import SPACE_CHARACTERS
from shoplens.session import Scratch, new_work_dir
from shoplens.sources.tables import read_table

#: Shorter lines stay: headings, list marks and closing brackets repeat for good reasons.
LEAST_WORDS = 5
#: Two lines match when 100 * common >= SIMILARITY * all of their words.
SIMILARITY = 80
#: Shared runs are looked for in so many rounds, each with its part of all runs, so fewer rows lie on disk at once.
ROUNDS = 3


def _number(word: Column) -> Column:
    """A number for a word, less for longer ones: 58 bits of its hash below its length, which counts up to 31."""
    return F.shiftrightunsigned(F.xxhash64(word), 6) - F.shiftleft(F.least(F.length(word), F.lit(31)).cast("long"), 58)


def _words(line: Column) -> Column:
    """The words of a line; splitting at one character is much faster than at a pattern."""
    for c in SPACE_CHARACTERS:
        line = F.replace(line, F.lit(c), F.lit(" "))
    return F.array_remove(F.split(line, " "), "")


def long_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, line, n, key1, key2, words): the lines with enough words.

    ``words`` are the numbers of the ``n`` different words in lower case, longest
    first; the keys tell sets of words apart.
    """
    def once(column: Column) -> Column:
        """A column that later filters and columns read, where Spark would else work it out anew for each."""
        return F.explode(F.array(column))

    place = ["doc_id", "text_hash", "line"]
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("line", "content"))
    cut = lines.where(F.length("content") >= 2 * LEAST_WORDS - 1).select(*place, once(_words(F.lower("content"))).alias("words")).where(
        F.size("words") >= LEAST_WORDS)
    sets = cut.select(*place, once(F.sort_array(F.array_distinct(F.transform("words", _number)))).alias("words"))
    return sets.select(*place, F.size("words").alias("n"), F.xxhash64("words").alias("key1"), F.hash("words").alias("key2"),
                       F.transform("words", lambda w: w.bitwiseAND((1 << 31) - 1).cast("int")).alias("words"))


def runs(sets: DataFrame) -> DataFrame:
    """(run, class, n, at): numbers of the runs of three words near the front of each set, of which similar sets share one.

    Different runs with the same number only cost a comparison.
    """
    # a word that only one of two sets has breaks up to three runs, and similar sets differ in a fifth of their words at most
    count = F.floor(F.col("n") * 3 * (100 - SIMILARITY) / 100).cast("int") + 1
    # sets of four and five words have too few runs, so theirs begin before the first word
    lead = F.when(F.col("n") <= 5, 1).otherwise(0)
    words = F.when(F.col("n") <= 5, F.concat(F.array(F.lit(-1)), "words")).otherwise(F.col("words"))
    front = sets.where("n > 3").select("class", "n", lead.alias("lead"), F.slice(words, 1, count + 2).alias("words"))
    each = front.select("class", "n", "lead", "words", F.posexplode("words").alias("at", "word"))
    return each.where(F.col("at") < F.size("words") - 2).select(
        F.xxhash64("word", F.get("words", F.col("at") + 1), F.get("words", F.col("at") + 2)).alias("run"), "class", "n",
        (F.col("at") - F.col("lead")).alias("at"))


def _may_match(x: str, y: str) -> Column:
    """Whether the sizes allow a match, and enough words lie before and after the run that both have."""
    n, m, i, j = F.col(f"{x}.n"), F.col(f"{y}.n"), F.col(f"{x}.at"), F.col(f"{y}.at")
    common = F.least(i, j) + F.least(n - i, m - j)
    return (100 * F.least(n, m) >= SIMILARITY * F.greatest(n, m)) & ((100 + SIMILARITY) * common >= SIMILARITY * (n + m))


def _marks() -> list[Column]:
    """A bitmap of 128 bits that tells on which of them an odd number of words falls."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("word").bitwiseAND(63))
    return [F.bit_xor(F.when(F.col("word").bitwiseAND(64) == 64 * k, bit).otherwise(0)).alias(f"marks{k}") for k in range(2)]


def _may_equal(x: str, y: str) -> Column:
    """Whether the bitmaps allow a match: sets differ in at least as many words as these in bits."""
    differing = sum(F.bit_count(F.col(f"{x}.marks{k}").bitwiseXOR(F.col(f"{y}.marks{k}"))) for k in range(2))
    return (100 + SIMILARITY) * differing <= (100 - SIMILARITY) * (F.col(f"{x}.n") + F.col(f"{y}.n"))


def matched_classes(sets: DataFrame, scratch: Scratch) -> DataFrame:
    """(class): the classes of equal lines that match a class whose first line comes earlier.

    Lines that share a run of words are first compared with two of them,
    the one that comes first and the one with the fewest longer words, from which
    near copies were likely made.  That finds an earlier match for most copies.
    Only lines still without one are compared with all others that share the run.
    Bitmaps exclude most pairs before whole sets are fetched.
    """
    spark, sharing, one = sets.sparkSession, Window.partitionBy("run"), F.struct("class", "n", "at")
    marks = scratch.store(sets.select("class", "n", F.explode("words").alias("word")).groupBy("class", "n").agg(*_marks()), "marks")
    for k in range(ROUNDS):
        front = runs(sets).where(F.pmod("run", F.lit(ROUNDS)) == k).repartition("run")
        scratch.store(front.select("run", one.alias("one"), F.count(F.lit(1)).over(sharing).alias("members"), F.min(one).over(sharing).alias("a"),
                                   F.min_by(one, "at").over(sharing).alias("b")).where("members > 1").drop("members"), f"shared/round={k}")
    shared = spark.read.parquet(f"{scratch.folder}/shared")

    def verified(pairs: DataFrame, name: str) -> DataFrame:
        """The classes x that match one of their partners y."""
        compared = pairs.select(F.explode(F.array("x", "y")).alias("class")).distinct()
        some = scratch.store(sets.select("class", "words").join(compared, "class"), f"sets-{name}")
        both = pairs.join(some.toDF("x", "ours"), "x").join(some.toDF("y", "theirs"), "y")
        common = F.size(F.array_intersect("ours", "theirs"))
        same = both.where((100 + SIMILARITY) * common >= SIMILARITY * (F.size("ours") + F.size("theirs"))).select(F.col("x").alias("class"))
        found = scratch.store(same.distinct(), f"matches-{name}")
        scratch.drop(f"pairs-{name}", f"sets-{name}")
        return found

    def earlier(other: str) -> Column:
        return (F.col(f"{other}.class") < F.col("one.class")) & _may_match("one", other)

    pivots = shared.where(earlier("a")).select("one.class", "a.class").union(shared.where(earlier("b")).select("one.class", "b.class"))
    x, y = marks.alias("x"), marks.alias("y")
    pivots = pivots.toDF("one", "two").distinct().join(x, F.col("one") == F.col("x.class")).join(
        y, (F.col("two") == F.col("y.class")) & _may_equal("x", "y"))
    found = verified(scratch.store(pivots.select(F.col("one").alias("x"), F.col("two").alias("y")), "pairs-pivots"), "pivots")

    for k in range(ROUNDS):
        members = shared.where(F.col("round") == k).select("run", "one.*").join(marks.drop("n"), "class")
        one, two = members.join(found, "class", "left_anti").alias("one"), members.alias("two")
        rest = one.join(two, (F.col("one.run") == F.col("two.run")) & earlier("two") & _may_equal("one", "two"))
        scratch.store(rest.select(F.col("one.class").alias("x"), F.col("two.class").alias("y")).distinct(), f"pairs-rest/round={k}")
    scratch.drop("shared", "marks")
    return found.union(verified(spark.read.parquet(f"{scratch.folder}/pairs-rest").select("x", "y").distinct(), "rest"))


def drop_repeated_lines(docs: DataFrame, folder: str) -> DataFrame:
    """The documents without lines that match an earlier one; all columns stay, and ``removed_lines`` is added.

    ``removed_lines`` holds the numbers of the lines taken out, from 0.  Lines
    with fewer than five words are left alone.  A null text stays null and
    an empty one empty.  Rows that repeat an id and its text count as one
    document and are treated alike; a null id comes before all others.  A column
    of the input that is called ``removed_lines`` is replaced.  ``folder`` takes
    what is read more than once.
    """
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1 << 63)).alias("doc_id"), F.col("text").cast("string")).where(
        "text is not null")
    scratch = Scratch(docs.sparkSession, folder)
    lines = scratch.store(long_lines(texts).withColumn("row", F.monotonically_increasing_id()), "lines")
    # numbered in the order of their first lines
    classes = scratch.store(lines.groupBy("key1", "key2", "n").agg(F.min(F.struct("doc_id", "line", "row")).alias("f")).select(
        "key1", "key2", "n", F.struct("f.doc_id", "f.line").alias("first"), "f.row").orderBy("first").withColumn(
        "class", F.monotonically_increasing_id()), "classes")
    sets = scratch.store(lines.select("row", "words").join(classes.select("row", "class", "n"), "row").select("class", "n", "words"), "sets")
    places = scratch.store(lines.select("doc_id", "text_hash", "line", "key1", "key2", "n"), "places")
    scratch.drop("lines")
    matched = matched_classes(sets, scratch).withColumn("matched", F.lit(True))
    known = classes.join(matched, "class", "left").select("key1", "key2", "n", "first", "matched")
    late = places.join(known, ["key1", "key2", "n"]).where(
        F.col("matched") | (F.struct("doc_id", "line") > F.col("first")))
    removed = scratch.store(late.groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_set("line")).alias("lines")), "removed")
    scratch.drop("places", "sets", "classes", "matches-pivots", "matches-rest")
    columns = [c for c in docs.columns if c != "removed_lines"]
    # each side in one column, so no name of the input can clash
    docs, removed = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("doc")), removed.select(F.struct("*").alias("gone"))
    same = (F.coalesce(F.col("doc.doc_id").cast("long"), F.lit(-1 << 63)) == F.col("gone.doc_id")) & (
        F.xxhash64(F.col("doc.text").cast("string")) == F.col("gone.text_hash"))
    gone, text = F.coalesce("gone.lines", F.array().cast("array<int>")), F.col("doc.text")
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains(F.col("gone.lines"), i)), "\n")
    return docs.join(removed, same, "left").select(
        *[F.when(F.size(gone) == 0, text).otherwise(kept).alias("text") if c == "text" else F.col(f"doc.`{c}`") for c in columns],
        gone.alias("removed_lines"))


def run_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without lines that nearly repeat an earlier one."""
    return drop_repeated_lines(read_table(spark, folder, "documents"), new_work_dir(spark, "line-dedup"))
