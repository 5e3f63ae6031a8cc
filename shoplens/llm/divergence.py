"""How the sources of a language differ in the terms they use.

Terms that at least 30 documents of a language have form its vocabulary.  A
source gives every one of them a smoothed share, in whole parts of a billion,
which depends only on how often the source has the term: the term's level there.
The distance of two sources is the sum of the terms' differences in share.

Levels repeat, so the distances come from joint tables: how many terms have this
level in one source and that level in another.  With one 0/1 column per source
and level, the product of that matrix with its own transpose holds all these
tables.  It is computed in blocks of terms and of columns, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.encoding import text_slices
from shoplens.session import new_work_dir
from shoplens.sources.tables import read_table

#: What isn't part of a term: ASCII characters that are no letters.
NOT_TERM = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
LEAST_DOCUMENTS = 30
SHARES = 1_000_000_000
#: Added to every count, so that a term that a source lacks has a share too.
SMOOTHING = 5
MOST_TERMS = 50
#: Terms in a block of the matrix, about; few terms have few levels, which keeps the products small.
BLOCK_TERMS = 64
#: Columns multiplied at once.
BLOCK_COLUMNS = 2048


def _counted(part: pa.RecordBatch) -> pa.RecordBatch:
    """(lang, source, term, n, docs) of the documents in a batch."""
    texts = pc.replace_substring_regex(pc.ascii_lower(pc.fill_null(part.column("text"), "")), NOT_TERM, " ")
    lists = pc.ascii_split_whitespace(texts)
    terms = lists.flatten().dictionary_encode()
    empty = pc.index_in("", terms.dictionary).as_py()
    code = terms.indices.to_numpy().astype(np.int64)
    doc = pc.list_parent_indices(lists).to_numpy().astype(np.int64)
    if empty is not None:
        doc, code = doc[code != empty], code[code != empty]
    size = max(len(terms.dictionary), 1)
    both, n = np.unique(doc * size + code, return_counts=True)
    groups = pa.StructArray.from_arrays([part.column("lang"), part.column("source")], ["lang", "source"])
    names = pc.binary_join_element_wise(
        pc.binary_length(part.column("lang")).cast(pa.string()), part.column("lang"), part.column("source"), ":").dictionary_encode()
    first = np.unique(names.indices.to_numpy(), return_index=True)[1]
    group = names.indices.to_numpy().astype(np.int64)[both // size]
    cells, at = np.unique(group * size + both % size, return_inverse=True)
    of = groups.take(pa.array(first[cells // size]))
    return pa.RecordBatch.from_arrays([
        of.field("lang"), of.field("source"), terms.dictionary.take(pa.array(cells % size)),
        pa.array(np.bincount(at, n, len(cells)).astype(np.int64)), pa.array(np.bincount(at, minlength=len(cells)))],
        names=["lang", "source", "term", "n", "docs"])


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): how often the documents of a source have a term, and how many have it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", 12_000_000):
                yield _counted(part)

    return docs.select("lang", "source", "text").mapInArrow(
        run, "lang string, source string, term string, n long, docs long").groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(n: Column, total: Column, terms: Column) -> Column:
    """The share of a term with ``n`` of ``total`` occurrences, given a vocabulary of ``terms``; exact for any count."""
    def number(c: Column) -> Column:
        return c.cast("decimal(20,0)")

    return F.call_function("div", number(n + SMOOTHING) * number(F.lit(SHARES)), number(F.greatest(total + SMOOTHING * terms, F.lit(1)))).cast("long") + 1


def _distances(rows: pa.Table) -> pa.Table:
    """(lang, source, item, value) for one block: what its terms add to the distance of each two sources.

    ``rows`` has one row per source without a term, whose share is that of absent
    terms, and one per source and term that it has.
    """
    empty = rows.filter(pc.is_null(rows["term"])).sort_by("source")
    sources = empty["source"].combine_chunks()
    held = rows.filter(pc.is_valid(rows["term"]))
    terms = held["term"].combine_chunks().dictionary_encode()
    shares = np.repeat(empty["share"].to_numpy()[None, :], len(terms.dictionary), 0)
    shares[terms.indices.to_numpy(), pc.index_in(held["source"], sources).to_numpy()] = held["share"].to_numpy()

    levels = [np.unique(column, return_inverse=True) for column in shares.T]
    sizes = np.array([len(level) for level, _ in levels], np.int64)
    price = np.concatenate([level for level, _ in levels])
    owner = np.repeat(np.arange(len(sizes)), sizes)
    column = np.stack([at for _, at in levels], 1) + np.cumsum(sizes) - sizes
    distance = np.zeros((len(sources), len(sources)), np.int64)

    def one_hot(first: int) -> np.ndarray:
        out = np.zeros((len(column), min(BLOCK_COLUMNS, len(price) - first)), np.float32)
        term, source = np.nonzero((column >= first) & (column < first + out.shape[1]))
        out[term, column[term, source] - first] = 1
        return out

    starts = range(0, len(price), BLOCK_COLUMNS)
    for a in starts:
        left = one_hot(a)
        for b in starts:
            joint = left.T @ one_hot(b)
            i, j = np.nonzero(joint)
            cost = np.abs(price[a + i] - price[b + j]) * joint[i, j].astype(np.int64)
            np.add.at(distance, (owner[a + i], owner[b + j]), cost)
    one, other = np.nonzero(~np.eye(len(sources), dtype=bool))
    return pa.table({"lang": pa.repeat(rows["lang"][0], len(one)), "source": sources.take(pa.array(one)),
                     "item": sources.take(pa.array(other)), "value": distance[one, other]})


def source_divergence(docs: DataFrame, folder: str, least_documents: int = LEAST_DOCUMENTS,
                      most_terms: int = MOST_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank) for the sources of every language.

    Part ``pair`` has the distance to each other source of the language, the
    farthest first.  Part ``term`` has the terms whose share in the source is
    above that in the whole language, and by how much, up to ``most_terms`` of them.
    Ties go by the item's bytes.  Null texts, languages and sources are empty
    strings; a source without terms takes part, with a count of zero for all of
    them; in a language without a vocabulary all distances are 0.  An empty table
    gives no rows.  Term counts are written below ``folder``.

    A task gets one block of terms, with at most one row for each of the
    language's sources and each term, however long or many the documents are.
    """
    spark = docs.sparkSession
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    term_counts(docs).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    vocabulary = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n")).where(
        F.col("docs") >= least_documents).drop("docs")
    counts.drop("docs").join(vocabulary, ["lang", "term"]).write.parquet(f"{folder}/kept")
    kept = spark.read.parquet(f"{folder}/kept")

    sources = docs.select("lang", "source").distinct().join(
        kept.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").fillna(0, "total")
    languages = sources.groupBy("lang").agg(F.sum("total").alias("lang_total")).join(
        kept.groupBy("lang").agg(F.countDistinct("term").alias("terms")), "lang", "left").fillna(0, "terms")
    blocks = F.greatest(F.ceil(F.col("terms") / BLOCK_TERMS), F.lit(1))
    sources.join(languages, "lang").withColumn("blocks", blocks.cast("int")).write.parquet(f"{folder}/sources")
    sources = spark.read.parquet(f"{folder}/sources")

    shares = kept.join(sources, ["lang", "source"]).withColumn("share", share(F.col("n"), F.col("total"), F.col("terms")))
    absent = sources.select("lang", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "source",
                            F.lit(None).cast("string").alias("term"), share(F.lit(0), F.col("total"), F.col("terms")).alias("share"))
    pairs = shares.select("lang", F.pmod(F.xxhash64("term"), F.col("blocks")).cast("int").alias("block"), "source", "term",
                          "share").union(absent).groupBy("lang", "block").applyInArrow(
        _distances, "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    over = shares.select("lang", "source", F.col("term").alias("item"), (
        F.col("share") - share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))).alias("value")).where("value > 0")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        return rows.withColumn("rank", F.row_number().over(order)).select(
            "lang", "source", F.lit(part).alias("part"), "item", "value", "rank")

    return ranked(pairs, "pair").union(ranked(over, "term").where(F.col("rank") <= most_terms))


def run_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """The distances between the sources of each language, and the terms that each of them prefers."""
    return source_divergence(read_table(spark, folder, "documents"), new_work_dir(spark, "divergence"))
