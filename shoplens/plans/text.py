"""Word counts and an inverted index over documents.

Words are what lies between single spaces on each line of a document's text;
case, punctuation and Unicode are kept, and empty tokens are dropped.  Counting
is a hash aggregate with map-side partial counts, so frequent words cost one
partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.tables import read_table

# line breaks end a line; a space separates words within a line
TOKEN_SEPARATORS = r"\r\n|\r|\n| "


def words(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per word occurrence, with its document id."""
    return (docs.select("doc_id", F.explode(F.split(F.col(text), TOKEN_SEPARATORS)).alias("word"))
            .where(F.col("word") != ""))


def word_count(docs: DataFrame) -> DataFrame:
    return words(docs).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def postings(docs: DataFrame) -> DataFrame:
    """The index in long form: one ``(word, doc_id, count)`` row per word and document.

    This is the form to store and query at scale; ``inverted_index`` folds it
    into one list per word.
    """
    return words(docs).groupBy("word", "doc_id").agg(F.count(F.lit(1)).alias("count"))


def inverted_index(docs: DataFrame) -> DataFrame:
    """Per word, its ``(doc_id, count)`` postings sorted by document, and their number."""
    lists = postings(docs).groupBy("word").agg(
        F.sort_array(F.collect_list(F.struct("doc_id", "count"))).alias("postings"))
    return lists.select("word", F.size("postings").cast("long").alias("docs"), "postings")


def run_word_count(spark: SparkSession, folder: str) -> DataFrame:
    return word_count(read_table(spark, folder, "documents"))


def run_inverted_index(spark: SparkSession, folder: str) -> DataFrame:
    return inverted_index(read_table(spark, folder, "documents"))


_WORDS = """
  SELECT doc_id, unnest(regexp_split_to_array(text, '\\r\\n|\\r|\\n| ')) AS word FROM documents
"""

WORD_COUNT_SQL = f"SELECT word, count(*) AS count FROM ({_WORDS}) WHERE word <> '' GROUP BY 1"

INVERTED_INDEX_SQL = f"""
WITH p AS (SELECT word, doc_id, count(*) AS c FROM ({_WORDS}) WHERE word <> '' GROUP BY 1, 2)
SELECT word, count(*) AS docs,
       list({{'doc_id': doc_id, 'count': c}} ORDER BY doc_id) AS postings
FROM p GROUP BY 1
"""
