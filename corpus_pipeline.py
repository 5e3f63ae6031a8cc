"""Preparing a corpus for training: rules, repeated lines, near duplicates, benchmark passages, packing.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is
written before the next stage reads it.  All but the last return the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.decontamination import contamination
from shoplens.llm.encoding import default_tokenizer
from shoplens.llm.lines import drop_repeated_lines
from shoplens.llm.packing import pack
from shoplens.llm.rules import STANDARD, ledger, passes
from shoplens.llm.similarity import near_duplicates
from shoplens.session import new_work_dir, store_rows
from shoplens.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows whose id is among ``kept``; ids identify documents, so a row with a null id has no place in a corpus."""
    return docs.join(kept.select("doc_id").distinct(), "doc_id", "left_semi").select(*COLUMNS)


def keep_by_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the standard policy accepts, judged from the stored ledger."""
    judged = store_rows(ledger(docs), f"{new_work_dir(spark, 'pipeline-rules')}/ledger")
    return _only(docs, judged.where(passes(STANDARD)))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without lines that nearly repeat an earlier one; a document of which no word is left goes."""
    rest = drop_repeated_lines(docs, new_work_dir(spark, "pipeline-lines"))
    return rest.where((F.size("removed_lines") == 0) | F.col("text").rlike(r"\S")).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the least id of every group of near duplicates."""
    return _only(docs, near_duplicates(docs, new_work_dir(spark, "pipeline-groups")).where("doc_id = component_id"))


def remove_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a noticeable share of benchmark passages."""
    judged = contamination(docs, read_table(spark, folder, "benchmark"), new_work_dir(spark, "pipeline-benchmark"))
    return _only(docs, judged.where(~F.col("contaminated")))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The ids of all texts in sequences of 4096."""
    return pack(docs, default_tokenizer())


STAGES = [
    ("quality rules", keep_by_rules),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", remove_contaminated),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder; each result is written and read again."""
    out = new_work_dir(spark, "corpus-pipeline")
    docs = read_table(spark, folder, "documents")
    for k, (_, stage) in enumerate(STAGES):
        docs = store_rows(stage(spark, docs, folder), f"{out}/{k}")
    return docs
