"""A quality classifier made of sparse rules over text statistics.

Trees are grown on labelled documents; every path from a root to a node is a
conjunction of thresholds, that is, a readable rule.  A lasso-penalised
logistic regression over the rules keeps few of them.  What remains is
compiled into one column expression, so scoring a corpus is a projection.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.rules import SPACE_CHARACTERS, _count, words_of
from shoplens.sources.tables import read_table

#: At most so many labelled documents are learned from, chosen by a hash of their ids.
LABELLED_ROWS = 20_000
FOLDS = 5
THRESHOLD = 0.3
TREES, DEPTH, PENALTY = 20, 3, 0.0002


def statistics(docs: DataFrame, *keep: str) -> tuple[DataFrame, list[str]]:
    """The statistics of every text beside the columns in ``keep``, and their names; a null text counts as empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    cut = docs.select(*keep, text.alias("text")).select("*", words_of(F.col("text")).alias("words"))
    text, n = F.col("text"), F.greatest(F.size("words"), F.lit(1))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE_CHARACTERS)) != "")
    each = {
        "n_words": F.size("words"),
        "distinct_words": F.size(F.array_distinct("words")) / n,
        "characters": F.length(text) / n,
        "symbols": _count(text, "#*%$&") / n,
        "bars": _count(text, "|<>{}") / n,
        "exclamations": _count(text, "!") / n,
        "stops": _count(text, ".,") / n,
        "digits": _count(text, "0123456789") / n,
        "distinct_lines": F.size(F.array_distinct(lines)) / F.greatest(F.size(lines), F.lit(1)),
    }
    return cut.select(*keep, *[c.cast("double").alias(name) for name, c in each.items()]), list(each)


@dataclass(frozen=True)
class PathRule:
    """A conjunction of (statistic, whether above, threshold) and its weight."""
    tests: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0

    def column(self) -> Column:
        out = F.lit(True)
        for name, above, threshold in self.tests:
            out = out & ((F.col(name) > threshold) if above else (F.col(name) <= threshold))
        return out.cast("double")


@dataclass(frozen=True)
class RuleModel:
    intercept: float
    rules: tuple[PathRule, ...]

    def column(self) -> Column:
        """The probability of label 1, from the statistics."""
        total = F.lit(self.intercept)
        for rule in self.rules:
            total = total + rule.column() * F.lit(rule.weight)
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


def _paths(node, names: list[str], tests: tuple = ()) -> list[tuple]:
    """The tests on the way to every node below this one."""
    out = [tests] if tests else []
    if node.subtreeDepth():
        name, threshold = names[node.split().featureIndex()], node.split().threshold()
        out += _paths(node.leftChild(), names, (*tests, (name, False, threshold)))
        out += _paths(node.rightChild(), names, (*tests, (name, True, threshold)))
    return out


def fit(labelled: DataFrame, names: list[str], label: str = "label") -> RuleModel:
    """Learn from rows with the statistics ``names`` and a 0/1 label; nulls in the label are left out.

    Without rows the model gives 0.5 everywhere, with one label only that label's
    smoothed share.
    """
    rows = labelled.where(F.col(label).isin(0, 1)).select(F.col(label).cast("double").alias("label"), *names)
    rows = rows.withColumn("features", array_to_vector(F.array(*names))).cache()
    n, ones = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    share = (ones + 1) / (n + 2)
    if ones in (0, n):
        rows.unpersist()
        import math
        return RuleModel(math.log(share / (1 - share)), ())
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1, featureSubsetStrategy="sqrt").fit(rows)
    paths = sorted({tuple(sorted(set(p))) for tree in forest.trees for p in _paths(tree._call_java("rootNode"), names)})
    rules = [PathRule(p) for p in paths]
    marked = rows.select("label", array_to_vector(F.array(*[r.column() for r in rules])).alias("features"))
    model = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, maxIter=100, standardization=False).fit(marked)
    rows.unpersist()
    return RuleModel(model.intercept, tuple(
        PathRule(r.tests, float(w)) for r, w in zip(rules, model.coefficients.toArray()) if abs(w) > 1e-9))


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == 0, F.lit(False))


def learn_quality(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> RuleModel:
    """Fit on at most ``rows`` labelled documents outside the held-out part."""
    chosen = labels.where(~held_out(F.col("doc_id")) & F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
    chosen = chosen.select("doc_id", F.col("quality").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    # at most ``rows`` pairs of numbers, so they are sent to every task instead of moving the texts
    table, names = statistics(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "doc_id", "label")
    return fit(table, names)


def score(docs: DataFrame, model: RuleModel) -> DataFrame:
    """Per document: the probability of good quality and whether it reaches the threshold.

    A null text is scored as an empty one.  Repeated rows get a row each.
    """
    table, _ = statistics(docs, "doc_id")
    return table.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.column().alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))


def run_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """All documents scored by a rule model that learns from the quality labels."""
    docs = read_table(spark, folder, "documents")
    return score(docs, learn_quality(docs, read_table(spark, folder, "labels")))
