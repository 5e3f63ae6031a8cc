"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one integer whose bit ``k`` is set when rule ``k`` fails.  A policy is a
named, versioned set of rules; applying one, comparing two or asking what each
rule costs are then bitwise operations on the ledger, without reading a text
again.  Everything runs as built-in column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.tables import read_table

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[ \t\n\x0B\f\r]+"
SPACE_CHARACTERS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
NOT_SPACE = r"[^ \t\n\x0B\f\r]"
WINDOW = 3


def _count(text: Column, characters: str) -> Column:
    """How many of these characters a text has; plain replacement is much faster here than a pattern."""
    rest = text
    for c in characters:
        rest = F.replace(rest, F.lit(c), F.lit(""))
    return (F.length(text) - F.length(rest)).cast("long")


def words_of(text: Column) -> Column:
    """The words of a text that isn't null, in order."""
    trimmed = F.btrim(text, F.lit(SPACE_CHARACTERS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACES))


def _left(number: Column, bits: Column) -> Column:
    return F.call_function("shiftleft", number, bits)


def _right(number: Column, bits: Column) -> Column:
    return F.call_function("shiftright", number, bits)


def _windows(words: Column, bits: Column) -> Column:
    """One number per window of three words: the upper bits of its hash, then its position in ``bits`` bits."""
    firsts = F.slice(words, 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)))

    def packed(word: Column, i: Column) -> Column:
        hashed = F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2))
        return _left(_right(hashed, bits), bits).bitwiseOR(i.cast("long"))

    return F.transform(firsts, packed)


def _repeated(windows: Column, words: Column, bits: Column) -> Column:
    """Positions of the windows that occur more than once, from the sorted numbers of ``_windows``.

    Equal windows are neighbours there.  Equal hashes are confirmed by the words.
    """
    def place(number: Column) -> Column:
        return number.bitwiseAND(_left(F.lit(1).cast("long"), bits) - 1).cast("int")

    def same(a: Column, b: Column) -> Column:
        hashes = _right(a, bits) == _right(b, bits)
        equal = [F.get(words, place(a) + k) == F.get(words, place(b) + k) for k in range(WINDOW)]
        return F.coalesce(hashes & equal[0] & equal[1] & equal[2], F.lit(False))

    def position(number: Column, k: Column) -> Column:
        twice = same(number, F.get(windows, k + 1)) | same(number, F.get(windows, k - 1))
        return F.when(twice, place(number).cast("long")).otherwise(F.lit(-1).cast("long"))

    return F.filter(F.transform(windows, position), lambda p: p >= 0)


def measure(docs: DataFrame) -> DataFrame:
    """One row of measurements per document, without its text.

    Words are runs without white space.  ``n_repeat_words`` counts the words
    covered by three-word windows found at least twice in the text;
    ``n_dup_lines`` counts lines with a word that equal an earlier line.  A null
    text measures zero everywhere, as an empty one.  Repeated rows give one
    row each; columns besides ``doc_id`` and ``text`` are ignored.
    """
    text = F.col("text")
    split = docs.select("doc_id", F.coalesce(text.cast("string"), F.lit("")).alias("text")).select(
        "doc_id", words_of(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_SPACE)).alias("lines"),
        _count(text, SYMBOLS).alias("n_symbols"), _count(text, "!").alias("n_exclamations"))
    words, bits = F.col("words"), F.col("bits")
    counted = split.withColumn("bits", F.length(F.bin(F.size(words)))).select(
        "doc_id", "words", "bits", F.size("words").cast("long").alias("n_words"),
        F.aggregate(words, F.lit(0), lambda n, w: n + F.length(w)).cast("long").alias("word_chars"),
        "n_symbols", "n_exclamations", F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.sort_array(_windows(words, bits)).alias("windows"))
    found = counted.withColumn("repeated", F.sort_array(_repeated(F.col("windows"), words, bits)))
    found = found.drop("windows", "words", "bits")
    at = F.col("repeated")
    covered = F.transform(at, lambda p, k: F.least(F.coalesce(F.get(at, k + 1) - p, F.lit(WINDOW)), F.lit(WINDOW)))
    return found.withColumn("n_repeat_words", F.aggregate(covered, F.lit(0).cast("long"), lambda a, b: a + b)).drop("repeated")


@dataclass(frozen=True)
class Rule:
    """A named test over the measurements; ``fails`` is SQL and true where a document fails."""
    name: str
    fails: str


#: A rule's bit is its place in this list; add new rules at the end, so that stored ledgers stay readable.
RULES = (
    Rule("few_words", "n_words < 50"),
    Rule("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    Rule("many_symbols", "5 * n_symbols > n_words"),
    Rule("shouting", "2 * n_exclamations > n_words"),
    Rule("repeated_lines", "2 * n_dup_lines > n_lines"),
    Rule("odd_word_length", "word_chars < 2 * n_words or word_chars > 15 * n_words"),
)


@dataclass(frozen=True)
class Policy:
    """A version of the rules that reject a document."""
    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        names = [r.name for r in RULES]
        return sum(1 << names.index(name) for name in self.rules)


BASE = Policy("base", ("few_words", "repeated_words"))
STANDARD = Policy("standard-1", tuple(r.name for r in RULES))


def ledger(docs: DataFrame) -> DataFrame:
    """The measurements of every document and ``failures``, the bits of the rules that it fails."""
    bits = [F.when(F.expr(rule.fails), F.lit(1 << k)).otherwise(F.lit(0)) for k, rule in enumerate(RULES)]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measure(docs).withColumn("failures", failures.cast("long"))


def passes(policy: Policy) -> Column:
    """True for rows of a ledger that fail no rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(policy.mask)) == 0


def ablation(rows: DataFrame, policy: Policy) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that only it rejects.

    Rows are first counted by their failure bits, so what is compared further
    has at most one row per combination of rules.
    """
    mask = F.lit(policy.mask)
    by_bits = rows.groupBy(F.col("failures").bitwiseAND(mask).alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    names = [r.name for r in RULES]
    rules = F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(1 << names.index(n)).cast("long").alias("bit"))
                                for n in policy.rules]))
    each = by_bits.select("bits", "n", rules.alias("r")).select("bits", "n", "r.rule", "r.bit")
    return each.groupBy("rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)).alias("n_only_this"))


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger of all documents, with the verdicts of the base and the standard policy."""
    return ledger(read_table(spark, folder, "documents")).select(
        "*", (~passes(BASE)).alias("base_failed"), passes(STANDARD).alias("kept"))
