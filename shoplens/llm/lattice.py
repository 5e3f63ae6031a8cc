"""Likelihood of texts under a lattice of subword segmentations.

A word's probability is the sum over all its segmentations into pieces of an
existing vocabulary, found by a forward recursion in log space; the word as a
whole, with the weight that the training documents give it, is one more
segmentation.  The vocabulary's scores are the first weights of the pieces;
expectation maximisation over the words of the training documents adapts them.

Documents are taken in bundles.  A bundle is reduced to its distinct words and,
per document, their codes and counts, so that the words of the whole corpus
meet in one join with few rows, and then return to their bundle.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from copy import copy

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.encoding import text_slices
from shoplens.session import new_work_dir
from shoplens.sources.tables import read_table

FOLDS = 10
#: Stands for a document's end among the words; no word holds white space.
END = "\n"
#: Bytes of text in a bundle.
BUNDLE_BYTES = 24_000_000
#: Added to the count of every token, and to the expected count of every piece.
SMOOTHING, PIECE_SMOOTHING = 0.1, 0.01
#: Passes of expectation maximisation.
PASSES = 2
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
WORD_START = "▁"


class Pieces:
    """The pieces of a vocabulary with their log weights, looked up for many words at once."""

    def __init__(self, texts: list[str], log_weights: np.ndarray, byte_weight: float):
        self.log_weights = log_weights
        self.longest = max(map(len, texts))
        self.byte_weight = byte_weight
        keys = np.array([self._key(t) for t in texts], np.uint64)
        bits = 20
        self.shift = np.uint64(64 - bits)
        # open addressing with a few steps, so that a lookup is two or three array reads
        self.slots = np.full((1 << bits) + 64, -1, np.int32)
        self.keys = keys
        self.steps = 1
        for i, slot in enumerate((keys >> self.shift).tolist()):
            step = 0
            while self.slots[slot + step] >= 0:
                step += 1
            self.slots[slot + step] = i
            self.steps = max(self.steps, step + 1)

    def weighted(self, log_weights: np.ndarray, byte_weight: float) -> Pieces:
        """The same pieces with other weights."""
        other = copy(self)
        other.log_weights, other.byte_weight = log_weights, byte_weight
        return other

    @staticmethod
    def _key(text: str) -> int:
        key = np.uint64(1)
        with np.errstate(over="ignore"):
            for c in text:
                key = (key ^ np.uint64(ord(c))) * MULTIPLIER
                key ^= key >> np.uint64(31)
        return key

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each piece, or -1."""
        out = np.full(keys.shape, -1, np.int32)
        slot = (keys >> self.shift).astype(np.int64)
        for step in range(self.steps):
            at = self.slots[slot + step]
            np.copyto(out, at, where=(at >= 0) & (self.keys[at] == keys))
        return out

    def edges(self, codes: np.ndarray) -> list[np.ndarray]:
        """For words of one length, a row of code points each: per piece length, the piece from each place on, or -1."""
        n, length = codes.shape
        key, out = np.full((n, length), 1, np.uint64), []
        for size in range(1, min(self.longest, length) + 1):
            key = (key[:, :length - size + 1] ^ codes[:, size - 1:]) * MULTIPLIER
            key ^= key >> np.uint64(31)
            out.append(self.find(key))
        return out

    def _weights(self, edges: list[np.ndarray], codes: np.ndarray) -> list[np.ndarray]:
        out = [np.where(e >= 0, self.log_weights[e], -np.inf) for e in edges]
        width = 1 + (codes > 0x7F).astype(np.int64) + (codes > 0x7FF) + (codes > 0xFFFF)
        out[0] = np.where(edges[0] >= 0, out[0], width * self.byte_weight)  # a character without a piece is spelt in bytes
        return out

    @staticmethod
    def _sum(terms: list[np.ndarray]) -> np.ndarray:
        terms = np.stack(terms)
        top = terms.max(axis=0)
        safe = np.where(np.isfinite(top), top, 0)
        with np.errstate(divide="ignore"):
            return safe + np.log(np.exp(terms - safe).sum(axis=0))

    def forward(self, weights: list[np.ndarray], n: int, length: int) -> list[np.ndarray]:
        """Log probability of each word's first characters, over all segmentations."""
        alpha = [np.zeros(n)]
        for end in range(1, length + 1):
            alpha.append(self._sum([alpha[end - s] + weights[s - 1][:, end - s] for s in range(1, min(len(weights), end) + 1)]))
        return alpha

    def log_probability(self, words: pa.Array) -> np.ndarray:
        """Natural log of the summed weight of all segmentations of each word."""
        out = np.empty(len(words))
        for rows, codes in _by_length(words):
            out[rows] = self.forward(self._weights(self.edges(codes), codes), *codes.shape)[-1]
        return out

    def expected(self, words: pa.Array) -> np.ndarray:
        """How often each piece is expected in segmentations of the words; the last number is for bytes."""
        out = np.zeros(len(self.log_weights) + 1)
        for _, codes in _by_length(words):
            n, length = codes.shape
            edges = self.edges(codes)
            weights = self._weights(edges, codes)
            alpha = self.forward(weights, n, length)
            beta = [np.zeros(n)]
            for start in range(length - 1, -1, -1):
                beta.append(self._sum([weights[s - 1][:, start] + beta[length - start - s]
                                       for s in range(1, min(len(weights), length - start) + 1)]))
            for s, (edge, weight) in enumerate(zip(edges, weights), 1):
                for start in range(length - s + 1):
                    share = np.exp(alpha[start] + weight[:, start] + beta[length - start - s] - alpha[length])
                    out += np.bincount(np.where(edge[:, start] >= 0, edge[:, start], len(self.log_weights)), share, len(out))
        return out


def _by_length(words: pa.Array, most: int = 4_000_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of words with one length and their code points, each word with the sign of a word's start before it."""
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    order = np.argsort(lengths, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        length = int(lengths[rows[0]]) if len(rows) else 0
        step = max(1, most // (16 * (length + 1)))
        for at in range(0, len(rows), step):
            some = rows[at:at + step]
            text = "".join(words.take(pa.array(some)).to_pylist())
            codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(some), length)
            yield some, np.concatenate((np.full((len(some), 1), ord(WORD_START)), codes), axis=1).astype(np.uint64)


def read_pieces(model_file: str) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The pieces of a sentencepiece file, their log weights, and whether a piece stands for a byte.

    Scores of a merge vocabulary are negative ranks, which are turned into
    weights that fall with the rank; other scores are log weights already.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    kept = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    scores = np.array([model.get_score(i) for i in kept])
    ranks = scores.min() < -1000
    weights = -np.log(10 - scores) if ranks else scores
    return [model.id_to_piece(i) for i in kept], weights - np.log(np.exp(weights).sum()), np.array([model.is_byte(i) for i in kept])


def default_vocabulary() -> str:
    """The piece vocabulary below the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def held_out(doc_id: Column) -> Column:
    """Documents that are scored but not learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == 0, F.lit(False))


BUNDLED = ("bundle long, code int, word string, n_train long, "
           "doc_id long, held_out boolean, codes array<int>, counts array<int>")


def bundle_words(docs: DataFrame) -> DataFrame:
    """Two kinds of rows: a bundle's distinct words with their training counts, and its documents as codes and counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        bundle, held, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for part in text_slices(batch, "text"):
                held.append(part)
                size += part.column("text").nbytes
                if size >= BUNDLE_BYTES:
                    yield from _bundle(bundle, held)
                    bundle, held, size = bundle + 1, [], 0
        if held:
            yield from _bundle(bundle, held)

    return docs.select(F.col("doc_id").cast("long"), held_out(F.col("doc_id")).alias("held_out"),
                       F.col("text").cast("string")).mapInArrow(run, BUNDLED)


def _bundle(bundle: int, parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    coded, rows = [], []
    for part in parts:
        text = pc.ascii_lower(pc.fill_null(part.column("text"), ""))
        lists = pc.ascii_split_whitespace(text)
        words, sizes = lists.flatten(), np.diff(lists.offsets.to_numpy())
        real = pc.not_equal(words, "")
        row = np.repeat(np.arange(len(sizes)), sizes)[real.to_numpy(zero_copy_only=False)]
        coded.append(words.filter(real).dictionary_encode())
        rows.append(row)
    coded = pa.chunked_array(coded, type=pa.dictionary(pa.int32(), pa.string())).unify_dictionaries()
    words = coded.chunk(0).dictionary if coded.num_chunks else pa.array([], pa.string())
    for chunk in coded.chunks:  # after unifying, the last chunk may have the longest dictionary
        words = chunk.dictionary if len(chunk.dictionary) > len(words) else words
    end = len(words)
    words = pa.concat_arrays([words, pa.array([END])])
    n_train = np.zeros(end + 1, np.int64)
    for part, chunk, row in zip(parts, coded.chunks, rows):
        n = part.num_rows
        train = ~part.column("held_out").to_numpy(zero_copy_only=False)
        code = np.concatenate((chunk.indices.to_numpy(), np.full(n, end)))
        row = np.concatenate((row, np.arange(n)))
        n_train += np.bincount(code[train[row]], minlength=end + 1)
        pair, counts = np.unique(row * np.int64(end + 1) + code, return_counts=True)
        bounds = pa.array(np.searchsorted(pair, np.arange(n + 1) * np.int64(end + 1)).astype(np.int32))
        lists = [pa.ListArray.from_arrays(bounds, pa.array(x.astype(np.int32))) for x in (pair % (end + 1), counts)]
        yield _rows(n, bundle=pa.array(np.full(n, bundle)), doc_id=part.column("doc_id"), held_out=part.column("held_out"),
                    codes=lists[0], counts=lists[1])
    for at in range(0, end + 1, 100_000):
        some = words.slice(at, 100_000)
        yield _rows(len(some), bundle=pa.array(np.full(len(some), bundle)), word=some,
                    code=pa.array(np.arange(at, at + len(some), dtype=np.int32)), n_train=pa.array(n_train[at:at + len(some)]))


def _rows(n: int, **columns: pa.Array) -> pa.RecordBatch:
    ints = pa.list_(pa.int32())
    kinds = {"bundle": pa.int64(), "code": pa.int32(), "word": pa.string(), "n_train": pa.int64(), "doc_id": pa.int64(),
             "held_out": pa.bool_(), "codes": ints, "counts": ints}
    return pa.RecordBatch.from_arrays([columns.get(k, pa.nulls(n, t)) for k, t in kinds.items()], names=list(kinds))


def adapt_pieces(words: DataFrame, model_file: str, passes: int = PASSES) -> Pieces:
    """Weights of the pieces after some passes over the distinct training words.

    Each word counts once, whatever its frequency: pieces serve words that the
    training documents lack, and those resemble rare words.  Tasks send sums
    with one number per piece.
    """
    texts, weights, is_byte = read_pieces(model_file)
    pieces = Pieces(texts, weights, float(weights[is_byte].mean()) if is_byte.any() else float(weights.min()))
    known = words.where((F.col("n_train") > 0) & (F.col("word") != END)).select("word")
    for _ in range(passes):
        sums = known.mapInArrow(_expected(pieces), "piece long, expected double").groupBy("piece").agg(
            F.sum("expected").alias("n")).toArrow()
        expected = np.zeros(len(texts) + 1)
        expected[sums["piece"].to_numpy()] = sums["n"].to_numpy()
        expected += PIECE_SMOOTHING
        expected[:-1][is_byte] = 0
        logs = np.full(len(texts), -np.inf)
        logs[~is_byte] = np.log(expected[:-1][~is_byte] / expected.sum())
        pieces = pieces.weighted(logs, float(np.log(expected[-1] / expected.sum() / 256)))
    return pieces


def _expected(pieces: Pieces):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(pieces.log_weights) + 1)
        for batch in batches:
            total += pieces.expected(batch.column("word"))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["piece", "expected"])

    return run


def score_documents(docs: DataFrame, folder: str, model_file: str) -> DataFrame:
    """Per document: its log10 probability by the lattice and by smoothed word counts.

    Tokens are the lower-case words and one end per document, so a null or
    empty text has one token.  ``held_out`` documents are not learned from.
    A known word's probability is mixed from its share of the training tokens
    and its lattice probability; the share of tokens seen once says how likely
    a new word is.  Repeated rows are scored, and learned from, one by one; a
    null id is learned from.  Without training documents all weight is on the
    lattice.  ``folder`` takes the bundles and the words, which are read twice.
    """
    spark = docs.sparkSession
    bundle_words(docs).write.parquet(f"{folder}/bundles")
    in_bundle = spark.read.parquet(f"{folder}/bundles").where("word is not null").select("bundle", "code", "word", "n_train")
    in_bundle.groupBy("word").agg(F.sum("n_train").alias("n_train")).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    total, distinct, once, ends = words.agg(
        F.coalesce(F.sum("n_train"), F.lit(0)), F.count_if(F.col("n_train") > 0), F.count_if(F.col("n_train") == 1),
        F.coalesce(F.sum(F.when(F.col("word") == END, F.col("n_train"))), F.lit(0))).first()
    pieces = adapt_pieces(words, model_file)
    new = (once + 1) / (total + 2)  # the chance that the next token is a word not seen before
    end_share = (ends + 1) / (total + 2)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word, n = batch.column("word"), batch.column("n_train").to_numpy()
            lattice = pieces.log_probability(word) + np.log(new)
            seen = np.log(np.maximum((1 - new) * n / max(total, 1), 1e-300))
            p = np.where(n > 0, np.logaddexp(lattice, seen), lattice)
            is_end = pc.equal(word, END).to_numpy(zero_copy_only=False)
            p = np.where(is_end, np.log(end_share), p)
            base = np.log10((n + SMOOTHING) / (total + SMOOTHING * (distinct + 1)))
            yield pa.RecordBatch.from_arrays([word, pa.array(n > 0), pa.array(p / np.log(10)), pa.array(base)],
                                             names=["word", "known", "score", "base"])

    weighed = words.mapInArrow(weigh, "word string, known boolean, score double, base double")
    back = in_bundle.select("bundle", "code", "word").join(weighed, "word").select("bundle", "code", "known", "score", "base")
    texts = spark.read.parquet(f"{folder}/bundles").where("codes is not null").select("bundle", "doc_id", "held_out", "codes", "counts")

    def add(texts: pa.Table, scores: pa.Table) -> pa.Table:
        code = scores["code"].to_numpy()
        by_code = np.zeros((len(code), 3))
        for k, name in enumerate(("known", "score", "base")):
            by_code[code, k] = scores[name].to_numpy().astype(float)
        codes, counts = texts["codes"].combine_chunks(), texts["counts"].combine_chunks()
        n = counts.flatten().to_numpy()
        ends = codes.offsets.to_numpy() - codes.offsets[0].as_py()
        at = codes.flatten().to_numpy()
        sums = [np.add.reduceat(n * column[at], ends[:-1]) for column in by_code.T]
        return pa.table({"doc_id": texts["doc_id"], "held_out": texts["held_out"], "n_tokens": np.add.reduceat(n.astype(np.int64), ends[:-1]),
                         "n_known": np.rint(sums[0]).astype(np.int64), "base_score": sums[2], "score": sums[1]})

    scored = texts.groupBy("bundle").cogroup(back.groupBy("bundle")).applyInArrow(
        add, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.withColumn("train_tokens", F.lit(int(total)).cast("long"))


def run_text_likelihood(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """All documents scored by a lattice of the piece vocabulary, adapted to nine tenths of them."""
    return score_documents(read_table(spark, folder, "documents"), new_work_dir(spark, "text-likelihood"),
                           model_file or default_vocabulary())
