"""Packing documents into fixed-length training sequences by bounded-space best fit."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.encoding import default_tokenizer, encoder, id_column, text_slices
from shoplens.sources.tables import read_table

SEQUENCE_LENGTH = 4096
OPEN_SEQUENCES = 1024
PACKED = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"


class BestFit:
    """Places pieces as they come into the open sequence that they fill best.

    A bitset has bit ``f`` set while an open sequence has ``f`` free places; the
    lowest set bit at or above a piece's length is its best fit.  At most
    ``open_limit`` sequences are open.  If no open one fits and the limit is
    reached, the fullest closes.
    """

    def __init__(self, capacity: int = SEQUENCE_LENGTH, open_limit: int = OPEN_SEQUENCES, first_id: int = 0):
        self.capacity, self.open_limit, self.next_id = capacity, open_limit, first_id
        self.free = 0
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.n_open = 0

    def _take(self, free: int) -> int:
        found = self.by_free[free].pop()
        if not self.by_free[free]:
            self.free &= ~(1 << free)
        self.n_open -= 1
        return found

    def place(self, length: int) -> tuple[int, int]:
        """The sequence of a piece and its offset there."""
        fits = self.free >> length
        if fits:
            free = length + (fits & -fits).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.capacity, self.next_id
            self.next_id += 1
        left = free - length
        if left:
            if self.n_open == self.open_limit:
                fullest = (self.free & -self.free).bit_length() - 1
                if fullest > left:
                    return sequence, self.capacity - free
                self._take(fullest)
            self.by_free[left].append(sequence)
            self.free |= 1 << left
            self.n_open += 1
        return sequence, self.capacity - free


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_LENGTH,
         open_limit: int = OPEN_SEQUENCES) -> DataFrame:
    """One row per piece of a document, with its ids and its place in a training sequence.

    Texts are encoded whole and end with the end id; a null text is empty and
    gives the end id alone.  Documents longer than ``capacity`` are cut into
    pieces of that length, the last one shorter; others are never cut.  Every
    row of the input is packed, repeated rows and null ids too; other columns
    are ignored; an empty table gives no rows.

    Each task packs its own share, so nothing is shuffled; at most the last
    open sequences of a task stay unfilled.  ``sequence_id`` is unique over
    all tasks.  The result depends on the order of rows: give a table that is
    read from files, not the output of a shuffle, if it is to be repeatable.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        tokens = encoder(tokenizer_path)
        bins = BestFit(capacity, open_limit, TaskContext.get().partitionId() << 36)
        for batch in batches:
            for part in text_slices(batch, "text"):
                ids, bounds = tokens.encode(part.column("text"))
                pieces = -(-np.diff(bounds) // capacity)
                doc = np.repeat(np.arange(len(pieces)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                cuts = np.append(bounds[doc] + start, bounds[-1])
                length = np.diff(cuts)
                places = np.array([bins.place(n) for n in length.tolist()], np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id").take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(start),
                    pa.array(length), id_column(ids, cuts), pa.array(places[:, 0]), pa.array(places[:, 1]),
                ], names=["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PACKED)


def run_packed_sequences(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4096 ids, each piece with a checksum of its ids."""
    packed = pack(read_table(spark, folder, "documents"), tokenizer_path or default_tokenizer())
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
