"""Packing documents into training sequences by first-fit decreasing, in random groups of documents.

Documents are dealt at random over the tasks, and every task cuts what it gets
into groups of bounded size.  A group is packed on its own: its longest documents
first, each into the first sequence with room for it.  Whole sequences need
no padding, and neither do those whose length is a power of two, so the few
sequences that stay open at the end give their documents to the gaps of the
others, and the last ones get powers of two as lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.byte_encoding import byte_encoder, default_tokenizer
from shoplens.llm.encoding import id_column, text_slices
from shoplens.sources.tables import read_table

SEQUENCE_LENGTH = 2048
#: A group is complete once its documents have this many ids together: about 2,000 sequences.
GROUP_IDS = 4_000_000
ENCODED = "place long, doc_id long, ids binary"
PACKED = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class FirstFit:
    """Sequences in the order they were begun, as the leaves of a tournament tree.

    Every node holds the most free places of a sequence below it, so the
    first sequence with enough of them is found by one walk from the root.
    """

    def __init__(self, capacity: int, most: int):
        self.capacity = capacity
        self.leaves = 1 << max(most - 1, 0).bit_length()
        self.free = [capacity] * (2 * self.leaves)

    def place(self, length: int) -> tuple[int, int]:
        """The sequence of a piece and its offset there."""
        free, node = self.free, 1
        while node < self.leaves:
            node *= 2
            if free[node] < length:
                node += 1
        found, offset = node - self.leaves, self.capacity - free[node]
        free[node] -= length
        while node > 1:
            node //= 2
            most = max(free[2 * node], free[2 * node + 1])
            if free[node] == most:
                break
            free[node] = most
        return found, offset


def _pour(lengths: np.ndarray, gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut pieces so that, one after another, they fill gaps of the same total length.

    Returns for each part its piece, its start there, its gap and its offset there.
    """
    piece_ends, gap_ends = np.cumsum(lengths), np.cumsum(gaps)
    starts = np.unique(np.concatenate(([0], piece_ends, gap_ends)))[:-1]
    piece, gap = np.searchsorted(piece_ends, starts, "right"), np.searchsorted(gap_ends, starts, "right")
    return piece, starts - (piece_ends - lengths)[piece], gap, starts - (gap_ends - gaps)[gap]


def pack_lengths(lengths: np.ndarray, capacity: int = SEQUENCE_LENGTH) -> np.ndarray:
    """Pack documents of these lengths: rows of document, start, length, sequence and offset.

    Of documents longer than ``capacity`` whole sequences are cut off first;
    the rest is placed by first-fit decreasing.  The fullest sequences are
    kept, as many as the ids can fill.  What the others hold is poured into the
    gaps, and what is left into sequences whose lengths are powers of two.
    """
    whole, rest = lengths // capacity, lengths % capacity
    doc = np.repeat(np.arange(len(lengths)), whole)
    start = capacity * (np.arange(len(doc)) - np.repeat(np.cumsum(whole) - whole, whole))
    full = np.stack([doc, start, np.full(len(doc), capacity), np.arange(len(doc)), np.zeros(len(doc), np.int64)], 1)

    order = np.argsort(-rest, kind="stable")
    order = order[rest[order] > 0]
    if not len(order):
        return full
    # Two sequences in a row are never both half empty, which bounds their number.
    sequences = FirstFit(capacity, min(len(order), 2 * int(rest.sum()) // capacity + 2))
    places = np.array([sequences.place(n) for n in rest[order].tolist()], np.int64).reshape(-1, 2)
    used = np.bincount(places[:, 0], rest[order]).astype(np.int64)
    total = int(used.sum())
    by_use = np.argsort(-used, kind="stable")
    kept = by_use[:total // capacity]
    stays = np.isin(places[:, 0], kept)
    placed = np.stack([order, (whole * capacity)[order], rest[order], places[:, 0], places[:, 1]], 1)
    tail = np.array([1 << k for k in range(capacity.bit_length(), -1, -1) if total % capacity >> k & 1], np.int64)
    gaps = np.concatenate((capacity - used[kept], tail))
    target = np.concatenate((kept, len(used) + np.arange(len(tail))))
    filled = np.concatenate((used[kept], np.zeros(len(tail), np.int64)))
    open_gaps = gaps > 0
    gaps, target, filled = gaps[open_gaps], target[open_gaps], filled[open_gaps]
    moved = placed[~stays]
    if len(moved):
        piece, at, gap, offset = _pour(moved[:, 2], gaps)
        length = np.diff(np.append(np.cumsum(moved[:, 2])[piece] - moved[piece, 2] + at, moved[:, 2].sum()))
        moved = np.stack([moved[piece, 0], moved[piece, 1] + at, length, target[gap], filled[gap] + offset], 1)
    placed = np.concatenate((placed[stays], moved))
    placed[:, 3] += len(full)
    return np.concatenate((full, placed))


def _encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """(place, doc_id, ids): the 16-bit ids of each text, with a random number that deals documents over groups.

    The numbers depend only on a row's place in its input partition, so a task that runs again gives the same rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        tokens, random = byte_encoder(tokenizer_path), np.random.default_rng(TaskContext.get().partitionId())
        for batch in batches:
            for part in text_slices(batch, "text"):
                ids, bounds = tokens.encode(part.column("text"))
                if len(ids) and ids.max() > 0xFFFF:
                    raise ValueError("this tokenizer has ids over 65535")
                yield pa.RecordBatch.from_arrays([
                    pa.array(random.integers(-1 << 63, 1 << 63, part.num_rows, np.int64)), part.column("doc_id"),
                    id_column(ids.astype(np.uint16), bounds)], names=["place", "doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, ENCODED)


def _groups(batches: Iterator[pa.RecordBatch], group_ids: int) -> Iterator[pa.Table]:
    """The rows in order, in groups that end with the row that gives them ``group_ids`` ids."""
    held, size = [], 0
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column("ids")).to_numpy(zero_copy_only=False).astype(np.int64) // 2)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            end = int(np.searchsorted(ends, before + group_ids - size)) + 1
            held.append(batch.slice(at, end - at))
            if end > batch.num_rows:
                size += int(ends[-1] - before)
                break
            yield pa.Table.from_batches(held)
            held, size, at = [], 0, end
    if held:
        yield pa.Table.from_batches(held)


def pack_groups(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_LENGTH,
                group_ids: int = GROUP_IDS) -> DataFrame:
    """One row per piece of a document, with its ids and its place in a training sequence.

    Texts are encoded whole and end with the end id; a null text is empty and
    gives the end id alone.  ``doc_tokens`` counts all ids of the document.
    Every sequence is full or has a power of two as its length, so none needs
    padding.  Every row of the input is packed, repeated rows and null ids too;
    other columns are ignored; an empty table gives no rows.

    The documents are shuffled once, as 16-bit ids; a task holds one group at a time.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        next_id = TaskContext.get().partitionId() << 36
        for group in _groups(batches, group_ids):
            column = group.column("ids").cast(pa.large_binary()).combine_chunks()
            bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1] // 2
            ids, lengths = np.frombuffer(column.buffers()[2], np.uint16), np.diff(bounds)
            doc, start, length, sequence, offset = pack_lengths(lengths, capacity).T
            first = bounds[doc] + start
            ends = np.cumsum(length)
            source = np.repeat(first - ends + length, length) + np.arange(ends[-1])
            out = pa.Table.from_arrays([
                group.column("doc_id").take(pa.array(doc)), pa.array(start), pa.array(length),
                id_column(ids[source].astype(np.uint32), np.append(0, ends)), pa.array(lengths[doc]),
                pa.array(next_id + sequence), pa.array(offset)],
                names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            next_id += int(sequence.max()) + 1
            yield from out.combine_chunks().to_batches(max_chunksize=10_000)

    return _encode(docs, tokenizer_path).repartition("place").sortWithinPartitions("place", "doc_id").mapInArrow(run, PACKED)


def run_grouped_packing(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 ids, each piece with a checksum of its ids."""
    packed = pack_groups(read_table(spark, folder, "documents"), tokenizer_path or default_tokenizer())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
