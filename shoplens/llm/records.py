"""Token ids of documents as framed binary records with a separate offset index.

A record file is a row of frames.  A frame is the payload's length (8 bytes,
little-endian), a masked checksum of those 8 bytes (4 bytes), the payload, and
a masked checksum of the payload (4 bytes).  The payload holds a document's
ids, 2 bytes each if the vocabulary allows, else 4.  Masking (rotate by 15 bits
and add a constant) keeps checksums of data that itself holds checksums apart.
The index is a Parquet table with one row per record, so that a training job
can shuffle or select rows of the index and read only their frames.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.encoding import default_tokenizer, encoder, id_column, text_slices
from shoplens.session import new_work_dir
from shoplens.sources.tables import read_table

MASK_DELTA = 0xA282EAD8
FRAME_BYTES = 16
#: Neighbouring frames are read together up to this size.
READ_BYTES = 8_000_000
#: Record bytes that one reading task takes.
TASK_BYTES = 32_000_000
INDEX = ("doc_id long, file string, shard int, offset long, payload_bytes long, id_bytes int, "
         "n_tokens long, start_in_file long")


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + MASK_DELTA) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_checksum(length)), payload,
                     struct.pack("<I", masked_checksum(payload))))


def unframe(data: memoryview, at: int) -> memoryview:
    """The payload of the frame that begins at ``at``; raises ValueError if a checksum differs."""
    length = bytes(data[at:at + 8])
    (n,) = struct.unpack("<Q", length)
    payload = data[at + 12:at + 12 + n]
    if (struct.unpack("<I", data[at + 8:at + 12])[0] != masked_checksum(length)
            or struct.unpack("<I", data[at + 12 + n:at + 16 + n])[0] != masked_checksum(payload)):
        raise ValueError(f"damaged record at {at}")
    return payload


def _file_system(path: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def write_records(docs: DataFrame, folder: str, tokenizer_path: str) -> DataFrame:
    """Encode every text, write record files and their index below ``folder``, and return the index.

    Documents are written in ascending order of ``doc_id`` over all files
    (repeated ids: by a hash of the text; a null id comes first).  A null text
    is an empty one, which has the end id alone.  Columns besides ``doc_id``
    and ``text`` are ignored.  An empty table gives an empty index.

    A file belongs to one attempt of one task and only the index names it, so a
    task that runs again, after its executor was lost, can't damage the result.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn("tie", F.xxhash64("text"))
    rows = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").drop("tie")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task = TaskContext.get()
        file = f"{folder}/records/part-{task.partitionId():05d}-{task.taskAttemptId()}.ids"
        tokens = encoder(tokenizer_path)
        kind = np.dtype("<u2" if tokens.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        out, at, before = None, 0, 0
        for batch in batches:
            for part in text_slices(batch, "text"):
                if out is None:
                    system, path = _file_system(file)
                    system.create_dir(path.rpartition("/")[0], recursive=True)
                    out = system.open_output_stream(path)
                ids, bounds = tokens.encode(part.column("text"))
                ids = ids.astype(kind)
                offsets = []
                for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                    framed = frame(ids[a:b].tobytes())
                    out.write(framed)
                    offsets.append(at)
                    at += len(framed)
                n, size = len(offsets), np.diff(bounds)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array([file] * n), pa.array(np.full(n, task.partitionId(), np.int32)),
                    pa.array(offsets, pa.int64()), pa.array(size * kind.itemsize),
                    pa.array(np.full(n, kind.itemsize, np.int32)), pa.array(size), pa.array(before + bounds[:-1]),
                ], names=["doc_id", "file", "shard", "offset", "payload_bytes", "id_bytes", "n_tokens", "start_in_file"])
                before += int(bounds[-1])
        if out is not None:
            out.close()

    rows.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return docs.sparkSession.read.parquet(f"{folder}/index")


def with_starts(index: DataFrame) -> DataFrame:
    """Adds ``start``: the ids of all documents before this one, over all files."""
    files = index.groupBy("shard").agg(F.sum("n_tokens").alias("in_file"))
    before = files.select("shard", (F.sum("in_file").over(Window.orderBy("shard")) - F.col("in_file")).alias("before"))
    return index.join(before, "shard").withColumn("start", F.col("before") + F.col("start_in_file")).drop("before")


def read_records(index: DataFrame) -> DataFrame:
    """The rows of an index, or of any selection of it, with ``ids``: little-endian unsigned 32-bit integers.

    Checksums are verified.  Rows are spread over tasks by the bytes that they
    name; frames that lie side by side are read together.
    """
    size = index.agg(F.sum(F.col("payload_bytes") + FRAME_BYTES)).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, size // TASK_BYTES + 1)
    near = (F.col("offset") / READ_BYTES).cast("long")
    rows = index.repartition(tasks, "file", near).sortWithinPartitions("file", "offset")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, stream = None, None
        for batch in batches:
            files = batch.column("file").to_pylist()
            offset = batch.column("offset").to_numpy()
            end = offset + batch.column("payload_bytes").to_numpy() + FRAME_BYTES
            width = batch.column("id_bytes").to_pylist()
            at = 0
            while at < batch.num_rows:
                last = at + 1
                while (last < batch.num_rows and files[last] == files[at] and offset[last] == end[last - 1]
                       and end[last] - offset[at] <= READ_BYTES):
                    last += 1
                if opened != files[at]:
                    if stream is not None:
                        stream.close()
                    system, path = _file_system(files[at])
                    opened, stream = files[at], system.open_input_file(path)
                data = memoryview(stream.read_at(int(end[last - 1] - offset[at]), int(offset[at])))
                parts = [np.frombuffer(unframe(data, int(offset[i] - offset[at])), f"<u{width[i]}") for i in range(at, last)]
                bounds = np.concatenate(([0], np.cumsum([len(p) for p in parts])))
                ids = id_column(np.concatenate(parts).astype("<u4"), bounds)
                part = batch.slice(at, last - at)
                yield pa.RecordBatch.from_arrays([*part.columns, ids], names=[*part.schema.names, "ids"])
                at = last
        if stream is not None:
            stream.close()

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in index.schema)
    return rows.mapInArrow(read, f"{schema}, ids binary")


def run_token_records(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """All documents as token records: written, read back, and digested per document."""
    index = write_records(read_table(spark, folder, "documents"), new_work_dir(spark, "token-records"),
                          tokenizer_path or default_tokenizer())
    return read_records(with_starts(index)).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"),
        "file", "offset")
