"""Finding benchmark passages in documents by a prefix-filtered set join.

A benchmark item is cut into windows of 13 words (a shorter item is one
window).  A document holds a window only if it holds all of its shingles, so
the rarest shingle of a window is a sufficient join key: the prefix filter for
full containment.  Documents give candidates only where a fixed-size bitmap of
those keys has a bit; the bitmap does not grow with the benchmark.  Candidates
meet the windows in an ordinary join, where the key's place in the window says
where the document's window must begin and end, and the words are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.encoding import text_slices
from shoplens.session import new_work_dir
from shoplens.sources.tables import read_table

WINDOW = 13
SHINGLE = 5
#: The bitmap of join keys has 2**BITMAP_BITS bits: 8 MB.
BITMAP_BITS = 26
#: What isn't part of a word: ASCII characters that are no letters or digits.
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MULTIPLIER = 0x9E3779B97F4A7C15
#: Part of a document's words is hit from which share on it counts as contaminated: one in this many.
CONTAMINATED_SHARE = 20


def words_of(texts: pa.Array) -> pa.Array:
    """Lists of the lower-case words of each text; null if it has none."""
    plain = pc.replace_substring_regex(pc.ascii_lower(pc.fill_null(texts, "")), NOT_WORD, " ")
    plain = pc.ascii_trim(plain, " ")
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(plain, ""), None, plain))


def _hashes(words: pa.Array) -> np.ndarray:
    """64-bit hashes of the words, each distinct word hashed once."""
    import xxhash

    coded = words.dictionary_encode()
    known = np.fromiter(map(xxhash.xxh64_intdigest, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    return known[coded.indices.to_numpy()] if len(coded) else np.empty(0, np.uint64)


def _shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each place on; the last places, which have fewer, are left out."""
    n = max(len(hashes) - size + 1, 0)
    out = np.full(n, size, np.uint64)
    for k in range(size):
        out = (out ^ hashes[k:k + n]) * np.uint64(MULTIPLIER)
        out ^= out >> np.uint64(29)
    return out


def item_windows(items: DataFrame) -> DataFrame:
    """(item_id, window, key, at, size): every window of the items with each of its shingles, ``at`` their place.

    Items without a word give no rows.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: dict[str, list] = {"item_id": [], "window": [], "key": [], "at": [], "size": []}
            for item, words in zip(batch.column("item_id").to_pylist(), words_of(batch.column("text"))):
                if not words.is_valid:
                    continue
                words = words.values
                size, length, text = min(SHINGLE, len(words)), min(WINDOW, len(words)), words.to_pylist()
                keys = _shingles(_hashes(words), size).view(np.int64).tolist()
                for a in range(len(words) - length + 1):
                    for at in range(length - size + 1):
                        for name, value in zip(rows, (item, text[a:a + length], keys[a + at], at, size)):
                            rows[name].append(value)
            yield pa.RecordBatch.from_pydict(rows, schema=pa.schema([
                ("item_id", pa.string()), ("window", pa.list_(pa.string())), ("key", pa.int64()), ("at", pa.int32()),
                ("size", pa.int32())]))

    return items.select(F.col("item_id").cast("string"), F.col("text").cast("string")).mapInArrow(
        cut, "item_id string, window array<string>, key long, at int, size int")


def rarest_keys(windows: DataFrame) -> DataFrame:
    """One row per distinct window with its rarest shingle: the one that the fewest windows hold."""
    each = windows.select("window", "key", "at", "size").distinct()
    counts = each.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    return each.join(counts, "key").groupBy("window").agg(
        F.min(F.struct("n", "key", "at", "size")).alias("k")).select("window", "k.key", "k.at", "k.size")


def _bitmap(keys: DataFrame) -> bytes:
    """The bits that the keys set, gathered on the executors; at most 2**BITMAP_BITS bits reach the driver."""
    bit = F.shiftrightunsigned("key", 64 - BITMAP_BITS)
    words = keys.groupBy(F.floor(bit / 32).cast("int").alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 32).cast("int"))).alias("bits"))
    found = words.toArrow()
    out = np.zeros(1 << (BITMAP_BITS - 5), np.uint32)
    out[found["word"].to_numpy()] = found["bits"].to_numpy().astype(np.uint32)
    return out.tobytes()


def _candidates(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Per document its number of words and the places whose shingle may be a key, with the words around them."""
    sizes = sorted(r["size"] for r in keys.select("size").distinct().collect())
    bitmap = docs.sparkSession.sparkContext.broadcast(_bitmap(keys))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        bits = np.frombuffer(bitmap.value, np.uint32)
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            for part in text_slices(batch, "text"):
                lists = words_of(part.column("text"))
                words, ends = lists.flatten(), lists.offsets.to_numpy().astype(np.int64)
                hashes = _hashes(words)
                found: dict[int, list[dict]] = {}
                for size in sizes:
                    keys = _shingles(hashes, size)
                    bit = keys >> np.uint64(64 - BITMAP_BITS)
                    places = np.flatnonzero(bits[bit >> np.uint64(5)] >> (bit & np.uint64(31)).astype(np.uint32) & 1)
                    doc = np.searchsorted(ends, places, "right") - 1
                    inside = places + size <= ends[doc + 1]
                    for p, d in zip(places[inside].tolist(), doc[inside].tolist()):
                        a, b = max(int(ends[d]), p - WINDOW + 1), min(int(ends[d + 1]), p + WINDOW)
                        found.setdefault(d, []).append({
                            "key": int(keys[p].view(np.int64)), "size": size, "place": p - int(ends[d]),
                            "before": p - a, "around": words[a:b].to_pylist()})
                n = part.num_rows
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.arange(row, row + n)), part.column("doc_id"), pa.array(np.diff(ends)),
                    pa.array([found.get(d) for d in range(n)], pa.list_(pa.struct([
                        ("key", pa.int64()), ("size", pa.int32()), ("place", pa.int32()), ("before", pa.int32()),
                        ("around", pa.list_(pa.string()))])))], names=["row", "doc_id", "n_words", "found"])
                row += n

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        find, "row long, doc_id long, n_words long, "
              "found array<struct<key: long, size: int, place: int, before: int, around: array<string>>>")


def _covered(spans: Column) -> Column:
    """Places inside any of the spans, given sorted by their start."""
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))

    def add(seen: Column, span: Column) -> Column:
        end = F.greatest(seen["end"], span["start"] + span["length"])
        return F.struct(end.alias("end"), (seen["n"] + end - F.greatest(seen["end"], span["start"])).alias("n"))

    return F.aggregate(spans, zero, add)["n"].cast("long")


def contamination(docs: DataFrame, items: DataFrame, folder: str) -> DataFrame:
    """One row per document: its words, those inside a benchmark window, and the items that the windows are of.

    ``contaminated`` is true if at least a twentieth of the words are hit.  A
    null or empty text has no words and is clean.  Repeated documents are judged
    one by one; repeated items count once; other columns are ignored.  Without
    items every document is clean.  ``folder`` takes the candidates, which are
    read twice.
    """
    windows = item_windows(items)
    keys = rarest_keys(windows)
    keys.write.parquet(f"{folder}/keys")
    keys = docs.sparkSession.read.parquet(f"{folder}/keys")
    _candidates(docs, keys).write.parquet(f"{folder}/candidates")
    rows = docs.sparkSession.read.parquet(f"{folder}/candidates")

    found = rows.where("found is not null").select("row", F.explode("found").alias("c")).select("row", "c.*")
    start = F.col("before") - F.col("at")
    held = found.join(keys, ["key", "size"]).where(
        (start >= 0) & (start + F.size("window") <= F.size("around"))
        & (F.slice("around", start + 1, F.size("window")) == F.col("window")))
    held = held.select("row", "window", (F.col("place") - F.col("at")).alias("start"), F.size("window").alias("length"))
    hit = held.groupBy("row").agg(F.array_sort(F.collect_set(F.struct("start", "length"))).alias("spans"))
    owners = windows.select("window", "item_id").distinct()
    of = held.select("row", "window").distinct().join(owners, "window").groupBy("row").agg(
        F.array_sort(F.collect_set("item_id")).alias("items"))
    n_hit, n_words = F.coalesce(_covered(F.col("spans")), F.lit(0).cast("long")), F.col("n_words")
    return rows.select("row", "doc_id", "n_words").join(hit, "row", "left").join(of, "row", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (CONTAMINATED_SHARE * n_hit >= n_words)).alias("contaminated"))


def run_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """All documents checked for passages of all benchmark items."""
    judged = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"),
                           new_work_dir(spark, "contamination"))
    return judged.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
