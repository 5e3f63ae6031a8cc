"""Near-duplicate documents by an exact join in the metric space of the Jaccard distance.

Documents are sets of five-word shingles, and two are linked at a similarity of
0.8, a distance of 0.2.  Most documents are at distance 1 from all others, where
pivots tell nothing, so space is first cut into regions of documents that share
a shingle near the front of their sets, in an order with frequent shingles last:
linked documents always share one.  A large region has a pivot.  Its members'
distances to the pivot link most of them at once.  What remains are members that
no path connects yet, and among them only pairs whose distances to the pivot
differ by at most 0.2, as the triangle inequality demands.  They get another
pivot, and in the end are compared directly.

Before two sets are compared, so are bitmaps of them that hold for each bit
whether an odd number of shingles falls on it.  Sets differ in at least as many
shingles as their bitmaps in bits, which excludes most pairs that merely share a
passage.  Whole sets are only made for documents of the other pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.components import components
from shoplens.llm.encoding import text_slices
from shoplens.session import Scratch, new_work_dir
from shoplens.sources.tables import read_table

SHINGLE = 5
#: Two sets are linked when 100 * common >= SIMILARITY * all.
SIMILARITY = 80
#: Shingle counts are kept in 2**SKETCH_BITS counters; they only decide the order of shingles.
SKETCH_BITS = 20
CHUNK = 1 << 14
#: Regions with more documents than this get a pivot, in so many rounds; others are compared pair by pair.
SMALL_REGION = 16
ROUNDS = 2
#: Bitmaps have at least a bit per shingle, within these numbers of bytes, which are powers of two.
LEAST_MARKS, MOST_MARKS = 64, 4096
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SET = "doc_id long, n long, key1 long, key2 long"


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles of all texts in a row, repeated ones too, and the number of each text's.

    Words are lower-case; a text with fewer than five is one shingle, and one
    without words has none.  Hashes have 58 bits.
    """
    import xxhash

    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words = lists.flatten()
    real = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    ends = np.concatenate(([0], np.cumsum(real)))[lists.offsets.to_numpy()]
    coded = words.filter(pa.array(real)).dictionary_encode()
    known = np.fromiter(map(xxhash.xxh64_intdigest, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    words = known[coded.indices.to_numpy()] if len(coded) else np.empty(0, np.uint64)
    n_words = np.diff(ends)
    size = np.minimum(n_words, SHINGLE)
    counts = np.where(n_words > 0, n_words - size + 1, 0)
    place = np.arange(counts.sum()) + np.repeat(ends[:-1] - (np.cumsum(counts) - counts), counts)
    size = np.repeat(size, counts)
    out = size.astype(np.uint64)
    for k in range(SHINGLE):
        use = k < size
        out = np.where(use, (out ^ words[np.where(use, place + k, 0)]) * MULTIPLIER, out) if len(out) else out
        out ^= out >> np.uint64(29)
    return out >> np.uint64(6), counts


def shingle_levels(docs: DataFrame) -> np.ndarray:
    """For each counter how frequent its shingles are, in powers of two above the mean; from all documents.

    Each task sends its counters in chunks, which are added on the executors.
    The result has 2**SKETCH_BITS bytes at any size of the corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SKETCH_BITS, np.int32)
        for batch in batches:
            for part in text_slices(batch, "text"):
                found, _ = shingles(part.column("text"))
                total += np.bincount(found >> np.uint64(58 - SKETCH_BITS), minlength=len(total)).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total) // CHUNK), pa.int32()), pa.array(
            [c.tobytes() for c in total.reshape(-1, CHUNK)], pa.binary())], names=["chunk", "counts"])

    def add(key: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CHUNK, np.int64)
        for part in parts:
            for counts in part.column("counts"):
                total += np.frombuffer(counts.as_buffer(), np.int32)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total.tobytes()], pa.binary())],
                                         names=["chunk", "counts"])

    sums = docs.select(F.col("text").cast("string")).mapInArrow(count, "chunk int, counts binary").groupBy(
        "chunk").applyInArrow(add, "chunk int, counts binary").toArrow().sort_by("chunk")
    if not sums.num_rows:
        return np.zeros(1 << SKETCH_BITS, np.uint8)
    total = np.concatenate([np.frombuffer(c.as_buffer(), np.int64) for c in sums["counts"]])
    return np.clip(np.log2(np.maximum(total, 1) / max(total.mean(), 4)), 0, 31).astype(np.uint8)


def _sets(texts: pa.Array, levels: np.ndarray) -> list[np.ndarray]:
    """Each text's distinct shingles, the rarest first."""
    found, counts = shingles(texts)
    found |= levels[found >> np.uint64(58 - SKETCH_BITS)].astype(np.uint64) << np.uint64(58)
    return [np.unique(s) for s in np.split(found, np.cumsum(counts)[:-1])] if len(counts) else []


def _key(shingle_set: np.ndarray) -> tuple[int, int]:
    import xxhash

    return tuple(np.frombuffer(xxhash.xxh3_128_digest(shingle_set.tobytes()), np.int64).tolist())


def _described(ids: pa.Array, sets: list[np.ndarray]) -> list[pa.Array]:
    keys = np.array([_key(s) for s in sets], np.int64).reshape(-1, 2)
    return [ids, pa.array(np.fromiter(map(len, sets), np.int64, len(sets))), pa.array(keys[:, 0]), pa.array(keys[:, 1])]


def _lists(sets: list[np.ndarray]) -> pa.Array:
    bounds = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int32)
    flat = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(flat.view(np.int64)))


def _marks(shingle_set: np.ndarray) -> bytes:
    """A bitmap that tells on which bits an odd number of shingles falls."""
    bits = 8 * LEAST_MARKS
    while bits < min(len(shingle_set), 8 * MOST_MARKS):
        bits *= 2
    place = (shingle_set & np.uint64(bits - 1)).astype(np.int64)
    return np.packbits((np.bincount(place, minlength=bits) & 1).astype(bool), bitorder="little").tobytes()


def describe(docs: DataFrame, levels: np.ndarray) -> DataFrame:
    """Per document the size, key and bitmap of its set, and ``front``: shingles of which linked documents share one."""
    shared = docs.sparkSession.sparkContext.broadcast(levels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            for part in text_slices(batch, "text"):
                sets = _sets(part.column("text"), shared.value)
                fronts = _lists([s[:len(s) - -(-SIMILARITY * len(s) // 100) + 1] if len(s) else s for s in sets])
                rows = pa.array(np.arange(row, row + len(sets)))
                row += len(sets)
                marks = pa.array([_marks(s) for s in sets], pa.binary())
                yield pa.RecordBatch.from_arrays([*_described(part.column("doc_id"), sets), rows, fronts, marks],
                                                 names=["doc_id", "n", "key1", "key2", "row", "front", "marks"])

    return docs.mapInArrow(run, f"{SET}, row long, front array<long>, marks binary")


def differing_bits(ours: pa.Array, theirs: pa.Array) -> np.ndarray:
    """In how many bits the bitmaps of each row differ; the longer one is folded to the length of the other."""
    def folded(array: pa.Array, rows: np.ndarray, starts: np.ndarray, size: int, to: int) -> np.ndarray:
        marks = np.frombuffer(array.buffers()[2], np.uint8)[starts[rows][:, None] + np.arange(size)]
        return np.bitwise_xor.reduce(marks.reshape(len(rows), -1, to), axis=1)

    (x, size_x), (y, size_y) = (
        (bounds[:-1], np.diff(bounds)) for bounds in (
            np.frombuffer(a.buffers()[1], np.int32)[a.offset:a.offset + len(a) + 1].astype(np.int64) for a in (ours, theirs)))
    out = np.zeros(len(ours), np.int64)
    for u, v in {*zip(size_x.tolist(), size_y.tolist())}:
        rows = np.flatnonzero((size_x == u) & (size_y == v))
        both = folded(ours, rows, x, u, min(u, v)) ^ folded(theirs, rows, y, v, min(u, v))
        out[rows] = np.bitwise_count(both).sum(axis=1, dtype=np.int64)
    return out


def screened(pairs: DataFrame, described: DataFrame) -> DataFrame:
    """Adds to pairs (a, b) of classes the least ``distance`` that their bitmaps allow, and whether they may be linked."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            differing = differing_bits(batch.column("ours"), batch.column("theirs"))
            size = batch.column("size").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), pa.array(2 * differing / (size + differing)),
                 pa.array((100 + SIMILARITY) * differing <= (100 - SIMILARITY) * size)], names=["a", "b", "distance", "may_link"])

    left = described.select(F.col("row").alias("a"), F.col("n").alias("n_a"), F.col("marks").alias("ours"))
    right = described.select(F.col("row").alias("b"), F.col("n").alias("n_b"), F.col("marks").alias("theirs"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", (F.col("n_a") + F.col("n_b")).alias("size"), "ours", "theirs").mapInArrow(
        run, "a long, b long, distance double, may_link boolean")


def sets_of(docs: DataFrame, wanted: DataFrame, levels: np.ndarray) -> DataFrame:
    """(class, items): the whole sets of the classes in ``wanted``, made anew from their first documents.

    A bitmap of the wanted ids, of 8 MB at most, keeps tasks from working on other texts.
    """
    bits = min(26, max(10, wanted.count().bit_length() + 5))
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - bits)
    words = wanted.groupBy(F.floor(place / 32).cast("int").alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (place % 32).cast("int"))).alias("bits")).toArrow()
    bitmap = np.zeros(1 << (bits - 5), np.uint32)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy().astype(np.uint32)
    shared = docs.sparkSession.sparkContext.broadcast((levels, bitmap))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels, bitmap = shared.value
        for batch in batches:
            place = batch.column("place").to_numpy()
            some = batch.filter(pa.array((bitmap[place >> 5] >> (place & 31).astype(np.uint32) & 1).astype(bool)))
            for part in text_slices(some, "text"):
                sets = _sets(part.column("text"), levels)
                yield pa.RecordBatch.from_arrays([*_described(part.column("doc_id"), sets), _lists(sets)],
                                                 names=["doc_id", "n", "key1", "key2", "items"])

    made = docs.withColumn("place", place).mapInArrow(run, f"{SET}, items array<long>")
    key = ["doc_id", "n", "key1", "key2"]
    return made.join(wanted, key).dropDuplicates(key).select("class", "items")


def distances(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Adds ``distance`` and ``linked`` to pairs (a, b) of classes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ours, theirs = batch.column("ours"), batch.column("theirs")
            common = np.empty(batch.num_rows, np.int64)
            x, y, i, j = ours.values.to_numpy(), theirs.values.to_numpy(), ours.offsets.to_numpy(), theirs.offsets.to_numpy()
            for k in range(batch.num_rows):
                both = np.concatenate((x[i[k]:i[k + 1]], y[j[k]:j[k + 1]]))
                both.sort(kind="stable")
                common[k] = np.count_nonzero(both[1:] == both[:-1])
            every = np.diff(i) + np.diff(j) - common
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), pa.array(1 - common / every), pa.array(100 * common >= SIMILARITY * every)],
                names=["a", "b", "distance", "linked"])

    left = sets.select(F.col("class").alias("a"), F.col("items").alias("ours"))
    right = sets.select(F.col("class").alias("b"), F.col("items").alias("theirs"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "ours", "theirs").mapInArrow(
        run, "a long, b long, distance double, linked boolean")


def _may_link(x: str, y: str) -> Column:
    """Whether sizes allow a link, and enough shingles follow the shared one if it is the first that both have."""
    n, m = F.col(f"{x}.n"), F.col(f"{y}.n")
    common = F.least(n - F.col(f"{x}.at"), m - F.col(f"{y}.at"))
    return (100 * F.least(n, m) >= SIMILARITY * F.greatest(n, m)) & ((100 + SIMILARITY) * common >= SIMILARITY * (n + m))


def regions(front: DataFrame) -> DataFrame:
    """(region, members): the regions of several documents, of those with the same documents only the first.

    Copies share many shingles, so most regions hold the same documents as another.
    """
    held = front.groupBy("region").agg(F.count(F.lit(1)).alias("members"), *[
        F.bit_xor(F.xxhash64("class", F.lit(k))).alias(f"same{k}") for k in range(2)]).where("members > 1")
    return held.groupBy("members", "same0", "same1").agg(F.min("region").alias("region")).select("region", "members")


def near_duplicates(docs: DataFrame, folder: str) -> DataFrame:
    """Per document: ``n_shingles`` and ``component_id``, the least id that links lead to, its own included.

    Equal sets form a class, and only classes are compared.  A null or empty
    text has no shingles and no links.  Repeated rows get a row each.  A null id
    counts as less than all others, and is null again in the result.  Columns
    besides ``doc_id`` and ``text`` are ignored.  ``folder`` takes what is read
    more than once.
    """
    scratch = Scratch(docs.sparkSession, folder)
    stored = scratch.store
    no_id = F.lit(-1 << 63)
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), no_id).alias("doc_id"), F.col("text").cast("string"))
    levels = shingle_levels(docs)
    all_sets = stored(describe(docs, levels), "sets")
    classes = stored(all_sets.where("n > 0").groupBy("key1", "key2", "n").agg(F.min(F.struct("doc_id", "row")).alias("first")).select(
        "key1", "key2", "n", "first.doc_id", F.col("first.row").alias("class")), "classes")

    first = classes.select(F.col("class").alias("row"))
    front = all_sets.select("row", "n", "front").join(first, "row", "left_semi").select(F.col("row").alias("class"), "n", F.posexplode("front").alias("at", "region"))
    region = stored(front.join(regions(front), "region"), "regions-0")

    sets = done = joined = None
    for k in range(ROUNDS + 1):
        large = region.where(F.col("members") > SMALL_REGION) if k < ROUNDS else region.limit(0)
        small = region.where(F.col("members") <= SMALL_REGION) if k < ROUNDS else region
        # what copies share is frequent, so the text they were made from has the fewest shingles before the shared one
        pivots = large.groupBy("region").agg(F.min(F.struct("at", "class")).alias("p")).select(
            "region", F.col("p.class").alias("pivot"))
        around = large.join(pivots, "region").where("class <> pivot")
        one, two = small.alias("one"), small.alias("two")
        direct = one.join(two, "region").where(F.col("one.class") < F.col("two.class")).where(_may_link("one", "two"))
        if done is not None:
            most = 1.000001 - SIMILARITY / 100
            direct = direct.where((F.col("one.component") != F.col("two.component")) & (F.col("one.least") <= F.col("two.most") + most)
                                  & (F.col("two.least") <= F.col("one.most") + most))
        pairs = around.select(F.greatest("class", "pivot").alias("b"), F.least("class", "pivot").alias("a")).select("a", "b").union(
            direct.select(F.col("one.class"), F.col("two.class"))).distinct()
        if done is not None:
            pairs = pairs.join(done, ["a", "b"], "left_anti")
        pairs = stored(screened(pairs, all_sets), f"screened-{k}")
        close = pairs.where("may_link").select("a", "b")
        compared = close.select(F.explode(F.array("a", "b")).alias("class")).distinct()
        if sets is not None:
            compared = compared.join(sets, "class", "left_anti")
        made = stored(sets_of(docs, stored(classes.join(compared, "class"), f"wanted-{k}"), levels), f"compared-{k}")
        sets = made if sets is None else sets.unionByName(made)
        measured = stored(distances(close, sets), f"distances-{k}")
        found = measured.select(
            "a", "b", F.col("distance").alias("least"), F.col("distance").alias("most"), "linked").unionByName(
            pairs.where("not may_link").select("a", "b", F.col("distance").alias("least"), F.lit(1.0).alias("most"), F.lit(False).alias("linked")))
        done = found if done is None else done.unionByName(found)
        if joined is None or not measured.where("linked").isEmpty():
            joined = components(done.where("linked").select("a", "b"), f"{scratch.folder}/components-{k}")
        scratch.drop(f"regions-{k - 1}", f"wanted-{k}")
        if k == ROUNDS or large.isEmpty():
            break
        # of a region stays what isn't in one component yet; distances to the pivot narrow the next comparisons
        both = done.select("a", "b", "least", "most").union(done.select("b", "a", "least", "most"))
        rest = large.select("region", "class", "n", "at").join(pivots, "region").where("class <> pivot").join(
            both.toDF("class", "pivot", "least", "most"), ["class", "pivot"]).join(
            joined.withColumnRenamed("node", "class"), "class", "left").withColumn("component", F.coalesce("component", "class"))
        open_ = rest.groupBy("region").agg(F.count(F.lit(1)).alias("members"), F.min("component").alias("x"),
                                           F.max("component").alias("y")).where("x <> y").select("region", "members")
        region = stored(rest.join(open_, "region").select("region", "class", "n", "at", "members", "component", "least", "most"),
                        f"regions-{k + 1}")

    by_class = classes.join(joined.withColumnRenamed("node", "class"), "class", "left").withColumn(
        "component", F.coalesce("component", "class"))
    least = by_class.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = by_class.join(least, "component").select("key1", "key2", "n", "component_id")
    found = stored(all_sets.select("doc_id", "n", "key1", "key2").join(named, ["key1", "key2", "n"], "left").select(
        F.nullif("doc_id", no_id).alias("doc_id"), F.col("n").alias("n_shingles"),
        F.nullif(F.coalesce("component_id", "doc_id"), no_id).alias("component_id")), "found")
    scratch.drop("sets", "classes", *[f"{name}-{i}" for i in range(k + 1) for name in (
        "regions", "screened", "compared", "distances", "components")])
    return found


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with the groups that similarity links make of them."""
    return near_duplicates(read_table(spark, folder, "documents"), new_work_dir(spark, "near-duplicates"))
