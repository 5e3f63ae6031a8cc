"""Judging page addresses by ordered rules and by a list of blocked hosts.

The list is kept as sorted 64-bit digests with their full strings beside them,
in Arrow files that tasks map into memory.  A task looks up the digests of a
batch by binary search and confirms every hit by comparing the strings, so a
digest that two strings share can't block the wrong host.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.records import _file_system
from shoplens.session import new_work_dir
from shoplens.sources.tables import read_table

#: (verdict, host and path): fits the host and its subdomains where the path starts so; the longest that fits decides.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
#: A crawled host with one of these terms in a label goes on the list of blocked hosts.
BLOCKED_TERMS = ("ads", "adult", "bets", "casino", "pills", "spam")
SEED = 42


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; '' without one."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), capitals, capitals.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """The part after the host up to ``?``, ``#`` or the end; '' for a null or a url without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """A struct of the longest rule that fits and its verdict, or null."""
    found = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        at, slash, rest = rule.partition("/")
        fits = ((host == at) | host.endswith("." + at)) & path.startswith(slash + rest)
        found.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*found)


def hosts_with_terms(pages: DataFrame, terms: tuple[str, ...] = BLOCKED_TERMS) -> DataFrame:
    """Distinct hosts of crawled pages that have one of the terms as a whole part of a label."""
    return pages.select(host_of(F.col("url")).alias("entry")).where(
        F.col("entry").rlike(rf"(^|[.-])({'|'.join(terms)})([.-]|$)")).distinct()


def write_digests(entries: DataFrame, folder: str) -> list[str]:
    """Write the column ``entry`` as sorted digest files and return their paths, in the order of the digests.

    Each file holds one range of digests, so a list may be larger than any one
    task could hold.  Nulls and repeated entries are left out.
    """
    rows = entries.select("entry").where("entry is not null").distinct().withColumn("digest", F.xxhash64("entry"))
    rows = rows.withColumn("place", F.col("digest").bitwiseXOR(F.lit(-1 << 63)))  # unsigned order
    rows = rows.repartitionByRange("place").sortWithinPartitions("place")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task = TaskContext.get()
        file = f"{folder}/digests-{task.partitionId():05d}-{task.taskAttemptId()}.arrow"
        stream = writer = None
        for batch in batches:
            table = pa.table({"digest": pa.array(batch.column("digest").to_numpy().view(np.uint64)),
                              "entry": batch.column("entry")})
            if writer is None:
                system, path = _file_system(file)
                system.create_dir(path.rpartition("/")[0], recursive=True)
                stream = system.open_output_stream(path)
                writer = pa.ipc.new_file(stream, table.schema)
            writer.write_table(table)
        if writer is not None:
            writer.close()
            stream.close()
            yield pa.RecordBatch.from_arrays([pa.array([task.partitionId()], pa.int32()), pa.array([file])],
                                             names=["part", "file"])

    return [r.file for r in sorted(rows.mapInArrow(write, "part int, file string").collect())]


class DigestList:
    """The digest files of a list, mapped into memory where they lie on a mounted file system, else read."""

    def __init__(self, files: tuple[str, ...]):
        self.parts = []
        for file in files:
            system, path = _file_system(file)
            source = pa.memory_map(path) if system.type_name == "local" else system.open_input_file(path)
            reader = pa.ipc.open_file(source)
            self.parts += [(b.column(0).to_numpy(), b.column(1)) for b in map(reader.get_batch, range(reader.num_record_batches))]

    def contains(self, strings: pa.Array, digests: np.ndarray) -> np.ndarray:
        """For each string whether the list has it; ``digests`` are its unsigned 64-bit digests."""
        found = np.zeros(len(strings), bool)
        for keys, entries in self.parts:
            at = np.searchsorted(keys, digests)
            open_ = np.flatnonzero(at < len(keys))
            while len(open_ := open_[keys[at[open_]] == digests[open_]]):
                same = pc.equal(entries.take(pa.array(at[open_])), strings.take(pa.array(open_)))
                same = same.to_numpy(zero_copy_only=False)
                found[open_[same]] = True
                open_ = open_[~same]
                at[open_] += 1
                open_ = open_[at[open_] < len(keys)]
        return found


@lru_cache(maxsize=2)
def _digest_list(files: tuple[str, ...]) -> DigestList:
    return DigestList(files)


def listed(rows: DataFrame, files: list[str]) -> DataFrame:
    """Adds ``listed``: whether the column ``host`` or a parent domain of it is in the digest files.

    An empty host or an empty list gives false.
    """
    import xxhash

    kept, names = tuple(files), rows.columns

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocked = _digest_list(kept)
        for batch in batches:
            hosts = batch.column(batch.num_columns - 1).dictionary_encode()
            level, where = hosts.dictionary, np.arange(len(hosts.dictionary))
            hit = np.zeros(len(level), bool)
            while len(level):
                digests = np.fromiter((xxhash.xxh64_intdigest(h, SEED) for h in level.to_pylist()), np.uint64, len(level))
                found = blocked.contains(level, digests)
                hit[where[found]] = True
                more = pc.match_substring(level, ".").to_numpy(zero_copy_only=False) & ~found
                level, where = level.filter(pa.array(more)), where[more]
                level = pc.replace_substring_regex(level, r"^[^.]*\.", "")
            out = pa.array(hit[hosts.indices.to_numpy()])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], out], names=[*batch.schema.names[:-1], "listed"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.select(*names, F.coalesce("host", F.lit("")).alias("probed")).mapInArrow(probe, f"{schema}, listed boolean")


def judge(pages: DataFrame, files: list[str], rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """Per page: host, path, the rule that decides (or null) and the verdict.

    Without a fitting rule a page is blocked if its host, or a parent domain,
    is in the digest files, and else allowed.  A null url, or one without
    ``://``, has an empty host and path and is allowed.  Repeated rows each get
    a row; columns besides ``page_id`` and ``url`` are ignored.
    """
    url = F.col("url").cast("string")
    rows = listed(pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path")), files)
    rule = fitting_rule(F.col("host"), F.col("path"), rules)
    return rows.withColumn("r", rule).select(
        "page_id", "host", "path", F.col("r.rule").alias("rule"),
        F.coalesce("r.verdict", F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"), "listed")


def run_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's address judged by the rules and the hosts that carry a blocked term."""
    pages = read_table(spark, folder, "pages")
    return judge(pages, write_digests(hosts_with_terms(pages), new_work_dir(spark, "blocked-hosts")))
