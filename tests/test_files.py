"""File sources and sinks on files the test writes itself."""

from __future__ import annotations

import json
import os
import tempfile
from collections import Counter

from shoplens.sources import feed, files


def test_key_values_whole_files_and_packing(spark):
    root = tempfile.mkdtemp(prefix="files-")
    src = os.path.join(root, "src")
    os.makedirs(os.path.join(src, "sub"))
    texts = {"a.txt": "k1 one\nk2 two\nk1 three\n", "sub/b.txt": "k3\n", "c.txt": ""}
    for name, text in texts.items():
        with open(os.path.join(src, name), "w") as fh:
            fh.write(text)
    lines = spark.read.text(src, recursiveFileLookup=True)
    assert {r.key: r.lines for r in files.key_value_counts(lines).collect()} == {"k1": 2, "k2": 1, "k3": 1}
    # the empty c.txt yields no row: Spark's file scans skip zero-length files
    whole = {os.path.basename(r.path): r.content for r in files.whole_files(spark, src).collect()}
    assert whole == {"a.txt": texts["a.txt"], "b.txt": "k3\n"}
    inv = {os.path.basename(r.path): r.length for r in files.file_inventory(spark, src).collect()}
    assert inv == {"a.txt": len(texts["a.txt"]), "b.txt": 3}
    packed = {os.path.basename(r.path): r.bytes for r in
              files.pack_small_files(spark, src, os.path.join(root, "packed")).collect()}
    assert packed == inv


def test_delimited_round_trips(spark):
    root = tempfile.mkdtemp(prefix="delim-")
    df = spark.createDataFrame([("1", "a", None), ("2", "b", "x")], "id string, name string, note string")
    files.write_delimited(df, os.path.join(root, "out"), sep="\t", prefix="<", suffix=">")
    back = sorted(r.value for r in spark.read.text(os.path.join(root, "out")).collect())
    assert back == ["<1\ta>", "<2\tb\tx>"]
    lines = spark.createDataFrame([("1\ta",), ("",), ("2\tb\tx",)], "value string")
    out = [json.loads(r.json) for r in files.delimited_to_json(lines, ["id", "name", "note"],
                                                                constants={"src": "log"}).collect()]
    assert sorted(out, key=lambda d: d["id"]) == [{"id": "1", "name": "a", "src": "log"},
                                                  {"id": "2", "name": "b", "note": "x", "src": "log"}]


def test_feed_gives_back_every_value(spark, tmp_path):
    schema = "id long, name string, tags array<string>"
    odd = [None, "", "a^b|c", "\\", "\\n", "\\N", "\\E", "two\nlines\r\n", " outer ", "|", "^", "日本\u2028", '"quoted"', "\\f\\s"]
    rows = [(k, name, tags) for k, (name, tags) in enumerate([
        *((v, [v]) for v in odd), ("none", None), ("empty", []), ("blank", [""]), ("blanks", ["", "", None]), ("all", odd)])]
    path = f"{tmp_path}/feed"
    for part in (rows[:3], rows):  # the second feed replaces the first
        table = spark.createDataFrame(part, schema)
        feed.write_feed(table, path)
        found = feed.read_feed(spark, path, table.schema)
        assert sorted(map(tuple, found.collect())) == part and found.schema == table.schema


def test_small_files_become_few(spark, tmp_path):
    rows = [("h", f"/{p}", hour, f"{p}{hour}-{k % 7}" * (k % 9)) for p in "ab" for hour in range(5) for k in range(60)]
    rows += [("h", "/a", 2, "x" * 700), ("h", "/a", 2, "y" * 5_000), ("h", "/b", 1, ""), ("", "/b", 1, "split\nline")]
    table = spark.createDataFrame(rows, "host string, path string, hour long, line string")
    table.repartition(12).write.parquet(f"{tmp_path}/small")
    merged = files.merge_small_files(spark, f"{tmp_path}/small", f"{tmp_path}/merged", 1_000).collect()
    assert Counter((r.host, r.path, r.line) for r in merged) == Counter((h, p, line) for h, p, _, line in rows)
    held, total = Counter(), Counter()
    lines = Counter(r.file for r in merged)
    for r in merged:
        held[r.host, r.path, r.file] += len(r.line) + 1
        total[r.host, r.path] += len(r.line) + 1
    assert all(size <= 1_000 or lines[key[2]] == 1 for key, size in held.items())
    for key, size in total.items():
        assert sum(k[:2] == key for k in held) <= 1 + 2 * size / 1_000
