"""Operators against brute force on small, hand-made rows (including ties, gaps and nulls)."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.operators.ranking import top_n, top_n_per_group
from shoplens.operators.sequence import with_neighbor
from shoplens.operators.windows import sliding_panes, sliding_sums


def _brute_sliding(rows, size, slide):
    out = {}
    for key, t in rows:
        first = math.floor((t - size) / slide) + 1
        for w in range(first, math.floor(t / slide) + 1):
            out[(key, w * slide)] = out.get((key, w * slide), 0) + 1
    return out


@pytest.mark.parametrize("size,slide", [(60, 10), (3600, 300), (10, 10), (30, 5)])
def test_sliding_sums_equal_brute_force(spark, size, slide):
    rnd = random.Random(size + slide)
    rows = [(rnd.choice(["a", "b", "c"]), rnd.randint(0, 2000)) for _ in range(300)]
    rows += [("a", 0), ("a", 0), ("hot", 5)] + [("hot", 7)] * 50  # repeats and a hot key
    df = spark.createDataFrame(rows, "k string, t long")
    got = {(r.k, r.window_start): r.cnt for r in sliding_sums(df, "t", size, slide, ["k"]).collect()}
    assert got == _brute_sliding(rows, size, slide)
    total = {}
    for (k, w), c in _brute_sliding(rows, size, slide).items():
        total[w] = total.get(w, 0) + c
    got_total = {r.window_start: r.cnt for r in sliding_sums(df, "t", size, slide, []).collect()}
    assert got_total == total


def test_sliding_panes_min_equals_brute_force(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice([1, 2]), rnd.randint(0, 100), float(rnd.randint(-5, 5))) for _ in range(200)]
    df = spark.createDataFrame(rows, "k long, t long, v double")
    got = {(r.k, r.window_start): (r.m, r.c) for r in sliding_panes(
        df, "t", 10, 3, ["k"], {"_m": F.min("v"), "_c": F.count(F.lit(1))},
        {"m": F.min("_m"), "c": F.sum("_c")}).collect()}
    want = {}
    for k, t, v in rows:
        for w in range(math.floor((t - 10) / 3) + 1, math.floor(t / 3) + 1):
            m, c = want.get((k, w * 3), (math.inf, 0))
            want[(k, w * 3)] = (min(m, v), c + 1)
    assert got == want


def test_with_neighbor_matches_lead_and_lag(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["x", "y", "z"]), rnd.randint(0, 500), i) for i in range(400)]
    df = spark.createDataFrame(rows, "k string, t long, id long")
    nxt = with_neighbor(df, ["k"], ["t", "id"], "t", 37, ["id"], "next")
    prv = with_neighbor(df, ["k"], ["t", "id"], "t", 37, ["id", "t"], "prev")
    by_key = {}
    for k, t, i in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        by_key.setdefault(k, []).append(i)
    want_next, want_prev = {}, {}
    for ids in by_key.values():
        for a, b in zip(ids, ids[1:]):
            want_next[a] = b
            want_prev[b] = a
    assert {r.id: r.next_id for r in nxt.collect()} == {i: want_next.get(i) for _, _, i in rows}
    assert {r.id: r.prev_id for r in prv.collect()} == {i: want_prev.get(i) for _, _, i in rows}


def test_top_n_per_group_cuts_and_shares_ties(spark):
    df = spark.createDataFrame([("g", 1, 5), ("g", 2, 5), ("g", 3, 4), ("g", 4, 3), ("h", 9, 1)],
                               "g string, id long, v long")
    cut = top_n_per_group(df, ["g"], [F.desc("v"), F.asc("id")], 2).collect()
    assert sorted((r.g, r.id, r.rank) for r in cut) == [("g", 1, 1), ("g", 2, 2), ("h", 9, 1)]
    shared = top_n_per_group(df, ["g"], [F.desc("v")], 2, ties="share").collect()
    assert sorted((r.g, r.id, r.rank) for r in shared) == [("g", 1, 1), ("g", 2, 1), ("h", 9, 1)]
    top = top_n(df, [F.desc("v"), F.asc("id")], 3).collect()
    assert [(r.id, r.rank) for r in top] == [(1, 1), (2, 2), (3, 3)]


def test_running_scan_matches_cumulative(spark):
    from shoplens.operators.sequence import running_scan

    rnd = random.Random(11)
    rows = [(rnd.choice(["x", "y"]), rnd.randint(0, 300), i, float(rnd.randint(-9, 9))) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, t long, id long, v double").withColumn(
        "m", F.struct("v", "t", "id"))
    got = {r.id: (r.run_v, tuple(r.run_m)) for r in
           running_scan(df, ["k"], ["t", "id"], "t", 17, sums=["v"], maxes=["m"]).collect()}
    want = {}
    for k in ["x", "y"]:
        total, best = 0.0, None
        for kk, t, i, v in sorted((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2])):
            total += v
            best = max(best, (v, t, i)) if best else (v, t, i)
            want[i] = (total, best)
    assert got == want
