"""Queries without a SQL statement: sampling bounds, estimate bounds, model laws and brute force."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from shoplens.plans import behavior, recommend, streams, warehouse, weblogs
from shoplens.sources.tables import read_table


def test_behavior_sample_bounds_and_repeatability(spark, sf001):
    ub = read_table(spark, sf001, "user_behavior")
    n, f = ub.count(), 0.01
    a = behavior.behavior_sample(ub, f, seed=3)
    k = a.count()
    assert abs(k - f * n) <= 5 * math.sqrt(n * f * (1 - f))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, behavior.behavior_sample(ub, f, seed=3).collect()))
    # every sampled row occurs in the input at least as often
    extra = a.exceptAll(ub)
    assert extra.count() == 0


def test_bitmap_estimate_bounds(spark, sf001):
    ub = read_table(spark, sf001, "user_behavior")
    exact = {r.window_start: r.uv for r in behavior.hourly_unique_visitors(ub).collect()}
    est = {r.window_start: r.uv_estimate for r in behavior.hourly_unique_visitors_bitmap(ub).collect()}
    assert est.keys() == exact.keys()
    assert all(0.999 * exact[w] <= est[w] <= exact[w] for w in exact)
    # a tiny bitmap collides, and still never overcounts
    small = {r.window_start: r.uv_estimate for r in behavior.hourly_unique_visitors_bitmap(ub, bits=64).collect()}
    assert all(small[w] <= min(exact[w], 64) for w in exact)
    chunked = {r.window_start: r.uv_estimate for r in behavior.hourly_unique_visitors_bitmap_chunks(ub).collect()}
    assert chunked == est


def test_als_recommend_laws(spark, sf001):
    ratings = read_table(spark, sf001, "ratings")
    model = recommend.train_als(ratings)
    recs = recommend.als_recommend(ratings, model=model).collect()
    by_user = {}
    for r in recs:
        by_user.setdefault(r.user_id, []).append((r.rank, r.score))
    for rows in by_user.values():
        rows.sort()
        assert [r for r, _ in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 20
        assert all(a[1] >= b[1] > 0 for a, b in zip(rows, rows[1:]))
    pred = model.transform(ratings.select(F.col("user_id").cast("int"), F.col("product_id").cast("int"),
                                          "score"))
    rmse = pred.agg(F.sqrt(F.avg((F.col("score") - F.col("prediction")) ** 2))).first()[0]
    assert rmse < 1.0
    sims = {(r.product_id, r.other_id): r.score for r in
            recommend.als_item_similarity(ratings, model=model).collect()}
    assert all(0.4 < s <= 1.0 for s in sims.values())
    assert all(abs(sims[(b, a)] - s) < 1e-9 for (a, b), s in sims.items())


def test_als_tune_chooses_the_smallest_error(spark, sf001):
    ratings = read_table(spark, sf001, "ratings")
    rows = recommend.als_tune(ratings, ranks=(5, 10), regs=(1.0, 0.1)).collect()
    assert len(rows) == 4 and sum(r.chosen for r in rows) == 1
    assert all(0 < r.rmse < float("inf") for r in rows)
    assert min(rows, key=lambda r: r.rmse).chosen


def test_hot_urls_equals_brute_force(spark, sf001):
    lines = read_table(spark, sf001, "log_lines").where(F.col("path") == weblogs.ACCESS_LOG)
    parsed = lines.select("collected_at", "line_no", F.get(weblogs.fields(F.col("line")), 6).alias("url"),
                          F.unix_seconds(weblogs.access_time(weblogs.fields(F.col("line")))).alias("t")) \
        .where("t IS NOT NULL AND url IS NOT NULL").collect()
    parsed.sort(key=lambda r: (r.collected_at, r.line_no))
    seen, counts = None, {}
    for r in parsed:
        if seen is None or r.t >= seen - 61:
            for w in range(math.floor((r.t - 600) / 5) + 1, math.floor(r.t / 5) + 1):
                counts[(w * 5 + 600, r.url)] = counts.get((w * 5 + 600, r.url), 0) + 1
        seen = r.t if seen is None else max(seen, r.t)
    by_end = {}
    for (end, url), c in counts.items():
        by_end.setdefault(end, []).append((-c, url))
    want = set()
    for end, items in by_end.items():
        for rank, (c, url) in enumerate(sorted(items)[:5], 1):
            want.add((end, rank, url, -c))
    got = {(int(r.window_end.timestamp()), r.rank, r.url, r.requests)
           for r in weblogs.hot_urls(lines).collect()}
    assert got == want


def test_stats_store_leaves_out_transient_columns(spark, sf001):
    stored = streams.run_stats_store_load(spark, sf001)
    assert not set(streams.TRANSIENT) & set(stored.columns)
    direct = warehouse.visitor_stats(read_table(spark, sf001, "app_log"))
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, direct.collect()))


def test_product_stats_counts_clicks(spark, sf001):
    app = read_table(spark, sf001, "app_log")
    stats = warehouse.run_product_stats(spark, sf001)
    clicks = stats.agg(F.sum("click_ct")).first()[0]
    pages = warehouse.pages(app)
    want = pages.where((F.col("page.page_id") == "good_detail") & (F.col("page.item_type") == "sku_id")
                       & F.col("page.item").try_cast("long").isNotNull()).count()
    assert clicks == want
    kw = warehouse.product_keyword_stats(stats)
    assert kw.where("ct <= 0").count() == 0 and kw.count() > 0


def test_online_recommend_scores(spark, sf001):
    out = recommend.run_online_recommend(spark, sf001)
    rows = out.collect()
    assert rows
    per_event = {}
    for r in rows:
        per_event.setdefault(r.line_no, []).append(r)
    assert all(len(v) <= 20 for v in per_event.values())
    rated = {(r.user_id, r.product_id) for r in read_table(spark, sf001, "ratings").collect()}
    assert not any((r.user_id, r.product_id) in rated for r in rows)
