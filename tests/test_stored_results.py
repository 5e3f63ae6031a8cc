"""Results that jobs store: a second run replaces the first or adds to it, and readers get what is stored."""

from __future__ import annotations

from pyspark.sql import Observation
from pyspark.sql import functions as F

from shoplens.plans import recommend, sensors, weblogs
from shoplens.streaming.store import replace_table

RATINGS = "user_id bigint, product_id bigint, score double, ts bigint"


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_a_result_replaces_the_previous_one(spark, tmp_path):
    first = spark.createDataFrame([(1, 10, 4.0, 5), (1, 11, 3.0, 6)], RATINGS)
    second = spark.createDataFrame([(2, 12, 4.0, 7)], RATINGS)
    before = replace_table(recommend.most_rated(first), f"{tmp_path}/most")
    assert rows(before) == [(10, 1), (11, 1)]
    assert rows(replace_table(recommend.most_rated(second), f"{tmp_path}/most")) == [(12, 1)]
    assert rows(before) == [(10, 1), (11, 1)]  # readers of the old result can finish
    assert rows(replace_table(recommend.most_rated(second.limit(0)), f"{tmp_path}/most")) == []


def test_latest_scores_are_upserted(spark, tmp_path):
    batches = [[(1, 10, 4.0, 5), (1, 11, 3.0, 6), (2, 10, 1.0, 1)],
               [(1, 10, 2.0, 9), (1, 11, 5.0, 2), (1, 11, 5.0, 2), (3, 7, 1.5, 4)]]
    store = recommend.score_store(spark, f"{tmp_path}/scores")
    for version, batch in enumerate(batches):
        for _ in range(2):  # a batch that runs again changes nothing
            recommend.upsert_latest_scores(spark.createDataFrame(batch, RATINGS), store, version)
    assert rows(store.read()) == [(1, 10, 2.0, 9, 2), (1, 11, 3.0, 6, 3), (2, 10, 1.0, 1, 1), (3, 7, 1.5, 4, 1)]
    history = recommend.rating_history(store.read(), keep=1)
    assert [(r.user_id, r.rank, r.product_id) for r in history.orderBy("user_id").collect()] == [(1, 1, 10), (2, 1, 10), (3, 1, 7)]


def test_lists_are_stored_best_first(spark, tmp_path):
    pairs = spark.createDataFrame([(1, 2, 0.5), (1, 3, 0.9), (1, 4, 0.5), (2, 1, 0.5)], "product_id bigint, other_id bigint, score double")
    stored = recommend.store_lists(pairs, "product_id", "other_id", f"{tmp_path}/lists")
    assert rows(stored) == rows(pairs)
    lists = spark.read.parquet(f"{tmp_path}/lists/v=0").where("product_id = 1").first()["items"]
    assert [tuple(i) for i in lists] == [(3, 0.9), (2, 0.5), (4, 0.5)]


def test_long_lists_are_stored_in_pages(spark, tmp_path):
    pairs = spark.range(25).selectExpr("1L AS product_id", "id AS other_id", "cast(id % 5 AS double) AS score")
    stored = recommend.store_lists(pairs, "product_id", "other_id", f"{tmp_path}/lists", page=10)
    assert rows(stored) == rows(pairs)
    pages = [r["items"] for r in spark.read.parquet(f"{tmp_path}/lists/v=0").orderBy("page").collect()]
    assert [len(p) for p in pages] == [10, 10, 5]
    assert [i.other_id for p in pages for i in p] == sorted(range(25), key=lambda i: (-(i % 5), i))


def test_products_with_the_same_tags_share_a_list(spark, tmp_path, monkeypatch):
    tags = [["eco"], ["ECO", "eco new"], ["sale"]]
    products = spark.createDataFrame([(i, tags[i % 3]) for i in range(60)] + [(60, [])], "product_id bigint, tags array<string>")
    stored = recommend.store_similar_by_tags(products, f"{tmp_path}/few")
    found = {(r.product_id, r.other_id): r.score for r in stored.collect()}
    alike = {(a, b) for a in range(60) for b in range(60) if a != b and (a % 3 == b % 3 or {a % 3, b % 3} == {0, 1})}
    assert found.keys() == alike and stored.count() == len(alike)
    assert all((s == 1) == (a % 3 == b % 3) and s == found[b, a] for (a, b), s in found.items())
    assert spark.read.parquet(f"{tmp_path}/few/lists/v=0").selectExpr("sum(size(items))").first()[0] == 5
    monkeypatch.setattr(recommend, "TAG_GROUP", 4)  # many products with the same tags are several groups
    assert {(r.product_id, r.other_id) for r in recommend.content_similarity(products).collect()} == alike


def rows_with_nulls(df):
    return [tuple(r) for r in df.collect()]


def test_filters_report_what_they_drop(spark, tmp_path):
    lines = spark.createDataFrame([(weblogs.ACCESS_LOG, 1, "a " * 12), (weblogs.ACCESS_LOG, 2, "a b"), (weblogs.ACCESS_LOG, 3, ""),
                                   ("other", 4, "a b")], "path string, line_no bigint, line string")
    counts = Observation("test_filters")
    kept = weblogs.store_filtered(weblogs.log_field_filter(lines, observation=counts), counts, f"{tmp_path}/o")
    assert [r.line_no for r in kept.collect()] == [1]
    assert rows(spark.read.parquet(f"{tmp_path}/o/counts/v=0")) == [(1, 2)]


def test_base_fields_are_stored_by_date(spark, tmp_path):
    base = spark.createDataFrame([(1, 1_772_409_600_000), (2, 1_772_409_599_999)], "line_no bigint, server_time bigint")
    stored = weblogs.store_base_fields(base, f"{tmp_path}/base")
    assert {r.line_no: str(r.dt) for r in stored.collect()} == {1: "2026-03-02", 2: "2026-03-01"}
    assert (tmp_path / "base" / "v=0" / "dt=2026-03-02").is_dir()


def test_late_readings_correct_their_windows(spark, tmp_path):
    # seconds of event time in the order of arrival; the third is late, the last too late
    readings = spark.createDataFrame([(k, 1, t, float(k)) for k, t in enumerate([1, 20, 5, 200, 6])],
                                     "event_id bigint, sensor_id bigint, s bigint, value double").select(
        "event_id", "sensor_id", F.timestamp_seconds("s").alias("ts"), "value")
    sent = sensors.store_late_routing(sensors.late_data_routing(readings), f"{tmp_path}/o")
    assert [r.status for r in sent.orderBy("event_id").collect()] == ["on_time", "on_time", "late", "on_time", "too_late"]
    side = spark.read.parquet(f"{tmp_path}/o/readings/v=0/status=too_late")
    assert [r.event_id for r in side.collect()] == [4]
    windows = sensors.late_windows(spark, f"{tmp_path}/o")
    assert [r.cnt for r in windows.read(before=1).orderBy("window_start").collect()] == [1, 1, 1]
    assert [(r.cnt, r.total) for r in windows.read().orderBy("window_start").collect()] == [(2, 2.0), (1, 1.0), (1, 3.0)]


def test_high_readings_have_their_own_output(spark, tmp_path):
    readings = spark.createDataFrame([(1, 1, 31.0), (2, 1, 30.0)], "event_id bigint, sensor_id bigint, value double").withColumn(
        "ts", F.timestamp_seconds("event_id"))
    assert sensors.store_routes(sensors.temperature_routing(readings), f"{tmp_path}/o").count() == 2
    assert [r.event_id for r in spark.read.parquet(f"{tmp_path}/o/v=0/route=high").collect()] == [1]


def test_factor_models_take_long_ids(spark):
    # made-up ratings with ids that need more than 32 bits
    far = 10 ** 12
    ratings = spark.createDataFrame([(far + u, far + p, float(1 + (u + p) % 5), 0) for u in range(12) for p in range(9) if (u + p) % 4],
                                    "user_id long, product_id long, score double, ts long")
    recommended = recommend.als_recommend(ratings, n=3).collect()
    assert {r.user_id for r in recommended} == {r.user_id for r in ratings.collect()}
    assert {r.product_id for r in recommended} <= {far + p for p in range(9)}
    assert {r.product_id for r in recommend.als_item_similarity(ratings, min_score=-1.0).collect()} == {far + p for p in range(9)}
    assert len(recommend.als_tune(ratings, ranks=(2,), regs=(0.1,), iters=2).collect()) == 1
