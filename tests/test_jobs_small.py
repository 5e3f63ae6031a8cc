"""Jobs on small hand-made rows: boundaries, ties, malformed input and the rules they must keep."""

from __future__ import annotations

import datetime as dt

from shoplens.plans import areas, detect, orders, rewards, sensors, weblogs

UTC = dt.timezone.utc


def _ts(s):
    return dt.datetime.fromisoformat(s)


def _lines(spark, rows, path="/data/applog/app.log"):
    return spark.createDataFrame(
        [("h1", path, i, line, _ts("2026-03-02 00:00:00")) for i, line in enumerate(rows)],
        "host string, path string, line_no long, line string, collected_at timestamp")


def test_app_log_collect_reasons(spark):
    # made-up log lines covering each rejection rule
    rows = ['{"en":"start","x":1}', "start but not json", "   ", "", "1772409734235|{\"cm\":{}}",
            "1772409734235|{}|extra", "177240973423|{}", "1772409734235|not json", "a|b|c"]
    got = {r.line_no: (r.log_type, r.reason, r.topic) for r in weblogs.app_log_collect(_lines(spark, rows)).collect()}
    assert got == {
        0: ("start", None, "topic_start"), 1: ("start", "not_json", None), 2: ("event", "empty", None),
        3: ("event", "empty", None), 4: ("event", None, "topic_event"), 5: ("event", "bad_split", None),
        6: ("event", "bad_timestamp", None), 7: ("event", "not_json", None), 8: ("event", "bad_split", None)}


def test_app_log_fields_and_events(spark):
    # a made-up event line: one good event, one without a name, one with a numeric name
    line = ('1772409734235|{"cm":{"mid":"m1","uid":"7","vc":"3"},"ap":"app","et":['
            '{"ett":"1772409726864","en":"ad","kv":{"a":"1"}},{"ett":"5"},{"en":7},{"en":"","ett":"1"},'
            '{"en":"x","ett":"abc"}]}')
    base = weblogs.app_log_base_fields(weblogs.app_log_collect(_lines(spark, [line, "1772409734235|{bad"])))
    rows = base.collect()
    assert len(rows) == 1 and rows[0].mid == "m1" and rows[0].os == "" and rows[0].server_time == 1772409734235
    ev = sorted((r.pos, r.event_name, r.event_time) for r in weblogs.app_log_explode_events(base).collect())
    assert ev == [(0, "ad", 1772409726864), (4, "x", None)]


def test_access_log_etl_rules(spark):
    good = ('192.0.2.1 - - [02/Mar/2026:01:02:50 +0000] "GET /a HTTP/1.1" 200 43 "https://r" '
            '"Mozilla/5.0 (X11;" "x"')
    rows = [good, good.replace(" 200 ", " 404 "), good.replace("02/Mar", "31/Feb"),
            "192.0.2.1 - - [02/Mar/2026:01:02:50 +0000] \"GET", good + "   "]
    df = _lines(spark, rows, "/var/log/web/access.log")
    got = sorted((r.line_no, r.status, r.referer, r.user_agent) for r in weblogs.access_log_etl(df).collect())
    assert got == [(0, 200, "https://r", '"Mozilla/5.0 (X11;"'), (4, 200, "https://r", '"Mozilla/5.0 (X11;"')]
    kept = [r.line_no for r in weblogs.log_field_filter(df).collect()]
    assert sorted(kept) == [0, 1, 2, 4]


def test_rating_log_extract_rules(spark):
    rows = ["INFO PRODUCT_RATING_PREFIX:1|2|3.5|100", "INFO PRODUCT_RATING_PREFIX: 1 | 2 | 4 | 100 |x",
            "INFO PRODUCT_RATING_PREFIX:1|2|3", "INFO PRODUCT_RATING_PREFIX:1|x|3|100",
            "INFO product_rating_prefix:1|2|3|4", "PRODUCT_RATING_PREFIX:9|8|1|7 PRODUCT_RATING_PREFIX:1|1|1|1"]
    got = sorted(tuple(r) for r in weblogs.rating_log_extract(_lines(spark, rows, "/var/log/recsvc/agent.log"))
                 .collect())
    assert got == [(0, 1, 2, 3.5, 100), (1, 1, 2, 4.0, 100)]


def _readings(spark, rows):
    return spark.createDataFrame(
        [(i, s, _ts(t), float(v)) for i, (s, t, v) in enumerate(rows)],
        "event_id long, sensor_id long, ts timestamp, value double")


def _rise_brute(rows, dur):
    out = []
    by = {}
    for i, (s, t, v) in enumerate(rows):
        by.setdefault(s, []).append((_ts(t), i, v))
    for s, rs in by.items():
        rs.sort()
        prev, due, rise = None, None, None
        for t, _, v in rs:
            if due is not None and due <= t:
                out.append((s, rise, due))
                due = None
            if prev is not None:
                if v > prev and due is None:
                    rise, due = t, t + dt.timedelta(seconds=dur)
                elif v < prev and due is not None and t < due:
                    due = None
            prev = v
        if due is not None:
            out.append((s, rise, due))
    return sorted(out)


def test_sustained_rise_matches_timer_semantics(spark):
    rows = [(1, "2024-01-01 00:00:00", 1), (1, "2024-01-01 00:00:01", 2), (1, "2024-01-01 00:00:05", 2),
            (1, "2024-01-01 00:00:11", 3), (1, "2024-01-01 00:00:12", 1), (1, "2024-01-01 00:00:13", 5),
            (1, "2024-01-01 00:00:20", 4),
            (2, "2024-01-01 00:00:00", 5), (2, "2024-01-01 00:00:03", 6), (2, "2024-01-01 00:00:13", 1),
            (2, "2024-01-01 00:00:14", 2), (2, "2024-01-01 00:00:24", 3), (2, "2024-01-01 00:00:25", 4)]
    got = sorted((r.sensor_id, r.rise_ts, r.alert_ts) for r in sensors.sustained_rise_alert(_readings(spark, rows)).collect())
    assert got == _rise_brute(rows, 10)


def test_value_jump_and_moving_average(spark):
    rows = [(1, "2024-01-01 00:00:00", 1.0), (1, "2024-01-01 00:00:01", 11.0), (1, "2024-01-01 00:00:02", 12.0),
            (1, "2024-01-01 00:10:00", 30.0), (2, "2024-01-01 00:00:00", 50.0)]
    r = _readings(spark, rows)
    jumps = sorted((x.event_id, x.previous, x.current) for x in sensors.value_jump_alert(r).collect())
    assert jumps == [(1, 1.0, 11.0), (3, 12.0, 30.0)]
    avg = {x.event_id: (x.cnt, round(x.avg, 6)) for x in sensors.moving_average(r).collect()}
    assert avg == {0: (1, 1.0), 1: (2, 6.0), 2: (3, 8.0), 3: (3, round(53 / 3, 6)), 4: (1, 50.0)}


def test_late_data_routing_labels(spark):
    # the largest time seen is 2:00, so the watermark is 1:58
    rows = [(1, "2024-01-01 00:02:00", 1.0), (1, "2024-01-01 00:00:50", 1.0), (1, "2024-01-01 00:00:10", 1.0),
            (1, "2024-01-01 00:01:59", 1.0), (2, "2024-01-01 00:00:58", 1.0)]
    got = {r.event_id: r.status for r in sensors.late_data_routing(_readings(spark, rows)).collect()}
    assert got == {0: "on_time", 1: "late", 2: "too_late", 3: "on_time", 4: "late"}


def test_login_failures_overlap_and_reset(spark):
    rows = [(1, 0, "2024-01-01 00:00:00.0", True), (1, 1, "2024-01-01 00:00:01.0", True),
            (1, 2, "2024-01-01 00:00:01.5", True), (1, 3, "2024-01-01 00:00:02", False),
            (1, 4, "2024-01-01 00:00:02.5", True), (1, 5, "2024-01-01 00:00:04.5", True),
            (2, 6, "2024-01-01 00:00:00", True)]
    df = spark.createDataFrame([(u, e, _ts(t), f) for u, e, t, f in rows],
                               "user_id long, event_id long, ts timestamp, failed boolean")
    got = sorted((r.first_event_id, r.second_event_id) for r in detect.login_failures(df).collect())
    assert got == [(0, 1), (1, 2)]


def test_order_payment_status_boundaries(spark):
    oi = spark.createDataFrame([(1, "2026-03-02 00:00:00"), (2, "2026-03-02 00:00:00"), (3, "2026-03-02 00:00:00"),
                                (3, "2026-03-02 00:00:00")], "id long, create_time string")
    pay = spark.createDataFrame([(10, 1, "2026-03-02 00:14:59"), (11, 2, "2026-03-02 00:15:00"),
                                 (12, 4, "2026-03-02 00:01:00"), (13, 3, None)],
                                "id long, order_id long, callback_time string")
    got = {r.order_id: r.status for r in orders.order_payment_status(oi, pay).collect()}
    assert got == {1: "paid", 2: "paid_late", 3: "timeout", 4: "pay_without_create"}
    tout = {r.order_id: r.status for r in orders.order_timeout(oi, pay).collect()}
    assert tout == {1: "paid", 2: "timeout", 3: "timeout"}


def test_share_remark_example(spark):
    clicks = spark.createDataFrame([(1, "A")] * 3 + [(1, "B")] * 2 + [(1, "C")], "product_id long, city_id string")
    products = spark.createDataFrame([(1, "P")], "product_id long, product_name string")
    cities = spark.createDataFrame([("A", "A", "X"), ("B", "B", "X"), ("C", "C", "X")],
                                   "city_id string, city_name string, area string")
    r = areas.area_top_products(clicks, products, cities).collect()
    assert [(x.clicks, x.rank, x.city_remark) for x in r] == [(6, 1, "A 50%, B 33%, other 17%")]


def test_streaks_and_leaderboard(spark):
    days = ["2024-01-01", "2024-01-02", "2024-01-03", "2024-01-05", "2024-01-06"]
    rows = [(i, 1, dt.date.fromisoformat(d), 101) for i, d in enumerate(days)] + [(9, 2, dt.date(2024, 1, 1), 100)]
    p = spark.createDataFrame(rows, "event_id long, user_id long, day date, points long")
    got = sorted(r.event_id for r in rewards.consecutive_day_streaks(p).collect())
    assert got == [0, 1, 2]
    incl = rewards.consecutive_day_streaks(p.where("user_id = 2"), inclusive=True, days=1).count()
    assert incl == 1
    board = [(r.rank, r.user_id, r.rewards, r.lead) for r in rewards.redemption_leaderboard(p).collect()]
    assert board == [(1, 1, (505 - 215) // 19, (505 - 215) // 19), (2, 2, 0, 0)]


def test_cell_mutations_and_scan(spark):
    from shoplens.plans import cells

    base = cells.rows_to_cells(spark.createDataFrame([("r1", "apple", 3, None), ("r2", "pear", 5, "x")],
                                                     "id string, name string, qty int, note string"),
                               "id", "f", ts=1)
    assert base.where("row_key = 'r1'").count() == 2  # the null note is not stored
    schema = "row_key string, family string, qualifier string, ts long, value string, op string"
    muts = spark.createDataFrame([
        ("r1", "f", "qty", 2, "4", "put"), ("r1", "f", "qty", 3, "5", "put"), ("r1", "f", "qty", 4, "6", "put"),
        ("r1", "f", "qty", 4, None, "delete_latest"),
        ("r2", "f", "name", 2, None, "delete_column"), ("r2", "f", "name", 3, "fig", "put"),
        ("r2", "f", None, 1, None, "delete_row")], schema)
    out = cells.cell_mutations(base, muts, versions=2)
    got = sorted((r.row_key, r.qualifier, r.ts, r.value) for r in out.collect())
    assert got == [("r1", "name", 1, "apple"), ("r1", "qty", 2, "4"), ("r1", "qty", 3, "5"),
                   ("r2", "name", 3, "fig")]
    wide = cells.cell_scan(out, family="f", qualifiers=["name", "qty"]).collect()
    assert sorted((r.row_key, r.name, r.qty) for r in wide) == [("r1", "apple", "5"), ("r2", "fig", None)]
    keys = spark.createDataFrame([("r2",)], "row_key string")
    assert [r.row_key for r in cells.cell_scan(out, keys=keys).collect()] == ["r2"]


def _java_hash(s, factor):
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (h * 31 + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    h = h - (1 << 32) if h >= 1 << 31 else h
    v = (h * factor) & 0xFFFFFFFF
    return v - (1 << 32) if v >= 1 << 31 else v


def test_sql_functions_and_partitions(spark):
    import pyarrow as pa
    import pyarrow.compute as pc

    from shoplens.functions import udfs

    udfs.register_functions(spark)
    # made-up names in several scripts, with an emoji outside the basic plane
    names = ["", "sensor_1", "Jumo Slim 台灯 552", "Câble 😀 x", "a" * 40, None]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r.h for r in df.select(udfs.java_hash_times("name", 23).alias("h")).collect()]
    assert got == [None if n is None else _java_hash(n, 23) for n in names]
    parts = spark.sql("SELECT p.* FROM VALUES ('sensor_1'), ('a__b') t(s), LATERAL split_parts(t.s, '_') p").collect()
    assert sorted((r.word, r.length) for r in parts) == [("", 0), ("1", 1), ("a", 1), ("b", 1), ("sensor", 6)]
    assert udfs.split_parts(df.where("name = 'sensor_1'"), "name").count() == 2
    vals = spark.createDataFrame([("k", 1), ("k", 2), ("j", 5)], "k string, v long")
    assert {r.k: r.avg for r in udfs.average(vals, ["k"], "v", integer=True).collect()} == {"k": 1, "j": 5}
    assert {r.k: r.avg for r in udfs.average(vals, ["k"], "v").collect()} == {"k": 1.5, "j": 5.0}
    doubled = udfs.map_partitions(vals, lambda b, f: pa.RecordBatch.from_arrays(
        [b.column(0), pc.multiply(b.column(1), f)], names=["k", "v"]), "k string, v long", setup=lambda: 2)
    assert sorted(r.v for r in doubled.collect()) == [2, 4, 10]
