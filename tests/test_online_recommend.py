"""Online recommendations from product factors, compared with every product."""

from __future__ import annotations

import numpy as np

from shoplens.plans import recommend


def test_nearest_unrated_products_for_light_and_heavy_raters(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(60, 4)) + 0.8
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    sims = unit @ unit.T
    factors = spark.createDataFrame([(p, [float(x) for x in v]) for p, v in enumerate(vectors)], "id long, features array<double>")
    # user 1 rated the 40 products nearest to product 0, user 2 only two, user 3 none
    nearest = [int(p) for p in np.argsort(-sims[0])]
    rated = {1: nearest[:40], 2: [0, nearest[1]], 3: []}
    ratings = spark.createDataFrame([(u, p, 4.0, 100) for u, ps in rated.items() for p in ps],
                                    "user_id long, product_id long, score double, ts long")
    events = spark.createDataFrame([(10 + u, u, 0) for u in rated], "line_no long, user_id long, rated long")
    got = {}
    for r in recommend.near_unrated(events, ratings, recommend.unit_vectors(factors), 5, -0.5).collect():
        got.setdefault(r.line_no - 10, set()).add(r.cand)
    assert got == {u: set([p for p in nearest if p != 0 and p not in ps and sims[0, p] > -0.5][:5]) for u, ps in rated.items()}
