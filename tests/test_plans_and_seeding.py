"""Plan shape of the hot path, seedings among the points, and restartable streams."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
from sparkmeans.operators import kmeans as km
from sparkmeans.operators.model import KMeansModel


def blobs(spark, n=60, seed=5):
    rng = np.random.default_rng(seed)
    # Made-up points for the test: three separated groups.
    pts = np.concatenate([rng.normal(c, 0.5, size=(n, 2)) for c in ((0, 0), (10, 0), (0, 10))]).astype(np.float32)
    rows = [(i, [float(a), float(b)]) for i, (a, b) in enumerate(pts)]
    return spark.createDataFrame(rows, "id long, features array<float>"), pts


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_assignment_is_a_narrow_projection(spark):
    pts, _ = blobs(spark)
    plan = plan_text(km.assign_points(pts, KMeansModel(((0.0, 0.0), (5.0, 5.0)))))
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_update_has_one_exchange_of_partial_sums(spark):
    pts, _ = blobs(spark)
    model = KMeansModel(((0.0, 0.0), (5.0, 5.0)))
    agg = pts.select(km.nearest_struct(model).alias("nb"), "features").groupBy("nb.cluster_id").agg(
        F.sum(F.col("features")[0])
    )
    plan = plan_text(agg)
    assert plan.count("Exchange") == 1
    assert "partial_sum" in plan


def brute_ari(a, b):
    from collections import Counter
    from math import comb

    n = len(a)
    nij = Counter(zip(a, b))
    sa = sum(comb(v, 2) for v in Counter(a).values())
    sb = sum(comb(v, 2) for v in Counter(b).values())
    h = sum(comb(v, 2) for v in nij.values())
    e = sa * sb / comb(n, 2)
    return (h - e) / ((sa + sb) / 2 - e)


def test_pairwise_adjusted_rand_matches_brute_force(spark):
    from sparkmeans.plans.common import pairwise_adjusted_rand

    rng = np.random.default_rng(9)
    a = rng.integers(0, 4, size=300).tolist()
    b = [x if rng.random() < 0.7 else int(rng.integers(0, 5)) for x in a]
    rows = [(0, x, y) for x, y in zip(a, b)] + [(1, x, x) for x in a]
    df = spark.createDataFrame(rows, "pair int, a int, b int")
    cells = df.groupBy("pair", "a", "b").agg(F.count(F.lit(1)).cast("double").alias("nij"))
    got = {r["pair"]: r["adjusted_rand_index"] for r in pairwise_adjusted_rand(cells).collect()}
    assert abs(got[0] - brute_ari(a, b)) < 1e-12
    assert abs(got[1] - 1.0) < 1e-12


def test_models_fitted_together_match_each_fitted_alone(spark):
    pts, arr = blobs(spark)
    starts = [KMeansModel(tuple(tuple(float(v) for v in arr[i * 37]) for i in range(k))) for k in (2, 3, 4)]
    together = km.lloyd_many(pts, starts, 6, features_col="features")
    for start, joint in zip(starts, together):
        alone = km.lloyd_many(pts, [start], 6, features_col="features")[0]
        assert np.allclose(np.array(joint.centroids), np.array(alone.centroids), rtol=1e-6, atol=1e-6)


def test_both_distance_forms_pick_the_same_centroid(spark):
    model = KMeansModel(((0.0, 0.0), (2.0, 0.0), (0.0, 2.0)))
    # Made-up rows for the test: a tie, a NaN, an infinity, a null element and a null array.
    rows = [
        (0, [1.0, 0.0]),
        (1, [1.9, 0.1]),
        (2, [float("nan"), 1.0]),
        (3, [float("inf"), 0.0]),
        (4, [None, 1.0]),
        (5, None),
        (6, [-3.0, 5.0]),
    ]
    df = spark.createDataFrame(rows, "id long, features array<float>")
    out = df.select(
        "id",
        km.nearest_struct(model, "features", True).alias("a"),
        km.nearest_struct(model, "features", False).alias("b"),
    ).orderBy("id").collect()
    for r in out:
        assert r["a"] == r["b"], r["id"]
    assert out[0]["a"]["cluster_id"] == 0
    assert out[1]["a"]["cluster_id"] == 1
    assert out[6]["a"]["cluster_id"] == 2
    assert out[5]["a"] is None
