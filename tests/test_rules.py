"""Hand-computed clustering cases: the exact rules of assignment, update and bounds."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkmeans.operators import kmeans as km
from sparkmeans.operators.model import KMeansModel
from sparkmeans.plans.encounters import monthly_distance_drift
from sparkmeans.plans.runs import cluster


def points(spark, values):
    rows = [(i, [float(v) for v in (p if isinstance(p, (list, tuple)) else [p])]) for i, p in enumerate(values)]
    return spark.createDataFrame(rows, "id long, features array<float>")


def fit_assign(spark, values, init, iterations):
    model = KMeansModel(tuple(tuple(c if isinstance(c, (list, tuple)) else [c]) for c in init))
    pts = points(spark, values)
    fitted = km.fit(pts, model, iterations)
    labels = [r["cluster"] for r in km.assign_points(pts, fitted).orderBy("id").collect()]
    return fitted, labels


def test_two_blobs(spark):
    vals = [(0, 0), (0, 2), (2, 0), (2, 2), (10, 10), (10, 12), (12, 10), (12, 12)]
    model, labels = fit_assign(spark, vals, [(0, 0), (12, 12)], 1)
    assert model.centroids == ((1.0, 1.0), (11.0, 11.0))
    assert labels == ["k0"] * 4 + ["k1"] * 4


def test_zero_iterations_label_by_start(spark):
    model, labels = fit_assign(spark, [0, 2, 4, 10], [0, 2], 0)
    assert model.centroids == ((0.0,), (2.0,))
    assert labels == ["k0", "k1", "k1", "k1"]


def test_one_update_rounds_mean_to_float32(spark):
    model, labels = fit_assign(spark, [0, 2, 4, 10], [0, 2], 1)
    assert model.centroids[1][0] == 5.333333492279053
    assert labels == ["k0", "k0", "k1", "k1"]


def test_tie_goes_to_lower_cluster(spark):
    model, labels = fit_assign(spark, [0, 2, 4, 10], [0, 2], 2)
    assert model.centroids == ((1.0,), (7.0,))
    assert labels == ["k0", "k0", "k0", "k1"]


def test_tie_by_index_not_name(spark):
    init = [100.0] * 11
    init[2] = 1.0
    init[10] = -1.0
    _, labels = fit_assign(spark, [0], init, 0)
    assert labels == ["k2"]


def test_empty_cluster_moves_to_origin(spark):
    model, labels = fit_assign(spark, [1, 10, 13], [8, 100], 1)
    assert model.centroids == ((8.0,), (0.0,))
    assert labels == ["k1", "k0", "k0"]


def test_float32_subtraction(spark):
    _, labels = fit_assign(spark, [0.25], [-16777216.0, 16777216.0], 0)
    assert labels == ["k0"]


def test_one_cluster(spark):
    _, labels = fit_assign(spark, [1, 3], [0], 0)
    assert labels == ["k0", "k0"]


def test_non_finite_point_left_unassigned(spark):
    model, labels = fit_assign(spark, [1, 3, float("nan")], [0], 1)
    assert model.centroids == ((2.0,),)
    assert labels == ["k0", "k0", ""]


def test_more_clusters_than_points(spark):
    pts = points(spark, [1, 2])
    model, assigned = cluster(pts, 5, 3, 1, seed=42)
    assert model.k == 5
    assert assigned.count() == 2


def test_parameters_rejected(spark):
    pts = points(spark, [1, 2])
    for kw in ({"k": 0, "iterations": 1}, {"k": 1, "iterations": -1}):
        with pytest.raises(ValueError):
            cluster(pts, kw["k"], kw["iterations"], 1)
    with pytest.raises(ValueError):
        cluster(pts, 1, 1, 1, num_partitions=0)


def test_output_name_clash(spark):
    pts = points(spark, [1, 2]).withColumn("cluster", F.lit("x"))
    with pytest.raises(ValueError, match="cluster"):
        km.assign_points(pts, KMeansModel(((0.0,),)))


def test_uneven_start_set_rejected():
    with pytest.raises(ValueError):
        KMeansModel(((0.0, 1.0), (1.0,)))


def test_bounds_numeric_and_text(spark):
    rows = spark.createDataFrame([("2",), ("9",), ("10",), ("14",)], "v string")
    text = km.text_bounds(rows, ["v"]).first()
    assert (text["lo"], text["hi"]) == (10.0, 9.0)
    pts = rows.select(F.array(F.col("v").cast("float")).alias("features"))
    num = km.feature_bounds(pts, 1).first()
    assert (num["lo"], num["hi"], num["n_rows"]) == (2.0, 14.0, 4)


def test_seeded_draw_repeats_and_stays_in_bounds(spark):
    rng = np.random.default_rng(3)
    vals = [tuple(map(float, rng.uniform(-5, 5, size=2))) for _ in range(50)]
    pts = points(spark, vals)
    a = km.start_model(pts, 4, 2, seed=7)
    b = km.start_model(pts, 4, 2, seed=7)
    assert a.centroids == b.centroids
    arr = np.array(vals, dtype=np.float32)
    for c in a.centroids:
        assert all(arr[:, i].min() <= c[i] <= arr[:, i].max() for i in range(2))


def test_lloyd_matches_numpy_brute_force(spark):
    """Every update equals a float32/float64 NumPy Lloyd step over the same points."""
    rng = np.random.default_rng(11)
    # Made-up points for the test: three noisy groups plus repeated rows.
    base = np.concatenate([rng.normal(m, 1.0, size=(40, 3)) for m in (0.0, 6.0, 12.0)]).astype(np.float32)
    base = np.concatenate([base, base[:5]])
    start = base[[0, 50, 100, 3]].astype(np.float32)
    pts = spark.createDataFrame([(i, [float(v) for v in p]) for i, p in enumerate(base)], "id long, features array<float>")
    model = km.fit(pts, KMeansModel(tuple(map(tuple, start.tolist()))), 6)
    c = start.copy()
    for _ in range(6):
        d = np.sqrt((((c[None, :, :] - base[:, None, :]).astype(np.float64)) ** 2).sum(-1))
        owner = np.argmin(d, axis=1)
        new = np.zeros_like(c)
        for j in range(len(c)):
            m = owner == j
            if m.any():
                new[j] = np.float32(base[m].astype(np.float64).sum(0) / m.sum())
        if np.array_equal(new, c):
            break
        c = new
    assert np.array_equal(np.array(model.centroids, dtype=np.float32), c)


def test_resumed_run_equals_uninterrupted(spark, tmp_path):
    from sparkmeans.operators.resumable import resumable_fit

    pts = points(spark, [0, 1, 2, 8, 9, 10, 20, 21])
    start = KMeansModel(((0.0,), (1.0,), (2.0,)))
    folder = str(tmp_path / "state")
    stopped = resumable_fit(spark, pts, start, 6, folder, stop_after=2)
    assert stopped.updates_run == 2
    resumed = resumable_fit(spark, pts, start, 6, folder)
    whole = km.fit(pts, start, 6)
    assert resumed.centroids == whole.centroids


def test_distance_is_float32_difference_float64_sum(spark):
    df = spark.createDataFrame([([0.1, 0.2],)], "features array<float>")
    from sparkmeans.functions.distance import euclidean

    got = df.select(euclidean("features", [1.0, 3.0]).alias("d")).first()["d"]
    a = np.float32(np.float32(1.0) - np.float32(0.1))
    b = np.float32(np.float32(3.0) - np.float32(0.2))
    assert got == math.sqrt(float(a) * float(a) + float(b) * float(b))


def test_monthly_distance_drift_by_hand(spark):
    # Made-up clustering result for the test: an unassigned row, a row without
    # a time and a repeated row, which counts twice.
    rows = [
        ("a", dt.datetime(2020, 1, 5), "c0", 1.0),
        ("b", dt.datetime(2020, 1, 20), "c1", 3.0),
        ("b", dt.datetime(2020, 1, 20), "c1", 3.0),
        ("c", dt.datetime(2020, 2, 1), "c0", 2.0),
        ("d", dt.datetime(2020, 2, 10), "", None),
        ("e", None, "c1", 4.0),
    ]
    df = spark.createDataFrame(rows, "encounter_id string, admitted_at timestamp_ntz, cluster string, distance double")
    got = {r["month"]: r for r in monthly_distance_drift(df).collect()}
    overall = 13.0 / 5.0
    assert set(got) == {"2020-01", "2020-02", None}
    jan, feb, none = got["2020-01"], got["2020-02"], got[None]
    assert (jan["n"], feb["n"], none["n"]) == (3, 1, 1)
    assert abs(jan["mean_distance"] - 7.0 / 3.0) < 1e-12 and jan["max_distance"] == 3.0
    assert abs(jan["relative_mean"] - (7.0 / 3.0) / overall) < 1e-12
    assert abs(feb["relative_mean"] - 2.0 / overall) < 1e-12
    assert none["mean_distance"] == 4.0 and abs(none["relative_mean"] - 4.0 / overall) < 1e-12


def test_vectors_of_another_length_have_no_nearest_centroid_in_either_form(spark):
    from sparkmeans.functions.distance import nearest

    points = spark.sql("SELECT explode(array(array(1F), array(1F, 2F), array(1F, 2F, 3F))) AS features")
    for spelled in (True, False):
        found = points.select(nearest("features", [[1.0, 2.0], [5.0, 5.0]], spelled).alias("n")).collect()
        assert [r["n"] and r["n"]["cluster_id"] for r in found] == [None, 0, None]


def test_a_delay_just_over_two_hours_is_late(spark):
    from sparkmeans.streaming.arrivals import is_late

    rows = spark.sql(
        "SELECT TIMESTAMP'2024-06-01 00:00:00' AS event_time, explode(array("
        "TIMESTAMP'2024-06-01 02:00:00', TIMESTAMP'2024-06-01 02:00:00.5')) AS arrival_time"
    )
    assert [r[0] for r in rows.select(is_late()).collect()] == [False, True]
