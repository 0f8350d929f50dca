"""Passes over many points: batch arithmetic equals the expressions, and points are prepared once for all models."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from sparkmeans.operators import kmeans as km
from sparkmeans.operators.model import KMeansModel
from sparkmeans.plans import encounters, settings, shapes

# Made-up points with ties, missing and non-finite values and uneven lengths.
POINTS = [
    [0.1, 0.2], [5.0, 0.0], [2.5, 0.0], [9.7, -3.3], [1e30, 1e30], [None, 1.0],
    [math.nan, 1.0], [math.inf, 1.0], [1.0], [1.0, 2.0, 3.0], [], None,
]
MODELS = [KMeansModel(((0.0, 0.0), (5.0, 0.0), (5.0, 0.0))), KMeansModel(((9.0, -3.0),))]


@pytest.fixture(scope="module")
def points(spark):
    rows = [(i, p) for i, p in enumerate(POINTS * 3)]
    return spark.createDataFrame(rows, "id long, features array<float>").repartition(5)


def test_sums_of_several_models_equal_the_expressions(points):
    for model, found in zip(MODELS, km._stats_many(points, MODELS, "features")):
        near = points.select("features", km.nearest_struct(model).alias("nb")).where("nb IS NOT NULL")
        rows = near.groupBy("nb.cluster_id").agg(
            F.count(F.lit(1)), F.sum(F.col("nb.distance") ** 2), F.sum(F.col("features")[0].cast("double"))
        ).collect()
        assert {r[0]: (r[1], pytest.approx(r[2]), pytest.approx(r[3])) for r in rows} == {
            j: (s.n, s.cost, s.sums[0]) for j, s in found.items()
        }


def test_an_update_of_many_small_partitions_takes_few_tasks(spark, points):
    scattered = points.repartition(60).persist()
    scattered.count()
    sc = spark.sparkContext
    sc.setJobGroup("one update", "one update")
    try:
        km._stats_many(scattered, MODELS, "features")
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
        scattered.unpersist()
    tracker = sc.statusTracker()
    stages = [s for j in tracker.getJobIdsForGroup("one update") for s in tracker.getJobInfo(j).stageIds]
    assert stages and all(tracker.getStageInfo(s).numTasks <= 2 * sc.defaultParallelism for s in stages)


@pytest.fixture
def bounded(monkeypatch):
    """The points of every search for bounds, with whether they were stored at that time."""
    seen, search = [], km.feature_bounds
    monkeypatch.setattr(km, "feature_bounds", lambda pts, *args: seen.append(pts.is_cached) or search(pts, *args))
    return seen


def write_shapes(spark, root):
    rows = [(i, "a", str(i % 7), str(i * i % 11), "c") for i in range(40)]
    table = spark.createDataFrame(rows, "point_id long, file_name string, x string, y string, class string")
    table.write.parquet(f"{root}/shape_points.parquet")


def test_cost_curve_prepares_its_points_once(spark, tmp_path, bounded):
    write_shapes(spark, tmp_path)
    curve = shapes.choose_k_cost_curve(spark, str(tmp_path), range(1, 4), 3)
    assert [r["k"] for r in curve.orderBy("k").collect()] == [1, 2, 3]
    assert bounded == [True]


def test_stability_prepares_its_points_once(spark, tmp_path, bounded):
    write_shapes(spark, tmp_path)
    pair = shapes.cluster_stability(spark, str(tmp_path), (3, 3)).first()
    assert (pair["adjusted_rand_index"], pair["n_points"]) == (1.0, 40)
    assert bounded == [True]


def test_encounter_costs_prepare_their_points_once(spark, tmp_path, bounded):
    cells = [F.col("id").cast("string").alias(c) for c in encounters.FEATURE_COLUMNS]
    rows = spark.range(30).select(F.col("id").alias("encounter_id"), F.current_timestamp().alias("recorded_at"), *cells)
    rows.write.parquet(f"{tmp_path}/encounters.parquet")
    costs = encounters.encounter_cost_by_k(spark, str(tmp_path), range(1, 3), 2)
    assert [r["n_assigned"] for r in costs.collect()] == [30, 30]
    assert bounded == [True]


def test_runs_over_one_source_share_its_bounds(spark, tmp_path, bounded):
    write_shapes(spark, tmp_path)
    run = {"source": "shape_points", "feature_columns": ["x", "y"], "label_column": "class", "iterations": 0}
    run |= {"partitions_number": 2, "init_set_id": None, "bounds_order": None}
    group = [run | {"run_id": i, "k": k, "seed": seed} for i, (k, seed) in enumerate([(2, 1), (3, None), (2, 1)])]
    rows = settings.run_group(spark, str(tmp_path), group, f"{tmp_path}/runs")
    assert [r[0] for r in rows] == [0, 0, 1, 1, 1, 2, 2]
    assert [r[3] for r in rows[:2]] == [r[3] for r in rows[5:]]
    assert bounded == [True]
