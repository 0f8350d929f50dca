"""Encounter models per specialty and year, and incomplete encounters, against NumPy."""

from __future__ import annotations

import math

import numpy as np
import pytest

from brute_force import current_encounters, distances, draw, lloyd
from sparkmeans.operators import grouped
from sparkmeans.plans.encounters import cluster_encounters_run


def finite(features) -> bool:
    return all(v is not None and math.isfinite(v) for v in features)


def groups(root: str, column: str, key) -> dict:
    found: dict = {}
    for features, value in current_encounters(root, column).values():
        if finite(features):
            found.setdefault(key(value), []).append(features)
    return {g: np.array(rows, np.float32) for g, rows in found.items()}


def expected_rows(points: np.ndarray, centroids: np.ndarray) -> list[tuple]:
    near = distances(points, centroids)
    owner = near.argmin(1)
    return [(c.tolist(), int((owner == j).sum()), float((near[owner == j, j] ** 2).sum())) for j, c in enumerate(centroids)]


def test_groups_do_not_depend_on_each_other_or_on_how_many_are_fitted_at_once(spark, tmp_path, monkeypatch):
    rng = np.random.default_rng(4)
    rows = [(i % 7 or None, [float(np.float32(v)) for v in rng.normal(i % 7, 2, 30)]) for i in range(200)]
    points = spark.createDataFrame(rows, "team int, features array<float>")
    names = [f"f{i}" for i in range(30)]
    together = grouped.fit_groups(points, "team", 4, 6, f"{tmp_path}/together", feature_names=names)[0].collect()
    monkeypatch.setattr(grouped, "MAX_GROUPS", 2)
    apart = grouped.fit_groups(points, "team", 4, 6, f"{tmp_path}/apart", feature_names=names)[0].collect()
    shown = [sorted((str(r["team"]), r["cluster_id"], r["n_points"], tuple(np.round(r["centroid"], 4))) for r in t) for t in (together, apart)]
    assert len(shown[0]) == 28 and shown[0] == shown[1]
    alone = np.array([f for g, f in rows if g == 3], np.float32)
    own = sorted((r["cluster_id"], r["centroid"]) for r in together if r["team"] == 3)
    assert np.allclose([c for _, c in own], lloyd(alone, draw(alone, 4), 6), atol=1e-5)
    none = grouped.fit_groups(points.limit(0), "team", 4, 6, f"{tmp_path}/none", feature_names=names)
    assert [t.count() for t in none] == [0, 0]


@pytest.fixture(scope="module")
def encounter_centroids(sf0001):
    points = np.array([f for f, in current_encounters(sf0001).values() if finite(f)], np.float32)
    return lloyd(points, draw(points, 5), 50)


def test_encounters_get_the_cluster_of_the_nearest_final_centroid(spark, sf0001, encounter_centroids):
    expected = {}
    for key, (features,) in current_encounters(sf0001).items():
        if finite(features):
            near = distances(np.array([features], np.float32), encounter_centroids)[0]
            expected[key] = (f"k{near.argmin()}", near.min())
        elif None not in features:
            expected[key] = ("", None)
    rows = {r["encounter_id"]: (r["cluster"], r["distance"]) for r in cluster_encounters_run(spark, sf0001).collect()}
    assert rows == {k: (c, d if d is None else pytest.approx(d)) for k, (c, d) in expected.items()}
