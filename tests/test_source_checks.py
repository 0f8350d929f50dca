"""Checks of clustering sources before a fit."""

from __future__ import annotations

import os

import pytest

from conftest import duck_rows, rows_of
from sparkmeans.operators import kmeans as km
from sparkmeans.operators.checks import profile_features
from sparkmeans.operators.model import KMeansModel
from sparkmeans.plans import sources

NAN, INF = float("nan"), float("inf")
TABLES = ["shape_points", "flower_samples", "encounters", "part", "embeddings", "lineitem"]


def vectors(spark, rows):
    return spark.createDataFrame([(r,) for r in rows], "features array<float>")


def test_each_row_counts_once_and_the_first_problem_is_named(spark):
    cases = {
        "empty": ([], (0, 0, 0, 0, None, None, "empty")),
        "uneven": ([[1.0], [1.0, 2.0], None], (3, 1, 0, 2, 1, 2, "uneven")),
        "unusable": ([[NAN, None], [INF, 1.0], None], (3, 2, 1, 0, 2, 2, "nothing usable")),
        "good": ([[NAN, 1.0], [1.0, 1.0], [1.0, 1.0]], (3, 0, 1, 2, 2, 2, None)),
    }
    for rows, expected in cases.values():
        assert tuple(profile_features(vectors(spark, rows)).first()) == expected
    assert tuple(profile_features(vectors(spark, []), width=4).first()) == (0, 0, 0, 0, 4, 4, "empty")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sources_equal_plain_sql(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    if not os.path.isdir(root):
        pytest.skip("no such tables")
    expected = duck_rows(root, sources.CHECK_SOURCES_BEFORE_FIT_SQL, TABLES)
    assert rows_of(sources.check_sources_before_fit(spark, root)) == expected


def test_a_fit_stops_before_its_first_update_and_says_why(spark):
    model, updates = KMeansModel(((0.0, 0.0), (1.0, 1.0))), []
    for rows, problem in (
        ([], "sensors: empty"),
        ([[1.0, 2.0], [1.0, 2.0, 3.0]], "sensors: uneven: .* from 2 to 3 values"),
        ([[NAN, 2.0]], "sensors: nothing usable"),
        ([[1.0]], "sensors: .* 1 values, the centroids 2"),
    ):
        with pytest.raises(ValueError, match=problem):
            km.fit(vectors(spark, rows), model, 3, source="sensors", on_update=lambda *a: updates.append(a))
    assert not updates
