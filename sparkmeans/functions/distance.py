"""Euclidean distance and nearest-centroid expressions.

Arithmetic follows the clustering rules exactly: each coordinate difference
``centroid - point`` is taken in float32, squared and summed left to right in
float64, and the square root is taken last. The nearest centroid is the one
with the least finite distance; equal distances go to the lower cluster id.

Centroids are plan constants, so assignment is a narrow projection that runs
inside whole-stage code generation on every partition: no join, no shuffle
and no Python. Small models are spelled out term by term; for large ``k * d``
the same arithmetic is written with higher-order functions over one constant
array, which keeps the generated code small.

Expressions are written as SQL text and parsed once, so a model of any size
costs one call into the JVM rather than one per term.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Up to this many k*d terms the distances are spelled out as plain expressions.
SPELLED_OUT_TERMS = 96

_INF = "CAST('Infinity' AS DOUBLE)"


def ident(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def float_sql(v: float | str) -> str:
    """SQL text of the float32 value nearest to ``v`` (exact, via a double literal); SQL text stays as it is."""
    if isinstance(v, str):
        return v
    x = float(np.float32(v))
    return f"CAST(({x!r}D) AS FLOAT)"


def vector_sql(values: Sequence[float]) -> str:
    """SQL text of a constant array<float>."""
    return "array(" + ", ".join(float_sql(v) for v in values) + ")"


def matrix_sql(rows: Sequence[Sequence[float]]) -> str:
    """SQL text of a constant array<array<float>>, one inner array per centroid."""
    return "array(" + ", ".join(vector_sql(r) for r in rows) + ")"


def float_literal(v: float) -> Column:
    return F.expr(float_sql(v))


def vector_literal(values: Sequence[float]) -> Column:
    """A constant array<float> holding the given float32 values."""
    return F.expr(vector_sql(values))


def matrix_literal(rows: Sequence[Sequence[float]]) -> Column:
    """A constant array<array<float>>, one inner array per centroid."""
    return F.expr(matrix_sql(rows))


def squared_distance_sql(features: str, centroid: Sequence[float | str], present: bool = False) -> str:
    """float64 sum of squared float32 differences, spelled out in position order.

    It is null if some are missing, unless only the ``present`` features count.
    """
    terms = []
    for i, c in enumerate(centroid):
        diff = f"CAST({float_sql(c)} - get({features}, {i}) AS DOUBLE)"
        terms.append(f"coalesce({diff} * {diff}, 0D)" if present else f"({diff} * {diff})")
    return "(" + " + ".join(terms) + ")" if terms else "0D"


def squared_distance_hof_sql(features: str, centroid: str, present: bool = False) -> str:
    """Same sum as :func:`squared_distance_sql` for a centroid given as array text."""
    square = "coalesce(e * e, 0D)" if present else "e * e"
    return (
        f"aggregate(zip_with({centroid}, {features}, (a, b) -> CAST(a - b AS DOUBLE)), "
        f"0D, (s, e) -> s + {square})"
    )


def _spell(centroids: Sequence[Sequence[float]], spelled: bool | None) -> bool:
    if spelled is not None:
        return spelled
    k = len(centroids)
    d = len(centroids[0]) if k else 0
    return k * d <= SPELLED_OUT_TERMS


def distances_sql(
    features: str, centroids: Sequence[Sequence[float]], spelled: bool | None = None, present: bool = False
) -> str:
    """SQL text of array<double>: distance from the point to every centroid, in cluster order."""
    if _spell(centroids, spelled):
        return "array(" + ", ".join(f"sqrt({squared_distance_sql(features, c, present)})" for c in centroids) + ")"
    return f"transform({matrix_sql(centroids)}, c -> sqrt({squared_distance_hof_sql(features, 'c', present)}))"


def nearest_sql(
    features: str, centroids: Sequence[Sequence[float | str]], spelled: bool | None = None, present: bool = False
) -> str:
    """SQL text of struct<distance double, cluster_id int> of the nearest centroid, or null.

    ``spelled`` forces the spelled-out (True) or higher-order (False) form;
    by default the model's size decides. In both forms a point with more or
    fewer coordinates than the centroids has no nearest one. With ``present``
    null features are left out of the distances.
    """
    fits = f"size({features}) = {len(centroids[0]) if len(centroids) else 0}"
    if _spell(centroids, spelled):
        # Added to each distance, the length check leaves the distances unconditional. Spark computes
        # them once then, not once for every time they are written.
        checked = f"CASE WHEN {fits} THEN 0D END"
        cands = []
        for j, c in enumerate(centroids):
            dist = f"(sqrt({squared_distance_sql(features, c, present)}) + {checked})"
            cands.append(
                f"CASE WHEN {dist} < {_INF} THEN named_struct('distance', {dist}, 'cluster_id', {j}) END"
            )
        return "array_min(array(" + ", ".join(cands) + "))"
    dists = distances_sql(features, centroids, False, present)
    return (
        f"CASE WHEN {fits} THEN array_min(transform({dists}, (x, j) -> "
        f"CASE WHEN x < {_INF} THEN named_struct('distance', x, 'cluster_id', j) END)) END"
    )


def _name(features: str | Column) -> str:
    if not isinstance(features, str):
        raise TypeError("pass the features column by name")
    return ident(features)


def euclidean(features: str, centroid: Sequence[float] | str) -> Column:
    """sqrt of the float64 sum of squared float32 differences (centroid - point).

    ``centroid`` is either constant values or the name of an array column.
    """
    f = _name(features)
    if isinstance(centroid, str):
        return F.expr(f"sqrt({squared_distance_hof_sql(f, ident(centroid))})")
    return F.expr(f"sqrt({squared_distance_sql(f, centroid)})")


def distances(features: str, centroids: Sequence[Sequence[float]]) -> Column:
    """array<double> of the distance from the point to every centroid, in cluster order."""
    return F.expr(distances_sql(_name(features), centroids))


def nearest_of_row(features: str, centroids: str, k: int, dims: int) -> Column:
    """Like :func:`nearest`, for rows that carry their own k centroids in an array<array<float>> column.

    The generated code names no values, so Spark compiles it once for all updates of the centroids.
    """
    f, own = _name(features), ident(centroids)
    if k * dims <= SPELLED_OUT_TERMS:
        return F.expr(nearest_sql(f, [[f"get(get({own}, {j}), {i})" for i in range(dims)] for j in range(k)], True))
    dists = f"transform({own}, c -> sqrt({squared_distance_hof_sql(f, 'c')}))"
    return F.expr(
        f"array_min(transform({dists}, (x, j) -> CASE WHEN x < {_INF} THEN named_struct('distance', x, 'cluster_id', j) END))"
    )


def nearest_present(features: str, centroids: Sequence[Sequence[float]]) -> Column:
    """:func:`nearest` by the features that aren't null alone; null if all are."""
    f = _name(features)
    return F.expr(f"CASE WHEN exists({f}, v -> v IS NOT NULL) THEN {nearest_sql(f, centroids, present=True)} END")


def nearest(features: str, centroids: Sequence[Sequence[float]], spelled: bool | None = None) -> Column:
    """struct<distance double, cluster_id int> of the nearest centroid, or null.

    Non-finite distances (from NaN or infinite coordinates) are replaced by null
    elements, which ``array_min`` skips; a point with no finite distance gets a
    null result. Struct order compares distance first and cluster id second,
    which sends ties to the lower id.
    """
    return F.expr(nearest_sql(_name(features), centroids, spelled))


def second_nearest_distance(features: str, centroids: Sequence[Sequence[float]], own: str) -> Column:
    """Least finite distance to any centroid other than cluster ``own``, or null."""
    dists = distances_sql(_name(features), centroids)
    return F.expr(
        f"array_min(transform({dists}, (x, j) -> CASE WHEN j != {ident(own)} AND x < {_INF} THEN x END))"
    )
