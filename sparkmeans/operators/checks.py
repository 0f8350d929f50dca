"""Checks of clustering data, made before a fit spends its passes on it.

Every row counts once: as missing if its vector or a value in it is null, else
as non-finite if a value is NaN or infinite, else as usable. A source has a
problem when it is empty, when its vectors differ in length, or when no row of
it is usable. Vectors are never cut, padded or dropped to make them even.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmeans.functions.cells import is_finite

EMPTY, UNEVEN, NOTHING_USABLE = "empty", "uneven", "nothing usable"


def profile_features(rows: DataFrame, features: str = "features", width: int | None = None) -> DataFrame:
    """One row about a column of feature vectors, from one aggregate, also if there are no rows.

    Columns: n_rows, n_missing, n_nonfinite, n_usable, min_length, max_length and problem. ``width``
    is the number of feature columns where vectors are made of columns and can't differ; otherwise
    lengths are those of the vectors that aren't null.
    """
    vector = F.col(features)
    state = (
        F.when(vector.isNull() | F.exists(vector, lambda v: v.isNull()), 0)
        .when(F.exists(vector, lambda v: ~is_finite(v)), 1)
        .otherwise(2)
    )
    length = F.when(vector.isNotNull(), F.size(vector)) if width is None else F.lit(width)
    counted = rows.select(state.alias("state"), length.alias("length")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col("state") == i).alias(name) for i, name in enumerate(("n_missing", "n_nonfinite", "n_usable"))],
        *[(F.lit(width) if width is not None else f("length")).cast("int").alias(n) for f, n in ((F.min, "min_length"), (F.max, "max_length"))],
    )
    problem = (
        F.when(F.col("n_rows") == 0, EMPTY)
        .when(F.col("min_length") < F.col("max_length"), UNEVEN)
        .when(F.col("n_usable") == 0, NOTHING_USABLE)
    )
    return counted.withColumn("problem", problem)


class UnusableSource(ValueError):
    """Points that can't be clustered; the message names their source and its problem."""


def require_usable(points: DataFrame, source: str, dims: int | None = None, features: str = "features") -> int:
    """The number of features of the points. An error names the source and its problem if they can't be
    clustered, or not with centroids of ``dims`` features."""
    found = profile_features(points, features).first()
    if found["problem"] == UNEVEN:
        raise UnusableSource(
            f"{source}: {UNEVEN}: feature vectors have from {found['min_length']} to {found['max_length']} values"
        )
    if found["problem"] is not None:
        raise UnusableSource(f"{source}: {found['problem']}: {found['n_rows']} rows, none of which can be clustered")
    if dims not in (None, found["max_length"]):
        raise UnusableSource(f"{source}: feature vectors have {found['max_length']} values, the centroids {dims}")
    return found["max_length"]
