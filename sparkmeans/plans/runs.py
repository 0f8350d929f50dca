"""A complete clustering run: start set, Lloyd updates, assignment, written tables.

Every job of the service ends here. The run writes, under its own folder:

* ``result``: the input rows with cluster, cluster_id and distance,
* ``centroids``: the final model, reloadable with :meth:`KMeansModel.load`,
* ``quarantine``: rows set aside before fitting, with the cell and reason,
* ``report``: rows read, kept and quarantined.

The returned DataFrame reads the written result back, so later reports start
from stored data rather than from the whole lineage of the fit.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmeans.operators.kmeans import (
    FEATURES,
    assign_points,
    check_parameters,
    feature_bounds,
    fit,
    held_features,
    model_from_coordinates,
    random_centroids,
)
from sparkmeans.operators.model import KMeansModel
from sparkmeans.workspace import new_run_dir


@dataclass
class ClusteringRun:
    model: KMeansModel
    result: DataFrame
    folder: str | None = None
    report: dict = field(default_factory=dict)


def start_set(
    points: DataFrame,
    k: int,
    dims: int,
    seed: int = 42,
    feature_names: Sequence[str] = (),
    bounds: DataFrame | None = None,
) -> KMeansModel:
    """The md5-seeded draw within ``bounds`` (default: finite numeric bounds of the points)."""
    b = bounds if bounds is not None else feature_bounds(points, dims)
    return model_from_coordinates(random_centroids(b, k, seed), feature_names)


def cluster(
    points: DataFrame,
    k: int,
    iterations: int,
    dims: int,
    seed: int = 42,
    init: KMeansModel | None = None,
    feature_names: Sequence[str] = (),
    bounds: DataFrame | None = None,
    num_partitions: int | None = None,
    **fit_kw,
) -> tuple[KMeansModel, DataFrame]:
    """Fit and assign: (model C_N, points with cluster, cluster_id, distance).

    Bounds, checks and updates share one scan of the points.
    """
    check_parameters(k=k, iterations=iterations, num_partitions=num_partitions)
    if init is not None and init.k != k:
        raise ValueError(f"the start set has {init.k} centroids, k is {k}")
    if init is not None and init.dims != dims:
        raise ValueError(f"the start set has dimension {init.dims}, the points {dims}")
    with held_features(points, num_partitions=num_partitions) as feats:
        start = init if init is not None else start_set(feats, k, dims, seed, feature_names, bounds)
        model = fit(feats, start, iterations, **fit_kw)
    if feature_names and not model.feature_names:
        model = model.with_stats(feature_names=tuple(feature_names))
    return model, assign_points(points, model)


def write_run(
    spark: SparkSession,
    name: str,
    model: KMeansModel,
    result: DataFrame,
    quarantine: DataFrame | None = None,
    rows_read: DataFrame | None = None,
    folder: str | None = None,
) -> ClusteringRun:
    """Write result, centroids, quarantine and report; return the stored result."""
    folder = folder or new_run_dir(spark, name)
    result.write.mode("errorifexists").parquet(f"{folder}/result")
    model.save(spark, f"{folder}/centroids")
    report = {}
    if quarantine is not None:
        quarantine.write.mode("errorifexists").parquet(f"{folder}/quarantine")
    stored = spark.read.parquet(f"{folder}/result")
    if rows_read is not None:
        n_read = rows_read.count()
        n_kept = stored.count()
        report = {"rows_read": n_read, "rows_kept": n_kept, "rows_quarantined": n_read - n_kept}
        schema = T.StructType([T.StructField(k, T.LongType()) for k in report])
        spark.createDataFrame([tuple(report.values())], schema).write.parquet(f"{folder}/report")
    return ClusteringRun(model=model, result=stored, folder=folder, report=report)


def strip_features(result: DataFrame, names: Sequence[str], first: Sequence[str], last: Sequence[str]) -> DataFrame:
    """Result columns: ``first``, the features unpacked under ``names``, assignment, ``last``."""
    return result.select(
        *first,
        *[F.col(FEATURES).getItem(i).alias(n) for i, n in enumerate(names)],
        "cluster",
        "cluster_id",
        "distance",
        *last,
    )
