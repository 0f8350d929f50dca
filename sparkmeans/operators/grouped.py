"""Separate k-means fits for every group of a table, run together.

Each group gets k centroids of its own, drawn within its own bounds and moved
by its own points only, as if it were the whole table. One aggregate keyed by
group and cluster serves the updates of all groups, so the points are scanned
once per update however many groups there are. The Spark driver holds the
centroids of at most ``MAX_GROUPS`` groups; tables with more are fitted in
several parts, each with the groups whose hash falls into it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmeans.functions.distance import nearest_of_row
from sparkmeans.functions.draw import draw_in_bounds, md5_uniform
from sparkmeans.operators.kmeans import FEATURES, _ClusterSums, _update, check_parameters
from sparkmeans.operators.model import KMeansModel, cluster_name, same_bits

MAX_GROUPS = 10_000
MODEL_COLUMNS = "cluster_id int, cluster string, centroid array<float>, n_points long, cost double"


def _drawn(bounds, k: int, dims: int, seed: int, names: Sequence[str]) -> KMeansModel:
    draw = [[draw_in_bounds(bounds[f"lo{i}"], bounds[f"hi{i}"], md5_uniform(seed, i, j)) for i in range(dims)] for j in range(k)]
    return KMeansModel(tuple(map(tuple, draw)), tuple(names))


def _with_centroids(points: DataFrame, models: dict[int, KMeansModel]) -> DataFrame:
    """The points of these groups with ``nearest`` by their own group's centroids."""
    first = next(iter(models.values()))
    rows = [(no, [list(c) for c in m.centroids]) for no, m in models.items()]
    table = points.sparkSession.createDataFrame(rows, "group_no int, centroids array<array<float>>")
    near = nearest_of_row(FEATURES, "centroids", first.k, first.dims)
    return points.join(F.broadcast(table), "group_no").withColumn("nearest", near)


def _stats(points: DataFrame, models: dict[int, KMeansModel]) -> dict[int, dict[int, _ClusterSums]]:
    dims = next(iter(models.values())).dims
    distance = F.col("nearest.distance")
    found = _with_centroids(points, models).groupBy("group_no", "nearest.cluster_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(distance * distance).alias("cost"),
        *[F.sum(F.col(FEATURES)[i].cast("double")).alias(f"s{i}") for i in range(dims)],
    )
    stats: dict[int, dict[int, _ClusterSums]] = {no: {} for no in models}
    for r in found.collect():
        stats[r["group_no"]][r["cluster_id"]] = _ClusterSums(r["n"], [r[f"s{i}"] for i in range(dims)], r["cost"])
    return stats


def _fit_part(points: DataFrame, group: str, k: int, iterations: int, seed: int, names: Sequence[str], folder: str) -> None:
    spark, dims = points.sparkSession, len(names)
    value = [F.col(FEATURES)[i] for i in range(dims)]
    bounds = points.groupBy(group).agg(
        *[F.min(v).alias(f"lo{i}") for i, v in enumerate(value)], *[F.max(v).alias(f"hi{i}") for i, v in enumerate(value)]
    )
    groups = bounds.collect()
    if not groups:
        return
    numbers = spark.createDataFrame([(no, r[group]) for no, r in enumerate(groups)], f"group_no int, own_group {points.schema[group].dataType.simpleString()}")
    numbered = points.join(F.broadcast(numbers), F.col(group).eqNullSafe(F.col("own_group"))).drop("own_group")
    feats = numbered.select("group_no", FEATURES).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        models = {no: _drawn(r, k, dims, seed, names) for no, r in enumerate(groups)}
        moving = dict(models)
        for _ in range(iterations):
            if not moving:
                break
            stats = _stats(feats, moving)
            moved = {no: _update(m, stats[no]) for no, m in moving.items()}
            # A group whose centroids stay the same would repeat this update for ever; its points rest.
            moving = {no: m for no, m in moved.items() if not same_bits(m.centroids, moving[no].centroids)}
            models |= moving
        final = _stats(feats, models)
    finally:
        feats.unpersist()
    rows = []
    for no, model in models.items():
        for j, centroid in enumerate(model.centroids):
            own = final[no].get(j)
            rows.append((groups[no][group], j, f"k{j}", list(centroid), own.n if own else 0, own.cost if own else 0.0))
    schema = f"`{group}` {points.schema[group].dataType.simpleString()}, {MODEL_COLUMNS}"
    spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{folder}/centroids")
    near = F.col("nearest.cluster_id")
    assigned = _with_centroids(numbered, models).select(
        *points.columns, cluster_name(near).alias("cluster"), near.alias("cluster_id"), F.col("nearest.distance").alias("distance")
    )
    assigned.write.mode("append").parquet(f"{folder}/assignments")


def fit_groups(
    points: DataFrame, group: str, k: int, iterations: int, folder: str, seed: int = 42, feature_names: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """(centroids, assignments) of a fit of every group by itself, both written under ``folder``.

    ``points`` has a finite ``features`` vector on each row, one value per name in ``feature_names``;
    null is a group like any other. Centroids have one row per group and cluster, also for groups of
    fewer than k points: the group, cluster_id, cluster, centroid, n_points and cost (sum of squared
    distances). Assignments are the rows of ``points`` with the cluster within their group.
    """
    check_parameters(k=k, iterations=iterations)
    spark = points.sparkSession
    points = points.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parts = -(-points.select(group).distinct().count() // MAX_GROUPS)
        for part in range(parts):
            own = points.where(F.pmod(F.xxhash64(group), F.lit(parts)) == part) if parts > 1 else points
            _fit_part(own, group, k, iterations, seed, feature_names, folder)
    finally:
        points.unpersist()
    if not parts:
        kind = points.schema[group].dataType.simpleString()
        return (
            spark.createDataFrame([], f"`{group}` {kind}, {MODEL_COLUMNS}"),
            points.select("*", F.lit("").alias("cluster"), F.lit(0).alias("cluster_id"), F.lit(0.0).alias("distance")),
        )
    return spark.read.parquet(f"{folder}/centroids"), spark.read.parquet(f"{folder}/assignments")
