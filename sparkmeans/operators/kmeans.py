"""Lloyd's k-means as Spark jobs.

Points are a DataFrame with a ``features`` column of ``array<float>``, all of
one length d. The loop keeps only that column, persisted once, and runs one
aggregation per update: every partition assigns its points to the nearest
centroid and sums coordinates per cluster, batch by batch, and a shuffle of at
most k rows per partition and model brings the sums to the final aggregate. The Spark driver receives
k rows per update and never sees a point.

Rules:

* C_0 is the start set; C_{t+1} is the float64 mean of the points nearest to
  C_t, rounded to float32. A centroid that wins no points moves to the origin.
* Points with no finite distance (NaN or infinite coordinates) are left
  unassigned and enter no mean.
* The result of a run with N iterations is the assignment by C_N.

Several models can be fitted together over one scan per update
(:func:`lloyd_many`), which is how the k-selection reports run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmeans.functions.batch_distance import SUMS_DDL, cluster_sums
from sparkmeans.functions.cells import is_finite
from sparkmeans.functions.distance import nearest
from sparkmeans.functions.draw import md5_uniform_col
from sparkmeans.operators.checks import require_usable
from sparkmeans.operators.model import IterationStats, KMeansModel, cluster_name, same_bits

FEATURES = "features"
OUTPUT_COLUMNS = ("cluster", "cluster_id", "distance")


def check_parameters(k: int | None = None, iterations: int | None = None, num_partitions: int | None = None) -> None:
    """Reject parameters the algorithm cannot honour."""
    if k is not None and k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    if iterations is not None and iterations < 0:
        raise ValueError(f"iterations must be 0 or more, got {iterations}")
    if num_partitions is not None and num_partitions < 1:
        raise ValueError(f"the partition count must be at least 1, got {num_partitions}")


# ---------------------------------------------------------------------------
# Bounds and the seeded start draw
# ---------------------------------------------------------------------------


def feature_bounds(
    points: DataFrame, dims: int, features_col: str = FEATURES, counted: Column | None = None
) -> DataFrame:
    """(pos, lo, hi, n_rows): finite min and max of every position.

    Null, NaN and infinite values are ignored. n_rows counts the input rows,
    or only those where ``counted`` is true. Positions are exploded and
    grouped, so the partial aggregate leaves at most ``dims`` rows per task
    before the shuffle, whatever the dimension.
    """
    cond = F.lit(True) if counted is None else F.coalesce(counted, F.lit(False))
    exploded = points.select(cond.alias("__counted"), F.posexplode(F.col(features_col)).alias("pos", "v"))
    fin = F.expr("CASE WHEN v < CAST('Infinity' AS DOUBLE) AND v > CAST('-Infinity' AS DOUBLE) THEN v END")
    out = exploded.groupBy("pos").agg(
        F.min(fin).alias("lo"), F.max(fin).alias("hi"), F.count_if(F.col("__counted")).alias("n_rows")
    )
    return out.where(F.col("pos") < dims).select(F.col("pos").cast("int").alias("pos"), "lo", "hi", "n_rows")


def text_bounds(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(pos, lo_text, hi_text, lo, hi): least and greatest raw cells in code-point order.

    These are the bounds of cells compared as text, before parsing. The
    cells are compared untrimmed; the chosen cells are then read as float32.
    """
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.min(F.col(c)).alias(f"lo{i}"), F.max(F.col(c)).alias(f"hi{i}")]
    one = rows.agg(*aggs)
    structs = [
        F.struct(
            F.lit(i).alias("pos"),
            F.col(f"lo{i}").alias("lo_text"),
            F.col(f"hi{i}").alias("hi_text"),
        )
        for i in range(len(columns))
    ]
    out = one.select(F.inline(F.array(*structs)))
    return out.select(
        "pos",
        "lo_text",
        "hi_text",
        F.trim("lo_text").try_cast("float").alias("lo"),
        F.trim("hi_text").try_cast("float").alias("hi"),
    )


def random_centroids(bounds: DataFrame, k: int, seed: int = 42) -> DataFrame:
    """(cluster_id, cluster, pos, value): a repeatable uniform draw inside the bounds.

    value = lo + (hi - lo) * u with every operation in float32, where u comes
    from the md5 of 'seed:pos:cluster_id' (see :mod:`sparkmeans.functions.draw`).
    Each bounds row expands into k rows with a generator; no join is needed.
    """
    check_parameters(k=k)
    lo = F.col("lo").cast("float")
    hi = F.col("hi").cast("float")
    b = bounds.select("pos", lo.alias("lo"), hi.alias("hi"), F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("cluster_id"))
    u = md5_uniform_col(F.lit(seed), F.col("pos"), F.col("cluster_id")).cast("float")
    value = (F.col("lo") + (F.col("hi") - F.col("lo")) * u).cast("float")
    return b.select(
        F.col("cluster_id").cast("int").alias("cluster_id"),
        F.concat(F.lit("k"), F.col("cluster_id").cast("string")).alias("cluster"),
        F.col("pos").cast("int").alias("pos"),
        value.alias("value"),
    )


def model_from_coordinates(coords: DataFrame, feature_names: Sequence[str] = ()) -> KMeansModel:
    """Collect a (cluster_id, pos, value) table of k * d rows into a model."""
    rows = coords.select("cluster_id", "pos", "value").collect()
    if not rows:
        raise ValueError("no centroid coordinates: the input has no rows or no features")
    k = max(r["cluster_id"] for r in rows) + 1
    d = max(r["pos"] for r in rows) + 1
    grid = [[None] * d for _ in range(k)]
    for r in rows:
        grid[r["cluster_id"]][r["pos"]] = r["value"]
    for j, c in enumerate(grid):
        if any(v is None for v in c):
            raise ValueError(f"centroid {j} has a missing coordinate; the bounds of some feature are empty")
    return KMeansModel(tuple(tuple(c) for c in grid), tuple(feature_names))


def start_model(points: DataFrame, k: int, dims: int, seed: int = 42, feature_names: Sequence[str] = ()) -> KMeansModel:
    """The seeded start set drawn within the finite numeric bounds of the points."""
    return model_from_coordinates(random_centroids(feature_bounds(points, dims), k, seed), feature_names)


def start_models(
    bounds: DataFrame, draws: Sequence[tuple[int, int]], feature_names: Sequence[str] = ()
) -> list[KMeansModel]:
    """The start set of every (k, seed), all drawn within the same bounds, which are computed once."""
    known = bounds.sparkSession.createDataFrame(bounds.collect(), bounds.schema)
    return [model_from_coordinates(random_centroids(known, k, seed), feature_names) for k, seed in draws]


def coordinates(model: KMeansModel, spark: SparkSession) -> DataFrame:
    """(cluster_id, cluster, pos, value) of a model, one row per coordinate."""
    return model.coordinates_df(spark)


# ---------------------------------------------------------------------------
# Assignment
# ---------------------------------------------------------------------------


def nearest_struct(model: KMeansModel, features_col: str = FEATURES, spelled: bool | None = None) -> Column:
    """struct<distance, cluster_id> of the nearest centroid of the model, or null."""
    return nearest(features_col, model.centroids, spelled)


def assign_points(df: DataFrame, model: KMeansModel, features_col: str = FEATURES) -> DataFrame:
    """df plus cluster string, cluster_id int and distance double, by the nearest centroid.

    A narrow projection: no shuffle, no Python. Rows with no finite distance
    get cluster '' and null cluster_id and distance.
    """
    clash = [c for c in OUTPUT_COLUMNS if c in df.columns]
    if clash:
        raise ValueError(f"input already has output column(s) {clash}; rename them first")
    nb = nearest_struct(model, features_col)
    tmp = "__nearest"
    with_nb = df.withColumn(tmp, nb)
    cid = F.col(f"{tmp}.cluster_id")
    return with_nb.select(
        *[F.col(c) for c in df.columns],
        cluster_name(cid).alias("cluster"),
        cid.cast("int").alias("cluster_id"),
        F.col(f"{tmp}.distance").alias("distance"),
    )


# ---------------------------------------------------------------------------
# The update step
# ---------------------------------------------------------------------------


@dataclass
class _ClusterSums:
    n: int
    sums: list[float]
    cost: float


def few_tasks(points: DataFrame) -> DataFrame:
    """The points in at most two tasks for each slot; starting one can take longer than its small stored partition."""
    return points.coalesce(2 * points.sparkSession.sparkContext.defaultParallelism)


def _stats_many(points: DataFrame, models: Sequence[KMeansModel], features_col: str) -> list[dict[int, _ClusterSums]]:
    """Per model and cluster: point count, float64 coordinate sums and squared-distance sum.

    One pass for all models: each task adds up its points per model and
    cluster, and an aggregate adds up these few rows. Unassigned points enter
    no sum.
    """
    d = models[0].dims
    centroids = [m.centroids for m in models]
    partial = few_tasks(points.select(features_col)).mapInArrow(lambda batches: cluster_sums(batches, centroids), SUMS_DDL)
    grouped = partial.groupBy("m", "cid").agg(
        F.sum("n").alias("n"),
        F.sum("cost").alias("cost"),
        *[F.sum(F.col("sums").getItem(i)).alias(f"s{i}") for i in range(d)],
    )
    out: list[dict[int, _ClusterSums]] = [dict() for _ in models]
    for r in grouped.collect():
        out[r["m"]][r["cid"]] = _ClusterSums(r["n"], [r[f"s{i}"] for i in range(d)], r["cost"])
    return out


def _update(model: KMeansModel, stats: dict[int, _ClusterSums]) -> KMeansModel:
    new = []
    for j in range(model.k):
        s = stats.get(j)
        if s is None or s.n == 0:
            new.append(tuple(0.0 for _ in range(model.dims)))
        else:
            new.append(tuple(float(np.float32(v / s.n)) for v in s.sums))
    return KMeansModel(tuple(new), model.feature_names)


def _iteration_stats(t: int, model: KMeansModel, stats: dict[int, _ClusterSums]) -> IterationStats:
    sizes = tuple(stats[j].n if j in stats else 0 for j in range(model.k))
    costs = tuple(stats[j].cost if j in stats else 0.0 for j in range(model.k))
    return IterationStats(
        iteration=t,
        cost=float(sum(costs)),
        n_assigned=int(sum(sizes)),
        n_empty=sum(1 for s in sizes if s == 0),
        sizes=sizes,
        costs=costs,
    )


def persist_features(points: DataFrame, features_col: str = FEATURES, num_partitions: int | None = None) -> DataFrame:
    """The features column alone, spread over enough partitions and persisted.

    The scan is repartitioned only when it yields fewer partitions than the
    cluster has task slots (or than ``num_partitions`` asks for), so a large
    input is never shuffled just to be cached.
    """
    check_parameters(num_partitions=num_partitions)
    spark = points.sparkSession
    feats = points.select(F.col(features_col).alias(FEATURES))
    target = num_partitions or spark.sparkContext.defaultParallelism
    if num_partitions is not None or feats.rdd.getNumPartitions() < target:
        feats = feats.repartition(target)
    return feats.persist(StorageLevel.MEMORY_AND_DISK)


@contextmanager
def held_features(points: DataFrame, features_col: str = FEATURES, num_partitions: int | None = None) -> Iterator[DataFrame]:
    """The features column alone, persisted while in use; points that already are just that stay as they are.

    Bounds, checks and updates made inside share one scan of the source.
    """
    if points.is_cached and points.columns == [FEATURES]:
        yield points
        return
    feats = persist_features(points, features_col, num_partitions)
    try:
        yield feats
    finally:
        feats.unpersist()


def lloyd_many(
    points: DataFrame,
    models: Sequence[KMeansModel],
    iterations: int | Sequence[int],
    features_col: str = FEATURES,
    trace: bool = False,
    num_partitions: int | None = None,
    on_update: Callable[[int, list[KMeansModel]], None] | None = None,
    start_update: int = 0,
    source: str = "points",
) -> list[KMeansModel]:
    """Run ``iterations`` Lloyd updates of every model over the same points.

    ``iterations`` is one count for all models or one per model; a model
    that has run its count takes no more passes while the others go on.

    Returns the models C_N. A model whose update leaves its centroids equal
    bit for bit has converged: every later update would repeat it, so it
    takes no more passes and ``converged_at`` records that update. With
    ``trace`` each model also carries the statistics of C_0..C_N and
    ``final_stats`` those of C_N. ``on_update(t, models)`` runs after update
    t, for saving progress; ``start_update`` numbers a resumed run. Points that can't be clustered
    stop the fit before its first update, with an error that names ``source``.
    """
    limits = [iterations] * len(models) if isinstance(iterations, int) else list(iterations)
    if len(limits) != len(models):
        raise ValueError("give one iteration count, or one per model")
    for it in limits:
        check_parameters(iterations=it)
    if not models:
        return []
    dims = {m.dims for m in models}
    if len(dims) != 1:
        raise ValueError(f"models of different dimension {sorted(dims)} cannot share points")
    n = len(models)
    with held_features(points, features_col, num_partitions) as feats:
        if max(limits):
            require_usable(feats, source, dims.pop())
        current = list(models)
        traces: list[list[IterationStats]] = [[] for _ in models]
        last: list[dict | None] = [None] * n
        converged: list[int | None] = [None] * n
        t = start_update
        for step in range(max(limits)):
            active = [i for i in range(n) if converged[i] is None and step < limits[i]]
            if not active:
                break
            stats = _stats_many(feats, [current[i] for i in active], FEATURES)
            t += 1
            for slot, i in enumerate(active):
                if trace:
                    traces[i].append(_iteration_stats(t - 1, current[i], stats[slot]))
                new = _update(current[i], stats[slot])
                if same_bits(new.centroids, current[i].centroids):
                    converged[i] = t
                    last[i] = stats[slot]
                else:
                    current[i] = new
            if on_update is not None:
                on_update(t, current)
        pending = [i for i in range(n) if last[i] is None]
        if trace and pending:
            extra = _stats_many(feats, [current[i] for i in pending], FEATURES)
            for slot, i in enumerate(pending):
                last[i] = extra[slot]
        out = []
        for i, m in enumerate(current):
            total = start_update + limits[i]
            kw = {"updates_run": total, "converged_at": converged[i]}
            if trace:
                done = len(traces[i]) + start_update
                rest = [_iteration_stats(it, m, last[i]) for it in range(done, total + 1)]
                kw["trace"] = tuple(traces[i]) + tuple(rest)
                kw["final_stats"] = rest[-1]
            out.append(m.with_stats(**kw))
        return out


def fit(
    points: DataFrame,
    model: KMeansModel,
    iterations: int,
    features_col: str = FEATURES,
    **kw,
) -> KMeansModel:
    """Lloyd's algorithm from a start model; see :func:`lloyd_many`."""
    return lloyd_many(points, [model], iterations, features_col, **kw)[0]


def final_stats(points: DataFrame, model: KMeansModel, features_col: str = FEATURES) -> IterationStats:
    """Sizes and squared-distance costs of the clusters the model assigns."""
    stats = _stats_many(points, [model], features_col)[0]
    return _iteration_stats(model.updates_run, model, stats)
