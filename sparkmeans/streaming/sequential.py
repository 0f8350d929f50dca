"""Sequential (online) k-means over arriving points.

Centroids start from a stored set. Every micro-batch assigns its points to
the current centroids, sums them per cluster in one distributed aggregate
(k rows reach the Spark driver) and moves each centroid to the running mean
of every point it has won so far:

    c_j <- c_j + (n_j / (N_j + n_j)) * (mean_j - c_j),    N_j <- N_j + n_j

where n_j and mean_j are the batch's count and mean for cluster j and N_j the
count before it. A centroid that wins nothing stays where it is. The model
after every batch is saved as ``state/batch_id=<n>``; a restart reads the
newest saved state, and a replayed batch is recomputed from the state before
it, so no batch moves the centroids twice.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmeans.operators.kmeans import FEATURES, _stats_many
from sparkmeans.operators.model import KMeansModel
from sparkmeans.operators.prepare import earliest_versions
from sparkmeans.plans.common import stored_start_set
from sparkmeans.sources.tables import read_if_stored
from sparkmeans.streaming.arrivals import ARRIVAL_COLUMNS, MODEL_SET
from sparkmeans.streaming.common import for_each_batch, run_to_end, table_stream
from sparkmeans.workspace import new_run_dir

STATE_SCHEMA = "batch_id long, cluster_id int, cluster string, centroid array<float>, n_total long, n_batch long"


def _save(spark: SparkSession, folder: str, batch_id: int, model: KMeansModel, totals, batch_counts) -> None:
    rows = [
        (int(batch_id), j, f"k{j}", list(c), int(totals[j]), int(batch_counts[j])) for j, c in enumerate(model.centroids)
    ]
    spark.createDataFrame(rows, STATE_SCHEMA).drop("batch_id").coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/state/batch_id={batch_id}"
    )


def _state_before(spark: SparkSession, folder: str, batch_id: int, start: KMeansModel):
    saved = read_if_stored(spark, f"{folder}/state")
    if saved is not None:
        saved = saved.where(F.col("batch_id") < batch_id)
        top = saved.agg(F.max("batch_id")).first()[0]
        if top is not None:
            rows = saved.where(F.col("batch_id") == top).orderBy("cluster_id").collect()
            model = KMeansModel(tuple(tuple(r["centroid"]) for r in rows), start.feature_names)
            return model, [r["n_total"] for r in rows]
    return start, [0] * start.k


def sequential_step(model: KMeansModel, totals, stats) -> tuple[KMeansModel, list[int], list[int]]:
    """Move each centroid toward the mean of the batch points it won, weighted by its running count."""
    new, new_totals, counts = [], [], []
    for j, c in enumerate(model.centroids):
        s = stats.get(j)
        n = s.n if s is not None else 0
        counts.append(n)
        if n == 0:
            new.append(c)
            new_totals.append(totals[j])
            continue
        total = totals[j] + n
        mean = np.array(s.sums, dtype=np.float64) / n
        moved = np.array(c, dtype=np.float64) + (n / total) * (mean - np.array(c, dtype=np.float64))
        new.append(tuple(float(np.float32(v)) for v in moved))
        new_totals.append(total)
    return KMeansModel(tuple(new), model.feature_names), new_totals, counts


def run_sequential(spark: SparkSession, arrivals: DataFrame, start: KMeansModel, folder: str) -> str:
    """Update the centroids from every landed batch of first deliveries with finite x and y."""

    def batch(df: DataFrame, batch_id: int) -> None:
        firsts = earliest_versions(df.select(*ARRIVAL_COLUMNS), "arrival_id", "arrival_time")
        vec = F.array(F.col("x").cast("float"), F.col("y").cast("float"))
        pts = firsts.select(vec.alias(FEATURES)).where(
            F.forall(FEATURES, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
        )
        model, totals = _state_before(spark, folder, batch_id, start)
        stats = _stats_many(pts, [model], FEATURES)[0]
        new, new_totals, counts = sequential_step(model, totals, stats)
        _save(spark, folder, batch_id, new, new_totals, counts)

    run_to_end(arrivals.writeStream.foreachBatch(for_each_batch(batch)), f"{folder}/_checkpoints/sequential")
    return folder


def stream_sequential_kmeans(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Centroids after every batch: (batch_id, cluster_id, cluster, centroid, n_total, n_batch)."""
    start = stored_start_set(spark, root, MODEL_SET, ("x", "y"))
    folder = run_sequential(spark, table_stream(spark, root, "point_arrivals", max_files), start, new_run_dir(spark, "sequential"))
    state = spark.read.parquet(f"{folder}/state")
    return state.select("batch_id", "cluster_id", "cluster", "centroid", "n_total", "n_batch")
