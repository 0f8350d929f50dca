"""Lloyd updates that survive a stop: centroids are saved after every update.

State lives in a folder of small tables, one per update, ``update=<t>``,
each holding the k centroids after update t. A restarted run reads the
highest saved update and continues from it, so no update is applied twice
and a stopped run resumed to N updates equals an uninterrupted one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmeans.operators.kmeans import check_parameters, fit
from sparkmeans.operators.model import KMeansModel
from sparkmeans.sources.tables import read_if_stored


def save_state(spark: SparkSession, folder: str, t: int, model: KMeansModel) -> None:
    """Write the centroids after update t; a half-written update is never visible."""
    model.centroids_df(spark).coalesce(1).write.mode("overwrite").parquet(f"{folder}/update={t}")


def last_state(spark: SparkSession, folder: str, feature_names=()) -> tuple[int, KMeansModel] | None:
    """The highest saved update and its centroids, or None when nothing is saved."""
    saved = read_if_stored(spark, folder)
    if saved is None:
        return None
    top = saved.agg(F.max("update")).first()[0]
    if top is None:
        return None
    rows = saved.where(F.col("update") == top)
    return int(top), KMeansModel.from_table(rows, feature_names)


def resumable_fit(
    spark: SparkSession,
    points: DataFrame,
    start: KMeansModel,
    updates: int,
    folder: str,
    stop_after: int | None = None,
) -> KMeansModel:
    """Run ``updates`` updates in total from ``start``, resuming from ``folder``.

    ``stop_after`` ends the run early after that many updates in total, as a
    stop would; calling again with the same folder finishes the run.
    """
    check_parameters(iterations=updates)
    state = last_state(spark, folder, start.feature_names)
    t0, model = (0, start) if state is None else state
    if state is None:
        save_state(spark, folder, 0, start)
    target = updates if stop_after is None else min(updates, stop_after)
    if t0 >= target:
        return model.with_stats(updates_run=t0)

    def keep(t: int, models: list[KMeansModel]) -> None:
        save_state(spark, folder, t, models[0])

    return fit(points, model, target - t0, on_update=keep, start_update=t0)
