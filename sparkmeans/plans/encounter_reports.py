"""Reports over the finished clustering of encounters: patients' moves between clusters, and plot data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmeans.functions.cells import is_finite
from sparkmeans.functions.times import micros_between
from sparkmeans.operators.kmeans import FEATURES
from sparkmeans.operators.neighbours import with_next
from sparkmeans.plans.encounters import FEATURE_COLUMNS, run_encounters

# The patient number that stands for unknown patients.
UNKNOWN_PATIENT = 999_999_999_999
MICROS_PER_DAY = 86_400_000_000
# number_emergency and number_inpatient, each against num_medications.
AXES = ((5, 3), (6, 3))


def cluster_moves(stays: DataFrame, parts: int | None = None) -> DataFrame:
    """How often patients go from one cluster to another with their next stay.

    ``stays`` has patient_nbr, admitted_at, encounter_id and cluster. Every stay but a patient's last
    is a move, also within a cluster. Per known patient or not, from_cluster and to_cluster: n, its
    share of the moves from there, and mean_days between the admissions.
    """
    followed = with_next(stays, "patient_nbr", ["admitted_at", "encounter_id"], parts).where("next IS NOT NULL")
    moves = followed.select(
        (F.col("patient_nbr") != UNKNOWN_PATIENT).alias("known"),
        F.col("cluster").alias("from_cluster"),
        F.col("next.cluster").alias("to_cluster"),
        F.col("next.admitted_at").alias("until"),
        "admitted_at",
    )
    micros = micros_between("admitted_at", "until").cast("decimal(20, 0)")
    counted = moves.groupBy("known", "from_cluster", "to_cluster").agg(F.count(F.lit(1)).alias("n"), F.sum(micros).alias("micros"))
    # One row per pair of clusters is left.
    leaving = F.sum("n").over(Window.partitionBy("known", "from_cluster"))
    return counted.select(
        "known",
        "from_cluster",
        "to_cluster",
        "n",
        (F.col("n") / leaving).alias("share"),
        (F.col("micros").cast("double") / F.col("n") / MICROS_PER_DAY).alias("mean_days"),
    )


def patient_cluster_moves(spark: SparkSession, root: str) -> DataFrame:
    """How patients move between encounter clusters from one stay to the next; unknown patients are counted apart."""
    result = run_encounters(spark, root).result.where("cluster <> ''")
    return cluster_moves(result.select("patient_nbr", "admitted_at", "encounter_id", "cluster"))


def positions(result: DataFrame, axes: Sequence[tuple[int, int]], names: Sequence[str], size: int = 0) -> DataFrame:
    """Rows per exact position and cluster on every pair of axes, all pairs from one pass.

    ``axes`` are pairs of feature positions. Rows whose x or y isn't finite have no position on that
    pair. ``size`` is the feature whose finite values are averaged, for the size of a marker.
    """
    value = F.col(FEATURES)
    pairs = [
        F.struct(F.lit(names[x]).alias("x_feature"), F.lit(names[y]).alias("y_feature"), value[x].alias("x"), value[y].alias("y"))
        for x, y in dict.fromkeys(axes)
    ]
    placed = result.select("cluster", value[size].cast("double").alias("own"), F.inline(F.array(*pairs)))
    return (
        placed.where(is_finite("x") & is_finite("y"))
        .groupBy("x_feature", "y_feature", "x", "y", "cluster")
        .agg(F.count(F.lit(1)).alias("n"), F.avg(F.when(is_finite("own"), F.col("own"))).alias("size"))
    )


def plot_encounter_clusters(spark: SparkSession, root: str, axes: Sequence[tuple[int, int]] = AXES) -> DataFrame:
    """Plot data of all clustered encounters on the chosen axes: how many of each cluster lie at each position."""
    return positions(run_encounters(spark, root).result, axes, FEATURE_COLUMNS)
