"""Streaming jobs over encounter exports: the current-state table and current scores.

Exports arrive in any order and batching. Each micro-batch is merged into a
versioned current table by encounter_id (see
:class:`sparkmeans.operators.upsert.CurrentTable`): a row replaces the stored
one only when its recorded_at is greater, and a replayed batch id is
skipped, so a restart never applies a batch twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmeans.operators.kmeans import FEATURES, assign_points
from sparkmeans.operators.model import KMeansModel
from sparkmeans.operators.prepare import parsed_vector
from sparkmeans.operators.upsert import CurrentTable
from sparkmeans.plans.common import stored_start_set
from sparkmeans.plans.encounters import FEATURE_COLUMNS
from sparkmeans.streaming.common import for_each_batch, run_to_end, table_stream
from sparkmeans.workspace import new_run_dir

MODEL_SET = 301
UPSERT_COLUMNS = (
    "encounter_id",
    "patient_nbr",
    "recorded_at",
    "source_file",
    "num_medications",
    "number_diagnoses",
    "time_in_hospital",
)


def run_upsert(spark: SparkSession, exports: DataFrame, folder: str) -> CurrentTable:
    """Merge every landed export into the current table under ``folder``; all columns are stored."""
    table = CurrentTable(spark, f"{folder}/current", "encounter_id", "recorded_at")

    def batch(df: DataFrame, batch_id: int) -> None:
        table.merge(df, batch_id)

    run_to_end(exports.writeStream.foreachBatch(batch), f"{folder}/_checkpoints/current")
    return table


def score_encounters(rows: DataFrame, model: KMeansModel) -> DataFrame:
    """(encounter_id, recorded_at, cluster, cluster_id, distance); a bad cell leaves the row unscored."""
    vec = parsed_vector(FEATURE_COLUMNS)
    staged = rows.select("encounter_id", "recorded_at", vec.alias(FEATURES))
    complete = F.forall(FEATURES, lambda v: v.isNotNull())
    usable = staged.withColumn(FEATURES, F.when(complete, F.col(FEATURES)))
    return assign_points(usable, model).drop(FEATURES)


def run_scores(spark: SparkSession, exports: DataFrame, model: KMeansModel, folder: str) -> CurrentTable:
    """Score every export and keep, per encounter, the score of its newest version."""
    table = CurrentTable(spark, f"{folder}/scores", "encounter_id", "recorded_at")

    def batch(df: DataFrame, batch_id: int) -> None:
        table.merge(score_encounters(df, model), batch_id)

    run_to_end(exports.writeStream.foreachBatch(for_each_batch(batch)), f"{folder}/_checkpoints/scores")
    return table


def stream_upsert_encounters(spark: SparkSession, root: str) -> DataFrame:
    """The current-state table after every landed export, newest record per encounter."""
    folder = new_run_dir(spark, "stream_encounters")
    table = run_upsert(spark, table_stream(spark, root, "encounters"), folder)
    return table.read().select(*UPSERT_COLUMNS)


def stream_score_encounters(spark: SparkSession, root: str) -> DataFrame:
    """Every encounter's cluster by its newest version, against the saved eight-feature model."""
    folder = new_run_dir(spark, "stream_encounter_scores")
    model = stored_start_set(spark, root, MODEL_SET, FEATURE_COLUMNS)
    table = run_scores(spark, table_stream(spark, root, "encounters"), model, folder)
    return table.read()


# Reference SQL (DuckDB): the final current table as a batch query.
UPSERT_SQL = (
    "SELECT " + ", ".join(UPSERT_COLUMNS) + " FROM (SELECT *, row_number() OVER "
    "(PARTITION BY encounter_id ORDER BY recorded_at DESC) AS rn FROM encounters) WHERE rn = 1"
)
