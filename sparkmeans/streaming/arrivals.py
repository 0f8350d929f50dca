"""Streaming jobs over arriving planar points (``point_arrivals``).

The first stage reads arrivals as a stream and, per micro-batch, keeps the
least ``arrival_time`` of every ``arrival_id`` in the batch, drops ids already
written, scores the rest against a saved model and appends them to the
``first`` table. Later stages read that table as a stream:

* hourly counts per (event-time hour, cluster), with a two-hour watermark;
  points more than two hours late go to a ``late`` side table instead;
* running counts per (sensor, cluster);
* daily distance statistics, the drift monitor.

Counting stages use Spark's stateful aggregation in update mode and upsert
the changed counts into a versioned table, so a restart resumes from the
checkpoint and a replayed batch rewrites the same counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmeans.functions.times import micros_between, utc_instant
from sparkmeans.operators.kmeans import FEATURES, assign_points
from sparkmeans.operators.model import KMeansModel
from sparkmeans.operators.prepare import earliest_versions
from sparkmeans.operators.upsert import CurrentTable
from sparkmeans.plans.common import stored_start_set
from sparkmeans.streaming.common import append_new, folder_stream, for_each_batch, run_to_end, table_stream
from sparkmeans.workspace import new_run_dir

MODEL_SET = 101
LATE_LIMIT_SECONDS = 2 * 3600
FAR_DISTANCE = 5.0
ARRIVAL_COLUMNS = ("arrival_id", "sensor", "event_time", "arrival_time", "x", "y")


def score(rows: DataFrame, model: KMeansModel) -> DataFrame:
    """Rows plus cluster, cluster_id and distance; x and y are rounded to float32 first."""
    vec = F.array(F.col("x").cast("float"), F.col("y").cast("float"))
    return assign_points(rows.withColumn(FEATURES, vec), model).drop(FEATURES)


@dataclass
class ArrivalTables:
    """Folders of one run of the arrival pipeline."""

    folder: str

    @property
    def first(self) -> str:
        return f"{self.folder}/first"

    @property
    def late(self) -> str:
        return f"{self.folder}/late"

    def checkpoint(self, stage: str) -> str:
        return f"{self.folder}/_checkpoints/{stage}"


def run_first_deliveries(spark: SparkSession, arrivals: DataFrame, model: KMeansModel, tables: ArrivalTables) -> None:
    """Stage one: first delivery of every point, scored, appended once to ``first``."""

    def batch(df: DataFrame, batch_id: int) -> None:
        firsts = earliest_versions(df.select(*ARRIVAL_COLUMNS), "arrival_id", "arrival_time")
        append_new(spark, score(firsts, model), tables.first, "arrival_id", batch_id)

    run_to_end(arrivals.writeStream.foreachBatch(for_each_batch(batch)), tables.checkpoint("first"))


def scored_stream(spark: SparkSession, tables: ArrivalTables) -> DataFrame:
    like = spark.read.parquet(tables.first)
    return folder_stream(spark, tables.first, like)


def delay_seconds() -> F.Column:
    return F.floor(micros_between("event_time", "arrival_time") / F.lit(1_000_000)).cast("long")


def is_late() -> F.Column:
    """More than the limit between observation and arrival, to the microsecond."""
    return micros_between("event_time", "arrival_time") > F.lit(LATE_LIMIT_SECONDS * 1_000_000)


def run_hourly_counts(spark: SparkSession, tables: ArrivalTables) -> CurrentTable:
    """Stage two: points per (hour of event_time, cluster), late points to a side table.

    A point counts when it arrived at most two hours after it was observed.
    The watermark trails the latest event time by two hours, and arrivals
    come in arrival order, so no counted point ever falls behind it; window
    state is dropped once the watermark passes the window's end.
    """
    scored = scored_stream(spark, tables).withColumn("delay_seconds", delay_seconds())
    late = scored.where(is_late()).select(
        "arrival_id", "sensor", "event_time", "arrival_time", "delay_seconds"
    )
    run_to_end(late.writeStream.format("parquet").option("path", tables.late), tables.checkpoint("late"))

    counts_table = CurrentTable(spark, f"{tables.folder}/hourly", ["window_start", "cluster"], "n")
    on_time = scored.where(~is_late())
    on_time = on_time.withColumn("event_instant", utc_instant(on_time, "event_time")).withWatermark("event_instant", "2 hours")
    counts = on_time.groupBy(F.window("event_instant", "1 hour").alias("w"), "cluster").agg(F.count(F.lit(1)).alias("n"))
    rows = counts.select(F.col("w.start").cast("timestamp").alias("window_start"), "cluster", "n")

    def batch(df: DataFrame, batch_id: int) -> None:
        counts_table.merge(df, batch_id)

    run_to_end(rows.writeStream.outputMode("update").foreachBatch(batch), tables.checkpoint("hourly"))
    return counts_table


def run_sensor_counts(spark: SparkSession, tables: ArrivalTables) -> CurrentTable:
    """Running points per (sensor, cluster); the state has one row per pair."""
    table = CurrentTable(spark, f"{tables.folder}/sensor_counts", ["sensor", "cluster"], "n")
    counts = scored_stream(spark, tables).groupBy("sensor", "cluster").agg(F.count(F.lit(1)).alias("n"))

    def batch(df: DataFrame, batch_id: int) -> None:
        table.merge(df, batch_id)

    run_to_end(counts.writeStream.outputMode("update").foreachBatch(batch), tables.checkpoint("sensor_counts"))
    return table


def run_daily_drift(spark: SparkSession, tables: ArrivalTables) -> CurrentTable:
    """Running per-day point counts and distance sums; one state row per day."""
    table = CurrentTable(spark, f"{tables.folder}/drift", "day", "n")
    scored = scored_stream(spark, tables)
    d = F.col("distance")
    per_day = scored.groupBy(F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("cluster") == "").alias("n_unscored"),
        F.count(d).alias("n_scored"),
        F.sum(d).alias("sum_distance"),
        F.max(d).alias("max_distance"),
        F.count_if(d > FAR_DISTANCE).alias("n_far"),
    )

    def batch(df: DataFrame, batch_id: int) -> None:
        table.merge(df, batch_id)

    run_to_end(per_day.writeStream.outputMode("update").foreachBatch(batch), tables.checkpoint("drift"))
    return table


def start_pipeline(spark: SparkSession, root: str, folder: str | None = None, max_files: int | None = None) -> ArrivalTables:
    """Run stage one over every arrival that has landed; return the run's tables."""
    tables = ArrivalTables(folder or new_run_dir(spark, "arrivals"))
    model = stored_start_set(spark, root, MODEL_SET, ("x", "y"))
    run_first_deliveries(spark, table_stream(spark, root, "point_arrivals", max_files), model, tables)
    return tables


# --- queries ---------------------------------------------------------------


def stream_dedupe_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """The first delivery of every arriving point, all columns unchanged."""
    tables = start_pipeline(spark, root)
    return spark.read.parquet(tables.first).select(*ARRIVAL_COLUMNS)


def stream_score_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Every first delivery scored against the saved planar model as it arrives."""
    tables = start_pipeline(spark, root)
    return spark.read.parquet(tables.first).select("arrival_id", "event_time", "cluster", "cluster_id", "distance")


def stream_hourly_cluster_counts(spark: SparkSession, root: str) -> DataFrame:
    """Points per (event-time hour, cluster), counting points at most two hours late."""
    tables = start_pipeline(spark, root)
    counts = run_hourly_counts(spark, tables).read()
    return counts.where(F.col("n") > 0).select("window_start", "cluster", F.col("n").cast("long").alias("n"))


def stream_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """First deliveries that arrived more than two hours after they were observed."""
    tables = start_pipeline(spark, root)
    run_hourly_counts(spark, tables)
    return spark.read.parquet(tables.late)


def stream_sensor_cluster_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running points per (sensor, cluster) and their share of the sensor's points."""
    tables = start_pipeline(spark, root)
    counts = run_sensor_counts(spark, tables).read()
    # One row per (sensor, cluster) pair: a small table, so a window per sensor is cheap.
    w = Window.partitionBy("sensor")
    return counts.where(F.col("n") > 0).select(
        "sensor", "cluster", F.col("n").cast("long").alias("n"), (F.col("n") / F.sum("n").over(w)).alias("share")
    )


def stream_distance_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per observation day: points, unscored points, mean and max distance, share beyond 5."""
    tables = start_pipeline(spark, root)
    drift = run_daily_drift(spark, tables).read()
    scored = F.col("n_scored")
    return drift.select(
        "day",
        F.col("n").cast("long").alias("n"),
        F.col("n_unscored").cast("long").alias("n_unscored"),
        F.when(scored > 0, F.col("sum_distance") / scored).alias("mean_distance"),
        F.col("max_distance").cast("double").alias("max_distance"),
        F.when(scored > 0, F.col("n_far") / scored).alias("p_far"),
    )


# --- reference SQL (DuckDB): the final tables as batch queries ----------------

_FIRST_DELIVERIES = (
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER "
    "(PARTITION BY arrival_id ORDER BY arrival_time) AS rn FROM point_arrivals) WHERE rn = 1"
)
STREAM_DEDUPE_ARRIVALS_SQL = _FIRST_DELIVERIES
STREAM_LATE_ARRIVALS_SQL = f"""
SELECT arrival_id, sensor, event_time, arrival_time,
       CAST(floor(date_diff('microsecond', event_time, arrival_time) / 1000000.0) AS BIGINT) AS delay_seconds
FROM ({_FIRST_DELIVERIES})
WHERE date_diff('microsecond', event_time, arrival_time) > 7200000000
"""
