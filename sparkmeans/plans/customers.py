"""Customer segments by how recently, how often and for how much customers order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmeans.functions.cells import is_finite
from sparkmeans.functions.times import utc_wall_clock
from sparkmeans.operators.kmeans import FEATURES
from sparkmeans.operators.scaling import ScaledModel, Scaling
from sparkmeans.plans.runs import cluster
from sparkmeans.sources.tables import read_table
from sparkmeans.workspace import new_run_dir

HABITS = ("recency_days", "n_orders", "spend")
K, ITERATIONS, SEED = 5, 50, 42


def buying_habits(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """(c_custkey, recency_days, n_orders, spend, features) of every customer.

    Recency counts the days (UTC) from a customer's last order to the last one of all. Without a
    date or a price, recency or spend is null; features are null unless all three are known and
    spend is finite. Orders are added up per customer before anything is joined.
    """
    day = utc_wall_clock(orders, "o_orderdate").cast("date")
    per = orders.where("o_custkey IS NOT NULL").groupBy(F.col("o_custkey").alias("c_custkey")).agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum("o_totalprice").alias("spend"), F.max(day).alias("last")
    )
    newest = orders.select(F.max(day)).first()[0]
    habits = customers.select("c_custkey").join(per, "c_custkey", "left").select(
        "c_custkey",
        F.date_diff(F.lit(newest).cast("date"), "last").alias("recency_days"),
        F.coalesce("n_orders", F.lit(0)).alias("n_orders"),
        "spend",
    )
    known = F.col("recency_days").isNotNull() & is_finite("spend")
    return habits.withColumn(FEATURES, F.when(known, F.array(*[F.col(c).cast("double") for c in HABITS])))


def fit_segments(habits: DataFrame) -> ScaledModel | None:
    """Five segments of the customers whose habits are known, or None if there are none."""
    known = habits.where(F.col(FEATURES).isNotNull())
    scaling = Scaling.fit(known, len(HABITS))
    if scaling is None:
        return None
    points = known.select(scaling.scaled().alias(FEATURES))
    model, _ = cluster(points, K, ITERATIONS, len(HABITS), SEED, feature_names=HABITS, source="customer")
    return ScaledModel(model, scaling)


def segment_customers(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Every customer with their buying habits and segment.

    The segments are written under ``folder``, and so is the model: ``ScaledModel.load(spark,
    f"{folder}/model").assign(buying_habits(...))`` puts new customers into the same segments.
    """
    folder = folder or new_run_dir(spark, "customer_segments")
    habits = buying_habits(read_table(spark, root, "customer"), read_table(spark, root, "orders")).persist()
    try:
        model = fit_segments(habits)
        if model is None:
            nothing = {"cluster": F.lit(""), "cluster_id": F.lit(None).cast("int"), "distance": F.lit(None).cast("double")}
            segments = habits.withColumns(nothing)
        else:
            model.save(spark, f"{folder}/model")
            segments = model.assign(habits)
        segments.drop(FEATURES).write.parquet(f"{folder}/segments")
    finally:
        habits.unpersist()
    return spark.read.parquet(f"{folder}/segments")
