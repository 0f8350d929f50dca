"""Scaling of features to zero mean and unit spread, kept with the model that was fitted on them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmeans.functions.distance import ident
from sparkmeans.operators.kmeans import FEATURES, assign_points
from sparkmeans.operators.model import KMeansModel


@dataclass(frozen=True)
class Scaling:
    """Per feature the mean and the sample standard deviation of the points it was fitted to."""

    means: tuple[float, ...]
    deviations: tuple[float | None, ...]

    @classmethod
    def fit(cls, points: DataFrame, dims: int, features: str = FEATURES) -> Scaling | None:
        """The scaling of finite points, from one aggregate; None without points."""
        value = [F.col(features)[i].cast("double") for i in range(dims)]
        row = points.agg(*[F.avg(v) for v in value], *[F.stddev_samp(v) for v in value]).first()
        return None if row[0] is None else cls(tuple(row[:dims]), tuple(row[dims:]))

    def scaled(self, features: str = FEATURES) -> Column:
        """(value - mean) / deviation in float64, rounded to float32; 0 for a feature without spread."""
        terms = []
        for i, (mean, deviation) in enumerate(zip(self.means, self.deviations)):
            if not deviation or deviation != deviation:
                terms.append("CAST(0 AS FLOAT)")
            else:
                value = f"CAST({ident(features)}[{i}] AS DOUBLE)"
                terms.append(f"CAST(({value} - ({mean!r}D)) / ({deviation!r}D) AS FLOAT)")
        return F.expr(f"array({', '.join(terms)})")


@dataclass(frozen=True)
class ScaledModel:
    """Centroids in scaled units with their scaling, so that new rows can be assigned as the first ones were."""

    model: KMeansModel
    scaling: Scaling

    def assign(self, rows: DataFrame, features: str = FEATURES) -> DataFrame:
        """``rows`` plus cluster, cluster_id and distance in scaled units; rows without features get cluster ''."""
        scaled = F.when(F.col(features).isNotNull(), self.scaling.scaled(features))
        return assign_points(rows.withColumn("_scaled", scaled), self.model, "_scaled").drop("_scaled")

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the centroids and the scaling as two tables that :meth:`load` reads back."""
        self.model.save(spark, f"{folder}/centroids")
        names = self.model.feature_names or (None,) * self.model.dims
        rows = [(i, *row) for i, row in enumerate(zip(names, self.scaling.means, self.scaling.deviations))]
        table = spark.createDataFrame(rows, "pos int, feature string, mean double, deviation double")
        table.coalesce(1).write.parquet(f"{folder}/scaling")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ScaledModel:
        rows = spark.read.parquet(f"{folder}/scaling").orderBy("pos").collect()
        scaling = Scaling(tuple(r["mean"] for r in rows), tuple(r["deviation"] for r in rows))
        return cls(KMeansModel.load(spark, f"{folder}/centroids"), scaling)
