"""The fitted k-means model: k float32 centroids and their feature names.

The model is a small immutable value held on the Spark driver (k * d floats).
Points never leave the executors; only bounds and centroids cross over.
"""

from __future__ import annotations

import math
import struct
from dataclasses import dataclass, field, replace
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def to_float32(v: float) -> float:
    """Round a Python float to the nearest float32 value."""
    return float(np.float32(v))


def same_bits(a: Sequence[Sequence[float]], b: Sequence[Sequence[float]]) -> bool:
    """True when two centroid sets are equal bit for bit as float32 values."""
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if len(x) != len(y):
            return False
        if struct.pack(f"{len(x)}f", *x) != struct.pack(f"{len(y)}f", *y):
            return False
    return True


@dataclass(frozen=True)
class IterationStats:
    """Assignment statistics of one centroid set C_t over all points."""

    iteration: int
    cost: float
    n_assigned: int
    n_empty: int
    sizes: tuple[int, ...]
    costs: tuple[float, ...]


@dataclass(frozen=True)
class KMeansModel:
    """k centroids of equal dimension, as float32 values, with optional names."""

    centroids: tuple[tuple[float, ...], ...]
    feature_names: tuple[str, ...] = ()
    updates_run: int = 0
    converged_at: int | None = None
    trace: tuple[IterationStats, ...] = field(default=(), compare=False)
    final_stats: IterationStats | None = field(default=None, compare=False)

    def __post_init__(self):
        cents = tuple(tuple(to_float32(v) for v in c) for c in self.centroids)
        object.__setattr__(self, "centroids", cents)
        object.__setattr__(self, "feature_names", tuple(self.feature_names))
        validate_centroids(cents)

    @property
    def k(self) -> int:
        return len(self.centroids)

    @property
    def dims(self) -> int:
        return len(self.centroids[0])

    def with_stats(self, **kw) -> "KMeansModel":
        return replace(self, **kw)

    def centroids_df(self, spark: SparkSession) -> DataFrame:
        """One row per centroid: cluster_id, cluster ('k' + id), feature_names, centroid."""
        schema = T.StructType(
            [
                T.StructField("cluster_id", T.IntegerType(), False),
                T.StructField("cluster", T.StringType(), False),
                T.StructField("feature_names", T.ArrayType(T.StringType()), True),
                T.StructField("centroid", T.ArrayType(T.FloatType()), False),
            ]
        )
        names = list(self.feature_names) if self.feature_names else None
        rows = [(j, f"k{j}", names, list(c)) for j, c in enumerate(self.centroids)]
        return spark.createDataFrame(rows, schema)

    def coordinates_df(self, spark: SparkSession) -> DataFrame:
        """One row per (cluster_id, pos): cluster_id, cluster, pos, value."""
        schema = T.StructType(
            [
                T.StructField("cluster_id", T.IntegerType(), False),
                T.StructField("cluster", T.StringType(), False),
                T.StructField("pos", T.IntegerType(), False),
                T.StructField("value", T.FloatType(), False),
            ]
        )
        rows = [(j, f"k{j}", i, v) for j, c in enumerate(self.centroids) for i, v in enumerate(c)]
        return spark.createDataFrame(rows, schema)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the centroids as a table that :meth:`load` reads back."""
        self.centroids_df(spark).coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KMeansModel":
        rows = spark.read.parquet(path).orderBy("cluster_id").collect()
        names = rows[0]["feature_names"] if rows and rows[0]["feature_names"] else ()
        return cls(tuple(tuple(r["centroid"]) for r in rows), tuple(names or ()))

    @classmethod
    def from_table(cls, df: DataFrame, feature_names: Sequence[str] = ()) -> "KMeansModel":
        """Build a model from rows (cluster_id, centroid); ids must be exactly 0..k-1."""
        rows = df.select("cluster_id", "centroid").orderBy("cluster_id").collect()
        ids = [r["cluster_id"] for r in rows]
        if ids != list(range(len(ids))):
            raise ValueError(f"cluster ids must be 0..k-1, got {ids}")
        return cls(tuple(tuple(r["centroid"]) for r in rows), tuple(feature_names))


def validate_centroids(centroids: Sequence[Sequence[float]]) -> None:
    if len(centroids) < 1:
        raise ValueError("a model needs at least one centroid (k >= 1)")
    dims = {len(c) for c in centroids}
    if len(dims) != 1:
        raise ValueError(f"centroids have uneven lengths {sorted(dims)}")
    if 0 in dims:
        raise ValueError("centroids have no features")
    for j, c in enumerate(centroids):
        if any(v is None or not math.isfinite(v) for v in c):
            raise ValueError(f"centroid {j} has a null or non-finite value: {list(c)}")


def cluster_name(cluster_id) -> F.Column:
    """'k' + cluster_id, or '' for an unassigned point (null id)."""
    return F.coalesce(F.concat(F.lit("k"), cluster_id.cast("string")), F.lit(""))
