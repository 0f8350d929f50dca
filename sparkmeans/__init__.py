"""Lloyd's k-means clustering for large tables, written as Spark DataFrame jobs.

The package reads delimited exports or any DataFrame, prepares float32 feature
vectors, draws repeatable starting centroids inside the feature bounds, runs
Lloyd's algorithm with one distributed aggregation per iteration, and reports
assignments, centroids and cluster quality as DataFrames.
"""

from sparkmeans.operators.model import KMeansModel
from sparkmeans.operators.kmeans import fit, assign_points

__all__ = ["KMeansModel", "fit", "assign_points"]
