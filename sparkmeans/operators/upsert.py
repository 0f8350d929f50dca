"""A current-state table kept by merging batches, newest version of each key winning.

The table is a folder of immutable versions ``v=<n>``, each a full Parquet
copy of the current rows, and a small commit log ``_commits`` of
(version, batch_id). A merge reads the newest committed version, unions the
batch, keeps the row with the greatest order value per key in one hash
aggregate (a map-side partial step reduces repeats before the shuffle),
writes the next version and only then appends its commit row. A merge that
stops half-way leaves an uncommitted folder that readers never see, and a
batch id that is already committed is skipped, so a restarted stream never
applies a batch twice. Rows equal in key and order value must be identical.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmeans.operators.prepare import latest_versions
from sparkmeans.sources.tables import read_if_stored


class CurrentTable:
    """One row per ``key``: the row with the greatest ``order_col`` seen so far."""

    def __init__(self, spark: SparkSession, folder: str, key: str | list[str], order_col: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.key = key
        self.order_col = order_col

    def _commits(self) -> DataFrame | None:
        return read_if_stored(self.spark, f"{self.folder}/_commits")

    def head(self) -> tuple[int, set[int]]:
        """The newest committed version (0 when empty) and the committed batch ids."""
        commits = self._commits()
        if commits is None:
            return 0, set()
        rows = commits.collect()
        if not rows:
            return 0, set()
        return max(r["version"] for r in rows), {r["batch_id"] for r in rows if r["batch_id"] is not None}

    def read(self) -> DataFrame | None:
        version, _ = self.head()
        if version == 0:
            return None
        return self.spark.read.parquet(f"{self.folder}/v={version}")

    def merge(self, batch: DataFrame, batch_id: int | None = None) -> bool:
        """Merge a batch; False when ``batch_id`` was already applied."""
        version, applied = self.head()
        if batch_id is not None and batch_id in applied:
            return False
        current = self.read()
        rows = batch if current is None else current.unionByName(batch.select(*current.columns))
        merged = latest_versions(rows, self.key, self.order_col)
        nxt = version + 1
        merged.write.mode("overwrite").parquet(f"{self.folder}/v={nxt}")
        commit = self.spark.createDataFrame([(nxt, batch_id)], "version long, batch_id long")
        commit.write.mode("append").parquet(f"{self.folder}/_commits")
        return True
