"""Dense row ids in a sort order, without a single-task window.

``row_number()`` over a global order runs in one task. Instead the rows are
range-partitioned and sorted, the sorted frame is checkpointed to the shared
folder (so ids survive a lost executor and repeat exactly), each partition's
row count is collected (one number per partition) and the running offsets
are added to the position of each row inside its partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmeans.workspace import shared_dir


def dense_row_id(df: DataFrame, order: Sequence[str], id_col: str = "row_id", num_partitions: int | None = None) -> DataFrame:
    """df plus ``id_col``: 0-based position of the row in ``order``; the order must be a key."""
    spark = df.sparkSession
    shared_dir(spark)
    n = num_partitions or max(1, spark.sparkContext.defaultParallelism)
    sorted_df = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = sorted_df.select(
        "*",
        F.spark_partition_id().alias("__pid"),
        F.monotonically_increasing_id().alias("__mid"),
    ).checkpoint(eager=True)
    counts = dict(tagged.groupBy("__pid").count().collect())
    offsets = []
    running = 0
    for pid in range(max(counts, default=-1) + 1):
        offsets.append(running)
        running += counts.get(pid, 0)
    if not offsets:
        return tagged.drop("__pid", "__mid").withColumn(id_col, F.lit(None).cast("long"))
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col("__pid") + 1)
    local = F.col("__mid") - F.shiftleft(F.col("__pid").cast("long"), 33)
    return tagged.select(*[F.col(c) for c in df.columns], (offset + local).alias(id_col))
