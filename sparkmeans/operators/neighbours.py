"""The next row of each row within its group, however large a group is.

A window over a group puts all of it into one task. Here rows are first dealt
out by range over group and order, so a large group covers several parts.
Within each part a window finds the next row; the last row of a group in one
part is followed by the group's first row in the next part that has any, and
of those first rows there is one per part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmeans.workspace import new_run_dir


def with_next(rows: DataFrame, group: str, order: Sequence[str], parts: int | None = None) -> DataFrame:
    """``rows`` with ``next``: the following row of the same group as a struct of all columns, or null for the last.

    ``order`` must tell a group's rows apart. Rows are dealt over ``parts`` ranges, by default as many
    as the session's shuffle partitions, and written once so that they stay where they are.
    """
    spark = rows.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = new_run_dir(spark, "rows_by_range")
    rows.repartitionByRange(parts, group, *order).withColumn("_part", F.spark_partition_id()).write.parquet(path)
    dealt = spark.read.parquet(path)
    whole = F.struct(*rows.columns)
    inside = Window.partitionBy("_part", group).orderBy(*order)
    near = dealt.withColumn("_near", F.lead(whole).over(inside))
    firsts = dealt.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_from")).agg(
        F.min_by(whole, F.struct(*order)).alias("_first")
    )
    across = firsts.withColumn("_far", F.lead("_first").over(Window.partitionBy("_group").orderBy("_from")))
    # Only groups that cross from one part to the next are left, fewer than there are parts.
    across = across.where("_far IS NOT NULL").drop("_first")
    last = F.col("_near").isNull() & (F.col("_part") == F.col("_from")) & F.col(group).eqNullSafe(F.col("_group"))
    return near.join(across, last, "left").select(*rows.columns, F.coalesce("_near", "_far").alias("next"))
