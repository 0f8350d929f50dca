"""Intermediate tables, written once to shared storage and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sparkmeans.workspace import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet in a fresh folder of the session's shared storage, and read back.

    Later steps read the file instead of repeating the work, whichever
    executors have been lost in between.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
