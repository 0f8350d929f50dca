"""Connected components of a graph whose edges lie in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmeans.llm.storage import stored


def with_least(pairs: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with the ``least`` b of each a.

    The minimum is taken on every task first, and Spark can split the join when one a has very many rows.
    """
    return pairs.join(pairs.groupBy("a").agg(F.min("b").alias("least")), "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every id in ``edges`` (a, b), longs; the component is its smallest id.

    Edges are turned into stars around the smallest known neighbour, in turn for
    larger and smaller neighbours, until nothing changes. That takes about log n
    rounds; each writes its edges, of which there are never more than at first.
    """
    pairs = stored(edges.where("a <> b").distinct(), "edges")
    before = None
    while True:
        both = pairs.select("a", "b").union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = with_least(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        small = with_least(large.where("a <> b").distinct())
        linked = small.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
        pairs = stored(small.select("a", F.col("least").alias("b")).union(linked).distinct(), "edges")
        state = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return pairs.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        pairs.select("b", "b").distinct()
    )
