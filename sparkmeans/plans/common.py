"""Pieces shared by the jobs: stored start sets, model tables and cluster reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmeans.functions.distance import distances_sql, ident, second_nearest_distance
from sparkmeans.functions.labels import normalized_label
from sparkmeans.operators.kmeans import FEATURES, _stats_many
from sparkmeans.operators.model import KMeansModel
from sparkmeans.sources.tables import read_table


def stored_start_set(spark: SparkSession, root: str, set_id: int, feature_names: Sequence[str] = ()) -> KMeansModel:
    """A set of explicit starting centroids from ``start_centroids`` (k small rows)."""
    rows = read_table(spark, root, "start_centroids").where(F.col("set_id") == set_id)
    return KMeansModel.from_table(rows.dropDuplicates(["cluster_id"]), feature_names)


def model_table(spark: SparkSession, model: KMeansModel, points: DataFrame | None = None) -> DataFrame:
    """(cluster_id, cluster, feature_names, centroid, n_points, cost) of a model.

    Sizes and costs come from one aggregate of the points by the model.
    """
    base = model.centroids_df(spark)
    if points is None:
        return base
    stats = _stats_many(points, [model], FEATURES)[0]
    sizes = F.array(*[F.lit(stats[j].n if j in stats else 0).cast("long") for j in range(model.k)])
    costs = F.array(*[F.lit(float(stats[j].cost) if j in stats else 0.0).cast("double") for j in range(model.k)])
    return base.select(
        "cluster_id",
        "cluster",
        "feature_names",
        "centroid",
        F.element_at(sizes, F.col("cluster_id") + 1).alias("n_points"),
        F.element_at(costs, F.col("cluster_id") + 1).alias("cost"),
    )


def label_counts(result: DataFrame, label_col: str, label_name: str | None = None) -> DataFrame:
    """(cluster, label, n): points per cluster and stored label, nulls as their own group."""
    name = label_name or label_col
    return result.groupBy("cluster", F.col(label_col).alias(name)).agg(F.count(F.lit(1)).alias("n"))


def purity(result: DataFrame, label_col: str) -> DataFrame:
    """Per cluster: majority label (normalised), its count and share; overall purity on every row."""
    rows = result.where((F.col("cluster") != "")).select("cluster", normalized_label(F.col(label_col)).alias("label"))
    counts = rows.where(F.col("label").isNotNull()).groupBy("cluster", "label").agg(F.count(F.lit(1)).alias("m"))
    best = counts.groupBy("cluster").agg(
        F.sum("m").alias("n"),
        F.min_by("label", F.struct(-F.col("m"), F.col("label"))).alias("majority_label"),
        F.max("m").alias("majority_n"),
    )
    total = Window.partitionBy()
    return best.select(
        "cluster",
        F.col("n").cast("long").alias("n"),
        "majority_label",
        F.col("majority_n").cast("long").alias("majority_n"),
        (F.col("majority_n") / F.col("n")).alias("purity"),
        (F.sum("majority_n").over(total) / F.sum("n").over(total)).alias("overall_purity"),
    )


def adjusted_rand(result: DataFrame, label_col: str) -> DataFrame:
    """Adjusted Rand index between clusters and normalised labels, from the contingency table.

    The contingency table has at most clusters x labels rows, so the windows
    that total its rows and columns run over a small table.
    """
    rows = result.where(F.col("cluster") != "").select("cluster", normalized_label(F.col(label_col)).alias("label"))
    cells = rows.where(F.col("label").isNotNull()).groupBy("cluster", "label").agg(F.count(F.lit(1)).cast("double").alias("nij"))

    def c2(x: Column) -> Column:
        return x * (x - 1) / 2

    first_of_cluster = F.row_number().over(Window.partitionBy("cluster").orderBy("label")) == 1
    first_of_label = F.row_number().over(Window.partitionBy("label").orderBy("cluster")) == 1
    marked = cells.select(
        "nij",
        F.when(first_of_cluster, c2(F.sum("nij").over(Window.partitionBy("cluster")))).alias("ca"),
        F.when(first_of_label, c2(F.sum("nij").over(Window.partitionBy("label")))).alias("cb"),
    )
    totals = marked.agg(
        F.sum(c2(F.col("nij"))).alias("h"),
        F.sum("nij").alias("n"),
        F.sum("ca").alias("sa"),
        F.sum("cb").alias("sb"),
    )
    e = F.col("sa") * F.col("sb") / c2(F.col("n"))
    index = (F.col("h") - e) / ((F.col("sa") + F.col("sb")) / 2 - e)
    return totals.select(index.alias("adjusted_rand_index"), F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_rows"))


def top_by_distance(result: DataFrame, id_col: str, n: int, cols: Sequence[str]) -> DataFrame:
    """Per cluster, the n points farthest from their centroid (ties by id), with their rank.

    The rank filter lets Spark insert a partial group limit before the
    shuffle, so each task forwards at most n rows per cluster however large
    a cluster is.
    """
    w = Window.partitionBy("cluster").orderBy(F.col("distance").desc(), F.col(id_col).asc())
    ranked = result.where(F.col("cluster") != "").withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n).select("cluster", F.col("rank").cast("int").alias("rank"), *cols)


def simplified_silhouette(result: DataFrame, model: KMeansModel) -> DataFrame:
    """Per cluster: n and the mean of (b - a) / max(a, b); overall mean on every row.

    a is the distance to the own centroid and b the least distance to another
    centroid; both come from the plan-constant model, so no pairs are formed.
    """
    assigned = result.where(F.col("cluster") != "")
    a = F.col("distance")
    b = second_nearest_distance(FEATURES, model.centroids, "cluster_id")
    scored = assigned.select("cluster", a.alias("a"), b.alias("b"))
    s = F.when((F.col("a") == 0) & (F.col("b") == 0), F.lit(0.0)).otherwise(
        (F.col("b") - F.col("a")) / F.greatest(F.col("a"), F.col("b"))
    )
    per = scored.select("cluster", s.alias("s")).groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"), F.sum("s").alias("sum_s")
    )
    total = Window.partitionBy()
    return per.select(
        "cluster",
        F.col("n").cast("long").alias("n"),
        (F.col("sum_s") / F.col("n")).alias("mean_s"),
        (F.sum("sum_s").over(total) / F.sum("n").over(total)).alias("overall"),
    )


def centroid_pairs(spark: SparkSession, model: KMeansModel) -> DataFrame:
    """Distance between every ordered pair a < b of centroids (k*(k-1)/2 rows)."""
    from sparkmeans.functions.distance import euclidean, matrix_literal

    base = model.centroids_df(spark).select("cluster_id", "centroid")
    pairs = base.select(
        "cluster_id", "centroid", F.explode(F.when(F.col("cluster_id") < model.k - 1, F.sequence(F.col("cluster_id") + 1, F.lit(model.k - 1)))).alias("b")
    ).where(F.col("b") > F.col("cluster_id"))
    other = F.element_at(matrix_literal(model.centroids), F.col("b") + 1)
    pairs = pairs.withColumn("other", other)
    return pairs.select(
        F.concat(F.lit("k"), F.col("cluster_id").cast("string")).alias("cluster_a"),
        F.concat(F.lit("k"), F.col("b").cast("string")).alias("cluster_b"),
        euclidean("other", "centroid").alias("distance"),
    )


def silhouette_scores(points: DataFrame, models: Sequence[KMeansModel]) -> list[float | None]:
    """Mean simplified silhouette of each model over the points, in one aggregate.

    For every point with a finite distance, a is the distance to its nearest
    centroid and b the least distance to any other centroid (b is null when
    k = 1, and such points score 0); s = (b - a) / max(a, b), 0 when both are 0.
    """
    from sparkmeans.functions.distance import SPELLED_OUT_TERMS

    f = ident(FEATURES)
    spelled = sum(m.k * m.dims for m in models) <= SPELLED_OUT_TERMS
    aggs = []
    for i, m in enumerate(models):
        dists = distances_sql(f, m.centroids, spelled)
        fin = f"filter({dists}, x -> x < CAST('Infinity' AS DOUBLE))"
        srt = f"array_sort({fin})"
        a = f"element_at({srt}, 1)"
        b = f"try_element_at({srt}, 2)"
        s = (
            f"CASE WHEN size({fin}) = 0 THEN NULL "
            f"WHEN {b} IS NULL THEN 0D "
            f"WHEN {a} = 0 AND {b} = 0 THEN 0D "
            f"ELSE ({b} - {a}) / greatest({a}, {b}) END"
        )
        aggs.append(F.expr(f"avg({s})").alias(f"s{i}"))
    row = points.agg(*aggs).first()
    return [row[f"s{i}"] for i in range(len(models))]


def pairwise_adjusted_rand(cells: DataFrame) -> DataFrame:
    """Adjusted Rand index per ``pair`` from a contingency table (pair, a, b, nij).

    The table has at most pairs x k x k rows, so the windows that total its
    rows and columns run over a small table.
    """

    def c2(x: Column) -> Column:
        return x * (x - 1) / 2

    first_of_a = F.row_number().over(Window.partitionBy("pair", "a").orderBy("b")) == 1
    first_of_b = F.row_number().over(Window.partitionBy("pair", "b").orderBy("a")) == 1
    marked = cells.select(
        "pair",
        "nij",
        F.when(first_of_a, c2(F.sum("nij").over(Window.partitionBy("pair", "a")))).alias("ca"),
        F.when(first_of_b, c2(F.sum("nij").over(Window.partitionBy("pair", "b")))).alias("cb"),
    )
    totals = marked.groupBy("pair").agg(
        F.sum(c2(F.col("nij"))).alias("h"),
        F.sum("nij").alias("n"),
        F.sum("ca").alias("sa"),
        F.sum("cb").alias("sb"),
    )
    e = F.col("sa") * F.col("sb") / c2(F.col("n"))
    denom = (F.col("sa") + F.col("sb")) / 2 - e
    index = F.when(denom == 0, F.lit(1.0)).otherwise((F.col("h") - e) / denom)
    return totals.select("pair", index.alias("adjusted_rand_index"), F.col("n").cast("long").alias("n_points"))
