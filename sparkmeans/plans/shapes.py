"""Jobs over labelled planar points (``shape_points``): the shipped job and its reports.

The shipped job clusters every usable planar point with k = 5 and 50
iterations from the seeded start draw, and compares clusters with the stored
shape class. Cells are text; a cell is usable when, trimmed, it is a signed
decimal with optional exponent, or NaN or Infinity. Rows with any other cell
are quarantined with the column and reason; NaN and infinite points stay in
the result unassigned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmeans.functions.cells import is_finite, parse_float_cell
from sparkmeans.functions.labels import normalized_label
from sparkmeans.operators import kmeans as km
from sparkmeans.operators.kmeans import FEATURES
from sparkmeans.operators.model import KMeansModel
from sparkmeans.operators.prepare import all_present, cell_quarantine, parsed_vector, points_from
from sparkmeans.plans import common
from sparkmeans.plans.runs import ClusteringRun, cluster, write_run
from sparkmeans.sources.tables import read_table

COORDS = ("x", "y")
K = 5
ITERATIONS = 50
SEED = 42
RESULT_COLUMNS = ("point_id", "x", "y", "cluster", "cluster_id", "distance", "class")


def shape_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shape_points")


def shape_points(rows: DataFrame) -> DataFrame:
    """(point_id, class, features) for rows whose two cells parse; non-finite values kept."""
    return points_from(rows, parsed_vector(COORDS), ["point_id", "class"])


def finite_shape_points(rows: DataFrame) -> DataFrame:
    """(point_id, class, features) for rows whose two cells parse to finite values."""
    pts = shape_points(rows)
    return pts.where(F.forall(FEATURES, lambda v: is_finite(v)))


def _result(assigned: DataFrame) -> DataFrame:
    return assigned.select(
        "point_id",
        F.col(FEATURES).getItem(0).alias("x"),
        F.col(FEATURES).getItem(1).alias("y"),
        "cluster",
        "cluster_id",
        "distance",
        "class",
    )


def run_shapes(
    spark: SparkSession,
    rows: DataFrame,
    k: int = K,
    iterations: int = ITERATIONS,
    seed: int = SEED,
    init: KMeansModel | None = None,
    folder: str | None = None,
    **fit_kw,
) -> ClusteringRun:
    """The shipped job: quarantine bad cells, fit, write result, centroids and report."""
    pts = shape_points(rows)
    model, assigned = cluster(pts, k, iterations, 2, seed, init=init, feature_names=COORDS, **{"source": "shape_points", **fit_kw})
    return write_run(
        spark,
        "cluster_shapes",
        model,
        _result(assigned),
        quarantine=cell_quarantine(rows, "point_id", COORDS),
        rows_read=rows,
        folder=folder,
    )


def _finite_cells():
    return all_present(F.array(*[F.when(is_finite(parse_float_cell(c)), F.lit(1)) for c in COORDS]))


def with_features(result: DataFrame) -> DataFrame:
    return result.withColumn(FEATURES, F.array(F.col("x"), F.col("y")))


# --- queries ---------------------------------------------------------------


def cluster_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Every usable planar point with its cluster (k = 5, 50 iterations) beside its class."""
    return run_shapes(spark, shape_rows(spark, root)).result


def cluster_label_counts(spark: SparkSession, root: str) -> DataFrame:
    """Points per (cluster, stored class): the at-scale form of the eyeball check."""
    return common.label_counts(cluster_shapes(spark, root), "class")


def cluster_members(spark: SparkSession, root: str, name: str = "k0") -> DataFrame:
    """Members of one named cluster; names match exactly."""
    return cluster_shapes(spark, root).where(F.col("cluster") == F.lit(name))


def result_preview(spark: SparkSession, root: str, n: int = 150) -> DataFrame:
    """The first n result rows by point_id (a top-n, not a full sort)."""
    return cluster_shapes(spark, root).orderBy("point_id").limit(n)


def scatter_points(spark: SparkSession, root: str, seed: int = SEED, max_points: int = 10000) -> DataFrame:
    """Plot-ready sample: (id, x, y, size, cluster), a repeatable md5-ordered top-n."""
    res = cluster_shapes(spark, root)
    key = F.md5(F.concat(F.lit(f"{seed}:"), F.col("point_id").cast("string")))
    return (
        res.orderBy(key, F.col("point_id"))
        .limit(max_points)
        .select(F.col("point_id").alias("id"), "x", "y", F.col("x").alias("size"), "cluster")
    )


def cluster_purity(spark: SparkSession, root: str) -> DataFrame:
    """Majority shape label and its share per cluster, plus overall purity."""
    return common.purity(cluster_shapes(spark, root), "class")


def adjusted_rand_index(spark: SparkSession, root: str) -> DataFrame:
    """Chance-corrected agreement between clusters and shape labels."""
    return common.adjusted_rand(cluster_shapes(spark, root), "class")


def farthest_points(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The n points farthest from their centroid in each cluster."""
    res = cluster_shapes(spark, root)
    return common.top_by_distance(res, "point_id", n, ["point_id", "distance", "x", "y", "class"])


def simplified_silhouette(spark: SparkSession, root: str) -> DataFrame:
    """Per cluster mean of (b - a) / max(a, b) against the next-best centroid."""
    run = run_shapes(spark, shape_rows(spark, root))
    return common.simplified_silhouette(with_features(run.result), run.model)


def export_fitted_model(spark: SparkSession, root: str) -> DataFrame:
    """The fitted model as a stored table with feature names, sizes and costs."""
    run = run_shapes(spark, shape_rows(spark, root))
    table = common.model_table(spark, run.model, with_features(run.result).where(F.col("cluster") != ""))
    path = f"{run.folder}/model"
    table.write.parquet(path)
    return spark.read.parquet(path)


def kmeans_cost_trace(spark: SparkSession, root: str) -> DataFrame:
    """Within-cluster squared distance, assigned points and empty clusters for C_0..C_50."""
    rows = shape_rows(spark, root)
    pts = shape_points(rows)
    start = km.start_model(pts, K, 2, SEED, COORDS)
    model = km.fit(pts, start, ITERATIONS, trace=True)
    data = [(s.iteration, float(s.cost), s.n_assigned, s.n_empty) for s in model.trace]
    return spark.createDataFrame(data, "iteration int, cost double, n_assigned long, n_empty int")


def kmeans_stop_when_unchanged(spark: SparkSession, root: str, max_iterations: int = ITERATIONS) -> DataFrame:
    """Final centroids of a run that stops once an update changes nothing, with the updates run."""
    pts = shape_points(shape_rows(spark, root))
    start = km.start_model(pts, K, 2, SEED, COORDS)
    model = km.fit(pts, start, max_iterations)
    updates_run = model.converged_at if model.converged_at is not None else max_iterations
    coords = model.coordinates_df(spark)
    return coords.select("cluster_id", "pos", "value", F.lit(updates_run).cast("int").alias("updates_run"))


def choose_k_cost_curve(spark: SparkSession, root: str, ks: range = range(1, 11), iterations: int = 20) -> DataFrame:
    """Final cost and empty clusters for each k, all k fitted together, one scan per update."""
    pts = shape_points(shape_rows(spark, root))
    with km.held_features(pts) as feats:
        starts = km.start_models(km.feature_bounds(feats, 2), [(k, SEED) for k in ks], COORDS)
        models = km.lloyd_many(feats, starts, iterations, trace=True)
    data = [(k, float(m.final_stats.cost), m.final_stats.n_empty) for k, m in zip(ks, models)]
    return spark.createDataFrame(data, "k int, cost double, n_empty int")


def random_centroids(spark: SparkSession, root: str, k: int = K, seed: int = SEED) -> DataFrame:
    """The seeded start draw inside the finite numeric bounds of x and y."""
    pts = shape_points(shape_rows(spark, root))
    return km.random_centroids(km.feature_bounds(pts, 2), k, seed)


def feature_bounds_text(spark: SparkSession, root: str) -> DataFrame:
    """Least and greatest raw cells in code-point order over finite rows, then read as float32."""
    rows = shape_rows(spark, root)
    return km.text_bounds(rows.where(_finite_cells()), COORDS)


def kmeans_text_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Planar k-means whose start draw lies within bounds of the raw cells compared as text."""
    rows = shape_rows(spark, root)
    pts = shape_points(rows)
    bounds = km.text_bounds(rows.where(_finite_cells()), COORDS)
    model, assigned = cluster(pts, K, ITERATIONS, 2, SEED, feature_names=COORDS, bounds=bounds)
    return assigned.select("point_id", "cluster", "cluster_id", "distance")


def nearest_centroid_assign(spark: SparkSession, root: str, set_id: int = 101) -> DataFrame:
    """Every parsed point assigned to its nearest centroid of a stored set."""
    model = common.stored_start_set(spark, root, set_id, COORDS)
    pts = shape_points(shape_rows(spark, root))
    return km.assign_points(pts, model).select("point_id", "cluster", "cluster_id", "distance")


def centroid_update(spark: SparkSession, root: str, set_id: int = 101) -> DataFrame:
    """One update step from a stored set: (cluster_id, cluster, pos, value, n_points)."""
    model = common.stored_start_set(spark, root, set_id, COORDS)
    pts = finite_shape_points(shape_rows(spark, root))
    stats = km._stats_many(pts, [model], FEATURES)[0]
    new = km._update(model, stats)
    sizes = [stats[j].n if j in stats else 0 for j in range(model.k)]
    data = [(j, f"k{j}", i, v, sizes[j]) for j, c in enumerate(new.centroids) for i, v in enumerate(c)]
    return spark.createDataFrame(data, "cluster_id int, cluster string, pos int, value float, n_points long")


def centroid_update_empty(spark: SparkSession, root: str, set_id: int = 401) -> DataFrame:
    """One update from a set where a centroid equals an earlier one, loses every tie and moves to the origin."""
    return centroid_update(spark, root, set_id)


def label_join(spark: SparkSession, root: str, set_id: int = 101) -> DataFrame:
    """Assignments by a stored set joined to the set-aside labels on point_id."""
    rows = shape_rows(spark, root)
    model = common.stored_start_set(spark, root, set_id, COORDS)
    assigned = km.assign_points(shape_points(rows).drop("class"), model).select("point_id", "cluster", "cluster_id")
    labels = rows.select("point_id", "class")
    return assigned.join(labels, "point_id", "inner")


def resume_after_stop(spark: SparkSession, root: str, set_id: int = 101, updates: int = 10, state_dir: str | None = None) -> DataFrame:
    """Finish a stopped run from saved centroids; progress is saved after every update."""
    from sparkmeans.operators.resumable import resumable_fit
    from sparkmeans.workspace import new_run_dir

    saved = common.stored_start_set(spark, root, set_id, COORDS)
    pts = shape_points(shape_rows(spark, root))
    folder = state_dir or new_run_dir(spark, "resume_shapes")
    model = resumable_fit(spark, pts, saved, updates, folder)
    return model.coordinates_df(spark)


def kmeans_plus_plus(spark: SparkSession, root: str, k: int = K, seed: int = SEED) -> DataFrame:
    """k-means++ centres chosen among the finite points, with the cost before and after fitting.

    Beside each centre: the cost of the seeding, the cost after 50 Lloyd
    updates from it, and the cost after 50 updates from the bound-box draw.
    """
    from sparkmeans.operators.seeding import kmeans_plus_plus as seed_pp

    pts = finite_shape_points(shape_rows(spark, root)).persist()
    try:
        chosen = seed_pp(pts, k, seed, id_col="point_id")
        model = KMeansModel(tuple(tuple(c) for _, c in chosen), COORDS)
        seed_cost = km.final_stats(pts, model).cost
        fitted = km.fit(pts, model, ITERATIONS, trace=True).final_stats.cost
        boxed = km.fit(pts, km.start_model(pts, K, 2, SEED, COORDS), ITERATIONS, trace=True).final_stats.cost
    finally:
        pts.unpersist()
    data = [(j, f"k{j}", int(pid), list(c), float(seed_cost), float(fitted), float(boxed)) for j, (pid, c) in enumerate(chosen)]
    return spark.createDataFrame(
        data,
        "cluster_id int, cluster string, point_id long, centroid array<float>, seed_cost double, "
        "fitted_cost double, bounds_fitted_cost double",
    )


# --- projections and cell checks ------------------------------------------


def constant_label(spark: SparkSession, root: str) -> DataFrame:
    """Every point with the class replaced by the text '0'."""
    return shape_rows(spark, root).select("point_id", "x", "y", F.lit("0").alias("class"))


def drop_label(spark: SparkSession, root: str) -> DataFrame:
    """Points without their label: every remaining value column is a feature."""
    return shape_rows(spark, root).select("point_id", "x", "y")


def validation_labels(spark: SparkSession, root: str) -> DataFrame:
    """(point_id, class) set aside for comparison after fitting."""
    return shape_rows(spark, root).select("point_id", "class")


def parse_cells(spark: SparkSession, root: str) -> DataFrame:
    """x and y read as float32 (null when not a number) and whether the row is usable."""
    rows = shape_rows(spark, root)
    x = parse_float_cell("x")
    y = parse_float_cell("y")
    usable = F.coalesce(is_finite(x) & is_finite(y), F.lit(False))
    return rows.select("point_id", x.alias("x"), y.alias("y"), usable.alias("usable"))


def quarantine_rows(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Every bad x or y cell with its reason, written beside the clean rows."""
    from sparkmeans.workspace import new_run_dir

    rows = shape_rows(spark, root)
    folder = folder or new_run_dir(spark, "quarantine_shapes")
    bad = cell_quarantine(rows, "point_id", COORDS)
    bad.write.parquet(f"{folder}/quarantine")
    clean = rows.join(bad.select("point_id").distinct(), "point_id", "left_anti")
    clean.write.parquet(f"{folder}/clean")
    return spark.read.parquet(f"{folder}/quarantine")


def normalize_labels(spark: SparkSession, root: str) -> DataFrame:
    """Points per normalised label and how many raw spellings map to it."""
    rows = shape_rows(spark, root)
    per_text = rows.groupBy("class").agg(F.count(F.lit(1)).alias("m"))
    return per_text.groupBy(normalized_label(F.col("class")).alias("label")).agg(
        F.sum("m").cast("long").alias("n"), F.count(F.lit(1)).cast("int").alias("variants")
    )


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of a file that repeat another line's raw x, y and class exactly."""
    rows = shape_rows(spark, root)
    groups = rows.groupBy("file_name", "x", "y", "class").agg(
        F.count(F.lit(1)).alias("copies"), F.min("point_id").alias("first_point_id")
    )
    return groups.where(F.col("copies") > 1)


# --- reference SQL (DuckDB), the same results stated as plain queries -------

VALIDATION_LABELS_SQL = "SELECT point_id, class FROM shape_points"
DROP_LABEL_SQL = "SELECT point_id, x, y FROM shape_points"
CONSTANT_LABEL_SQL = "SELECT point_id, x, y, '0' AS class FROM shape_points"
REPEATED_SHAPE_LINES_SQL = """
SELECT file_name, x, y, class, count(*) AS copies, min(point_id) AS first_point_id
FROM shape_points GROUP BY file_name, x, y, class HAVING count(*) > 1
"""

_NUMBER = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|[+-]?(NaN|Infinity)"
NEAREST_CENTROID_ASSIGN_SQL = f"""
WITH p AS (
  SELECT point_id,
         CASE WHEN regexp_full_match(trim(x), '{_NUMBER}') THEN CAST(trim(x) AS FLOAT) END AS fx,
         CASE WHEN regexp_full_match(trim(y), '{_NUMBER}') THEN CAST(trim(y) AS FLOAT) END AS fy
  FROM shape_points
),
pts AS (SELECT * FROM p WHERE fx IS NOT NULL AND fy IS NOT NULL),
c AS (SELECT DISTINCT cluster_id, centroid FROM start_centroids WHERE set_id = 101),
diffs AS (
  SELECT point_id, cluster_id, CAST(centroid[1] - fx AS DOUBLE) AS dx, CAST(centroid[2] - fy AS DOUBLE) AS dy
  FROM pts, c
),
d AS (SELECT point_id, cluster_id, sqrt(dx * dx + dy * dy) AS dist FROM diffs),
ranked AS (
  SELECT point_id, cluster_id, dist,
         row_number() OVER (PARTITION BY point_id ORDER BY dist, cluster_id) AS rn
  FROM d WHERE isfinite(dist)
)
SELECT pts.point_id, coalesce('k' || CAST(r.cluster_id AS VARCHAR), '') AS cluster,
       CAST(r.cluster_id AS INTEGER) AS cluster_id, r.dist AS distance
FROM pts LEFT JOIN ranked r ON r.point_id = pts.point_id AND r.rn = 1
"""


STABILITY_SEEDS = (1, 2, 3, 4, 5)


def cluster_stability(spark: SparkSession, root: str, seeds: tuple[int, ...] = STABILITY_SEEDS) -> DataFrame:
    """Agreement of planar clusterings started from different seeds (k = 5, 50 updates).

    All seeds are fitted together, one scan per update. Each point is then
    labelled by every model in one projection, and aggregates count
    points per (pair of seeds, cluster, cluster); the adjusted Rand index of
    each pair follows from that small table. Points left unassigned by a
    model are left out of that model's pairs.
    """
    pts = shape_points(shape_rows(spark, root)).select(FEATURES)
    with km.held_features(pts) as feats:
        starts = km.start_models(km.feature_bounds(feats, 2), [(K, s) for s in seeds], COORDS)
        models = km.lloyd_many(feats, starts, ITERATIONS, trace=True)
    labels = [km.nearest_struct(m)["cluster_id"].alias(f"c{i}") for i, m in enumerate(models)]
    # Points that all models label alike are counted before they are spread over the pairs.
    labelled = pts.select(*labels).groupBy(*[f"c{i}" for i in range(len(models))]).agg(F.count(F.lit(1)).alias("points"))
    pairs = [(a, b) for a in range(len(seeds)) for b in range(a + 1, len(seeds))]
    per_pair = F.array(
        *[F.struct(F.lit(p).alias("pair"), F.col(f"c{a}").alias("a"), F.col(f"c{b}").alias("b")) for p, (a, b) in enumerate(pairs)]
    )
    cells = (
        labelled.select("points", F.inline(per_pair))
        .where(F.col("a").isNotNull() & F.col("b").isNotNull())
        .groupBy("pair", "a", "b")
        .agg(F.sum("points").cast("double").alias("nij"))
    )
    scores = common.pairwise_adjusted_rand(cells)
    costs = [float(m.final_stats.cost) for m in models]
    meta = spark.createDataFrame(
        [(p, seeds[a], seeds[b], costs[a], costs[b]) for p, (a, b) in enumerate(pairs)],
        "pair int, seed_a long, seed_b long, cost_a double, cost_b double",
    )
    # meta has one row per pair of seeds, a table bounded by the seed list.
    return meta.join(F.broadcast(scores), "pair", "inner").select(
        "seed_a", "seed_b", "adjusted_rand_index", "n_points", "cost_a", "cost_b"
    )
