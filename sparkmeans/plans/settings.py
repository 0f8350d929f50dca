"""Requested clustering runs (``run_settings``) and explicit start sets (``start_centroids``).

Every run is checked before it starts; each valid run is then clustered on
its source table and its assignments and centroids are written under its
run id. The checks are DataFrame expressions over the settings rows; the
column lists of the sources come from table schemas, not from the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmeans.functions.cells import is_finite, parse_float_cell
from sparkmeans.operators import kmeans as km
from sparkmeans.operators.checks import UnusableSource, require_usable
from sparkmeans.operators.kmeans import FEATURES
from sparkmeans.operators.model import KMeansModel
from sparkmeans.operators.prepare import all_present
from sparkmeans.plans import catalog, encounters, flowers, shapes
from sparkmeans.plans.encounters import current_versions
from sparkmeans.sources.tables import read_table
from sparkmeans.workspace import new_run_dir

# Tables a run may name as its source.
SOURCES = ("shape_points", "flower_samples", "encounters", "part", "embeddings", "lineitem")
DEFAULT_SEED = 42
# Features of a run that names none: the value columns of each source, in order.
DEFAULT_FEATURES = {
    "shape_points": list(shapes.COORDS),
    "flower_samples": list(flowers.MEASURES),
    "encounters": list(encounters.FEATURE_COLUMNS),
    "part": list(catalog.PART_FEATURES),
    "embeddings": ["embedding"],
    "lineitem": list(catalog.LINE_FEATURES),
}
DELIMITERS = ("\t", ",")
BOUNDS_ORDERS = ("numeric", "text")


def start_set_checks(spark: SparkSession, root: str) -> DataFrame:
    """Per set_id: k, dims, uneven, repeated, gaps and valid, from two small aggregates."""
    sets = read_table(spark, root, "start_centroids")
    finite = F.forall("centroid", lambda v: is_finite(v))
    per = sets.groupBy("set_id").agg(
        F.count(F.lit(1)).alias("k"),
        F.min(F.size("centroid")).alias("dmin"),
        F.max(F.size("centroid")).alias("dmax"),
        F.min("cluster_id").alias("cmin"),
        F.max("cluster_id").alias("cmax"),
        F.count_distinct("cluster_id").alias("cdistinct"),
        F.bool_and(F.coalesce(finite, F.lit(False))).alias("all_finite"),
    )
    repeats = (
        sets.groupBy("set_id", "centroid").agg(F.count(F.lit(1)).alias("copies"))
        .groupBy("set_id").agg(F.max("copies").alias("max_copies"))
    )
    joined = per.join(repeats, "set_id", "left")
    uneven = F.col("dmin") != F.col("dmax")
    gaps = ~((F.col("cmin") == 0) & (F.col("cmax") == F.col("k") - 1) & (F.col("cdistinct") == F.col("k")))
    return joined.select(
        "set_id",
        F.col("k").cast("int").alias("k"),
        F.when(~uneven, F.col("dmin")).cast("int").alias("dims"),
        uneven.alias("uneven"),
        (F.col("max_copies") > 1).alias("repeated"),
        gaps.alias("gaps"),
        (~uneven & ~gaps & F.col("all_finite")).alias("valid"),
    )


def validate_start_sets(spark: SparkSession, root: str) -> DataFrame:
    """Size, dimension, uneven vectors, repeated centroids and id gaps of every start set."""
    return start_set_checks(spark, root)


def source_columns(spark: SparkSession, root: str) -> Column:
    """map<source, array<column name>> of the known sources, from their schemas."""
    pairs = []
    for name in SOURCES:
        cols = read_table(spark, root, name).columns
        pairs += [F.lit(name), F.array(*[F.lit(c) for c in cols])]
    return F.create_map(*pairs)


def run_checks(spark: SparkSession, root: str) -> DataFrame:
    """Every setting row with ``failed``: sorted names of the checks it fails."""
    runs = read_table(spark, root, "run_settings")
    sets = start_set_checks(spark, root).select(
        F.col("set_id").alias("init_set_id"), F.col("k").alias("set_k"), F.col("uneven").alias("set_uneven")
    )
    staged = runs.join(sets, "init_set_id", "left").withColumn("__cols", source_columns(spark, root)[F.col("source")])
    cols = F.col("__cols")
    source_ok = cols.isNotNull()
    feats = F.col("feature_columns")
    label = F.col("label_column")
    feats_ok = feats.isNull() | (
        (F.size(feats) > 0)
        & (F.size(F.array_distinct(feats)) == F.size(feats))
        & F.forall(feats, lambda c: F.array_contains(cols, c))
        & (label.isNull() | ~F.array_contains(feats, label))
    )
    label_ok = label.isNull() | F.array_contains(cols, label)
    order = F.lower(F.trim(F.col("bounds_order")))
    init_ok = F.col("init_set_id").isNull() | (
        F.col("set_k").isNotNull() & (F.col("set_k") == F.col("k")) & ~F.col("set_uneven")
    )
    checks = [
        ("bounds_order", F.col("bounds_order").isNull() | order.isin(*BOUNDS_ORDERS)),
        ("delimiter", F.col("delimiter").isNull() | F.col("delimiter").isin(*DELIMITERS)),
        ("features", source_ok & feats_ok),
        ("init_set", init_ok),
        ("iterations", F.col("iterations") >= 0),
        ("k", F.col("k") >= 1),
        ("label", source_ok & label_ok),
        ("partitions", F.col("partitions_number") >= 1),
        ("source", source_ok),
    ]
    failed = F.filter(
        F.array(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in checks]), lambda v: v.isNotNull()
    )
    return staged.withColumn("failed", F.array_sort(failed)).drop("__cols", "set_k", "set_uneven")


def validate_run_settings(spark: SparkSession, root: str) -> DataFrame:
    """Every requested run with whether it is valid and which checks it fails."""
    checked = run_checks(spark, root)
    return checked.select("run_id", (F.size("failed") == 0).alias("valid"), "failed")


# --- running the valid settings ---------------------------------------------


def _points(spark: SparkSession, root: str, source: str, features: list[str] | None, label: str | None):
    """(points with id, label and features; feature names; raw rows for text bounds) of a source."""
    df = read_table(spark, root, source)
    key = df.columns[0]
    if features is None:
        features = [c for c in DEFAULT_FEATURES[source] if c != label]
    if source == "encounters":
        df = current_versions(df, tuple(features) + ((label,) if label else ()))
    lab = F.col(label).cast("string") if label else F.lit("0")
    fields = {f.name: f.dataType for f in df.schema.fields}
    if len(features) == 1 and isinstance(fields[features[0]], T.ArrayType):
        vec = F.col(features[0]).cast("array<float>")
    else:
        vec = F.array(
            *[
                parse_float_cell(c) if isinstance(fields[c], T.StringType) else F.col(c).cast("float")
                for c in features
            ]
        )
    pts = df.select(F.col(key).cast("long").alias("id"), lab.alias("label"), vec.alias(FEATURES))
    pts = pts.where(F.col(FEATURES).isNotNull() & all_present(F.col(FEATURES)))
    return pts, features, df


def _starts(spark: SparkSession, root: str, group: list, pts: DataFrame, names, raw: DataFrame, dims: int) -> list[KMeansModel]:
    """Every run's start set: a stored set, or the seeded draw within numeric or text bounds.

    The points are read at most once for each kind of bounds, however many runs draw within them.
    """
    from sparkmeans.plans.common import stored_start_set

    known = names if len(names) == dims else ()
    drawn: dict[bool, list[int]] = {True: [], False: []}
    starts: dict[int, KMeansModel] = {}
    for i, setting in enumerate(group):
        if setting["init_set_id"] is not None:
            starts[i] = stored_start_set(spark, root, setting["init_set_id"], names)
        else:
            text = (setting["bounds_order"] or "numeric").strip().lower() == "text" and len(names) == dims
            drawn[text].append(i)
    for text, runs in drawn.items():
        if not runs:
            continue
        if text:
            cells = raw.select(*[F.col(c).cast("string").alias(c) for c in names])
            usable = F.array(*[F.when(is_finite(parse_float_cell(c)), F.lit(1)) for c in names])
            bounds = km.text_bounds(cells.where(all_present(usable)), names)
        else:
            bounds = km.feature_bounds(pts, dims)
        draws = [(group[i]["k"], DEFAULT_SEED if group[i]["seed"] is None else group[i]["seed"]) for i in runs]
        starts.update(zip(runs, km.start_models(bounds, draws, known)))
    return [starts[i] for i in range(len(group))]


def run_group(spark: SparkSession, root: str, group: list, folder: str) -> list[tuple]:
    """Fit every setting of one (source, features, label) together; write each run's tables.

    The runs share one persisted copy of the points and one scan per update
    (see :func:`sparkmeans.operators.kmeans.lloyd_many`); a run that has done
    its iterations drops out of later passes. Results do not depend on the
    partition count, so the group uses the largest one it asks for.
    """
    first = group[0]
    pts, names, raw = _points(spark, root, first["source"], first["feature_columns"], first["label_column"])
    pts = pts.persist()
    rows = []
    try:
        with km.held_features(pts, num_partitions=max(g["partitions_number"] for g in group)) as feats:
            dims = require_usable(feats, first["source"])
            starts = _starts(spark, root, group, feats, names, raw, dims)
            models = km.lloyd_many(feats, starts, [g["iterations"] for g in group], trace=True, source=first["source"])
        for g, model in zip(group, models):
            out = f"{folder}/run_id={g['run_id']}"
            km.assign_points(pts, model).write.parquet(f"{out}/assignments")
            model.save(spark, f"{out}/centroids")
            sizes = model.final_stats.sizes
            rows += [(g["run_id"], j, f"k{j}", list(c), sizes[j]) for j, c in enumerate(model.centroids)]
    finally:
        pts.unpersist()
    return rows


def run_clustering_from_settings(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Run every valid setting: the final centroids of each run and how many points are nearest to them.

    Each run's assignments and centroids are written under its run_id. Valid
    settings over the same source, features and label are fitted together;
    each group's points stay on the executors and only centroids reach the
    Spark driver. Runs whose source can't be clustered have no rows; they and
    the reason are written as ``failed``, and the other runs go on.
    """
    folder = folder or new_run_dir(spark, "settings_runs")
    checked = run_checks(spark, root)
    valid = checked.where(F.size("failed") == 0).orderBy("run_id").collect()
    groups: dict[tuple, list] = {}
    for s in valid:
        key = (s["source"], tuple(s["feature_columns"] or ()), s["label_column"])
        groups.setdefault(key, []).append(s)
    rows, failed = [], []
    for group in groups.values():
        try:
            rows += run_group(spark, root, group, folder)
        except UnusableSource as problem:
            failed += [(g["run_id"], str(problem)) for g in group]
    spark.createDataFrame(failed, "run_id long, problem string").write.parquet(f"{folder}/failed")
    return spark.createDataFrame(rows, "run_id long, cluster_id int, cluster string, centroid array<float>, n_points long")


# --- reference SQL (DuckDB) --------------------------------------------------

VALIDATE_START_SETS_SQL = """
WITH s AS (
  SELECT set_id, count(*) AS k, min(len(centroid)) AS dmin, max(len(centroid)) AS dmax,
         min(cluster_id) AS cmin, max(cluster_id) AS cmax, count(DISTINCT cluster_id) AS cd,
         bool_and(list_bool_and(list_transform(centroid, lambda v: isfinite(v)))) AS all_finite
  FROM start_centroids GROUP BY set_id
),
r AS (
  SELECT set_id, max(c) AS max_copies
  FROM (SELECT set_id, centroid, count(*) AS c FROM start_centroids GROUP BY set_id, centroid) GROUP BY set_id
)
SELECT s.set_id, CAST(k AS INTEGER) AS k, CAST(CASE WHEN dmin = dmax THEN dmin END AS INTEGER) AS dims,
       dmin <> dmax AS uneven, max_copies > 1 AS repeated,
       NOT (cmin = 0 AND cmax = k - 1 AND cd = k) AS gaps,
       dmin = dmax AND (cmin = 0 AND cmax = k - 1 AND cd = k) AND all_finite AS valid
FROM s JOIN r ON r.set_id = s.set_id
"""
