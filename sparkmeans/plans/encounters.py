"""Jobs over hospital encounter exports (``encounters``).

The feed re-sends records (exact copies) and corrects them (a later
``recorded_at``). Most jobs work on the current version of every encounter:
the row with the greatest ``recorded_at``. The eight clustering features are
integer counts kept as text; a cell is a number when, trimmed, it is a signed
decimal with optional exponent, or NaN or Infinity.

Skew: one placeholder patient holds about a tenth of all rows. Every
aggregate here groups with a map-side partial step, so a hot key is reduced
on every task before the shuffle; no job collects a patient's or an
encounter's rows into one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmeans.functions.cells import cell_class, parse_finite_cell
from sparkmeans.functions.times import micros_between, utc_wall_clock
from sparkmeans.operators import kmeans as km
from sparkmeans.operators.kmeans import FEATURES
from sparkmeans.operators.model import KMeansModel
from sparkmeans.operators.prepare import cell_quarantine, latest_versions, parsed_vector, points_from
from sparkmeans.plans import common
from sparkmeans.plans.runs import ClusteringRun, cluster, write_run
from sparkmeans.sources.tables import read_table

# The eight clustering features, in their fixed order.
FEATURE_COLUMNS = (
    "time_in_hospital",
    "num_lab_procedures",
    "num_procedures",
    "num_medications",
    "number_outpatient",
    "number_emergency",
    "number_inpatient",
    "number_diagnoses",
)
CONTEXT_COLUMNS = ("medical_specialty", "admitted_at", "patient_nbr")
K = 5
ITERATIONS = 50
SEED = 42
LATE_DAYS = 30
QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)
# Rank accuracy of the quantile sketch: the rank error is at most n / ACCURACY.
QUANTILE_ACCURACY = 10000
# Relative standard deviation of the distinct-count sketch (4 sigma under 2 %).
DISTINCT_RSD = 0.005
TOP_PATIENTS = 100
COST_SETS = (301, 302)


def encounter_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "encounters")


def current_versions(rows: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """One row per encounter_id: the row with the greatest recorded_at, columns unchanged.

    With ``columns``, only those (plus the key and recorded_at) are carried
    through the aggregate. Rows equal in key and recorded_at are identical,
    so projecting first gives the same rows while the shuffle leaves out the
    large free-text note and every other unused column.
    """
    if columns is not None:
        keep = ["encounter_id", "recorded_at", *[c for c in columns if c not in ("encounter_id", "recorded_at")]]
        rows = rows.select(*keep)
    return latest_versions(rows, "encounter_id", "recorded_at")


def encounter_points(current: DataFrame, keep: tuple[str, ...] = ("encounter_id",)) -> DataFrame:
    """``keep`` plus the eight features as float32, for rows whose eight cells all parse."""
    return points_from(current, parsed_vector(FEATURE_COLUMNS), list(keep))


def finite_encounter_points(current: DataFrame) -> DataFrame:
    """(encounter_id, features) for rows whose eight cells all parse to finite values."""
    vec = F.array(*[parse_finite_cell(c).cast("float") for c in FEATURE_COLUMNS])
    return points_from(current, vec, ["encounter_id"])


def _unpivot(one_row: DataFrame, fields: list[tuple[str, list[tuple[str, Column]]]]) -> DataFrame:
    """Turn a one-row aggregate into one row per feature: fields = [(feature, [(name, col)])]."""
    structs = [F.struct(F.lit(feat).alias("feature"), *[c.alias(n) for n, c in cols]) for feat, cols in fields]
    return one_row.select(F.inline(F.array(*structs)))


# --- the current table ------------------------------------------------------


def upsert_encounters_current(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Merge all exports into a stored current table, one row per encounter, newest winning."""
    from sparkmeans.operators.upsert import CurrentTable
    from sparkmeans.workspace import new_run_dir

    table = CurrentTable(spark, store or new_run_dir(spark, "encounters_current"), "encounter_id", "recorded_at")
    table.merge(encounter_rows(spark, root))
    return table.read()


# --- projections and cell checks ------------------------------------------


def select_encounter_features(spark: SparkSession, root: str) -> DataFrame:
    """Every export row's eight feature cells as stored, in order, with the constant label '0'."""
    rows = encounter_rows(spark, root)
    return rows.select("encounter_id", "recorded_at", *FEATURE_COLUMNS, F.lit("0").alias("class"))


def parse_encounter_cells(spark: SparkSession, root: str) -> DataFrame:
    """Every export row's features as array<float> (bad cells null) and its count of bad cells."""
    rows = encounter_rows(spark, root)
    vec = parsed_vector(FEATURE_COLUMNS)
    staged = rows.select("encounter_id", "recorded_at", vec.alias(FEATURES))
    bad = F.size(F.filter(FEATURES, lambda v: v.isNull())).cast("int")
    return staged.select("encounter_id", "recorded_at", FEATURES, bad.alias("bad_cells"))


CELL_CLASSES = ("null", "empty", "question", "nonfinite", "good", "other")


def feature_cell_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per feature: cells by class (null, empty, '?', non-finite, good, other) and padded good cells.

    One aggregate over all rows with 8 x 7 conditional counts, then the one
    result row is turned into eight.
    """
    rows = encounter_rows(spark, root)
    aggs = []
    for i, c in enumerate(FEATURE_COLUMNS):
        cls = cell_class(c)
        for name in CELL_CLASSES:
            aggs.append(F.count_if(cls == name).alias(f"{name}_{i}"))
        aggs.append(F.count_if((cls == "good") & (F.col(c) != F.trim(F.col(c)))).alias(f"padded_{i}"))
    one = rows.agg(*aggs)
    fields = [
        (c, [(n, F.col(f"{n}_{i}").cast("long")) for n in (*CELL_CLASSES, "padded")])
        for i, c in enumerate(FEATURE_COLUMNS)
    ]
    return _unpivot(one, fields)


# --- feed audits -------------------------------------------------------------


def encounter_version_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per repeated encounter: rows, versions, exact copies, first and last time, changed features.

    Copies collapse in a first aggregate keyed by (encounter_id, recorded_at);
    a second keeps the first and last version's features as structs, so no
    encounter's rows are ever gathered in a list.
    """
    rows = encounter_rows(spark, root)
    feats = F.struct(*[F.col(c) for c in FEATURE_COLUMNS])
    versions = rows.groupBy("encounter_id", "recorded_at").agg(
        F.count(F.lit(1)).alias("copies"), F.first(feats).alias("f")
    )
    per = versions.groupBy("encounter_id").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.min(F.struct("recorded_at", "f")).alias("first"),
        F.max(F.struct("recorded_at", "f")).alias("last"),
    )
    differs = F.array(
        *[
            F.when(~F.col(f"first.f.{c}").eqNullSafe(F.col(f"last.f.{c}")), F.lit(c))
            for c in FEATURE_COLUMNS
        ]
    )
    changed = F.array_sort(F.filter(differs, lambda v: v.isNotNull()))
    return per.where(F.col("rows") > 1).select(
        "encounter_id",
        F.col("rows").cast("long").alias("rows"),
        F.col("versions").cast("long").alias("versions"),
        (F.col("rows") - F.col("versions")).cast("long").alias("exact_copies"),
        F.col("first.recorded_at").alias("first_recorded"),
        F.col("last.recorded_at").alias("last_recorded"),
        changed.alias("changed"),
    )


WHOLE_NUMBER = r"^[+-]?[0-9]+([.]0*)?$"


def late_encounter_records(spark: SparkSession, root: str) -> DataFrame:
    """Current records written more than 30 days plus the stay after admission."""
    cur = current_versions(encounter_rows(spark, root), ("admitted_at", "source_file", "time_in_hospital"))
    lag = F.floor(micros_between("admitted_at", "recorded_at") / F.lit(86_400_000_000))
    stay_text = F.trim("time_in_hospital")
    stay = F.when(stay_text.rlike(WHOLE_NUMBER), F.regexp_extract(stay_text, r"^[+-]?[0-9]+", 0).try_cast("long"))
    threshold = F.lit(LATE_DAYS) + F.coalesce(stay, F.lit(0))
    staged = cur.select("encounter_id", "admitted_at", "recorded_at", lag.alias("lag"), "source_file", threshold.alias("t"))
    return staged.where(F.col("lag") > F.col("t")).select(
        "encounter_id", "admitted_at", "recorded_at", F.col("lag").cast("int").alias("lag_days"), "source_file"
    )


def patient_encounter_counts(spark: SparkSession, root: str, top: int = TOP_PATIENTS) -> DataFrame:
    """The heaviest patients by current encounters, with their share of all current encounters.

    Patients are counted with a partial aggregate (the placeholder patient is
    reduced on every task), the top ``top`` are taken with a top-k, and the
    total is a scalar subquery of the same current table.
    """
    cur = current_versions(encounter_rows(spark, root), ("patient_nbr", "admitted_at")).select("patient_nbr", "admitted_at")
    per = cur.groupBy("patient_nbr").agg(
        F.count(F.lit(1)).alias("encounters"),
        F.min("admitted_at").alias("first_admitted"),
        F.max("admitted_at").alias("last_admitted"),
    )
    total = cur.select(F.count(F.lit(1))).scalar()
    best = per.orderBy(F.col("encounters").desc(), F.col("patient_nbr").asc()).limit(top)
    w = Window.orderBy(F.col("encounters").desc(), F.col("patient_nbr").asc())
    return best.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "patient_nbr",
        F.col("encounters").cast("long").alias("encounters"),
        "first_admitted",
        "last_admitted",
        (F.col("encounters") / total).alias("share"),
    )


def encounter_feature_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per feature over current versions: n, mean, sample stddev, min, max of finite values, and n_bad."""
    cur = current_versions(encounter_rows(spark, root), FEATURE_COLUMNS)
    aggs = []
    for i, c in enumerate(FEATURE_COLUMNS):
        v = parse_finite_cell(c, "double")
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.avg(v).alias(f"mean{i}"),
            F.stddev_samp(v).alias(f"sd{i}"),
            F.min(v).alias(f"min{i}"),
            F.max(v).alias(f"max{i}"),
            F.count_if(v.isNull()).alias(f"bad{i}"),
        ]
    one = cur.agg(*aggs)
    fields = [
        (
            c,
            [
                ("n", F.col(f"n{i}").cast("long")),
                ("mean", F.col(f"mean{i}")),
                ("stddev", F.col(f"sd{i}")),
                ("min", F.col(f"min{i}")),
                ("max", F.col(f"max{i}")),
                ("n_bad", F.col(f"bad{i}").cast("long")),
            ],
        )
        for i, c in enumerate(FEATURE_COLUMNS)
    ]
    return _unpivot(one, fields)


# --- approximate reports ----------------------------------------------------


def approx_feature_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles and 1 % tails of each feature over current versions, from a quantile sketch.

    ``percentile_approx`` merges fixed-size sketches across tasks; with
    accuracy 10000 the rank error is at most n / 10000. n is exact.
    """
    cur = current_versions(encounter_rows(spark, root), FEATURE_COLUMNS)
    qs = list(QUANTILES)
    aggs = []
    for i, c in enumerate(FEATURE_COLUMNS):
        v = parse_finite_cell(c, "double")
        aggs += [F.percentile_approx(v, qs, QUANTILE_ACCURACY).alias(f"p{i}"), F.count(v).alias(f"n{i}")]
    one = cur.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("feature"),
            F.lit(q).cast("double").alias("q"),
            F.col(f"p{i}")[j].cast("double").alias("value"),
            F.col(f"n{i}").cast("long").alias("n"),
        )
        for i, c in enumerate(FEATURE_COLUMNS)
        for j, q in enumerate(qs)
    ]
    return one.select(F.inline(F.array(*structs)))


def approx_monthly_patients(spark: SparkSession, root: str) -> DataFrame:
    """Rows and estimated distinct patients per admission month (UTC), from a HyperLogLog sketch."""
    rows = encounter_rows(spark, root)
    month = F.date_format(utc_wall_clock(rows, "admitted_at"), "yyyy-MM")
    return rows.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.approx_count_distinct("patient_nbr", DISTINCT_RSD).cast("double").alias("patients"),
    )


def approx_encounter_cost(spark: SparkSession, root: str, set_ids: tuple[int, ...] = COST_SETS) -> DataFrame:
    """Clustering cost of stored centroid sets over current finite encounters.

    All sets are scored in one aggregate over one scan; the sums are exact,
    which is within any error bound, and cost no more than a sample would
    once the scan is paid for.
    """
    cur = current_versions(encounter_rows(spark, root), FEATURE_COLUMNS)
    pts = finite_encounter_points(cur)
    models = [common.stored_start_set(spark, root, s, FEATURE_COLUMNS) for s in set_ids]
    stats = km._stats_many(pts, models, FEATURES)
    data = []
    for s, m, st in zip(set_ids, models, stats):
        n = sum(v.n for key, v in st.items() if key is not None)
        cost = sum(v.cost for key, v in st.items() if key is not None)
        data.append((int(s), int(n), float(cost)))
    return spark.createDataFrame(data, "set_id long, n_points long, cost double")


# --- the clustering run and its reports --------------------------------------


def run_encounters(
    spark: SparkSession,
    root: str,
    k: int = K,
    iterations: int = ITERATIONS,
    seed: int = SEED,
    init: KMeansModel | None = None,
    folder: str | None = None,
) -> ClusteringRun:
    """Cluster current encounters with a full set of parseable cells; write result and centroids.

    The result keeps the columns that reports go by, so that they need no join back.
    """
    cur = current_versions(encounter_rows(spark, root), (*FEATURE_COLUMNS, *CONTEXT_COLUMNS))
    # The current table feeds the fit, the quarantine and the report: computed once.
    cur = cur.persist()
    try:
        pts = encounter_points(cur, ("encounter_id", *CONTEXT_COLUMNS))
        model, assigned = cluster(
            pts, k, iterations, len(FEATURE_COLUMNS), seed, init=init, feature_names=FEATURE_COLUMNS, source="encounters"
        )
        result = assigned.select(
            "encounter_id",
            FEATURES,
            "cluster",
            "cluster_id",
            "distance",
            F.lit("0").alias("class"),
            *CONTEXT_COLUMNS,
        )
        return write_run(
            spark,
            "cluster_encounters",
            model,
            result,
            quarantine=cell_quarantine(cur, "encounter_id", FEATURE_COLUMNS),
            rows_read=cur,
            folder=folder,
        )
    finally:
        cur.unpersist()


RESULT_COLUMNS = ("encounter_id", FEATURES, "cluster", "cluster_id", "distance", "class")


def cluster_encounters_run(spark: SparkSession, root: str) -> DataFrame:
    """Every current encounter with eight good cells, with its cluster (k = 5, 50 updates)."""
    return run_encounters(spark, root).result.select(*RESULT_COLUMNS)


def encounter_cluster_by_specialty(spark: SparkSession, root: str) -> DataFrame:
    """Encounters per (cluster, specialty) and their share of the cluster; '?' shown as null."""
    res = run_encounters(spark, root).result
    spec = F.when(F.col("medical_specialty") != "?", F.col("medical_specialty"))
    cells = res.groupBy("cluster", spec.alias("specialty")).agg(F.count(F.lit(1)).alias("n"))
    # The table has at most clusters x specialties rows, so a window per cluster is small.
    w = Window.partitionBy("cluster")
    return cells.select("cluster", "specialty", F.col("n").cast("long").alias("n"), (F.col("n") / F.sum("n").over(w)).alias("share"))


def cluster_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per assigned cluster and feature: n, mean, min, max and sample stddev of the float32 values."""
    res = run_encounters(spark, root).result.where(F.col("cluster") != "")
    f = F.col(FEATURES)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(len(FEATURE_COLUMNS)):
        v = f[i]
        aggs += [
            F.avg(v.cast("double")).alias(f"mean{i}"),
            F.min(v).alias(f"min{i}"),
            F.max(v).alias(f"max{i}"),
            F.stddev_samp(v.cast("double")).alias(f"sd{i}"),
        ]
    per = res.groupBy("cluster").agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("feature"),
            F.col(f"mean{i}").alias("mean"),
            F.col(f"min{i}").cast("float").alias("min"),
            F.col(f"max{i}").cast("float").alias("max"),
            F.col(f"sd{i}").alias("stddev"),
        )
        for i, c in enumerate(FEATURE_COLUMNS)
    ]
    out = per.select("cluster", F.col("n").cast("long").alias("n"), F.inline(F.array(*structs)))
    return out.select("cluster", "feature", "n", "mean", "min", "max", "stddev")


def distance_outliers(spark: SparkSession, root: str, sigmas: float = 3.0) -> DataFrame:
    """Encounters farther from their centroid than the cluster's mean distance plus three sample deviations.

    The per-cluster statistics have at most k rows, so they are broadcast to
    the scan of the result; no shuffle of the result is needed.
    """
    res = run_encounters(spark, root).result.where(F.col("cluster") != "")
    stats = res.groupBy("cluster").agg(
        F.avg("distance").alias("cluster_mean"), F.stddev_samp("distance").alias("cluster_sd")
    )
    joined = res.join(F.broadcast(stats), "cluster", "inner")
    far = F.col("distance") > F.col("cluster_mean") + F.lit(sigmas) * F.col("cluster_sd")
    return joined.where(F.col("cluster_sd").isNotNull() & far).select(
        "encounter_id", "cluster", "distance", "cluster_mean", "cluster_sd"
    )


def monthly_distance_drift(result: DataFrame, time_col: str = "admitted_at") -> DataFrame:
    """Per UTC month of ``time_col``: assigned rows, mean and greatest distance to their centroid.

    ``relative_mean`` is the month's mean distance over the mean of all
    assigned rows; a month well above 1 holds points the model fits worse,
    a sign to refit. Rows without a time form the null month. The monthly
    table has one row per month, so the overall mean is taken over it.
    """
    month = F.date_format(utc_wall_clock(result, time_col), "yyyy-MM")
    per = result.where(F.col("cluster") != "").groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.sum("distance").alias("total"),
        F.max("distance").alias("max_distance"),
    )
    whole = Window.partitionBy()
    overall = F.sum("total").over(whole) / F.sum("n").over(whole)
    mean = F.col("total") / F.col("n")
    return per.select(
        "month", "n", mean.alias("mean_distance"), "max_distance", (mean / overall).alias("relative_mean")
    )


def cluster_drift_by_month(spark: SparkSession, root: str) -> DataFrame:
    """How far each admission month's current encounters lie from the fitted centroids."""
    return monthly_distance_drift(run_encounters(spark, root).result)


# --- seeding at scale ----------------------------------------------------------


def scalable_kmeans_seeding(spark: SparkSession, root: str, k: int = K, seed: int = SEED, rounds: int = 5) -> DataFrame:
    """k-means|| centres for current finite encounters, with candidates drawn and seeding cost."""
    from sparkmeans.operators.seeding import scalable_kmeans

    pts = finite_encounter_points(current_versions(encounter_rows(spark, root), FEATURE_COLUMNS))
    model, n_cands, cost = scalable_kmeans(pts, k, seed, rounds, id_col="encounter_id")
    data = [(j, f"k{j}", list(c), n_cands, cost) for j, c in enumerate(model.centroids)]
    return spark.createDataFrame(
        data, "cluster_id int, cluster string, centroid array<float>, n_candidates int, seed_cost double"
    )


def mini_batch_kmeans(spark: SparkSession, root: str, k: int = K, steps: int = 50, batches: int = 20) -> DataFrame:
    """Centroids fitted from 50 mini-batch steps over 20 stored batches, with the full cost of each fit.

    The same start (the seeded draw within the bounds) is also fitted with
    five full Lloyd updates, so the cost of the shortcut can be read off.
    """
    from sparkmeans.operators.seeding import mini_batch_kmeans as fit_mini

    pts = finite_encounter_points(current_versions(encounter_rows(spark, root), FEATURE_COLUMNS)).persist()
    try:
        start = km.start_model(pts, k, len(FEATURE_COLUMNS), SEED, FEATURE_COLUMNS)
        mini = fit_mini(pts, start, steps, batches, id_col="encounter_id")
        full = km.fit(pts, start, 5)
        stats = km._stats_many(pts, [mini, full], FEATURES)
    finally:
        pts.unpersist()
    rows = []
    for method, m, st in (("mini_batch", mini, stats[0]), ("lloyd_5", full, stats[1])):
        cost = float(sum(v.cost for key, v in st.items() if key is not None))
        for j, c in enumerate(m.centroids):
            n = st[j].n if j in st else 0
            rows.append((method, j, f"k{j}", list(c), int(n), cost))
    return spark.createDataFrame(
        rows, "method string, cluster_id int, cluster string, centroid array<float>, n_points long, total_cost double"
    )


# --- reference SQL (DuckDB), the same results stated as plain queries -------

_CURRENT_ENCOUNTERS = (
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER "
    "(PARTITION BY encounter_id ORDER BY recorded_at DESC) AS rn FROM encounters) WHERE rn = 1"
)

SELECT_ENCOUNTER_FEATURES_SQL = (
    "SELECT encounter_id, recorded_at, " + ", ".join(FEATURE_COLUMNS) + ", '0' AS class FROM encounters"
)

UPSERT_ENCOUNTERS_CURRENT_SQL = _CURRENT_ENCOUNTERS

PATIENT_ENCOUNTER_COUNTS_SQL = f"""
WITH cur AS ({_CURRENT_ENCOUNTERS}),
per AS (
  SELECT patient_nbr, count(*) AS encounters, min(admitted_at) AS first_admitted, max(admitted_at) AS last_admitted
  FROM cur GROUP BY patient_nbr
)
SELECT CAST(row_number() OVER (ORDER BY encounters DESC, patient_nbr) AS INTEGER) AS rank,
       patient_nbr, encounters, first_admitted, last_admitted,
       encounters / (SELECT count(*) FROM cur) AS share
FROM per ORDER BY rank LIMIT 100
"""

LATE_ENCOUNTER_RECORDS_SQL = f"""
WITH cur AS ({_CURRENT_ENCOUNTERS}),
lagged AS (
  SELECT encounter_id, admitted_at, recorded_at, source_file,
         CAST(floor(date_diff('microsecond', admitted_at, recorded_at) / 86400000000.0) AS INTEGER) AS lag_days,
         30 + CASE WHEN regexp_full_match(trim(time_in_hospital), '[+-]?[0-9]+([.]0*)?')
                   THEN CAST(regexp_extract(trim(time_in_hospital), '^[+-]?[0-9]+', 0) AS BIGINT) ELSE 0 END AS threshold
  FROM cur
)
SELECT encounter_id, admitted_at, recorded_at, lag_days, source_file FROM lagged WHERE lag_days > threshold
"""

_FIRSTS = ", ".join(f"first({c}) AS {c}" for c in FEATURE_COLUMNS)
_DIFFS = ", ".join(f"CASE WHEN f.{c} IS DISTINCT FROM l.{c} THEN '{c}' END" for c in FEATURE_COLUMNS)
ENCOUNTER_VERSION_AUDIT_SQL = f"""
WITH v AS (
  SELECT encounter_id, recorded_at, count(*) AS copies, {_FIRSTS} FROM encounters GROUP BY encounter_id, recorded_at
),
agg AS (
  SELECT encounter_id, sum(copies) AS rows, count(*) AS versions,
         min(recorded_at) AS first_recorded, max(recorded_at) AS last_recorded
  FROM v GROUP BY encounter_id HAVING sum(copies) > 1
)
SELECT a.encounter_id, CAST(a.rows AS BIGINT) AS rows, CAST(a.versions AS BIGINT) AS versions,
       CAST(a.rows - a.versions AS BIGINT) AS exact_copies, a.first_recorded, a.last_recorded,
       list_sort(list_filter([{_DIFFS}], lambda x: x IS NOT NULL)) AS changed
FROM agg a
JOIN v f ON f.encounter_id = a.encounter_id AND f.recorded_at = a.first_recorded
JOIN v l ON l.encounter_id = a.encounter_id AND l.recorded_at = a.last_recorded
"""


def encounter_cost_by_k(spark: SparkSession, root: str, ks: range = range(2, 11), iterations: int = 20) -> DataFrame:
    """Final cost and empty clusters of encounter k-means for each k, all k fitted together.

    Every k starts from the seeded draw within the same bounds; the models
    share one persisted copy of the points and one scan per update.
    """
    cur = current_versions(encounter_rows(spark, root), FEATURE_COLUMNS)
    pts = encounter_points(cur)
    with km.held_features(pts) as feats:
        bounds = km.feature_bounds(feats, len(FEATURE_COLUMNS))
        starts = km.start_models(bounds, [(k, SEED) for k in ks], FEATURE_COLUMNS)
        models = km.lloyd_many(feats, starts, iterations, trace=True)
    data = [(k, float(m.final_stats.cost), int(m.final_stats.n_empty), int(m.final_stats.n_assigned)) for k, m in zip(ks, models)]
    return spark.createDataFrame(data, "k int, cost double, n_empty int, n_assigned long")
