"""Jobs over the stored tables, compared with plain DuckDB queries or brute-force batch forms."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import duck_rows, rows_of
from sparkmeans.plans import encounters, settings, shapes
from sparkmeans.streaming import arrivals
from sparkmeans.streaming import encounters as stream_encounters

SQL_CASES = [
    (encounters.select_encounter_features, encounters.SELECT_ENCOUNTER_FEATURES_SQL, ["encounters"]),
    (encounters.upsert_encounters_current, encounters.UPSERT_ENCOUNTERS_CURRENT_SQL, ["encounters"]),
    (encounters.patient_encounter_counts, encounters.PATIENT_ENCOUNTER_COUNTS_SQL, ["encounters"]),
    (encounters.late_encounter_records, encounters.LATE_ENCOUNTER_RECORDS_SQL, ["encounters"]),
    (encounters.encounter_version_audit, encounters.ENCOUNTER_VERSION_AUDIT_SQL, ["encounters"]),
    (shapes.validation_labels, shapes.VALIDATION_LABELS_SQL, ["shape_points"]),
    (shapes.drop_label, shapes.DROP_LABEL_SQL, ["shape_points"]),
    (shapes.constant_label, shapes.CONSTANT_LABEL_SQL, ["shape_points"]),
    (shapes.repeated_lines, shapes.REPEATED_SHAPE_LINES_SQL, ["shape_points"]),
    (shapes.nearest_centroid_assign, shapes.NEAREST_CENTROID_ASSIGN_SQL, ["shape_points", "start_centroids"]),
    (settings.validate_start_sets, settings.VALIDATE_START_SETS_SQL, ["start_centroids"]),
    (arrivals.stream_dedupe_arrivals, arrivals.STREAM_DEDUPE_ARRIVALS_SQL, ["point_arrivals"]),
    (arrivals.stream_late_arrivals, arrivals.STREAM_LATE_ARRIVALS_SQL, ["point_arrivals"]),
    (stream_encounters.stream_upsert_encounters, stream_encounters.UPSERT_SQL, ["encounters"]),
]


@pytest.mark.parametrize("job,sql,tables", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_reference_sql(spark, sf001, job, sql, tables):
    assert rows_of(job(spark, sf001)) == duck_rows(sf001, sql, tables)


@pytest.mark.parametrize("job,sql,tables", SQL_CASES[:6], ids=[c[0].__name__ for c in SQL_CASES[:6]])
def test_matches_reference_sql_on_odd_rows(spark, data_root, job, sql, tables):
    """The same comparison on the small tables with nulls, repeated rows and repeated keys."""
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables beside the test tables")
    assert rows_of(job(spark, odd)) == duck_rows(odd, sql, tables)


def test_hourly_counts_equal_batch_counts(spark, sf001):
    got = arrivals.stream_hourly_cluster_counts(spark, sf001)
    firsts = arrivals.stream_score_arrivals(spark, sf001).join(
        arrivals.stream_dedupe_arrivals(spark, sf001).select("arrival_id", "arrival_time"), "arrival_id"
    )
    on_time = firsts.where(F.expr("timestampdiff(MICROSECOND, event_time, arrival_time) <= 7200000000"))
    want = on_time.groupBy(F.date_trunc("hour", "event_time").alias("h"), "cluster").count()
    assert rows_of(got.select(F.col("window_start").cast("timestamp_ntz"), "cluster", "n")) == rows_of(want)


def test_sensor_counts_equal_batch_counts(spark, sf001):
    got = arrivals.stream_sensor_cluster_counts(spark, sf001).select("sensor", "cluster", "n")
    scored = arrivals.stream_score_arrivals(spark, sf001).join(
        arrivals.stream_dedupe_arrivals(spark, sf001).select("arrival_id", "sensor"), "arrival_id"
    )
    assert rows_of(got) == rows_of(scored.groupBy("sensor", "cluster").count())


def test_upsert_is_idempotent_and_order_free(spark, sf001, tmp_path):
    from sparkmeans.operators.upsert import CurrentTable

    rows = spark.read.parquet(f"{sf001}/encounters.parquet")
    a, b = rows.randomSplit([0.5, 0.5], seed=3)
    t1 = CurrentTable(spark, str(tmp_path / "t1"), "encounter_id", "recorded_at")
    t1.merge(b, 0)
    t1.merge(a, 1)
    assert not t1.merge(a, 1)
    t2 = CurrentTable(spark, str(tmp_path / "t2"), "encounter_id", "recorded_at")
    t2.merge(rows)
    t2.merge(rows)
    assert rows_of(t1.read()) == rows_of(t2.read()) == duck_rows(sf001, encounters.UPSERT_ENCOUNTERS_CURRENT_SQL, ["encounters"])


def test_cell_profile_counts_every_cell(spark, sf001):
    prof = encounters.feature_cell_profile(spark, sf001).collect()
    n = spark.read.parquet(f"{sf001}/encounters.parquet").count()
    assert len(prof) == 8
    for r in prof:
        assert sum(r[c] for c in encounters.CELL_CLASSES) == n


def test_run_settings_checks(spark, sf001):
    got = {r["run_id"]: r["failed"] for r in settings.validate_run_settings(spark, sf001).collect()}
    assert got[7010] == []
    assert got[7150] == ["k"]
    assert got[7160] == ["iterations"]
    assert got[7170] == ["partitions"]
    assert got[7190] == ["features", "label", "source"]
    assert got[7200] == ["features"]
    assert got[7220] == ["init_set"]
    assert got[7240] == ["bounds_order"]


def test_approx_monthly_patients_within_two_percent(spark, sf001):
    got = {r["month"]: r for r in encounters.approx_monthly_patients(spark, sf001).collect()}
    exact = duck_rows(
        sf001,
        "SELECT strftime(admitted_at, '%Y-%m'), count(*), count(DISTINCT patient_nbr) FROM encounters GROUP BY 1",
        ["encounters"],
    )
    assert len(got) == len(exact)
    for month, rows, patients in exact:
        assert got[month]["rows"] == rows
        assert abs(got[month]["patients"] - patients) <= 0.02 * patients


def test_quantiles_within_one_percent_of_rank(spark, sf001):
    import bisect

    got = encounters.approx_feature_quantiles(spark, sf001).where(F.col("feature") == "num_lab_procedures").collect()
    cur = encounters.current_versions(spark.read.parquet(f"{sf001}/encounters.parquet"))
    vals = sorted(
        r[0] for r in cur.select(encounters.parse_finite_cell("num_lab_procedures", "double")).collect() if r[0] is not None
    )
    n = len(vals)
    for r in got:
        assert r["n"] == n
        lo, hi = bisect.bisect_left(vals, r["value"]), bisect.bisect_right(vals, r["value"])
        target = r["q"] * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n
