"""Customer segments, patients' moves, plot data and settings runs, against plain Python and NumPy."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from brute_force import current_encounters, distances, draw, lloyd, table
from sparkmeans.operators.neighbours import with_next
from sparkmeans.operators.scaling import ScaledModel
from sparkmeans.plans import customers, encounter_reports, settings
from sparkmeans.plans.encounters import cluster_encounters_run


def test_next_rows_of_a_group_that_spans_all_parts(spark):
    rows = [(None if i % 9 == 0 else 1 if i % 3 else i % 5, i * 7 % 300, f"r{i}") for i in range(300)]
    expected, following = {}, {}
    for group, at, name in sorted(rows, key=lambda r: (str(r[0]), -r[1])):
        expected[name] = following.get(group)
        following[group] = name
    source = spark.createDataFrame(rows, "team int, at int, name string")
    for parts in (1, 2, 40):
        found = with_next(source, "team", ["at"], parts).collect()
        assert {r["name"]: r["next"] and r["next"]["name"] for r in found} == expected
    assert with_next(source.limit(0), "team", ["at"], 4).collect() == []


def test_moves_of_known_and_unknown_patients_are_counted_apart(spark):
    day = datetime(2020, 1, 1)
    # Made-up stays: (patient, days after the first of January, encounter, cluster).
    stays = [(1, 0, 1, "k0"), (1, 2, 2, "k1"), (1, 2, 3, "k0"), (1, 3.5, 4, "k1"), (2, 9, 5, "k0")]
    stays += [(encounter_reports.UNKNOWN_PATIENT, d, 10 + d, "k1") for d in range(4)]
    rows = [(p, day + timedelta(days=d), e, c) for p, d, e, c in stays]
    source = spark.createDataFrame(rows, "patient_nbr long, admitted_at timestamp_ntz, encounter_id long, cluster string")
    assert sorted(map(tuple, encounter_reports.cluster_moves(source, 3).collect())) == [
        (False, "k1", "k1", 3, 1.0, 1.0),
        (True, "k0", "k1", 2, 1.0, 1.75),
        (True, "k1", "k0", 1, 1.0, 0.0),
    ]


def test_moves_and_positions_of_all_encounters(spark, sf0001):
    cluster_of = {r["encounter_id"]: (r["cluster"], r["features"]) for r in cluster_encounters_run(spark, sf0001).collect()}
    stays, places = defaultdict(list), defaultdict(list)
    for key, (_, patient, admitted) in current_encounters(sf0001, "patient_nbr", "admitted_at").items():
        if key not in cluster_of:
            continue
        cluster, features = cluster_of[key]
        if cluster:
            stays[patient].append((admitted, key, cluster))
        for x, y in ((5, 3), (6, 3)):
            if math.isfinite(features[x]) and math.isfinite(features[y]):
                places[x, features[x], features[y], cluster].append(features[0])
    moves = defaultdict(int)
    for patient, own in stays.items():
        own.sort()
        for (_, _, a), (_, _, b) in zip(own, own[1:]):
            moves[patient != encounter_reports.UNKNOWN_PATIENT, a, b] += 1
    found = encounter_reports.patient_cluster_moves(spark, sf0001).collect()
    assert {tuple(r)[:3]: r["n"] for r in found} == moves
    names = {5: "number_emergency", 6: "number_inpatient"}
    expected = {}
    for (x, *place), sizes in places.items():
        finite = [s for s in sizes if math.isfinite(s)]
        expected[names[x], "num_medications", *place] = (len(sizes), pytest.approx(np.mean(finite)) if finite else None)
    rows = encounter_reports.plot_encounter_clusters(spark, sf0001).collect()
    assert {tuple(r)[:5]: tuple(r)[5:] for r in rows} == expected


def test_segments_equal_numpy_and_a_reloaded_model_gives_them_again(spark, sf0001, tmp_path):
    root, date = f"{tmp_path}/tables", datetime(1999, 5, 5)
    own = [(901, None, date), (902, math.nan, date), (903, 5.0, None), (904, 5.0, date), (904, None, None), (None, 9.0, date), (7777, 9.0, date)]
    added = {"customer": [(900 + i,) for i in range(5)], "orders": own}
    for name, columns in (("customer", "c_custkey long"), ("orders", "o_custkey long, o_totalprice double, o_orderdate timestamp_ntz")):
        stored = spark.read.parquet(f"{sf0001}/{name}.parquet")
        stored.unionByName(spark.createDataFrame(added[name], columns), allowMissingColumns=True).write.parquet(f"{root}/{name}.parquet")
    orders = defaultdict(list)
    for customer, price, date in table(root, "orders", "o_custkey, o_totalprice, o_orderdate"):
        orders[customer].append((price, date))
    newest = max(date for own in orders.values() for _, date in own if date).date()
    habits = {}
    for (customer,) in table(root, "customer", "c_custkey"):
        own = orders.get(customer, [])
        prices, dates = [p for p, _ in own if p is not None], [d for _, d in own if d]
        habits[customer] = ((newest - max(dates).date()).days if dates else None, len(own), math.fsum(prices) if prices else None)
    known = {c: h for c, h in habits.items() if None not in h and math.isfinite(h[2])}
    values = np.array(list(known.values()), np.float64)
    points = ((values - values.mean(0)) / values.std(0, ddof=1)).astype(np.float32)
    near = distances(points, lloyd(points, draw(points, 5), 50))
    owner = dict(zip(known, zip(near.argmin(1).tolist(), near.min(1).tolist())))
    found = {r["c_custkey"]: tuple(r)[1:] for r in customers.segment_customers(spark, root, str(tmp_path)).collect()}
    assert found.keys() == habits.keys() and len(owner) == len(found) - 4
    for customer, (recency, n, spend, cluster, cluster_id, distance) in found.items():
        assert (recency, n) == habits[customer][:2] and spend == (habits[customer][2] and pytest.approx(habits[customer][2], nan_ok=True))
        expected = owner.get(customer)
        assert (cluster, cluster_id) == ((f"k{expected[0]}", expected[0]) if expected else ("", None))
        assert distance == (pytest.approx(expected[1], abs=1e-5) if expected else None)
    tables = [spark.read.parquet(f"{root}/{name}.parquet") for name in ("customer", "orders")]
    expected = {c: (f[3], f[5]) for c, f in found.items()}
    again = ScaledModel.load(spark, f"{tmp_path}/model").assign(customers.buying_habits(*tables)).collect()
    assert {r["c_custkey"]: (r["cluster"], r["distance"]) for r in again} == expected


def test_every_valid_setting_gives_its_own_centroids_and_a_bad_source_fails_alone(spark, sf0001, tmp_path):
    """The settings are made up; one source has vectors of uneven length."""
    columns = "run_id long, source string, delimiter string, k int, iterations int, partitions_number int, seed long, "
    columns += "feature_columns array<string>, label_column string, bounds_order string, init_set_id long, created_at timestamp"
    now = datetime(2024, 1, 1)
    runs = [
        (1, "lineitem", None, 3, 4, 2, 7, ["l_quantity", "l_tax"], None, None, None, now),
        (2, "lineitem", None, 2, 0, 5, None, ["l_quantity", "l_tax"], None, "numeric", None, now),
        (3, "embeddings", None, 2, 3, 1, None, None, None, None, None, now),
        (4, "part", None, 0, 3, 1, None, None, None, None, None, now),
    ]
    root = tmp_path / "tables"
    for name in ("start_centroids", "shape_points", "flower_samples", "encounters", "part", "lineitem"):
        (root / f"{name}.parquet").parent.mkdir(exist_ok=True)
        (root / f"{name}.parquet").symlink_to(f"{sf0001}/{name}.parquet")
    spark.createDataFrame(runs, columns).write.parquet(f"{root}/run_settings.parquet")
    vectors = [(i, [float(i)] * (2 + (i == 3)), 0) for i in range(5)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int").write.parquet(f"{root}/embeddings.parquet")
    lines = np.array([r for r in table(sf0001, "lineitem", "l_quantity, l_tax") if None not in r], np.float32)
    expected = {}
    for run, k, updates, seed in ((1, 3, 4, 7), (2, 2, 0, 42)):
        final = lloyd(lines, draw(lines, k, seed), updates)
        sizes = np.bincount(distances(lines, final).argmin(1), minlength=k).tolist()
        expected |= {(run, j): (f"k{j}", pytest.approx(c.tolist()), n) for j, (c, n) in enumerate(zip(final, sizes))}
    found = settings.run_clustering_from_settings(spark, str(root), f"{tmp_path}/runs").collect()
    assert {(r["run_id"], r["cluster_id"]): tuple(r)[2:] for r in found} == expected
    failed = spark.read.parquet(f"{tmp_path}/runs/failed").collect()
    assert [r["run_id"] for r in failed] == [3] and "from 2 to 3 values" in failed[0]["problem"]
    assert spark.read.parquet(f"{tmp_path}/runs/run_id=1/assignments").count() == len(lines)
