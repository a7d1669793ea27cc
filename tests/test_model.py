"""Segmentation model: scoring, evaluation and training against NumPy."""

import datetime as dt
import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow import feed
from ledgerflow.operators import checks, cleanse, repair
from ledgerflow.operators import model as mdl
from ledgerflow.operators.model import Centroid, SegmentModel
from ledgerflow.plans import gold

CATS = ["Books", "Toys"]


def clean_frame(spark, rows):
    data = [
        (f"T{i}", f"C{i % 3}", dt.date(2025, 1, 1), dt.date(2025, 1, 2), Decimal(str(a)), c, False, 1, False, False)
        for i, (a, c) in enumerate(rows)
    ]
    return spark.createDataFrame(data, feed.CLEAN_SCHEMA)


def small_model(centers=(-1.0, 1.0), weights=({"Books": 1.0}, {"Toys": 1.0}), mean=10.0, std=5.0):
    cents = [Centroid(i + 1, c, dict(w)) for i, (c, w) in enumerate(zip(centers, weights))]
    return SegmentModel(cents, mean, std, sorted({k for w in weights for k in w}))


def brute_distances(model, amount, cat):
    z = 0.0 if not model.stddev else (float(amount) - model.mean) / model.stddev
    out = []
    for c in model.centroids:
        d2 = (z - (c.center or 0.0)) ** 2
        for k in model.categories:
            d2 += ((1.0 if cat == k else 0.0) - c.weights.get(k, 0.0)) ** 2
        out.append((math.sqrt(d2), c.centroid_id))
    return sorted(out)


def test_scoring_matches_brute_force(spark, data_dir):
    model = gold.published_model(spark, f"{data_dir}/sf0.001")
    clean = gold.clean_of(spark, f"{data_dir}/sf0.001")
    for r in mdl.score(clean, model).collect():
        ref = brute_distances(model, r["amount"], r["item_category"])
        got = [(s["distance"], s["centroid_id"]) for s in r["nearest_centroids_distance"]]
        assert [i for _, i in got] == [i for _, i in ref]
        assert np.allclose([d for d, _ in got], [d for d, _ in ref], rtol=1e-12, atol=1e-12)
        assert r["centroid_id"] == ref[0][1]


def test_ties_go_to_lowest_id_and_unseen_category(spark):
    model = small_model(centers=(0.0, 0.0), weights=({"Books": 0.5, "Toys": 0.5}, {"Books": 0.5, "Toys": 0.5}))
    scored = mdl.score(clean_frame(spark, [(10, "Books"), (10, "Garden")]), model).collect()
    assert [r["centroid_id"] for r in scored] == [1, 1]
    unseen = [r for r in scored if r["item_category"] == "Garden"][0]
    assert unseen["nearest_centroids_distance"][0]["distance"] == pytest.approx(math.sqrt(0.5))


def test_assigned_distance_is_picked_by_id(spark):
    model = small_model()
    scored = mdl.score(clean_frame(spark, [(5, "Books"), (15, "Toys"), (10, "Garden")]), model)
    for r in mdl.assigned_distance(scored).collect():
        assert r["distance"] == min(d for d, _ in brute_distances(model, {"T0": 5, "T1": 15, "T2": 10}[r["transaction_id"]],
                                                                    {"T0": "Books", "T1": "Toys", "T2": "Garden"}[r["transaction_id"]]))


def test_evaluate_matches_numpy(spark, data_dir):
    model = gold.published_model(spark, f"{data_dir}/sf0.001")
    clean = gold.clean_of(spark, f"{data_dir}/sf0.001")
    got = mdl.evaluate(clean, model).first()
    by_cluster = {}
    total = []
    for r in clean.select("amount", "item_category").collect():
        d, cid = brute_distances(model, r["amount"], r["item_category"])[0]
        by_cluster.setdefault(cid, []).append(d)
        total.append(d * d)
    s = {k: np.mean(v) for k, v in by_cluster.items()}
    vec = {c.centroid_id: np.array(model.vector(c)) for c in model.centroids}
    db = np.mean([max((s[i] + s[j]) / np.linalg.norm(vec[i] - vec[j]) for j in s if j != i) for i in s])
    assert got["mean_squared_distance"] == pytest.approx(np.mean(total), rel=1e-9)
    assert got["davies_bouldin_index"] == pytest.approx(db, rel=1e-9)


def numpy_lloyd(amounts, cats, k=4, rounds=10):
    categories = sorted(set(cats))
    a = np.array([float(x) for x in amounts])
    mean, std = a.mean(), a.std(ddof=1)
    z = (a - mean) / std
    onehot = np.array([[1.0 if c == k_ else 0.0 for k_ in categories] for c in cats])
    x = np.column_stack([z, onehot])
    vectors = sorted(set(zip(amounts, cats)), key=lambda p: (p[0], p[1]))
    v = len(vectors)
    starts = [vectors[math.floor((j - 0.5) * v / k)] for j in range(1, k + 1)]
    cent = np.array([[(float(am) - mean) / std] + [1.0 if c == k_ else 0.0 for k_ in categories] for am, c in starts])
    counts = None
    for _ in range(rounds):
        d2 = ((x[:, None, :] - cent[None, :, :]) ** 2).sum(axis=2)
        assign = d2.argmin(axis=1)
        counts = np.bincount(assign, minlength=k)
        for j in range(k):
            if counts[j]:
                cent[j] = x[assign == j].mean(axis=0)
    return cent, counts, categories


def test_input_guard_catches_identical_rows(spark):
    report = {r["check"]: r["violations"] for r in gold.input_guard(clean_frame(spark, [(5, "Books")] * 4)).collect()}
    assert report == {"min_rows": 0, "min_distinct_vectors": 3, "valid_features": 0}


def test_silver_gate_failure_publishes_nothing(spark, work):
    raw = spark.createDataFrame(
        [("T1", "C1", "2025-01-01", "2025-01-02", "1.00", "Books", "TRUE", "f", dt.datetime(2025, 1, 2))],
        "transaction_id string, customer_id string, signup_date string, purchase_date string, amount string, "
        "item_category string, is_returned string, source_file string, ingested_at timestamp",
    )
    validated = cleanse.validate(raw)
    clean = cleanse.route_clean(validated)
    broken = clean.unionByName(clean)
    from ledgerflow.plans import silver

    report = silver.publish_gate(raw, validated, broken, cleanse.route_rejected(validated))
    with pytest.raises(checks.GateFailed) as err:
        checks.enforce(report)
    assert err.value.check == "split_is_complete"


def test_damaged_segments_are_rebuilt_from_what_survives(spark):
    clean = clean_frame(spark, [(10, "Toys"), (10, "Toys"), (90, "Books"), (95, "Books"), (12, "New"), (0, "Toys"), (5, None), (0, None)])
    clean = clean.withColumn("transaction_id", F.when(F.col("transaction_id") == "T1", "T0").otherwise(F.col("transaction_id")))
    # T0 is in two clusters equally often, T2 mostly in 7, T7 has no feature, and T3 survives with another amount only.
    survivors = [("T0", 10, "Toys", 3), ("T0", 10, "Toys", 2), ("T2", 90, "Books", 7), ("T2", 90, "Books", 7), ("T2", 90, "Books", 2), ("T7", 0, None, 5), ("T3", 91, "Books", 7)]
    damaged = spark.createDataFrame([(t, Decimal(a), c, k) for t, a, c, k in survivors], "transaction_id string, amount decimal(38,9), item_category string, cluster_id long")
    model = repair.recover_model(damaged)
    amounts = [float(a) for _, a, c, _ in survivors if c]
    mean, std = np.mean(amounts), np.std(amounts, ddof=1)
    assert [(c.centroid_id, c.weights) for c in model.centroids] == [(2, {"Toys": 0.5, "Books": 0.5}), (3, {"Toys": 1.0}), (7, {"Books": 1.0})]
    assert [c.center for c in model.centroids] == pytest.approx([(x - mean) / std for x in (50, 10, 271 / 3)])
    found = repair.rebuild_segments(clean, damaged, model)
    rows = sorted((r["transaction_id"], r["cluster_id"], r["cluster_source"]) for r in found.where("transaction_id not in ('T5', 'T6')").collect())
    assert rows == [("T0", 2, "kept")] * 2 + [("T2", 7, "kept"), ("T3", 7, "scored"), ("T4", 3, "scored"), ("T7", 5, "kept")]
    assert {tuple(r) for r in found.where("transaction_id in ('T5', 'T6')").select("cluster_id", "cluster_source").collect()} == {(None, "unscorable")}
    nothing = damaged.where("false")
    assert {r["cluster_source"] for r in repair.rebuild_segments(clean, nothing, repair.recover_model(nothing)).collect()} == {"unscorable"}
