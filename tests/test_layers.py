"""Jobs over several layers, and segments whose ids or members may vary between runs."""

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow import feed
from ledgerflow.operators import checks, customers
from ledgerflow.plans import gold, layers, silver


def counted(df):
    return Counter(map(tuple, df.collect()))


def test_retrained_clusters_keep_as_many_ids_as_possible(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    found = gold.gold_retrain_stable_ids(spark, tables)
    assert counted(found.select(*feed.CLEAN_NAMES)) == counted(gold.clean_of(spark, tables))
    moves = {(r[0], r[1]): r[2] for r in found.groupBy("previous_cluster_id", "cluster_id").count().collect()}
    assert {new for _, new in moves} == {1, 2, 3, 4}
    kept = sum(n for (old, new), n in moves.items() if old == new)
    for a in range(1, 5):
        for b in range(1, 5):
            swap = {a: b, b: a}
            assert kept >= sum(n for (old, new), n in moves.items() if old == swap.get(new, new))


def test_customers_are_nearest_to_their_own_segment(spark, data_dir):
    rows = gold.customer_segment_rollup(spark, f"{data_dir}/sf0.001").collect()
    clean = silver.silver_clean(spark, f"{data_dir}/sf0.001")
    expected = {r[0]: (r[1], pytest.approx(r[2])) for r in clean.groupBy("customer_id").agg(F.count("*"), F.avg(F.col("amount").cast("double"))).collect()}
    assert {r[0]: (r[1], r[2]) for r in rows} == expected and len(rows) == len(expected)
    names = sorted({s["category"] for r in rows for s in r["category_shares"]})
    amounts = np.array([r["average_amount"] for r in rows])
    x = np.array([[{s["category"]: s["share"] for s in r["category_shares"]}.get(n, 0.0) for n in names] for r in rows])
    assert np.allclose(x.sum(axis=1), 1)
    x = np.column_stack([(amounts - amounts.mean()) / amounts.std(ddof=1), x])
    own = np.array([r["cluster_id"] for r in rows])
    far = np.column_stack([np.linalg.norm(x - x[own == i].mean(axis=0), axis=1) for i in range(1, 5)])
    assert (far[np.arange(len(x)), own - 1] <= far.min(axis=1) + 0.1).all()


def test_too_few_kinds_of_customers_are_refused(spark, data_dir, work):
    one = gold.clean_of(spark, f"{data_dir}/sf0.001").limit(1)
    with pytest.raises(ValueError, match="too few"):
        customers.segment_customers(one, work, 4)


def test_delivery_tells_what_refused_it_and_leaves_no_copies(spark, data_dir, monkeypatch, work):
    monkeypatch.setattr("ledgerflow.workspace.shared_dir", lambda spark: f"{work}/shared")
    for name in ("feed_columns", "model_centroids", "model_feature_info"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").write.parquet(f"{work}/{name}.parquet")
    # Made-up files: the second sends T1 again.
    header = ",".join(feed.FEED_NAMES)
    files = [(f"{i}.csv", f"{header}\nT1,C1,2025-01-01,2025-01-02,{i}.00,Toys,TRUE\nT{i},C2,NULL,2025-01-02,3,Toys,TRUE\n") for i in (2, 3)]
    table = spark.createDataFrame(files, "file_name string, content string").withColumn("arrived_at", F.lit("2026-01-01").cast("timestamp"))
    table.write.parquet(f"{work}/feed_files.parquet")
    found = layers.deliver(spark, work, f"{work}/loaded")
    assert (found.published, [name for name, _, passed in found.gate if not passed]) == (False, ["gold_unique_ids"])
    assert os.listdir(f"{work}/shared/runs") == []
    assert not any(files for _, _, files in os.walk(f"{work}/shared/warehouse/{gold.GOLD}"))
    assert found.records.count() == 4


def test_silver_leaves_no_staged_rows(spark, data_dir, monkeypatch, work):
    monkeypatch.setattr("ledgerflow.workspace.new_run_dir", lambda spark, job: f"{work}/{job}")
    assert silver.silver_clean(spark, f"{data_dir}/sf0.001").count()
    assert not os.path.exists(f"{work}/silver")
