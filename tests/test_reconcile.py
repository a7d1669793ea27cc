"""Reconciliation checks catch planted faults; pair counts match brute force."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerflow import feed
from ledgerflow.operators import cleanse, reconcile
from ledgerflow.plans import gold, silver


def raw_rows(spark, rows):
    return spark.createDataFrame(
        [(*r, "f.csv", dt.datetime(2025, 1, 3)) for r in rows],
        "transaction_id string, customer_id string, signup_date string, purchase_date string, amount string, "
        "item_category string, is_returned string, source_file string, ingested_at timestamp",
    )


def feed_rows(n):
    return [(f"T{i}", "C1", "2025-01-01", "2025-01-02", f"{i + 1}.00", "Books", "FALSE") for i in range(n)]


def report(df):
    return {r["check"]: r["violations"] for r in df.collect()}


def test_dropped_and_duplicated_row_fail_uniqueness_and_coverage(spark):
    raw = raw_rows(spark, feed_rows(5))
    validated = cleanse.validate(raw)
    clean = cleanse.route_clean(validated)
    rejected = cleanse.route_rejected(validated)
    broken = clean.filter(F.col("transaction_id") != "T0").unionByName(clean.filter(F.col("transaction_id") == "T1"))
    got = report(silver.assertions_report(raw, broken, rejected))
    assert got["row_counts"] == 0
    assert got["clean_unique_ids"] == 1
    assert got["ids_lost"] == 1 and got["ids_invented"] == 0
    assert report(silver.assertions_report(raw, clean, rejected)) == {k: 0 for k in got}


def test_changed_gold_value_fails_keyed_diff_and_row_equality(spark):
    raw = raw_rows(spark, feed_rows(6))
    clean = cleanse.clean_of(raw)
    model = gold.published_model(spark, _tables(spark))
    scored = gold.segments(clean, model)
    changed = scored.withColumn(
        "amount", F.when(F.col("transaction_id") == "T2", F.lit(Decimal("99")).cast("decimal(38,9)")).otherwise(F.col("amount"))
    )
    gate = report(gold.publish_gate(clean, changed))
    assert gate["rows_equal"] == 2 and gate["row_count"] == 0
    audit = report(gold.assertions_report(clean, changed, model))
    assert audit["keyed_diff"] == 1
    assert report(gold.assertions_report(clean, scored, model))["keyed_diff"] == 0


def _tables(spark):
    import os

    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


def test_pair_counts_match_brute_force_with_a_hot_key(spark):
    # Made-up rows: one id carries most rows, in several versions.
    left = spark.createDataFrame(
        [("H", "a", 1), ("H", "a", 1), ("H", "b", None), ("X", "c", 2), ("Y", None, 3)] + [("H", "a", 2)] * 20,
        "k string, u string, v int",
    )
    right = spark.createDataFrame(
        [("H", "a", 1)] * 15 + [("H", None, None), ("X", "c", 3), ("Y", None, 3), ("Z", "q", 1)],
        "k string, u string, v int",
    )
    key = F.col("k")
    got = {(r["k"], r["column_name"]): r["mismatched_pairs"] for r in reconcile.pair_mismatches(left, right, key, key, ["u", "v"]).collect()}
    brute = {}
    lrows, rrows = left.collect(), right.collect()
    for a in lrows:
        for b in rrows:
            if a["k"] != b["k"]:
                continue
            for c in ("u", "v"):
                if a[c] != b[c]:
                    brute[(a["k"], c)] = brute.get((a["k"], c), 0) + 1
    assert got == brute
    any_diff = sum(1 for a in lrows for b in rrows if a["k"] == b["k"] and (a["u"], a["v"]) != (b["u"], b["v"]))
    assert reconcile.differing_pair_count(left, right, key, key, ["u", "v"]).first()[0] == any_diff


def test_differences_of_nulls_and_of_one_side(spark):
    rows = lambda *r: spark.createDataFrame(r, "k string, u string, v string")
    left, right = rows(("A", None, "x"), ("B", "x", None), ("C", "q", "q"), ("C", "q", "q")), rows(("A", "x", None), ("B", "x", None), ("D", None, None))
    key = F.col("k")
    found = {tuple(r) for r in reconcile.pair_mismatches(left, right, key, key, ["u", "v"]).collect()}
    assert found == {("A", "u", 1), ("A", "v", 1)}
    assert reconcile.symmetric_difference_count(left, right).first()[0] == 4
    found = sorted(tuple(r) for r in reconcile.one_sided_rows(left, right).collect())
    assert found == sorted([("left", "A", None, "x"), ("left", "C", "q", "q"), ("right", "A", "x", None), ("right", "D", None, None)], key=str)


def test_whole_rows_are_shuffled_for_differing_keys_only(spark, data_dir, capsys):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/txn_raw.parquet")
    clean, key = cleanse.clean_of(raw), F.col(feed.KEY)
    for found in (reconcile.differing_pair_count(clean, clean, key, key, feed.CLEAN_NAMES), reconcile.pair_mismatches(clean, clean, key, key, feed.CLEAN_NAMES)):
        found.explain()
        plan = capsys.readouterr().out
        assert "Exchange" in plan and "SortMergeJoin" not in plan and "hashpartitioning(row" not in plan


def test_split_audit_counts_each_kind_of_fault(spark):
    # Made-up rows: T0 is sent twice with another amount, T7 and the padded T8 are invalid, one row has no id.
    rows = feed_rows(5) + [("T0", *feed_rows(9)[8][1:]), ("T7", *feed_rows(1)[0][1:4], "-1", "Books", "FALSE"), (" T8", None, *feed_rows(1)[0][2:]), (None, *feed_rows(1)[0][1:])]
    raw = raw_rows(spark, rows)
    clean, rejected = cleanse.clean_of(raw), cleanse.rejected_of(raw)
    names = reconcile.split_audit(raw, clean, rejected).columns
    audit = lambda *split: {n: v for n, v in zip(names, reconcile.split_audit(raw, *split).first()) if v}
    right = {"raw_rows": 9, "clean_rows": 6, "rejected_rows": 3, "clean_repeats": 1, "clean_differences": 2}
    assert audit(clean, rejected) == right
    one = rejected.where("transaction_id = ' T8'")
    assert audit(clean, rejected.unionByName(one)) == right | {"rejected_rows": 4, "rejected_repeats": 1}
    assert audit(clean.where("transaction_id <> 'T3'"), rejected) == right | {"clean_rows": 5, "lost_ids": 1}
    renamed = clean.withColumn("transaction_id", F.expr("if(transaction_id = 'T4', 'T7', transaction_id)"))
    assert audit(renamed, rejected) == right | {"shared_ids": 1, "lost_ids": 1, "clean_differences": 3}
    changed = rejected.withColumn("amount", F.lit("5")).withColumn("transaction_id", F.expr("if(transaction_id = 'T7', 'T9', transaction_id)"))
    assert audit(clean, changed) == right | {"lost_ids": 1, "invented_ids": 1, "rejected_differences": 1}


def test_keys_coverage_is_null_safe(spark):
    source = spark.createDataFrame([("A",), (None,), ("NULL",), (" B ",)], "transaction_id string")
    out = spark.createDataFrame([("A",), ("B",), ("C",)], "transaction_id string")
    got = {(r["transaction_id"], r["direction"]) for r in reconcile.keys_coverage(source, [out]).collect()}
    assert got == {(None, "lost"), ("C", "invented")}


def test_join_fanout_counts_pairs(spark):
    raw = raw_rows(spark, feed_rows(3) + feed_rows(2) + [(None,) + feed_rows(1)[0][1:]])
    row = reconcile.join_fanout(raw, reconcile.normalized_key()).first()
    assert tuple(row) == (5, 3, 2, 4, 4 + 4 + 1)
    assert feed.KEY == "transaction_id"
