"""Gold: segment clean purchases with the K-means model, gate, publish.

Two ways to get a model: the published one (``model_centroids`` and
``model_feature_info``), or one trained in the run on the clean rows.
Scoring is a projection with the model's numbers as literals (see
``ledgerflow.operators.model``), so every Gold job is one pass over the
clean rows plus the aggregations of its checks.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from itertools import permutations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerflow import feed
from ledgerflow.operators import checks, cleanse, customers, kmeans, profile, reconcile, repair
from ledgerflow.operators import model as mdl
from ledgerflow.operators.model import SegmentModel
from ledgerflow.operators.publish import Warehouse
from ledgerflow.plans.silver import raw_of
from ledgerflow.workspace import new_run_dir, read_table, scratch_dir, stage, warehouse_dir

log = logging.getLogger(__name__)

GOLD = "retail_gold"
GOLD_TABLE = "analytics_customer_segments"
CENTROIDS_TABLE = "segment_model_centroids"
FEATURE_INFO_TABLE = "segment_model_feature_info"
RELEASE = "segments_and_model"
REPAIRED = "branch_gold"
FEATURES = [feed.NUMERIC_FEATURE, feed.CATEGORY_FEATURE]
K = 4


def clean_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleanse.clean_of(raw_of(spark, tables_dir))


def published_model(spark: SparkSession, tables_dir: str) -> SegmentModel:
    return mdl.load_model(
        read_table(spark, tables_dir, "model_centroids"), read_table(spark, tables_dir, "model_feature_info")
    )


def segments(clean: DataFrame, model: SegmentModel) -> DataFrame:
    """The ten clean columns unchanged, then the nearest centroid id."""
    return mdl.assign(clean.select(*feed.CLEAN_NAMES), model, "cluster_id")


# ---------------------------------------------------------------- checks


def feature_violations() -> F.Column:
    amount, cat = F.col(feed.NUMERIC_FEATURE), F.col(feed.CATEGORY_FEATURE)
    return checks.count_where(amount.isNull() | cat.isNull() | (amount <= 0))


def input_guard(clean: DataFrame, k: int = K) -> DataFrame:
    """Enough rows, enough distinct feature vectors, no invalid features."""
    vector = F.struct(F.col(feed.NUMERIC_FEATURE), F.col(feed.CATEGORY_FEATURE))
    return checks.report(
        clean,
        [
            ("min_rows", F.greatest(F.lit(k) - F.count(F.lit(1)), F.lit(0))),
            ("min_distinct_vectors", F.greatest(F.lit(k) - F.count_distinct(vector), F.lit(0))),
            ("valid_features", feature_violations()),
        ],
    )


def publish_gate(snapshot: DataFrame, gold: DataFrame) -> DataFrame:
    """The five pre-publication checks of scored Gold rows, in gate order."""
    any_null = F.lit(False)
    for c in feed.GOLD_NAMES:
        any_null = any_null | F.col(c).isNull()
    amount, cat = F.col(feed.NUMERIC_FEATURE), F.col(feed.CATEGORY_FEATURE)
    false = F.lit(False)
    tagged = snapshot.select(
        F.lit("s").alias("side"),
        F.coalesce(amount.isNull() | cat.isNull() | (amount <= 0), false).alias("bad"),
        F.lit(None).cast("string").alias("k"),
    ).unionByName(gold.select(F.lit("g").alias("side"), any_null.alias("bad"), F.col(feed.KEY).alias("k")))
    side = F.col("side")
    counts = tagged.agg(
        F.count_if((side == "s") & F.col("bad")).alias("invalid"),
        F.count_if(side == "s").alias("n_s"),
        F.count_if(side == "g").alias("n_g"),
        F.count_if((side == "g") & F.col("bad")).alias("nulls"),
        F.count_distinct(F.when(side == "g", F.col("k"))).alias("ids"),
    )
    first = checks.report_of_columns(
        counts,
        [
            ("valid_features", F.col("invalid")),
            ("row_count", F.abs(F.col("n_g") - F.col("n_s"))),
            ("gold_not_null", F.col("nulls")),
            ("gold_unique_ids", F.col("n_g") - F.col("ids")),
        ],
    )
    equal = checks.report_of_columns(
        reconcile.symmetric_difference_count(snapshot.select(*feed.CLEAN_NAMES), gold.select(*feed.CLEAN_NAMES)),
        [("rows_equal", F.col("violations"))],
    )
    return first.unionByName(equal)


def model_structure(centroids: DataFrame, feature_info: DataFrame, gold: DataFrame, k: int = K) -> DataFrame:
    """Checks of a stored model's tables and of its use by Gold rows."""
    feats = F.array(*[F.lit(f) for f in sorted(FEATURES)])
    feature_sets = centroids.select(F.col("feature").alias("f"), F.lit("c").alias("t")).unionByName(
        feature_info.select(F.col("input").alias("f"), F.lit("i").alias("t"))
    )
    feature_list = checks.report_of_columns(
        feature_sets.agg(
            F.array_sort(F.collect_set(F.when(F.col("t") == "c", F.col("f")))).alias("cf"),
            F.array_sort(F.collect_set(F.when(F.col("t") == "i", F.col("f")))).alias("inf"),
        ),
        [("feature_list", F.when((F.col("cf") == feats) & (F.col("inf") == feats), 0).otherwise(1))],
    )
    per_centroid = centroids.groupBy("centroid_id").agg(
        F.count_if(F.col("feature") == feed.NUMERIC_FEATURE).alias("a"),
        F.count_if(F.col("feature") == feed.CATEGORY_FEATURE).alias("c"),
        F.count(F.lit(1)).alias("n"),
    )
    structure = checks.report(
        per_centroid,
        [
            ("centroid_count", F.abs(F.count(F.lit(1)) - F.lit(k))),
            ("centroid_rows", checks.count_where((F.col("a") != 1) | (F.col("c") != 1) | (F.col("n") != 2))),
        ],
    )
    weights = F.col("categorical_value")
    total = F.aggregate(weights, F.lit(0.0), lambda acc, w: acc + F.coalesce(w["value"], F.lit(0.0)))
    weight_sums = checks.report(
        centroids.filter(F.col("feature") == feed.CATEGORY_FEATURE),
        [
            (
                "weight_sums",
                checks.count_where(
                    weights.isNull()
                    | (F.abs(total - F.lit(1.0)) > F.lit(1e-6))
                    | F.exists(weights, lambda w: w["value"] < 0)
                ),
            )
        ],
    )
    used = gold.select("cluster_id").distinct()
    unused = checks.report(
        centroids.select("centroid_id").distinct().join(used, F.col("centroid_id") == F.col("cluster_id"), "left_anti"),
        [("unused_centroids", F.count(F.lit(1)))],
    )
    stats = checks.report(
        feature_info.filter(F.col("input") == feed.NUMERIC_FEATURE),
        [("statistics_valid", F.when(F.count_if(F.col("stddev") > 0) > 0, 0).otherwise(1))],
    )
    return checks.combine([feature_list, structure, weight_sums, unused, stats])


def assertions_report(clean: DataFrame, gold: DataFrame, model: SegmentModel, k: int = K) -> DataFrame:
    """The twelve post-publication assertions over Gold and its model."""
    spark = clean.sparkSession
    any_null = F.lit(False)
    for c in feed.GOLD_NAMES:
        any_null = any_null | F.col(c).isNull()
    model_ids = [c.centroid_id for c in model.centroids]
    gold_checks = checks.report(
        gold,
        [
            ("gold_not_null", checks.count_where(any_null)),
            ("unique_ids", checks.duplicate_violations(feed.KEY)),
            ("unknown_cluster_ids", checks.count_where(~F.col("cluster_id").isin(model_ids))),
            (
                "unused_centroids",
                F.size(F.array_except(F.array(*[F.lit(i).cast("long") for i in model_ids]), F.collect_set("cluster_id"))),
            ),
        ],
    )
    counts = checks.report_of_columns(
        clean.select(F.lit("c").alias("side"))
        .unionByName(gold.select(F.lit("g").alias("side")))
        .agg(F.count_if(F.col("side") == "c").alias("c"), F.count_if(F.col("side") == "g").alias("g")),
        [("row_count", F.abs(F.col("g") - F.col("c")))],
    )
    ids = (
        clean.select(F.col(feed.KEY).alias("k"), F.lit(1).alias("in_c"), F.lit(0).alias("in_g"))
        .unionByName(gold.select(F.col(feed.KEY).alias("k"), F.lit(0).alias("in_c"), F.lit(1).alias("in_g")))
        .groupBy("k")
        .agg(F.max("in_c").alias("in_c"), F.max("in_g").alias("in_g"))
    )
    id_checks = checks.report(
        ids,
        [
            ("clean_ids_in_gold", F.count_if((F.col("in_c") == 1) & (F.col("in_g") == 0))),
            ("gold_ids_in_clean", F.count_if((F.col("in_g") == 1) & (F.col("in_c") == 0))),
        ],
    )
    others = [c for c in feed.CLEAN_NAMES if c != feed.KEY]
    key = F.col(feed.KEY)
    keyed = checks.report_of_columns(
        reconcile.differing_pair_count(clean, gold, key, key, others), [("keyed_diff", F.col("violations"))]
    )
    evaluation = mdl.evaluate(clean, model)
    metrics = checks.report(
        evaluation,
        [
            (
                "metrics_valid",
                F.when(
                    (F.count(F.lit(1)) == 1)
                    & (F.count_if(
                        F.col("davies_bouldin_index").isNotNull()
                        & F.col("mean_squared_distance").isNotNull()
                        & (F.col("davies_bouldin_index") >= 0)
                        & (F.col("mean_squared_distance") >= 0)
                    ) == 1),
                    0,
                ).otherwise(1),
            )
        ],
    )
    fixed = checks.report_of_values(
        spark,
        [
            ("gold_schema", checks.schema_mismatch(gold.schema, feed.GOLD_SCHEMA)),
            (
                "feature_list",
                0 if sorted(model.features) == sorted(FEATURES) else 1,
            ),
            ("centroid_count", abs(len(model_ids) - k)),
        ],
    )
    order = [
        "gold_schema", "gold_not_null", "row_count", "unique_ids", "clean_ids_in_gold", "gold_ids_in_clean",
        "keyed_diff", "feature_list", "centroid_count", "unknown_cluster_ids", "unused_centroids", "metrics_valid",
    ]
    combined = checks.combine([fixed, gold_checks, counts, id_checks, keyed, metrics])
    rank = F.array_position(F.array(*[F.lit(n) for n in order]), F.col("check"))
    return combined.orderBy(rank).select("check", "violations", "passed")


# ---------------------------------------------------------------- the job


@dataclass
class GoldRun:
    snapshot: DataFrame
    gold: DataFrame
    model: SegmentModel
    gate: list
    published: bool
    audit: list | None
    reports: dict | None = None


def run_gold(
    spark: SparkSession,
    clean: DataFrame,
    warehouse: Warehouse,
    work_dir: str,
    model: SegmentModel | None = None,
    k: int = K,
    seed: int = 1,
) -> GoldRun:
    """Guard, (train), score, gate and publish Gold with its model.

    Without ``model`` a new one is trained on the snapshot.  Gold and the
    model tables are written first and replaced in one step after the gate
    passes; a failed gate keeps the old Gold table and model.  ``snapshot`` of
    the result is read from ``work_dir``.  Rows that the gate refused can be read
    until ``warehouse.drop_refused()``.
    """
    snapshot = stage(clean.select(*feed.CLEAN_NAMES), f"{work_dir}/snapshot")
    if model is None:
        checks.enforce(input_guard(snapshot, k))
        model = kmeans.train(snapshot, work_dir, k=k, seed=seed)
        model.feature_info = [tuple(r) for r in kmeans.feature_info(snapshot).collect()]
    else:
        checks.enforce(checks.report(snapshot, [("valid_features", feature_violations())]))
    gate, written = [], []

    def check(_centroids: DataFrame, _info: DataFrame, gold: DataFrame) -> None:
        report = publish_gate(snapshot, gold).collect()
        written.append(gold)
        gate.extend(tuple(r) for r in report)
        checks.enforce(spark.createDataFrame(report, checks.REPORT_DDL))

    try:
        *_, gold_table = warehouse.publish_together(
            GOLD,
            RELEASE,
            [
                (model.centroids_frame(spark), CENTROIDS_TABLE, "Segment model centroids", None),
                (model.feature_info_frame(spark), FEATURE_INFO_TABLE, "Segment model training statistics", None),
                (segments(snapshot, model), GOLD_TABLE, "Clean purchases with their segment", feed.GOLD_DESCRIPTIONS),
            ],
            check,
        )
    except checks.GateFailed as refusal:
        log.warning("gold publication refused: %s", refusal)
        return GoldRun(snapshot, written[0], model, gate, False, None)
    audit = [tuple(r) for r in assertions_report(snapshot, gold_table, model, k).collect()]
    reports = {
        "evaluation": mdl.evaluate(snapshot, model),
        "feature_info": model.feature_info_frame(spark),
        "centroids": mdl.centroids_report(model.centroids_frame(spark), model),
        "cluster_profile": cluster_profile_of(gold_table),
        "category_mix": category_mix_of(gold_table),
    }
    stored = warehouse.publish_all([(report, GOLD, f"report_{name}", None, None) for name, report in reports.items()])
    return GoldRun(snapshot, gold_table, model, gate, True, audit, dict(zip(reports, stored)))


def _gold_of(spark: SparkSession, clean: DataFrame, model: SegmentModel | None = None) -> DataFrame:
    """Run the Gold job on ``clean`` and return its scored rows; staged copies do not stay."""
    with scratch_dir(spark, "gold") as work:
        return run_gold(spark, clean, Warehouse(spark, warehouse_dir(spark)), work, model=model).gold


# ---------------------------------------------------------------- queries


def gold_segments_given_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every clean row with the published model; publish if the gate passes."""
    return _gold_of(spark, clean_of(spark, tables_dir), published_model(spark, tables_dir))


def nearest_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean row with its nearest centroid and sorted distances."""
    scored = mdl.score(clean_of(spark, tables_dir), published_model(spark, tables_dir))
    return scored.select(*feed.CLEAN_NAMES, "centroid_id", "nearest_centroids_distance")


def assigned_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance of each scored row to its assigned centroid, by id."""
    return mdl.assigned_distance(mdl.score(clean_of(spark, tables_dir), published_model(spark, tables_dir)))


def kmeans_evaluate_given_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Davies–Bouldin index and mean squared distance of the published model."""
    return mdl.evaluate(clean_of(spark, tables_dir), published_model(spark, tables_dir))


def feature_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training statistics of the two model inputs over the clean rows."""
    return kmeans.feature_info(clean_of(spark, tables_dir))


def centroids_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published centroids, standardised and in amount units."""
    return mdl.centroids_report(read_table(spark, tables_dir, "model_centroids"), published_model(spark, tables_dir))


def given_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows scored with the published model, computed lazily."""
    return segments(clean_of(spark, tables_dir), published_model(spark, tables_dir))


def cluster_profile_of(gold: DataFrame) -> DataFrame:
    """Per cluster: rows, distinct customers, mean and median amount, return rates.

    Distinct customers are counted in their own two-level aggregation: mixed
    into the same aggregation, Spark's distinct rewrite would build one
    percentile sketch per (cluster, customer) group.
    """
    amount_type = feed.CLEAN_SCHEMA["amount"].dataType
    stats = gold.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.round(F.avg("amount"), 2).cast("decimal(38,2)").alias("average_amount"),
        profile.approx_median(F.col("amount")).cast(amount_type).alias("median_amount"),
        *profile.return_rate_columns(),
    )
    customers = (
        gold.groupBy("cluster_id", "customer_id").agg(F.lit(1).alias("one"))
        .groupBy("cluster_id").agg(F.count(F.lit(1)).alias("customer_count"))
    )
    return (
        stats.join(customers, "cluster_id")
        .select(
            "cluster_id", "transaction_count", "customer_count", "average_amount", "median_amount",
            "return_rate_after_defaulting", "return_rate_when_known",
        )
        .orderBy("cluster_id")
    )


def cluster_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cluster: rows, customers, mean and median amount, return rates."""
    return cluster_profile_of(given_segments(spark, tables_dir))


def category_mix_of(gold: DataFrame) -> DataFrame:
    counts = gold.groupBy("cluster_id", "item_category").agg(F.count(F.lit(1)).alias("transaction_count"))
    total = F.sum("transaction_count").over(Window.partitionBy("cluster_id"))
    return counts.select(
        "cluster_id", "item_category", "transaction_count",
        (F.col("transaction_count") / total).alias("share_of_cluster"),
    ).orderBy("cluster_id", F.desc("transaction_count"), "item_category")


def category_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each category within each cluster."""
    return category_mix_of(given_segments(spark, tables_dir))


def dominant_cluster_of(gold: DataFrame) -> DataFrame:
    per_pair = gold.groupBy("customer_id", "cluster_id").agg(F.count(F.lit(1)).alias("n"))
    # Most rows first, then the lowest id: the maximum of (n, -cluster_id).
    best = F.max(F.struct(F.col("n"), (-F.col("cluster_id")).alias("neg_id")))
    return per_pair.groupBy("customer_id").agg(
        F.sum("n").cast("long").alias("transactions"),
        F.count(F.lit(1)).alias("clusters"),
        best.alias("best"),
    ).select(
        "customer_id", "transactions", "clusters",
        (-F.col("best.neg_id")).alias("dominant_cluster_id"),
        (F.col("best.n") / F.col("transactions")).alias("dominant_share"),
    )


def customer_dominant_cluster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's most frequent cluster and its share."""
    return dominant_cluster_of(given_segments(spark, tables_dir))


def _staged(spark: SparkSession, tables_dir: str, work: str) -> tuple[DataFrame, DataFrame, SegmentModel]:
    """The clean rows and their segments by the published model, both written below ``work`` and read back, and the model."""
    model = published_model(spark, tables_dir)
    snapshot = stage(clean_of(spark, tables_dir), f"{work}/snapshot")
    return snapshot, stage(segments(snapshot, model), f"{work}/gold"), model


def gold_publish_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five Gold gate checks over a staged snapshot and its scores."""
    with scratch_dir(spark, "gold-gate") as work:
        snapshot, gold, _ = _staged(spark, tables_dir, work)
        return checks.kept(publish_gate(snapshot, gold))


def gold_assertions_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve Gold assertions over the scored rows and the model."""
    with scratch_dir(spark, "gold-audit") as work:
        return checks.kept(assertions_report(*_staged(spark, tables_dir, work)))


def model_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Structure and use of the stored model."""
    return model_structure(
        read_table(spark, tables_dir, "model_centroids"),
        read_table(spark, tables_dir, "model_feature_info"),
        given_segments(spark, tables_dir),
    )


def drift_of(clean: DataFrame, model: SegmentModel) -> DataFrame:
    """Current clean feature statistics beside the model's stored ones."""
    amount, cat = F.col(feed.NUMERIC_FEATURE), F.col(feed.CATEGORY_FEATURE)
    cats = list(model.categories)
    unseen = ~cat.isin(cats) if cats else F.lit(True)
    cur = clean.agg(
        F.min(amount).cast("double").alias("amount_min"),
        F.max(amount).cast("double").alias("amount_max"),
        F.avg(amount).cast("double").alias("amount_mean"),
        F.stddev_samp(amount.cast("double")).alias("amount_stddev"),
        F.count_if(amount.isNull()).cast("double").alias("amount_null_count"),
        F.count_distinct(cat).cast("double").alias("item_category_category_count"),
        F.count_if(cat.isNull()).cast("double").alias("item_category_null_count"),
        checks.count_where(cat.isNotNull() & unseen).cast("double").alias("item_category_unseen_category_rows"),
    )
    info = {r[0]: dict(zip(mdl.FEATURE_INFO_SCHEMA.fieldNames(), r)) for r in model.feature_info}
    wanted = [
        (feed.NUMERIC_FEATURE, s) for s in ("min", "max", "mean", "stddev", "null_count")
    ] + [(feed.CATEGORY_FEATURE, s) for s in ("category_count", "null_count", "unseen_category_rows")]

    def trained(inp: str, stat: str):
        if stat == "unseen_category_rows":
            return 0.0
        v = info.get(inp, {}).get(stat)
        return None if v is None else float(v)

    rows = F.array(
        *[
            F.struct(
                F.lit(inp).alias("input"),
                F.lit(stat).alias("statistic"),
                F.col(f"{inp}_{stat}").alias("current"),
                F.lit(trained(inp, stat)).cast("double").alias("trained"),
            )
            for inp, stat in wanted
        ]
    )
    return cur.select(F.inline(rows)).withColumn("difference", F.col("current") - F.col("trained"))


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current clean feature statistics against the model's training ones."""
    return drift_of(clean_of(spark, tables_dir), published_model(spark, tables_dir))


def rescore_moves(clean: DataFrame, old: SegmentModel, new: SegmentModel) -> DataFrame:
    """Rows moving from each old cluster to each new cluster."""
    scored = mdl.assign(mdl.assign(clean, old, "old_cluster_id"), new, "new_cluster_id")
    return scored.groupBy("old_cluster_id", "new_cluster_id").agg(F.count(F.lit(1)).alias("rows"))


def keep_ids(model: SegmentModel, moves: DataFrame) -> SegmentModel:
    """Renumber the centroids so that as many rows as possible keep their old id.

    ``moves`` counts the rows per old and new id, at most k * k rows.
    """
    rows = {(r["new_cluster_id"], r["old_cluster_id"]): r["rows"] for r in moves.collect()}
    ids = [c.centroid_id for c in model.centroids]
    best = max(permutations(ids), key=lambda order: sum(rows.get(pair, 0) for pair in zip(ids, order)))
    renamed = [replace(c, centroid_id=i) for c, i in zip(model.centroids, best)]
    return replace(model, centroids=sorted(renamed, key=lambda c: c.centroid_id))


def gold_retrain_stable_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retrain the model, keep the published cluster ids as far as possible, and rescore and publish Gold."""
    previous = published_model(spark, tables_dir)
    snapshot, model = _train(spark, tables_dir, "retrain", previous)
    scored = mdl.assign(_gold_of(spark, snapshot, model), previous, "previous_cluster_id")
    return scored.select(*feed.CLEAN_NAMES, "previous_cluster_id", "cluster_id")


def gold_rescore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster moves after swapping the amount centres of centroids 1 and 2.

    The replacement model and the rescored Gold rows are gated together and
    published only when the gate passes.
    """
    old = published_model(spark, tables_dir)
    centers = {c.centroid_id: c.center for c in old.centroids}
    new = old.with_centers({1: centers.get(2), 2: centers.get(1)})
    gold = _gold_of(spark, clean_of(spark, tables_dir), new)
    return rescore_moves(gold.select(*feed.CLEAN_NAMES), old, new)


def model_input_guard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, distinct vectors and valid features of the model input."""
    return input_guard(clean_of(spark, tables_dir))


def vector_counts(clean: DataFrame) -> DataFrame:
    """Distinct and repeated (amount, category) vectors and self-join size."""
    amount, cat = F.col(feed.NUMERIC_FEATURE), F.col(feed.CATEGORY_FEATURE)
    per = clean.groupBy(amount, cat).agg(F.count(F.lit(1)).alias("n"))
    n = F.col("n")
    has_null = amount.isNull() | cat.isNull()
    return per.agg(
        F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_vectors"),
        F.count_if(n > 1).alias("repeated_vectors"),
        F.coalesce(F.sum(F.when(n > 1, n)), F.lit(0)).cast("long").alias("rows_in_repeated"),
        F.coalesce(F.sum(F.when(~has_null, n * n)), F.lit(0)).cast("long").alias("self_join_rows"),
    )


def distinct_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct and repeated feature vectors among clean rows."""
    return vector_counts(clean_of(spark, tables_dir))


def feature_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows as standardised amount plus category indicators."""
    work = new_run_dir(spark, "encode")
    clean = clean_of(spark, tables_dir)
    return kmeans.encode(clean, kmeans.Encoding(kmeans.weighted_vectors(clean, f"{work}/vectors")))


def _train(spark: SparkSession, tables_dir: str, job: str, previous: SegmentModel | None = None) -> tuple[DataFrame, SegmentModel]:
    """Train on the clean rows and store the model, with the ids of ``previous`` as far as they fit."""
    work = new_run_dir(spark, job)
    snapshot = stage(clean_of(spark, tables_dir).select(*feed.CLEAN_NAMES), f"{work}/snapshot")
    checks.enforce(input_guard(snapshot))
    model = kmeans.train(snapshot, work)
    if previous:
        model = keep_ids(model, rescore_moves(snapshot, previous, model))
    model.feature_info = [tuple(r) for r in kmeans.feature_info(snapshot).collect()]
    stage(model.centroids_frame(spark), f"{work}/model/centroids")
    stage(model.feature_info_frame(spark), f"{work}/model/feature_info")
    return snapshot, model


def kmeans_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a four-cluster model on the clean rows; its centroid table."""
    _, model = _train(spark, tables_dir, "train")
    return model.centroids_frame(spark)


def kmeans_train_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of the model trained in this run."""
    snapshot, model = _train(spark, tables_dir, "train")
    return mdl.evaluate(snapshot, model)


def kmeans_search_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of models with 2 to 8 clusters, to choose k."""
    work = new_run_dir(spark, "search-k")
    snapshot = stage(clean_of(spark, tables_dir).select(*feed.CLEAN_NAMES), f"{work}/snapshot")
    return kmeans.search_k_frame(spark, kmeans.search_k(snapshot, work))


def deterministic_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reproducible model: quantile starts, ten Lloyd rounds."""
    work = new_run_dir(spark, "lloyd")
    model, counts = kmeans.deterministic_train(clean_of(spark, tables_dir), work)
    rows = [(*r, int(counts.get(r[0], 0))) for r in model.centroid_rows()]
    schema = StructType([*mdl.CENTROIDS_SCHEMA.fields, StructField("assigned_rows", LongType())])
    return spark.createDataFrame(rows, schema)


def gold_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full Gold job with a model trained in the run."""
    return _gold_of(spark, clean_of(spark, tables_dir))


def keyed_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per transaction id and column: Silver/Gold row pairs with that id whose
    value differs, for the nine non-key clean columns.

    Gold is the clean snapshot scored with the published model, so only ids
    sent several times with different contents appear.
    """
    snapshot, gold, _ = _staged(spark, tables_dir, new_run_dir(spark, "keyed-diff"))
    key = F.col(feed.KEY)
    others = [c for c in feed.CLEAN_NAMES if c != feed.KEY]
    return reconcile.pair_mismatches(snapshot, gold, key, key, others).select(
        F.col("k").alias(feed.KEY), "column_name", "mismatched_pairs"
    )


def rows_equal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ten-column rows found on only one side of the clean snapshot
    and the scored Gold rows without ``cluster_id``, with the side."""
    snapshot, gold, _ = _staged(spark, tables_dir, new_run_dir(spark, "rows-equal"))
    return reconcile.one_sided_rows(snapshot.select(*feed.CLEAN_NAMES), gold.select(*feed.CLEAN_NAMES))


def silver_rows_equal_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct rows that a branch's clean table or its segmented table has alone."""
    clean = read_table(spark, tables_dir, "branch_clean").select(*feed.CLEAN_NAMES)
    gold = read_table(spark, tables_dir, "branch_segments").select(*feed.CLEAN_NAMES)
    side = F.when(F.col("side") == "left", F.lit("silver")).otherwise(F.lit("gold"))
    return reconcile.one_sided_rows(clean, gold).select(side.alias("side"), *feed.CLEAN_NAMES)


def keyed_diff_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A branch's segmented rows that differ from a clean row of the same transaction, with the columns."""
    clean, gold = (read_table(spark, tables_dir, t) for t in ("branch_clean", "branch_segments"))
    others = [c for c in feed.CLEAN_NAMES if c != feed.KEY]
    found = reconcile.differing_rows(gold.select(*feed.CLEAN_NAMES, "cluster_id"), clean, feed.KEY, others)
    return found.withColumnsRenamed({"reference_rows": "silver_rows", "equal_rows": "equal_silver_rows"})


def branch_gold_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild a branch's damaged segmented table from its clean one, and publish it with the model recovered from it."""
    clean, damaged = (read_table(spark, tables_dir, t) for t in ("branch_clean", "branch_segments"))
    model = repair.recover_model(damaged)
    *_, repaired = Warehouse(spark, warehouse_dir(spark)).publish_together(
        REPAIRED,
        RELEASE,
        [
            (model.centroids_frame(spark), CENTROIDS_TABLE, "Recovered segment model centroids", None),
            (model.feature_info_frame(spark), FEATURE_INFO_TABLE, "Statistics of the rows that the model was recovered from", None),
            (repair.rebuild_segments(clean, damaged, model), GOLD_TABLE, "Clean purchases with their kept or recovered segment", feed.GOLD_DESCRIPTIONS),
        ],
    )
    return repaired


def customer_segment_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segments of buyers by their average purchase and mix of categories."""
    return customers.segment_customers(clean_of(spark, tables_dir), new_run_dir(spark, "customers"), K)
