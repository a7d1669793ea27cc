"""The segmentation model as data, and scoring rows with it.

A model is k centroids over two features: the z-score of ``amount`` and one
0/1 indicator per item category.  It is stored as two small tables (centroids
and feature statistics) and held on the driver as a ``SegmentModel``, whose
size is k times the number of categories.

Scoring is a pure projection: each centroid's distance is a column
expression with the model's numbers as literals, so prediction runs inside
whole-stage code generation with no join and no shuffle, and rows are never
joined back on feature values.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from ledgerflow import feed

WEIGHTS_TYPE = ArrayType(StructType([StructField("category", StringType()), StructField("value", DoubleType())]))

CENTROIDS_SCHEMA = StructType(
    [
        StructField("centroid_id", LongType()),
        StructField("feature", StringType()),
        StructField("numerical_value", DoubleType()),
        StructField("categorical_value", WEIGHTS_TYPE),
    ]
)

FEATURE_INFO_SCHEMA = StructType(
    [
        StructField("input", StringType()),
        StructField("min", DoubleType()),
        StructField("max", DoubleType()),
        StructField("mean", DoubleType()),
        StructField("median", DoubleType()),
        StructField("stddev", DoubleType()),
        StructField("category_count", LongType()),
        StructField("null_count", LongType()),
    ]
)

NEAREST_TYPE = ArrayType(
    StructType([StructField("centroid_id", LongType()), StructField("distance", DoubleType())])
)


@dataclass
class Centroid:
    centroid_id: int
    center: float | None
    weights: dict[str, float] = field(default_factory=dict)


@dataclass
class SegmentModel:
    """Centroids plus the amount statistics used to standardise."""

    centroids: list[Centroid]
    mean: float | None
    stddev: float | None
    categories: list[str]
    feature_info: list[tuple] = field(default_factory=list)
    #: The features its stored centroids name, known or not.
    features: list[str] = field(default_factory=lambda: [feed.NUMERIC_FEATURE, feed.CATEGORY_FEATURE])

    @property
    def k(self) -> int:
        return len(self.centroids)

    def vector(self, c: Centroid) -> list[float]:
        return [c.center or 0.0] + [c.weights.get(cat, 0.0) for cat in self.categories]

    def centroid_rows(self) -> list[tuple]:
        """Rows of the centroid table: amount and item_category per centroid."""
        rows = []
        for c in sorted(self.centroids, key=lambda c: c.centroid_id):
            rows.append((c.centroid_id, feed.NUMERIC_FEATURE, c.center, None))
            weights = [(cat, float(c.weights[cat])) for cat in sorted(c.weights)]
            rows.append((c.centroid_id, feed.CATEGORY_FEATURE, None, weights))
        return rows

    def centroids_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.centroid_rows(), CENTROIDS_SCHEMA)

    def feature_info_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.feature_info, FEATURE_INFO_SCHEMA)

    def with_centers(self, centers: dict[int, float]) -> SegmentModel:
        """A copy with some amount centres replaced."""
        cents = [
            Centroid(c.centroid_id, centers.get(c.centroid_id, c.center), dict(c.weights))
            for c in self.centroids
        ]
        return SegmentModel(cents, self.mean, self.stddev, list(self.categories), list(self.feature_info), list(self.features))


def load_model(centroids: DataFrame, feature_info: DataFrame) -> SegmentModel:
    """Read a published model from its two tables."""
    crow = centroids.dropDuplicates().collect()
    irow = feature_info.collect()
    by_id: dict[int, Centroid] = {}
    for r in crow:
        c = by_id.setdefault(int(r["centroid_id"]), Centroid(int(r["centroid_id"]), None))
        if r["feature"] == feed.NUMERIC_FEATURE:
            c.center = r["numerical_value"]
        elif r["feature"] == feed.CATEGORY_FEATURE and r["categorical_value"] is not None:
            c.weights = {w["category"]: float(w["value"] or 0.0) for w in r["categorical_value"]}
    mean = stddev = None
    for r in irow:
        if r["input"] == feed.NUMERIC_FEATURE:
            mean, stddev = r["mean"], r["stddev"]
    cats = sorted({cat for c in by_id.values() for cat in c.weights})
    info = [tuple(r[f] for f in FEATURE_INFO_SCHEMA.fieldNames()) for r in irow]
    return SegmentModel([by_id[i] for i in sorted(by_id)], mean, stddev, cats, info, sorted({r["feature"] for r in crow}))


def amount_z(model: SegmentModel, amount: Column) -> Column:
    """(amount - mean) / stddev, and 0 when stddev is 0 or unknown."""
    if not model.stddev or model.mean is None or math.isnan(model.stddev):
        return F.lit(0.0)
    stats = F.lit([float(model.mean), float(model.stddev)])
    return (amount.cast("double") - F.element_at(stats, 1)) / F.element_at(stats, 2)


def squared_distances(model: SegmentModel, amount: Column, category: Column) -> list[Column]:
    """d² to each centroid: (z - centre)² + Σ over model categories of
    (indicator - weight)², expanded as Σ weight² - 2·weight[category] + 1.

    The model's numbers enter as array literals, which generated code reads
    by reference, so a new model (or a training round) reuses the compiled
    code of the previous one.
    """
    cats = model.categories
    z = amount_z(model, amount)
    centers = F.lit([float(c.center or 0.0) for c in model.centroids])
    sumsq = F.lit([float(sum(c.weights.get(k, 0.0) ** 2 for k in cats)) for c in model.centroids])
    pos = F.array_position(F.lit(cats), category) if cats else F.lit(0).cast("long")
    seen = F.when(pos > 0, F.lit(1.0)).otherwise(F.lit(0.0))
    out = []
    for i, c in enumerate(model.centroids):
        weights = F.lit([float(c.weights.get(k, 0.0)) for k in cats]) if cats else F.array().cast("array<double>")
        w = F.coalesce(F.get(weights, (pos - 1).cast("int")), F.lit(0.0))
        dz = z - F.element_at(centers, i + 1)
        d2 = dz * dz + F.element_at(sumsq, i + 1) - F.lit(2.0) * w + seen
        out.append(F.greatest(d2, F.lit(0.0)))
    return out


def _ranked(model: SegmentModel, amount: Column, category: Column) -> Column:
    """(distance, centroid_id) structs sorted by distance, then id."""
    return F.sort_array(
        F.array(
            *[
                F.struct(F.sqrt(d2).alias("distance"), F.lit(c.centroid_id).cast("long").alias("centroid_id"))
                for c, d2 in zip(model.centroids, squared_distances(model, amount, category))
            ]
        )
    )


def nearest_array(model: SegmentModel, amount: Column, category: Column, top: int | None = 5) -> Column:
    """Centroids sorted by distance then id, as (centroid_id, distance)."""
    ranked = _ranked(model, amount, category)
    n = model.k if top is None else min(top, model.k)
    return F.array(
        *[
            F.struct(ranked[i]["centroid_id"].alias("centroid_id"), ranked[i]["distance"].alias("distance"))
            for i in range(n)
        ]
    )


def nearest(model: SegmentModel, amount: Column, category: Column) -> Column:
    """The nearest (distance, centroid_id); ties go to the lowest id."""
    pairs = [
        F.struct(F.sqrt(d2).alias("distance"), F.lit(c.centroid_id).cast("long").alias("centroid_id"))
        for c, d2 in zip(model.centroids, squared_distances(model, amount, category))
    ]
    return pairs[0] if len(pairs) == 1 else F.least(*pairs)


def score(df: DataFrame, model: SegmentModel, amount: str = "amount", category: str = "item_category") -> DataFrame:
    """Add ``centroid_id`` (nearest, ties to the lowest id) and
    ``nearest_centroids_distance`` (up to five, nearest first)."""
    arr = nearest_array(model, F.col(amount), F.col(category))
    return (
        df.withColumn("nearest_centroids_distance", arr)
        .withColumn("centroid_id", F.col("nearest_centroids_distance")[0]["centroid_id"])
    )


def assign(df: DataFrame, model: SegmentModel, name: str = "cluster_id") -> DataFrame:
    """Add only the nearest centroid id."""
    return df.withColumn(name, nearest(model, F.col("amount"), F.col("item_category"))["centroid_id"])


def assigned_distance(scored: DataFrame) -> DataFrame:
    """Distance to the assigned centroid, picked by id rather than position."""
    match = F.filter("nearest_centroids_distance", lambda s: s["centroid_id"] == F.col("centroid_id"))
    return scored.select(
        "transaction_id",
        F.col("centroid_id").alias("cluster_id"),
        F.get(match, 0)["distance"].alias("distance"),
    )


def _pair_distance_map(model: SegmentModel) -> Column:
    """Literal map "i,j" -> Euclidean distance between centroid vectors."""
    kv = []
    for a in model.centroids:
        va = model.vector(a)
        for b in model.centroids:
            if a.centroid_id == b.centroid_id:
                continue
            vb = model.vector(b)
            d = math.sqrt(sum((x - y) ** 2 for x, y in zip(va, vb)))
            kv += [F.lit(f"{a.centroid_id},{b.centroid_id}"), F.lit(d)]
    return F.create_map(*kv) if kv else F.create_map().cast("map<string,double>")


def evaluate(df: DataFrame, model: SegmentModel) -> DataFrame:
    """Davies–Bouldin index and mean squared distance of rows to their centroid.

    One pass groups rows by assigned centroid; the k per-centroid rows are
    then folded into the index with higher-order functions, in Spark.
    """
    best = nearest(model, F.col("amount"), F.col("item_category"))
    per_row = df.select(best["centroid_id"].alias("cid"), best["distance"].alias("d"))
    per_cluster = per_row.groupBy("cid").agg(
        F.count(F.lit(1)).alias("n"), F.sum("d").alias("sum_d"), F.sum(F.col("d") * F.col("d")).alias("sum_d2")
    )
    stats = per_cluster.agg(
        F.collect_list(F.struct("cid", (F.col("sum_d") / F.col("n")).alias("s"))).alias("cl"),
        (F.sum("sum_d2") / F.sum("n")).alias("mean_squared_distance"),
    )
    pair = _pair_distance_map(model)

    def worst(i: Column) -> Column:
        others = F.filter("cl", lambda j: j["cid"] != i["cid"])
        ratios = F.transform(
            others,
            lambda j: (i["s"] + j["s"]) / F.element_at(pair, F.concat_ws(",", i["cid"].cast("string"), j["cid"].cast("string"))),
        )
        return F.array_max(ratios)

    total = F.aggregate(F.transform("cl", worst), F.lit(0.0), lambda acc, x: acc + x)
    db = F.when(F.size("cl") >= 2, total / F.size("cl"))
    return stats.select(db.cast("double").alias("davies_bouldin_index"), F.col("mean_squared_distance").cast("double"))


def centroids_report(centroids: DataFrame, model: SegmentModel) -> DataFrame:
    """Each stored centroid row twice: standardised as stored, and with the
    amount centre in currency units (centre * stddev + mean)."""
    unscaled = F.col("numerical_value")
    if model.stddev is not None and model.mean is not None:
        unscaled = unscaled * F.lit(float(model.stddev)) + F.lit(float(model.mean))
    weights = F.array_sort("categorical_value").alias("categorical_value")
    keys = ["centroid_id", "feature"]
    return centroids.select(
        F.inline(
            F.array(
                F.struct(F.lit(True).alias("standardized"), *keys, F.col("numerical_value"), weights),
                F.struct(F.lit(False).alias("standardized"), *keys, unscaled.alias("numerical_value"), weights),
            )
        )
    ).orderBy("centroid_id", "feature", F.desc("standardized"))
