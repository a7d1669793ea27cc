"""Rebuilding a damaged segmented table whose model is lost.

The surviving rows still show what the model did: the centroids are recovered
as the means of the rows of each cluster.  Clean rows then take the cluster
that their surviving copies have, and only the others are scored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow import feed
from ledgerflow.operators import kmeans
from ledgerflow.operators import model as mdl
from ledgerflow.operators.model import Centroid, SegmentModel

AMOUNT, CATEGORY = feed.NUMERIC_FEATURE, feed.CATEGORY_FEATURE


def usable() -> Column:
    """Whether a row has both features."""
    return F.coalesce((F.col(AMOUNT) > 0) & F.col(CATEGORY).isNotNull(), F.lit(False))


def recover_model(segments: DataFrame) -> SegmentModel:
    """The model whose centroids are the means of the usable rows of each ``cluster_id``; it has none without such rows."""
    rows = segments.where(usable() & F.col("cluster_id").isNotNull())
    info = [tuple(r) for r in kmeans.feature_info(rows).collect()]
    mean, stddev = next((r[3], r[5]) for r in info if r[0] == AMOUNT)
    # As many rows as the model has weights.
    sums = rows.groupBy("cluster_id", CATEGORY).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(AMOUNT).cast("double")).alias("total")).collect()
    centroids = []
    for cluster in sorted({r["cluster_id"] for r in sums}):
        own = [r for r in sums if r["cluster_id"] == cluster]
        n = sum(r["n"] for r in own)
        center = (sum(r["total"] for r in own) / n - mean) / stddev if stddev else 0.0
        centroids.append(Centroid(cluster, center, {r[CATEGORY]: r["n"] / n for r in own}))
    return SegmentModel(centroids, mean, stddev, sorted({r[CATEGORY] for r in sums}), info)


def rebuild_segments(clean: DataFrame, segments: DataFrame, model: SegmentModel) -> DataFrame:
    """Every row of ``clean`` with ``cluster_id`` and ``cluster_source``.

    ``kept``: rows of ``segments`` with the same transaction, amount and category
    have this cluster, most of them if they differ and the lowest of equally
    frequent ones.  ``scored``: the nearest centroid.  ``unscorable``: NULL, as a
    feature is missing or the model has no centroids.
    """
    same = [feed.KEY, AMOUNT, CATEGORY]
    votes = segments.where("cluster_id is not null").groupBy(*same, "cluster_id").agg(F.count(F.lit(1)).alias("n"))
    # One row for each, so that the join adds no rows and a repeated transaction stays cheap.
    known = votes.groupBy(*[F.col(c).alias(f"of_{c}") for c in same]).agg(F.max_by("cluster_id", F.struct("n", F.negative("cluster_id"))).alias("known"))
    matches = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in same]
    near = F.when(usable(), mdl.nearest(model, F.col(AMOUNT), F.col(CATEGORY))["centroid_id"]) if model.k else F.lit(None).cast("long")
    found = clean.select(*feed.CLEAN_NAMES, near.alias("near")).join(known, matches, "left")
    source = F.when(F.col("known").isNotNull(), "kept").when(F.col("near").isNotNull(), "scored").otherwise("unscorable")
    return found.select(*feed.CLEAN_NAMES, F.coalesce("known", "near").alias("cluster_id"), source.alias("cluster_source"))
