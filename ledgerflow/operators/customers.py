"""Segments of customers rather than of single purchases."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.kmeans import stage_sparse
from ledgerflow.workspace import stage

ATTEMPTS = 5


def roll_up(clean: DataFrame) -> DataFrame:
    """Per customer: transactions, average amount and the share of each category, in category order.

    Rows are first counted per customer and category, so that a customer with
    a large part of all rows is small before the second grouping.
    """
    pairs = clean.groupBy("customer_id", "item_category").agg(F.count("*").alias("n"), F.sum("amount").alias("amount"))
    found = pairs.groupBy("customer_id").agg(
        F.sum("n").alias("transactions"), F.sum("amount").alias("amount"), F.array_sort(F.collect_list(F.struct("item_category", "n"))).alias("counts")
    )
    share = lambda c: F.struct(c["item_category"].alias("category"), (c["n"] / F.col("transactions")).alias("share"))
    average = F.col("amount").cast("double") / F.col("transactions")
    return found.select("customer_id", "transactions", average.alias("average_amount"), F.transform("counts", share).alias("category_shares"))


def segment_customers(clean: DataFrame, work_dir: str, k: int) -> DataFrame:
    """Cluster the customers into ``k`` segments, each customer counting once.

    A customer is described by the average amount, standardised over all
    customers, and by the category shares.  The centroids and the statistics
    are stored below ``work_dir``.  Raises ``ValueError`` with fewer than ``k``
    distinct descriptions.
    """
    spark = clean.sparkSession
    rolled = stage(roll_up(clean), f"{work_dir}/customers")
    stats = rolled.agg(F.avg("average_amount").alias("mean"), F.stddev_samp("average_amount").alias("stddev")).first()
    categories = sorted(r[0] for r in rolled.select(F.explode("category_shares.category")).distinct().collect())
    z = (F.col("average_amount") - stats["mean"]) / stats["stddev"] if stats["stddev"] else F.lit(0.0)
    # A customer's vector holds its own categories only.
    known = spark.createDataFrame([(c, i) for i, c in enumerate(categories, 1)], "category string, place int")
    parts = rolled.select("customer_id", F.inline("category_shares")).join(known, "category")
    parts = parts.groupBy(F.col("customer_id").alias("of")).agg(F.array_sort(F.collect_list(F.struct("place", "share"))).alias("parts"))
    described = rolled.withColumn("z", z).join(parts, F.col("customer_id").eqNullSafe(F.col("of")), "left")
    described = described.select(
        *rolled.columns,
        F.concat(F.array(F.lit(0)), F.coalesce("parts.place", F.array().cast("array<int>"))).alias("places"),
        F.concat(F.array("z"), F.coalesce("parts.share", F.array().cast("array<double>"))).alias("values"),
    )
    data = stage_sparse(described, "places", "values", len(categories) + 1, f"{work_dir}/features")
    if data.select("average_amount", "category_shares").distinct().limit(k).count() < k:
        raise ValueError(f"too few distinct customers for {k} segments")
    model = _fit(data, k)
    centroids = [(i + 1, float(c[0]), [(name, float(v)) for name, v in zip(categories, c[1:])]) for i, c in enumerate(model.clusterCenters())]
    kinds = "cluster_id long, average_amount double, category_shares array<struct<category:string,share:double>>"
    stage(spark.createDataFrame(centroids, kinds), f"{work_dir}/model/centroids")
    stage(spark.createDataFrame([tuple(stats)], "mean double, stddev double"), f"{work_dir}/model/statistics")
    found = model.setPredictionCol("nearest").transform(data)
    return found.select(*rolled.columns, (F.col("nearest") + 1).cast("long").alias("cluster_id"))


def _fit(data: DataFrame, k: int) -> KMeansModel:
    for seed in range(1, ATTEMPTS + 1):
        model = KMeans(k=k, seed=seed, maxIter=200, tol=1e-7).fit(data)
        if len(model.clusterCenters()) == k and min(model.summary.clusterSizes) > 0:
            return model
    raise ValueError(f"no fit gave customers to all {k} segments")
