"""k-means clustering of documents on raw term-count vectors."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def kmeans_clusters(vectors: DataFrame, k: int = 20, max_iter: int = 20, seed: int = 42, features: str = "counts"):
    """``(model, vectors + cluster)``: fits k-means and assigns every row to its
    nearest centre (the lower cluster number on ties)."""
    km = KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol=features, predictionCol="cluster")
    model = km.fit(vectors)
    return model, model.transform(vectors).withColumn("cluster", F.col("cluster").cast("int"))


def cluster_cost(model, assigned: DataFrame, features: str = "counts") -> DataFrame:
    """``(cost)``: the sum of squared distances to the nearest final centre.

    Multiplied out, ``|x - c|^2`` needs only the entries of ``x`` that are not
    zero, summed up for each cluster and term, and the length of ``c``.
    """
    spark = assigned.sparkSession
    rows = [(i, c.tolist(), float(c @ c)) for i, c in enumerate(model.clusterCenters())]
    centres = F.broadcast(spark.createDataFrame(rows, "cluster int, centre array<double>, length double"))
    x = F.unwrap_udt(features)
    places = F.coalesce(x["indices"], F.sequence(F.lit(0), F.size(x["values"]) - 1))
    entries = assigned.select("cluster", F.inline(F.arrays_zip(places.alias("term"), x["values"].alias("value"))))
    sums = entries.groupBy("cluster", "term").agg(F.sum("value").alias("total"), F.sum(F.col("value") ** 2).alias("squares"))
    near = sums.join(centres, "cluster").select((F.col("squares") - 2 * F.col("total") * F.get("centre", F.col("term"))).alias("part"))
    far = cluster_sizes(assigned).join(centres, "cluster").select((F.col("n") * F.col("length")).alias("part"))
    return near.union(far).agg(F.coalesce(F.sum("part"), F.lit(0.0)).alias("cost"))


def cluster_sizes(assigned: DataFrame) -> DataFrame:
    return assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"))
