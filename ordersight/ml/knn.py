"""k-nearest-neighbour classifier on the exact blocked neighbour join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.ml.neighbors import nearest_neighbours
from ordersight.plans.features import LABEL


def knn_score(reference: DataFrame, feats: DataFrame, params: dict) -> DataFrame:
    """probability = (weighted) share of label-1 votes among the k nearest
    reference rows; 'distance' weights are 1 / distance (an exact match
    votes alone)."""
    k = int(params.get("n_neighbors", 5))
    p = int(params.get("p", 2))
    weights = params.get("weights", "uniform")
    keep = [c for c in ("row_id", LABEL) if c in feats.columns]
    nn = nearest_neighbours(feats, reference, k, "row_id", "features", p=p, exclude_self=False)
    labels = reference.select(F.col("row_id").cast("string").alias("r_id"),
                              F.col(LABEL).alias("__y"))
    votes = nn.join(labels, "r_id", "inner")
    if weights == "distance":
        exact = F.col("dist") == 0
        agg = votes.groupBy("q_id").agg(
            F.count_if(exact).alias("__z"), F.sum(F.when(exact, F.col("__y"))).alias("__zy"),
            (F.sum(F.when(~exact, F.col("__y") / F.col("dist")))
             / F.sum(F.when(~exact, 1.0 / F.col("dist")))).alias("__p"))
        agg = agg.select("q_id", F.when(F.col("__z") > 0, F.col("__zy") / F.col("__z"))
                         .otherwise(F.col("__p")).alias("probability"))
    else:
        agg = votes.groupBy("q_id").agg(F.avg(F.col("__y").cast("double")).alias("probability"))
    return feats.select(*keep).join(agg.withColumnRenamed("q_id", "row_id"), "row_id", "left") \
        .withColumn("probability", F.coalesce("probability", F.lit(0.0)))
