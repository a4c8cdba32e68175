"""Connected components of rows that share a bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.session import cut_lineage


def connect(members: DataFrame) -> DataFrame:
    """``id`` and ``label``, the smallest id reachable over shared buckets.

    ``members`` has ``bucket`` and ``id`` (long), one row per id and bucket;
    ids without a bucket do not come out.  Every step takes the smallest
    label of each bucket and then the label of that label, so the number of
    steps grows with the logarithm of the longest chain.  Only sums reach the
    driver, and labels are written to the checkpoint folder after each step.
    """
    members = cut_lineage(members.select("bucket", "id"))
    labels = members.select("id").distinct().withColumn("label", F.col("id"))
    total = None
    while True:
        lowest = members.join(labels, "id").groupBy("bucket").agg(F.min("label").alias("label"))
        near = members.join(lowest, "bucket").groupBy("id").agg(F.min("label").alias("label"))
        far = near.select(F.col("id").alias("label"), F.col("label").alias("next"))
        labels = cut_lineage(near.join(far, "label", "left").select(
            "id", F.least("label", F.coalesce("next", "label")).alias("label")))
        new = labels.agg(F.sum(F.col("label").cast("decimal(20,0)"))).first()[0]
        if new == total:
            return labels
        total = new
