"""Per-order roll-ups of payments and reviews.

Both tables may hold exact repeated rows.  Rows are hash-partitioned by
order_id once; the de-duplication on (order_id, key) and the per-order
aggregation then run without a second shuffle, and the result stays
partitioned by order_id for the joins that follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.operators.items import money_sum


def distinct_payments(payments: DataFrame) -> DataFrame:
    return payments.repartition("order_id").dropDuplicates(["order_id", "payment_sequential"])


def distinct_reviews(reviews: DataFrame) -> DataFrame:
    return reviews.repartition("order_id").dropDuplicates(["order_id", "review_id"])


def payment_rollup(payments: DataFrame) -> DataFrame:
    """Highest sequence, highest instalments, total value and the type of
    the lowest-sequence payment, per order."""
    return distinct_payments(payments).groupBy("order_id").agg(
        F.max("payment_sequential").alias("payment_sequential"),
        F.max("payment_installments").alias("payment_installments"),
        money_sum("payment_value").alias("payment_value"),
        F.min_by("payment_type", "payment_sequential").alias("payment_type"),
    )


def review_rollup(reviews: DataFrame) -> DataFrame:
    """Smallest review_id and mean review score per order."""
    return distinct_reviews(reviews).groupBy("order_id").agg(
        F.min("review_id").alias("review_id"),
        F.avg("review_score").cast("double").alias("review_score"),
    )


def review_text(reviews: DataFrame, null_text: str | None = None) -> DataFrame:
    """All messages of an order joined by single spaces, ordered by review_id.

    Messages are kept verbatim.  Null messages are skipped, or contribute
    ``null_text`` when it is given.
    """
    msg = F.col("review_comment_message")
    if null_text is not None:
        msg = F.coalesce(msg, F.lit(null_text))
    rows = distinct_reviews(reviews).select("order_id", "review_id", msg.alias("__msg"))
    return rows.groupBy("order_id").agg(
        F.expr("listagg(__msg, ' ') WITHIN GROUP (ORDER BY review_id)").alias("review_text"))
