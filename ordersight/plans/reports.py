"""Segment reports over the prepared table: counts, shares, breakdowns,
cohorts and top-k lists.  Each is one grouped aggregation; shares within a
segment use a window over the already-aggregated (small) result."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersight.functions.calendar import month_start
from ordersight.functions.labels import as_percent, quantity_bucket, round_even
from ordersight.operators.ranking import rank_in_groups
from ordersight.plans.features import LABEL


def value_counts(df: DataFrame, col: str, share_of_non_null: bool = True) -> DataFrame:
    """Rows per non-null value of ``col`` and their share."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
    total = counts.select(F.sum("rows")).scalar()
    return counts.withColumn("share", F.col("rows") / total)


def state_counts(df: DataFrame) -> DataFrame:
    """Rows per customer state and per seller state (exact text)."""
    c = df.where(F.col("customer_state").isNotNull()).groupBy(
        F.col("customer_state").alias("state")).agg(F.count(F.lit(1)).alias("rows"))
    s = df.where(F.col("seller_state").isNotNull()).groupBy(
        F.col("seller_state").alias("state")).agg(F.count(F.lit(1)).alias("rows"))
    return c.select(F.lit("customer").alias("role"), "state", "rows").unionByName(
        s.select(F.lit("seller").alias("role"), "state", "rows"))


def breakdown(df: DataFrame, segment: str, means: dict[str, str], round_means: bool = True,
              segment_expr=None) -> DataFrame:
    """Per segment value and label: rows, percent of the segment (2 places,
    half to even) and the means of the given columns over non-null values."""
    seg = segment_expr if segment_expr is not None else F.col(segment)
    base = df.withColumn(segment, seg).where(F.col(segment).isNotNull())
    # Means are averaged as exact decimals so rounding ties do not depend
    # on the order in which partitions are summed.
    aggs = [F.count(F.lit(1)).alias("rows")] + [
        F.avg(F.col(src).cast("decimal(38,10)")).alias(out) for out, src in means.items()]
    g = base.groupBy(segment, LABEL).agg(*aggs)
    g = g.withColumn("percent", as_percent(F.col("rows"), F.sum("rows").over(
        Window.partitionBy(segment))))
    cols = [segment, LABEL, "rows", "percent"]
    for out in means:
        cols.append((round_even(F.col(out)) if round_means else F.col(out)).cast("double").alias(out))
    return g.select(*cols)


def payment_breakdown(df: DataFrame) -> DataFrame:
    return breakdown(df, "payment_type", {"mean_payment_value": "payment_value",
                                          "mean_installments": "payment_installments",
                                          "mean_sequential": "payment_sequential"})


def status_breakdown(df: DataFrame) -> DataFrame:
    return breakdown(df, "order_status", {"mean_distance": "customer_seller_dist",
                                          "mean_review_score": "review_score"})


def category_breakdown(df: DataFrame) -> DataFrame:
    return breakdown(df, "product_category_name", {"mean_review_score": "review_score"})


def quantity_breakdown(df: DataFrame) -> DataFrame:
    return breakdown(df, "quantity_bucket", {},
                     segment_expr=quantity_bucket(F.col("item_quantity")))


def top_categories_by_label(df: DataFrame, k: int = 5) -> DataFrame:
    """Per label, the ``k`` categories with the highest rounded percent."""
    cb = category_breakdown(df)
    w = Window.partitionBy(LABEL).orderBy(F.desc("percent"), F.asc("product_category_name"))
    ranked = cb.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(LABEL, F.col("rank").cast("int"), "product_category_name", "rows",
                         "percent", "mean_review_score")


def category_frequency(df: DataFrame) -> DataFrame:
    """Categories by rows, rank 1 = most (ties by name)."""
    counts = df.where(F.col("product_category_name").isNotNull()).groupBy(
        "product_category_name").agg(F.count(F.lit(1)).alias("rows"))
    ranked = rank_in_groups(counts.withColumn("__neg", -F.col("rows")), [],
                            ["__neg", "product_category_name"])
    return ranked.select("product_category_name", "rows", F.col("rank").cast("int").alias("rank"))


def category_pivot(df: DataFrame) -> DataFrame:
    """Category by label counts, wide, with the category's frequency rank."""
    wide = (df.where(F.col("product_category_name").isNotNull())
            .groupBy("product_category_name").pivot(LABEL, [0, 1]).count())
    freq = category_frequency(df)
    out = wide.join(freq, "product_category_name", "inner")
    return out.select("product_category_name", F.col("0").cast("bigint").alias("label_0"),
                      F.col("1").cast("bigint").alias("label_1"), F.col("rows").alias("total"),
                      "rank")


def monthly_cohorts(df: DataFrame) -> DataFrame:
    """First orders and repeat customers per month of first order (rows)."""
    return df.groupBy(month_start(F.col("year"), F.col("month")).alias("month_start")).agg(
        F.count(F.lit(1)).alias("first_orders"),
        F.sum(LABEL).cast("bigint").alias("repeat_customers"))


def delivery_by_label(df: DataFrame) -> DataFrame:
    return df.groupBy(LABEL).agg(
        F.avg("purchase_to_est_delivery").alias("mean_purchase_to_est_delivery"),
        F.avg("est_delivery_to_actual").alias("mean_est_delivery_to_actual"),
        F.avg("purchase_to_actual").alias("mean_purchase_to_actual"),
        F.avg("customer_seller_dist").alias("mean_customer_seller_dist"))


def top_rows(df: DataFrame, by: str, k: int, cols: Sequence[str]) -> DataFrame:
    """Rows whose ``by`` is among the ``k`` largest non-null values, ties with
    the k-th value included.  The k-th value comes from a top-k (at most k
    rows reach the driver-side merge); the rows are then a filter."""
    kth = (df.where(F.col(by).isNotNull()).select(by).orderBy(F.desc(by)).limit(k)
           .select(F.min(by)).scalar())
    return df.where(F.col(by) >= kth).select(*cols)


def rule_metrics(df: DataFrame, threshold: float = 4.5) -> DataFrame:
    """Confusion counts and metrics of the stand-in rule 'review_score >= 4.5'."""
    from ordersight.ml.metrics import confusion_metrics
    pred = F.when(F.col("review_score").isNotNull() & (F.col("review_score") >= threshold),
                  F.lit(1)).otherwise(F.lit(0))
    return confusion_metrics(df.select(F.col(LABEL).alias("label"), pred.alias("prediction")))


def score_auc(df: DataFrame, score: str = "review_score") -> DataFrame:
    """Exact ROC AUC of ``score`` against the label, ties counted half."""
    from ordersight.ml.metrics import exact_auc
    rows = df.where(F.col(score).isNotNull()).select(
        F.col(LABEL).alias("label"), F.col(score).cast("double").alias("score"))
    return exact_auc(rows)
