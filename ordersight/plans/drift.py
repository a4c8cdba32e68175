"""How far the features of new first orders have moved from earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.operators import orders
from ordersight.operators.ranking import rank_in_groups
from ordersight.plans.features import CATEGORICAL, DAYS, NUMERIC, order_features
from ordersight.session import cut_lineage
from ordersight.sources.tables import Tables

MONTH = "month_start"


def _value_counts(rows: DataFrame, numeric, text) -> DataFrame:
    """Rows per month, feature and value; missing values have neither a
    ``number`` nor a ``word``."""
    none = F.lit(None)
    number = lambda c: F.when(~F.isnan(F.col(c).cast("double")), F.round(F.col(c).cast("double"), 6) + 0.0)
    pairs = [F.struct(F.lit(c).alias("feature"), number(c).alias("number"), none.cast("string").alias("word"))
             for c in numeric]
    pairs += [F.struct(F.lit(c).alias("feature"), none.cast("double").alias("number"), F.col(c).alias("word"))
              for c in text]
    return rows.select(MONTH, F.explode(F.array(*pairs)).alias("pair")).groupBy(MONTH, "pair").agg(
        F.count(F.lit(1)).alias("n")).select(MONTH, "pair.*", "n")


def feature_distances(rows: DataFrame, numeric, text) -> DataFrame:
    """Compare the rows of each month with the base rows, whose ``month_start``
    is null, feature by feature.

    Returns ``month_start``, ``feature``, ``new_rows``, the missing shares
    ``base_missing`` and ``new_missing``, and ``distance``: for numbers the
    largest gap between both cumulative distributions, for text half the sum
    of all differences in share.  It is null where either side has no value.

    Both gaps show at values that the month itself has: a cumulative share
    changes only there, so the largest gap lies at such a value or just below
    it, and shares that grew make up for those that fell.  So every value
    count is read once for all months.
    """
    counts = cut_lineage(_value_counts(rows, numeric, text))
    is_base, filled = F.col(MONTH).isNull(), F.col("number").isNotNull() | F.col("word").isNotNull()
    sizes = counts.groupBy(MONTH, "feature").agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(filled, F.col("n"))), F.lit(0)).alias("known"))
    base = sizes.where(is_base).select("feature", F.col("rows").alias("base_rows"), F.col("known").alias("base_known"))
    # One row per month and feature.
    sizes = cut_lineage(sizes.where(~is_base).join(F.broadcast(base), "feature", "left"))

    known = counts.where(filled)
    values = known.groupBy("feature", "number", "word").agg(
        F.sum(F.when(is_base, F.col("n")).otherwise(0)).alias("base_n"))
    new = known.where(~is_base).join(F.broadcast(sizes.select(MONTH, "feature", "known", "base_known")),
                                     [MONTH, "feature"])

    below = rank_in_groups(values.where(F.col("number").isNotNull()).drop("word"), ["feature"], ["number"],
                           running={"base_below": F.col("base_n")}).drop("rank")
    numbers = rank_in_groups(new.where(F.col("number").isNotNull()).drop("word").join(below, ["feature", "number"]),
                             [MONTH, "feature"], ["number"], running={"new_below": F.col("n")})
    gap = lambda b, n: F.abs(b / F.col("base_known") - n / F.col("known"))
    gaps = F.greatest(gap(F.col("base_below"), F.col("new_below")),
                      gap(F.col("base_below") + F.col("base_n"), F.col("new_below") + F.col("n")))
    some = F.col("base_known") > 0
    numbers = numbers.where(some).groupBy(MONTH, "feature").agg(F.max(gaps).alias("distance"))
    more = F.greatest(F.col("n") / F.col("known") - F.col("base_n") / F.col("base_known"), F.lit(0.0))
    words = new.where(F.col("word").isNotNull() & some).drop("number").join(
        values.drop("number"), ["feature", "word"]).groupBy(MONTH, "feature").agg(F.sum(more).alias("distance"))

    missing = lambda known, rows: 1 - F.col(known) / F.col(rows)
    return sizes.join(numbers.unionByName(words), [MONTH, "feature"], "left").select(
        MONTH, "feature", F.col("rows").alias("new_rows"), missing("base_known", "base_rows").alias("base_missing"),
        missing("known", "rows").alias("new_missing"),
        F.when(F.col("distance") > 1, 1.0).otherwise(F.col("distance")).alias("distance"))


def feature_drift(t: Tables, days: int = DAYS) -> DataFrame:
    """Distances per month between the first orders of people too recent to
    be labelled and those that models are trained on."""
    placed = orders.person_orders(t.shop_orders, t.buyers)
    people = orders.repeat_labels(placed, days).select(
        orders.PERSON, "first_purchase",
        F.when(~F.col("eligible"), F.trunc(F.col("first_purchase").cast("date"), "month")).alias(MONTH))
    firsts = placed.join(people, orders.PERSON).where(F.col(orders.TS) == F.col("first_purchase"))
    return feature_distances(order_features(t, firsts.select("order_id", "customer_id", MONTH)), NUMERIC, CATEGORICAL)
