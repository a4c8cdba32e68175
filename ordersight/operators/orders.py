"""Orders, people and their purchase timelines.

A person is the ``customer_unique_id`` of an order's buyers row; each order
carries its own ``customer_id``.  Exact repeated order rows count once.
Per-person values are computed with aggregations or with limits on ranks,
both of which Spark applies before the shuffle too.  Where every order needs
its person's value, the values are written once first: the join then reads
plain shuffles, which adaptive execution splits for a person with very many
orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersight.functions.durations import floor_days
from ordersight.functions.labels import repeat_label
from ordersight.operators.ranking import rank_in_groups
from ordersight.session import cut_lineage

PERSON = "customer_unique_id"
TS = "order_purchase_timestamp"


def distinct_orders(shop_orders: DataFrame) -> DataFrame:
    """One row per order_id; repeated order rows are exact copies."""
    return shop_orders.dropDuplicates(["order_id"])


def person_orders(shop_orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Distinct orders that have a buyers row, with the buyer's person id."""
    orders = distinct_orders(shop_orders.select("order_id", "customer_id", TS))
    people = buyers.select("customer_id", PERSON)
    return orders.join(people, "customer_id", "inner").select(
        "order_id", "customer_id", PERSON, TS)


def buyer_orders(buyers: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """One row per buyer and each of its orders; a buyer without orders
    keeps one row with null order columns."""
    orders = distinct_orders(shop_orders.select("order_id", "customer_id", TS))
    return buyers.select("customer_id", PERSON).join(orders, "customer_id", "left").select(
        "customer_id", PERSON, "order_id", TS)


def orders_per_person(buyer_rows: DataFrame) -> DataFrame:
    """Distinct non-null orders per person (0 for a person with none)."""
    per_buyer = buyer_rows.select(PERSON, "order_id").distinct()
    return per_buyer.groupBy(PERSON).agg(F.count("order_id").alias("n_orders"))


def first_purchase(orders: DataFrame) -> DataFrame:
    """Every order with its person's earliest purchase time attached."""
    firsts = orders.groupBy(PERSON).agg(F.min(TS).alias("first_purchase_timestamp"))
    return orders.join(cut_lineage(firsts), PERSON, "inner")


def multi_order_rows(orders: DataFrame) -> DataFrame:
    """Orders of people with two or more, with their number."""
    counts = orders.groupBy(PERSON).agg(F.count(F.lit(1)).alias("n_orders")).where(F.col("n_orders") > 1)
    return orders.join(cut_lineage(counts), PERSON, "inner")


def order_timeline(orders: DataFrame) -> DataFrame:
    """Each order's 1-based rank among its person's orders by purchase time,
    then order_id; ranks have no gaps or ties."""
    ranked = rank_in_groups(orders.select(PERSON, "order_id", TS), [PERSON],
                            [TS, "order_id"], rank_col="order_rank")
    return ranked.select(PERSON, "order_id", TS, F.col("order_rank").cast("int").alias("order_rank"))


def first_two_orders(orders: DataFrame) -> DataFrame:
    """Per person: the first and second orders by (purchase time, order_id).

    Orders are ranked per person and only the first two pass.  Spark applies
    that limit before the shuffle too, so each task sends at most two rows of
    a person, however many orders the person has.  Second columns are null
    with a single order.
    """
    ranked = orders.select(PERSON, TS, "order_id").withColumn(
        "__rank", F.row_number().over(Window.partitionBy(PERSON).orderBy(TS, "order_id")))
    first, second = F.col("__rank") == 1, F.col("__rank") == 2
    return ranked.where(F.col("__rank") <= 2).groupBy(PERSON).agg(
        F.max(F.when(first, F.col(TS))).alias("first_purchase"),
        F.max(F.when(first, F.col("order_id"))).alias("first_order_id"),
        F.max(F.when(second, F.col(TS))).alias("second_purchase"),
        F.max(F.when(second, F.col("order_id"))).alias("second_order_id"),
    )


def purchase_cutoff(first_purchases: DataFrame, days: int):
    """The latest first purchase over all people minus ``days`` (24-hour
    days), as a scalar-subquery column evaluated once by Spark."""
    return first_purchases.select(
        F.max("first_purchase") - F.make_dt_interval(days=F.lit(days))).scalar()


def repeat_labels(orders: DataFrame, days: int = 183) -> DataFrame:
    """Per person with an order: first and second purchase, whole-day gap,
    eligibility (first purchase strictly before the cutoff) and the label."""
    two = first_two_orders(orders)
    gap = floor_days(F.col("first_purchase"), F.col("second_purchase"))
    cutoff = purchase_cutoff(two, days)
    return two.select(
        PERSON, "first_purchase", "second_purchase",
        gap.alias("gap_days"),
        (F.col("first_purchase") < cutoff).alias("eligible"),
        repeat_label(gap, days).alias("repeat_customer"),
    )


def eligible_first_purchases(orders: DataFrame, days: int = 183) -> DataFrame:
    """People whose first purchase is strictly before the cutoff."""
    firsts = orders.groupBy(PERSON).agg(F.min(TS).alias("first_purchase"))
    cutoff = purchase_cutoff(firsts, days)
    return firsts.where(F.col("first_purchase") < cutoff)


def first_orders(orders: DataFrame) -> DataFrame:
    """Orders placed at their person's earliest purchase instant (ties kept)."""
    ranked = orders.where(F.col(PERSON).isNotNull()).withColumn(
        "__rank", F.rank().over(Window.partitionBy(PERSON).orderBy(TS)))
    return ranked.where(F.col("__rank") == 1).drop("__rank")


def second_order_gap(orders: DataFrame) -> DataFrame:
    """Whole days from first to second order, for people with two or more."""
    two = first_two_orders(orders).where(F.col("second_purchase").isNotNull())
    return two.select(
        PERSON,
        F.col("first_purchase").alias("first_order_time"),
        F.col("second_purchase").alias("second_order_time"),
        floor_days(F.col("first_purchase"), F.col("second_purchase")).alias("gap_days"),
    )
