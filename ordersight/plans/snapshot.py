"""Training rows as the shop knew them when it would have contacted a buyer.

The prepared table describes first orders with all that is known today.  A
campaign contacts people some days after their first purchase, when late
deliveries and reviews are still to come; a model trained on those would
learn from facts that it never has when it is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.operators import orders
from ordersight.plans.features import DAYS, FEATURE_COLUMNS, LABEL, order_features
from ordersight.sources.tables import Tables

KNOWN_DAYS = 30
DELIVERED = "order_delivered_customer_date"


def known_first_orders(t: Tables, days: int = DAYS, known_days: int = KNOWN_DAYS) -> DataFrame:
    """The first order of every eligible person who had not ordered again
    ``known_days`` after it, with the label."""
    placed = orders.person_orders(t.shop_orders, t.buyers)
    two = orders.first_two_orders(placed)
    gap = orders.floor_days(F.col("first_purchase"), F.col("second_purchase"))
    known_at = F.col("first_purchase") + F.make_dt_interval(days=F.lit(known_days))
    people = two.where((F.col("first_purchase") < orders.purchase_cutoff(two, days))
                       & (F.col("second_purchase").isNull() | (F.col("second_purchase") > known_at)))
    people = people.select(orders.PERSON, F.col("first_order_id").alias("order_id"), "first_purchase",
                           orders.repeat_label(gap, days).alias(LABEL))
    return people.join(placed.select("order_id", "customer_id"), "order_id")


def point_in_time_features(t: Tables, days: int = DAYS, known_days: int = KNOWN_DAYS) -> DataFrame:
    """One row per person of ``known_first_orders`` with the features of the
    first order, without its status, whose past values are not stored.

    Reviews answered and deliveries made more than ``known_days`` after the
    purchase are unknown.  People with equal features keep their own rows.
    """
    firsts = known_first_orders(t, days, known_days)
    wait = F.make_dt_interval(days=F.lit(known_days))
    # A first order's own purchase time is its person's first purchase.
    delivered = F.when(F.col(DELIVERED) <= F.col(orders.TS) + wait, F.col(DELIVERED))
    answered = t.order_reviews.join(firsts.select("order_id", "first_purchase"), "order_id").where(
        F.col("review_answer_timestamp") <= F.col("first_purchase") + wait)
    then = t.replace(shop_orders=t.shop_orders.withColumn(DELIVERED, delivered),
                     order_reviews=answered.select(*t.order_reviews.columns))
    kept = [c for c in FEATURE_COLUMNS if c not in ("order_status", LABEL)]
    return order_features(then, firsts).select(orders.PERSON, "order_id", "first_purchase", *kept, LABEL)
