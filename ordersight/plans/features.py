"""The labelled first-order feature table.

One row per first order of an eligible person: 27 features and the label
``repeat_customer`` (1 when the person's second distinct order came fewer
than ``days`` whole days after the first).  The plan labels people on narrow
keys first (order id, person, time), keeps only eligible first orders, and
only then joins the wide per-order facts, so the wide joins carry the
smallest row set.  Joins on order_id share one hash partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.functions.calendar import calendar_columns
from ordersight.functions.durations import floor_days
from ordersight.functions.geodesic import geodesic_km
from ordersight.operators import geo, items, orders, rollups
from ordersight.sources.tables import Tables

DAYS = 183
KEEP_CATEGORIES = 20

# Output columns of the prepared table, in order.
FEATURE_COLUMNS = [
    "customer_city", "customer_state", "seller_city", "seller_state",
    "customer_lat", "customer_lng", "seller_lat", "seller_lng", "customer_seller_dist",
    "review_score", "purchase_to_est_delivery", "est_delivery_to_actual",
    "purchase_to_actual", "payment_sequential", "payment_installments", "payment_value",
    "payment_type", "total_price", "total_freight_value", "product_category_name",
    "item_quantity", "year", "month", "day", "day_of_week", "is_weekend",
    "order_status", "repeat_customer",
]
LABEL = "repeat_customer"
CATEGORICAL = ["customer_city", "customer_state", "seller_city", "seller_state",
               "payment_type", "product_category_name", "order_status"]
NUMERIC = [c for c in FEATURE_COLUMNS if c not in CATEGORICAL and c != LABEL]

ORDER_COLS = ["order_id", "customer_id", "order_status", "order_purchase_timestamp",
              "order_estimated_delivery_date", "order_delivered_customer_date"]


def line_facts(t: Tables, keep: int | None = KEEP_CATEGORIES) -> DataFrame:
    """Per order with lines: totals, quantity and the priciest line's
    product, seller, collapsed category and seller location.  Without
    ``keep`` all categories stay."""
    lines = items.enriched_order_lines(t.order_lines, t.products, t.category_names, t.merchants)
    if keep is not None:
        lines = items.collapse_categories(lines, keep)
    per_order = t.order_lines.groupBy("order_id").agg(
        items.money_sum("price").alias("total_price"),
        items.money_sum("freight_value").alias("total_freight_value"),
        F.count(F.lit(1)).alias("item_quantity"))
    return per_order.join(items.priciest_line(lines), "order_id", "left")


def order_facts(t: Tables, keep: int = KEEP_CATEGORIES) -> DataFrame:
    """Each distinct order with its review, payment and line roll-ups."""
    base = orders.distinct_orders(t.shop_orders.select(*ORDER_COLS))
    reviews = rollups.review_rollup(t.order_reviews)
    payments = rollups.payment_rollup(t.order_payments)
    lines = line_facts(t, keep)
    out = base.join(reviews, "order_id", "left").join(payments, "order_id", "left") \
        .join(lines, "order_id", "left")
    return out.select(
        *ORDER_COLS, "review_id", "review_score", "payment_sequential",
        "payment_installments", "payment_value", "payment_type", "total_price",
        "total_freight_value", "item_quantity", "product_id", "seller_id",
        "product_category_name")


def first_orders_with_labels(t: Tables, days: int = DAYS) -> DataFrame:
    """Every person's first order (each of them, if tied) with the person,
    the time, whether the person is ``eligible`` and the label."""
    po = orders.person_orders(t.shop_orders, t.buyers)
    labels = orders.repeat_labels(po, days).select(orders.PERSON, "first_purchase", "eligible", LABEL)
    return orders.first_orders(po).drop(orders.TS).join(labels, orders.PERSON)


def labelled_first_orders(t: Tables, days: int = DAYS) -> DataFrame:
    """(order_id, customer_id, repeat_customer) for every first order of an
    eligible person; tied first orders each give a row."""
    return first_orders_with_labels(t, days).where("eligible").select("order_id", "customer_id", LABEL)


def order_features(t: Tables, firsts: DataFrame, keep: int | None = KEEP_CATEGORIES) -> DataFrame:
    """``firsts``, which names orders by ``order_id`` and ``customer_id``,
    with the 27 features of each order."""
    base = orders.distinct_orders(t.shop_orders.select(*ORDER_COLS)).drop("customer_id")
    rows = firsts.join(base, "order_id", "inner")
    rows = rows.join(rollups.review_rollup(t.order_reviews), "order_id", "left")
    rows = rows.join(rollups.payment_rollup(t.order_payments), "order_id", "left")
    rows = rows.join(line_facts(t, keep), "order_id", "left")

    centroids = geo.zip_centroids(t.zip_points)
    buyers = geo.geocode(t.buyers.select("customer_id", "customer_zip_code_prefix",
                                         "customer_city", "customer_state"),
                         centroids, "customer_zip_code_prefix", "customer_lat", "customer_lng")
    rows = rows.join(buyers, "customer_id", "left")
    rows = geo.geocode(rows, centroids, "seller_zip_code_prefix", "seller_lat", "seller_lng")
    rows = geodesic_km(rows, "customer_lat", "customer_lng", "seller_lat", "seller_lng",
                       "customer_seller_dist")

    ts = F.col("order_purchase_timestamp")
    est = F.col("order_estimated_delivery_date")
    done = F.col("order_delivered_customer_date")
    derived = {
        "purchase_to_est_delivery": floor_days(ts, est),
        "est_delivery_to_actual": floor_days(est, done),
        "purchase_to_actual": floor_days(ts, done),
        **calendar_columns(ts),
    }
    rows = rows.withColumns(derived)
    return rows.select(*firsts.columns, *[c for c in FEATURE_COLUMNS if c != LABEL])


def first_order_rows(t: Tables, days: int = DAYS, keep: int = KEEP_CATEGORIES) -> DataFrame:
    """The 28 columns for every eligible first order, plus ``order_id``,
    before rows equal in all 28 columns are merged."""
    return order_features(t, labelled_first_orders(t, days), keep).select("order_id", *FEATURE_COLUMNS)


def first_order_features_with_ids(t: Tables, days: int = DAYS,
                                  keep: int = KEEP_CATEGORIES) -> DataFrame:
    """The prepared table plus ``row_id``: rows equal in all 28 columns are
    kept once (nulls compare equal) and identified by the smallest order_id
    among the first orders that produced them."""
    rows = first_order_rows(t, days, keep)
    return rows.groupBy(*FEATURE_COLUMNS).agg(F.min("order_id").alias("row_id")).select(
        "row_id", *FEATURE_COLUMNS)


def first_order_features(t: Tables, days: int = DAYS, keep: int = KEEP_CATEGORIES) -> DataFrame:
    """The prepared 28-column table."""
    return first_order_features_with_ids(t, days, keep).select(*FEATURE_COLUMNS)
