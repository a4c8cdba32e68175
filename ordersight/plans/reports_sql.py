"""Reference SQL (DuckDB dialect) for the profiles and reports over the
prepared table.  ``fof`` is the prepared table (with row_id) and
``first_rows`` the rows before de-duplication; both come from
``features_sql.over_features``."""

from __future__ import annotations

from ordersight.plans.features_sql import BUYER_ORDERS_SQL, FEATURE_COLUMNS_SQL, over_features, \
    with_ctes

NUMERIC = ["customer_lat", "customer_lng", "seller_lat", "seller_lng", "customer_seller_dist",
           "review_score", "purchase_to_est_delivery", "est_delivery_to_actual",
           "purchase_to_actual", "payment_sequential", "payment_installments", "payment_value",
           "total_price", "total_freight_value", "item_quantity", "year", "month", "day",
           "day_of_week", "is_weekend", "repeat_customer"]
ALL_COLUMNS = [c.strip() for c in FEATURE_COLUMNS_SQL.split(",")]


def _counts(col: str) -> str:
    return over_features(f"""SELECT {col}, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share
        FROM fof WHERE {col} IS NOT NULL GROUP BY 1""")


LABEL_COUNTS_SQL = _counts("repeat_customer")
PAYMENT_TYPE_COUNTS_SQL = _counts("payment_type")
STATUS_COUNTS_SQL = _counts("order_status")
WEEKDAY_COUNTS_SQL = _counts("day_of_week")

STATE_COUNTS_SQL = over_features("""SELECT 'customer' AS role, customer_state AS state, count(*) AS rows
    FROM fof WHERE customer_state IS NOT NULL GROUP BY 2
    UNION ALL SELECT 'seller', seller_state, count(*) FROM fof WHERE seller_state IS NOT NULL GROUP BY 2""")

DUPLICATE_FEATURE_REPORT_SQL = over_features(f"""SELECT sum(n)::BIGINT AS rows_before,
    count(*) AS distinct_rows, (sum(n) - count(*))::BIGINT AS surplus_rows,
    count(*) FILTER (WHERE n > 1) AS duplicate_groups,
    coalesce(sum(n) FILTER (WHERE n > 1), 0)::BIGINT AS rows_in_duplicate_groups
    FROM (SELECT count(*) AS n FROM first_rows GROUP BY {FEATURE_COLUMNS_SQL})""")

NULL_PROFILE_SQL = over_features(" UNION ALL ".join(
    f"""SELECT '{c}' AS "column", count(*) FILTER (WHERE {c} IS NULL) AS nulls,
        round_even(100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*), 2) AS null_percent,
        count(*) FILTER (WHERE {c} IS NULL) > 0 AS has_nulls FROM fof""" for c in ALL_COLUMNS))

MISSING_PATTERNS_SQL = over_features("""SELECT null_columns, len(null_columns) AS n_null,
    count(*) AS rows, count(*) / sum(count(*)) OVER () AS share
    FROM (SELECT list_filter([{items}], lambda x: x IS NOT NULL) AS null_columns FROM fof) GROUP BY 1""".format(
    items=", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in ALL_COLUMNS)))

_LONG = "SELECT unnest([{s}]) AS p FROM fof".format(
    s=", ".join(f"{{'column': '{c}', 'value': CAST({c} AS DOUBLE)}}" for c in NUMERIC))
_NAMES = " UNION ALL ".join(f"SELECT '{c}' AS \"column\"" for c in NUMERIC)

COLUMN_PROFILE_SQL = over_features(f"""SELECT p.column AS "column", count(p.value) AS count,
    count(*) FILTER (WHERE p.value IS NULL) AS nulls, avg(p.value) AS mean, min(p.value) AS min,
    quantile_cont(p.value, 0.25) AS q1, quantile_cont(p.value, 0.5) AS median,
    quantile_cont(p.value, 0.75) AS q3, max(p.value) AS max FROM ({_LONG}) GROUP BY 1""")

BOX_STATS_SQL = over_features(f"""SELECT n."column", q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
    s.lower_whisker, s.upper_whisker, coalesce(s.low_outliers, 0) AS low_outliers,
    coalesce(s.high_outliers, 0) AS high_outliers
    FROM ({_NAMES}) n
    LEFT JOIN (SELECT p.column AS "column", quantile_cont(p.value, 0.25) AS q1,
               quantile_cont(p.value, 0.5) AS median, quantile_cont(p.value, 0.75) AS q3
               FROM ({_LONG}) GROUP BY 1) q ON n."column" = q."column"
    LEFT JOIN (SELECT l.p.column AS "column",
               min(l.p.value) FILTER (WHERE l.p.value >= f.q1 - 1.5 * (f.q3 - f.q1)) AS lower_whisker,
               max(l.p.value) FILTER (WHERE l.p.value <= f.q3 + 1.5 * (f.q3 - f.q1)) AS upper_whisker,
               count(*) FILTER (WHERE l.p.value < f.q1 - 1.5 * (f.q3 - f.q1)) AS low_outliers,
               count(*) FILTER (WHERE l.p.value > f.q3 + 1.5 * (f.q3 - f.q1)) AS high_outliers
               FROM ({_LONG}) l JOIN (SELECT p.column AS c, quantile_cont(p.value, 0.25) AS q1,
                   quantile_cont(p.value, 0.75) AS q3 FROM ({_LONG}) GROUP BY 1) f ON l.p.column = f.c
               WHERE l.p.value IS NOT NULL GROUP BY 1) s ON n."column" = s."column\"""")


def _corr_rows() -> str:
    parts = []
    for a in NUMERIC:
        for b in NUMERIC:
            parts.append(f"""SELECT '{a}' AS column_a, '{b}' AS column_b,
                CASE WHEN regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0
                     THEN greatest(-1.0, least(1.0, regr_sxy({b}, {a}) /
                          sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})))) END AS r FROM fof""")
    return " UNION ALL ".join(parts)


CORRELATION_MATRIX_SQL = over_features(f"""SELECT column_a, column_b, r,
    CASE WHEN abs(r) > 0.75 THEN 'S' WHEN abs(r) > 0.5 THEN 'M' WHEN abs(r) > 0.25 THEN 'W'
         ELSE '' END AS strength FROM ({_corr_rows()})""")

FEATURE_HISTOGRAMS_SQL = over_features("""SELECT g."column", g.bin, g.lo + (g.bin - 1) * g.w AS lower,
    g.lo + g.bin * g.w AS upper, coalesce(c.rows, 0) AS rows
    FROM (SELECT r.*, b.bin FROM (SELECT "column", lo, (hi - lo) / 50 AS w FROM (
            SELECT p.column AS "column",
              CASE WHEN min(p.value) = max(p.value) THEN min(p.value) - 0.5 ELSE min(p.value) END AS lo,
              CASE WHEN min(p.value) = max(p.value) THEN max(p.value) + 0.5 ELSE max(p.value) END AS hi
            FROM (SELECT unnest([{'column': 'payment_sequential', 'value': payment_sequential::DOUBLE},
                                 {'column': 'payment_installments', 'value': payment_installments::DOUBLE},
                                 {'column': 'payment_value', 'value': payment_value}]) AS p FROM fof)
            WHERE p.value IS NOT NULL GROUP BY 1)) r, (SELECT range::INTEGER AS bin FROM range(1, 51)) b) g
    LEFT JOIN (SELECT l.column AS "column",
                 least(floor((l.value - r.lo) / r.w) + 1, 50)::INTEGER AS bin, count(*) AS rows
               FROM (SELECT p.column AS "column", p.value FROM (SELECT unnest([
                       {'column': 'payment_sequential', 'value': payment_sequential::DOUBLE},
                       {'column': 'payment_installments', 'value': payment_installments::DOUBLE},
                       {'column': 'payment_value', 'value': payment_value}]) AS p FROM fof)
                     WHERE p.value IS NOT NULL) l
               JOIN (SELECT "column", lo, (hi - lo) / 50 AS w FROM (SELECT p.column AS "column",
                       CASE WHEN min(p.value) = max(p.value) THEN min(p.value) - 0.5 ELSE min(p.value) END AS lo,
                       CASE WHEN min(p.value) = max(p.value) THEN max(p.value) + 0.5 ELSE max(p.value) END AS hi
                     FROM (SELECT unnest([{'column': 'payment_sequential', 'value': payment_sequential::DOUBLE},
                                 {'column': 'payment_installments', 'value': payment_installments::DOUBLE},
                                 {'column': 'payment_value', 'value': payment_value}]) AS p FROM fof)
                     WHERE p.value IS NOT NULL GROUP BY 1)) r ON l."column" = r."column"
               GROUP BY 1, 2) c ON g."column" = c."column" AND g.bin = c.bin""")


def _breakdown(segment_expr: str, segment: str, means: dict[str, str]) -> str:
    # Exact decimals, so that ties do not depend on the order in which rows are added.
    m = "".join(f", round_even(sum({src}::DECIMAL(38, 10)) / count({src}), 2) AS {out}" for out, src in means.items())
    return over_features(f"""SELECT {segment}, repeat_customer, count(*) AS rows,
        round_even(100.0 * count(*) / sum(count(*)) OVER (PARTITION BY {segment}), 2) AS percent{m}
        FROM fof WHERE {segment_expr} IS NOT NULL GROUP BY {segment}, repeat_customer""")


PAYMENT_BREAKDOWN_SQL = _breakdown("payment_type", "payment_type", {
    "mean_payment_value": "payment_value", "mean_installments": "payment_installments",
    "mean_sequential": "payment_sequential"})
STATUS_BREAKDOWN_SQL = _breakdown("order_status", "order_status", {
    "mean_distance": "customer_seller_dist", "mean_review_score": "review_score"})
CATEGORY_BREAKDOWN_SQL = _breakdown("product_category_name", "product_category_name", {
    "mean_review_score": "review_score"})
QUANTITY_BREAKDOWN_SQL = over_features("""SELECT quantity_bucket, repeat_customer, count(*) AS rows,
    round_even(100.0 * count(*) / sum(count(*)) OVER (PARTITION BY quantity_bucket), 2) AS percent
    FROM (SELECT *, CASE WHEN item_quantity > 1 THEN '>1.0' ELSE printf('%.1f', item_quantity::DOUBLE) END
          AS quantity_bucket FROM fof WHERE item_quantity IS NOT NULL) GROUP BY 1, 2""")

TOP_CATEGORIES_BY_LABEL_SQL = over_features("""SELECT repeat_customer, rank::INTEGER AS rank,
    product_category_name, rows, percent, mean_review_score FROM (
      SELECT *, row_number() OVER (PARTITION BY repeat_customer ORDER BY percent DESC,
             product_category_name) AS rank FROM (
        SELECT product_category_name, repeat_customer, count(*) AS rows,
          round_even(100.0 * count(*) / sum(count(*)) OVER (PARTITION BY product_category_name), 2) AS percent,
          round_even(avg(review_score), 2) AS mean_review_score
        FROM fof WHERE product_category_name IS NOT NULL GROUP BY 1, 2)) WHERE rank <= 5""")

CATEGORY_FREQUENCY_SQL = over_features("""SELECT product_category_name, count(*) AS rows,
    row_number() OVER (ORDER BY count(*) DESC, product_category_name)::INTEGER AS rank
    FROM fof WHERE product_category_name IS NOT NULL GROUP BY 1""")

CATEGORY_PIVOT_SQL = over_features("""SELECT product_category_name,
    nullif(count(*) FILTER (WHERE repeat_customer = 0), 0) AS label_0,
    nullif(count(*) FILTER (WHERE repeat_customer = 1), 0) AS label_1,
    count(*) AS total,
    row_number() OVER (ORDER BY count(*) DESC, product_category_name)::INTEGER AS rank
    FROM fof WHERE product_category_name IS NOT NULL GROUP BY 1""")

MONTHLY_COHORTS_SQL = over_features("""SELECT make_date(year, month, 1) AS month_start,
    count(*) AS first_orders, sum(repeat_customer)::BIGINT AS repeat_customers FROM fof GROUP BY 1""")

DELIVERY_BY_LABEL_SQL = over_features("""SELECT repeat_customer,
    avg(purchase_to_est_delivery) AS mean_purchase_to_est_delivery,
    avg(est_delivery_to_actual) AS mean_est_delivery_to_actual,
    avg(purchase_to_actual) AS mean_purchase_to_actual,
    avg(customer_seller_dist) AS mean_customer_seller_dist FROM fof GROUP BY 1""")

TOP_PAYMENTS_SQL = over_features("""SELECT product_category_name, item_quantity, payment_value FROM fof
    WHERE payment_value >= (SELECT max(payment_value) FROM fof)""")

TOP_FREIGHT_SQL = over_features("""SELECT product_category_name, item_quantity, total_price,
    total_freight_value FROM fof WHERE total_freight_value >= (SELECT max(total_freight_value) FROM fof)""")

RULE_METRICS_SQL = over_features("""SELECT tp, fp, fn, tn,
    CASE WHEN tp + fp + fn + tn = 0 THEN 0 ELSE (tp + tn) / (tp + fp + fn + tn) END AS accuracy,
    CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
    CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall,
    CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
    ((CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END) +
     (CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END)) / 2 AS roc_auc,
    ((CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END) +
     (CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END)) / 2 AS balanced_accuracy
    FROM (SELECT count(*) FILTER (WHERE y = 1 AND p = 1) AS tp, count(*) FILTER (WHERE y = 0 AND p = 1) AS fp,
                 count(*) FILTER (WHERE y = 1 AND p = 0) AS fn, count(*) FILTER (WHERE y = 0 AND p = 0) AS tn
          FROM (SELECT repeat_customer AS y,
                CASE WHEN review_score IS NOT NULL AND review_score >= 4.5 THEN 1 ELSE 0 END AS p FROM fof))""")

SCORE_AUC_SQL = over_features("""SELECT count(*) FILTER (WHERE repeat_customer = 1) AS positives,
    count(*) FILTER (WHERE repeat_customer = 0) AS negatives,
    CASE WHEN count(*) FILTER (WHERE repeat_customer = 1) > 0 AND count(*) FILTER (WHERE repeat_customer = 0) > 0
    THEN (sum(rk) FILTER (WHERE repeat_customer = 1)
          - count(*) FILTER (WHERE repeat_customer = 1) * (count(*) FILTER (WHERE repeat_customer = 1) + 1) / 2.0)
         / (count(*) FILTER (WHERE repeat_customer = 1) * count(*) FILTER (WHERE repeat_customer = 0))::DOUBLE
    END AS roc_auc
    FROM (SELECT repeat_customer, rank() OVER (ORDER BY review_score) +
          (count(*) OVER (PARTITION BY review_score) - 1) / 2.0 AS rk FROM fof WHERE review_score IS NOT NULL)""")

SECOND_ORDER_GAP_CDF_SQL = with_ctes(["d_orders", "p_orders", "timeline", "people", "labels"], [
    ("bo", BUYER_ORDERS_SQL),
    ("rows_pp", "SELECT customer_unique_id, count(*) AS order_rows FROM bo GROUP BY 1"),
    ("g", """SELECT l.customer_unique_id, l.gap_days::DOUBLE AS gap, r.order_rows FROM labels l
             LEFT JOIN rows_pp r ON l.customer_unique_id = r.customer_unique_id
             WHERE l.second_purchase IS NOT NULL"""),
    ("rng", """SELECT CASE WHEN min(gap) = max(gap) THEN min(gap) - 0.5 ELSE min(gap) END AS lo,
                      CASE WHEN min(gap) = max(gap) THEN max(gap) + 0.5 ELSE max(gap) END AS hi FROM g"""),
    ("binned", """SELECT least(floor((g.gap - rng.lo) / ((rng.hi - rng.lo) / 365)) + 1, 365)::INTEGER AS bin,
                  g.order_rows FROM g, rng"""),
    ("c", "SELECT bin, count(*) AS people, sum(order_rows) AS order_rows FROM binned GROUP BY 1"),
    ("t", """SELECT b.range::INTEGER AS bin, coalesce(c.people, 0) AS people,
             coalesce(c.order_rows, 0)::BIGINT AS order_rows
             FROM range(1, 366) b LEFT JOIN c ON b.range = c.bin"""),
], """SELECT bin, rng.lo + (bin - 1) * ((rng.hi - rng.lo) / 365) AS lower_days,
    rng.lo + bin * ((rng.hi - rng.lo) / 365) AS upper_days, people,
    people / sum(people) OVER () AS pdf,
    sum(people) OVER (ORDER BY bin) / sum(people) OVER () AS cdf, order_rows,
    sum(order_rows) OVER (ORDER BY bin) / sum(order_rows) OVER () AS row_cdf FROM t, rng""")
