"""Reference SQL (DuckDB dialect) for the preparation queries.

Each constant is a complete query over views named like the raw tables; the
test suite runs it in DuckDB and compares the result with the Spark job of
the same name.  Shared steps are written once as named CTE bodies.
"""

from __future__ import annotations

MICROS_PER_DAY = "86400000000.0"


def floor_days_sql(a: str, b: str) -> str:
    return f"CAST(floor((epoch_us({b}) - epoch_us({a})) / {MICROS_PER_DAY}) AS BIGINT)"


# Shared CTE bodies, in dependency order.
CTES: dict[str, str] = {
    "d_orders": """SELECT DISTINCT order_id, customer_id, order_status, order_purchase_timestamp,
        order_estimated_delivery_date, order_delivered_customer_date FROM shop_orders""",
    "p_orders": """SELECT o.order_id, o.customer_id, b.customer_unique_id, o.order_purchase_timestamp
        FROM d_orders o JOIN buyers b ON o.customer_id = b.customer_id""",
    "timeline": """SELECT customer_unique_id, order_id, order_purchase_timestamp,
        CAST(row_number() OVER (PARTITION BY customer_unique_id
             ORDER BY order_purchase_timestamp, order_id) AS INTEGER) AS order_rank FROM p_orders""",
    "people": """SELECT customer_unique_id,
        max(order_purchase_timestamp) FILTER (WHERE order_rank = 1) AS first_purchase,
        max(order_purchase_timestamp) FILTER (WHERE order_rank = 2) AS second_purchase
        FROM timeline GROUP BY customer_unique_id""",
    "labels": f"""SELECT customer_unique_id, first_purchase, second_purchase,
        {floor_days_sql('first_purchase', 'second_purchase')} AS gap_days,
        first_purchase < (SELECT max(first_purchase) FROM people) - INTERVAL 183 DAY AS eligible,
        CASE WHEN second_purchase IS NOT NULL
             AND {floor_days_sql('first_purchase', 'second_purchase')} < 183 THEN 1 ELSE 0 END
             AS repeat_customer
        FROM people""",
    "firsts": """SELECT p.order_id, p.customer_id, l.repeat_customer
        FROM p_orders p JOIN labels l ON p.customer_unique_id = l.customer_unique_id
        AND p.order_purchase_timestamp = l.first_purchase WHERE l.eligible""",
    "translation": """SELECT product_category_name AS name,
        arg_max(product_category_name_english, rn) AS english
        FROM (SELECT *, row_number() OVER () AS rn FROM category_names) GROUP BY 1""",
    "t_products": """SELECT p.product_id,
        coalesce(t.english, p.product_category_name) AS product_category_name
        FROM products p LEFT JOIN translation t ON p.product_category_name = t.name""",
    "e_lines": """SELECT l.order_id, l.order_item_id, l.product_id, l.seller_id,
        l.shipping_limit_date, l.price, l.freight_value, p.product_category_name,
        m.seller_zip_code_prefix, m.seller_city, m.seller_state
        FROM order_lines l LEFT JOIN t_products p ON l.product_id = p.product_id
        LEFT JOIN merchants m ON l.seller_id = m.seller_id""",
    "cat_rank": """SELECT product_category_name, count(*) AS line_count,
        CAST(row_number() OVER (ORDER BY count(*) DESC, product_category_name) AS INTEGER) AS rank
        FROM e_lines WHERE product_category_name IS NOT NULL GROUP BY 1""",
    "c_lines": """SELECT e.* REPLACE (CASE WHEN e.product_category_name IS NULL THEN NULL
            WHEN r.rank <= 20 THEN e.product_category_name ELSE 'others' END AS product_category_name)
        FROM e_lines e LEFT JOIN cat_rank r ON e.product_category_name = r.product_category_name""",
    "totals": """SELECT order_id,
        coalesce(sum(CAST(price AS DECIMAL(38,10))), 0)::DOUBLE AS total_price,
        coalesce(sum(CAST(freight_value AS DECIMAL(38,10))), 0)::DOUBLE AS total_freight_value,
        count(*) AS item_quantity FROM order_lines GROUP BY order_id""",
    "top_price": """SELECT order_id, max(price) AS highest_price FROM order_lines
        GROUP BY order_id HAVING max(price) IS NOT NULL""",
    "priciest": """SELECT c.order_id, any_value(t.highest_price) AS highest_price,
        arg_min(c.product_id, c.order_item_id) FILTER (WHERE c.product_id IS NOT NULL) AS product_id,
        arg_min(c.seller_id, c.order_item_id) FILTER (WHERE c.seller_id IS NOT NULL) AS seller_id,
        arg_min(c.product_category_name, c.order_item_id)
            FILTER (WHERE c.product_category_name IS NOT NULL) AS product_category_name,
        arg_min(c.seller_zip_code_prefix, c.order_item_id)
            FILTER (WHERE c.seller_zip_code_prefix IS NOT NULL) AS seller_zip_code_prefix,
        arg_min(c.seller_city, c.order_item_id) FILTER (WHERE c.seller_city IS NOT NULL) AS seller_city,
        arg_min(c.seller_state, c.order_item_id) FILTER (WHERE c.seller_state IS NOT NULL) AS seller_state
        FROM c_lines c JOIN top_price t ON c.order_id = t.order_id AND c.price = t.highest_price
        GROUP BY c.order_id""",
    "reviews_r": """SELECT order_id, min(review_id) AS review_id, avg(review_score)::DOUBLE AS review_score
        FROM (SELECT DISTINCT * FROM order_reviews) GROUP BY order_id""",
    "payments_r": """SELECT order_id, max(payment_sequential) AS payment_sequential,
        max(payment_installments) AS payment_installments,
        coalesce(sum(CAST(payment_value AS DECIMAL(38,10))), 0)::DOUBLE AS payment_value,
        arg_min(payment_type, payment_sequential) AS payment_type
        FROM (SELECT DISTINCT * FROM order_payments) GROUP BY order_id""",
    "centroids": """SELECT geolocation_zip_code_prefix AS zip_code_prefix,
        quantile_cont(geolocation_lat, 0.5) AS lat, quantile_cont(geolocation_lng, 0.5) AS lng
        FROM zip_points GROUP BY 1""",
    "g_buyers": """SELECT b.customer_id, b.customer_unique_id, b.customer_zip_code_prefix,
        b.customer_city, b.customer_state, c.lat AS customer_lat, c.lng AS customer_lng
        FROM buyers b LEFT JOIN centroids c ON b.customer_zip_code_prefix = c.zip_code_prefix""",
}


def vincenty_sql(source: str, lat1: str, lng1: str, lat2: str, lng2: str, out: str,
                 iterations: int = 10) -> list[tuple[str, str]]:
    """CTEs adding column ``out`` (km, Vincenty inverse on WGS-84) to ``source``."""
    f = "(1/298.257223563)"
    rad = "(pi()/180.0)"
    a, b = "6378137.0", f"((1 - {f}) * 6378137.0)"
    ctes = [("vz0", f"""SELECT *, sin(atan((1 - {f}) * tan({lat1} * {rad}))) AS su1,
        cos(atan((1 - {f}) * tan({lat1} * {rad}))) AS cu1,
        sin(atan((1 - {f}) * tan({lat2} * {rad}))) AS su2,
        cos(atan((1 - {f}) * tan({lat2} * {rad}))) AS cu2,
        ({lng2} - {lng1}) * {rad} AS big_l, ({lng2} - {lng1}) * {rad} AS lam,
        CAST(NULL AS DOUBLE) AS prev FROM {source}""")]

    def terms(src: str, name: str) -> tuple[str, str]:
        return (name, f"""SELECT *, CASE WHEN sin_s = 0 THEN 0.0 ELSE cu1 * cu2 * sin(lam) / sin_s END AS sin_a
            FROM (SELECT *, sqrt(pow(cu2 * sin(lam), 2) + pow(cu1 * su2 - su1 * cu2 * cos(lam), 2)) AS sin_s,
                  su1 * su2 + cu1 * cu2 * cos(lam) AS cos_s FROM {src})""")

    def terms2(src: str, name: str) -> tuple[str, str]:
        return (name, f"""SELECT *, atan2(sin_s, cos_s) AS sigma, 1 - sin_a * sin_a AS cos2a,
            CASE WHEN 1 - sin_a * sin_a = 0 THEN 0.0 ELSE cos_s - 2 * su1 * su2 / (1 - sin_a * sin_a) END AS cos2sm
            FROM {src}""")

    cur = "vz0"
    for i in range(iterations):
        ctes.append(terms(cur, f"vt{i}"))
        ctes.append(terms2(f"vt{i}", f"vu{i}"))
        cc = f"({f} / 16 * cos2a * (4 + {f} * (4 - 3 * cos2a)))"
        new_lam = (f"big_l + (1 - {cc}) * {f} * sin_a * (sigma + {cc} * sin_s * "
                   f"(cos2sm + {cc} * cos_s * (-1 + 2 * cos2sm * cos2sm)))")
        ctes.append((f"vz{i + 1}", f"""SELECT * EXCLUDE (lam, prev, sin_s, cos_s, sin_a, sigma, cos2a, cos2sm),
            {new_lam} AS lam, lam AS prev FROM vu{i}"""))
        cur = f"vz{i + 1}"
    ctes.append(terms(cur, "vfa"))
    ctes.append(terms2("vfa", "vfb"))
    u2 = f"(cos2a * ({a} * {a} - {b} * {b}) / ({b} * {b}))"
    big_a = f"(1 + {u2} / 16384 * (4096 + {u2} * (-768 + {u2} * (320 - 175 * {u2}))))"
    big_b = f"({u2} / 1024 * (256 + {u2} * (-128 + {u2} * (74 - 47 * {u2}))))"
    d_sigma = (f"({big_b} * sin_s * (cos2sm + {big_b} / 4 * (cos_s * (-1 + 2 * cos2sm * cos2sm) "
               f"- {big_b} / 6 * cos2sm * (-3 + 4 * sin_s * sin_s) * (-3 + 4 * cos2sm * cos2sm))))")
    hav = (f"2 * 6371.0088 * asin(least(1.0, sqrt(pow(sin(({lat2} - {lat1}) * {rad} / 2), 2) + "
           f"cos({lat1} * {rad}) * cos({lat2} * {rad}) * pow(sin(({lng2} - {lng1}) * {rad} / 2), 2))))")
    ctes.append(("vdist", f"""SELECT * EXCLUDE (su1, cu1, su2, cu2, big_l, lam, prev, sin_s, cos_s, sin_a,
            sigma, cos2a, cos2sm),
        CASE WHEN {lat1} IS NULL OR {lng1} IS NULL OR {lat2} IS NULL OR {lng2} IS NULL THEN NULL
             WHEN sin_s = 0 THEN 0.0
             WHEN abs(lam - prev) <= 1e-12 THEN {b} * {big_a} * (sigma - {d_sigma}) / 1000.0
             ELSE {hav} END AS {out}
        FROM vfb"""))
    return ctes


def with_ctes(names: list[str], extra: list[tuple[str, str]], body: str) -> str:
    """Named CTEs then ``body``; the iterative distance steps are
    materialized so the engine does not inline them into one huge
    expression."""
    def head(n: str) -> str:
        return f"{n} AS MATERIALIZED" if n.startswith("v") else f"{n} AS"
    parts = [f"{n} AS ({CTES[n]})" for n in names] + [f"{head(n)} ({q})" for n, q in extra]
    return "WITH " + ",\n".join(parts) + "\n" + body


_FEATURE_CTES = ["d_orders", "p_orders", "timeline", "people", "labels", "firsts", "translation",
                 "t_products", "e_lines", "cat_rank", "c_lines", "totals", "top_price",
                 "priciest", "reviews_r", "payments_r", "centroids", "g_buyers"]

_FIRST_ROWS = """SELECT f.order_id, b.customer_city, b.customer_state, pr.seller_city, pr.seller_state,
        b.customer_lat, b.customer_lng, sc.lat AS seller_lat, sc.lng AS seller_lng,
        r.review_score,
        {p2e} AS purchase_to_est_delivery, {e2a} AS est_delivery_to_actual, {p2a} AS purchase_to_actual,
        p.payment_sequential, p.payment_installments, p.payment_value, p.payment_type,
        t.total_price, t.total_freight_value, pr.product_category_name, t.item_quantity,
        CAST(year(o.order_purchase_timestamp) AS INTEGER) AS year,
        CAST(month(o.order_purchase_timestamp) AS INTEGER) AS month,
        CAST(day(o.order_purchase_timestamp) AS INTEGER) AS day,
        CAST(isodow(o.order_purchase_timestamp) - 1 AS INTEGER) AS day_of_week,
        CASE WHEN isodow(o.order_purchase_timestamp) - 1 > 4 THEN 1 ELSE 0 END AS is_weekend,
        o.order_status, f.repeat_customer
    FROM firsts f JOIN d_orders o ON f.order_id = o.order_id
    LEFT JOIN reviews_r r ON f.order_id = r.order_id
    LEFT JOIN payments_r p ON f.order_id = p.order_id
    LEFT JOIN totals t ON f.order_id = t.order_id
    LEFT JOIN priciest pr ON f.order_id = pr.order_id
    LEFT JOIN g_buyers b ON f.customer_id = b.customer_id
    LEFT JOIN centroids sc ON pr.seller_zip_code_prefix = sc.zip_code_prefix""".format(
    p2e=floor_days_sql("o.order_purchase_timestamp", "o.order_estimated_delivery_date"),
    e2a=floor_days_sql("o.order_estimated_delivery_date", "o.order_delivered_customer_date"),
    p2a=floor_days_sql("o.order_purchase_timestamp", "o.order_delivered_customer_date"))

FEATURE_COLUMNS_SQL = """customer_city, customer_state, seller_city, seller_state, customer_lat,
    customer_lng, seller_lat, seller_lng, customer_seller_dist, review_score,
    purchase_to_est_delivery, est_delivery_to_actual, purchase_to_actual, payment_sequential,
    payment_installments, payment_value, payment_type, total_price, total_freight_value,
    product_category_name, item_quantity, year, month, day, day_of_week, is_weekend,
    order_status, repeat_customer"""


def _feature_extra() -> list[tuple[str, str]]:
    return [("first_rows_raw", _FIRST_ROWS)] + vincenty_sql(
        "first_rows_raw", "customer_lat", "customer_lng", "seller_lat", "seller_lng",
        "customer_seller_dist") + [
        ("first_rows", f"SELECT order_id, {FEATURE_COLUMNS_SQL} FROM vdist"),
        ("fof_ids", f"SELECT min(order_id) AS row_id, {FEATURE_COLUMNS_SQL} FROM first_rows "
                    f"GROUP BY ALL"),
    ]


def over_features(body: str) -> str:
    """A query over ``fof`` (the prepared table, with row_id) and
    ``first_rows`` (before de-duplication)."""
    return with_ctes(_FEATURE_CTES, _feature_extra() + [("fof", "SELECT * FROM fof_ids")], body)


FIRST_ORDER_FEATURES_SQL = over_features(f"SELECT {FEATURE_COLUMNS_SQL} FROM fof")

# The tables as known 30 days after each purchase stand in for the stored ones.
POINT_IN_TIME_FEATURES_SQL = """WITH shop_orders AS (SELECT * REPLACE (
        CASE WHEN order_delivered_customer_date <= order_purchase_timestamp + INTERVAL 30 DAY
             THEN order_delivered_customer_date END AS order_delivered_customer_date) FROM main.shop_orders),
    order_reviews AS (SELECT r.* FROM main.order_reviews r
        JOIN (SELECT DISTINCT order_id, order_purchase_timestamp FROM main.shop_orders) o ON r.order_id = o.order_id
        WHERE r.review_answer_timestamp <= o.order_purchase_timestamp + INTERVAL 30 DAY),
    """ + over_features("""SELECT l.customer_unique_id, l.first_purchase, f.*
    FROM first_rows f JOIN timeline t ON f.order_id = t.order_id AND t.order_rank = 1
    JOIN labels l ON t.customer_unique_id = l.customer_unique_id
    WHERE l.second_purchase IS NULL OR l.second_purchase > l.first_purchase + INTERVAL 30 DAY""").removeprefix("WITH ")

ZIP_CENTROIDS_SQL = with_ctes(["centroids"], [], "SELECT zip_code_prefix, lat, lng FROM centroids")

ZIP_CENTROIDS_IN_BOUNDS_SQL = """SELECT geolocation_zip_code_prefix AS zip_code_prefix,
    quantile_cont(geolocation_lat, 0.5) AS lat, quantile_cont(geolocation_lng, 0.5) AS lng
    FROM zip_points WHERE geolocation_lat > -34 AND geolocation_lat < 6 GROUP BY 1"""

GEOCODED_BUYERS_SQL = with_ctes(["centroids", "g_buyers"], [], """SELECT customer_id,
    customer_unique_id, customer_zip_code_prefix, customer_lat, customer_lng FROM g_buyers""")

GEOCODED_MERCHANTS_SQL = with_ctes(["centroids"], [], """SELECT m.seller_id, m.seller_zip_code_prefix,
    c.lat AS seller_lat, c.lng AS seller_lng
    FROM merchants m LEFT JOIN centroids c ON m.seller_zip_code_prefix = c.zip_code_prefix""")

_ORDER_DIST = """SELECT o.order_id, b.customer_lat, b.customer_lng, sc.lat AS seller_lat, sc.lng AS seller_lng
    FROM (SELECT DISTINCT order_id, customer_id FROM shop_orders) o
    JOIN g_buyers b ON o.customer_id = b.customer_id
    JOIN priciest pr ON o.order_id = pr.order_id
    LEFT JOIN centroids sc ON pr.seller_zip_code_prefix = sc.zip_code_prefix"""

BUYER_MERCHANT_DISTANCE_SQL = with_ctes(
    ["translation", "t_products", "e_lines", "cat_rank", "c_lines", "top_price", "priciest",
     "centroids", "g_buyers"],
    [("od", _ORDER_DIST)] + vincenty_sql("od", "customer_lat", "customer_lng", "seller_lat",
                                         "seller_lng", "customer_seller_dist"),
    """SELECT order_id, customer_lat, customer_lng, seller_lat, seller_lng, customer_seller_dist
    FROM vdist""")

BUYER_ORDERS_SQL = """SELECT b.customer_id, b.customer_unique_id, o.order_id, o.order_purchase_timestamp
    FROM buyers b LEFT JOIN (SELECT DISTINCT order_id, customer_id, order_purchase_timestamp
    FROM shop_orders) o ON b.customer_id = o.customer_id"""

ORDERS_PER_PERSON_SQL = f"""WITH bo AS ({BUYER_ORDERS_SQL})
    SELECT customer_unique_id, count(DISTINCT order_id) AS n_orders FROM bo GROUP BY 1"""

ORDERS_PER_PERSON_COUNTS_SQL = f"""WITH bo AS ({BUYER_ORDERS_SQL}),
    n AS (SELECT customer_unique_id, count(DISTINCT order_id) AS n_orders,
          count(*) AS r FROM bo GROUP BY 1)
    SELECT n_orders, count(*) AS people, sum(r)::BIGINT AS order_rows FROM n GROUP BY 1"""

MULTI_ORDER_SHARE_SQL = f"""WITH bo AS ({BUYER_ORDERS_SQL}),
    n AS (SELECT customer_unique_id, count(DISTINCT order_id) AS n_orders,
          count(*) AS r FROM bo GROUP BY 1)
    SELECT sum(r)::BIGINT AS rows, (sum(r) FILTER (WHERE n_orders > 1))::BIGINT AS multi_order_rows,
        100.0 * (sum(r) FILTER (WHERE n_orders > 1)) / sum(r) AS row_percent,
        count(*) AS people, count(*) FILTER (WHERE n_orders > 1) AS multi_order_people,
        100.0 * count(*) FILTER (WHERE n_orders > 1) / count(*) AS people_percent FROM n"""

FIRST_PURCHASE_SQL = with_ctes(["d_orders", "p_orders"], [], """SELECT order_id, customer_unique_id,
    order_purchase_timestamp,
    min(order_purchase_timestamp) OVER (PARTITION BY customer_unique_id) AS first_purchase_timestamp
    FROM p_orders""")

FIRST_ORDERS_SQL = with_ctes(["d_orders", "p_orders"], [], """SELECT order_id, customer_unique_id,
    order_purchase_timestamp FROM (SELECT *, min(order_purchase_timestamp)
    OVER (PARTITION BY customer_unique_id) AS fp FROM p_orders) WHERE order_purchase_timestamp = fp""")

MULTI_ORDER_ROWS_SQL = with_ctes(["d_orders", "p_orders"], [], """SELECT order_id, customer_unique_id,
    order_purchase_timestamp, n_orders FROM (SELECT *, count(DISTINCT order_id)
    OVER (PARTITION BY customer_unique_id) AS n_orders FROM p_orders) WHERE n_orders > 1""")

ORDER_TIMELINE_SQL = with_ctes(["d_orders", "p_orders", "timeline"], [], """SELECT customer_unique_id,
    order_id, order_purchase_timestamp, order_rank FROM timeline""")

_PEOPLE = ["d_orders", "p_orders", "timeline", "people", "labels"]

SECOND_ORDER_GAP_SQL = with_ctes(_PEOPLE, [], """SELECT customer_unique_id,
    first_purchase AS first_order_time, second_purchase AS second_order_time, gap_days
    FROM labels WHERE second_purchase IS NOT NULL""")

REPEAT_LABELS_SQL = with_ctes(_PEOPLE, [], """SELECT customer_unique_id, first_purchase,
    second_purchase, gap_days, eligible, repeat_customer FROM labels""")

ELIGIBLE_FIRST_PURCHASES_SQL = with_ctes(_PEOPLE, [], """SELECT customer_unique_id, first_purchase
    FROM labels WHERE eligible""")

REPEAT_RATE_BY_MONTH_SQL = with_ctes(_PEOPLE, [], """SELECT
    CAST(date_trunc('month', first_purchase) AS DATE) AS first_month, count(*) AS people,
    sum(repeat_customer)::BIGINT AS repeaters, sum(repeat_customer) / count(*) AS repeat_share
    FROM labels WHERE eligible GROUP BY 1""")

COHORT_RETENTION_SQL = with_ctes([*_PEOPLE, "payments_r"], [
    ("o", """SELECT t.*, CAST(date_trunc('month', l.first_purchase) AS DATE) AS cohort,
        datediff('month', l.first_purchase, t.order_purchase_timestamp) AS month_no,
        coalesce(p.payment_value, 0) AS spent
        FROM timeline t JOIN labels l ON t.customer_unique_id = l.customer_unique_id
        LEFT JOIN payments_r p ON t.order_id = p.order_id"""),
    ("grid", """SELECT cohort, unnest(range(0, 1 + datediff('month', cohort,
        (SELECT max(order_purchase_timestamp) FROM timeline)))) AS month_no FROM (SELECT DISTINCT cohort FROM o)""")],
    """SELECT g.cohort, g.month_no, count(DISTINCT customer_unique_id) AS buyers,
        count(DISTINCT customer_unique_id) FILTER (WHERE o.month_no = g.month_no) AS active,
        count(DISTINCT customer_unique_id) FILTER (WHERE o.month_no <= g.month_no AND order_rank = 2) AS returned,
        count(*) FILTER (WHERE o.month_no = g.month_no) AS orders,
        coalesce(sum(spent) FILTER (WHERE o.month_no = g.month_no), 0) AS spent,
        sum(spent) FILTER (WHERE o.month_no <= g.month_no) / count(DISTINCT customer_unique_id) AS spent_per_buyer
    FROM grid g JOIN o ON g.cohort = o.cohort GROUP BY ALL""")

CALENDAR_FEATURES_SQL = """SELECT order_id, CAST(year(order_purchase_timestamp) AS INTEGER) AS year,
    CAST(month(order_purchase_timestamp) AS INTEGER) AS month,
    CAST(day(order_purchase_timestamp) AS INTEGER) AS day,
    CAST(isodow(order_purchase_timestamp) - 1 AS INTEGER) AS day_of_week,
    CASE WHEN isodow(order_purchase_timestamp) - 1 > 4 THEN 1 ELSE 0 END AS is_weekend
    FROM (SELECT DISTINCT order_id, order_purchase_timestamp FROM shop_orders)"""

DELIVERY_DURATIONS_SQL = """SELECT order_id, {p2e} AS purchase_to_est_delivery,
    {e2a} AS est_delivery_to_actual, {p2a} AS purchase_to_actual
    FROM (SELECT DISTINCT order_id, order_purchase_timestamp, order_estimated_delivery_date,
          order_delivered_customer_date FROM shop_orders)""".format(
    p2e=floor_days_sql("order_purchase_timestamp", "order_estimated_delivery_date"),
    e2a=floor_days_sql("order_estimated_delivery_date", "order_delivered_customer_date"),
    p2a=floor_days_sql("order_purchase_timestamp", "order_delivered_customer_date"))

TRANSLATED_PRODUCTS_SQL = with_ctes(["translation", "t_products"], [],
                                    "SELECT product_id, product_category_name FROM t_products")

ENRICHED_ORDER_LINES_SQL = with_ctes(["translation", "t_products", "e_lines"], [],
                                     "SELECT * FROM e_lines")

COLLAPSED_CATEGORIES_SQL = with_ctes(["translation", "t_products", "e_lines", "cat_rank"], [],
                                     """SELECT product_category_name, line_count, rank,
    CASE WHEN rank <= 20 THEN product_category_name ELSE 'others' END AS collapsed FROM cat_rank""")

ITEMS_PER_ORDER_SQL = """SELECT order_id, order_item_id,
    count(*) OVER (PARTITION BY order_id) AS item_quantity FROM order_lines"""

ORDER_TOTALS_SQL = with_ctes(["totals"], [], """SELECT order_id, total_price, total_freight_value
    FROM totals""")

PRICIEST_LINE_SQL = with_ctes(["translation", "t_products", "e_lines", "cat_rank", "c_lines",
                               "top_price", "priciest"], [], """SELECT order_id, highest_price,
    product_id, seller_id, product_category_name, seller_zip_code_prefix, seller_city, seller_state
    FROM priciest""")

REVIEW_ROLLUP_SQL = with_ctes(["reviews_r"], [], "SELECT * FROM reviews_r")

REVIEW_TEXT_SQL = """SELECT order_id,
    string_agg(review_comment_message, ' ' ORDER BY review_id) AS review_text
    FROM (SELECT DISTINCT * FROM order_reviews) GROUP BY order_id"""

PAYMENT_ROLLUP_SQL = with_ctes(["payments_r"], [], "SELECT * FROM payments_r")

ORDER_FACTS_SQL = with_ctes(["d_orders", "translation", "t_products", "e_lines", "cat_rank",
                             "c_lines", "totals", "top_price", "priciest", "reviews_r",
                             "payments_r"], [], """SELECT o.order_id, o.customer_id, o.order_status,
    o.order_purchase_timestamp, o.order_estimated_delivery_date, o.order_delivered_customer_date,
    r.review_id, r.review_score, p.payment_sequential, p.payment_installments, p.payment_value,
    p.payment_type, t.total_price, t.total_freight_value, t.item_quantity, pr.product_id,
    pr.seller_id, pr.product_category_name
    FROM d_orders o LEFT JOIN reviews_r r ON o.order_id = r.order_id
    LEFT JOIN payments_r p ON o.order_id = p.order_id
    LEFT JOIN totals t ON o.order_id = t.order_id
    LEFT JOIN priciest pr ON o.order_id = pr.order_id""")

LOAD_RAW_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS \"table\", count(*) AS row_count FROM {t}" for t in
    ["buyers", "zip_points", "shop_orders", "order_lines", "order_payments", "order_reviews",
     "products", "merchants", "category_names"])
