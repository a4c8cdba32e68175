"""Reference SQL of the raw-table checks."""


def _numbered(table: str, columns: str) -> str:
    return f"(SELECT *, row_number() OVER (PARTITION BY {columns}) > 1 AS repeated FROM {table})"


def _counts(table: str, rules: dict[str, str], source: str) -> str:
    """One row per rule and one for any of them."""
    whole = rules | {"any": " OR ".join(f"coalesce({r}, false)" for r in rules.values())}
    return " UNION ALL ".join(
        f"SELECT '{table}' AS \"table\", '{rule}' AS rule, count(*) AS rows, "
        f"count(*) FILTER (WHERE {condition}) AS caught FROM {source} x" for rule, condition in whole.items())


def _absent(column: str) -> str:
    return f"({column} IS NULL OR isnan({column}))"


def _no(table: str, column: str) -> str:
    return f"(NOT EXISTS (SELECT 1 FROM {table} y WHERE y.{column} = x.{column}))"


QUARANTINE_BAD_ROWS_SQL = " UNION ALL ".join([
    _counts("shop_orders", {
        "repeated": "repeated", "unlinked": _no("buyers", "customer_id"),
        "impossible": "(order_delivered_customer_date < order_purchase_timestamp)"},
        _numbered("shop_orders", """order_id, customer_id, order_status, order_purchase_timestamp,
            order_approved_at, order_delivered_carrier_date, order_delivered_customer_date,
            order_estimated_delivery_date""")),
    _counts("order_lines", {
        "unlinked": f"({_no('shop_orders', 'order_id')} OR {_no('products', 'product_id')} "
                    f"OR {_no('merchants', 'seller_id')})",
        "missing": f"({_absent('price')} OR {_absent('freight_value')})",
        "impossible": "(price < 0 OR freight_value < 0)"}, "order_lines"),
    _counts("order_payments", {
        "repeated": "repeated", "unlinked": _no("shop_orders", "order_id"), "impossible": "(payment_value < 0)"},
        _numbered("order_payments", """order_id, payment_sequential, payment_type, payment_installments,
            payment_value""")),
    _counts("order_reviews", {"repeated": "repeated", "unlinked": _no("shop_orders", "order_id")},
            _numbered("order_reviews", """review_id, order_id, review_score, review_comment_title,
            review_comment_message, review_creation_date, review_answer_timestamp""")),
    _counts("zip_points", {
        "missing": f"({_absent('geolocation_lat')} OR {_absent('geolocation_lng')})",
        "impossible": "(NOT isnan(geolocation_lat) AND (geolocation_lat <= -34 OR geolocation_lat >= 6))"},
        "zip_points"),
])
