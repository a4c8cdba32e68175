"""Declared schemas and readers of the nine raw marketplace tables.

Every table is read by column name and cast to its declared type, so column
order and any extra columns in the stored files do not matter, and Spark
prunes unread columns at the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, I, D, TS = T.StringType(), T.IntegerType(), T.DoubleType(), T.TimestampNTZType()

# Declared column types of the raw tables: ids and text as string, zip
# prefixes, counts and scores as int, money and coordinates as double, times
# as timestamps without zone.
SCHEMAS: dict[str, T.StructType] = {
    "buyers": T.StructType([
        T.StructField("customer_id", S), T.StructField("customer_unique_id", S),
        T.StructField("customer_zip_code_prefix", I), T.StructField("customer_city", S),
        T.StructField("customer_state", S)]),
    "zip_points": T.StructType([
        T.StructField("geolocation_zip_code_prefix", I), T.StructField("geolocation_lat", D),
        T.StructField("geolocation_lng", D), T.StructField("geolocation_city", S),
        T.StructField("geolocation_state", S)]),
    "shop_orders": T.StructType([
        T.StructField("order_id", S), T.StructField("customer_id", S),
        T.StructField("order_status", S), T.StructField("order_purchase_timestamp", TS),
        T.StructField("order_approved_at", TS), T.StructField("order_delivered_carrier_date", TS),
        T.StructField("order_delivered_customer_date", TS),
        T.StructField("order_estimated_delivery_date", TS)]),
    "order_lines": T.StructType([
        T.StructField("order_id", S), T.StructField("order_item_id", I),
        T.StructField("product_id", S), T.StructField("seller_id", S),
        T.StructField("shipping_limit_date", TS), T.StructField("price", D),
        T.StructField("freight_value", D)]),
    "order_payments": T.StructType([
        T.StructField("order_id", S), T.StructField("payment_sequential", I),
        T.StructField("payment_type", S), T.StructField("payment_installments", I),
        T.StructField("payment_value", D)]),
    "order_reviews": T.StructType([
        T.StructField("review_id", S), T.StructField("order_id", S),
        T.StructField("review_score", I), T.StructField("review_comment_title", S),
        T.StructField("review_comment_message", S), T.StructField("review_creation_date", TS),
        T.StructField("review_answer_timestamp", TS)]),
    "products": T.StructType([
        T.StructField("product_id", S), T.StructField("product_category_name", S),
        T.StructField("product_name_length", I), T.StructField("product_description_length", I),
        T.StructField("product_photos_qty", I), T.StructField("product_weight_g", I),
        T.StructField("product_length_cm", I), T.StructField("product_height_cm", I),
        T.StructField("product_width_cm", I)]),
    "merchants": T.StructType([
        T.StructField("seller_id", S), T.StructField("seller_zip_code_prefix", I),
        T.StructField("seller_city", S), T.StructField("seller_state", S)]),
    "category_names": T.StructType([
        T.StructField("product_category_name", S),
        T.StructField("product_category_name_english", S)]),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# Tables whose stored row order carries meaning (a repeated translation key
# takes its later row), so the reader also exposes the stored position.
ORDERED_TABLES = {"category_names"}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table by column name with its declared types.

    For tables in ``ORDERED_TABLES`` two extra columns ``_file`` and ``_row``
    give each row's stored position (file path, row index in file).
    """
    schema = SCHEMAS[name]
    raw = spark.read.parquet(table_path(root, name))
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    if name in ORDERED_TABLES:
        cols += [F.col("_metadata.file_path").alias("_file"),
                 F.col("_metadata.row_index").alias("_row")]
    return raw.select(*cols)


@dataclass(frozen=True)
class Tables:
    """The nine raw tables of one data set, each a lazily read DataFrame."""

    buyers: DataFrame
    zip_points: DataFrame
    shop_orders: DataFrame
    order_lines: DataFrame
    order_payments: DataFrame
    order_reviews: DataFrame
    products: DataFrame
    merchants: DataFrame
    category_names: DataFrame

    def replace(self, **changes: DataFrame) -> "Tables":
        values = {n: getattr(self, n) for n in TABLE_NAMES}
        values.update(changes)
        return Tables(**values)


def load_tables(spark: SparkSession, root: str) -> Tables:
    """All nine tables of the data set under ``root``."""
    return Tables(**{n: read_table(spark, root, n) for n in TABLE_NAMES})


class EmptyTableError(ValueError):
    """A required input table has no rows."""


def require_non_empty(tables: Tables) -> None:
    """Fail with the name of the first empty table, in the declared order.

    Each check reads at most one row of one table.
    """
    for name in TABLE_NAMES:
        if getattr(tables, name).isEmpty():
            raise EmptyTableError(f"input table '{name}' is empty")


def row_counts(spark: SparkSession, tables: Tables) -> DataFrame:
    """One row per table: its name and stored row count (repeats included)."""
    parts = [getattr(tables, n).groupBy().count()
             .select(F.lit(n).alias("table"), F.col("count").alias("row_count"))
             for n in TABLE_NAMES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
