"""Order lines: category translation, enrichment, collapse and per-order roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.operators.joins import lookup_join
from ordersight.operators.ranking import rank_in_groups

CATEGORY = "product_category_name"
SELLER_COLS = ["seller_zip_code_prefix", "seller_city", "seller_state"]


def translation_lookup(category_names: DataFrame) -> DataFrame:
    """One translation per source name; a repeated name takes its later row
    in stored order (file, then row index within the file)."""
    order = F.struct(F.col("_file"), F.col("_row"))
    return category_names.groupBy(CATEGORY).agg(
        F.max_by("product_category_name_english", order).alias("__english"))


def translated_products(products: DataFrame, category_names: DataFrame) -> DataFrame:
    """product_id and its category, replaced by the English name where the
    lookup has one (exact comparison); other names and nulls are kept."""
    lookup = translation_lookup(category_names)
    joined = lookup_join(products.select("product_id", CATEGORY), lookup, CATEGORY, "left")
    return joined.select("product_id", F.coalesce("__english", CATEGORY).alias(CATEGORY))


def enriched_order_lines(order_lines: DataFrame, products: DataFrame,
                         category_names: DataFrame, merchants: DataFrame) -> DataFrame:
    """Every order line with its translated category and its seller's zip,
    city and state (nulls when the product or seller is unknown)."""
    prods = translated_products(products, category_names)
    lines = lookup_join(order_lines, prods, "product_id", "left")
    lines = lookup_join(lines, merchants.select("seller_id", *SELLER_COLS), "seller_id", "left")
    return lines.select(*order_lines.columns, CATEGORY, *SELLER_COLS)


def category_line_counts(enriched: DataFrame) -> DataFrame:
    """Lines per non-null translated category."""
    return (enriched.where(F.col(CATEGORY).isNotNull())
            .groupBy(CATEGORY).agg(F.count(F.lit(1)).alias("line_count")))


def collapsed_categories(enriched: DataFrame, keep: int = 20) -> DataFrame:
    """Each category with its line count, rank (most lines first, ties by
    name in byte order) and collapsed label ('others' beyond ``keep``)."""
    counts = category_line_counts(enriched)
    ranked = rank_in_groups(counts, [], [F.desc("line_count"), F.asc(CATEGORY)])
    return ranked.select(
        CATEGORY, "line_count", F.col("rank").cast("int").alias("rank"),
        F.when(F.col("rank") <= keep, F.col(CATEGORY)).otherwise(F.lit("others")).alias("collapsed"))


def keep_categories(rows: DataFrame, line_counts: DataFrame, keep: int = 20) -> DataFrame:
    """Relabel categories of ``rows`` outside the ``keep`` with most lines as
    'others'.

    The kept names are a top-``keep`` list (at most ``keep`` rows), so they
    are broadcast; nulls stay null.
    """
    top = (line_counts.orderBy(F.desc("line_count"), F.asc(CATEGORY)).limit(keep)
           .select(CATEGORY, F.lit(True).alias("__kept")))
    joined = rows.join(F.broadcast(top), CATEGORY, "left")
    label = (F.when(F.col(CATEGORY).isNull(), F.lit(None).cast("string"))
             .when(F.col("__kept"), F.col(CATEGORY)).otherwise(F.lit("others")))
    return joined.withColumn(CATEGORY, label).drop("__kept")


def collapse_categories(enriched: DataFrame, keep: int = 20) -> DataFrame:
    """Relabel the categories of order lines outside the ``keep`` most
    frequent as 'others'."""
    return keep_categories(enriched, category_line_counts(enriched), keep)


def order_line_counts(order_lines: DataFrame) -> DataFrame:
    """Lines per order (each line is one unit)."""
    return order_lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("item_quantity"))


def items_per_order(order_lines: DataFrame) -> DataFrame:
    """Every line with the number of lines of its order."""
    counts = order_line_counts(order_lines)
    return order_lines.select("order_id", "order_item_id").join(counts, "order_id", "inner")


def money_sum(col: str):
    """Order-independent sum of money: added as exact decimals, returned as
    double; 0 when every value is null."""
    return F.coalesce(F.sum(F.col(col).cast("decimal(38,10)")), F.lit(0)).cast("double")


def order_totals(order_lines: DataFrame) -> DataFrame:
    """Total price and freight per order, attached by order_id."""
    return order_lines.groupBy("order_id").agg(
        money_sum("price").alias("total_price"),
        money_sum("freight_value").alias("total_freight_value"))


PRICIEST_COLS = ["product_id", "seller_id", CATEGORY, *SELLER_COLS]


def priciest_line(lines: DataFrame) -> DataFrame:
    """Per order with a priced line: the highest price and, among the lines
    at that price, each column's first non-null value in order_item_id order.

    One aggregation per order: for each column, ``max_by`` over the lines
    where it is non-null, ordered by (price, -order_item_id); the value is
    kept only when it came from a line at the highest price.
    """
    priced = F.col("price").isNotNull()
    order = F.struct(F.col("price"), (-F.col("order_item_id")).alias("neg_item"))
    aggs = [F.max("price").alias("highest_price")]
    for c in PRICIEST_COLS:
        pick = F.struct(F.col("price").alias("p"), F.col(c).alias("v"))
        aggs.append(F.max_by(pick, F.when(priced & F.col(c).isNotNull(), order)).alias(f"__{c}"))
    grouped = lines.groupBy("order_id").agg(*aggs).where(F.col("highest_price").isNotNull())
    out = [F.col("order_id"), F.col("highest_price")]
    for c in PRICIEST_COLS:
        out.append(F.when(F.col(f"__{c}.p") == F.col("highest_price"), F.col(f"__{c}.v")).alias(c))
    return grouped.select(*out)
