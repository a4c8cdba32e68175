"""Checks of the raw tables: unusable rows are set aside with their reasons.

=================  ==========================================================
``repeated``       a copy of a row after the first
``unlinked``       an id that the table it points to does not have
``missing``        a coordinate, price or freight value that is absent or NaN
``impossible``     a place outside the country, a delivery before its
                   purchase, a negative amount
=================  ==========================================================

A row that a rule catches still counts as a link for other tables' rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.session import cut_lineage
from ordersight.sources.tables import Tables

#: Rules per checked table, in the order in which a row's reasons are listed.
RULES = {
    "shop_orders": ["repeated", "unlinked", "impossible"],
    "order_lines": ["unlinked", "missing", "impossible"],
    "order_payments": ["repeated", "unlinked", "impossible"],
    "order_reviews": ["repeated", "unlinked"],
    "zip_points": ["missing", "impossible"],
}
#: For each table, its id columns and the tables that must have them.
LINKS = {
    "shop_orders": {"customer_id": "buyers"},
    "order_lines": {"order_id": "shop_orders", "product_id": "products", "seller_id": "merchants"},
    "order_payments": {"order_id": "shop_orders"},
    "order_reviews": {"order_id": "shop_orders"},
}
SOUTH, NORTH = -34.0, 6.0
#: Copies of one row that a single task writes.
COPIES_PER_TASK = 100_000


def _absent(name: str) -> Column:
    return F.col(name).isNull() | F.isnan(name)


def _below_zero(name: str) -> Column:
    return ~_absent(name) & (F.col(name) < 0)


def _checks(name: str) -> dict[str, Column]:
    """The rules that look at nothing but the row itself."""
    lat, lng = "geolocation_lat", "geolocation_lng"
    return {
        "shop_orders": {"impossible": F.col("order_delivered_customer_date") < F.col("order_purchase_timestamp")},
        "order_lines": {"missing": _absent("price") | _absent("freight_value"),
                        "impossible": _below_zero("price") | _below_zero("freight_value")},
        "order_payments": {"impossible": _below_zero("payment_value")},
        "order_reviews": {},
        "zip_points": {"missing": _absent(lat) | _absent(lng),
                       "impossible": ~_absent(lat) & ((F.col(lat) <= SOUTH) | (F.col(lat) >= NORTH))},
    }[name]


def _known_ids(t: Tables) -> dict[tuple[str, str], DataFrame]:
    """The distinct ids of every table that others point to.  They are
    written once, so that the joins read plain shuffles, which adaptive
    execution can split where one id has very many rows."""
    wanted = {(table, column) for links in LINKS.values() for column, table in links.items()}
    return {(table, column): cut_lineage(getattr(t, table).select(column).where(
        F.col(column).isNotNull()).distinct()) for table, column in sorted(wanted)}


def judged_rows(t: Tables, name: str, ids: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """All stored rows of table ``name`` with ``reasons``, the rules that
    catch each of them (empty for a clean row)."""
    rows = getattr(t, name)
    columns = rows.columns
    copies = "repeated" in RULES[name]
    if copies:
        # Equal rows travel as one row and their number.
        rows = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("__copies"))
    caught = _checks(name)
    missing_link = F.lit(False)
    for column, table in LINKS.get(name, {}).items():
        flag = f"__has_{column}"
        rows = rows.join(ids[table, column].withColumn(flag, F.lit(True)), column, "left")
        missing_link = missing_link | F.col(flag).isNull()
    caught["unlinked"] = missing_link
    reasons = F.array_compact(F.array(*[
        F.when(caught[rule], F.lit(rule)) for rule in RULES[name] if rule != "repeated"]))
    rows = rows.withColumn("reasons", reasons)
    firsts = rows.select(*columns, "reasons")
    if not copies:
        return firsts
    more = rows.where(F.col("__copies") > 1).withColumn("__left", F.explode(F.sequence(
        F.col("__copies") - 1, F.lit(1).cast("bigint"), F.lit(-COPIES_PER_TASK).cast("bigint"))))
    more = more.repartition("__left", *columns).withColumn("__copy", F.explode(F.sequence(
        F.lit(1).cast("bigint"), F.least("__left", F.lit(COPIES_PER_TASK)))))
    return firsts.unionByName(more.select(*columns, F.concat(F.array(F.lit("repeated")), "reasons").alias("reasons")))


def quarantine(spark: SparkSession, t: Tables, out_dir: str) -> DataFrame:
    """Write the rows that no rule caught to ``<out_dir>/clean/<table>`` and
    each caught row once, with its reasons, to ``<out_dir>/caught/<table>``.

    Returns one row per table and rule, and one per table for ``any`` rule:
    ``rows``, the table's stored rows, and ``caught``, those caught.
    """
    ids = _known_ids(t)
    reports = []
    for name, rules in RULES.items():
        clean, caught = f"{out_dir}/clean/{name}", f"{out_dir}/caught/{name}"
        judged = cut_lineage(judged_rows(t, name, ids))
        judged.where(F.size("reasons") == 0).drop("reasons").write.mode("overwrite").parquet(clean)
        judged.where(F.size("reasons") > 0).write.mode("overwrite").parquet(caught)
        kept = spark.read.parquet(clean).agg(F.count(F.lit(1)).alias("kept"))
        found = spark.read.parquet(caught).agg(
            F.count(F.lit(1)).alias("any"), *[F.count_if(F.array_contains("reasons", r)).alias(r) for r in rules])
        # One row each.
        both = kept.join(found, F.lit(True))
        reports.append(both.select(
            F.lit(name).alias("table"), (F.col("kept") + F.col("any")).alias("rows"),
            F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("caught"))
                                for r in [*rules, "any"]])).alias("r")).select("table", "r.rule", "rows", "r.caught"))
    return reduce(DataFrame.unionByName, reports)
