"""Cases that once gave wrong results: rounding ties, constant columns, people
with very many orders, orders stored as a folder, and rows sent twice."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ordersight import catalog
from ordersight.functions.labels import as_percent
from ordersight.operators import orders
from ordersight.plans.cohorts import gap_cdf
from ordersight.plans.features import LABEL, first_order_features
from ordersight.plans.profile import correlation_matrix
from ordersight.sources import tables as src
from ordersight.streaming import upsert


def test_percent_keeps_ties_exact(spark):
    assert spark.range(1).select(as_percent(F.lit(23), F.lit(160))).first()[0] == 14.38


def test_constant_column_has_no_correlation(spark):
    df = spark.range(1000).select(F.lit(12.34).alias("a"), F.col("id").cast("double").alias("b"))
    found = {(r.column_a, r.column_b): r.r for r in correlation_matrix(df, ["a", "b"]).collect()}
    assert found[("a", "a")] is None and found[("a", "b")] is None and found[("b", "b")] == 1.0


def test_first_two_orders_of_a_busy_person(spark):
    start = dt.datetime(2022, 1, 1)
    rows = [("busy", f"o{i:04}", start + dt.timedelta(hours=i // 2)) for i in range(500)]
    rows += [("once", "x", start)]
    df = spark.createDataFrame(rows, f"{orders.PERSON} string, order_id string, {orders.TS} timestamp_ntz")
    two = {r[orders.PERSON]: r for r in orders.first_two_orders(df).collect()}
    assert (two["busy"].first_order_id, two["busy"].second_order_id) == ("o0000", "o0001")
    assert two["once"].second_purchase is None


def test_label_stream_reads_a_folder_of_files(spark, sf0001, tmp_path):
    for name in ("buyers", "shop_orders"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(
            str(tmp_path / f"{name}.parquet"))
    want = {tuple(r) for r in catalog.repeat_labels(spark, sf0001).collect()}
    got = catalog.repeat_labels_stream(spark, str(tmp_path), str(tmp_path / "work"))
    assert {tuple(r) for r in got.select(catalog.repeat_labels(spark, sf0001).columns).collect()} == want


def test_rows_sent_again_change_nothing(spark, sf0001, tmp_path):
    tables = src.load_tables(spark, sf0001)
    store = str(tmp_path / "store")
    everything = {name: getattr(tables, name) for name in upsert.ORDER_SIDE}
    upsert.apply_batch(spark, store, tables, 0, everything)
    late = {"order_lines": tables.order_lines.limit(50), "shop_orders": tables.shop_orders.limit(5)}
    upsert.apply_batch(spark, store, tables, 1, late)
    assert upsert._committed(spark, store) == [0]
    want = first_order_features(tables)
    assert upsert.current_table(spark, store).exceptAll(want).isEmpty()


def test_a_small_batch_rewrites_only_the_people_it_touches(spark, sf0001, tmp_path):
    tables = src.load_tables(spark, sf0001)
    store = str(tmp_path / "store")
    placed = orders.person_orders(tables.shop_orders, tables.buyers)
    again = placed.groupBy(orders.PERSON).count().where("count > 1").orderBy(orders.PERSON).first()[0]
    chosen = placed.where(F.col(orders.PERSON) == again).orderBy(F.desc(orders.TS)).first().order_id
    late = {name: getattr(tables, name).where(F.col("order_id") == chosen) for name in upsert.ORDER_SIDE}
    before = {name: getattr(tables, name).where(F.col("order_id") != chosen) for name in upsert.ORDER_SIDE}
    upsert.apply_batch(spark, store, tables, 0, before)
    upsert.apply_batch(spark, store, tables, 1, late)
    rows = spark.read.parquet(f"{store}/rows/batch=1")
    assert {r[0] for r in rows.select(orders.PERSON).collect()} == {again}
    got, want = upsert.current_table(spark, store), first_order_features(tables)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_gap_distribution_when_nobody_orders_twice(spark):
    gaps = spark.createDataFrame([], f"{orders.PERSON} string, gap_days int")
    buyers = spark.createDataFrame([("a",)], f"{orders.PERSON} string")
    rows = gap_cdf(gaps, buyers, bins=5).collect()
    assert [(r.bin, r.people, r.pdf, r.cdf, r.row_cdf) for r in rows] == [
        (i, 0, None, None, None) for i in range(1, 6)]
