"""Raw-table checks over rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from ordersight import catalog
from ordersight.plans import quality
from ordersight.plans.quality_sql import QUARANTINE_BAD_ROWS_SQL
from ordersight.sources import tables as src
from tests.oracle import assert_same


def test_counts_equal_sql(spark, odd, sf0001):
    for root in (odd, sf0001):
        assert_same(catalog.quarantine_bad_rows(spark, root), root, QUARANTINE_BAD_ROWS_SQL)


def made_up_tables(spark) -> src.Tables:
    day = dt.datetime(2022, 5, 1)
    early = day - dt.timedelta(days=1)
    nan = float("nan")
    rows = {
        "buyers": [("c1", "p1", 1, "x", "SP")],
        "shop_orders": [("o1", "c1", "delivered", day, None, None, day, day)] * 11 + [
            ("o2", None, "delivered", day, None, None, early, day)] * 2 + [
            ("o3", "C1", "shipped", day, None, None, None, day)],
        "order_lines": [("o1", 1, "p", "s", day, 1.0, nan), ("o3", 1, "p", "s", day, 1.0, 0.0),
                        ("o9", 1, "p", "s", day, -1.0, None)],
        "order_payments": [("o1", 1, "card", 1, -0.5), ("o1", 2, "card", 1, None)],
        "products": [("p", "toys") + (None,) * 7], "merchants": [("s", 1, "x", "SP")],
        "zip_points": [(1, -34.0, 0.0, "x", "SP"), (1, 5.9, nan, "x", "SP"), (1, 5.9, 1.0, "x", "SP"),
                       (1, 5.9, 1.0, "x", "SP")],
    }
    return src.Tables(**{n: spark.createDataFrame(rows.get(n, []), src.SCHEMAS[n]) for n in src.TABLE_NAMES})


def test_each_row_is_written_once_with_its_reasons(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(quality, "COPIES_PER_TASK", 4)
    t = made_up_tables(spark)
    report = {(r["table"], r["rule"]): (r["rows"], r["caught"])
              for r in quality.quarantine(spark, t, str(tmp_path)).collect()}
    assert report["shop_orders", "repeated"] == (14, 11)
    assert report["shop_orders", "any"] == (14, 13)
    assert report["order_reviews", "any"] == (0, 0)
    caught = spark.read.parquet(f"{tmp_path}/caught/shop_orders")
    assert Counter((r.order_id, *r.reasons) for r in caught.collect()) == {
        ("o1", "repeated"): 10, ("o2", "unlinked", "impossible"): 1,
        ("o2", "repeated", "unlinked", "impossible"): 1, ("o3", "unlinked"): 1}
    lines = spark.read.parquet(f"{tmp_path}/caught/order_lines").collect()
    assert {(r.order_id, *r.reasons) for r in lines} == {
        ("o1", "missing"), ("o9", "unlinked", "missing", "impossible")}
    assert report["order_payments", "impossible"] == (2, 1)
    assert report["zip_points", "missing"] == (4, 1) and report["zip_points", "impossible"] == (4, 1)
    for name in quality.RULES:
        columns = src.SCHEMAS[name].names
        parts = [spark.read.parquet(f"{tmp_path}/{part}/{name}").select(columns) for part in ("clean", "caught")]
        both, stored = parts[0].unionByName(parts[1]), getattr(t, name)
        assert both.exceptAll(stored).isEmpty() and stored.exceptAll(both).isEmpty()
