"""Operators and fitted stages on small hand-built rows, checked against
hand-computed values or brute-force numpy."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordersight.ml import prep
from ordersight.ml.neighbors import nearest_neighbours
from ordersight.ml.split import holdout_quotas, stratified_folds, stratified_holdout
from ordersight.operators import items, rollups
from ordersight.operators.quantiles import exact_quantiles
from ordersight.operators.ranking import rank_in_groups


def test_priciest_line_ties_take_first_non_null(spark):
    lines = spark.createDataFrame(
        [("o1", 1, "p1", "s1", 10.0, "a"), ("o1", 2, "p2", "s2", 50.0, None),
         ("o1", 3, "p3", "s3", 50.0, "b"), ("o2", 1, "p9", "s9", None, "c")],
        "order_id string, order_item_id int, product_id string, seller_id string, price double, "
        "product_category_name string")
    lines = lines.withColumns({c: F.lit(None).cast(t) for c, t in [
        ("seller_zip_code_prefix", "int"), ("seller_city", "string"), ("seller_state", "string")]})
    got = items.priciest_line(lines).collect()
    assert len(got) == 1
    r = got[0]
    assert (r["highest_price"], r["product_id"], r["seller_id"], r["product_category_name"]) == \
        (50.0, "p2", "s2", "b")


def test_order_totals_attach_by_key_and_zero_for_all_null(spark):
    lines = spark.createDataFrame([("o1", 1.5, None), ("o1", 2.25, 1.0), ("o2", None, None)],
                                  "order_id string, price double, freight_value double")
    got = {r[0]: (r[1], r[2]) for r in items.order_totals(lines).collect()}
    assert got == {"o1": (3.75, 1.0), "o2": (0.0, 0.0)}


def test_payment_rollup_split_payment_and_repeats(spark):
    pay = spark.createDataFrame(
        [("o", 1, "voucher", 1, 20.0), ("o", 2, "credit_card", 3, 80.0), ("o", 2, "credit_card", 3, 80.0)],
        "order_id string, payment_sequential int, payment_type string, payment_installments int, "
        "payment_value double")
    r = rollups.payment_rollup(pay).first()
    assert (r["payment_sequential"], r["payment_installments"], r["payment_value"],
            r["payment_type"]) == (2, 3, 100.0, "voucher")


def test_review_rollup_and_text(spark):
    rev = spark.createDataFrame([("r1", "o", 4, "ok"), ("r2", "o", 5, None)],
                                "review_id string, order_id string, review_score int, "
                                "review_comment_message string")
    r = rollups.review_rollup(rev).first()
    assert (r["review_id"], r["review_score"]) == ("r1", 4.5)
    assert rollups.review_text(rev).first()["review_text"] == "ok"
    assert rollups.review_text(rev, null_text="nan").first()["review_text"] == "ok nan"


def test_collapse_keeps_top_names_and_nulls(spark):
    rows = []
    for i in range(22):
        rows += [(f"cat{i:02d}",)] * (30 - i)
    rows += [(None,)] * 5
    df = spark.createDataFrame(rows, "product_category_name string")
    out = items.collapse_categories(df, 20).groupBy("product_category_name").count().collect()
    names = {r[0]: r[1] for r in out}
    assert names["others"] == (30 - 20) + (30 - 21)
    assert names[None] == 5
    assert "cat19" in names and "cat20" not in names


def test_translation_later_row_wins(spark):
    names = spark.createDataFrame([("x", "first", "f", 0), ("x", "second", "f", 1), ("y", "why", "f", 2)],
                                  "product_category_name string, product_category_name_english string, "
                                  "_file string, _row long")
    prods = spark.createDataFrame([("p1", "x"), ("p2", "y"), ("p3", "z"), ("p4", None)],
                                  "product_id string, product_category_name string")
    got = {r[0]: r[1] for r in items.translated_products(prods, names).collect()}
    assert got == {"p1": "second", "p2": "why", "p3": "z", "p4": None}


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", 10.0), ("a", None),
                                ("b", 7.0), ("c", None)], "g string, v double")
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75],
                                              ["q1", "med", "q3"]).collect()}
    assert set(got) == {"a", "b"}
    assert (got["a"]["q1"], got["a"]["med"], got["a"]["q3"]) == (1.75, 2.5, 4.75)
    assert (got["b"]["q1"], got["b"]["med"], got["b"]["q3"]) == (7.0, 7.0, 7.0)


def test_exact_quantiles_equal_numpy_with_a_frequent_value(spark):
    rnd = random.Random(5)
    scales = [1e-300, 1e-9, 0.01, 1.0, 1e6, 1e300]
    rows = [("mixed", rnd.choice((-1, 1)) * rnd.random() * rnd.choice(scales)) for _ in range(2000)]
    rows += [("mixed", 0.0)] * 1500 + [(None, 3.0)] * 900 + [(None, rnd.gauss(3, 1e-6)) for _ in range(700)]
    rows += [("whole", float(rnd.randint(2016, 2018))) for _ in range(500)]
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 0.999, 1.0]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r[0]: r[1:] for r in exact_quantiles(df, ["g"], "v", probs).collect()}
    for g in ("mixed", None, "whole"):
        values = [v for k, v in rows if k == g]
        assert got[g][0] == len(values)
        assert np.allclose(got[g][1:], np.quantile(values, probs), rtol=1e-12, atol=0)
    overall = exact_quantiles(df, [], "v", [0.5], ["median"]).first()
    assert overall["median"] == pytest.approx(np.median([v for _, v in rows]), rel=1e-12)


@pytest.mark.parametrize("max_group_rows", [1_000_000, 500])
def test_rank_in_groups_matches_sorting_with_a_hot_group(spark, max_group_rows):
    rnd = random.Random(3)
    rows = [("hot", rnd.randint(0, 50), f"id{i:05d}") for i in range(3000)]
    rows += [(f"g{i % 7}", rnd.randint(0, 50), f"id{i + 5000:05d}") for i in range(300)]
    df = spark.createDataFrame(rows, "g string, t int, id string")
    got = {r["id"]: (r["rank"], r["before"]) for r in rank_in_groups(
        df, ["g"], ["t", "id"], running={"before": F.col("t")},
        max_group_rows=max_group_rows).collect()}
    want = {}
    for g, grp in itertools.groupby(sorted(rows), key=lambda r: r[0]):
        acc = 0
        for i, (_, t, ident) in enumerate(sorted(grp, key=lambda r: (r[1], r[2]))):
            want[ident] = (i + 1, float(acc))
            acc += t
    assert got == want


def test_robust_scaler_zero_iqr_only_centres(spark):
    df = spark.createDataFrame([(0.0, 1.0), (0.0, 2.0), (0.0, 3.0), (0.0, 10.0), (1.0, None)],
                               "z double, v double")
    model = prep.fit_robust_scaler(df, ["z", "v"])
    out = model.transform(df).collect()
    assert [r["z"] for r in out] == [-0.0, -0.0, -0.0, -0.0, 1.0] or \
        [r["z"] for r in out] == [0.0, 0.0, 0.0, 0.0, 1.0]
    assert out[0]["v"] == pytest.approx((1 - 2.5) / 3.0)
    assert out[4]["v"] is None


def test_ordered_target_encoding_example(spark):
    train = spark.createDataFrame([("1", "c", 1), ("2", "c", 0), ("3", "c", 1), ("4", "d", 0)],
                                  "row_id string, cat string, y int")
    model, enc = prep.fit_ordered_target_encoder(train, ["cat"], "y", "row_id")
    model.prior = 0.5
    model2, enc2 = prep.fit_ordered_target_encoder(train.where(F.col("cat") == "c"), ["cat"], "y",
                                                   "row_id")
    got = {r["row_id"]: r["cat"] for r in enc2.collect()}
    p = 2 / 3
    assert got == pytest.approx({"1": p, "2": (1 + p) / 2, "3": (1 + p) / 3})
    hold = spark.createDataFrame([("9", "c"), ("8", "zz")], "row_id string, cat string")
    scored = {r["row_id"]: r["cat"] for r in model2.transform(hold).collect()}
    assert scored == pytest.approx({"9": (2 + p) / 4, "8": p})


def test_holdout_quotas_and_split_shares(spark):
    assert holdout_quotas({0: 9, 1: 1}, 0.3) == {0: 3, 1: 0} or \
        sum(holdout_quotas({0: 9, 1: 1}, 0.3).values()) == 3
    rows = [(f"r{i:04d}", 1 if i % 10 == 0 else 0) for i in range(1000)]
    df = spark.createDataFrame(rows, "row_id string, repeat_customer int")
    a = stratified_holdout(df, test_size=0.3, seed=0)
    got = {r[0]: r[1] for r in a.where("is_holdout").groupBy("repeat_customer").count().collect()}
    assert sum(got.values()) == 300 and abs(got[1] - 30) < 1
    b = stratified_holdout(df.repartition(5), test_size=0.3, seed=0)
    assert sorted(r[0] for r in a.where("is_holdout").select("row_id").collect()) == \
        sorted(r[0] for r in b.where("is_holdout").select("row_id").collect())
    folds = stratified_folds(df, k=3).groupBy("repeat_customer", "fold").count().collect()
    for label in (0, 1):
        sizes = [r[2] for r in folds if r[0] == label]
        assert max(sizes) - min(sizes) <= 1


def test_nearest_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(0)
    pts = rng.integers(0, 4, size=(120, 3)).astype(float)
    rows = [(f"r{i:03d}", [float(x) for x in p]) for i, p in enumerate(pts)]
    df = spark.createDataFrame(rows, "row_id string, features array<double>")
    got = nearest_neighbours(df, df, 5, block_rows=32).collect()
    got_map = {}
    for r in got:
        got_map.setdefault(r["q_id"], []).append((r["nn_rank"], r["r_id"]))
    for i, (qid, q) in enumerate(rows):
        cand = sorted((math.dist(q, v), rid) for rid, v in rows if rid != qid)[:5]
        assert [rid for _, rid in sorted(got_map[qid])] == [rid for _, rid in cand]
