"""Boosted trees: first split against all splits, and what they learn."""

from __future__ import annotations

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordersight.ml import newton_trees
from ordersight.ml.newton_trees import fit_newton_trees, margin


def _rows(spark, count=1500):
    draw = np.random.default_rng(0)
    x = draw.integers(0, 20, (count, 4)).astype(float)
    y = ((x[:, 1] > 11) ^ (x[:, 3] > 5)).astype(int)
    df = spark.createDataFrame([(r.tolist(), int(t), 1.0 + (i % 3)) for i, (r, t) in enumerate(zip(x, y))],
                               "features array<double>, y int, weight double")
    return df, x, y, 1.0 + np.arange(count) % 3


def test_the_first_split_saves_the_most_loss(spark):
    df, x, y, w = _rows(spark)
    tree, = fit_newton_trees(df.repartition(3), "y", {"n_estimators": 1, "max_depth": 1, "learning_rate": 1.0})
    slope, curve = w * (y - 0.5), w / 4
    leaf = lambda rows: slope[rows].sum() / (curve[rows].sum() + 1)
    saved = lambda rows: slope[rows].sum() * leaf(rows)
    best = max(((saved(x[:, f] <= t) + saved(x[:, f] > t), f, t) for f in range(4) for t in range(19)))
    assert tree[0][0] == best[1] and tree[0][2] == best[2]
    below = x[:, best[1]] <= best[2]
    assert [tree[1][5], tree[2][5]] == pytest.approx([leaf(below), leaf(~below)])


def test_trees_learn_a_rule_of_two_features_and_survive_json(spark):
    df, _, _, _ = _rows(spark)
    trees = fit_newton_trees(df.coalesce(1), "y", {"n_estimators": 25, "max_depth": 3, "learning_rate": 0.3})
    trees = json.loads(json.dumps(trees))
    right = df.select(((margin(trees, F.col("features")) > 0).cast("int") == F.col("y")).cast("int").alias("ok"))
    assert right.agg(F.avg("ok")).first()[0] > 0.97


def test_each_tree_sees_its_share_of_the_features(spark):
    df, _, _, _ = _rows(spark, 400)
    trees = fit_newton_trees(df.coalesce(1), "y", {"n_estimators": 6, "max_depth": 4, "colsample_bytree": 0.5})
    used = [{node[0] for node in tree if node[0] >= 0} for tree in trees]
    assert all(len(features) <= 2 for features in used) and len(set.union(*used)) > 2


def test_one_block_and_many_give_the_same_trees(spark):
    df, _, _, _ = _rows(spark, 600)
    params = {"n_estimators": 12, "max_depth": 2, "colsample_bytree": 0.5}
    one, many = (fit_newton_trees(rows, "y", params) for rows in (df.coalesce(1), df.repartition(3)))
    shape = lambda trees: [[tuple(node[:5]) for node in tree] for tree in trees]
    assert shape(one) == shape(many)
    assert [n[5] for t in one for n in t] == pytest.approx([n[5] for t in many for n in t])


def test_few_rows_in_several_blocks_are_boosted_as_in_many_tasks(spark, monkeypatch):
    df, _, _, _ = _rows(spark, 600)
    params = {"n_estimators": 12, "max_depth": 2, "colsample_bytree": 0.5}
    with monkeypatch.context() as m:
        m.setattr(newton_trees, "_boost_blocks", None)
        one = fit_newton_trees(df.repartition(3), "y", params)
    monkeypatch.setattr(newton_trees, "TASK_ROWS", 599)
    many = fit_newton_trees(df.repartition(3), "y", params)
    shape = lambda trees: [[tuple(node[:5]) for node in tree] for tree in trees]
    assert shape(one) == shape(many)
    assert [n[5] for t in one for n in t] == pytest.approx([n[5] for t in many for n in t])
