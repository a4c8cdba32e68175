"""Model stages: no holdout leakage, reload gives identical predictions,
oversampling quotas and shapes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ordersight import catalog as C
from ordersight.ml.pipeline import FittedModel, fit_pipeline, fit_preprocessor
from ordersight.plans import modelling as M


@pytest.fixture(scope="module")
def rows(spark, sf001):
    return C._rows(spark, sf001)


def test_holdout_size_and_shares(rows):
    h = M.holdout_view(rows)
    n = rows.count()
    import math
    assert h.where("is_holdout").count() == math.ceil(0.3 * n)


def test_reloaded_model_predicts_identically(spark, rows, tmp_path):
    data = M.with_holdout(rows)
    model = fit_pipeline("logistic", M.PRESETS["logistic"], data.where(~F.col("is_holdout")))
    hold = data.where(F.col("is_holdout"))
    before = {r["row_id"]: (r["probability"], r["prediction"]) for r in model.score(hold).collect()}
    model.save(spark, str(tmp_path / "m"))
    after = {r["row_id"]: (r["probability"], r["prediction"])
             for r in FittedModel.load(spark, str(tmp_path / "m")).score(hold).collect()}
    assert before.keys() == after.keys() == {r[0] for r in hold.select("row_id").collect()}
    for k in before:
        assert before[k][1] == after[k][1]
        assert before[k][0] == pytest.approx(after[k][0], abs=1e-12)


def test_adasyn_quotas_and_rows(rows):
    quotas = M.adasyn_quotas_view(rows)
    synth = M.adasyn_view(rows)
    q = {r["row_id"]: r["quota"] for r in quotas.collect()}
    seeds = synth.groupBy("seed_row_id").count().collect()
    assert all(q[r[0]] == r[1] for r in seeds)
    assert sum(q.values()) == synth.count()
    u = synth.agg(F.min("u"), F.max("u")).first()
    assert 0 <= u[0] and u[1] < 1


def test_smote_balances_classes(rows):
    feats = M.stand_in_features(rows)
    counts = {r[0]: r[1] for r in feats.groupBy("repeat_customer").count().collect()}
    assert M.smote_view(rows).count() == counts[0] - counts[1]


def test_scoring_does_not_prepare_the_training_rows_again(rows):
    data = M.with_holdout(rows)
    pre, _ = fit_preprocessor(data.where(~F.col("is_holdout")))
    plan = pre.transform(data.where("is_holdout"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInPandas") + plan.count("ArrowEvalPython") == 1
