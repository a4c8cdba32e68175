"""Target lists, gains and looking back, on small rows."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from ordersight import catalog
from ordersight.ml.pipeline import fit_pipeline
from ordersight.plans.features import LABEL
from ordersight.plans.modelling import PRESETS


@pytest.fixture(scope="module")
def saved_logistic(spark, sf0001, tmp_path_factory):
    """The folder of a saved model, with its holdout rows."""
    path = str(tmp_path_factory.mktemp("models"))
    data = catalog._holdout_rows(spark, sf0001)
    fit_pipeline("logistic", PRESETS["logistic"], data.where("not is_holdout")).save(spark, f"{path}/logistic")
    return path, data.where("is_holdout")


def test_effects_add_up_to_the_log_odds(spark, sf0001, saved_logistic):
    path, _ = saved_logistic
    chances = {r[0]: r.probability for r in catalog.score_recent_buyers(spark, sf0001, path).collect()}
    found = catalog.explain_recent_buyers(spark, sf0001, path).toPandas()
    assert set(found.customer_unique_id) == set(chances) and len(found) == 27 * len(chances)
    sums = found.groupby("customer_unique_id").effect.sum()
    constants = [math.log(p / (1 - p)) - sums[person] for person, p in chances.items()]
    assert max(constants) - min(constants) < 1e-6
    for _, rows in found.groupby("customer_unique_id"):
        ordered = sorted(zip(-rows.effect.abs(), rows.feature, rows["rank"]))
        assert [r[2] for r in ordered] == list(range(1, 28))
