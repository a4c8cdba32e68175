"""AdaBoost (Freund and Schapire 1997) over one-split decision trees.

Each round fits an MLlib depth-1 tree with row weights, then multiplies the
weights of misclassified rows by exp(alpha) and renormalises; the loop runs
on the driver, each round is a distributed fit.  SAMME with two classes.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.plans.features import LABEL


def fit_adaboost(train: DataFrame, params: dict):
    rounds = int(params.get("n_estimators", 50))
    rate = float(params.get("learning_rate", 1.0))
    data = train.select("row_id", F.col(LABEL).alias("label"),
                        array_to_vector("features").alias("features"))
    n = data.count()
    data = data.withColumn("weight", F.lit(1.0 / n)).checkpoint(eager=True)
    stumps, alphas = [], []
    for _ in range(rounds):
        tree = DecisionTreeClassifier(maxDepth=1, weightCol="weight", seed=0).fit(data)
        pred = tree.transform(data).withColumn("__miss", (F.col("prediction") != F.col("label")).cast("double"))
        err = pred.agg((F.sum(F.col("weight") * F.col("__miss")) / F.sum("weight"))).first()[0] or 0.0
        if err <= 0:
            stumps.append(tree)
            alphas.append(1.0)
            break
        if err >= 0.5:
            if not stumps:
                stumps.append(tree)
                alphas.append(0.0)
            break
        alpha = rate * math.log((1 - err) / err)
        stumps.append(tree)
        alphas.append(alpha)
        data = pred.select("row_id", "label", "features",
                           (F.col("weight") * F.exp(F.lit(alpha) * F.col("__miss"))).alias("weight"))
        total = data.agg(F.sum("weight")).first()[0]
        data = data.withColumn("weight", F.col("weight") / F.lit(total)).checkpoint(eager=True)
    return stumps, {"alphas": alphas}


def adaboost_score(stumps, alphas, feats: DataFrame) -> DataFrame:
    """probability = logistic of the weighted vote margin (two classes)."""
    keep = [c for c in ("row_id", LABEL) if c in feats.columns]
    x = feats.withColumn("features", array_to_vector("features")).withColumn("__m", F.lit(0.0))
    for i, (tree, a) in enumerate(zip(stumps, alphas)):
        tree = tree.copy()
        tree.setPredictionCol(f"__p{i}").setProbabilityCol(f"__pr{i}").setRawPredictionCol(f"__r{i}")
        x = tree.transform(x)
        x = x.withColumn("__m", F.col("__m") + F.lit(a) * (2 * F.col(f"__p{i}") - 1)).drop(
            f"__p{i}", f"__pr{i}", f"__r{i}")
    total = sum(abs(a) for a in alphas) or 1.0
    return x.select(*keep, (1 / (1 + F.exp(-2 * F.col("__m") / F.lit(total)))).alias("probability"))
