"""Modelling jobs over the prepared table: split, preprocessing views,
oversampling, classifier presets and feature importance."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.ml import prep, split
from ordersight.ml.pipeline import (FEATURE_NAMES, ModelSpec, class_weight_table, fit_pipeline,
                                    fit_preprocessor)
from ordersight.ml.sampling import adasyn_oversample, adasyn_quotas, smote_oversample
from ordersight.plans.features import CATEGORICAL, LABEL, NUMERIC
from ordersight.session import cut_lineage

TEST_SIZE = 0.3
SPLIT_SEED = 0


def with_holdout(rows: DataFrame) -> DataFrame:
    """Prepared rows (with row_id) plus is_holdout, written once to the
    shared checkpoint folder for reuse."""
    return cut_lineage(split.stratified_holdout(rows, LABEL, TEST_SIZE, SPLIT_SEED))


def holdout_view(rows: DataFrame) -> DataFrame:
    return with_holdout(rows).select("row_id", LABEL, "is_holdout")


def folds_view(rows: DataFrame, k: int = 5) -> DataFrame:
    train = with_holdout(rows).where(~F.col("is_holdout"))
    return split.stratified_folds(train, LABEL, k).select("row_id", LABEL, "fold")


def categories_view(rows: DataFrame) -> DataFrame:
    return prep.fill_missing_categories(rows.select("row_id", *CATEGORICAL), CATEGORICAL)


def robust_scaled_view(rows: DataFrame) -> DataFrame:
    data = with_holdout(rows)
    scaler = prep.fit_robust_scaler(data.where(~F.col("is_holdout")), NUMERIC)
    return scaler.transform(data.select("row_id", *NUMERIC)).select(
        "row_id", *[F.col(c).cast("double") for c in NUMERIC])


def target_encoding_view(rows: DataFrame) -> DataFrame:
    data = prep.fill_missing_categories(with_holdout(rows), CATEGORICAL)
    train = data.where(~F.col("is_holdout")).select("row_id", LABEL, *CATEGORICAL)
    model, encoded_train = prep.fit_ordered_target_encoder(train, CATEGORICAL, LABEL, "row_id")
    hold = model.transform(data.where(F.col("is_holdout")).select("row_id", *CATEGORICAL))
    cols = ["row_id", "is_holdout", *CATEGORICAL]
    return encoded_train.withColumn("is_holdout", F.lit(False)).select(*cols).unionByName(
        hold.withColumn("is_holdout", F.lit(True)).select(*cols))


def class_weights_view(rows: DataFrame, mode="balanced") -> DataFrame:
    train = with_holdout(rows).where(~F.col("is_holdout"))
    counts = {r[0]: r[1] for r in train.groupBy(LABEL).count().collect()}
    return class_weight_table(rows.sparkSession, counts, mode)


def imputation_view(rows: DataFrame) -> DataFrame:
    data = with_holdout(rows)
    model = prep.fit_iterative_imputer(data.where(~F.col("is_holdout")), NUMERIC)
    return model.transform(data.select("row_id", "is_holdout", *NUMERIC))


def feature_matrix_view(rows: DataFrame) -> DataFrame:
    """row_id, is_holdout, label and the assembled 27-value vector (numeric
    block first); training rows use the ordered encoding."""
    data = with_holdout(rows)
    pre, train_feats = fit_preprocessor(data.where(~F.col("is_holdout")))
    hold = pre.transform(data.where(F.col("is_holdout")))
    return train_feats.withColumn("is_holdout", F.lit(False)).unionByName(
        hold.withColumn("is_holdout", F.lit(True)))


def stand_in_features(rows: DataFrame) -> DataFrame:
    """Robust-scaled numeric vectors of training rows with no null."""
    data = with_holdout(rows)
    train = data.where(~F.col("is_holdout"))
    scaler = prep.fit_robust_scaler(train, NUMERIC)
    complete = train.dropna(subset=NUMERIC)
    scaled = scaler.transform(complete)
    return scaled.select("row_id", LABEL, F.array(*[F.col(c).cast("double") for c in NUMERIC])
                         .alias("features"))


def adasyn_quotas_view(rows: DataFrame) -> DataFrame:
    return adasyn_quotas(stand_in_features(rows), LABEL, 5)


def adasyn_view(rows: DataFrame) -> DataFrame:
    return adasyn_oversample(cut_lineage(stand_in_features(rows)), LABEL, 5, 42)


def smote_view(rows: DataFrame) -> DataFrame:
    return smote_oversample(cut_lineage(stand_in_features(rows)), LABEL, 5, 42)


# Settings of the classifier presets.
PRESETS: dict[str, ModelSpec] = {
    "logistic": ModelSpec("logistic", {"penalty": "l2", "C": 1.0, "class_weight": "balanced"}),
    "boosted_trees": ModelSpec("boosted_trees", {
        "n_estimators": 100, "learning_rate": 0.1, "max_depth": 3, "min_child_weight": 1,
        "gamma": 0.0, "colsample_bytree": 0.7, "scale_pos_weight": 1, "random_state": 0}),
    "gaussian_nb": ModelSpec("gaussian_nb", {}),
    "mlp": ModelSpec("mlp", {"hidden_layer_sizes": [100], "max_iter": 200, "random_state": 0}),
    "knn": ModelSpec("knn", {"n_neighbors": 5, "weights": "uniform", "p": 2}),
    "adaboost": ModelSpec("adaboost", {"n_estimators": 50, "learning_rate": 1.0}),
    "balanced_trees": ModelSpec("balanced_trees", {
        "learning_rate": 0.1, "max_depth": 6, "random_state": 42}),
}


def holdout_scores(rows: DataFrame, preset: str) -> DataFrame:
    """Fit the preset on the training part and score every holdout row."""
    data = with_holdout(rows)
    model = fit_pipeline(preset, PRESETS[preset], data.where(~F.col("is_holdout")))
    scored = model.score(data.where(F.col("is_holdout")))
    return scored.select("row_id", LABEL, "probability", "prediction")


def feature_importance(rows: DataFrame, k: int = 10, trees: int = 100) -> DataFrame:
    """Random-forest impurity importances of the 27 features, top ``k``."""
    from pyspark.ml.classification import RandomForestClassifier
    pre, feats = fit_preprocessor(rows)
    data = feats.select(F.col(LABEL).alias("label"), array_to_vector("features").alias("features"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=10, seed=42).fit(data)
    imp = forest.featureImportances.toArray().tolist()
    total = sum(imp) or 1.0
    ranked = sorted(zip(FEATURE_NAMES, [v / total for v in imp]), key=lambda t: (-t[1], t[0]))[:k]
    return rows.sparkSession.createDataFrame(
        [(i + 1, f, float(v)) for i, (f, v) in enumerate(ranked)],
        "rank int, feature string, importance double")
