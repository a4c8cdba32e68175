"""Repeat-purchase model pipeline: preprocessing, oversampling, classifier.

``fit_pipeline`` fits, on training rows only, the iterative imputer and
robust scaler of the numeric block and the ordered target encoder of the
categorical block, assembles one feature vector per row (numeric block
first), oversamples the minority class with ADASYN, and fits the classifier.
The saved model holds the fitted preprocessing and the classifier; the
sampler is used only while fitting.  Scoring applies the saved stages to each
row independently.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.ml import prep
from ordersight.ml.newton_trees import fit_newton_trees, margin
from ordersight.ml.sampling import NoBoundaryError, adasyn_oversample, smote_oversample
from ordersight.plans.features import CATEGORICAL, LABEL, NUMERIC
from ordersight.session import cut_lineage

FEATURE_NAMES = NUMERIC + CATEGORICAL
ROWS_PER_PARTITION = 100_000
BOOSTED = ("boosted_trees", "balanced_trees")


@dataclass
class Preprocessor:
    imputer: prep.IterativeImputerModel
    scaler: prep.RobustScalerModel
    encoder: prep.OrderedTargetEncoderModel

    def _numeric(self, df: DataFrame) -> DataFrame:
        return self.scaler.transform(self.imputer.transform(df))

    def transform(self, df: DataFrame) -> DataFrame:
        """Scoring path: row_id (and label when present) plus ``features``."""
        keep = ["row_id"] + ([LABEL] if LABEL in df.columns else [])
        x = prep.fill_missing_categories(df.select(*keep, *FEATURE_NAMES), CATEGORICAL)
        x = self.encoder.transform(self._numeric(x))
        return x.select(*keep, F.array(*[F.col(c).cast("double") for c in FEATURE_NAMES])
                        .alias("features"))

    def save(self, spark: SparkSession, path: str) -> None:
        self.encoder.sums.write.mode("overwrite").parquet(f"{path}/encoder_sums")
        meta = {"imputer": self.imputer.to_json(), "scaler": self.scaler.to_json(),
                "encoder": {"cols": self.encoder.cols, "prior": self.encoder.prior,
                            "a": self.encoder.a}}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode(
            "overwrite").text(f"{path}/meta")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "Preprocessor":
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        enc = meta["encoder"]
        sums = spark.read.parquet(f"{path}/encoder_sums")
        return Preprocessor(prep.IterativeImputerModel.from_json(meta["imputer"]),
                            prep.RobustScalerModel.from_json(meta["scaler"]),
                            prep.OrderedTargetEncoderModel(enc["cols"], enc["prior"], sums, enc["a"]))


def fit_preprocessor(train: DataFrame, max_iter: int = 10) -> tuple[Preprocessor, DataFrame]:
    """Fit on training rows; returns the model and the training rows'
    features (categoricals encoded in row_id order, without leakage)."""
    x = prep.fill_missing_categories(train.select("row_id", LABEL, *FEATURE_NAMES), CATEGORICAL)
    imputer = prep.fit_iterative_imputer(x, NUMERIC, max_iter=max_iter)
    # Written once, since the scaler and the encoder read the rows several times.
    imputed = cut_lineage(imputer.transform(x))
    scaler = prep.fit_robust_scaler(imputed, NUMERIC)
    scaled = scaler.transform(imputed)
    encoder, encoded = prep.fit_ordered_target_encoder(scaled, CATEGORICAL, LABEL, "row_id")
    feats = encoded.select("row_id", LABEL, F.array(*[F.col(c).cast("double")
                                                      for c in FEATURE_NAMES]).alias("features"))
    return Preprocessor(imputer, scaler, encoder), cut_lineage(feats)


def balanced_weights(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Adds ``weight``: n / (2 * rows of the row's class)."""
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    n = sum(counts.values())
    w = F.lit(1.0)
    for c, k in counts.items():
        w = F.when(F.col(label) == c, F.lit(n / (len(counts) * k))).otherwise(w)
    return df.withColumn("weight", w)


def class_weight_table(spark: SparkSession, counts: dict[int, int], mode="balanced") -> DataFrame:
    n = sum(counts.values())
    rows = []
    for c in sorted(counts):
        if mode == "balanced":
            w = n / (2 * counts[c])
        else:
            w = 1.0 if c == 0 else float(mode)
        rows.append((int(c), int(counts[c]), float(w)))
    return spark.createDataFrame(rows, "repeat_customer int, rows bigint, weight double")


# ---------------------------------------------------------------- classifiers
@dataclass
class ModelSpec:
    """A classifier and its settings."""

    kind: str
    params: dict = field(default_factory=dict)


def _estimator(spec: ModelSpec, n_train: int, n_features: int):
    from pyspark.ml import classification as C
    p = dict(spec.params)
    if spec.kind == "logistic":
        penalty = p.get("penalty", "l2")
        c = float(p.get("C", 1.0))
        reg = 0.0 if penalty == "none" else 1.0 / (c * n_train)
        alpha = {"l2": 0.0, "l1": 1.0, "elasticnet": float(p.get("l1_ratio", 0.5)),
                 "none": 0.0}[penalty]
        est = C.LogisticRegression(regParam=reg, elasticNetParam=alpha, standardization=False,
                                   fitIntercept=True, maxIter=int(p.get("max_iter", 100)),
                                   tol=float(p.get("tol", 1e-4)))
        if p.get("class_weight", "balanced") == "balanced":
            est.setWeightCol("weight")
        return est
    if spec.kind == "random_forest":
        return C.RandomForestClassifier(numTrees=int(p.get("n_estimators", 100)),
                                        maxDepth=int(p.get("max_depth", 10)),
                                        seed=int(p.get("random_state", 42)))
    if spec.kind == "gaussian_nb":
        return C.NaiveBayes(modelType="gaussian")
    if spec.kind == "mlp":
        hidden = [int(h) for h in p.get("hidden_layer_sizes", [100])]
        return C.MultilayerPerceptronClassifier(layers=[n_features, *hidden, 2],
                                                maxIter=int(p.get("max_iter", 200)),
                                                seed=int(p.get("random_state", 0)))
    raise ValueError(f"unknown classifier kind {spec.kind!r}")


def _weights_for(spec: ModelSpec, df: DataFrame) -> DataFrame:
    if spec.kind == "boosted_trees":
        pos = float(spec.params.get("scale_pos_weight", 1.0))
        return df.withColumn("weight", F.when(F.col(LABEL) == 1, F.lit(pos)).otherwise(F.lit(1.0)))
    if spec.kind in ("logistic", "balanced_trees"):
        if spec.kind == "logistic" and spec.params.get("class_weight", "balanced") != "balanced":
            return df.withColumn("weight", F.lit(1.0))
        return balanced_weights(df)
    return df


@dataclass
class FittedModel:
    """Fitted preprocessing plus classifier; scores rows independently."""

    name: str
    spec: ModelSpec
    pre: Preprocessor
    clf: object
    extra: dict = field(default_factory=dict)

    def score(self, df: DataFrame) -> DataFrame:
        """row_id (label kept when present), probability of 1, prediction."""
        feats = self.pre.transform(df)
        return score_features(self, feats)

    def save(self, spark: SparkSession, path: str) -> None:
        self.pre.save(spark, f"{path}/preprocessor")
        meta = {"name": self.name, "kind": self.spec.kind, "params": self.spec.params}
        if "feature_means" in self.extra:
            meta["feature_means"] = self.extra["feature_means"]
        if self.spec.kind == "adaboost":
            meta["alphas"] = self.extra["alphas"]
            for i, stump in enumerate(self.clf):
                stump.write().overwrite().save(f"{path}/stump_{i:04d}")
        elif self.spec.kind in BOOSTED:
            meta["trees"] = self.clf
        elif self.spec.kind == "knn":
            self.clf.write.mode("overwrite").parquet(f"{path}/reference_rows")
        else:
            self.clf.write().overwrite().save(f"{path}/classifier")
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode(
            "overwrite").text(f"{path}/model_meta")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "FittedModel":
        from pyspark.ml import classification as C
        try:
            meta = json.loads(spark.read.text(f"{path}/model_meta").first()[0])
        except Exception as exc:
            raise FileNotFoundError(f"no saved model at {path}") from exc
        spec = ModelSpec(meta["kind"], meta["params"])
        pre = Preprocessor.load(spark, f"{path}/preprocessor")
        extra = {k: meta[k] for k in ("feature_means",) if k in meta}
        if spec.kind == "adaboost":
            extra["alphas"] = meta["alphas"]
            clf = [C.DecisionTreeClassificationModel.load(f"{path}/stump_{i:04d}")
                   for i in range(len(meta["alphas"]))]
        elif spec.kind in BOOSTED:
            clf = meta["trees"]
        elif spec.kind == "knn":
            clf = spark.read.parquet(f"{path}/reference_rows")
        else:
            loader = {"logistic": C.LogisticRegressionModel,
                      "random_forest": C.RandomForestClassificationModel,
                      "gaussian_nb": C.NaiveBayesModel,
                      "mlp": C.MultilayerPerceptronClassificationModel}[spec.kind]
            clf = loader.load(f"{path}/classifier")
        return FittedModel(meta["name"], spec, pre, clf, extra)


def score_features(model: FittedModel, feats: DataFrame) -> DataFrame:
    keep = [c for c in ("row_id", LABEL) if c in feats.columns]
    if model.spec.kind == "adaboost":
        from ordersight.ml.boosting import adaboost_score
        prob = adaboost_score(model.clf, model.extra["alphas"], feats)
    elif model.spec.kind == "knn":
        from ordersight.ml.knn import knn_score
        prob = knn_score(model.clf, feats, model.spec.params)
    elif model.spec.kind in BOOSTED:
        prob = feats.select(*keep, (1 / (1 + F.exp(-margin(model.clf, F.col("features"))))).alias("probability"))
    else:
        out = model.clf.transform(feats.withColumn("features", array_to_vector("features")))
        prob = out.select(*keep, vector_to_array("probability")[1].alias("probability"))
    prob = prob.withColumn("probability", F.least(F.lit(1.0), F.greatest(F.lit(0.0),
                                                                          F.col("probability"))))
    return prob.select(*keep, "probability",
                       (F.col("probability") > 0.5).cast("int").alias("prediction"))


def oversampled(feats: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Training features plus ADASYN rows (synthetic row ids are prefixed).

    ADASYN weights minority rows by the majority rows near them.  Where there
    are none at all, every minority row counts the same, which is SMOTE."""
    try:
        synth = adasyn_oversample(feats, LABEL, k, seed, "row_id", "features")
    except NoBoundaryError:
        synth = smote_oversample(feats, LABEL, k, seed, "row_id", "features")
    synth = synth.select(F.concat(F.lit("synthetic:"), F.col("seed_row_id"), F.lit(":"),
                                  F.monotonically_increasing_id().cast("string")).alias("row_id"),
                         F.col(LABEL), "features")
    return cut_lineage(feats.select("row_id", LABEL, "features").unionByName(synth))


def fit_classifier(spec: ModelSpec, train_feats: DataFrame):
    """Fit the classifier of ``spec`` on assembled training features."""
    n_train = train_feats.count()
    if spec.kind == "adaboost":
        from ordersight.ml.boosting import fit_adaboost
        return fit_adaboost(train_feats, spec.params)
    if spec.kind == "knn":
        return train_feats.select("row_id", LABEL, "features"), {}
    if spec.kind in BOOSTED:
        rows = _weights_for(spec, train_feats)
        return fit_newton_trees(rows.coalesce(max(1, math.ceil(n_train / ROWS_PER_PARTITION))), LABEL,
                                spec.params), {}
    data = _weights_for(spec, train_feats).withColumn("features", array_to_vector("features"))
    data = data.withColumnRenamed(LABEL, "label") if LABEL != "label" else data
    # Iterative learners run one or more jobs per iteration: small partitions
    # are joined to about ROWS_PER_PARTITION rows, large ones stay as they are.
    data = data.coalesce(max(1, math.ceil(n_train / ROWS_PER_PARTITION))).persist()
    try:
        return _estimator(spec, n_train, len(FEATURE_NAMES)).fit(data), {}
    finally:
        data.unpersist()


def fit_pipeline(name: str, spec: ModelSpec, train: DataFrame, oversample: bool = True,
                 max_iter: int = 10) -> FittedModel:
    """Fit preprocessing, ADASYN and the classifier on ``train`` only."""
    pre, feats = fit_preprocessor(train, max_iter)
    data = oversampled(feats) if oversample else feats
    clf, extra = fit_classifier(spec, data)
    if spec.kind == "logistic":
        means = feats.select(*[F.avg(F.col("features")[i]) for i in range(len(FEATURE_NAMES))]).first()
        extra = {**extra, "feature_means": list(means)}
    return FittedModel(name, spec, pre, clf, extra)
