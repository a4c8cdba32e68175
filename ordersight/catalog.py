"""Named jobs: each takes a SparkSession and the folder holding the raw
tables (one Parquet file per table) and returns a DataFrame.

These are the entry points a scheduler or notebook calls; they read the
tables, run the job's plan and leave execution to the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.functions.calendar import calendar_columns
from ordersight.functions.durations import floor_days
from ordersight.functions.geodesic import geodesic_km
from ordersight.operators import geo, items, orders, rollups
from ordersight.plans import features as fx
from ordersight.sources import tables as src
from ordersight.session import cut_lineage


def _tables(spark: SparkSession, root: str) -> src.Tables:
    return src.load_tables(spark, root)


# ---------------------------------------------------------------- sources
def load_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    """Row count per raw table; fails naming the first empty table."""
    t = _tables(spark, root)
    src.require_non_empty(t)
    return src.row_counts(spark, t)


def quarantine_bad_rows(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Sets unusable rows of the raw tables aside with their reasons, writes
    the clean ones next to them and reports how many each rule caught."""
    from ordersight.plans.quality import quarantine
    from ordersight.session import scratch_path
    return quarantine(spark, _tables(spark, root), out_dir or scratch_path(spark, "checked-tables"))


# ---------------------------------------------------------------- geography
def zip_centroids(spark: SparkSession, root: str) -> DataFrame:
    return geo.zip_centroids(src.read_table(spark, root, "zip_points"))


def zip_centroids_in_bounds(spark: SparkSession, root: str) -> DataFrame:
    return geo.zip_centroids_in_bounds(src.read_table(spark, root, "zip_points"))


def approx_zip_centroids(spark: SparkSession, root: str) -> DataFrame:
    return geo.approx_zip_centroids(src.read_table(spark, root, "zip_points"))


def geocoded_buyers(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    out = geo.geocode(t.buyers, geo.zip_centroids(t.zip_points), "customer_zip_code_prefix",
                      "customer_lat", "customer_lng")
    return out.select("customer_id", "customer_unique_id", "customer_zip_code_prefix",
                      "customer_lat", "customer_lng")


def geocoded_merchants(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    out = geo.geocode(t.merchants, geo.zip_centroids(t.zip_points), "seller_zip_code_prefix",
                      "seller_lat", "seller_lng")
    return out.select("seller_id", "seller_zip_code_prefix", "seller_lat", "seller_lng")


def buyer_merchant_distance(spark: SparkSession, root: str) -> DataFrame:
    """Distance between each order's buyer and its priciest line's seller."""
    t = _tables(spark, root)
    centroids = geo.zip_centroids(t.zip_points)
    buyers = geo.geocode(t.buyers.select("customer_id", "customer_zip_code_prefix"), centroids,
                         "customer_zip_code_prefix", "customer_lat", "customer_lng")
    enriched = items.enriched_order_lines(t.order_lines, t.products, t.category_names, t.merchants)
    priciest = items.priciest_line(items.collapse_categories(enriched))
    base = orders.distinct_orders(t.shop_orders.select("order_id", "customer_id"))
    rows = base.join(buyers, "customer_id", "inner").join(
        priciest.select("order_id", "seller_zip_code_prefix"), "order_id", "inner")
    rows = geo.geocode(rows, centroids, "seller_zip_code_prefix", "seller_lat", "seller_lng")
    rows = geodesic_km(rows, "customer_lat", "customer_lng", "seller_lat", "seller_lng",
                       "customer_seller_dist")
    return rows.select("order_id", "customer_lat", "customer_lng", "seller_lat", "seller_lng",
                       "customer_seller_dist")


# ---------------------------------------------------------------- people
def buyer_orders(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return orders.buyer_orders(t.buyers, t.shop_orders)


def orders_per_person(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return orders.orders_per_person(orders.buyer_orders(t.buyers, t.shop_orders))


def _person_counts(t: src.Tables) -> DataFrame:
    """Per person: distinct orders and buyer-order rows."""
    bo = orders.buyer_orders(t.buyers, t.shop_orders)
    per_order = bo.groupBy(orders.PERSON, "order_id").agg(F.count(F.lit(1)).alias("__r"))
    return per_order.groupBy(orders.PERSON).agg(
        F.count("order_id").alias("n_orders"), F.sum("__r").alias("rows"))


def orders_per_person_counts(spark: SparkSession, root: str) -> DataFrame:
    per = _person_counts(_tables(spark, root))
    return per.groupBy("n_orders").agg(F.count(F.lit(1)).alias("people"),
                                       F.sum("rows").cast("bigint").alias("order_rows"))


def multi_order_share(spark: SparkSession, root: str) -> DataFrame:
    per = _person_counts(_tables(spark, root))
    multi = F.col("n_orders") > 1
    agg = per.agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(multi, F.col("rows"))), F.lit(0)).cast("bigint").alias("multi_order_rows"),
        F.count(F.lit(1)).alias("people"),
        F.count_if(multi).alias("multi_order_people"))
    return agg.select(
        "rows", "multi_order_rows",
        (F.lit(100.0) * F.col("multi_order_rows") / F.col("rows")).alias("row_percent"),
        "people", "multi_order_people",
        (F.lit(100.0) * F.col("multi_order_people") / F.col("people")).alias("people_percent"))


def _person_orders(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return orders.person_orders(t.shop_orders, t.buyers)


def first_purchase(spark: SparkSession, root: str) -> DataFrame:
    out = orders.first_purchase(_person_orders(spark, root))
    return out.select("order_id", orders.PERSON, orders.TS, "first_purchase_timestamp")


def first_orders(spark: SparkSession, root: str) -> DataFrame:
    return orders.first_orders(_person_orders(spark, root)).select(
        "order_id", orders.PERSON, orders.TS)


def multi_order_rows(spark: SparkSession, root: str) -> DataFrame:
    return orders.multi_order_rows(_person_orders(spark, root)).select(
        "order_id", orders.PERSON, orders.TS, "n_orders")


def order_timeline(spark: SparkSession, root: str) -> DataFrame:
    return orders.order_timeline(_person_orders(spark, root))


def second_order_gap(spark: SparkSession, root: str) -> DataFrame:
    return orders.second_order_gap(_person_orders(spark, root))


def repeat_labels(spark: SparkSession, root: str) -> DataFrame:
    return orders.repeat_labels(_person_orders(spark, root), fx.DAYS)


def eligible_first_purchases(spark: SparkSession, root: str) -> DataFrame:
    return orders.eligible_first_purchases(_person_orders(spark, root), fx.DAYS)


def repeat_rate_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Share of eligible first-time buyers who order again within 183 days,
    by month of first purchase; each person counts once."""
    labels = orders.repeat_labels(_person_orders(spark, root), fx.DAYS).where(F.col("eligible"))
    month = F.trunc(F.col("first_purchase").cast("date"), "month").alias("first_month")
    agg = labels.groupBy(month).agg(F.count(F.lit(1)).alias("people"),
                                    F.sum("repeat_customer").cast("bigint").alias("repeaters"))
    return agg.withColumn("repeat_share", F.col("repeaters") / F.col("people"))


# ---------------------------------------------------------------- orders
def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    o = orders.distinct_orders(src.read_table(spark, root, "shop_orders").select(
        "order_id", orders.TS))
    return o.select("order_id", *[c.alias(n) for n, c in calendar_columns(F.col(orders.TS)).items()])


def delivery_durations(spark: SparkSession, root: str) -> DataFrame:
    o = orders.distinct_orders(src.read_table(spark, root, "shop_orders").select(
        "order_id", orders.TS, "order_estimated_delivery_date", "order_delivered_customer_date"))
    ts, est = F.col(orders.TS), F.col("order_estimated_delivery_date")
    done = F.col("order_delivered_customer_date")
    return o.select("order_id", floor_days(ts, est).alias("purchase_to_est_delivery"),
                    floor_days(est, done).alias("est_delivery_to_actual"),
                    floor_days(ts, done).alias("purchase_to_actual"))


# ---------------------------------------------------------------- lines
def translated_products(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return items.translated_products(t.products, t.category_names)


def _enriched(t: src.Tables) -> DataFrame:
    return items.enriched_order_lines(t.order_lines, t.products, t.category_names, t.merchants)


def enriched_order_lines(spark: SparkSession, root: str) -> DataFrame:
    return _enriched(_tables(spark, root))


def collapsed_categories(spark: SparkSession, root: str) -> DataFrame:
    return items.collapsed_categories(_enriched(_tables(spark, root)), fx.KEEP_CATEGORIES)


def items_per_order(spark: SparkSession, root: str) -> DataFrame:
    return items.items_per_order(src.read_table(spark, root, "order_lines"))


def order_totals(spark: SparkSession, root: str) -> DataFrame:
    return items.order_totals(src.read_table(spark, root, "order_lines"))


def priciest_line(spark: SparkSession, root: str) -> DataFrame:
    enriched = _enriched(_tables(spark, root))
    return items.priciest_line(items.collapse_categories(enriched, fx.KEEP_CATEGORIES))


def review_rollup(spark: SparkSession, root: str) -> DataFrame:
    return rollups.review_rollup(src.read_table(spark, root, "order_reviews"))


def review_text(spark: SparkSession, root: str) -> DataFrame:
    return rollups.review_text(src.read_table(spark, root, "order_reviews"))


def payment_rollup(spark: SparkSession, root: str) -> DataFrame:
    return rollups.payment_rollup(src.read_table(spark, root, "order_payments"))


def order_facts(spark: SparkSession, root: str) -> DataFrame:
    return fx.order_facts(_tables(spark, root))


# ---------------------------------------------------------------- feature table
def prepared_table(spark: SparkSession, root: str, with_ids: bool = False) -> DataFrame:
    """The prepared first-order table over the raw tables under ``root``."""
    t = _tables(spark, root)
    return fx.first_order_features_with_ids(t) if with_ids else fx.first_order_features(t)


def first_order_features(spark: SparkSession, root: str) -> DataFrame:
    """Reads and checks the nine tables, builds the prepared table, writes it
    to a fresh folder under the shared checkpoint folder and returns it read
    back from there."""
    from ordersight.plans.prepare import prepare_features
    return prepare_features(spark, root)


def point_in_time_features(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """The training table as the shop knew it 30 days after each first
    purchase; writes it and returns the written copy."""
    from ordersight.plans import snapshot
    from ordersight.session import scratch_path
    from ordersight.sources.sinks import write_table
    path = out_path or scratch_path(spark, "point-in-time-features")
    write_table(snapshot.point_in_time_features(_tables(spark, root)), path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- profiles and reports
def _prepared(spark: SparkSession, root: str) -> DataFrame:
    """The prepared table, written once to the shared checkpoint folder so
    every report over it starts from the written copy."""
    return cut_lineage(fx.first_order_features(_tables(spark, root)))


def label_counts(spark: SparkSession, root: str) -> DataFrame:
    from ordersight.plans import reports
    return reports.value_counts(_prepared(spark, root), fx.LABEL)


def payment_type_counts(spark: SparkSession, root: str) -> DataFrame:
    from ordersight.plans import reports
    return reports.value_counts(_prepared(spark, root), "payment_type")


def status_counts(spark: SparkSession, root: str) -> DataFrame:
    from ordersight.plans import reports
    return reports.value_counts(_prepared(spark, root), "order_status")


def weekday_counts(spark: SparkSession, root: str) -> DataFrame:
    from ordersight.plans import reports
    return reports.value_counts(_prepared(spark, root), "day_of_week")


def state_counts(spark: SparkSession, root: str) -> DataFrame:
    from ordersight.plans import reports
    return reports.state_counts(_prepared(spark, root))


def duplicate_feature_report(spark: SparkSession, root: str) -> DataFrame:
    from ordersight.plans import profile
    return profile.duplicate_report(fx.first_order_rows(_tables(spark, root)))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    from ordersight.plans import profile
    return profile.null_profile(_prepared(spark, root))


def missing_patterns(spark: SparkSession, root: str) -> DataFrame:
    from ordersight.plans import profile
    return profile.missing_patterns(_prepared(spark, root))


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    from ordersight.plans import profile
    return profile.column_profile(_prepared(spark, root))


def box_stats(spark: SparkSession, root: str) -> DataFrame:
    from ordersight.plans import profile
    return profile.box_stats(_prepared(spark, root))


def approx_box_stats(spark: SparkSession, root: str) -> DataFrame:
    from ordersight.plans import profile
    return profile.approx_box_stats(_prepared(spark, root))


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    from ordersight.plans import profile
    return profile.correlation_matrix(_prepared(spark, root))


def feature_histograms(spark: SparkSession, root: str) -> DataFrame:
    from ordersight.plans import profile
    return profile.feature_histograms(_prepared(spark, root))


def payment_breakdown(spark: SparkSession, root: str) -> DataFrame:
    from ordersight.plans import reports
    return reports.payment_breakdown(_prepared(spark, root))


def status_breakdown(spark: SparkSession, root: str) -> DataFrame:
    from ordersight.plans import reports
    return reports.status_breakdown(_prepared(spark, root))


def category_breakdown(spark: SparkSession, root: str) -> DataFrame:
    from ordersight.plans import reports
    return reports.category_breakdown(_prepared(spark, root))


def quantity_breakdown(spark: SparkSession, root: str) -> DataFrame:
    from ordersight.plans import reports
    return reports.quantity_breakdown(_prepared(spark, root))


def top_categories_by_label(spark: SparkSession, root: str) -> DataFrame:
    from ordersight.plans import reports
    return reports.top_categories_by_label(_prepared(spark, root))


def category_frequency(spark: SparkSession, root: str) -> DataFrame:
    from ordersight.plans import reports
    return reports.category_frequency(_prepared(spark, root))


def category_pivot(spark: SparkSession, root: str) -> DataFrame:
    from ordersight.plans import reports
    return reports.category_pivot(_prepared(spark, root))


def monthly_cohorts(spark: SparkSession, root: str) -> DataFrame:
    from ordersight.plans import reports
    return reports.monthly_cohorts(_prepared(spark, root))


def delivery_by_label(spark: SparkSession, root: str) -> DataFrame:
    from ordersight.plans import reports
    return reports.delivery_by_label(_prepared(spark, root))


def top_payments(spark: SparkSession, root: str) -> DataFrame:
    from ordersight.plans import reports
    return reports.top_rows(_prepared(spark, root), "payment_value", 1,
                            ["product_category_name", "item_quantity", "payment_value"])


def top_freight(spark: SparkSession, root: str) -> DataFrame:
    from ordersight.plans import reports
    return reports.top_rows(_prepared(spark, root), "total_freight_value", 1,
                            ["product_category_name", "item_quantity", "total_price",
                             "total_freight_value"])


def rule_metrics(spark: SparkSession, root: str) -> DataFrame:
    from ordersight.plans import reports
    return reports.rule_metrics(_prepared(spark, root))


def score_auc(spark: SparkSession, root: str) -> DataFrame:
    from ordersight.plans import reports
    return reports.score_auc(_prepared(spark, root))


def second_order_gap_cdf(spark: SparkSession, root: str) -> DataFrame:
    from ordersight.plans.cohorts import gap_cdf
    t = _tables(spark, root)
    gaps = orders.second_order_gap(orders.person_orders(t.shop_orders, t.buyers))
    return gap_cdf(gaps, orders.buyer_orders(t.buyers, t.shop_orders))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many of each month's new buyers come back, and what they have
    spent by each month since."""
    from ordersight.plans import cohorts
    t = _tables(spark, root)
    return cohorts.cohort_retention(orders.person_orders(t.shop_orders, t.buyers),
                                    rollups.payment_rollup(t.order_payments))


# ---------------------------------------------------------------- modelling
def _rows(spark: SparkSession, root: str) -> DataFrame:
    """The prepared table with row_id, written once to the shared checkpoint
    folder for the fits that follow."""
    return cut_lineage(fx.first_order_features_with_ids(_tables(spark, root)))


def stratified_holdout(spark: SparkSession, root: str) -> DataFrame:
    from ordersight.plans import modelling as M
    return M.holdout_view(_rows(spark, root))


def stratified_folds(spark: SparkSession, root: str) -> DataFrame:
    from ordersight.plans import modelling as M
    return M.folds_view(_rows(spark, root), 5)


def impute_missing_categories(spark: SparkSession, root: str) -> DataFrame:
    from ordersight.plans import modelling as M
    return M.categories_view(_rows(spark, root))


def robust_scaled_features(spark: SparkSession, root: str) -> DataFrame:
    from ordersight.plans import modelling as M
    return M.robust_scaled_view(_rows(spark, root))


def ordered_target_encoding(spark: SparkSession, root: str) -> DataFrame:
    from ordersight.plans import modelling as M
    return M.target_encoding_view(_rows(spark, root))


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    from ordersight.plans import modelling as M
    return M.class_weights_view(_rows(spark, root))


def iterative_imputation(spark: SparkSession, root: str) -> DataFrame:
    from ordersight.plans import modelling as M
    return M.imputation_view(_rows(spark, root))


def feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    from ordersight.plans import modelling as M
    return M.feature_matrix_view(_rows(spark, root))


def adasyn_quotas(spark: SparkSession, root: str) -> DataFrame:
    from ordersight.plans import modelling as M
    return M.adasyn_quotas_view(_rows(spark, root))


def adasyn_oversample(spark: SparkSession, root: str) -> DataFrame:
    from ordersight.plans import modelling as M
    return M.adasyn_view(_rows(spark, root))


def smote_oversample(spark: SparkSession, root: str) -> DataFrame:
    from ordersight.plans import modelling as M
    return M.smote_view(_rows(spark, root))


def _preset(name: str):
    def run(spark: SparkSession, root: str) -> DataFrame:
        from ordersight.plans import modelling as M
        return M.holdout_scores(_rows(spark, root), name)
    run.__name__ = f"{name}_model"
    run.__doc__ = f"Fit the {name} preset on the training part and score the holdout."
    return run


logistic_model = _preset("logistic")
boosted_trees_model = _preset("boosted_trees")
gaussian_nb_model = _preset("gaussian_nb")
mlp_model = _preset("mlp")
knn_model = _preset("knn")
adaboost_model = _preset("adaboost")
balanced_trees_model = _preset("balanced_trees")


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    from ordersight.plans import modelling as M
    return M.feature_importance(_rows(spark, root))


# ---------------------------------------------------------------- tuning and comparison
def _holdout_rows(spark: SparkSession, root: str) -> DataFrame:
    from ordersight.plans import modelling as M
    return M.with_holdout(_rows(spark, root))


def random_search(spark: SparkSession, root: str) -> DataFrame:
    """Five sampled settings per model scored by 3-fold ROC AUC."""
    from ordersight.ml import tuning
    from ordersight.ml.split import stratified_folds
    train = _holdout_rows(spark, root).where(~F.col("is_holdout"))
    rows, _ = tuning.random_search(cut_lineage(stratified_folds(train, fx.LABEL, 3)))
    return spark.createDataFrame(rows, "model string, candidate int, settings string, "
                                       "mean_test_roc_auc double, mean_train_roc_auc double, rank int")


def cross_validation(spark: SparkSession, root: str) -> DataFrame:
    """Five-fold fit time, score time and metrics of each tuned model."""
    from ordersight.ml import tuning
    from ordersight.ml.split import stratified_folds
    train = _holdout_rows(spark, root).where(~F.col("is_holdout"))
    _, best = tuning.random_search(cut_lineage(stratified_folds(train, fx.LABEL, 3)))
    cv = tuning.cross_validate(cut_lineage(stratified_folds(train, fx.LABEL, 5)), best, 5)
    rows = [(n, ft, st, m["accuracy"], m["precision"], m["recall"], m["f1"], m["roc_auc"])
            for n, ft, st, m in cv]
    return spark.createDataFrame(rows, "model string, fit_time double, score_time double, "
                                       "test_accuracy double, test_precision double, "
                                       "test_recall double, test_f1 double, test_roc_auc double")


def train_and_compare(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Tune, cross-validate, evaluate, save, reload and re-evaluate both
    models; writes the three metric tables next to the saved models."""
    from ordersight.ml import tuning
    from ordersight.session import scratch_path
    from ordersight.sources.sinks import write_metrics
    out_dir = model_dir or scratch_path(spark, "models")
    rows, _, _ = tuning.train_and_compare(spark, _holdout_rows(spark, root), out_dir)
    df = spark.createDataFrame(rows, tuning.METRIC_SCHEMA)
    for stage in ("cv", "holdout", "reloaded"):
        write_metrics(df.where(F.col("stage") == stage).orderBy(F.desc("roc_auc"), "model"),
                      f"{out_dir}/metrics_{stage}")
    return spark.read.option("header", True).schema(tuning.METRIC_SCHEMA).csv(
        [f"{out_dir}/metrics_{s}" for s in ("cv", "holdout", "reloaded")])


def score_saved_models(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Load every saved tuned model and report its holdout metrics, scoring
    without refitting.  Without ``model_dir`` the models are first trained
    and saved by ``train_and_compare``."""
    from ordersight.ml import tuning
    from ordersight.ml.pipeline import FittedModel
    from ordersight.session import scratch_path
    from ordersight.sources.sinks import write_metrics
    hold = _holdout_rows(spark, root).where(F.col("is_holdout"))
    if model_dir is None:
        model_dir = scratch_path(spark, "models")
        tuning.train_and_compare(spark, _holdout_rows(spark, root), model_dir)
    rows = []
    for name in tuning.MODELS:
        model = FittedModel.load(spark, f"{model_dir}/{name}")
        m, _ = tuning.evaluate(model, model.pre.transform(hold))
        rows.append((name, m["accuracy"], m["precision"], m["recall"], m["f1"], m["roc_auc_hard"]))
    df = spark.createDataFrame(rows, "model string, accuracy double, precision double, "
                                     "recall double, f1 double, roc_auc double")
    write_metrics(df.orderBy(F.desc("roc_auc"), "model"), f"{model_dir}/metrics_saved_models")
    return df


def score_first_orders(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Repeat probabilities of every prepared row from a saved model (the
    logistic preset, trained and saved first when no folder is given)."""
    from ordersight.ml.pipeline import FittedModel, fit_pipeline
    from ordersight.plans import modelling as M
    from ordersight.session import scratch_path
    data = M.with_holdout(_rows(spark, root))
    if model_dir is None:
        model_dir = scratch_path(spark, "models")
        model = fit_pipeline("logistic", M.PRESETS["logistic"], data.where(~F.col("is_holdout")))
        model.save(spark, f"{model_dir}/logistic")
    loaded = FittedModel.load(spark, f"{model_dir}/logistic")
    return loaded.score(data.drop(fx.LABEL)).select("row_id", "probability", "prediction")


# ---------------------------------------------------------------- campaigns and monitoring
def _tuned_logistic(spark: SparkSession, data: DataFrame, model_dir: str | None):
    """The logistic regression saved under ``model_dir``; without a folder it
    is first tuned on the training rows of ``data`` and saved."""
    from ordersight.ml import tuning
    from ordersight.ml.pipeline import FittedModel
    from ordersight.session import scratch_path
    if model_dir is None:
        model_dir = scratch_path(spark, "models")
        tuning.save_tuned(spark, data, model_dir, ["logistic"])
    return FittedModel.load(spark, f"{model_dir}/logistic")


def score_recent_buyers(spark: SparkSession, root: str, model_dir: str | None = None,
                        out_path: str | None = None) -> DataFrame:
    """First-time buyers who may still come back, by their chance to do so
    under the saved logistic regression; writes the list and returns it.
    Without ``model_dir`` the model is first tuned and saved."""
    from ordersight.plans import campaign
    from ordersight.session import scratch_path
    model = _tuned_logistic(spark, None if model_dir else _holdout_rows(spark, root), model_dir)
    path = out_path or scratch_path(spark, "target-list")
    campaign.target_list(model, _tables(spark, root)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def explain_recent_buyers(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Which features raise or lower the chance of each buyer on the target
    list.  Without ``model_dir`` the model is first tuned and saved."""
    from ordersight.plans import campaign
    model = _tuned_logistic(spark, None if model_dir else _holdout_rows(spark, root), model_dir)
    t = _tables(spark, root)
    return campaign.effects(model, fx.order_features(t, campaign.recent_buyers(t)))


def campaign_forecast(spark: SparkSession, root: str, model_dir: str | None = None,
                      out_path: str | None = None) -> DataFrame:
    """How many buyers on the target list will order again; writes the
    forecast and returns it.  Without ``model_dir`` the model is first tuned
    and saved."""
    from ordersight.plans import campaign
    from ordersight.session import scratch_path
    data = _holdout_rows(spark, root)
    model = _tuned_logistic(spark, data, model_dir)
    scored = cut_lineage(model.score(data.where("is_holdout")))
    t = _tables(spark, root)
    path = out_path or scratch_path(spark, "campaign-forecast")
    campaign.forecast(campaign.target_list(model, t), scored, t).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def campaign_gains(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Repeat customers among the best-scored 10 to 100 per cent of the
    holdout, per saved model.  Without ``model_dir`` the models are first
    tuned and saved."""
    from ordersight.ml import tuning
    from ordersight.plans import campaign
    from ordersight.session import scratch_path
    data = _holdout_rows(spark, root)
    if model_dir is None:
        model_dir = scratch_path(spark, "models")
        tuning.save_tuned(spark, data, model_dir)
    return campaign.campaign_gains(spark, data.where(F.col("is_holdout")), model_dir, tuning.MODELS)


def backtest_by_quarter(spark: SparkSession, root: str) -> DataFrame:
    """How well each quarter's first orders are scored by a model that knew
    only what was settled when the quarter began."""
    from ordersight.plans import campaign
    return campaign.backtest(_rows(spark, root))


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far the features of each month's new first orders have moved from
    those that models are trained on."""
    from ordersight.plans import drift
    return drift.feature_drift(_tables(spark, root))


# ---------------------------------------------------------------- incremental jobs
def repeat_labels_stream(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Streams the orders and returns the per-person labels after all rows."""
    from ordersight.session import scratch_path
    from ordersight.streaming.labels_stream import repeat_labels_stream as run
    return run(spark, root, work_dir or scratch_path(spark, "repeat-labels-stream"), fx.DAYS)


def feature_table_upsert(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Feeds the order-side rows in batches into a stored feature table and
    returns the table after the last committed batch."""
    from ordersight.session import scratch_path
    from ordersight.streaming.upsert import upsert_in_batches
    return upsert_in_batches(spark, root, store or scratch_path(spark, "feature-table"), 3)


# ---------------------------------------------------------------- exploration job
EXPLORATION_REPORTS = (
    "label_counts", "payment_type_counts", "status_counts", "weekday_counts", "state_counts",
    "null_profile", "missing_patterns", "column_profile", "box_stats", "correlation_matrix",
    "feature_histograms", "payment_breakdown", "status_breakdown", "category_breakdown",
    "quantity_breakdown", "top_categories_by_label", "category_frequency", "category_pivot",
    "monthly_cohorts", "delivery_by_label", "top_payments", "top_freight", "feature_importance")


def exploration_reports(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The exploration job: builds the prepared table once (written to the
    shared folder), runs every profile and report over it, writes each to
    ``out_dir/<report>`` and returns an index: report, rows, path."""
    from ordersight.plans import modelling as M
    from ordersight.plans import profile, reports
    from ordersight.plans.prepare import prepare_features
    from ordersight.session import scratch_path
    out = out_dir or scratch_path(spark, "exploration")
    table = prepare_features(spark, root, f"{out}/prepared_table")
    jobs = {
        "label_counts": lambda d: reports.value_counts(d, fx.LABEL),
        "payment_type_counts": lambda d: reports.value_counts(d, "payment_type"),
        "status_counts": lambda d: reports.value_counts(d, "order_status"),
        "weekday_counts": lambda d: reports.value_counts(d, "day_of_week"),
        "state_counts": reports.state_counts, "null_profile": profile.null_profile,
        "missing_patterns": profile.missing_patterns, "column_profile": profile.column_profile,
        "box_stats": profile.box_stats, "correlation_matrix": profile.correlation_matrix,
        "feature_histograms": profile.feature_histograms,
        "payment_breakdown": reports.payment_breakdown, "status_breakdown": reports.status_breakdown,
        "category_breakdown": reports.category_breakdown,
        "quantity_breakdown": reports.quantity_breakdown,
        "top_categories_by_label": reports.top_categories_by_label,
        "category_frequency": reports.category_frequency, "category_pivot": reports.category_pivot,
        "monthly_cohorts": reports.monthly_cohorts, "delivery_by_label": reports.delivery_by_label,
        "top_payments": lambda d: reports.top_rows(d, "payment_value", 1, [
            "product_category_name", "item_quantity", "payment_value"]),
        "top_freight": lambda d: reports.top_rows(d, "total_freight_value", 1, [
            "product_category_name", "item_quantity", "total_price", "total_freight_value"]),
        # Prepared rows are distinct, so a digest of all columns names each.
        "feature_importance": lambda d: M.feature_importance(
            d.withColumn("row_id", F.sha2(F.to_json(F.struct(*d.columns)), 256))),
    }
    index = []
    for name in EXPLORATION_REPORTS:
        path = f"{out}/{name}"
        jobs[name](table).write.mode("overwrite").parquet(path)
        index.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(index, "report string, rows bigint, path string")
