"""Jobs over the sample data sets compared with their reference SQL, run in
DuckDB over the same Parquet files."""

from __future__ import annotations

import pytest

from ordersight import catalog as C
from ordersight.plans import features_sql as FS
from ordersight.plans import reports_sql as RS
from tests.oracle import assert_same

PREP = ["zip_centroids", "zip_centroids_in_bounds", "geocoded_buyers", "geocoded_merchants",
        "buyer_merchant_distance", "buyer_orders", "orders_per_person", "orders_per_person_counts",
        "multi_order_share", "first_purchase", "first_orders", "multi_order_rows",
        "order_timeline", "second_order_gap", "repeat_labels", "eligible_first_purchases",
        "repeat_rate_by_month", "calendar_features", "delivery_durations", "translated_products",
        "enriched_order_lines", "collapsed_categories", "items_per_order", "order_totals",
        "priciest_line", "review_rollup", "review_text", "payment_rollup", "order_facts",
        "load_raw_tables", "cohort_retention", "point_in_time_features"]
REPORTS = ["label_counts", "payment_type_counts", "status_counts", "weekday_counts",
           "state_counts", "duplicate_feature_report", "null_profile", "missing_patterns",
           "column_profile", "box_stats", "correlation_matrix", "feature_histograms",
           "payment_breakdown", "status_breakdown", "category_breakdown", "quantity_breakdown",
           "top_categories_by_label", "category_frequency", "category_pivot", "monthly_cohorts",
           "delivery_by_label", "top_payments", "top_freight", "rule_metrics", "score_auc",
           "second_order_gap_cdf"]


def _sql(name: str) -> str:
    return getattr(FS, name.upper() + "_SQL", None) or getattr(RS, name.upper() + "_SQL")


@pytest.mark.parametrize("name", PREP)
def test_preparation_queries(spark, sf0001, name):
    assert_same(getattr(C, name)(spark, sf0001), sf0001, _sql(name))


@pytest.mark.parametrize("name", REPORTS)
def test_report_queries(spark, sf0001, name):
    assert_same(getattr(C, name)(spark, sf0001), sf0001, _sql(name))


@pytest.mark.parametrize("name", ["first_order_features", "order_facts", "repeat_labels", "cohort_retention",
                                  "point_in_time_features"])
def test_odd_rows(spark, odd, name):
    """Nulls, repeated rows and repeated keys."""
    assert_same(getattr(C, name)(spark, odd), odd, _sql(name))


def test_streamed_labels_equal_batch_labels(spark, sf0001):
    assert_same(C.repeat_labels_stream(spark, sf0001), sf0001, FS.REPEAT_LABELS_SQL)


def test_batched_upsert_equals_full_build(spark, sf0001):
    assert_same(C.feature_table_upsert(spark, sf0001), sf0001, FS.FIRST_ORDER_FEATURES_SQL)


def test_empty_table_is_named(spark, tmp_path, sf0001):
    import shutil
    from ordersight.sources.tables import EmptyTableError, TABLE_NAMES
    for t in TABLE_NAMES:
        shutil.copyfile(f"{sf0001}/{t}.parquet", tmp_path / f"{t}.parquet")
    spark.read.parquet(f"{sf0001}/order_payments.parquet").limit(0).toPandas().to_parquet(
        tmp_path / "order_payments.parquet")
    with pytest.raises(EmptyTableError, match="order_payments"):
        C.load_raw_tables(spark, str(tmp_path))
