"""Oversampling when few or no minority rows lie near the majority."""

from __future__ import annotations

from pyspark.sql import functions as F

from ordersight.ml.pipeline import oversampled
from ordersight.ml.sampling import adasyn_oversample

MINORITY, MAJORITY = 12, 6000


def _two_clusters(spark, among_others: int):
    """Labelled points of two far clusters; the first ``among_others``
    minority points lie in the cluster of the majority."""
    rows = [(f"m{i:02}", 1, [float(i) / 100 + (0 if i < among_others else 1000), 0.5]) for i in range(MINORITY)]
    rows += [(f"o{i:04}", 0, [i / MAJORITY, i % 7 / 7]) for i in range(MAJORITY)]
    return spark.createDataFrame(rows, "row_id string, repeat_customer int, features array<double>")


def test_rows_of_a_single_seed_are_made_by_several_tasks(spark):
    made = adasyn_oversample(_two_clusters(spark, 1))
    assert {r.seed_row_id for r in made.select("seed_row_id").distinct().collect()} == {"m00"}
    tasks = [r["count"] for r in made.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == MAJORITY - MINORITY
    assert max(tasks) < sum(tasks)


def test_classes_without_a_common_border_are_balanced(spark):
    counts = oversampled(_two_clusters(spark, 0)).groupBy("repeat_customer").count().collect()
    assert {r.repeat_customer: r["count"] for r in counts} == {0: MAJORITY, 1: MAJORITY}
