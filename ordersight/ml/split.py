"""Seeded, label-stratified holdout and folds.

Rows are ordered within their label by ``md5(seed:row_id)``, a value that
depends only on the row and the seed, so the choice is repeatable whatever
the partitioning.  Positions within a label come from ``rank_in_groups``,
which cuts a large label group into slices instead of sorting it in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.operators.ranking import rank_in_groups


def seeded_order(seed: int | str, row_id: str = "row_id"):
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.col(row_id)))


def holdout_quotas(class_counts: dict[int, int], test_size: float) -> dict[int, int]:
    """Holdout rows per label: ceil(test_size * n) in total, split by largest
    remainder so each label's count is within 1 of its exact share."""
    n = sum(class_counts.values())
    total = math.ceil(test_size * n - 1e-12)
    exact = {c: total * k / n for c, k in class_counts.items()}
    base = {c: math.floor(v) for c, v in exact.items()}
    left = total - sum(base.values())
    for c in sorted(exact, key=lambda c: (-(exact[c] - base[c]), c))[:left]:
        base[c] += 1
    return base


def stratified_holdout(df: DataFrame, label: str = "repeat_customer", test_size: float = 0.3,
                       seed: int = 0, row_id: str = "row_id") -> DataFrame:
    """``df`` plus boolean ``is_holdout``."""
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    quotas = holdout_quotas(counts, test_size)
    ranked = rank_in_groups(df.withColumn("__h", seeded_order(seed, row_id)), [label],
                            ["__h", row_id], rank_col="__rank")
    limit = F.lit(0)
    for c, q in quotas.items():
        limit = F.when(F.col(label) == c, F.lit(q)).otherwise(limit)
    return ranked.withColumn("is_holdout", F.col("__rank") <= limit).drop("__h", "__rank")


def stratified_folds(train: DataFrame, label: str = "repeat_customer", k: int = 5,
                     seed: int = 0, row_id: str = "row_id") -> DataFrame:
    """``train`` plus ``fold`` in 0..k-1; per label, fold sizes differ by at
    most one."""
    ranked = rank_in_groups(train.withColumn("__h", seeded_order(f"fold{k}:{seed}", row_id)),
                            [label], ["__h", row_id], rank_col="__rank")
    return ranked.withColumn("fold", ((F.col("__rank") - 1) % k).cast("int")).drop("__h", "__rank")
