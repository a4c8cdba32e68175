"""Exact and approximate quantiles per group.

Exact quantiles use linear interpolation between closest ranks (values
1, 2, 3, 10 give 1.75, 2.5 and 4.75 for p = 0.25, 0.5, 0.75).  Equal values are
counted before anything is shuffled, so a value that most rows share is one
row.  The distinct values of a group are cut into slices of neighbouring values.
The rows per slice tell which slices hold the wanted ranks; only within those
do values get running totals.  No task needs a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Slices between a number and its double.
SLICES_PER_DOUBLING = 1024
#: More than the number of times that the smallest double can be doubled up to 1.
DOUBLINGS_BELOW_ONE = 1100


def _q(p: float) -> str:
    return f"q{int(round(p * 1000)):04d}"


def _slice(x: Column) -> Column:
    """A number that never falls as ``x`` grows and that close values share.
    It depends on the value alone, so every evaluation cuts alike."""
    size = F.rint(F.log2(F.abs(x)) * SLICES_PER_DOUBLING) + float(SLICES_PER_DOUBLING * DOUBLINGS_BELOW_ONE)
    return F.when(x == 0, F.lit(0.0)).otherwise(F.signum(x) * size)


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                    probs: Sequence[float], names: Sequence[str] | None = None) -> DataFrame:
    """One row per group with a non-null value: the group columns, ``n`` (its
    non-null count) and one column per probability (named by ``names``)."""
    names = list(names or [_q(p) for p in probs])
    keys = [f"__g{i}" for i in range(len(group_cols))]
    x = F.col(value_col).cast("double")
    counts = df.where(x.isNotNull()).groupBy(
        *[F.col(g).alias(k) for g, k in zip(group_cols, keys)], x.alias("__x")).agg(
        F.count(F.lit(1)).alias("__c")).withColumn("__s", _slice(F.col("__x")))

    # Ranks on both sides of each quantile's position, from 1.
    position = [F.lit(1.0) + F.lit(float(p)) * (F.col("n") - 1) for p in probs]
    ranks = [rank(p) for p in position for rank in (F.floor, F.ceil)]
    whole = Window.partitionBy(*keys)
    slices = counts.groupBy(*keys, "__s").agg(F.sum("__c").alias("__rows")).withColumns({
        "__end": F.sum("__rows").over(whole.orderBy("__s")), "n": F.sum("__rows").over(whole)})
    slices = slices.withColumn("__before", F.col("__end") - F.col("__rows"))
    wanted = slices.where(F.exists(F.array(*ranks), lambda r: (r > F.col("__before")) & (r <= F.col("__end"))))

    a, b = counts.alias("a"), wanted.select(*keys, "__s", "__before", "n").alias("b")
    same = [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in [*keys, "__s"]]
    inside = Window.partitionBy(*keys, "__s").orderBy("__x")
    values = a.join(b, same).select(*[f"a.{k}" for k in keys], "a.__s", "__x", "__c", "__before", "n").withColumn(
        "__end", F.col("__before") + F.sum("__c").over(inside))
    at = lambda r: F.max(F.when((r > F.col("__end") - F.col("__c")) & (r <= F.col("__end")), F.col("__x")))
    found = values.groupBy(*keys, "n").agg(*[at(r).alias(f"__r{i}") for i, r in enumerate(ranks)])
    out = []
    for i, (pos, name) in enumerate(zip(position, names)):
        lo, hi = F.col(f"__r{2 * i}"), F.col(f"__r{2 * i + 1}")
        out.append(F.when(lo == hi, lo).otherwise(lo + (hi - lo) * (pos - F.floor(pos))).alias(name))
    return found.select(*[F.col(k).alias(g) for k, g in zip(keys, group_cols)], "n", *out)


def approx_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                     probs: Sequence[float], names: Sequence[str] | None = None,
                     accuracy: int = 10_000) -> DataFrame:
    """One-pass approximate quantiles (a mergeable sketch per group).

    Each result is an observed value whose rank is within about n / accuracy
    of the exact rank; memory per group is bounded by the sketch size, so a
    hot group does not need its values in one task.
    """
    names = list(names or [_q(p) for p in probs])
    x = F.col(value_col)
    agg = F.percentile_approx(x, list(probs), accuracy)
    g = df.where(x.isNotNull()).groupBy(*group_cols).agg(
        F.count(x).alias("n"), agg.alias("__qs"))
    return g.select(*group_cols, "n", *[F.col("__qs")[i].alias(nm) for i, nm in enumerate(names)])
