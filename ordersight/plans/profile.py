"""Data-quality profiles of the prepared table.

Every profile is one or two aggregations over the table.  Per-column
statistics unpivot the numeric columns into (column, value) rows, so one
aggregation covers all columns; exact quartiles come from positions within
each column (``exact_quantiles``), which never holds a column's values in a
single task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.functions.labels import as_percent, correlation_strength
from ordersight.operators.quantiles import approx_quantiles, exact_quantiles
from ordersight.plans.features import FEATURE_COLUMNS, LABEL, NUMERIC

PROFILE_NUMERIC = NUMERIC + [LABEL]


def long_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column, value) rows for the numeric ``cols``, values as double."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value"))
                      for c in cols])
    return df.select(F.explode(pairs).alias("p")).select("p.column", "p.value")


def _column_names(spark, cols: Sequence[str]) -> DataFrame:
    return spark.createDataFrame([(c,) for c in cols], "column string")


def null_profile(df: DataFrame, cols: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Null count and percent per column, in one aggregation."""
    agg = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = agg.select("__rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("nulls")) for c in cols])).alias("p"))
    return long.select(
        "p.column", "p.nulls",
        as_percent(F.col("p.nulls"), F.col("__rows")).alias("null_percent"),
        (F.col("p.nulls") > 0).alias("has_nulls"))


def missing_patterns(df: DataFrame, cols: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Which columns are null together, how often, and the share of rows."""
    names = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]),
                     lambda x: x.isNotNull())
    counted = df.select(names.alias("null_columns")).groupBy("null_columns").agg(
        F.count(F.lit(1)).alias("rows"))
    total = counted.select(F.sum("rows")).scalar()
    return counted.select("null_columns", F.size("null_columns").alias("n_null"), "rows",
                          (F.col("rows") / total).alias("share"))


def duplicate_report(rows: DataFrame, cols: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Rows, distinct rows and duplicate groups over ``cols`` (nulls equal)."""
    groups = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(
        F.sum("n").cast("bigint").alias("rows_before"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("n") > 1).alias("duplicate_groups"),
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint")
        .alias("rows_in_duplicate_groups"),
    ).select("rows_before", "distinct_rows",
             (F.col("rows_before") - F.col("distinct_rows")).alias("surplus_rows"),
             "duplicate_groups", "rows_in_duplicate_groups")


QUARTILES = [0.25, 0.5, 0.75]
Q_NAMES = ["q1", "median", "q3"]


def column_profile(df: DataFrame, cols: Sequence[str] = PROFILE_NUMERIC) -> DataFrame:
    """count, nulls, mean, min, quartiles and max per numeric column."""
    long = long_values(df, cols)
    basic = long.groupBy("column").agg(
        F.count("value").alias("count"), F.count_if(F.col("value").isNull()).alias("nulls"),
        F.avg("value").alias("mean"), F.min("value").alias("min"), F.max("value").alias("max"))
    qs = exact_quantiles(long, ["column"], "value", QUARTILES, Q_NAMES).drop("n")
    out = basic.join(qs, "column", "left")
    return out.select("column", "count", "nulls", "mean", "min", "q1", "median", "q3", "max")


def _box(long: DataFrame, qs: DataFrame, spark, cols: Sequence[str]) -> DataFrame:
    fences = qs.select("column", "q1", "median", "q3",
                       (F.col("q3") - F.col("q1")).alias("iqr")).withColumns({
        "lo": F.col("q1") - 1.5 * F.col("iqr"), "hi": F.col("q3") + 1.5 * F.col("iqr")})
    # One row per column: the fences are broadcast (bounded by the column count).
    marked = long.where(F.col("value").isNotNull()).join(F.broadcast(fences), "column", "inner")
    v = F.col("value")
    stats = marked.groupBy("column").agg(
        F.min(F.when(v >= F.col("lo"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("hi"), v)).alias("upper_whisker"),
        F.count_if(v < F.col("lo")).alias("low_outliers"),
        F.count_if(v > F.col("hi")).alias("high_outliers"))
    out = _column_names(spark, cols).join(fences, "column", "left").join(stats, "column", "left")
    return out.select("column", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker",
                      F.coalesce("low_outliers", F.lit(0)).cast("bigint").alias("low_outliers"),
                      F.coalesce("high_outliers", F.lit(0)).cast("bigint").alias("high_outliers"))


def box_stats(df: DataFrame, cols: Sequence[str] = PROFILE_NUMERIC) -> DataFrame:
    """Exact quartiles, whiskers (furthest values within 1.5 IQR) and outlier
    counts per numeric column."""
    long = long_values(df, cols)
    qs = exact_quantiles(long, ["column"], "value", QUARTILES, Q_NAMES)
    return _box(long, qs, df.sparkSession, cols)


def approx_box_stats(df: DataFrame, cols: Sequence[str] = PROFILE_NUMERIC,
                     accuracy: int = 10_000) -> DataFrame:
    """As ``box_stats`` with one-pass approximate quartiles (sketches)."""
    long = long_values(df, cols)
    qs = approx_quantiles(long, ["column"], "value", QUARTILES, Q_NAMES, accuracy)
    return _box(long, qs, df.sparkSession, cols)


def correlation_matrix(df: DataFrame, cols: Sequence[str] = PROFILE_NUMERIC) -> DataFrame:
    """Pearson r for every ordered pair over pairwise-complete rows, with a
    strength label; null for fewer than two rows or a constant column.

    Within one missingness pattern every column is observed on all rows or
    on none, so two small aggregations grouped by pattern -- the means, then
    the shifted co-moments -- describe every pair's complete rows.  Patterns
    are merged per pair with the exact pairwise update of Chan et al., so
    the result does not suffer the cancellation of raw power sums.
    """
    cols = list(cols)
    d = len(cols)
    x = [F.col(c).cast("double") for c in cols]
    pattern = F.concat_ws("", *[F.when(v.isNull(), F.lit("1")).otherwise(F.lit("0")) for v in x])
    base = df.select(pattern.alias("__pat"), *[v.alias(f"c{i}") for i, v in enumerate(x)])
    means = base.groupBy("__pat").agg(F.count(F.lit(1)).alias("__n"),
                                      *[F.avg(f"c{i}").alias(f"m{i}") for i in range(d)],
                                      *[F.min(f"c{i}").alias(f"lo{i}") for i in range(d)],
                                      *[F.max(f"c{i}").alias(f"hi{i}") for i in range(d)])
    mrows = {r["__pat"]: r for r in means.collect()}
    # Shift every column by its overall mean (a literal), which keeps the
    # sums small without a join; per-pattern co-moments about the pattern
    # means follow exactly: C = S - n (m_a - g_a)(m_b - g_b).  A column
    # absent in a pattern is shifted to 0 there and its sums are never read.
    shift = []
    for i in range(d):
        obs = [(r["__n"], r[f"m{i}"]) for r in mrows.values() if r[f"m{i}"] is not None]
        tot = sum(n for n, _ in obs)
        shift.append(sum(n * m for n, m in obs) / tot if tot else 0.0)
    z = [F.coalesce(F.col(f"c{i}") - F.lit(shift[i]), F.lit(0.0)) for i in range(d)]
    moments = base.groupBy("__pat").agg(
        *[F.sum(z[a] * z[b]).alias(f"s{a}_{b}") for a in range(d) for b in range(a, d)])
    raw = {r["__pat"]: r for r in moments.collect()}

    def centred_sum(pat, a, b):
        r, mr = raw[pat], mrows[pat]
        lo, hi = min(a, b), max(a, b)
        return r[f"s{lo}_{hi}"] - mr["__n"] * (mr[f"m{a}"] - shift[a]) * (mr[f"m{b}"] - shift[b])

    pairs = {}
    for a in range(d):
        for b in range(a, d):
            n, ma, mb, cab, caa, cbb = 0, 0.0, 0.0, 0.0, 0.0, 0.0
            for pat, mr in mrows.items():
                if pat[a] == "1" or pat[b] == "1":
                    continue
                n2, ma2, mb2 = mr["__n"], mr[f"m{a}"], mr[f"m{b}"]
                cab2 = centred_sum(pat, a, b)
                caa2, cbb2 = centred_sum(pat, a, a), centred_sum(pat, b, b)
                if n == 0:
                    n, ma, mb, cab, caa, cbb = n2, ma2, mb2, cab2, caa2, cbb2
                    continue
                tot = n + n2
                da, db = ma2 - ma, mb2 - mb
                w = n * n2 / tot
                cab += cab2 + da * db * w
                caa += caa2 + da * da * w
                cbb += cbb2 + db * db * w
                ma += da * n2 / tot
                mb += db * n2 / tot
                n = tot
            # Rounding leaves a constant column a tiny variance, so the extremes
            # of the pair's complete rows decide.
            full = [mr for pat, mr in mrows.items() if pat[a] == "0" and pat[b] == "0"]
            varies = all(min(mr[f"lo{i}"] for mr in full) < max(mr[f"hi{i}"] for mr in full)
                         for i in (a, b) if full)
            r = None
            if n >= 2 and varies and caa > 0 and cbb > 0:
                r = max(-1.0, min(1.0, cab / math.sqrt(caa * cbb)))
            pairs[(a, b)] = r
    rows = []
    for a in range(d):
        for b in range(d):
            rows.append((cols[a], cols[b], pairs[(min(a, b), max(a, b))]))
    out = df.sparkSession.createDataFrame(rows, "column_a string, column_b string, r double")
    return out.withColumn("strength", correlation_strength(F.col("r")))


def feature_histograms(df: DataFrame, cols: Sequence[str] = (
        "payment_sequential", "payment_installments", "payment_value"), bins: int = 50) -> DataFrame:
    """Equal-width histograms from min to max per column; the last bin is
    closed, so the maximum falls in bin ``bins``; empty bins are listed."""
    long = long_values(df, cols).where(F.col("value").isNotNull())
    ranges = long.groupBy("column").agg(F.min("value").alias("mn"), F.max("value").alias("mx"))
    ranges = ranges.select(
        "column",
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"))
    ranges = ranges.withColumn("width", (F.col("hi") - F.col("lo")) / bins)
    # One row per histogram column: broadcast is bounded by the column count.
    binned = long.join(F.broadcast(ranges), "column", "inner").select(
        "column", F.least(F.floor((F.col("value") - F.col("lo")) / F.col("width")) + 1,
                          F.lit(bins)).cast("int").alias("bin"))
    counts = binned.groupBy("column", "bin").agg(F.count(F.lit(1)).alias("rows"))
    grid = ranges.select("column", "lo", "width", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, ["column", "bin"], "left")
    return out.select("column", "bin",
                      (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("lower"),
                      (F.col("lo") + F.col("bin") * F.col("width")).alias("upper"),
                      F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))
