"""Chained imputation against a version that loops over the rows in numpy."""

from __future__ import annotations

import numpy as np
import pytest

from ordersight.ml import prep

COLS = ["a", "b", "c", "d", "year"]


def _rows(n=600, seed=1):
    draw = np.random.default_rng(seed)
    a, b = draw.normal(size=n), draw.normal(3, 5, size=n)
    year = 2021.0 + draw.integers(0, 3, n)
    x = np.column_stack([a, b, 2 * a - b + draw.normal(size=n), 0.2 * b + 0.1 * draw.normal(size=n), year])
    x[draw.random((n, 5)) < [0.1, 0.0, 0.3, 0.2, 0.05]] = np.nan
    return x


def _filled(x, rounds=10, tol=1e-3):
    """The same method on a matrix: turns in order of gaps, one regression each."""
    mean, scale = np.nanmean(x, 0), np.nanstd(x, 0)
    gaps = np.isnan(x)
    z = np.where(gaps, 0.0, (x - mean) / scale)
    before = None
    for _ in range(rounds):
        weights = []
        for j in sorted(np.flatnonzero(gaps.any(0)), key=lambda j: (gaps[:, j].sum(), j)):
            design = np.column_stack([np.ones(len(z)), np.delete(z, j, 1)])
            solved = np.linalg.lstsq(design[~gaps[:, j]], z[~gaps[:, j], j], rcond=None)[0]
            z[gaps[:, j], j] = design[gaps[:, j]] @ solved
            weights.append(solved)
        if before is not None and np.max(np.abs(np.array(weights) - before)) <= tol:
            break
        before = np.array(weights)
    return np.where(gaps, mean + scale * z, x)


def _frame(spark, x):
    rows = [(i, *[None if np.isnan(v) else float(v) for v in r]) for i, r in enumerate(x)]
    return spark.createDataFrame(rows, "id long, " + ", ".join(f"{c} double" for c in COLS)).repartition(3)


@pytest.mark.parametrize("most_patterns", [10_000, 2])
def test_imputation_equals_regression_by_turns(spark, monkeypatch, most_patterns):
    monkeypatch.setattr(prep, "MOST_PATTERNS", most_patterns)
    x = _rows()
    df = _frame(spark, x)
    model = prep.fit_iterative_imputer(df, COLS, max_iter=10 if most_patterns > 2 else 2)
    model = prep.IterativeImputerModel.from_json(model.to_json())
    got = np.array([r[1:] for r in sorted(map(tuple, model.transform(df).collect()))])
    np.testing.assert_allclose(got, _filled(x, 10 if most_patterns > 2 else 2), rtol=1e-5, atol=1e-5)


def test_a_small_slope_beside_a_year_column(spark):
    df = spark.range(4000).selectExpr("rand(1) * 10 AS b", "2021 + id % 3 AS year", "id").selectExpr(
        "CASE WHEN id % 5 > 0 THEN 0.2 * b END AS d", "b", "year")
    model = prep.fit_iterative_imputer(df, ["d", "b", "year"])
    assert model.transform(df).selectExpr("max(abs(d - 0.2 * b))").first()[0] < 1e-5


def test_columns_without_gaps_values_or_spread(spark):
    df = spark.range(9).selectExpr("CAST(NULL AS double) AS none", "1.0D AS same", "double(id) AS whole",
                                   "IF(id < 5, double('NaN'), 4.0D) AS odd")
    model = prep.fit_iterative_imputer(df, df.columns)
    assert {(r.none, r.same, round(r.odd, 6)) for r in model.transform(df).collect()} == {(0.0, 1.0, 4.0)}
    assert prep.fit_iterative_imputer(df.limit(0), df.columns).transform(df.limit(0)).count() == 0


def test_tasks_without_rows(spark):
    df = spark.range(0, 4000, 1, 4).selectExpr("id", "IF(id % 5 > 0, id / 9, NULL) AS d", "id % 7 AS b").where("id < 900")
    filled = prep.fit_iterative_imputer(df, ["d", "b"]).transform(df)
    assert filled.where("d IS NOT NULL").count() == 900
