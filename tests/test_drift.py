"""Distances between distributions against the textbook formulas."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from ordersight.plans.drift import feature_distances

MAY, JUNE = dt.date(2023, 5, 1), dt.date(2023, 6, 1)


def _run(spark, rows):
    df = spark.createDataFrame(rows, "month_start date, x double, word string")
    return {(r.month_start, r.feature): r for r in feature_distances(df, ["x"], ["word"]).collect()}


def test_small_distributions(spark):
    rows = [(None, float(x), w) for x, w in zip((1, 2, 3, 4), ("a", "a", "b", None))]
    rows += [(MAY, 3.0, "a"), (MAY, 4.0, "c"), (JUNE, None, None), (JUNE, float("nan"), None)]
    got = _run(spark, rows)
    assert got[MAY, "x"].distance == 0.5 and got[MAY, "word"].distance == pytest.approx(0.5)
    assert (got[MAY, "word"].base_missing, got[MAY, "word"].new_missing, got[MAY, "x"].new_rows) == (0.25, 0, 2)
    assert got[JUNE, "x"].distance is None and got[JUNE, "x"].new_missing == 1 and len(got) == 4


def test_distances_equal_a_comparison_at_every_value(spark):
    draw = random.Random(4)
    rows = [(draw.choice([None, None, MAY, JUNE]), draw.choice([None, round(draw.gauss(0, 3)) / 2, 0.1 + 0.2]),
             draw.choice("abcdeé ")) for _ in range(400)]
    got = _run(spark, rows)
    of = lambda month, i: [r[i] for r in rows if r[0] == month and r[i] is not None]
    for month in (MAY, JUNE):
        base, new = of(None, 1), of(month, 1)
        share = lambda values, x: sum(round(v, 6) <= x for v in values) / len(values)
        points = {round(v, 6) for v in base + new}
        assert got[month, "x"].distance == pytest.approx(max(abs(share(base, x) - share(new, x)) for x in points))
        base, new = of(None, 2), of(month, 2)
        assert got[month, "word"].distance == pytest.approx(
            sum(abs(base.count(w) / len(base) - new.count(w) / len(new)) for w in set(base + new)) / 2)


def test_no_base_and_no_rows(spark):
    assert _run(spark, [(MAY, 1.0, "a")])[MAY, "x"].distance is None
    assert not _run(spark, [(None, 1.0, "a")]) and not _run(spark, [])
