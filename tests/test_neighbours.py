"""The pruned neighbour search against comparing all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from ordersight.ml import neighbors
from ordersight.ml.neighbors import nearest_neighbours


def _all_pairs(queries, refs, k, p, exclude_self):
    out = []
    for q, x in queries:
        found = sorted((float(np.sum(np.abs(x - y)) if p == 1 else np.sqrt(np.sum((x - y) ** 2))), r)
                       for r, y in refs if not (exclude_self and r == q))
        out += [(q, r, rank, round(d, 9)) for rank, (d, r) in enumerate(found[:k], 1)]
    return sorted(out)


def _frame(spark, rows):
    return spark.createDataFrame([(i, x.tolist()) for i, x in rows], "row_id string, features array<double>")


def _clusters(count, seed, copies=0):
    """Rows around ten far-apart centres on a coarse grid, so distances tie."""
    draw = np.random.default_rng(seed)
    x = 50.0 * draw.integers(0, 10, (count, 1)) + draw.integers(0, 4, (count, 3))
    x[:copies] = x[0]
    return [(f"r{i:04}", row) for i, row in enumerate(x)]


@pytest.mark.parametrize(("p", "exclude_self", "block_rows"), [(2, True, 2048), (1, False, 2048), (2, True, 7)])
def test_neighbours_equal_all_pairs_with_ties(spark, p, exclude_self, block_rows):
    refs = _clusters(300, 1, copies=100)
    queries = refs[:40] + refs[250:] if exclude_self else [(f"q{i}", x) for i, x in _clusters(60, 2)]
    got = nearest_neighbours(_frame(spark, queries), _frame(spark, refs), 5, p=p, exclude_self=exclude_self,
                             block_rows=block_rows).collect()
    assert sorted((r.q_id, r.r_id, r.nn_rank, round(r.dist, 9)) for r in got) == _all_pairs(
        queries, refs, 5, p, exclude_self)


def test_far_groups_are_skipped(spark, monkeypatch):
    pairs, search = [], neighbors._search

    def counted(queries, refs, *rest):
        met = queries.select("group").join(refs.select("group"), "group")
        pairs.append(met.count())
        return search(queries, refs, *rest)

    monkeypatch.setattr(neighbors, "_search", counted)
    rows = _frame(spark, [(i, x + 0.01 * n) for n, (i, x) in enumerate(_clusters(2000, 3))])
    assert nearest_neighbours(rows, rows, 5).count() == 10_000
    assert sum(pairs) < 2000 * 2000 / 5


def test_fewer_rows_than_neighbours_and_none(spark):
    rows = _frame(spark, _clusters(3, 1))
    assert nearest_neighbours(rows, rows, 5).count() == 6
    assert nearest_neighbours(rows, rows.limit(0), 5).count() == 0
    assert nearest_neighbours(rows.limit(0), rows, 5).count() == 0


def test_many_groups_do_not_multiply_the_queries_sent(spark, monkeypatch):
    sent, search = [], neighbors._search

    def counted(queries, refs, *rest):
        sent.append(queries.count())
        return search(queries, refs, *rest)

    monkeypatch.setattr(neighbors, "_search", counted)
    # Evenly spread over many columns, so that no group is too far away.
    draw = np.random.default_rng(5)
    refs = [(f"r{i:05}", x) for i, x in enumerate(draw.normal(size=(9000, 12)))]
    got = nearest_neighbours(_frame(spark, refs[:40]), _frame(spark, refs), 5).collect()
    assert sorted((r.q_id, r.r_id, r.nn_rank, round(r.dist, 9)) for r in got) == _all_pairs(refs[:40], refs, 5, 2, True)
    assert sum(sent) <= 40 * neighbors.MOST_GROUPS
