"""Exact k-nearest-neighbour search that skips rows too far away to matter.

Some reference rows serve as pivots, and every reference row joins the group
of its nearest pivot.  A query row first searches the group it falls into,
which gives a distance within which its neighbours must lie.  By the triangle
inequality, a group can hold a nearer row only if its pivot is no farther than
that distance plus the group's radius; only such groups are searched next, and
only rows within the distance are returned from them.

The task that searches a group cuts it into cells of nearby rows and compares
a query only with cells whose bounding box reaches into its distance.  Results
are those of comparing all pairs.

There are few groups, so that rows are sent to few tasks.  Large groups are
searched in blocks, so no task holds more than two blocks of rows.  Of equal
reference rows only as many take part as can be neighbours.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersight.session import cut_lineage

BLOCK_ROWS = 100_000
MOST_GROUPS = 64
CELL_ROWS = 512
#: Queries that a task compares at once.
QUERY_ROWS = 4096
#: Rounding errors of distances stay far below this share.
SLACK = 1e-9
_OUT = "q_id string, r_id string, dist double"
_GROUPED = "id string, v array<double>, group int, far double"


def _distances(a: np.ndarray, b: np.ndarray, p: int) -> np.ndarray:
    """Distance of each row of ``a`` to each row of ``b``."""
    out = np.empty((len(a), len(b)))
    step = max(1, 4_000_000 // max(1, b.size))
    for s in range(0, len(a), step):
        out[s:s + step] = _lengths(a[s:s + step, None, :] - b[None, :, :], p)
    return out


def _lengths(differences: np.ndarray, p: int) -> np.ndarray:
    return np.abs(differences).sum(-1) if p == 1 else np.sqrt((differences * differences).sum(-1))


def _ranking(a: np.ndarray, b: np.ndarray, p: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers that grow with the distance of two rows, and for each row of
    ``a`` how far rounding can put them off.  Squared Euclidean distances from
    one matrix product take a fraction of the time of exact ones."""
    if p == 1:
        return _distances(a, b, p), np.zeros(len(a))
    centre = b.mean(0)
    a, b = a - centre, b - centre
    a_size, b_size = (a * a).sum(1), (b * b).sum(1)
    left = np.column_stack([a, a_size, np.ones(len(a))])
    right = np.column_stack([-2 * b, np.ones(len(b)), b_size])
    return left @ right.T, 1e-12 * (a_size + b_size.max())


def _cells(rows: np.ndarray) -> list[np.ndarray]:
    """Places of nearby rows: halves of halves along the widest column."""
    done, waiting = [], [np.arange(len(rows))]
    while waiting:
        places = waiting.pop()
        if len(places) <= CELL_ROWS:
            done.append(np.sort(places))
            continue
        low, high = np.quantile(rows[places], [0.1, 0.9], axis=0)
        order = places[np.argsort(rows[places, np.argmax(high - low)], kind="stable")]
        waiting += [order[:len(order) // 2], order[len(order) // 2:]]
    return done


class _Nearest:
    """The ``k`` nearest rows found so far for each row of ``a``, none farther
    than its ``limit``; of equal distances the first row of ``b`` counts."""

    def __init__(self, a: np.ndarray, own: np.ndarray, limit: np.ndarray, b: np.ndarray, k: int, p: int):
        self.a, self.own, self.limit, self.b, self.k, self.p = a, own, limit.copy(), b, k, p
        self.far, self.at = np.full((len(a), k), np.inf), np.full((len(a), k), len(b))

    def compare(self, rows: np.ndarray, cell: np.ndarray, first: bool) -> None:
        """Look for neighbours of some ``rows`` in a cell, their ``first`` or a later one."""
        ranking, error = _ranking(self.a[rows], self.b[cell], self.p)
        most = (self.limit[rows] * (1 + SLACK)) ** self.p + 2 * error
        if first and len(cell) > self.k + 1:
            # One more than ``k``, since a row is not its own neighbour.
            most = np.minimum(most, np.partition(ranking, self.k, axis=1)[:, self.k] + 2 * error)
        row, at = np.divmod(np.flatnonzero(ranking <= most[:, None]), len(cell))
        row, at = rows[row], cell[at]
        other = self.own[row] != at
        row, at = row[other], at[other]
        far = _lengths(self.a[row] - self.b[at], self.p)
        order = np.lexsort((at, far, row))
        row, at, far = row[order], at[order], far[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        keep = (place < self.k) & (far <= self.limit[row])
        row, at, far, place = row[keep], at[keep], far[keep], place[keep]
        if not len(row):
            return
        changed, line = np.unique(row, return_inverse=True)
        new_far, new_at = np.full((len(changed), self.k), np.inf), np.full((len(changed), self.k), len(self.b))
        new_far[line, place], new_at[line, place] = far, at
        new_far, new_at = np.hstack([self.far[changed], new_far]), np.hstack([self.at[changed], new_at])
        best = np.lexsort((new_at, new_far), axis=1)[:, :self.k]
        self.far[changed] = np.take_along_axis(new_far, best, 1)
        self.at[changed] = np.take_along_axis(new_at, best, 1)
        self.limit[changed] = np.minimum(self.limit[changed], self.far[changed, -1])


def _local_topk(k: int, p: int, exclude_self: bool):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        q, r = pdf[pdf["role"] == 0], pdf[pdf["role"] == 1].sort_values("id")
        if q.empty or r.empty:
            return pd.DataFrame({"q_id": [], "r_id": [], "dist": []})
        q_id, r_id = q["id"].to_numpy(), r["id"].to_numpy()
        a, b = np.stack(q["v"].to_numpy()), np.stack(r["v"].to_numpy())
        limit, own = q["far"].fillna(np.inf).to_numpy(float), np.full(len(q_id), -1)
        if exclude_self:
            place = np.minimum(np.searchsorted(r_id, q_id), len(r_id) - 1)
            own = np.where(r_id[place] == q_id, place, -1)
        cells = _cells(b)
        boxes = [(b[cell].min(0), b[cell].max(0)) for cell in cells]
        out = []
        for s in range(0, len(a), QUERY_ROWS):
            part = slice(s, s + QUERY_ROWS)
            best = _Nearest(a[part], own[part], limit[part], b, k, p)
            gaps = np.stack([_lengths(np.maximum(np.maximum(low - a[part], a[part] - high), 0), p)
                             for low, high in boxes]) * (1 - SLACK)
            home = gaps.argmin(0)
            for first in (True, False):
                for i, cell in enumerate(cells):
                    rows = np.flatnonzero((gaps[i] <= best.limit) & ((home == i) == first))
                    if len(rows):
                        best.compare(rows, cell, first)
            row, place = np.nonzero(np.isfinite(best.far))
            out.append(pd.DataFrame({"q_id": q_id[part][row], "r_id": r_id[best.at[row, place]],
                                     "dist": best.far[row, place]}))
        return pd.concat(out)
    return run


def _search(queries: DataFrame, refs: DataFrame, k: int, p: int, exclude_self: bool,
            block_rows: int) -> DataFrame:
    """The ``k`` nearest rows of each block for every query, where both have
    an ``id``, a vector ``v`` and the same ``group``.  Rows farther than the
    ``far`` of a query are left out."""
    def blocks(rows, name):
        return rows.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias(name))

    # One row per group, at most MOST_GROUPS.
    sizes = cut_lineage(blocks(queries, "q_blocks").join(blocks(refs, "r_blocks"), "group"))
    tasks = sizes.agg(F.sum(F.col("q_blocks") * F.col("r_blocks"))).first()[0] or 1
    sides = []
    for rows, role, own, other in ((queries, 0, "q_blocks", "r_blocks"), (refs, 1, "r_blocks", "q_blocks")):
        mine, theirs = F.pmod(F.xxhash64("id"), F.col(own)), F.explode(F.sequence(F.lit(0), F.col(other) - 1))
        sides.append(rows.join(F.broadcast(sizes), "group").select(
            "id", "v", "far", "group", F.lit(role).alias("role"), mine.cast("int").alias(own), theirs.alias(other)))
    keys = ["group", "q_blocks", "r_blocks"]
    # Blocks are small for the work they take, so they are not joined to fewer tasks.
    return sides[0].unionByName(sides[1]).repartition(int(tasks), *keys).groupBy(*keys).applyInPandas(
        _local_topk(k, p, exclude_self), _OUT)


def _to_pivots(pivots: np.ndarray, p: int):
    """Adds the nearest pivot of each row and its distance."""
    def run(batches):
        for rows in batches:
            if len(rows):
                d = _distances(np.stack(rows["v"].to_numpy()), pivots, p)
                yield rows.assign(group=d.argmin(1).astype(np.int32), far=d.min(1))
    return run


def _other_groups(pivots: np.ndarray, groups: np.ndarray, radius: np.ndarray, p: int):
    """Adds to each query the further groups that may hold a row within ``far``."""
    def run(batches):
        for rows in batches:
            if len(rows):
                d = _distances(np.stack(rows["v"].to_numpy()), pivots[groups], p)
                within = rows["far"].fillna(np.inf).to_numpy()[:, None] + radius[None, :]
                near = (d * (1 - SLACK) <= within) & (groups[None, :] != rows["group"].to_numpy()[:, None])
                yield rows[["id", "v", "far"]].assign(groups=[groups[n].astype(np.int32) for n in near])
    return run


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("q_id").orderBy("dist", "r_id")
    return found.withColumn("nn_rank", F.row_number().over(order)).where(F.col("nn_rank") <= k)


def nearest_neighbours(queries: DataFrame, refs: DataFrame, k: int = 5, id_col: str = "row_id",
                       vec_col: str = "features", p: int = 2, exclude_self: bool = True,
                       block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For each query row, its ``k`` nearest reference rows: q_id, r_id,
    dist and nn_rank (1..k, by distance then reference id).  Vectors are
    array<double>; ``p`` = 2 is Euclidean, 1 Manhattan."""
    columns = [F.col(id_col).cast("string").alias("id"), F.col(vec_col).alias("v")]
    equal = Window.partitionBy("v").orderBy("id")
    refs = refs.select(*columns).withColumn("copy", F.row_number().over(equal)).where(
        F.col("copy") <= k + 1).drop("copy")
    refs = cut_lineage(refs)
    count = min(MOST_GROUPS, math.ceil(math.sqrt(refs.count())))
    pivots = [r.v for r in refs.orderBy(F.xxhash64("id"), "id").limit(count).collect()]
    if not pivots:
        return queries.sparkSession.createDataFrame([], _OUT + ", nn_rank int")
    pivots = np.array(pivots, float)
    refs = cut_lineage(refs.mapInPandas(_to_pivots(pivots, p), _GROUPED))
    queries = cut_lineage(queries.select(*columns).mapInPandas(_to_pivots(pivots, p), _GROUPED))
    unlimited = queries.withColumn("far", F.lit(None).cast("double"))
    home = cut_lineage(_best(_search(unlimited, refs, k, p, exclude_self, block_rows), k))

    # One row per group.
    spans = refs.groupBy("group").agg(F.max("far").alias("radius")).collect()
    groups, radius = np.array([s.group for s in spans]), np.array([s.radius for s in spans])
    bound = home.where(F.col("nn_rank") == k).select(F.col("q_id").alias("id"), F.col("dist").alias("far"))
    wider = queries.drop("far").join(bound, "id", "left").select("id", "v", "group", "far")
    wider = cut_lineage(wider.mapInPandas(_other_groups(pivots, groups, radius, p),
                                          "id string, v array<double>, far double, groups array<int>"))
    wider = wider.select("id", "v", "far", F.explode("groups").alias("group"))
    further = _search(wider, refs, k, p, exclude_self, block_rows)
    return _best(home.drop("nn_rank").unionByName(further), k)
