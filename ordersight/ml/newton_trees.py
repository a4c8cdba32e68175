"""Boosted trees on gradient and curvature of the logistic loss.

Every tree sees its own draw of the features.  Feature values are replaced by
the number of the quantile they fall into, and rows are packed into blocks
that stay in the cluster.  To split the nodes of one level, each task sums
gradient and curvature per node, feature and quantile over its rows; Spark
adds the tasks up and picks the best split of each node.  So a level costs
one pass, and what moves has a fixed size per node.

A pass over few rows takes less time than starting its tasks.  Up to TASK_ROWS
rows, packed into some ten megabytes, are therefore handed to one task, which
runs all passes at once by the same code.
"""

from __future__ import annotations

import json
import random
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.session import cut_lineage

#: Quantiles per feature, tried as split points.
BINS = 64
BLOCK_ROWS = 100_000
#: Rows that one task boosts alone.
TASK_ROWS = 500_000
#: Trees that are evaluated anew in each pass before their sum is written out.
TREES_PER_CUT = 10
COLUMNS = ["codes", "label", "weight", "margin"]
BLOCK = ", ".join(f"{c} binary" for c in COLUMNS)
SPLIT = "node int, feature int, bin int, gain double, left_value double, right_value double"

#: A tree is a list of (feature, bin, threshold, left, right, value); a leaf
#: has feature -1 and leads to itself.
Tree = list[tuple]


def _leaf(at: int, value: float) -> tuple:
    return -1, 0, 0.0, at, at, value


def _walk(tree: Tree, columns: np.ndarray, border: int) -> np.ndarray:
    """The node that each row ends in.  ``columns`` holds one feature per row
    of the matrix; ``border`` says which entry of a node to compare with."""
    ends = np.zeros(columns.shape[1], np.int64)
    waiting = [(0, np.arange(columns.shape[1]))]
    while waiting:
        at, rows = waiting.pop()
        feature, left, right = tree[at][0], tree[at][3], tree[at][4]
        if feature < 0:
            ends[rows] = at
        elif len(rows):
            below = columns[feature][rows] <= tree[at][border]
            waiting += [(left, rows[below]), (right, rows[~below])]
    return ends


def _leaves(tree: Tree, columns: np.ndarray, border: int) -> np.ndarray:
    return np.array([node[5] for node in tree])[_walk(tree, columns, border)]


def margin(trees: list[Tree], features: Column) -> Column:
    """Log-odds of an ``array<double>`` of features: the sum of its leaves."""

    @F.pandas_udf("double")
    def add_up(rows: pd.Series) -> pd.Series:
        total = np.zeros(len(rows))
        if len(rows):
            columns = np.stack(rows.to_numpy()).T
            for tree in trees:
                total += _leaves(tree, columns, 2)
        return pd.Series(total)

    return add_up(features)


def _thresholds(rows: DataFrame, count: int) -> list[np.ndarray]:
    """Split points of every feature: its quantiles, without repeats."""
    shares = [i / BINS for i in range(1, BINS)]
    found = rows.agg(*[F.percentile_approx(F.col("features")[i], shares, 10 * BINS).alias(f"f{i}")
                       for i in range(count)]).first()
    return [np.unique(np.array(values, float)) for values in found]


def _blocks(rows: DataFrame, label: str, thresholds: list[np.ndarray]) -> DataFrame:
    def packed(parts: list[pd.DataFrame]) -> pd.DataFrame:
        rows = pd.concat(parts)
        x = np.stack(rows["features"].to_numpy())
        codes = np.stack([np.searchsorted(t, x[:, i]) for i, t in enumerate(thresholds)])
        columns = [codes.astype(np.uint8), rows["label"].to_numpy(float), rows["weight"].to_numpy(float),
                   np.zeros(len(rows))]
        return pd.DataFrame([[column.tobytes() for column in columns]], columns=COLUMNS)

    def run(batches):
        parts, held = [], 0
        for batch in batches:
            if held and held + len(batch) > BLOCK_ROWS:
                yield packed(parts)
                parts, held = [], 0
            if len(batch):
                parts.append(batch)
                held += len(batch)
        if parts:
            yield packed(parts)

    columns = rows.select("features", F.col(label).cast("double").alias("label"), "weight")
    return cut_lineage(columns.mapInPandas(run, BLOCK))


def _opened(batches, trees: list[Tree]) -> Iterator[list[np.ndarray]]:
    """Codes, labels, weights and margins of each block, ``trees`` added."""
    for batch in batches:
        for codes, *rest in batch.itertuples(index=False):
            label, weight, total = (np.frombuffer(column) for column in rest)
            codes = np.frombuffer(codes, np.uint8).reshape(-1, len(label))
            for tree in trees:
                total = total + _leaves(tree, codes, 1)
            yield [codes, label, weight, total]


def _with_trees(blocks: DataFrame, trees: list[Tree]) -> DataFrame:
    def run(batches):
        for columns in _opened(batches, trees):
            yield pd.DataFrame([[column.tobytes() for column in columns]], columns=COLUMNS)

    return cut_lineage(blocks.mapInPandas(run, BLOCK))


def _sums(block: list[np.ndarray], tree: Tree, nodes: list[int], drawn: list[int]) -> np.ndarray:
    """Gradient and curvature of a block's rows per node, feature and bin."""
    codes, label, weight, total = block
    place = np.full(len(tree), len(nodes))
    place[nodes] = np.arange(len(nodes))
    at = place[_walk(tree, codes, 1)] * BINS
    chance = 1 / (1 + np.exp(-total))
    cells = (len(nodes) + 1) * BINS
    out = np.zeros((len(nodes), 2, len(drawn), BINS))
    for i, values in enumerate((weight * (label - chance), weight * chance * (1 - chance))):
        for j, feature in enumerate(drawn):
            out[:, i, j] = np.bincount(at + codes[feature], values, minlength=cells).reshape(-1, BINS)[:-1]
    return out


def _best_split(sums: np.ndarray, drawn: list[int], smoothing: float, least: float) -> tuple:
    """The split of one node that saves the most loss: feature, bin, loss
    saved, and the values of both sides."""
    slope, curve = sums
    left, left_curve = np.cumsum(slope, axis=1), np.cumsum(curve, axis=1)
    right, right_curve = left[:, -1:] - left, left_curve[:, -1:] - left_curve
    value = lambda g, h: g / (h + smoothing + 1e-12)
    saved = lambda g, h: g * value(g, h)
    gain = (saved(left, left_curve) + saved(right, right_curve)
            - saved(left[:, -1:], left_curve[:, -1:])) / 2
    # The last bin leaves nothing on the right.
    gain[(left_curve < least) | (right_curve < least) | (np.arange(BINS) == BINS - 1)] = -np.inf
    best = np.unravel_index(np.argmax(gain), gain.shape)
    return (drawn[best[0]], int(best[1]), float(gain[best]), float(value(left, left_curve)[best]),
            float(value(right, right_curve)[best]))


def _boost(count: int, thresholds: list[np.ndarray], params: dict, splits_of: Callable,
           grown: Callable) -> list[Tree]:
    """Grow trees level by level.  ``splits_of`` gives the best split of some
    nodes of a tree; ``grown`` is told of each finished tree."""
    draw, rate = random.Random(int(params.get("random_state", 0))), float(params.get("learning_rate", 0.1))
    sample = max(1, round(float(params.get("colsample_bytree", 1.0)) * count))
    limits = float(params.get("reg_lambda", 1.0)), float(params.get("min_child_weight", 1.0))
    trees: list[Tree] = []
    for _ in range(int(params.get("n_estimators", 100))):
        drawn = sorted(draw.sample(range(count), sample))
        tree, nodes = [_leaf(0, 0.0)], [0]
        for _ in range(int(params.get("max_depth", 3))):
            found = sorted(splits_of(tree, nodes, drawn, *limits))
            nodes = []
            for node, feature, at, gain, below, above in found:
                if gain > float(params.get("gamma", 0.0)) and at < len(thresholds[feature]):
                    new = len(tree)
                    tree[node] = (feature, at, float(thresholds[feature][at]), new, new + 1, 0.0)
                    tree += [_leaf(new, rate * below), _leaf(new + 1, rate * above)]
                    nodes += [new, new + 1]
            if not nodes:
                break
        trees.append(tree)
        grown(tree)
    return trees


def _boost_in_one_task(blocks: DataFrame, count: int, thresholds: list[np.ndarray], params: dict) -> list[Tree]:
    def run(batches):
        held = list(_opened(batches, []))

        def splits_of(tree, nodes, drawn, *limits):
            sums = sum(_sums(block, tree, nodes, drawn) for block in held)
            return [(node, *_best_split(part, drawn, *limits)) for node, part in zip(nodes, sums)]

        def grown(tree):
            for block in held:
                block[3] = block[3] + _leaves(tree, block[0], 1)

        yield pd.DataFrame({"trees": [json.dumps(_boost(count, thresholds, params, splits_of, grown))]})

    return json.loads(blocks.coalesce(1).mapInPandas(run, "trees string").first()[0])


def _boost_blocks(blocks: DataFrame, count: int, thresholds: list[np.ndarray], params: dict) -> list[Tree]:
    state = {"blocks": blocks, "new": []}

    def splits_of(tree, nodes, drawn, *limits):
        new = list(state["new"])

        def add_up(batches):
            sums = np.zeros((len(nodes), 2, len(drawn), BINS))
            for block in _opened(batches, new):
                sums += _sums(block, tree, nodes, drawn)
            yield pd.DataFrame({"node": nodes, "sums": [s.ravel() for s in sums]})

        def pick(parts: pd.DataFrame) -> pd.DataFrame:
            sums = np.sum(np.stack(parts["sums"].to_numpy()), axis=0).reshape(2, len(drawn), BINS)
            return pd.DataFrame([(parts["node"].iloc[0], *_best_split(sums, drawn, *limits))],
                                columns=["node", "feature", "bin", "gain", "left_value", "right_value"])

        parts = state["blocks"].mapInPandas(add_up, "node int, sums array<double>")
        return [tuple(r) for r in parts.groupBy("node").applyInPandas(pick, SPLIT).collect()]

    def grown(tree):
        state["new"].append(tree)
        if len(state["new"]) == TREES_PER_CUT:
            state.update(blocks=_with_trees(state["blocks"], state["new"]), new=[])

    return _boost(count, thresholds, params, splits_of, grown)


def fit_newton_trees(rows: DataFrame, label: str, params: dict) -> list[Tree]:
    """Fit trees to ``rows`` with ``features`` (an array of doubles), the 0/1
    column ``label`` and ``weight``.

    Parameters: ``n_estimators``, ``learning_rate``, ``max_depth``,
    ``min_child_weight`` (least curvature in a leaf), ``gamma`` (loss that a
    split must save), ``reg_lambda`` (curvature added to each leaf),
    ``colsample_bytree`` (share of the features that each tree sees) and
    ``random_state``.
    """
    first = rows.select("features").first()
    if first is None:
        raise ValueError("boosted trees need at least one row")
    thresholds = _thresholds(rows, len(first[0]))
    blocks = _blocks(rows, label, thresholds)
    # A label takes eight bytes.
    held = blocks.agg(F.sum(F.octet_length("label") / 8)).first()[0]
    boost = _boost_in_one_task if held <= TASK_ROWS else _boost_blocks
    return boost(blocks, len(first[0]), thresholds, params)
