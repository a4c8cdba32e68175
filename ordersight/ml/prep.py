"""Fitted preprocessing: categorical fill, iterative numeric imputation,
robust scaling and ordered target encoding.

Each stage is fitted on training rows only; its fitted state is small (a few
numbers per column, or one row per category value) and is applied to any
rows with native column expressions or a join.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.operators.joins import is_small
from ordersight.operators.quantiles import exact_quantiles
from ordersight.operators.ranking import rank_in_groups
from ordersight.session import cut_lineage

MISSING = "missing"


def fill_missing_categories(df: DataFrame, cols) -> DataFrame:
    """Each null of the text columns ``cols`` becomes the category 'missing'."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(MISSING)) for c in cols})


# ---------------------------------------------------------------- iterative imputation
#: Patterns of missing columns whose sums the driver holds (about 2 KB each
#: for 20 columns); those of more patterns stay in Spark.
MOST_PATTERNS = 10_000
#: Keeps a regression solvable when columns depend on each other.
RIDGE = 1e-8


@dataclass
class IterativeImputerModel:
    """Chained round-robin regression.

    Columns are standardised by ``means`` and ``scales`` of their known
    values.  A gap starts at the mean.  Each step of ``steps`` names a column
    and regression weights (a constant, then one per column, 0 for itself),
    which set the gaps of that column from the current values of the others,
    values set by earlier steps included.
    """

    cols: list[str]
    means: list[float]
    scales: list[float]
    steps: list[tuple[int, list[float]]] = field(default_factory=list)

    def standardised(self, rows: pd.DataFrame) -> np.ndarray:
        """The columns as numbers around 0, gaps as NaN."""
        return (rows[self.cols].to_numpy(dtype=float, na_value=np.nan) - self.means) / self.scales

    def transform(self, df: DataFrame) -> DataFrame:
        """``df`` with the gaps filled and known values as they were."""
        names = [f"c{i}" for i in range(len(self.cols))]
        maps: dict[bytes, np.ndarray] = {}

        @F.pandas_udf(", ".join(f"{name} double" for name in names))
        def fill(*columns: pd.Series) -> pd.DataFrame:
            filled = np.column_stack(columns).astype(float)
            x = (filled - self.means) / self.scales
            for missing, places in _by_pattern(np.isnan(x)):
                if not missing.any():
                    continue
                known = np.column_stack([np.ones(len(places)), np.nan_to_num(x[places])])
                key = missing.tobytes()
                if key not in maps:
                    maps[key] = _steps_as_matrix(self.steps, missing)
                values = known @ maps[key].T
                for j in np.flatnonzero(missing):
                    filled[places, j] = self.means[j] + self.scales[j] * values[:, j + 1]
            return pd.DataFrame(filled, columns=names)

        filled = df.withColumn("__filled", fill(*[F.col(c).cast("double") for c in self.cols]))
        return filled.withColumns({c: F.col("__filled")[name] for c, name in zip(self.cols, names)}).drop("__filled")

    def to_json(self) -> str:
        return json.dumps([self.cols, self.means, self.scales, self.steps])

    @staticmethod
    def from_json(text: str) -> "IterativeImputerModel":
        return IterativeImputerModel(*json.loads(text))


def _by_pattern(missing: np.ndarray):
    """Each pattern of missing columns with the rows that have it."""
    patterns, which = np.unique(missing, axis=0, return_inverse=True)
    which = which.reshape(-1)
    for i, pattern in enumerate(patterns):
        yield pattern, np.flatnonzero(which == i)


def _step_into(matrix: np.ndarray, step: tuple[int, list[float]], missing: np.ndarray) -> None:
    """Add a step to the linear map from a row's known values to its current
    ones; it changes only rows where its column is missing."""
    column, weights = step
    if missing[column]:
        matrix[column + 1] = np.asarray(weights) @ matrix


def _steps_as_matrix(steps, missing: np.ndarray) -> np.ndarray:
    matrix = np.eye(len(missing) + 1)
    for step in steps:
        _step_into(matrix, step, missing)
    return matrix


def _pattern_sums(train: DataFrame, model: IterativeImputerModel) -> DataFrame:
    """For every pattern of missing columns, the sums of products of all pairs
    of (1, standardised columns) over its rows, gaps counting as 0.  Tasks add
    up their rows, so only sums are shuffled."""
    def run(batches):
        sums: dict[str, np.ndarray] = {}
        for rows in batches:
            x = model.standardised(rows)
            for missing, places in _by_pattern(np.isnan(x)):
                z = np.column_stack([np.ones(len(places)), np.nan_to_num(x[places])])
                name = "".join("01"[m] for m in missing.astype(int))
                sums[name] = sums.get(name, 0) + z.T @ z
        if sums:
            yield pd.DataFrame({"pattern": list(sums), "sums": [s.ravel() for s in sums.values()]})

    parts = train.select(model.cols).mapInPandas(run, "pattern string, sums array<double>")
    cells = parts.select("pattern", F.posexplode("sums").alias("cell", "part"))
    cells = cells.groupBy("pattern", "cell").agg(F.sum("part").alias("total"))
    return cells.groupBy("pattern").agg(
        F.array_sort(F.collect_list(F.struct("cell", "total")))["total"].alias("sums"))


class _Sums:
    """Sums of products over all rows as the steps so far have filled them."""

    def __init__(self, patterns: DataFrame, size: int) -> None:
        self.size, self.steps = size, []
        self.patterns = cut_lineage(patterns)
        rows = self.patterns.limit(MOST_PATTERNS + 1).collect()
        self.local = None
        if len(rows) <= MOST_PATTERNS:
            self.local = [(np.array(list(r.pattern)) == "1", np.array(r.sums).reshape(size, size),
                           np.eye(size)) for r in rows]

    def add(self, step) -> None:
        self.steps.append(step)
        for missing, _, matrix in self.local or []:
            _step_into(matrix, step, missing)

    def where_known(self, column: int) -> np.ndarray:
        """The sums over rows whose ``column`` is known."""
        size, steps = self.size, self.steps
        if self.local is not None:
            return sum((m @ s @ m.T for missing, s, m in self.local if not missing[column]),
                       np.zeros((size, size)))

        def run(batches):
            total = np.zeros((size, size))
            for rows in batches:
                for pattern, sums in zip(rows["pattern"], rows["sums"]):
                    missing = np.array(list(pattern)) == "1"
                    matrix = _steps_as_matrix(steps, missing)
                    total += matrix @ np.asarray(sums).reshape(size, size) @ matrix.T
            yield pd.DataFrame({"sums": [total.ravel()]})

        known = self.patterns.where(F.substring("pattern", column + 1, 1) == "0")
        cells = known.mapInPandas(run, "sums array<double>").select(F.posexplode("sums").alias("cell", "part"))
        found = dict(cells.groupBy("cell").agg(F.sum("part")).collect())
        return np.array([found.get(i, 0.0) for i in range(size * size)]).reshape(size, size)


def fit_iterative_imputer(train: DataFrame, cols, max_iter: int = 10,
                          tol: float = 1e-3) -> IterativeImputerModel:
    """Learn to fill the gaps of the numeric columns ``cols`` from the rows of
    ``train``, NaN counting as a gap.

    Columns with gaps take turns, those with the fewest first.  Each turn
    regresses a column on all others over the rows where it is known, then
    fills its gaps, so the next turn already uses them.  Rounds end after
    ``max_iter`` or once no weight changes by more than ``tol``.  A column
    without any known value is filled with 0.

    Filling is linear for rows with the same columns missing.  So one pass
    over the data adds up products of columns per such pattern, and every
    regression is solved from those sums.
    """
    cols = list(cols)
    value = {c: F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")) for c in cols}
    found = train.agg(*[f(value[c]).alias(f"{n}_{i}") for i, c in enumerate(cols)
                        for n, f in (("mean", F.avg), ("scale", F.stddev_pop), ("known", F.count))],
                      F.count(F.lit(1)).alias("rows")).first()
    each = lambda name: [found[f"{name}_{i}"] for i in range(len(cols))]
    model = IterativeImputerModel(cols, [m or 0.0 for m in each("mean")], [s or 1.0 for s in each("scale")])
    known = each("known")
    turns = sorted((j for j in range(len(cols)) if 0 < known[j] < found["rows"]), key=lambda j: (-known[j], j))
    if not turns:
        return model
    sums, before = _Sums(_pattern_sums(train, model), len(cols) + 1), None
    for _ in range(max_iter):
        weights = []
        for j in turns:
            products = sums.where_known(j)
            others = [k for k in range(len(cols) + 1) if k != j + 1]
            penalty = RIDGE * products[0, 0] * np.diag([0.0] + [1.0] * (len(others) - 1))
            solved = np.zeros(len(cols) + 1)
            solved[others] = np.linalg.lstsq(products[np.ix_(others, others)] + penalty,
                                             products[others, j + 1], rcond=None)[0]
            step = (j, solved.tolist())
            sums.add(step)
            model.steps.append(step)
            weights.append(solved)
        if before is not None and np.max(np.abs(np.array(weights) - before)) <= tol:
            break
        before = np.array(weights)
    return model


# ---------------------------------------------------------------- robust scaling
@dataclass
class RobustScalerModel:
    """(x - median) / (q3 - q1), or x - median when q3 = q1; nulls stay null."""

    stats: dict[str, tuple[float | None, float | None, float | None]]

    def transform(self, df: DataFrame) -> DataFrame:
        out = {}
        for c, (q1, med, q3) in self.stats.items():
            x = F.col(c).cast("double")
            if med is None:
                out[c] = x
                continue
            iqr = q3 - q1
            out[c] = (x - F.lit(med)) / F.lit(iqr) if iqr != 0 else x - F.lit(med)
        return df.withColumns(out)

    def to_json(self) -> str:
        return json.dumps(self.stats)

    @staticmethod
    def from_json(text: str) -> "RobustScalerModel":
        return RobustScalerModel({k: tuple(v) for k, v in json.loads(text).items()})


def fit_robust_scaler(train: DataFrame, cols) -> RobustScalerModel:
    """Exact training quartiles of every column in one ranking pass."""
    from ordersight.plans.profile import long_values
    qs = exact_quantiles(long_values(train, cols), ["column"], "value", [0.25, 0.5, 0.75],
                         ["q1", "median", "q3"]).collect()
    found = {r["column"]: (r["q1"], r["median"], r["q3"]) for r in qs}
    return RobustScalerModel({c: found.get(c, (None, None, None)) for c in cols})


# ---------------------------------------------------------------- ordered target encoding
@dataclass
class OrderedTargetEncoderModel:
    """Category label sums and counts over all training rows, and the prior."""

    cols: list[str]
    prior: float
    sums: DataFrame  # column, value, s, c
    a: float = 1.0

    def transform(self, df: DataFrame) -> DataFrame:
        """Scoring rows: (S + a p) / (C + a), or p for values seen at most once."""
        out, small = df, is_small(self.sums)
        for c in self.cols:
            t = self.sums.where(F.col("column") == c).select(
                F.col("value").alias(c), F.col("s").alias("__s"), F.col("c").alias("__c"))
            out = out.join(F.broadcast(t) if small else t, c, "left")
            enc = F.when(F.coalesce(F.col("__c"), F.lit(0)) <= 1, F.lit(self.prior)).otherwise(
                (F.col("__s") + self.a * self.prior) / (F.col("__c") + self.a))
            out = out.withColumn(f"__enc_{c}", enc).drop("__s", "__c")
        return out.withColumns({c: F.col(f"__enc_{c}") for c in self.cols}).drop(
            *[f"__enc_{c}" for c in self.cols])


def _long_categories(df: DataFrame, cols, label: str, row_id: str) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in cols])
    return df.select(row_id, F.col(label).cast("double").alias("__y"),
                     F.explode(pairs).alias("p")).select(row_id, "__y", "p.column", "p.value")


def fit_ordered_target_encoder(train: DataFrame, cols, label: str = "repeat_customer",
                               row_id: str = "row_id", a: float = 1.0
                               ) -> tuple[OrderedTargetEncoderModel, DataFrame]:
    """Fit on training rows; also return the training rows encoded in order
    (row_id ascending): (s + a p) / (c + a) over earlier rows of the same
    value.  All columns share one ranking pass over (column, value, row_id)."""
    cols = list(cols)
    prior = float(train.agg(F.avg(F.col(label).cast("double"))).first()[0])
    long = _long_categories(train, cols, label, row_id)
    # One row per category value, written once for the lookups of all columns.
    sums = cut_lineage(long.groupBy("column", "value").agg(F.sum("__y").alias("s"), F.count(F.lit(1)).alias("c")))
    ranked = rank_in_groups(long, ["column", "value"], [row_id], rank_col="__r",
                            running={"__s_before": F.col("__y")})
    enc = (F.col("__s_before") + a * prior) / ((F.col("__r") - 1) + a)
    wide = ranked.groupBy(row_id).agg(*[F.max(F.when(F.col("column") == c, enc)).alias(c)
                                        for c in cols])
    encoded = train.drop(*cols).join(wide, row_id, "inner")
    return OrderedTargetEncoderModel(cols, prior, sums, a), encoded
