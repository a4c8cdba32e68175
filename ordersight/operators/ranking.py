"""Positions and running totals within groups, safe for hot groups.

A window partitioned only by the group puts a whole group into one task; a
group holding a third of all rows would then be sorted by a single task.
Groups are therefore split by size first:

* groups of at most ``max_group_rows`` rows take a plain window partitioned
  by the group, whose tasks each hold whole groups of bounded size;
* larger ("hot") groups -- there can be at most n / ``max_group_rows`` of
  them, so their keys are a bounded broadcast -- are range-partitioned on
  (group, order) with sampled bounds, which cuts each hot group into
  contiguous slices spread over many tasks.  Each slice computes local
  positions and sums; per-slice totals (one row per group and slice) give
  each slice's offset within its group.

Range bounds are sampled from the data, and the order of rows inside a
shuffled partition varies between runs, so two evaluations of the same
range partitioning can cut slices differently.  The sliced rows are written
once with a reliable checkpoint (to the shared checkpoint folder), and both
the local positions and the slice totals are computed from that copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersight.session import ensure_checkpoint_dir

SLICE = "_slice"
MAX_GROUP_ROWS = 1_000_000


def _slices(df: DataFrame) -> int:
    conf = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")
    return max(int(conf), 1)


def rank_in_groups(df: DataFrame, group_cols: Sequence[str],
                   order_cols: Sequence[Column | str], rank_col: str = "rank",
                   size_col: str | None = None,
                   running: dict[str, Column] | None = None,
                   num_slices: int | None = None,
                   max_group_rows: int = MAX_GROUP_ROWS) -> DataFrame:
    """Add ``rank_col``: 1-based position of each row within its group under
    ``order_cols`` (which must order rows totally within a group).

    ``size_col`` optionally adds the group's row count.  ``running`` maps an
    output name to a numeric column; each output is the sum of that column
    over the rows of the group that come strictly before the row (0 for the
    first row).
    """
    running = running or {}
    group_cols = list(group_cols)
    orders = [F.col(o) if isinstance(o, str) else o for o in order_cols]
    vals = {f"__v_{k}": v.cast("double") for k, v in running.items()}
    base = df.withColumns(vals) if vals else df
    keys = [F.col(g) for g in group_cols]

    sizes = base.groupBy(*keys).agg(F.count(F.lit(1)).alias("__gsize"))
    hot = sizes.where(F.col("__gsize") > max_group_rows).select(*group_cols)
    if hot.isEmpty():
        out = _window_path(base, group_cols, orders, rank_col, size_col, running, vals)
        return out.select(*df.columns, *_out_names(rank_col, size_col, running))
    # At most n / max_group_rows hot keys: a bounded broadcast.
    hot_keys = F.broadcast(hot.withColumn("__hot", F.lit(True)))
    tagged = base.join(hot_keys, group_cols, "left") if group_cols else base.withColumn(
        "__hot", F.lit(True))
    cold_rows = tagged.where(F.col("__hot").isNull()).drop("__hot")
    hot_rows = tagged.where(F.col("__hot").isNotNull()).drop("__hot")
    cold = _window_path(cold_rows, group_cols, orders, rank_col, size_col, running, vals)
    warm = _sliced_path(hot_rows, group_cols, orders, rank_col, size_col, running, vals,
                        num_slices or _slices(df))
    names = [*df.columns, *_out_names(rank_col, size_col, running)]
    return cold.select(*names).unionByName(warm.select(*names))


def _out_names(rank_col, size_col, running):
    return [rank_col, *([size_col] if size_col else []), *running]


def _window_path(base, group_cols, orders, rank_col, size_col, running, vals) -> DataFrame:
    w = Window.partitionBy(*group_cols).orderBy(*orders)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    cols = {rank_col: F.row_number().over(w).cast("bigint")}
    for k, name in zip(vals, running):
        cols[name] = F.coalesce(F.sum(k).over(before), F.lit(0.0))
    if size_col:
        cols[size_col] = F.count(F.lit(1)).over(Window.partitionBy(*group_cols))
    return base.withColumns(cols)


def _sliced_path(base, group_cols, orders, rank_col, size_col, running, vals, n) -> DataFrame:
    ensure_checkpoint_dir(base.sparkSession)
    sliced = (base.repartitionByRange(n, *[F.col(g) for g in group_cols], *orders)
              .withColumn(SLICE, F.spark_partition_id())
              .checkpoint(eager=True))
    local_w = Window.partitionBy(SLICE, *group_cols).orderBy(*orders)
    before = local_w.rowsBetween(Window.unboundedPreceding, -1)
    local_cols = {"__lrank": F.row_number().over(local_w)}
    for k in vals:
        local_cols[f"__lsum{k}"] = F.coalesce(F.sum(k).over(before), F.lit(0.0))
    local = sliced.withColumns(local_cols)

    totals = local.groupBy(SLICE, *group_cols).agg(
        F.count(F.lit(1)).alias("__n"), *[F.sum(k).alias(f"__t{k}") for k in vals])
    prior = Window.partitionBy(*group_cols).orderBy(SLICE).rowsBetween(
        Window.unboundedPreceding, -1)
    off_cols = {"__off": F.coalesce(F.sum("__n").over(prior), F.lit(0))}
    for k in vals:
        off_cols[f"__o{k}"] = F.coalesce(F.sum(f"__t{k}").over(prior), F.lit(0.0))
    if size_col:
        off_cols["__size"] = F.sum("__n").over(Window.partitionBy(*group_cols))
    offsets = totals.withColumns(off_cols).drop("__n", *[f"__t{k}" for k in vals])

    joined = local.join(offsets, [SLICE, *group_cols], "inner")
    out = {rank_col: F.col("__off") + F.col("__lrank")}
    for k, name in zip(vals, running):
        out[name] = F.col(f"__o{k}") + F.col(f"__lsum{k}")
    if size_col:
        out[size_col] = F.col("__size")
    return joined.withColumns(out)
