"""Minority oversampling: ADASYN (He et al. 2008) and SMOTE (Chawla et al. 2002).

Quotas and neighbours come from exact k-nearest-neighbour joins; synthetic
rows are generated with ``explode(sequence)`` and interpolated with
``zip_with``; the neighbour and the interpolation weight of each synthetic
row are seeded hashes of (seed, seed row, copy number), so the same seed
gives the same rows on any partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.ml.neighbors import nearest_neighbours
from ordersight.operators.ranking import rank_in_groups

TWO53 = float(2 ** 53)
#: Synthetic rows of one seed row that a task makes at a time.
PART_ROWS = 1000


class OversamplingError(ValueError):
    """The minority class cannot be oversampled as asked."""


class NoBoundaryError(OversamplingError):
    """No minority row has a majority row among its neighbours, so ADASYN has no quotas."""


def _counts(df: DataFrame, label: str) -> tuple[int, int]:
    c = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    return c.get(0, 0), c.get(1, 0)


def adasyn_quotas(df: DataFrame, label: str = "repeat_customer", k: int = 5,
                  id_col: str = "row_id", vec_col: str = "features") -> DataFrame:
    """row_id, majority_neighbours (among its k nearest other rows) and quota
    = round_half_even(G * r / sum r) for every minority row."""
    n_maj, n_min = _counts(df, label)
    if n_min <= k:
        raise OversamplingError(f"ADASYN needs more than {k} minority rows, got {n_min}")
    minority = df.where(F.col(label) == 1)
    nn = nearest_neighbours(minority, df, k, id_col, vec_col)
    labels = df.select(F.col(id_col).cast("string").alias("r_id"), F.col(label).alias("__nl"))
    maj = nn.join(labels, "r_id", "inner").groupBy("q_id").agg(
        F.count_if(F.col("__nl") == 0).cast("int").alias("majority_neighbours")).persist()
    g = n_maj - n_min
    total_r = maj.agg(F.sum("majority_neighbours")).first()[0] or 0
    if total_r == 0:
        raise NoBoundaryError("ADASYN found no majority neighbour for any minority row")
    quota = F.bround(F.lit(float(g)) * F.col("majority_neighbours") / F.lit(float(total_r)), 0)
    return maj.select(F.col("q_id").alias(id_col), "majority_neighbours",
                      quota.cast("bigint").alias("quota"))


def _synthesise(minority: DataFrame, quotas: DataFrame, k: int, seed: int, id_col: str,
                vec_col: str, label: str) -> DataFrame:
    """As many synthetic rows per minority row as its quota says.

    Each seed row gets its neighbours' vectors before it is multiplied, and
    large quotas are dealt to all tasks in parts, since a few rows may seed
    nearly everything."""
    vecs = minority.select(F.col(id_col).cast("string").alias("__sid"), F.col(vec_col).alias("__x"))
    near = nearest_neighbours(minority, minority, k, id_col, vec_col).join(
        vecs.select(F.col("__sid").alias("r_id"), F.col("__x").alias("__z")), "r_id")
    near = near.groupBy(F.col("q_id").alias("__sid")).agg(
        F.collect_list(F.struct("nn_rank", "r_id", "__z")).alias("__near"), F.max("nn_rank").alias("__nk"))
    seeds = quotas.where(F.col("quota") > 0).select(F.col(id_col).cast("string").alias("__sid"), "quota")
    parts = seeds.join(vecs, "__sid").join(near, "__sid").withColumn(
        "__from", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("quota"), F.lit(PART_ROWS).cast("bigint"))))
    # A fixed number of tasks: parts are small until they are multiplied.
    tasks = int(minority.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    copies = parts.repartition(tasks, "__sid", "__from").withColumn("__j", F.explode(F.sequence(
        F.col("__from"), F.least("quota", F.col("__from") + (PART_ROWS - 1)))))
    copy = [F.lit(seed), F.col("__sid"), F.col("__j").cast("int")]
    pick = F.pmod(F.xxhash64(*copy), F.lit(k)).cast("int") % F.col("__nk") + 1
    u = F.pmod(F.xxhash64(*copy, F.lit("u")), F.lit(2 ** 53)) / F.lit(TWO53)
    picked = copies.withColumns({"__pick": pick, "__u": u}).select(
        "__sid", "__x", "__u", F.inline(F.filter("__near", lambda n: n["nn_rank"] == F.col("__pick"))))
    feats = F.zip_with("__x", "__z", lambda a, b: a + F.col("__u") * (b - a))
    return picked.select(F.col("__sid").alias("seed_row_id"), F.col("r_id").alias("neighbour_row_id"),
                         F.col("__u").alias("u"), feats.alias(vec_col),
                         F.lit(1).alias(label))


def adasyn_oversample(df: DataFrame, label: str = "repeat_customer", k: int = 5, seed: int = 42,
                      id_col: str = "row_id", vec_col: str = "features") -> DataFrame:
    """Synthetic minority rows by the ADASYN quotas."""
    quotas = adasyn_quotas(df, label, k, id_col, vec_col)
    return _synthesise(df.where(F.col(label) == 1), quotas, k, seed, id_col, vec_col, label)


def smote_oversample(df: DataFrame, label: str = "repeat_customer", k: int = 5, seed: int = 42,
                     id_col: str = "row_id", vec_col: str = "features") -> DataFrame:
    """Exactly G = majority - minority synthetic rows, spread evenly over the
    minority rows (the first G mod n rows by seeded hash get one more)."""
    n_maj, n_min = _counts(df, label)
    if n_min <= k:
        raise OversamplingError(f"SMOTE needs more than {k} minority rows, got {n_min}")
    g = max(n_maj - n_min, 0)
    minority = df.where(F.col(label) == 1)
    ranked = rank_in_groups(minority.select(id_col).withColumn(
        "__h", F.md5(F.concat_ws(":", F.lit(str(seed)), F.col(id_col)))), [], ["__h", id_col],
        rank_col="__r")
    quotas = ranked.select(id_col, (F.lit(g // n_min) + F.when(F.col("__r") <= g % n_min, 1)
                                    .otherwise(0)).cast("bigint").alias("quota"))
    return _synthesise(minority, quotas, k, seed, id_col, vec_col, label)
