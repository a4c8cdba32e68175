"""Exact duplicates by progressive refinement.

Rows are compared by the length of their text first, then by a hash of its
beginning, and only rows that still share both with another row are compared
by a digest of the whole text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.session import cut_lineage

BLANKS = " \t\n\x0b\f\r"


def without_blanks(text: Column) -> Column:
    """The text without any character of U+0020 and U+0009 to U+000D; null
    counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), BLANKS, "")


def shared_keys(keys: DataFrame, *columns: str) -> DataFrame:
    """The values of ``columns`` that occur in more than one row.  They are
    written once, so that a join with them shuffles both sides and Spark can
    split the rows of a frequent value over several tasks."""
    return cut_lineage(keys.groupBy(*columns).count().filter("count > 1").drop("count"))


def duplicate_groups(docs: DataFrame, prefix_chars: int = 256, carry: tuple[str, ...] = ()
                     ) -> DataFrame:
    """One row per row of ``docs``, with the row that stays of its group.

    Texts are equal when they are identical without blanks.  Of equal texts
    the one with most characters stays, then the one with the smallest
    ``doc_id``.  Returns ``doc_id``, the columns named in ``carry``,
    ``keep_id``, ``group_size`` and ``kept``.  Null and blank-only texts equal
    each other.  Rows that repeat a ``doc_id`` of their own group are all
    marked alike.
    """
    texts = docs.select(
        "doc_id", *carry, F.length(F.coalesce("text", F.lit(""))).alias("chars"),
        without_blanks(F.col("text")).alias("plain"),
    ).select("*", F.length("plain").alias("size"),
             F.xxhash64(F.substring("plain", 1, prefix_chars)).alias("start"))
    keys = cut_lineage(texts.drop("plain"))
    by_size = shared_keys(keys, "size")
    by_start = shared_keys(keys.join(by_size, "size", "left_semi"), "size", "start")
    # Only these rows' texts are moved and read to the end.
    digests = cut_lineage(texts.join(by_start, ["size", "start"], "left_semi")
                          .select("doc_id", *carry, "chars", F.sha2("plain", 256).alias("digest")))
    groups = cut_lineage(digests.groupBy("digest").agg(
        F.min(F.struct((-F.col("chars")).alias("order"), "doc_id")).alias("first"),
        F.count("*").alias("group_size")))
    members = digests.join(groups, "digest").select(
        "doc_id", *carry, F.col("first.doc_id").alias("keep_id"), "group_size")
    alone = keys.join(by_start, ["size", "start"], "left_anti").select(
        "doc_id", *carry, F.col("doc_id").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"))
    return members.unionByName(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))
