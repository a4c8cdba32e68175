"""Dropping lines that many documents share, such as menus and licence notes.

Texts are exploded into lines.  Every line long enough to judge becomes a
128-bit digest of its normalised form, and only digests, ids and positions
travel until the last step.  Digests found in enough documents lose their
lines everywhere except in one document; what stays is put together again by
position.

A line that a large part of the corpus holds is never gathered in one task:
its documents are counted with partial sums, and the few most frequent
digests are broadcast instead of joined by key.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.session import cut_lineage

#: At most this many digests are broadcast, whatever the size of the corpus.
MOST_BROADCAST = 100_000
BLANKS = " \t\n\u000b\u000c\r"
DIGEST = ["__high", "__low"]


def line_keys(text: Column) -> Column:
    """The lines of ``text`` as they are compared: without blanks at both ends
    and with A-Z in lower case."""
    def key(line: Column) -> Column:
        # ``lower`` is several times as fast, but changes other letters too.
        plain = F.char_length(line) == F.octet_length(line)
        lower = F.when(plain, F.lower(line)).otherwise(
            F.translate(line, string.ascii_uppercase, string.ascii_lowercase))
        return F.btrim(lower, F.lit(BLANKS))

    return F.transform(F.split(text, "\n"), key)


def shared_lines(lines: DataFrame, min_docs: int) -> DataFrame:
    """The digests found in at least ``min_docs`` documents, with the number
    of documents and the largest id among them."""
    return (lines.select(*DIGEST, "__id").distinct().groupBy(*DIGEST)
            .agg(F.count(F.lit(1)).alias("__docs"), F.max("__id").alias("__keeper"))
            .where(F.col("__docs") >= min_docs))


def with_digests(lines: DataFrame, shared: DataFrame) -> DataFrame:
    """The lines whose digest is in ``shared``.  Digests of more than a
    ``MOST_BROADCAST``-th of all their documents are broadcast; there are
    fewer than ``MOST_BROADCAST`` of them.  The rest is joined by digest."""
    total = shared.agg(F.sum("__docs")).first()[0] or 0
    frequent = F.col("__docs") > total / MOST_BROADCAST
    found = lines.join(F.broadcast(shared.where(frequent)), DIGEST)
    rare = shared.where(~frequent)
    return found if rare.isEmpty() else found.unionByName(lines.join(rare, DIGEST))


def drop_shared_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``text`` without dropped lines,
    ``n_lines`` before and ``n_dropped``.

    Lines end at ``\\n``.  Lines are equal when they match without blanks at
    both ends and with A-Z in lower case.  Lines of at least ``min_chars``
    characters found in ``min_docs`` documents or more stay only in the
    document with the largest ``doc_id``, there as often as they occur.

    A null text counts as one empty line.  Rows with the same ``doc_id``
    count as one document, as do rows without one, which rank below all
    others.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").alias("__id"), F.coalesce("text", F.lit("")).alias("__text"))
    docs = docs.withColumn("__version", F.xxhash64("__text"))
    lines = docs.select("__id", "__version", F.posexplode(line_keys(F.col("__text"))).alias("__at", "__key"))
    lines = cut_lineage(lines.where(F.char_length("__key") >= min_chars).select(
        "__id", "__version", "__at", F.xxhash64(F.lit(1), "__key").alias("__high"),
        F.xxhash64(F.lit(2), "__key").alias("__low")))
    shared = cut_lineage(shared_lines(lines, min_docs))
    dropped = (with_digests(lines, shared).where(~F.col("__id").eqNullSafe(F.col("__keeper")))
               .groupBy(F.col("__id").alias("__of"), F.col("__version").alias("__in"))
               .agg(F.collect_set("__at").alias("__gone")))
    # The lines are split before the join, so that each is then one look-up.
    whole = docs.select("__id", "__version", F.split("__text", "\n").alias("__lines"))
    joined = whole.join(dropped, F.col("__id").eqNullSafe(F.col("__of"))
                        & (F.col("__version") == F.col("__in")), "left")
    count = F.size("__lines")
    stay = F.array_except(F.sequence(F.lit(0), count - 1),
                          F.coalesce("__gone", F.array().cast("array<int>")))
    return joined.select(
        F.col("__id").alias("doc_id"),
        F.array_join(F.transform(stay, lambda at: F.get("__lines", at)), "\n").alias("text"),
        count.cast("long").alias("n_lines"), (count - F.size(stay)).cast("long").alias("n_dropped"))
