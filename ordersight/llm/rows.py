"""Handing documents to Python, and keeping or dropping single rows of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.operators.joins import lookup_join
from ordersight.session import cut_lineage

ROW = "__row"


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for every row, since a ``doc_id`` may be null or
    repeated.  Written once, so that a row has the same number whenever it is
    read."""
    return cut_lineage(docs.withColumn(ROW, F.monotonically_increasing_id()))


def by_number(rows: DataFrame) -> DataFrame:
    """The texts of numbered rows, with the number as their ``doc_id``."""
    return rows.select(F.col(ROW).alias("doc_id"), "text")


def without_numbers(rows: DataFrame, found: DataFrame) -> DataFrame:
    """The numbered rows whose number is no ``doc_id`` of ``found``.  Few
    found rows are sent to the texts, so that no text has to be moved."""
    left_out = cut_lineage(found.select(F.col("doc_id").alias(ROW)).distinct())
    return lookup_join(rows, left_out, ROW, "left_anti").drop(ROW)


def small_batches(docs: DataFrame, rows: int = 1000) -> DataFrame:
    """``docs``, in a session that hands at most ``rows`` rows at a time to
    Python.  Spark's usual 10,000 whole texts would fill the memory of several
    Python processes beside an executor."""
    conf = docs.sparkSession.conf
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if int(conf.get(name)) not in range(1, rows + 1):
        conf.set(name, str(rows))
    return docs
