"""From raw documents to tokenised training data.

STAGES are applied in order.  Each takes (spark, docs, folder) and returns the
documents it keeps with all their columns; the last returns their token ids.
``run`` writes what every stage returns to the shared checkpoint folder and
reads it again for the next one, so a stage never repeats earlier work and a
stopped run leaves the finished stages behind.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.llm import bpe, decontamination, exact_dedup, language_id, near_dedup
from ordersight.llm.rows import ROW, by_number, numbered, without_numbers
from ordersight.session import cut_lineage, scratch_path

#: Documents whose language is less certain than this are not of any known one.
LEAST_CERTAIN = 0.3
#: Word shingles that two documents share at least, in per cent of all they have.
NEAR_DUPLICATE_PERCENT = 80


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those in no language that the
    labelled documents teach.  Without labels every language is kept."""
    model = language_id.fit(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify(docs, model)
    return found.filter((F.col("lang_pred") != language_id.UNKNOWN)
                        & (F.col("score") >= LEAST_CERTAIN)).select(docs.columns)


def exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with equal text."""
    rows = numbered(docs)
    return without_numbers(rows, exact_dedup.duplicate_groups(by_number(rows)).filter("not kept"))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each group of
    near-duplicates; one without an id stays only if none has one."""
    rows = numbered(docs)
    groups = near_dedup.near_duplicates(by_number(rows), percent=NEAR_DUPLICATE_PERCENT)
    members = cut_lineage(groups.select(F.col("doc_id").alias(ROW), "component_id")
                          .join(rows.select(ROW, "doc_id"), ROW))
    first = members.groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW)).alias("first"))
    others = members.join(first.select(f"first.{ROW}"), ROW, "left_anti")
    return without_numbers(rows, others.select(F.col(ROW).alias("doc_id")))


def benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a passage of the benchmark."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    rows = numbered(docs)
    return without_numbers(rows, decontamination.find_leaks(by_number(rows), benchmark))


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with the text they decode to."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return bpe.decode(bpe.encode(docs, ranks), ranks).select(
        "doc_id", "n_tokens", "ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("language", known_language),
    ("exact duplicates", exact_duplicates),
    ("near duplicates", near_duplicates),
    ("benchmark leaks", benchmark_leaks),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
