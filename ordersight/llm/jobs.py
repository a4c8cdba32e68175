"""The text operators applied to the tables of a data folder.

Every job takes (spark, folder) and returns one row per row of its table.
The folder holds ``documents``, ``pages``, ``benchmark`` and ``labels`` as
Parquet.  Tokenizer files come from the folder that the environment variable
TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.llm import (bpe, context_mixing, decontamination, exact_dedup, html_text, language_id,
                            lexical_search, line_dedup, near_dedup, substring_dedup, token_alignment,
                            token_counts, url_filter)
from ordersight.session import scratch_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def part(key: str, parts: int) -> Column:
    """A number from 0 to ``parts - 1`` that depends only on the row's key."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with byte-level BPE, decode the ids again, and
    return digests of both, to check a tokenised corpus against its source."""
    ranks = bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    tokens = bpe.encode(table(spark, folder, "documents"), ranks)
    return bpe.decode(tokens, ranks).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_budget(spark: SparkSession, folder: str, cache: str | None = None) -> DataFrame:
    """Bytes and tokens of every document and whether it exceeds a context of
    1024 tokens.  ``cache`` is the folder of stored counts; give the same one
    again to tokenise only new texts."""
    return token_counts.token_counts(
        table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"),
        cache or scratch_path(spark, "token-counts"),
    ).withColumn("over_limit", F.col("n_tokens") > 1024)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the row that stays of its group of equal texts, with
    the digest of the text without blanks."""
    docs = table(spark, folder, "documents").select("doc_id", "text").withColumn(
        "text_sha256", F.sha2(exact_dedup.without_blanks(F.col("text")), 256))
    return exact_dedup.duplicate_groups(docs, carry=("text_sha256",))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to crawl or keep each page, judged by its address alone."""
    return url_filter.judge(table(spark, folder, "pages"), allow=["example.net/en/", "org/fr/"],
                            block=["net/", "example.com/de/"])


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page without the page around it."""
    return html_text.extract(table(spark, folder, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model learned from the labels of
    three quarters of them; ``held_out`` marks the rest."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(part("doc_id", 4) == 2, F.lit(False))
    model = language_id.fit(docs.filter(~held_out))
    return (language_id.identify(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates every document belongs to, and whether it
    is the one to keep."""
    return near_dedup.near_duplicates(table(spark, folder, "documents"), percent=85)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each document is under a model of nine tenths of them;
    ``held_out`` marks the rest."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(part("doc_id", 10) == 0, F.lit(False))
    scores = context_mixing.score(docs, training=~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score", "bits_per_byte")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that contain passages of the benchmark, to be left out of
    training."""
    return decontamination.find_leaks(table(spark, folder, "documents"),
                                      table(spark, folder, "benchmark"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document once passages of 200 bytes and more that
    occur elsewhere are cut out."""
    texts = substring_dedup.remove_repeats(table(spark, folder, "documents"), length=200)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"])
    return texts.select("doc_id", "n_bytes", removed.alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that share the most telling words with each benchmark
    item."""
    return lexical_search.search(table(spark, folder, "documents"),
                                 table(spark, folder, "benchmark"), top=20)


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how
    usual its token pairs are in the corpus."""
    aligned = token_alignment.align(table(spark, folder, "documents"),
                                    tokenizer_file("byte_bpe_50k.json"),
                                    tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    rated = token_alignment.rate_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                        "groups_sha256")


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document once lines that three or more documents
    hold are left to one of them."""
    return line_dedup.drop_shared_lines(table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
