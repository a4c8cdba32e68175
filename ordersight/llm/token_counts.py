"""Counting the tokens of a corpus through a cache of counts.

A count depends only on the content of a text and on the tokenizer, so it is
stored under the digests of both.  Texts whose digest is known are never
tokenised again; of the others, each distinct one is tokenised once and its
count is appended to the cache.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.llm.rows import small_batches
from ordersight.llm.wordstream import pretokens, slices

CACHE = "text_digest binary, tokenizer string, n_tokens long"
SLICE_CHARS = 2_000_000
KEPT_WORDS = 3_000_000
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}


class _WordMemo:
    """Token counts of the words one Python process has met.  It starts anew
    when it is full, which costs time but changes no count."""

    def __init__(self, tokenizer) -> None:
        self.tokenizer = tokenizer
        self.keys, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def counts(self, texts: list[str]) -> np.ndarray:
        words = pretokens(texts)
        distinct, first, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, distinct)
        known = at < len(self.keys)
        known[known] = self.keys[at[known]] == distinct[known]
        sizes = np.zeros(len(distinct), np.int64)
        sizes[known] = self.sizes[at[known]]
        fresh = self.tokenizer.encode_batch_fast([words.text(i) for i in first[~known].tolist()],
                                                 add_special_tokens=False)
        sizes[~known] = np.fromiter(map(len, fresh), np.int64, len(fresh))
        if len(self.keys) > KEPT_WORDS:
            self.keys, self.sizes = distinct, sizes
        else:
            keys = np.concatenate([self.keys, distinct[~known]])
            order = np.argsort(keys, kind="stable")
            self.keys = keys[order]
            self.sizes = np.concatenate([self.sizes, sizes[~known]])[order]
        return np.diff(np.concatenate([[0], np.cumsum(sizes[inverse])])[words.bounds])


@lru_cache(maxsize=2)
def _counter(version: str, model: bytes, kind: str):
    """A function from texts to token counts for one tokenizer file."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    if kind == ".model":
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        return lambda texts: np.array([len(x) for x in pieces.encode(texts, num_threads=1)], int)
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model.decode("utf-8"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    whole = lambda texts: np.array(
        [len(x) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)], int)
    settings = json.loads(model)
    split = settings.get("pre_tokenizer") or {}
    if settings.get("normalizer") or any(split.get(k) != v for k, v in _BYTE_LEVEL.items()):
        return whole
    special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    memo = _WordMemo(tokenizer)

    def by_word(texts: list[str]) -> np.ndarray:
        marked = np.array([any(s in text for s in special) for text in texts], bool)
        out = memo.counts(["" if m else text for m, text in zip(marked, texts)])
        if marked.any():
            out[marked] = whole([text for m, text in zip(marked, texts) if m])
        return out

    return by_word


def token_counts(docs: DataFrame, tokenizer_path: str, cache_path: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row of ``docs``.

    ``tokenizer_path`` is a ``.json`` file of the tokenizers library or a
    ``.model`` file of sentencepiece; texts are counted whole, without begin,
    end or added special tokens, truncation or padding.  ``cache_path`` is a
    folder in shared storage; it may not exist yet.  A null text counts as
    empty and has no tokens.  Rows are kept one for one, repeated ones too.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, "rb") as file:
        model = file.read()
    kind, version = os.path.splitext(tokenizer_path)[1], hashlib.sha256(model).hexdigest()
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(version, shared.value, kind)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            sizes = [count(texts[a:b]) for a, b in slices(texts, SLICE_CHARS)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([version] * len(texts)),
                 pa.array(np.concatenate([np.zeros(0, np.int64), *sizes]), pa.int64())],
                ["text_digest", "tokenizer", "n_tokens"])

    texts = small_batches(docs).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("text_digest", F.unhex(F.sha2("text", 256)))
    spark.createDataFrame([], CACHE).write.mode("append").parquet(cache_path)
    stored = spark.read.schema(CACHE).parquet(cache_path).filter(F.col("tokenizer") == version)
    # Copies are dropped before the cache is asked, so that each map task sends one of them.
    missing = (texts.groupBy("text_digest").agg(F.first("text").alias("text"))
               .join(stored, "text_digest", "left_anti"))
    missing.mapInArrow(run, CACHE).write.mode("append").parquet(cache_path)
    known = (spark.read.schema(CACHE).parquet(cache_path).filter(F.col("tokenizer") == version)
             .groupBy("text_digest").agg(F.max("n_tokens").alias("n_tokens")))
    return (texts.select("doc_id", "text_digest",
                         F.octet_length("text").cast("long").alias("n_bytes"))
            .join(known, "text_digest").select("doc_id", "n_bytes", "n_tokens"))
