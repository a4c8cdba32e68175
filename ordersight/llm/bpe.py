"""Byte-level BPE encoding and decoding of a whole corpus.

Encoding splits texts into pre-tokens, brings every distinct pre-token of the
corpus to one place, encodes it there once, and puts the ids back in text
order.  Decoding looks each id up in the table of token bytes.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame

from ordersight.llm.dictionary import (coded_texts, default_buckets, distinct_words, pack, ragged,
                                       unpack, word_packets)
from ordersight.llm.rows import small_batches
from ordersight.llm.wordstream import pretokens

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

ANSWERS = "block long, places binary, sizes binary, ids binary"
ENCODED = "doc_id long, n_tokens long, ids binary"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: one base64 token and its id a line."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    return {base64.b64decode(token): int(number) for token, number in pairs}


@lru_cache(maxsize=1)
def _encoding(ranks: Broadcast) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks.value,
                             special_tokens={})


def encode(docs: DataFrame, ranks: dict[bytes, int], buckets: int | None = None) -> DataFrame:
    """Token ids of every text: ``ids`` holds them as little-endian unsigned
    32-bit integers, ``n_tokens`` their number.

    One row comes out for each row of ``docs`` (columns ``doc_id`` and
    ``text``; others are ignored), repeated rows included.  A null or empty
    text has no tokens.  Special tokens get no treatment: their strings are
    ordinary text.  ``docs`` must be a stored table or a plain selection from
    one, because it is read twice.
    """
    table = docs.sparkSession.sparkContext.broadcast(ranks)

    def look_up(packets: pa.Table) -> pa.Table:
        words, _, places = distinct_words(packets)
        encode_word = _encoding(table).encode_ordinary
        found = [encode_word(word.decode("utf-8", "replace")) for word in words]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter((i for ids in found for i in ids), np.int64, int(sizes.sum()))
        starts = np.cumsum(sizes) - sizes
        return pa.table({
            "block": packets.column("block"),
            "places": packets.column("places"),
            "sizes": pa.array([pack(sizes[at]) for at in places], pa.binary()),
            "ids": pa.array([pack(ragged(ids, starts[at], sizes[at])) for at in places],
                            pa.binary()),
        })

    def assemble(texts: pa.Table, answers: pa.Table) -> pa.Table:
        places = [unpack(x) for x in answers.column("places").to_pylist()]
        count = 1 + max((int(p.max()) for p in places), default=-1)
        sizes, starts = np.zeros(count, np.int64), np.zeros(count, np.int64)
        parts, total = [], 0
        for place, packed, data in zip(places, answers.column("sizes").to_pylist(),
                                       answers.column("ids").to_pylist()):
            size = unpack(packed).astype(np.int64)
            sizes[place], starts[place] = size, total + np.cumsum(size) - size
            parts.append(unpack(data))
            total += int(size.sum())
        ids = np.concatenate([np.zeros(0, "<u4"), *parts])
        out = []
        for data in texts.column("codes").to_pylist():
            codes = unpack(data)
            if len(codes) and (int(codes.max()) >= count or not sizes[codes].all()):
                raise RuntimeError("a word has no ids: the two passes over the texts differ; "
                                   "store the texts as a table first")
            out.append(ragged(ids, starts[codes], sizes[codes]).astype("<u4").tobytes())
        return pa.table({"doc_id": texts.column("id"),
                         "n_tokens": pa.array([len(x) // 4 for x in out], pa.int64()),
                         "ids": pa.array(out, pa.binary())})

    packets = word_packets(docs, pretokens, buckets or default_buckets(docs))
    answers = packets.groupBy("bucket").applyInArrow(look_up, ANSWERS)
    return (coded_texts(docs, pretokens).groupBy("block").cogroup(answers.groupBy("block"))
            .applyInArrow(assemble, ENCODED))


def decode(tokens: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Adds ``decoded``, the bytes that the ids in ``ids`` stand for.

    An id without an entry in the table raises an error.  Null ids decode to
    empty bytes.
    """
    table = tokens.sparkSession.sparkContext.broadcast({i: t for t, i in ranks.items()})
    at = tokens.columns.index("ids")
    schema = tokens.drop("decoded").schema.add("decoded", "binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = table.value.__getitem__
        for batch in batches:
            texts = [b"".join(map(token, np.frombuffer(ids or b"", "<u4").tolist()))
                     for ids in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             schema.names)

    return small_batches(tokens).drop("decoded").mapInArrow(run, schema)
