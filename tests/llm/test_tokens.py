"""Word splitting, byte-level BPE and token counts against the libraries."""

from __future__ import annotations

import os
import random

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

from ordersight.llm import bpe, token_counts
from ordersight.llm.wordstream import plain_words, pretokens
from tests.llm.samples import ODD, documents, sentence

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
COUNTS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _words(words):
    return [[words.text(i) for i in range(a, b)] for a, b in zip(words.bounds, words.bounds[1:])]


def test_pretokens_equal_the_split_pattern():
    draw = random.Random(2)
    letters = list("ab  '' sltrvemd12.,!\n\t  é中١\U0001f600\u0085'")
    texts = ["".join(draw.choices(letters, k=draw.randint(0, 30))) for _ in range(5000)] + ODD
    assert _words(pretokens(texts)) == [regex.findall(bpe.PATTERN, t or "") for t in texts]


def test_plain_words_split_at_blanks_and_lower_ascii():
    texts = [*ODD, "ÄB\u000bC"]
    assert _words(plain_words(texts)) == [(t or "").encode().lower().split() for t in texts]


def test_equal_words_have_equal_hashes():
    words = plain_words(["x yz x", "yz"])
    assert words.hashes[0] == words.hashes[2] != words.hashes[1] == words.hashes[3]


def test_encoding_equals_tiktoken_and_decodes_to_the_text(spark):
    ranks = bpe.read_ranks(RANKS)
    library = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = bpe.decode(bpe.encode(documents(spark, ODD), ranks, buckets=5), ranks).collect()
    assert len(rows) == len(ODD)
    for row in rows:
        text = ODD[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert row.n_tokens == len(row.ids) // 4 and bytes(row.decoded) == text.encode()


def test_encoding_an_empty_table(spark):
    assert bpe.encode(documents(spark, []), bpe.read_ranks(RANKS)).count() == 0


def test_counts_equal_the_library_and_are_cached(spark, tmp_path):
    library = Tokenizer.from_file(COUNTS)
    cache = str(tmp_path / "cache")
    want = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False)))
            for i, t in enumerate(ODD)]
    assert sorted(map(tuple, token_counts.token_counts(documents(spark, ODD), COUNTS, cache).collect())) == want
    stored = spark.read.parquet(cache).count()
    assert stored == len({t or "" for t in ODD})
    more = documents(spark, [*ODD, sentence(3, 20)])
    assert token_counts.token_counts(more, COUNTS, cache).count() == len(ODD) + 1
    assert spark.read.parquet(cache).count() == stored + 1
