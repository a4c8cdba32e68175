"""Ranked search against a plain Python version that scores every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from ordersight.llm import lexical_search
from tests.llm.samples import ODD, documents, sentence

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _terms(text):
    return TERM.findall((text or "").translate(LOWER))


def _expected(texts, items, top=20):
    held = {i: Counter(_terms(t)) for i, t in enumerate(texts)}
    sizes = {i: sum(c.values()) for i, c in held.items()}
    count, length = sum(n > 0 for n in sizes.values()), sum(sizes.values())
    df = Counter(t for c in held.values() for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, tf in held.items():
            norm = 75 + 25 * sizes[i] * count // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * df[t] + 1)))
                        * (10 ** 9 * tf[t] // (1000 * tf[t] + 12 * norm)) for t in _terms(text) if tf[t])
            scores += [(-score, i)] * (score > 0)
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


def _case():
    draw = random.Random(3)
    texts = [sentence(draw.randint(0, 150), draw.randint(1, 60), "abc") for _ in range(300)]
    texts += ["Éa-été_9x ÉA", "été", "a b a b", "A,B;a\x7fb", *ODD]
    items = [(i, sentence(i, 12, "abc")) for i in range(6)]
    return texts, items + [(6, "a b a"), (7, None), (8, ""), (9, "ÉA été 9X"), (10, "nowhere-found"), (11, "one ONE")]


@pytest.mark.parametrize("block_chars", [4_000_000, 60])
def test_search_equals_scoring_every_document(spark, monkeypatch, block_chars):
    monkeypatch.setattr(lexical_search, "BLOCK_CHARS", block_chars)
    texts, items = _case()
    table = spark.createDataFrame([(*i, 1) for i in items + items[:2]], "item_id long, text string, rank int")
    got = lexical_search.search(documents(spark, texts), table).collect()
    assert sorted(map(tuple, got)) == _expected(texts, items)


def test_equal_scores_rank_by_id_and_missing_ids_last(spark):
    docs = spark.createDataFrame([(i, "word") for i in (5, None, 3, -4)] + [(9, "other")] * 9,
                                 "doc_id long, text string")
    items = spark.createDataFrame([("q", "word")], "item_id string, text string")
    got = lexical_search.search(docs, items, top=4).orderBy("rank").collect()
    assert [(r.rank, r.doc_id) for r in got] == [(1, -4), (2, 3), (3, 5), (4, None)]


def test_empty_tables(spark):
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert lexical_search.search(documents(spark, []), items).count() == 0
    assert lexical_search.search(documents(spark, ["word"]), items.limit(0)).count() == 0
