"""Rows made up for the tests of the text operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, bucket string, block int, id long"


def documents(spark, texts: list, langs: list | None = None):
    """One row per text, with extra columns whose names the operators use too."""
    langs = langs or [None] * len(texts)
    return spark.createDataFrame([(i, t, k, "x", 1, None) for i, (t, k) in
                                  enumerate(zip(texts, langs))], SCHEMA)


def sentence(seed: int, words: int, letters: str = "abcdefgh") -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 6))) for _ in range(words))


#: Null, empty, blank, repeated, odd characters, contractions and a long text.
ODD = [None, "", " \n\t ", "It's we'll  DON'T stop", "It's we'll  DON'T stop", "中文 123\U0001f600",
       "<|endoftext|> twice <|endoftext|>", "one", sentence(1, 9000), "a" * 700]
