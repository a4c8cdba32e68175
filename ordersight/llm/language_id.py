"""Language identification by sparse logistic regression.

Texts are vectors of character n-gram frequencies weighted by inverse document
frequency.  A multinomial logistic regression is trained on them with the
follow-the-regularised-leader rule, whose elastic-net penalty leaves rare
n-grams without a weight, and its probabilities are calibrated with one
temperature on rows it was not trained on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from ordersight.llm.frequencies import document_frequencies
from ordersight.llm.rows import small_batches
from ordersight.llm.wordstream import is_letter, slices

FEATURES = 1 << 16
SLICE_CHARS = 1_000_000
UNKNOWN = "und"
#: n-gram frequencies are multiplied by this to bring them near 1.
SCALE = 100.0


def ngrams(texts: list) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character n-grams (one to three characters, letters lower-cased,
    every other character read as a blank) of all texts, and the bounds of
    each text's part."""
    lowered = [(t or "").lower() for t in texts]
    chars = np.frombuffer(("  " + "".join(t + "  " for t in lowered))
                          .encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = is_letter(chars)
    chars = np.where(letter, chars, 0).astype(np.uint32)
    one, two, three = chars[2:], chars[1:-1], chars[:-2]
    hashes = np.empty((len(one), 3), np.uint32)
    hashes[:, 0] = one * np.uint32(0x9E3779B1)
    hashes[:, 1] = hashes[:, 0] + (two + np.uint32(1)) * np.uint32(0x85EBCA6B)
    hashes[:, 2] = hashes[:, 1] + (three + np.uint32(1)) * np.uint32(0xC2B2AE35)
    hashes ^= hashes >> np.uint32(15)
    hashes *= np.uint32(0x2C1B3C6D)
    hashes >>= np.uint32(16)
    used = np.stack([letter[2:], letter[2:] | letter[1:-1], letter[1:-1]], axis=1)
    before = np.concatenate([[0], np.cumsum(used.sum(axis=1))])
    bounds = np.concatenate([[0], np.cumsum([len(t) + 2 for t in lowered], dtype=np.int64)])
    return hashes[used].astype(np.int64), before[bounds]


@dataclass
class LanguageModel:
    """``weights[f, k]`` is what one occurrence of n-gram f adds for language k."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def predict(self, texts: list) -> tuple[list[str], np.ndarray]:
        """Language and calibrated probability of every text; ``und`` and 0
        for a text without a letter."""
        grams, bounds = ngrams(texts)
        sizes = np.diff(bounds)
        some = np.flatnonzero(sizes)
        best, score = np.full(len(texts), -1), np.zeros(len(texts))
        if len(some) and self.languages:
            starts = bounds[some]
            sums = np.stack([np.add.reduceat(column[grams], starts)
                             for column in np.ascontiguousarray(self.weights.T)], axis=1)
            shares = _softmax((sums / sizes[some, None] + self.bias) / self.temperature)
            best[some], score[some] = shares.argmax(axis=1), shares.max(axis=1)
        return [self.languages[k] if k >= 0 else UNKNOWN for k in best], score


def _softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def train_ftrl(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int,
               passes: int = 3, rate: float = 0.5, l1: float = 0.02, l2: float = 0.01
               ) -> np.ndarray:
    """Weights (features + 1 bias) x classes learned row by row.  Each row is
    a pair of feature numbers and values; the last feature is the bias."""
    z = np.zeros((FEATURES + 1, classes))
    n = np.zeros((FEATURES + 1, classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) > l1,
                        (np.sign(z) * l1 - z) / ((1.0 + np.sqrt(n)) / rate + l2), 0.0)

    order = np.random.default_rng(7)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            at, values = rows[i]
            w = weights(z[at], n[at])
            error = _softmax(values @ w)
            error[labels[i]] -= 1.0
            gradient = values[:, None] * error
            squares = gradient * gradient
            z[at] += gradient - (np.sqrt(n[at] + squares) - np.sqrt(n[at])) / rate * w
            n[at] += squares
    return weights(z, n)


def fit(labelled: DataFrame, sample_rows: int = 3000) -> LanguageModel:
    """A model of the languages in the column ``lang``, learned from ``text``.

    Document frequencies come from every row.  The regression itself is
    fitted on at most about ``sample_rows`` different texts, as many of each language
    where there are enough, drawn by a hash of the text; a fifth of them
    serves to calibrate.  Rows with a null text or language are ignored.
    """
    rows = labelled.select("text", "lang").dropna()
    sizes = {r["lang"]: max(1, r["texts"]) for r in rows.groupBy("lang").agg(
        F.approx_count_distinct("text").alias("texts")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((FEATURES, 0)), np.zeros(0), 1.0)
    found, total = document_frequencies(rows, ngrams, FEATURES)
    idf = np.log((1.0 + total) / (1.0 + found)) + 1.0
    share = F.element_at(F.create_map(*(F.lit(x) for k in languages for x in (
        k, min(1.0, sample_rows / len(languages) / sizes[k])))), F.col("lang"))
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, out = batch.column(0).to_pylist(), []
            for a, b in slices(texts, SLICE_CHARS):
                grams, bounds = ngrams(texts[a:b])
                for start, stop in zip(bounds.tolist(), bounds[1:].tolist()):
                    at, counts = np.unique(grams[start:stop], return_counts=True)
                    out.append((at.astype("<u4").tobytes(),
                                (counts / max(1, stop - start)).astype("<f4").tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array([x for x, _ in out], pa.binary()),
                 pa.array([x for _, x in out], pa.binary())], ["lang", "at", "shares"])

    sample = rows.filter(drawn).dropDuplicates(["lang", "text"]).mapInArrow(vectors, "lang string, at binary, shares binary")
    sample = sorted(sample.collect())
    data = []
    for row in sample:
        at = np.frombuffer(row["at"], "<u4").astype(np.int32)
        values = (np.frombuffer(row["shares"], "<f4") * idf[at] * SCALE).astype(np.float32)
        data.append((np.append(at, np.int32(FEATURES)), np.append(values, np.float32(1.0))))
    labels = np.array([languages.index(row["lang"]) for row in sample], np.int64)
    held = np.random.default_rng(11).random(len(data)) < 0.2
    weights = train_ftrl([data[i] for i in np.flatnonzero(~held)], labels[~held], len(languages))
    logits = np.array([data[i][1] @ weights[data[i][0]] for i in np.flatnonzero(held)])
    temperature = 1.0
    if len(logits):
        choices = np.geomspace(0.25, 16.0, 49)
        loss = [-np.log(_softmax(logits / t)[np.arange(len(logits)), labels[held]] + 1e-12).mean()
                for t in choices]
        temperature = float(choices[int(np.argmin(loss))])
    return LanguageModel(languages, weights[:-1] * idf[:, None] * SCALE, weights[-1], temperature)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """All columns of ``docs`` with ``lang_pred`` and ``score`` (0 to 1),
    predicted from ``text`` alone.  A text that is null or has no letter gets
    ``und`` and 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("lang_pred", "score")
    at = docs.columns.index("text")
    schema = StructType([*docs.schema.fields, StructField("lang_pred", StringType()),
                         StructField("score", DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at).to_pylist()
            found = [shared.value.predict(texts[a:b]) for a, b in slices(texts, SLICE_CHARS)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([x for names, _ in found for x in names], pa.string()),
                 pa.array([x for _, scores in found for x in scores.tolist()], pa.float64())],
                schema.names)

    return small_batches(docs).mapInArrow(run, schema)
