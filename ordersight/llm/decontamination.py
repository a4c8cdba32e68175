"""Finding benchmark passages in a corpus by latent semantic retrieval.

Passages of the benchmark span a latent space, found by a randomised singular
value decomposition of their TF-IDF vectors.  Windows of every document are
projected into it, and those close to a passage are compared with it word by
word: the longest common subsequence decides, with a lower bar for
paraphrases that contain the passage's answer or, where it has none, nearly
all of its telling words in any order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ordersight.llm.frequencies import document_frequencies
from ordersight.llm.wordstream import Words, plain_words, slices

FEATURES = 1 << 16
RANK = 64
STEPS = 2
#: Words per column block; windows begin and end at blocks.
BLOCK = 4
#: Window lengths and steps in blocks.
WINDOWS = ((4, 1), (6, 2), (9, 2), (14, 3))
CLOSE = 0.75
#: Share of a passage that must occur in order: alone, or with its answer.
COPIED, PARAPHRASED = 0.8, 0.5
#: Share of the weight of its words that a paraphrase of a passage without an answer has.
TELLING = 0.8
PUNCTUATION = b".,;:!?\"'()[]"
SHORTEST, LONGEST = 5, 64
#: Benchmark passages that are sent to every task at most.
MOST_PASSAGES = 200_000
SLICE_CHARS = 400_000


def _features(words: Words) -> np.ndarray:
    return (words.hashes % np.uint64(FEATURES)).astype(np.int64)


def _numbers(texts: list) -> tuple[np.ndarray, np.ndarray]:
    words = plain_words(texts)
    return _features(words), words.bounds


def split_passages(text: str | None) -> list[list[bytes]]:
    """Words of the passages of one benchmark item: the whole item, or parts
    of at most LONGEST words.  Items of fewer than SHORTEST words have none,
    since so few words occur by chance."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    parts = max(1, -(-len(words) // LONGEST))
    step = -(-len(words) // parts) if words else 1
    return [words[i:i + step] for i in range(0, len(words), step) if len(words) >= SHORTEST]


def answer(passage: list[bytes]) -> list[bytes]:
    """The last sentence of a passage of several sentences, else nothing."""
    ends = [i for i, word in enumerate(passage[:-1]) if word[-1:] in (b".", b"?", b"!")]
    return passage[ends[-1] + 1:] if ends else []


def _has_answer(end: list[bytes], text: list[bytes]) -> bool:
    """Whether the text has the answer: all words in order, and those of a
    short answer side by side, whatever punctuation surrounds them."""
    if len(end) >= SHORTEST:
        return common_in_order(end, text) == len(end)
    bare = lambda words: b" " + b" ".join(w.strip(PUNCTUATION) for w in words) + b" "
    return bare(end) in bare(text)


def common_in_order(passage: list[bytes], text: list[bytes]) -> int:
    """Length of the longest common subsequence, with one bit per word."""
    places: dict[bytes, int] = {}
    for i, word in enumerate(passage):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(passage)) - 1
    free = full
    for word in text:
        if at := free & places.get(word, 0):
            free = ((free + at) | (free - at)) & full
    return len(passage) - free.bit_count()


def latent_space(passages: DataFrame, rows: np.ndarray, idf: np.ndarray, rank: int = RANK
                 ) -> np.ndarray:
    """Basis (used features x rank) of the main directions of the passages'
    TF-IDF vectors; ``rows`` numbers the features that occur in them.  Found by
    randomised subspace iteration: every task multiplies its passages with the
    current basis, Spark adds up the products."""
    spark = passages.sparkSession
    used, rank = len(idf), min(rank, len(idf))
    basis = np.random.default_rng(5).standard_normal((used, rank)).astype(np.float32)
    for _ in range(STEPS):
        shared = spark.sparkContext.broadcast(basis)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((used, rank), np.float32)
            for batch in batches:
                numbers, bounds = _numbers(batch.column(0).to_pylist())
                for a, b in zip(bounds.tolist(), bounds[1:].tolist()):
                    at, counts = np.unique(rows[numbers[a:b]], return_counts=True)
                    values = counts * idf[at]
                    if size := np.linalg.norm(values):
                        total[at] += np.outer(values / size, values / size @ shared.value[at])
            found = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.int32()), pa.array(list(total[found]), pa.list_(pa.float32()))],
                ["feature", "row"])

        sums = (passages.select("text").mapInArrow(run, "feature int, row array<float>")
                .groupBy("feature").agg(*(F.sum(F.col("row")[i]).alias(f"c{i}") for i in range(rank)))
                .toPandas().sort_values("feature"))
        product = np.zeros((used, rank))
        product[sums["feature"].to_numpy(np.int64)] = sums.drop(columns="feature").to_numpy(float)
        basis = np.linalg.qr(product)[0].astype(np.float32)
    return basis


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / (np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-9)


class _Search:
    """The benchmark's passages in the latent space, sorted by window length."""

    def __init__(self, passages: list[tuple[int, list[bytes]]], rows: np.ndarray,
                 terms: np.ndarray, idf: np.ndarray) -> None:
        self.rows = rows
        self.passages, self.terms = passages, np.vstack([terms, np.zeros((1, terms.shape[1]), "f4")])
        self.lengths = [len(words) for _, words in passages]
        numbers, bounds = _numbers([b" ".join(words).decode("utf-8", "surrogatepass")
                                    for _, words in passages])
        self.weights = np.split(idf[rows[numbers]], bounds[1:-1])
        vectors = _unit(np.add.reduceat(terms[rows[numbers]], bounds[:-1], axis=0))
        spans = np.array([length * BLOCK for length, _ in WINDOWS])
        nearest = np.abs(np.log(np.array(self.lengths)[:, None] / spans)).argmin(axis=1)
        self.classes = [(length, step, np.flatnonzero(nearest == i), vectors[nearest == i])
                        for i, (length, step) in enumerate(WINDOWS)]

    def close(self, words: Words) -> list[tuple[int, int, int]]:
        """Text, passage and first word of the windows close to a passage."""
        # Texts are set apart by empty blocks, so that no window mixes two of them.
        gap = WINDOWS[-1][0]
        blocks = -(-words.counts // BLOCK) + gap
        begins = np.cumsum(blocks) - blocks
        numbers = np.full(int(blocks.sum()) * BLOCK, FEATURES, np.int64)
        numbers[np.arange(len(words.hashes)) + np.repeat(
            begins * BLOCK - words.bounds[:-1], words.counts)] = _features(words)
        sums = self.terms[self.rows[numbers]].reshape(-1, BLOCK, self.terms.shape[1]).sum(axis=1)
        running = np.vstack([np.zeros((1, sums.shape[1])), np.cumsum(sums, axis=0, dtype=np.float64)])
        found = []
        for length, step, members, vectors in self.classes:
            if not len(members):
                continue
            starts = np.arange(1 - length, len(sums), step)
            low, high = starts.clip(0), (starts + length).clip(0, len(sums))
            windows = _unit((running[high] - running[low]).astype(np.float32))
            at, which = np.nonzero(windows @ vectors.T >= CLOSE)
            middle = (low[at] + high[at]) // 2
            text = np.searchsorted(begins, middle, side="right") - 1
            first = (low[at] - begins[text]) * BLOCK
            found += zip(text.tolist(), members[which].tolist(), first.tolist())
        return sorted(found)

    def _has_words(self, passage: int, text: list[bytes]) -> bool:
        """Whether the text has the passage's words in any order, but for a
        small share of their weight; words of many documents weigh little."""
        bare = {word.strip(PUNCTUATION) for word in text}
        weights = self.weights[passage]
        found = [word.strip(PUNCTUATION) in bare for word in self.passages[passage][1]]
        return weights[found].sum() >= TELLING * weights.sum()

    def leaks(self, words: Words) -> Iterator[tuple[int, int, float]]:
        """Text, benchmark item and share of the passage found in the text."""
        found = self.close(words)
        i = 0
        while i < len(found):
            text, passage, first = found[i]
            size = self.lengths[passage]
            last = first
            while i < len(found) and found[i][:2] == (text, passage) and found[i][2] <= last + size:
                last = found[i][2]
                i += 1
            a, b = words.bounds[text], words.bounds[text + 1]
            near = range(max(a, a + first - size // 2), min(b, a + last + 2 * size))
            content = [words.text(w) for w in near]
            wanted = self.passages[passage][1]
            share = common_in_order(wanted, content) / size
            if share < COPIED and share >= PARAPHRASED:
                end = answer(wanted)
                if not (_has_answer(end, content) if end else self._has_words(passage, content)):
                    continue
            if share >= PARAPHRASED:
                yield text, self.passages[passage][0], share


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which rows of ``docs`` contain which items of ``benchmark``.

    Returns ``doc_id``, ``item_id`` and ``share``, the largest share of a
    passage of the item that the text has in order, once for each pair.
    Clean documents do not come out.  Null and empty texts contain nothing;
    benchmark items of fewer than five words are not searched for.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", "text").limit(MOST_PASSAGES + 1).collect()
    passages = [(r["item_id"], words) for r in items for words in split_passages(r["text"])]
    if max(len(items), len(passages)) > MOST_PASSAGES:
        raise ValueError(f"the benchmark has more than {MOST_PASSAGES} passages; search in parts")
    columns = f"doc_id long, item_id {benchmark.schema['item_id'].dataType.simpleString()}, share double"
    if not passages:
        return spark.createDataFrame([], columns)
    found, total = document_frequencies(docs, _numbers, FEATURES)
    joined = [b" ".join(words).decode("utf-8", "surrogatepass") for _, words in passages]
    # Words that no passage has do not matter for the search; all share one empty row.
    used = np.unique(_numbers(joined)[0])
    rows = np.full(FEATURES + 1, len(used), np.int32)
    rows[used] = np.arange(len(used))
    idf = np.log((1.0 + total) / (1.0 + found[used])) + 0.01
    terms = latent_space(spark.createDataFrame([(text,) for text in joined], "text string"), rows, idf)
    search = spark.sparkContext.broadcast(
        _Search(passages, rows, terms * idf[:, None].astype(np.float32), idf))

    item_type = to_arrow_type(benchmark.schema["item_id"].dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for a, b in slices(texts, SLICE_CHARS):
                leaks = list(search.value.leaks(plain_words(texts[a:b])))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array([ids[a + text] for text, _, _ in leaks], pa.int64()),
                    "item_id": pa.array([item for _, item, _ in leaks], item_type),
                    "share": pa.array([share for _, _, share in leaks], pa.float64())})

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, columns)
            .groupBy("doc_id", "item_id").agg(F.max("share").alias("share")))
