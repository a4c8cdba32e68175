"""Ranked search of a whole corpus for a set of items, without an index.

The terms of all items form one Aho-Corasick automaton, which every task runs
over its texts.  Each term is guarded by a blank on both sides and every
character between terms is read as a blank, so that only whole terms match.
A first scan counts the documents that hold each term; a second one scores
every document and keeps the best of each item.  Between the scans only
counts travel, and after them at most ``top`` rows per item and task.

The items are the query set.  They are searched in blocks of bounded length,
so the automaton, which is broadcast, stays small however many items there
are.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersight.llm.rows import small_batches

#: Characters of item texts that are searched for at once.
BLOCK_CHARS = 4_000_000
SCORED_TEXTS = 256
HITS = "item int, doc_id long, score long"
#: Everything in ASCII but digits and letters separates terms; A-Z are lower-cased.
FOLD = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def folded(text: str | None) -> bytes:
    """``text`` in UTF-8 with single terms between blanks."""
    return b" %b " % (text or "").encode("utf-8", "surrogatepass").translate(FOLD)


@dataclass
class Queries:
    """A block of items: their distinct terms, and for each term the items
    that hold it and how often."""

    key: int
    terms: list[str]
    item_ids: list
    starts: np.ndarray
    items: np.ndarray
    repeats: np.ndarray

    @staticmethod
    def of(rows: list[tuple], key: int) -> Queries:
        number: dict[str, int] = {}
        found = []
        for item, (_, text) in enumerate(rows):
            words = Counter(folded(text).decode("utf-8", "surrogatepass").split(" "))
            words.pop("", None)
            found += [(number.setdefault(w, len(number)), item, n) for w, n in words.items()]
        table = np.array(sorted(found), np.int64).reshape(-1, 3)
        return Queries(key, list(number), [i for i, _ in rows],
                       np.searchsorted(table[:, 0], np.arange(len(number) + 1)), table[:, 1], table[:, 2])


#: The automaton of the items that this Python process searched for last.
_BUILT: dict[int, object] = {}


def _automaton(queries: Queries):
    import ahocorasick

    if queries.key not in _BUILT:
        automaton = ahocorasick.Automaton()
        for number, term in enumerate(queries.terms):
            automaton.add_word(f" {term} ", number)
        automaton.make_automaton()
        _BUILT.clear()
        _BUILT[queries.key] = automaton
    return _BUILT[queries.key]


def _matches(automaton, text: bytes) -> Counter:
    """How often each term occurs in a folded text."""
    if not len(automaton):
        return Counter()
    return Counter(map(itemgetter(1), automaton.iter(text.decode("utf-8", "surrogatepass"))))


def _texts(docs: DataFrame) -> DataFrame:
    return small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text")


def corpus_counts(docs: DataFrame, queries: Broadcast) -> tuple[int, int, np.ndarray]:
    """Documents with at least one term, their terms with repeats, and for
    each query term the documents that hold it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(queries.value)
        held: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                text = folded(text)
                size = len(text.split())
                held.update(_matches(automaton, text).keys())
                held.update({-1: int(size > 0), -2: size})
        yield pa.RecordBatch.from_arrays([pa.array(list(held), pa.int32()),
                                          pa.array(list(held.values()), pa.int64())], ["term", "n"])

    parts = _texts(docs).select("text").mapInArrow(run, "term int, n long")
    found = dict(parts.groupBy("term").agg(F.sum("n")).collect())
    holding = np.array([found.get(t, 0) for t in range(len(queries.value.terms))], np.int64)
    return found.get(-1, 0), found.get(-2, 0), holding


def term_weights(documents: int, holding: np.ndarray) -> np.ndarray:
    """Rarer terms weigh more; a term in all documents weighs nothing."""
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))
                     for df in holding.tolist()], np.int64)


class _Best:
    """The best documents of every item so far, equal scores by ascending id;
    documents without an id come last."""

    def __init__(self, items: int, top: int) -> None:
        self.top, self.items = top, items
        self.rows = np.zeros((4, 0), np.int64)  # item, score, no id, id
        self.least = np.ones(items, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray, no_id: np.ndarray) -> None:
        text, item = np.nonzero(scores >= self.least)
        new = np.stack([item, scores[text, item], no_id[text], ids[text]])
        rows = np.concatenate([self.rows, new], axis=1)
        rows = rows[:, np.lexsort((rows[3], rows[2], -rows[1], rows[0]))]
        first = np.searchsorted(rows[0], np.arange(self.items))
        place = np.arange(rows.shape[1]) - first[rows[0]]
        self.rows = rows[:, place < self.top]
        last = self.rows[:, place[place < self.top] == self.top - 1]
        self.least[last[0]] = last[1]


def _scores(queries: Queries, weights: np.ndarray, matches: list[Counter], sizes: list[int],
            documents: int, length: int) -> np.ndarray:
    """Score of each text (row) for each item (column)."""
    text = np.repeat(np.arange(len(matches)), [len(m) for m in matches])
    term = np.array([t for m in matches for t in m], np.int64)
    tf = np.array([n for m in matches for n in m.values()], np.int64)
    norm = np.array([75 + (25 * n * documents) // length for n in sizes], np.int64)[text]
    part = weights[term] * ((1_000_000_000 * tf) // (1000 * tf + 12 * norm))
    held = np.diff(queries.starts)[term]
    at = np.repeat(queries.starts[term] - np.cumsum(held) + held, held) + np.arange(held.sum())
    out = np.zeros(len(matches) * len(queries.item_ids), np.int64)
    np.add.at(out, np.repeat(text, held) * len(queries.item_ids) + queries.items[at],
              np.repeat(part, held) * queries.repeats[at])
    return out.reshape(len(matches), -1)


def best_documents(docs: DataFrame, queries: Broadcast, top: int) -> DataFrame:
    """The ``top`` best documents of every item in each task: the number of
    the item in the block, ``doc_id`` and ``score``."""
    documents, length, holding = corpus_counts(docs, queries)
    weights = term_weights(documents, holding)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = queries.value
        automaton = _automaton(block)
        best = _Best(len(block.item_ids), top)
        for batch in batches:
            for a in range(0, batch.num_rows, SCORED_TEXTS):
                part = batch.slice(a, SCORED_TEXTS)
                texts = [folded(t) for t in part.column(1).to_pylist()]
                ids = part.column(0)
                best.add(_scores(block, weights, [_matches(automaton, t) for t in texts],
                                 [len(t.split()) for t in texts], documents, max(length, 1)),
                         ids.fill_null(0).to_numpy(zero_copy_only=False),
                         ids.is_null().to_numpy(zero_copy_only=False).astype(np.int64))
        item, score, no_id, ids = best.rows
        yield pa.RecordBatch.from_arrays([pa.array(item, pa.int32()),
                                          pa.array(ids, pa.int64(), mask=no_id.astype(bool)),
                                          pa.array(score, pa.int64())], ["item", "doc_id", "score"])

    return _texts(docs).mapInArrow(run, HITS)


def search(docs: DataFrame, items: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` documents with the highest score above 0 for every row of
    ``items``: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Terms are runs of ASCII digits, ASCII letters and all characters beyond
    ASCII, with A-Z in lower case.  A term weighs more the fewer documents
    hold it; repeats in a document count less and less, and less in a long
    document.  All of it is integer arithmetic, so results don't depend on
    how Spark cuts the input.

    Null and empty texts hold no term and are never found or find nothing.
    Equal scores rank by ascending ``doc_id``, null ids last.  Every row of
    ``docs`` is a document and every row of ``items`` with its own id or text
    a search; exact repeats of an item are searched once.  Other columns are
    ignored.
    """
    spark = docs.sparkSession
    items = items.select("item_id", "text").distinct()
    chars = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = 1 + chars // BLOCK_CHARS
    items = items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)))
    parts = []
    for number in range(blocks):
        rows = [tuple(r) for r in items.where(F.col("block") == number).select("item_id", "text").collect()]
        queries = spark.sparkContext.broadcast(Queries.of(rows, hash(tuple(rows))))
        names = spark.createDataFrame([(n, i) for n, (i, _) in enumerate(rows)],
                                      f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        found = best_documents(docs, queries, top).withColumn("rank", F.row_number().over(order))
        parts.append(found.where(F.col("rank") <= top).join(F.broadcast(names), "item")
                     .select("item_id", "rank", "doc_id", "score"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
