"""Scoring texts with a language model that mixes hashed contexts.

A text is read byte by byte.  Each byte is found by a few decisions between
zero and one, down a binary tree that has frequent bytes near its root.  For
every decision the model looks up how often zeros and ones followed in several
contexts: the preceding bytes, and the beginning of the current word alone,
after the word before it and after the two words before it.  It combines their
log-odds with weights that a gate selects, learned online by gradient steps,
and refines the result with the outcomes observed at similar predictions.  The
counts lie in hashed tables of fixed size, which every task fills from its
texts and Spark adds up.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.llm.dictionary import (coded_texts, default_buckets, distinct_words, pack, ragged,
                                       unpack, unpack_words, word_packets)
from ordersight.llm.rows import small_batches
from ordersight.llm.wordstream import hash_runs, plain_words, slices
from ordersight.session import cut_lineage

CONTEXTS = 5
TABLE_BITS = 21
SLOTS = 2 << TABLE_BITS  # a count of zeros and one of ones per entry
TABLE_PARTS = 64
WORD_END, TEXT_END = 0x20, 0x0A
#: Decisions about a byte from this one on share their weights.
DEPTHS = 8
GATES = DEPTHS * (CONTEXTS + 1)
LEVELS = 33
PRIOR = 0.4
BATCH_BYTES = 1 << 12
SLICE_BYTES = 500_000

_COUNTS = np.arange(1 << 16)
#: Log-odds of a one for each pair of counts, the zeros in the low byte; 0 only
#: where neither occurred.
ODDS = np.log(((_COUNTS >> 8) + PRIOR) / ((_COUNTS & 255) + PRIOR)).astype(np.float32)
ODDS[(ODDS == 0) & (_COUNTS > 0)] = 1e-6


@dataclass
class Spelling:
    """The decisions that lead to each byte.  Those for byte b are the entries
    ``starts[b]:starts[b] + sizes[b]`` of ``nodes``, where in the tree each is
    taken, ``ones``, how it ends, and ``depths``."""

    starts: np.ndarray
    sizes: np.ndarray
    nodes: np.ndarray
    ones: np.ndarray
    depths: np.ndarray

    def decisions(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How many decisions each byte of ``data`` takes, where its first one
        stands among those of all, and the entry of every decision."""
        sizes = self.sizes[data]
        first = np.cumsum(sizes) - sizes
        entries = np.repeat(self.starts[data] - first, sizes)
        entries += np.arange(len(entries))
        return sizes, first, entries


def spell(frequencies: np.ndarray) -> Spelling:
    """The tree with the fewest decisions for bytes of these frequencies (a
    Huffman code).  Its nodes are numbered from the root, often visited ones
    first."""
    waiting = [(int(n) + 1, byte) for byte, n in enumerate(frequencies)]
    heapq.heapify(waiting)
    pairs = []
    while len(waiting) > 1:
        (a, zero), (b, one) = heapq.heappop(waiting), heapq.heappop(waiting)
        heapq.heappush(waiting, (a + b, 256 + len(pairs)))
        pairs.append((zero, one))
    paths = {255 + len(pairs): []}
    for i in reversed(range(len(pairs))):
        path = paths.pop(256 + i)
        for bit, below in enumerate(pairs[i]):
            paths[below] = [*path, (len(pairs) - 1 - i, bit, min(len(path), DEPTHS - 1))]
    sizes = np.array([len(paths[byte]) for byte in range(256)])
    nodes, ones, depths = np.array([step for byte in range(256) for step in paths[byte]]).T.copy()
    return Spelling(np.cumsum(sizes) - sizes, sizes, nodes, ones, depths)


@dataclass
class Mixer:
    """``tables`` has a pair of counts for each context and entry, ``weights``
    the mixing weights of each gate, ``refined`` the observed share of ones at
    each depth and level of prediction."""

    spelling: Spelling
    tables: np.ndarray
    weights: np.ndarray
    refined: np.ndarray

    @cached_property
    def odds(self) -> np.ndarray:
        """The tables as log-odds."""
        return ODDS[self.tables]


def first_weights() -> np.ndarray:
    return np.repeat([[0.3]] * CONTEXTS + [[0.0]], GATES, axis=1)


def read_bytes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, bounds: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of one or more texts, where each text starts, and a hash of every
    context of every byte.  Word i is ``data[starts[i]:starts[i] + sizes[i]]``
    with its end, text d has the words ``bounds[d]:bounds[d + 1]``.  Contexts
    never reach into another text."""
    starts = np.insert(starts, bounds[1:], len(data))
    sizes = np.insert(sizes, bounds[1:], 1)
    data = ragged(np.append(data, np.uint8(TEXT_END)), starts, sizes)
    begins = np.cumsum(sizes) - sizes
    first = bounds[:-1] + np.arange(len(bounds) - 1)
    texts = begins[first]

    def previous(values: np.ndarray, at: np.ndarray) -> np.ndarray:
        out = np.zeros_like(values)
        out[1:] = values[:-1]
        out[at] = 0
        return out

    one = previous(data.astype(np.uint32) + np.uint32(1), texts)
    two = previous(one, texts)
    contexts = np.empty((CONTEXTS, len(data)), np.uint32)
    contexts[0] = one
    contexts[1] = one | two << np.uint32(9) | previous(two, texts) << np.uint32(18)
    values = data + np.uint64(1)
    begun = hash_runs(values, np.repeat(begins, sizes), np.arange(len(data)))
    last = previous(hash_runs(values, begins, begins + sizes), first)
    both = last * np.uint64(0x9E3779B97F4A7C15) + previous(last, first) * np.uint64(0xD6E8FEB86659FD93)
    contexts[2] = begun >> np.uint64(32)
    contexts[3] = (begun + np.repeat(last * np.uint64(0x9E3779B97F4A7C15), sizes)) >> np.uint64(32)
    contexts[4] = (begun + np.repeat(both, sizes)) >> np.uint64(32)
    return data, texts, contexts


def _read_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        texts = batch.column(0).to_pylist()
        for a, b in slices(texts, SLICE_BYTES):
            words = plain_words(texts[a:b])
            data = np.frombuffer(words.joined, np.uint8).copy()
            data[words.ends] = WORD_END
            found, _, contexts = read_bytes(data, words.starts, words.ends - words.starts + 1,
                                            words.bounds)
            yield found, contexts


def _places(context: np.ndarray) -> np.ndarray:
    """Where the root of each context stands in its table.  The other nodes lie
    around it, so that one decision brings the next ones into the cache."""
    hashes = context * np.uint32(0x85EBCA6B)
    hashes ^= hashes >> np.uint32(15)
    hashes *= np.uint32(0xC2B2AE35)
    hashes >>= np.uint32(32 - TABLE_BITS)
    return hashes


def count_contexts(spelling: Spelling, data: np.ndarray, contexts: np.ndarray, tables: np.ndarray) -> None:
    """Add every decision of ``data`` to the tables.  Equal bytes in equal
    contexts are counted first and added at once."""
    steps = 2 * spelling.nodes + spelling.ones
    for table, context in zip(tables, contexts):
        found = np.sort(_places(context) << np.uint32(8) | data)
        first = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
        amounts = np.diff(first, append=len(found)).astype(np.uint32)
        found = found[first]
        for a in range(0, len(found), BATCH_BYTES):
            part = found[a:a + BATCH_BYTES]
            sizes, _, entries = spelling.decisions(part & np.uint32(255))
            slots = np.repeat(2 * (part >> np.uint32(8)).astype(np.int64), sizes) ^ steps[entries]
            np.add.at(table, slots, np.repeat(amounts[a:a + BATCH_BYTES], sizes))


def small_counts(counts: np.ndarray) -> np.ndarray:
    """Pairs of counts scaled down to one byte each; what occurred stays above 0."""
    pairs = counts.reshape(-1, 2)
    scale = np.maximum(pairs.max(axis=1, keepdims=True) / 255, 1)
    return np.ceil(pairs / scale - 1e-9).astype(np.uint8).view("<u2").reshape(-1)


def _mix(model: Mixer, data: np.ndarray, contexts: np.ndarray, own: bool):
    """For every decision of ``data``: log-odds of each context, gate, outcome,
    mixed probability of a one, and place of its depth and level in ``refined``.
    Also where the decisions of each byte begin.  With ``own`` the decisions
    are part of the counts, and each is left out of its own."""
    spelling = model.spelling
    sizes, first, entries = spelling.decisions(data)
    nodes, ones = spelling.nodes.take(entries), spelling.ones.take(entries)
    itself = np.array([1, 256], np.uint16).take(ones) if own else None
    inputs = np.empty((CONTEXTS + 1, len(entries)), np.float32)
    known = np.zeros(len(entries), np.uint8)
    for k, context in enumerate(contexts):
        slots = np.repeat(_places(context).astype(np.int64), sizes)
        slots ^= nodes
        inputs[k] = ODDS.take(model.tables[k].take(slots) - itself) if own else model.odds[k].take(slots)
        known += inputs[k] != 0
    inputs[CONTEXTS] = 0.3
    depths = spelling.depths.take(entries)
    gates = depths * (CONTEXTS + 1) + known
    odds = np.zeros(len(entries), np.float32)
    for weights, values in zip(model.weights.astype(np.float32), inputs):
        odds += weights.take(gates) * values
    np.clip(odds, -12, 12, out=odds)
    level = ((odds + 12) * np.float32((LEVELS - 1) / 24) + np.float32(0.5)).astype(np.int64)
    return inputs, gates, ones, 1 / (1 + np.exp(-odds)), depths * LEVELS + level, first


def learn_weights(model: Mixer, data: np.ndarray, contexts: np.ndarray, seen: np.ndarray,
                  outcomes: np.ndarray) -> None:
    """Adjust the mixing weights in one online pass over ``data``; count the
    decisions of each gate in ``seen``, and in ``outcomes`` how often zeros and
    ones followed at each depth and level of prediction."""
    for a in range(0, len(data), BATCH_BYTES):
        inputs, gates, ones, share, level, _ = _mix(
            model, data[a:a + BATCH_BYTES], contexts[:, a:a + BATCH_BYTES], True)
        error = ones.astype(np.float32) - share
        # Steps no longer than the curvature allows cannot overshoot.
        bend = np.bincount(gates, share * (1 - share) * np.einsum("kn,kn->n", inputs, inputs), GATES)
        for weights, values in zip(model.weights, inputs):
            weights += np.bincount(gates, error * values, GATES) / (bend + 1)
        seen += np.bincount(gates, minlength=GATES)
        outcomes += np.bincount(level * 2 + ones, minlength=len(outcomes))


def text_scores(model: Mixer, data: np.ndarray, texts: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """log10 probability of each text."""
    total = np.zeros(len(data))
    refined = model.refined.astype(np.float32).ravel()
    for a in range(0, len(data), BATCH_BYTES):
        _, _, ones, share, level, first = _mix(
            model, data[a:a + BATCH_BYTES], contexts[:, a:a + BATCH_BYTES], False)
        share = (share + refined.take(level)) / 2
        total[a:a + BATCH_BYTES] = np.add.reduceat(np.log10(np.where(ones, share, 1 - share)), first)
    return np.add.reduceat(total, texts)


def _added_up(texts: DataFrame, run: Callable, size: int) -> np.ndarray:
    """The ``size`` numbers that ``run`` makes of a task's texts, summed over all tasks."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()),
                                          pa.array(run(batches), pa.float64())], ["place", "amount"])

    sums = np.zeros(size)
    for row in (texts.mapInArrow(task, "place int, amount double").groupBy("place")
                .agg(F.sum("amount").alias("amount")).collect()):
        sums[row["place"]] = row["amount"]
    return sums


def _frequencies(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    """How often each byte occurs, every blank as the end of a word."""
    found = np.zeros(256)
    for batch in batches:
        texts = batch.column(0).to_pylist()
        for a, b in slices(texts, SLICE_BYTES):
            joined = " ".join(t or "" for t in texts[a:b]).encode("utf-8", "surrogatepass").lower()
            found += np.bincount(np.frombuffer(joined, np.uint8), minlength=256)
    found[WORD_END] += found[0x09:0x0E].sum()
    found[0x09:0x0E] = 0
    return found


def train(texts: DataFrame) -> Mixer:
    """A model of the column ``text``.

    The frequencies of the bytes give the decisions.  Then each task counts its
    texts into tables of fixed size, and in another pass learns mixing weights
    from them; Spark adds the tables up and averages the weights.
    """
    spark = texts.sparkSession
    # Every task has tables of its own, so there are no more tasks than run at once.
    texts = small_batches(texts).select("text").coalesce(spark.sparkContext.defaultParallelism)
    spelling = spell(_added_up(texts, _frequencies, 256))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = np.zeros((CONTEXTS, SLOTS), np.uint32)
        for data, contexts in _read_texts(batches):
            count_contexts(spelling, data, contexts, tables)
        for part, numbers in enumerate(tables.reshape(CONTEXTS * TABLE_PARTS, -1)):
            if numbers.any():
                yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()),
                                                  "numbers": pa.array([pack(numbers)], pa.binary())})

    def add(parts: pa.Table) -> pa.Table:
        total = np.zeros(SLOTS // TABLE_PARTS, np.int64)
        for numbers in parts.column("numbers"):
            total += unpack(numbers.as_py())
        return pa.table({"part": parts.column("part")[:1],
                         "numbers": pa.array([pack(small_counts(total), "<u2")], pa.binary())})

    tables = np.zeros((CONTEXTS * TABLE_PARTS, SLOTS // TABLE_PARTS // 2), np.uint16)
    parts = "part int, numbers binary"
    for row in texts.mapInArrow(count, parts).groupBy("part").applyInArrow(add, parts).collect():
        tables[row["part"]] = unpack(row["numbers"], "<u2")
    tables = tables.reshape(CONTEXTS, -1)
    shared = spark.sparkContext.broadcast(tables)

    def learn(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        model = Mixer(spelling, shared.value, first_weights(), np.zeros(0))
        seen, outcomes = np.zeros(GATES), np.zeros(DEPTHS * LEVELS * 2)
        for data, contexts in _read_texts(batches):
            learn_weights(model, data, contexts, seen, outcomes)
        return np.concatenate([seen, (seen * model.weights).ravel(), outcomes])

    size = GATES * (CONTEXTS + 1)
    sums = _added_up(texts, learn, GATES + size + DEPTHS * LEVELS * 2)
    seen, weights = sums[:GATES], sums[GATES:GATES + size].reshape(-1, GATES)
    weights = np.where(seen > 0, weights / np.maximum(seen, 1), first_weights())
    outcomes = sums[GATES + size:].reshape(DEPTHS, LEVELS, 2)
    middle = 1 / (1 + np.exp(-np.linspace(-12, 12, LEVELS)))
    refined = (outcomes[..., 1] + 2 * middle) / (outcomes.sum(axis=2) + 2)
    return Mixer(spelling, tables, weights, refined)


def score(docs: DataFrame, training: Column, buckets: int | None = None) -> DataFrame:
    """Score every row of ``docs`` with a model of those for which
    ``training`` holds.

    Tokens are the words between blanks, A-Z lower-cased, and one end per
    text.  Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens that occur
    in training), ``train_tokens``, ``base_score`` (log10 probability by
    smoothed token frequency), ``score`` (by the mixed model) and
    ``bits_per_byte``, the score in bits for each byte of the tokens, counting
    one byte for every end of a word or text.
    A null, empty or blank text has its end only.
    Without training texts no token is known and the model is undecided.
    ``docs`` must be a stored table or a selection from one.
    """
    spark = docs.sparkSession
    ends = docs.filter(training).count()
    packets = cut_lineage(word_packets(docs, plain_words, buckets or default_buckets(docs),
                                       counted=training))

    def look_up(packets: pa.Table) -> pa.Table:
        _, counts, places = distinct_words(packets)
        counts = counts[:, 0]
        # The bucket's own sums stand in its first row.
        rest = [0] * (len(places) - 1)
        return pa.table({
            "block": packets.column("block"), "places": packets.column("places"),
            "words": packets.column("words"),
            "counts": pa.array([pack(counts[at], "<i8") for at in places], pa.binary()),
            "tokens": pa.array([int(counts.sum()), *rest], pa.int64()),
            "known": pa.array([int((counts > 0).sum()), *rest], pa.int64())})

    answers = cut_lineage(packets.groupBy("bucket").applyInArrow(
        look_up, "block long, places binary, words binary, counts binary, tokens long, known long"))
    tokens, known = answers.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "known"))).first()
    tokens, known = tokens + ends, known + (ends > 0)
    model = spark.sparkContext.broadcast(train(docs.filter(training)))

    def by_frequency(counts: np.ndarray | int) -> np.ndarray:
        return np.log10((counts + 0.1) / (tokens + 0.1 * (known + 1)))

    def assemble(texts: pa.Table, answers: pa.Table) -> pa.Table:
        places = [unpack(x) for x in answers.column("places").to_pylist()]
        size = 1 + max((int(p.max()) for p in places), default=-1)
        counts, sizes = np.zeros(size, np.int64), np.zeros(size, np.int64)
        words: list[bytes] = [b""] * size
        for at, number, packed in zip(places, answers.column("counts").to_pylist(),
                                      answers.column("words").to_pylist()):
            counts[at] = unpack(number, "<i8")
            for place, word in zip(at.tolist(), unpack_words(packed)):
                words[place] = word + b" "
        sizes[:] = [len(w) for w in words]
        starts = np.cumsum(sizes) - sizes
        data = np.frombuffer(b"".join(words), np.uint8)
        base = by_frequency(counts)
        codes = [unpack(x).astype(np.int64) for x in texts.column("codes").to_pylist()]
        for part in codes:
            if len(part) and (int(part.max()) >= size or not sizes[part].all()):
                raise RuntimeError("a word has no score: the two passes over the texts differ; "
                                   "store the texts as a table first")
        lengths = [int(sizes[part].sum()) + 1 for part in codes]
        scores, a = [], 0
        while a < len(codes):
            b, total = a + 1, lengths[a]
            while b < len(codes) and total + lengths[b] <= SLICE_BYTES:
                total += lengths[b]
                b += 1
            joined = np.concatenate(codes[a:b])
            found = read_bytes(data, starts[joined], sizes[joined],
                               np.cumsum([0, *map(len, codes[a:b])]))
            scores.append(text_scores(model.value, *found))
            a = b
        scores = np.concatenate([np.zeros(0), *scores])
        return pa.table({
            "doc_id": texts.column("id"),
            "n_tokens": pa.array([len(part) + 1 for part in codes], pa.int64()),
            "n_known": pa.array([int((counts[part] > 0).sum()) + (ends > 0) for part in codes],
                                pa.int64()),
            "base_score": pa.array([float(base[part].sum() + by_frequency(ends)) for part in codes],
                                   pa.float64()),
            "score": pa.array(scores, pa.float64()),
            "bits_per_byte": pa.array(-scores * np.log2(10) / np.array(lengths, float), pa.float64())})

    coded = coded_texts(docs, plain_words)
    return (coded.groupBy("block").cogroup(answers.drop("tokens", "known").groupBy("block"))
            .applyInArrow(assemble, "doc_id long, n_tokens long, n_known long, base_score double, "
                                    "score double, bits_per_byte double")
            .withColumn("train_tokens", F.lit(tokens).cast("long")))
