"""Removing long passages that occur more than once in a corpus.

A byte goes when a string of ``length`` bytes that covers it also starts
somewhere else.  Comparing every such string of a large corpus would move
each byte hundreds of times, so strings are compared in cells: neighbouring
strings that share the same smallest hash of a short piece inside them.
Equal strings have equal pieces, so they always meet.  First whole cells are
compared by digest, which settles the inside of long repeats; only cells
whose piece occurs elsewhere in another cell, at the edges of repeats, are
then compared string by string.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.llm.dictionary import default_buckets, pack, unpack
from ordersight.llm.wordstream import hash_runs, mix

BLOCK_BYTES = 3_000_000
#: Position bits below the hash when the smallest piece is searched; longer
#: data is searched in overlapping stretches.
PLACE_BITS = 24
WHOLE, COMPARE = 1, 2


@dataclass
class Cells:
    """Strings that start at ``first[i]`` to ``last[i]`` form cell i."""

    data: np.ndarray
    borders: np.ndarray
    first: np.ndarray
    last: np.ndarray
    piece: np.ndarray


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of ``width`` successive values from every position on."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def _smallest_places(pieces: np.ndarray, width: int) -> np.ndarray:
    """Where the smallest of ``width`` successive pieces is, from every position on."""
    bits = max(PLACE_BITS, (2 * width).bit_length())
    place = np.uint64((1 << bits) - 1)
    step = (1 << bits) - width
    found = []
    for a in range(0, len(pieces) - width + 1, step):
        part = pieces[a:a + step + width - 1]
        ranked = (part & ~place) | np.arange(len(part), dtype=np.uint64)
        found.append((_smallest(ranked, width) & place).astype(np.int64) + a)
    return np.concatenate(found)


def window_hashes(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    return hash_runs(data + np.uint64(1), starts, starts + length)


def cut_cells(texts: list[bytes], length: int) -> Cells:
    """Cells of all strings of ``length`` bytes inside the texts."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    borders = np.cumsum([0, *map(len, texts)])
    sizes = np.maximum(np.diff(borders) - length + 1, 0)
    none = np.zeros(0, np.int64)
    if not sizes.any():
        return Cells(data, borders, none, none, none.astype(np.uint64))
    piece = max(1, length // 4)
    pieces = window_hashes(data, np.arange(len(data) - piece + 1), piece)
    at = _smallest_places(pieces, length - piece + 1)
    starts = np.arange(int(sizes.sum())) + np.repeat(borders[:-1] - (np.cumsum(sizes) - sizes), sizes)
    at = at[starts]
    new = np.append(True, (at[1:] != at[:-1]) | (starts[1:] != starts[:-1] + 1))
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], len(starts)) - 1
    return Cells(data, borders, starts[begin], starts[end], pieces[at[begin]])


def _texts(rows: pa.Table) -> tuple[list, list[bytes]]:
    """Ids and texts of a block in an order that depends on them alone."""
    pairs = [(-1 if i is None else i, t.encode("utf-8", "surrogatepass"), i)
             for i, t in zip(rows.column("doc_id").to_pylist(), rows.column("text").to_pylist())]
    pairs.sort(key=lambda row: row[:2])
    return [i for _, _, i in pairs], [t for _, t, _ in pairs]


def _by_bucket(keys: np.ndarray, buckets: int) -> list[tuple[int, np.ndarray]]:
    bucket = (keys % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1)).tolist()
    return [(k, order[a:b]) for k, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]


def _covered(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(stops, minlength=size + 1)
    return np.cumsum(steps[:size]) > 0


def remove_repeats(docs: DataFrame, length: int = 200, buckets: int | None = None) -> DataFrame:
    """Texts without the bytes covered by strings of ``length`` bytes that
    occur more than once in ``docs``, in the same text or in another.

    Returns one row per row of ``docs``: ``doc_id``, ``n_bytes``, ``spans``
    (begin and end of every removed run, in bytes) and ``kept`` (the remaining
    bytes, which may cut a character).  Strings never cross texts and are
    judged on the input, not on what is left.  Null counts as empty; a text
    shorter than ``length`` stays whole; a repeated row goes wholly if it is
    long enough.
    """
    buckets = buckets or default_buckets(docs)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce("text", F.lit("")).alias("text"))
    total = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    # The text counts too, so that rows without an id do not all share one block.
    blocks = texts.withColumn("block", F.pmod(
        F.xxhash64("doc_id", "text"), F.lit(1 + total // BLOCK_BYTES)).cast("int")).groupBy("block")

    def describe(rows: pa.Table) -> pa.Table:
        cells = cut_cells(_texts(rows)[1], length)
        digests = hash_runs(cells.data + np.uint64(1), cells.first, cells.last + length)
        digests = mix(digests + (cells.last - cells.first).astype(np.uint64))
        parts = _by_bucket(cells.piece, buckets)
        block = rows.column("block")[0].as_py()
        return pa.table({
            "bucket": pa.array([k for k, _ in parts], pa.int32()),
            "block": pa.array([block] * len(parts), pa.int32()),
            "places": pa.array([pack(at) for _, at in parts], pa.binary()),
            "pieces": pa.array([cells.piece[at].tobytes() for _, at in parts], pa.binary()),
            "digests": pa.array([digests[at].tobytes() for _, at in parts], pa.binary())})

    def match_cells(packets: pa.Table) -> pa.Table:
        join = lambda name: [np.frombuffer(x, np.uint64) for x in packets.column(name).to_pylist()]
        parts = join("digests")
        digests, pieces = np.concatenate(parts), np.concatenate(join("pieces"))
        _, first, which, count = np.unique(digests, return_index=True, return_inverse=True,
                                           return_counts=True)
        # An occurrence of each distinct cell is compared if its piece has several such cells.
        _, piece, cells = np.unique(pieces[first], return_inverse=True, return_counts=True)
        state = np.where(count[which] > 1, WHOLE, 0).astype(np.uint8)
        state[first[cells[piece] > 1]] |= COMPARE
        states = np.split(state, np.cumsum([len(x) for x in parts])[:-1])
        return pa.table({"block": packets.column("block"), "places": packets.column("places"),
                         "states": pa.array([pack(x) for x in states], pa.binary())})

    def send_edges(rows: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(rows) or not len(answers):
            return pa.Table.from_pylist([], edges)
        cells = cut_cells(_texts(rows)[1], length)
        state = np.zeros(len(cells.first), np.uint8)
        for places, states in zip(answers.column("places").to_pylist(),
                                  answers.column("states").to_pylist()):
            state[unpack(places)] = unpack(states)
        block = rows.column("block")[0].as_py()
        whole = np.flatnonzero(state & WHOLE)
        out = [{"bucket": -1 - block, "block": block, "places": pack(whole), "sizes": None,
                "content": None}]
        compare = np.flatnonzero(state & COMPARE)
        data = cells.data.tobytes()
        for bucket, at in _by_bucket(cells.piece[compare], buckets):
            at = compare[at]
            first, stop = cells.first[at].tolist(), (cells.last[at] + length).tolist()
            out.append({"bucket": bucket, "block": block, "places": pack(at),
                        "sizes": pack(cells.last[at] - cells.first[at] + 1),
                        "content": b"".join(data[a:b] for a, b in zip(first, stop))})
        return pa.Table.from_pylist(out, edges)

    def match_strings(packets: pa.Table) -> pa.Table:
        hashes = []
        for packed, content in zip(packets.column("sizes").to_pylist(),
                                   packets.column("content").to_pylist()):
            if content is None:
                hashes.append(np.zeros(0, np.uint64))
                continue
            sizes = unpack(packed).astype(np.int64)
            begins = np.cumsum(sizes + length - 1) - (sizes + length - 1)
            starts = np.arange(int(sizes.sum())) + np.repeat(begins - (np.cumsum(sizes) - sizes), sizes)
            hashes.append(window_hashes(np.frombuffer(content, np.uint8), starts, length))
        _, which, count = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
        repeated = np.split(count[which] > 1, np.cumsum([len(x) for x in hashes])[:-1])
        return pa.table({
            "block": packets.column("block"), "places": packets.column("places"),
            "repeated": pa.array([None if content is None else np.packbits(flags).tobytes()
                                  for content, flags in zip(packets.column("content").to_pylist(),
                                                            repeated)], pa.binary())})

    def cut(rows: pa.Table, answers: pa.Table) -> pa.Table:
        ids, contents = _texts(rows)
        cells = cut_cells(contents, length)
        sizes = cells.last - cells.first + 1
        starts, stops = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for places, flags in zip(answers.column("places").to_pylist(),
                                 answers.column("repeated").to_pylist()):
            at = unpack(places).astype(np.int64)
            if flags is None:
                starts.append(cells.first[at])
                stops.append(cells.last[at] + length)
                continue
            size = sizes[at]
            found = np.arange(int(size.sum())) + np.repeat(
                cells.first[at] - (np.cumsum(size) - size), size)
            found = found[np.unpackbits(np.frombuffer(flags, np.uint8), count=len(found)) > 0]
            starts.append(found)
            stops.append(found + length)
        gone = _covered(len(cells.data), np.concatenate(starts), np.concatenate(stops))
        spans, kept = [], []
        for a, b in zip(cells.borders.tolist(), cells.borders[1:].tolist()):
            part = np.concatenate([[False], gone[a:b], [False]]).astype(np.int8)
            edge = np.diff(part)
            spans.append([{"begin": i, "end": j} for i, j in zip(
                np.flatnonzero(edge > 0).tolist(), np.flatnonzero(edge < 0).tolist())])
            kept.append(cells.data[a:b][~gone[a:b]].tobytes())
        return pa.Table.from_pydict({"doc_id": ids, "n_bytes": [len(t) for t in contents],
                                     "spans": spans, "kept": kept}, result)

    edges = pa.schema([("bucket", pa.int32()), ("block", pa.int32()), ("places", pa.binary()),
                       ("sizes", pa.binary()), ("content", pa.binary())])
    span = pa.struct([("begin", pa.int64()), ("end", pa.int64())])
    result = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("spans", pa.list_(span)),
                        ("kept", pa.binary())])
    states = (blocks.applyInArrow(describe, "bucket int, block int, places binary, pieces binary, "
                                            "digests binary")
              .groupBy("bucket").applyInArrow(match_cells, "block int, places binary, states binary"))
    answers = (blocks.cogroup(states.groupBy("block"))
               .applyInArrow(send_edges, "bucket int, block int, places binary, sizes binary, "
                                         "content binary")
               .groupBy("bucket").applyInArrow(match_strings,
                                               "block int, places binary, repeated binary"))
    return blocks.cogroup(answers.groupBy("block")).applyInArrow(
        cut, "doc_id long, n_bytes long, spans array<struct<begin: long, end: long>>, kept binary")
