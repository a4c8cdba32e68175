"""Looking up every word of a corpus once, wherever it occurs.

Texts are read in blocks of a few million characters.  A block numbers its
distinct words in order of appearance and keeps each text as a list of those
numbers.  The distinct words travel to the bucket their hash names, all
occurrences of a word in the corpus meet there and are looked up once, and
the answers go back to the blocks.  So a shuffle carries each word once per
block, not once per occurrence, and a frequent word is no heavier than a
rare one.

A block is named by a digest of its word list.  Two blocks of the same name
have the same numbering, so it does not matter how Spark cuts the input into
tasks as long as both passes over one stored table cut it alike; a text whose
words found no answer raises an error instead of giving a wrong result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.llm.rows import small_batches
from ordersight.llm.wordstream import Words, slices

SLICE_CHARS = 500_000
BLOCK_CHARS = 4_000_000

PACKETS = "bucket int, block long, places binary, words binary, counts binary"
CODED = "block long, id long, codes binary"


def pack(numbers: np.ndarray, kind: str = "<u4") -> bytes:
    """Compressed numbers, stored byte plane by byte plane because the high
    bytes are mostly zero."""
    import zstandard

    data = np.ascontiguousarray(numbers, kind)
    planes = data.view(np.uint8).reshape(-1, data.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(data: bytes, kind: str = "<u4") -> np.ndarray:
    """The numbers that ``pack`` stored."""
    import zstandard

    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).reshape(-1)


def pack_words(words: list[bytes]) -> bytes:
    """Compressed list of byte strings: their lengths, then their bytes."""
    import zstandard

    sizes = np.fromiter(map(len, words), "<u4", len(words))
    head = np.array([len(words)], "<u4").tobytes() + sizes.tobytes()
    return zstandard.ZstdCompressor(level=1).compress(head + b"".join(words))


def unpack_words(data: bytes) -> list[bytes]:
    """The byte strings that ``pack_words`` stored."""
    import zstandard

    raw = zstandard.ZstdDecompressor().decompress(data)
    count = int(np.frombuffer(raw, "<u4", 1)[0])
    ends = (np.cumsum(np.frombuffer(raw, "<u4", count, 4), dtype=np.int64) + 4 + 4 * count).tolist()
    return [raw[a:b] for a, b in zip([4 + 4 * count, *ends], ends)]


class _Block:
    """One block while it is being read.  ``groups`` is the number of groups
    of texts whose words are counted separately."""

    def __init__(self, groups: int) -> None:
        self.groups = groups
        self.places: dict[int, int] = {}
        self.words: list[bytes] = []
        self.hashes: list[np.ndarray] = []
        self.counts: list[np.ndarray] = []
        self.texts: list[tuple[int | None, np.ndarray]] = []
        self.chars = 0

    def add(self, words: Words, ids: list, group: np.ndarray) -> None:
        distinct, first, code = np.unique(words.hashes, return_index=True, return_inverse=True)
        known, places = len(self.places), self.places
        place = np.fromiter((places.setdefault(h, len(places)) for h in distinct.tolist()),
                            np.int64, len(distinct))
        new = place >= known
        for i in first[new].tolist():
            word = words.text(i)
            self.words.append(word if isinstance(word, bytes)
                              else word.encode("utf-8", "surrogatepass"))
        self.hashes.append(distinct[new])
        group = np.repeat(group, words.counts)
        cell = place[code] * self.groups + group
        self.counts.append(np.bincount(cell[group >= 0], minlength=len(places) * self.groups))
        codes = place[code].astype("<u4")
        bounds = words.bounds.tolist()
        self.texts += [(i, codes[a:b]) for i, a, b in zip(ids, bounds, bounds[1:])]
        self.chars += len(words.joined)

    @property
    def name(self) -> int:
        digest = hashlib.blake2b(digest_size=8)
        digest.update(np.concatenate([np.zeros(0, np.uint64), *self.hashes]).tobytes())
        return int.from_bytes(digest.digest(), "little", signed=True)


def _blocks(batches: Iterator[pa.RecordBatch], split: Callable, groups: int = 1,
            group: Callable | None = None) -> Iterator[_Block]:
    block = _Block(groups)
    for batch in batches:
        ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        counted = np.array([bool(x) for x in batch.column(2).to_pylist()], bool)
        for a, b in slices(texts, SLICE_CHARS):
            words = split(texts[a:b])
            number = group(words) if group else np.zeros(b - a, np.int64)
            block.add(words, ids[a:b], np.where(counted[a:b], number, -1))
            if block.chars >= BLOCK_CHARS:
                yield block
                block = _Block(groups)
    if block.texts:
        yield block
    # Spark keeps this process for later stages, which need the memory too.
    del block
    pa.default_memory_pool().release_unused()


def _columns(texts: DataFrame, id_col: str, text_col: str, counted) -> DataFrame:
    return small_batches(texts).select(F.col(id_col).cast("long").alias("id"),
                        F.col(text_col).cast("string").alias("text"),
                        (F.lit(True) if counted is None else counted).alias("counted"))


def word_packets(texts: DataFrame, split: Callable, buckets: int, id_col: str = "doc_id",
                 text_col: str = "text", counted=None, groups: int = 1,
                 group: Callable | None = None) -> DataFrame:
    """The distinct words of every block, grouped by the bucket that looks
    them up: ``places`` are their numbers in the block and ``counts`` their
    occurrences in texts for which the column ``counted`` holds.  The function
    ``group`` may sort the texts of a batch into ``groups`` groups, which are
    counted apart."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, split, groups, group):
            hashes = np.concatenate([np.zeros(0, np.uint64), *block.hashes])
            counts = np.zeros(len(hashes) * groups, np.int64)
            for part in block.counts:
                counts[:len(part)] += part
            counts = counts.reshape(-1, groups)
            bucket = (hashes % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            edges = np.searchsorted(bucket[order], np.arange(buckets + 1)).tolist()
            rows = [(k, order[a:b]) for k, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
            yield pa.RecordBatch.from_arrays([
                pa.array([k for k, _ in rows], pa.int32()),
                pa.array([block.name] * len(rows), pa.int64()),
                pa.array([pack(at) for _, at in rows], pa.binary()),
                pa.array([pack_words([block.words[i] for i in at.tolist()]) for _, at in rows],
                         pa.binary()),
                pa.array([pack(counts[at]) for _, at in rows], pa.binary()),
            ], ["bucket", "block", "places", "words", "counts"])

    return _columns(texts, id_col, text_col, counted).mapInArrow(run, PACKETS)


def coded_texts(texts: DataFrame, split: Callable, id_col: str = "doc_id",
                text_col: str = "text", counted=None) -> DataFrame:
    """Every text as the numbers of its words in its block, in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, split):
            name = block.name
            for a in range(0, len(block.texts), 2000):
                part = block.texts[a:a + 2000]
                yield pa.RecordBatch.from_arrays([
                    pa.array([name] * len(part), pa.int64()),
                    pa.array([i for i, _ in part], pa.int64()),
                    pa.array([pack(codes) for _, codes in part], pa.binary()),
                ], ["block", "id", "codes"])

    return _columns(texts, id_col, text_col, counted).mapInArrow(run, CODED)


def distinct_words(packets: pa.Table, groups: int = 1
                   ) -> tuple[list[bytes], np.ndarray, list[np.ndarray]]:
    """What one bucket got: its distinct words, the counts of each (one column
    for each group of texts) summed over the blocks, and for each packet the
    positions of its words among them."""
    number: dict[bytes, int] = {}
    places = []
    for data in packets.column("words").to_pylist():
        places.append(np.fromiter((number.setdefault(w, len(number)) for w in unpack_words(data)),
                                  np.int64))
    totals = np.zeros((len(number), groups), np.int64)
    for at, counts in zip(places, packets.column("counts").to_pylist()):
        totals[at] += unpack(counts).reshape(-1, groups)
    return list(number), totals, places


def default_buckets(texts: DataFrame) -> int:
    """Several buckets per shuffle partition, so that partitions come out even."""
    return 4 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ragged(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenation of ``values[starts[i]:starts[i] + sizes[i]]`` over i."""
    total = int(sizes.sum())
    ends = np.cumsum(sizes)
    return values[np.arange(total) + np.repeat(starts - (ends - sizes), sizes)]
