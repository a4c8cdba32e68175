"""Near-duplicate texts by HyperMinHash sketches and an exact check.

A text is the set of its word shingles.  A sketch keeps, for each of many
hash functions, the smallest hash of the set in two bytes: the number of its
leading zeros and the bits that follow.  Texts that agree in a band of
registers meet in a bucket.  Where buckets overlap their texts form a group,
and inside a group pairs are first judged by the estimated similarity, which
is corrected for chance agreement of registers, and then by the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.llm.components import connect
from ordersight.llm.rows import small_batches
from ordersight.llm.wordstream import Words, mix, plain_words, slices
from ordersight.operators.joins import lookup_join
from ordersight.session import cut_lineage

SHINGLE_WORDS = 5
#: A pair of similarity 0.8 misses every band once in 80,000 times, one of 0.85
#: once in 80 million times.
BANDS, ROWS = 48, 7
MANTISSA_BITS = 10
#: Chance that registers of unrelated sets agree: same leading zeros (about a
#: third) and the same mantissa.
CHANCE = 1.0 / 3.0 / (1 << MANTISSA_BITS)
#: Estimates this many standard errors below the threshold still get checked.
SAFETY = 5.0
SLICE_CHARS = 1_000_000
#: Largest block of a group that one task compares with another.
BLOCK_TEXTS, BLOCK_SHINGLES = 2000, 4_000_000

_random = np.random.default_rng(20240601)
_FACTORS = _random.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)
_TERMS = _random.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)
_PLACES = mix(np.arange(1, 1 + max(SHINGLE_WORDS, ROWS), dtype=np.uint64)) | np.uint64(1)


def shingle_sets(words: Words) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of the shingles of every text.  A text
    with fewer words than a shingle has its whole word sequence as its only
    one; a text without words has none."""
    sets, hashes = [], words.hashes
    whole = np.zeros(max(0, len(hashes) - SHINGLE_WORDS + 1), np.uint64)
    for i in range(SHINGLE_WORDS):
        whole += hashes[i:i + len(whole)] * _PLACES[i]
    whole = mix(whole)
    bounds = words.bounds.tolist()
    for a, b in zip(bounds, bounds[1:]):
        if b - a >= SHINGLE_WORDS:
            found = np.sort(whole[a:b - SHINGLE_WORDS + 1])
            sets.append(found[np.append(True, found[1:] != found[:-1])])
        else:
            few = (hashes[a:b] * _PLACES[:b - a]).sum(keepdims=True, dtype=np.uint64)
            sets.append(mix(few + np.uint64(b - a)) if b > a else few[:0])
    return sets


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """Sketches of non-empty sets, one row of two-byte registers each."""
    values = np.concatenate(sets)
    low = (values >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    smallest = np.empty((len(_FACTORS), len(sets)), np.uint32)
    for i, (factor, term) in enumerate(zip(_FACTORS, _TERMS)):
        smallest[i] = np.minimum.reduceat(low * factor + term, starts)
    mantissa, exponent = np.frexp(smallest.T.astype(np.float64))
    bits = ((mantissa * 2 - 1) * (1 << MANTISSA_BITS)).clip(0)
    return (exponent.astype(np.uint16) << np.uint16(MANTISSA_BITS)) | bits.astype(np.uint16)


def _band_keys(sketches: np.ndarray) -> np.ndarray:
    bands = sketches.reshape(len(sketches), BANDS, ROWS).astype(np.uint64)
    keys = (bands * _PLACES[:ROWS]).sum(axis=2, dtype=np.uint64)
    return mix(keys * np.uint64(BANDS) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def sketch(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, a 128-bit digest of the set (``low`` and
    ``high``) and the bucket ``keys`` of every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).to_pylist()
            for a, b in slices(texts, SLICE_CHARS):
                sets = shingle_sets(plain_words(texts[a:b]))
                some = [s for s in sets if len(s)]
                keys = iter(_band_keys(registers(some)).tolist() if some else [])
                low = [int(s.sum(dtype=np.uint64).view(np.int64)) for s in sets]
                high = [int(mix(s).sum(dtype=np.uint64).view(np.int64)) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(a, b - a), pa.array(map(len, sets), pa.int64()), pa.array(low),
                     pa.array(high), pa.array([next(keys) if len(s) else [] for s in sets],
                                              pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "low", "high", "keys"])

    return small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, low long, high long, keys array<long>")


def similar_pairs(sets: list[np.ndarray], percent: int, first: int = 0) -> list[tuple[int, int]]:
    """Pairs of sets that connect all sets linked by a similarity of at least
    ``percent`` per cent.  Pairs already connected are not compared.  With
    ``first`` > 0 only pairs of one of the first sets and a later one count."""
    sketches = registers(sets)
    width, sizes = sketches.shape[1], np.array([len(s) for s in sets])
    share = percent / 100.0
    least = share - SAFETY * np.sqrt(share * (1 - share) / width)
    least = width * (CHANCE + least * (1 - CHANCE))
    found: list[tuple[int, int, int]] = []
    for i in range(first or len(sets) - 1):
        later = max(first, i + 1)
        agree = (sketches[later:] == sketches[i]).sum(axis=1)
        small, large = np.minimum(sizes[later:], sizes[i]), np.maximum(sizes[later:], sizes[i])
        close = np.flatnonzero((agree >= least) & (100 * small >= percent * large))
        found += zip((-agree[close]).tolist(), [i] * len(close), (close + later).tolist())
    parent = list(range(len(sets)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    links = []
    for _, i, j in sorted(found):
        a, b = root(i), root(j)
        if a == b:
            continue
        both = np.concatenate([sets[i], sets[j]])
        both.sort()
        shared = int(np.count_nonzero(both[1:] == both[:-1]))
        if 100 * shared >= percent * (len(both) - shared):
            parent[max(a, b)] = min(a, b)
            links.append((i, j))
    return links


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Groups of texts linked by a Jaccard similarity of at least ``percent``
    per cent of their five-word shingles (words between blanks, A-Z
    lower-cased).

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest ``doc_id`` reachable over links) and
    ``kept`` (whether it is the row's own).  Null, empty and blank texts have
    no shingles and are linked with nothing; texts with equal sets are linked
    whatever their number.  A group too large for one task is compared block
    by block.  ``docs`` must be a stored table or a selection from one.
    """
    sketches = cut_lineage(sketch(docs))
    same = ["n_shingles", "low", "high"]
    classes = cut_lineage(sketches.filter("n_shingles > 0").groupBy(*same).agg(
        F.min("doc_id").alias("id"), F.first("keys").alias("keys")))
    buckets = classes.select("id", F.explode("keys").alias("bucket"))
    shared = buckets.groupBy("bucket").count().filter("count > 1").select("bucket")
    groups = connect(buckets.join(shared, "bucket"))

    sizes = classes.join(groups, "id").groupBy("label").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)
    ).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    places = cut_lineage(
        groups.join(sizes, "label").withColumn("block", block)
        .withColumn("other", F.explode(others))
        .select(F.col("id").alias("doc_id"), "label", "block",
                F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b")))

    def compare(texts: pa.Table) -> pa.Table:
        rows = texts.sort_by([("block", "ascending"), ("doc_id", "ascending")])
        ids, blocks = rows.column("doc_id").to_pylist(), rows.column("block").to_pylist()
        contents, sets = rows.column("text").to_pylist(), []
        for i, j in slices(contents, SLICE_CHARS):
            sets += shingle_sets(plain_words(contents[i:j]))
        a, b = rows.column("a")[0].as_py(), rows.column("b")[0].as_py()
        first = 0 if a == b else blocks.count(a)
        links = similar_pairs(sets, percent, first) if a == b or 0 < first < len(ids) else []
        return pa.table({"x": pa.array([ids[i] for i, _ in links], pa.int64()),
                         "y": pa.array([ids[j] for _, j in links], pa.int64())})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    links = (lookup_join(texts, places, "doc_id", "inner").groupBy("label", "a", "b")
             .applyInArrow(compare, "x long, y long"))
    ends = links.select(F.xxhash64("x", "y").alias("bucket"), F.explode(F.array("x", "y")).alias("id"))
    components = connect(ends)
    named = classes.join(components, "id", "left").select(
        *same, F.coalesce("label", "id").alias("component_id"))
    linked = sketches.filter("n_shingles > 0").join(named, same).select(
        "doc_id", "n_shingles", "component_id")
    single = sketches.filter("n_shingles = 0").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.unionByName(single).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
