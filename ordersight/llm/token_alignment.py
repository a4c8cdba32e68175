"""Aligning the tokens that two tokenizers make of the same texts.

Both tokenizers cut the same bytes.  Where both have a cut, the tokens on
either side fall into separate groups; inside a group every pair of tokens
whose bytes overlap is linked.  How many documents link a pair of ids tells
which token of one vocabulary stands for a token of the other.

``align`` works on Arrow columns: token lists are flattened, running sums of
their bytes give the place where each token ends, and one join on these
places brings both tokenizers together.  ``rate_links`` counts the documents
of every pair per block of texts, lets Spark add up the blocks, and takes the
sums back to the blocks, so a pair in all documents is no heavier than one
row per block.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.llm.dictionary import ragged
from ordersight.llm.rows import small_batches
from ordersight.llm.wordstream import Words, hash_runs, pretokens, slices
from ordersight.session import cut_lineage

BLOCK_CHARS = 3_000_000
SLICE_CHARS = 500_000
#: Words that one Python process remembers of each tokenizer.
KEPT_WORDS = 600_000
#: How sentencepiece writes a space.
BLANK = "▁"
#: A pair of ids is one number: the first id times this, plus the second.
PAIR = 1 << 32

ALIGNED = ("block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, "
           "groups string, pairs array<long>, times array<int>")


def _string(text: str | bytes) -> str:
    return text if isinstance(text, str) else text.decode("utf-8", "surrogatepass")


def _offsets(texts: pa.Array) -> np.ndarray:
    """Where each text of an array begins in its buffer, and the last ends."""
    return np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]


def _data(texts: pa.Array) -> memoryview:
    """The bytes of all texts of an array."""
    offsets = _offsets(texts)
    return memoryview(texts.buffers()[2] or b"")[offsets[0]:offsets[-1]]


class Vocabulary:
    """One tokenizer: the bytes of every id, and the ids of texts with a
    space before them.

    ``split`` cuts such texts into words that the tokenizer never joins.
    Each distinct word goes through ``encode`` once and is then remembered by
    its hash, until the memory is full and starts anew.  Words that share a
    hash would spell another text, so texts that don't read as before are
    encoded once more as a whole.
    """

    def __init__(self, encode: Callable, split: Callable, tokens: list[bytes]) -> None:
        self.encode, self.split = encode, split
        self.tokens = pa.array(tokens, pa.binary())
        self.sizes = pc.binary_length(self.tokens)
        self._forget()

    def _forget(self) -> None:
        self.places: dict[int, int] = {}
        self.ids, self.ends = array("i"), array("q", [0])

    def _by_word(self, texts: list[str]) -> pa.ListArray:
        words = self.split(texts)
        distinct, first, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.places) > KEPT_WORDS:
            self._forget()
        hashes, known = distinct.tolist(), len(self.places)
        place = np.array([self.places.setdefault(h, len(self.places)) for h in hashes], np.int64)
        for ids in self.encode([_string(words.text(i)) for i in first[place >= known].tolist()]):
            self.ids.extend(ids)
            self.ends.append(len(self.ids))
        ends = np.frombuffer(self.ends, np.int64)
        starts = ends[place]
        sizes = (ends[place + 1] - starts)[inverse]
        bounds = np.concatenate([[0], np.cumsum(sizes)])[words.bounds]
        return pa.ListArray.from_arrays(
            pa.array(bounds, pa.int32()),
            pa.array(ragged(np.frombuffer(self.ids, np.int32), starts[inverse], sizes)))

    def spells(self, ids: pa.ListArray, texts: pa.Array) -> np.ndarray:
        """Whether the tokens of each text are exactly its bytes."""
        parts = self.tokens.take(ids.values)
        ends = _offsets(parts)[ids.offsets.to_numpy()]
        if np.array_equal(ends, _offsets(texts)) and _data(parts) == _data(texts):
            return np.ones(len(texts), bool)
        spelt = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, parts), b"")
        return pc.equal(spelt, texts.cast(pa.binary())).to_numpy(zero_copy_only=False)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text, none where they don't spell it."""
        plain = texts.to_pylist()
        ids = self._by_word(plain)
        odd = np.flatnonzero(~self.spells(ids, texts))
        if len(odd):
            again = pa.array(self.encode([plain[i] for i in odd.tolist()]), ids.type)
            order = np.arange(len(ids))
            order[odd] = len(ids) + np.arange(len(odd))
            ids = pa.concat_arrays([ids, again]).take(pa.array(order))
            ids = pc.if_else(pa.array(self.spells(ids, texts)), ids, pa.scalar([], ids.type))
        return ids


def blank_led_words(texts: list[str]) -> Words:
    """The texts, in UTF-8, cut before every space that follows another
    character."""
    encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
    joined = b"".join(encoded)
    data = np.frombuffer(joined, np.uint8)
    borders = np.cumsum([0, *map(len, encoded)])
    begin = data == 0x20
    begin[1:] &= data[:-1] != 0x20
    begin[borders[:-1][borders[:-1] < len(data)]] = True
    starts = np.flatnonzero(begin)
    ends = np.append(starts[1:], len(data))[:len(starts)]
    return Words(joined, starts, ends, hash_runs(data + np.uint64(1), starts, ends),
                 np.searchsorted(starts, borders))


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: printable
    Latin-1 stands for itself, the rest follows from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=4)
def vocabulary(path: str) -> Vocabulary:
    """A file of a byte-level tokenizer of the tokenizers library (``.json``)
    or of a sentencepiece BPE model (``.model``).  Special tokens inside texts
    are plain text.  Sentencepiece puts a space before a text by itself."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [model.id_to_piece(i) for i in range(len(model))]
        if any(BLANK in piece.lstrip(BLANK) for piece in pieces):
            raise ValueError(f"{path} has tokens that reach over several words")
        tokens = [bytes([int(piece[3:5], 16)]) if model.is_byte(i) else
                  piece.replace(BLANK, " ").encode() for i, piece in enumerate(pieces)]
        blank = [model.piece_to_id(BLANK)]
        return Vocabulary(
            lambda texts: [ids or blank for ids in model.encode([t[1:] for t in texts], num_threads=1)],
            blank_led_words, tokens)
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    letters = _byte_letters()
    names = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    tokens = [bytes(map(letters.get, t)) if letters.keys() >= set(t) else t.encode() for t in names]
    return Vocabulary(
        lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)],
        pretokens, tokens)


def _ends(ids: pa.ListArray, words: Vocabulary, name: str) -> pa.Table:
    """The tokens of a batch by the byte at which they end.  Both tokenizers
    spell the same bytes, so one running sum over the batch serves as key."""
    tokens = pc.list_flatten(ids)
    return pa.table({"end": pc.cumulative_sum(words.sizes.take(tokens).cast(pa.int64())),
                     name: pa.array(np.arange(len(tokens), dtype=np.int32))})


@lru_cache(maxsize=1)
def _marked_ids(size: int) -> pa.Array:
    """Every id followed by each of the marks of ``_spelling``."""
    return pa.array([f"{i}{mark}" for i in range(size) for mark in (",", "|", ";", "")])


def _spelling(a: np.ndarray, b: np.ndarray, a_upto: np.ndarray, b_upto: np.ndarray,
              last: np.ndarray, edges: np.ndarray, ids: int) -> pa.Array:
    """The groups of every text as text: ids of a group with ``,`` between
    them, ``|`` before the second tokenizer's and ``;`` between groups.
    ``a_upto`` and ``b_upto`` count the tokens up to the end of each group."""
    a_place = np.arange(len(a)) + np.repeat(np.concatenate([[0], b_upto[:-1]]), np.diff(a_upto, prepend=0))
    b_place = np.arange(len(b)) + np.repeat(a_upto, np.diff(b_upto, prepend=0))
    codes = np.zeros(len(a) + len(b), np.int32)
    codes[a_place], codes[b_place] = 4 * a, 4 * b
    codes[a_place[a_upto - 1]] += 1
    codes[b_place[b_upto - 1]] += np.where(last, 3, 2)
    parts = _marked_ids(ids).take(pa.array(codes))
    return pa.StringArray.from_buffers(
        len(edges) - 1, pa.py_buffer(_offsets(parts)[edges].tobytes()), parts.buffers()[2])


def _aligned(texts: pa.Array, first: Vocabulary, second: Vocabulary) -> pa.Table:
    """One row per text: what ``align`` returns, without ids and blocks."""
    texts = pc.fill_null(texts, "")
    spaced = pc.binary_join_element_wise(" ", texts, "")
    a, b = first(spaced), second(spaced)
    n_a, n_b = (pc.list_value_length(x).to_numpy() for x in (a, b))
    whole = (n_a > 0) & (n_b > 0) & (pc.binary_length(texts).to_numpy() > 0)
    if not whole.all():
        empty = pa.scalar([], a.type)
        a, b = (pc.if_else(pa.array(whole), x, empty) for x in (a, b))
        n_a, n_b = n_a * whole, n_b * whole
    a_ids, b_ids = pc.list_flatten(a).to_numpy(), pc.list_flatten(b).to_numpy()

    # Every byte where a token ends closes one overlap of two tokens: those
    # that end there or, where only one does, the next of the other to end.
    cells = _ends(a, first, "a").join(_ends(b, second, "b"), "end", join_type="full outer",
                                      use_threads=False).sort_by("end")
    both = pc.and_(pc.is_valid(cells["a"]), pc.is_valid(cells["b"])).to_numpy()
    at_a, at_b = (pc.fill_null_backward(cells[n]).to_numpy() for n in ("a", "b"))
    doc = pc.list_parent_indices(a).to_numpy()[at_a]
    cuts, count = np.flatnonzero(both), len(texts)
    last = np.append(doc[cuts][1:] != doc[cuts][:-1], True)[:len(cuts)]
    groups = _spelling(a_ids, b_ids, at_a[cuts] + 1, at_b[cuts] + 1, last,
                       np.concatenate([[0], np.cumsum(n_a + n_b)]), max(len(first.tokens), len(second.tokens)))

    links = pa.table({"doc": doc, "pair": a_ids[at_a] * np.int64(PAIR) + b_ids[at_b]})
    links = links.group_by(["doc", "pair"], use_threads=False).aggregate([([], "count_all")])
    links = links.take(pa.array(np.argsort(links["doc"].to_numpy(), kind="stable")))
    kinds = pa.array(np.searchsorted(links["doc"].to_numpy(), np.arange(count + 1)), pa.int32())
    return pa.table({
        "n_a": n_a.astype(np.int64), "n_b": n_b.astype(np.int64),
        "n_groups": np.bincount(doc[cuts], minlength=count),
        "n_links": np.bincount(doc, minlength=count), "groups": groups,
        "pairs": pa.ListArray.from_arrays(kinds, links["pair"].combine_chunks()),
        "times": pa.ListArray.from_arrays(kinds, links["count_all"].cast(pa.int32()).combine_chunks())})


def align(docs: DataFrame, first_path: str, second_path: str) -> DataFrame:
    """The alignment of every row of ``docs``, in blocks of neighbouring rows.

    Returns ``block``, ``doc_id``, the tokens of the first (``n_a``) and
    second tokenizer (``n_b``), ``n_groups``, ``n_links``, ``groups`` as
    ``a1,a2|b1;a3|b2`` in decimal ids, and the distinct linked ``pairs``
    (first id * 2^32 + second id) with the ``times`` each is linked.

    Tokenizers are files as ``vocabulary`` reads them, at the same path on
    every machine.  A text that is null or empty, or that either tokenizer
    changes, has no tokens: its counts are 0, its text and lists empty.  Rows
    are kept one for one; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = vocabulary(first_path), vocabulary(second_path)
        block, chars = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for start, end in slices(texts, SLICE_CHARS):
                rows = _aligned(batch.column(1).slice(start, end - start), first, second)
                chars += sum(len(t or "") for t in texts[start:end])
                rows = rows.add_column(0, "doc_id", batch.column(0).slice(start, end - start))
                rows = rows.add_column(0, "block", pa.array(np.full(end - start, block)))
                yield from rows.combine_chunks().to_batches()
                if chars >= BLOCK_CHARS:
                    block, chars = block + 1, 0

    texts = small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(run, ALIGNED)


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents per block and pair, over the rows of each batch."""
    for batch in batches:
        pairs = batch.column(1)
        table = pa.table({"block": batch.column(0).take(pc.list_parent_indices(pairs)),
                          "pair": pc.list_flatten(pairs)})
        yield from (table.group_by(["block", "pair"], use_threads=False).aggregate([([], "count_all")])
                    .rename_columns(["block", "pair", "docs"]).combine_chunks().to_batches())


def pair_counts(partial: DataFrame) -> DataFrame:
    """``pair``, the ``docs`` that link it, and whether no other partner of
    its first id is linked in more of them (``best``)."""
    counts = partial.groupBy("pair").agg(F.sum("docs").alias("docs"))
    counts = counts.withColumn("first", F.shiftright("pair", 32))
    most = counts.groupBy("first").agg(F.max("docs").alias("most"))
    return counts.join(most, "first").select("pair", "docs", (F.col("docs") == F.col("most")).alias("best"))


def rate_links(aligned: DataFrame) -> DataFrame:
    """The rows of ``align`` without ``block``, ``pairs`` and ``times``, but
    with ``count_sum``: over all links of a text, the documents that link the
    same pair of ids; and ``n_best``: the links whose pair is the most
    frequent one of its first id, ties included."""
    aligned = cut_lineage(aligned)
    partial = cut_lineage(aligned.select("block", "pairs").mapInArrow(
        _partial_counts, "block long, pair long, docs long"))
    answers = partial.select("block", "pair").distinct().join(pair_counts(partial), "pair")
    kept = [c for c in aligned.columns if c not in ("block", "pairs", "times")]

    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        pairs = texts["pairs"].combine_chunks()
        links = pa.table({"doc": pc.list_parent_indices(pairs), "pair": pc.list_flatten(pairs),
                          "times": pc.list_flatten(texts["times"].combine_chunks())})
        links = links.join(answers.select(["pair", "docs", "best"]), "pair", join_type="inner", use_threads=False)
        times = links["times"].cast(pa.int64())
        doc, size = links["doc"].to_numpy(), texts.num_rows
        sums = [np.zeros(size, np.int64), np.zeros(size, np.int64)]
        np.add.at(sums[0], doc, pc.multiply(times, links["best"].cast(pa.int64())).to_numpy())
        np.add.at(sums[1], doc, pc.multiply(times, links["docs"]).to_numpy())
        return texts.select(kept).append_column("n_best", pa.array(sums[0])).append_column(
            "count_sum", pa.array(sums[1]))

    schema = aligned.select(*kept, F.lit(0).cast("long").alias("n_best"),
                            F.lit(0).cast("long").alias("count_sum")).schema
    return aligned.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(run, schema)
