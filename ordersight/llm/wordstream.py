"""Splitting batches of texts into words, vectorised over the whole batch.

Both splitters concatenate the texts of a batch, classify every character
with one table lookup and find word borders by comparing neighbours, so the
cost per character is a few array operations instead of a regular-expression
step.  Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

LETTER, NUMBER, OTHER, SPACE, BORDER = 0, 1, 2, 3, 4
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_NO_TEXT = ""


def slices(texts: list, max_chars: int) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts holding about ``max_chars`` characters each
    (a longer text forms a range of its own), to bound the arrays in memory."""
    begin, total = 0, 0
    for i, text in enumerate(texts):
        size = len(text) if text else 0
        if total and total + size > max_chars:
            yield begin, i
            begin, total = i, 0
        total += size + 1
    if begin < len(texts):
        yield begin, len(texts)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=8)
def _powers(size: int, base: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def hash_runs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each run ``values[starts[i]:ends[i]]``, taken from one
    running sum over all values and independent of the run's place."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    size = 1 << len(values).bit_length()
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(size, _BASE)[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(size, _INVERSE)[starts])


@dataclass
class Words:
    """Words of a batch: ``hashes[i]`` is word i, ``bounds[d]:bounds[d + 1]``
    are the words of text d, ``starts`` and ``ends`` locate them in ``joined``."""

    joined: bytes | str
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def text(self, word: int) -> bytes | str:
        return self.joined[self.starts[word]:self.ends[word]]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True


def plain_words(texts: list) -> Words:
    """Words between blanks (space and U+0009 to U+000D) of the UTF-8 texts,
    with A-Z lower-cased; other letters keep their case."""
    encoded = [(t or _NO_TEXT).encode("utf-8", "surrogatepass").lower() for t in texts]
    joined = b"\n".join(encoded) + b"\n"
    data = np.frombuffer(joined, np.uint8)
    blank = _BLANK[data]
    before = np.empty_like(blank)
    before[0], before[1:] = True, blank[:-1]
    starts = np.flatnonzero(before & ~blank)
    ends = np.flatnonzero(blank & ~before)
    hashes = hash_runs(data + np.uint64(1), starts, ends)
    borders = np.cumsum([0, *(len(t) + 1 for t in encoded)])
    return Words(joined, starts, ends, hashes, np.searchsorted(starts, borders))


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Character class of every code point, as the split pattern of byte-level
    BPE tokenizers sees it."""
    import regex

    table = np.full(0x110000, OTHER, np.uint8)
    everything = "".join(map(chr, range(0xD800))) + " " * 0x800 + "".join(
        map(chr, range(0xE000, 0x110000)))
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\p{White_Space}+", SPACE)):
        for found in regex.finditer(pattern, everything):
            table[found.start():found.end()] = kind
    table[0xD800:0xE000] = OTHER
    return table


def is_letter(chars: np.ndarray) -> np.ndarray:
    """Whether each code point is a letter of any script."""
    return _classes()[chars] == LETTER


def pretokens(texts: list) -> Words:
    """Pre-tokens of byte-level BPE: what successive matches of

    ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``

    return.  A run of one class is one pre-token; a single plain space joins
    the run after it; the last blank before a run stands alone otherwise; and
    an apostrophe that begins a pre-token takes a contraction's letters along.
    """
    texts = [t or _NO_TEXT for t in texts]
    joined = "\n".join(texts) + "\n"
    chars = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    borders = np.cumsum([0, *(len(t) + 1 for t in texts)])
    kind = _classes()[chars]
    kind[borders[1:] - 1] = BORDER
    size = len(kind)
    last = np.empty_like(kind)
    last[0], last[1:] = BORDER, kind[:-1]
    after = np.empty_like(kind)
    after[-1], after[:-1] = BORDER, kind[1:]
    plain = (chars == 0x20) & (kind == SPACE)
    joins = np.zeros(size, bool)  # follows a plain space that becomes part of its run
    joins[1:] = plain[:-1]
    joins &= kind < SPACE
    begin = (kind != last) & ~joins
    begin |= (kind == SPACE) & (after < SPACE)
    quotes = np.flatnonzero((chars == 0x27) & begin & (after == LETTER))
    if len(quotes):
        padded = np.concatenate([chars, np.zeros(3, np.uint32)])
        one, two = padded[quotes + 1], padded[quotes + 2]
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = (((one == ord("r")) | (one == ord("v"))) & (two == ord("e"))) | (
            (one == ord("l")) & (two == ord("l")))
        begin[quotes[short | long] + 1] = False
        begin[quotes[short] + 2] = True
        begin[quotes[long] + 3] = True
    begin[borders[1:] - 1] = True
    edges = np.flatnonzero(begin)
    real = kind[edges] != BORDER
    starts, ends = edges[real], np.append(edges[1:], size)[real]
    hashes = hash_runs(chars + np.uint64(1), starts, ends)
    return Words(joined, starts, ends, hashes, np.searchsorted(starts, borders))
