"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of ASCII letters and digits and of any characters beyond ASCII; A-Z count as a-z.
In UTF-8 all bytes of characters beyond ASCII are 0x80 or more, so a table over bytes finds words
without decoding. A word's hash is a polynomial of its bytes, taken from running sums, and is the
same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_BLOCK = 1 << 20


def _word_bytes() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    keep = np.zeros(256, bool)
    keep[48:58] = keep[65:91] = keep[97:123] = keep[128:] = True
    return np.where(keep, table, 0).astype(np.uint8)


WORD_BYTES = _word_bytes()


class Words(NamedTuple):
    """Words of several texts in a row: hashes, and where text i's words begin (one more entry
    than there are texts)."""

    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; one value in, one out."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers = {_BASE: np.ones(1, np.uint64), pow(_BASE, -1, 1 << 64): np.ones(1, np.uint64)}


def _powers_of(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(max(n, _BLOCK + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def run_hashes(symbols: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each run symbols[begin:end]; symbols are bytes and no run holds a 0."""
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * _powers_of(_BASE, len(symbols)), out=sums[1:])
    back = _powers_of(pow(_BASE, -1, 1 << 64), len(symbols) + 1)
    return mixed((sums[end] - sums[begin]) * back[begin])


def runs(symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of the runs of symbols other than 0; none reaches over a text's start."""
    inside = symbols != 0
    cut = np.zeros(len(symbols) + 1, bool)
    cut[starts] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | cut[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | cut[1:-1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a large_string array without nulls, and the offset of each text."""
    _, offsets, data = texts.buffers()
    places = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(places):
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[places[0] : places[-1]], places - places[0]


def blocks(texts: pa.Array, most: int = _BLOCK) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``most`` bytes together, at least one text each."""
    _, places = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(places, places[first] + most, "right")) - 1)
        yield first, last
        first = last


def words_of(texts: pa.Array, symbol: np.ndarray = WORD_BYTES) -> Words:
    """The words of the texts of a large_string array without nulls: runs of bytes whose ``symbol``
    isn't 0."""
    data, places = text_bytes(texts)
    hashes, begins, first = [], [], 0
    while first < len(data):  # long inputs go in parts, cut between words
        last = min(len(data), first + _BLOCK)
        while last < len(data) and symbol[data[last]]:
            last += 1
        symbols = symbol[data[first:last]]
        inner = places[(places >= first) & (places <= last)] - first
        begin, end = runs(symbols, inner)
        hashes.append(run_hashes(symbols, begin, end))
        begins.append(begin + first)
        first = last
    where = np.concatenate(begins) if begins else np.empty(0, np.int64)
    return Words(np.concatenate(hashes) if hashes else np.empty(0, np.uint64),
                 np.searchsorted(where, places))


def shingles(words: Words, length: int) -> Words:
    """Hashes of every ``length`` consecutive words of each text. A text with fewer words, but not
    none, has one shingle of all its words."""
    n = len(words.hashes)
    value = mixed(words.hashes + np.uint64(1))
    whole = value.copy()
    for step in range(1, length):
        value[: n - step] = mixed(value[: n - step] * np.uint64(_BASE) + words.hashes[step:])
    left = np.repeat(words.first[1:], words.counts) - np.arange(n)  # words from here to the end
    short = (words.counts > 0) & (words.counts < length)
    keep = left >= length
    for text in np.flatnonzero(short):
        a, b = words.first[text], words.first[text + 1]
        for step in range(1, b - a):
            whole[a] = mixed(whole[a : a + 1] * np.uint64(_BASE) + words.hashes[a + step])[0]
        value[a], keep[a] = whole[a], True
    return Words(value[keep], np.concatenate([[0], np.cumsum(keep)])[words.first])
