"""Whole columns of text as numpy arrays: words, their hashes and shingles.

The helpers work on the UTF-8 bytes of many texts at once, so that a task
spends its time in numpy and not in a Python loop over words. Texts are
handled in slices of bounded size; a longer text is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21

# Upper-case ASCII letters map to lower case, all other bytes to themselves.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

# Bytes that belong to words when words are separated by ASCII white space.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

# Bytes that belong to words of ASCII letters, digits and all non-ASCII characters.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x61:0x7B] = ALPHANUMERIC[0x80:] = True

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_POWERS = {}


@lru_cache(maxsize=1)
def kept(build: Callable, *args):
    """``build(*args)``, kept in this Python worker for the next task that asks for the same.

    Workers serve many jobs, so one holds a single such table at a time. Jobs
    that need the memory and no table call ``kept.cache_clear()``.
    """
    return build(*args)


class Slice(NamedTuple):
    """Consecutive rows of a column: their bytes and where each row begins."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of a slice in text order: hash of each, and number in each row."""

    hashes: np.ndarray
    counts: np.ndarray


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a string column into runs of rows of about ``max_bytes``; null is an empty text."""
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Slice(first, data[offsets[first]:offsets[last]],
                    offsets[first:last + 1] - offsets[first])
        first = last


def groups(values: list, size: int) -> Iterator[list]:
    """Cut a list of texts or bytes into runs of about ``size``; a longer value is alone."""
    part, held = [], 0
    for value in values:
        if part and held + len(value or "") > size:
            yield part
            part, held = [], 0
        part.append(value)
        held += len(value or "")
    if part:
        yield part


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; distinct values stay distinct."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64, kept for the next call."""
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        have[0] = 1
        have = _POWERS[base] = np.cumprod(have)
    return have[:n]


def word_spans(part: Slice, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end byte of each word, and the number of words in each row.

    A word is a longest run of bytes for which ``in_word`` holds, within a row.
    """
    inside = np.zeros(len(part.data) + 2, dtype=bool)
    inside[1:-1] = in_word[part.data]
    before, after = inside[:-2].copy(), inside[2:].copy()
    rows = part.offsets[part.offsets < len(part.data)]
    before[rows] = False
    after[rows[1:][rows[1:] > 0] - 1] = False
    begins = np.flatnonzero(inside[1:-1] & ~before)
    ends = np.flatnonzero(inside[1:-1] & ~after) + 1
    return begins, ends, np.diff(np.searchsorted(begins, part.offsets))


def words(part: Slice, in_word: np.ndarray, fold: bool = True) -> Words:
    """Hash every word of a slice; equal words have equal hashes.

    With ``fold`` the letters A-Z count as lower case.
    """
    if fold:
        part = part._replace(data=LOWER[part.data])
    begins, ends, counts = word_spans(part, in_word)
    sums = np.zeros(len(part.data) + 1, np.uint64)
    np.cumsum((part.data + np.uint64(1)) * _powers(_BASE, len(part.data)), out=sums[1:])
    hashes = (sums[ends] - sums[begins]) * _powers(_BASE_INVERSE, len(part.data) + 1)[begins]
    return Words(mix(hashes), counts)


def rolling(values: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hash of every run of ``size`` consecutive 64-bit values."""
    if len(values) < size:
        return values[:0]
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_BASE, len(values)), out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * _powers(_BASE_INVERSE, len(values))[:len(sums) - size])


def shingles(row: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of the ``size``-word shingles of one text's word hashes.

    A text with fewer words, but not none, has its whole word sequence as its
    only shingle.
    """
    size = min(size, len(row))
    if not size:
        return row[:0]
    out = row[:len(row) - size + 1].copy()
    for k in range(1, size):
        out = mix(out) + row[k:len(row) - size + 1 + k]
    return np.unique(mix(out))
