"""Words of whole Arrow text columns, split and hashed with NumPy.

A word is a run of bytes other than space and the control characters 0x09 to
0x0D. Texts stay UTF-8 bytes in one buffer, so that no Python string is made
for a word; tasks hold one slice of a few megabytes at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Spark SQL and Java regular expressions for one word and for the space between words.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"

SLICE_BYTES = 2 << 20

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

# An odd base has an inverse modulo 2**64, which turns differences of prefix sums into word hashes.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class Texts(NamedTuple):
    """Consecutive rows of a batch: their numbers, bytes and boundaries in the bytes."""

    rows: slice
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Byte ranges of all words of some texts; text i has the words first[i] to first[i + 1]."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def text_slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[Texts]:
    """The column's texts in slices of about ``most`` bytes (one text at least); null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
        yield Texts(slice(at, to), data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z as a-z and all others unchanged."""
    return _LOWER[data]


def find_words(data: np.ndarray, bounds: np.ndarray) -> Words:
    """The words of the texts that lie between the bounds; none reaches over a bound."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_IS_SPACE[data]
    change = inside[1:] != inside[:-1]
    start, end = (np.flatnonzero(change & side) for side in (inside[1:], inside[:-1]))
    cut = np.unique(bounds[1:-1])
    cut = cut[(cut > 0) & (cut < len(data))]
    cut = cut[inside[cut] & inside[cut + 1]]  # a word ends and the next begins exactly at a bound
    if len(cut):
        start, end = np.sort(np.concatenate([start, cut])), np.sort(np.concatenate([end, cut]))
    return Words(start, end, np.searchsorted(start, bounds))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that their order is as good as random (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers


def hash_words(data: np.ndarray, words: Words, block: int = SLICE_BYTES // 4) -> np.ndarray:
    """A 64-bit hash of each word, the same wherever the word stands."""
    out = np.empty(len(words.start), np.uint64)
    at = 0
    while at < len(out):
        low = int(words.start[at])
        to = max(at + 1, int(np.searchsorted(words.end, low + block, "right")))
        part = data[low : int(words.end[to - 1])]
        power, inverse = _powers_to(max(block, len(part)) + 1)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * power[: len(part)], out=total[1:])
        start, end = words.start[at:to] - low, words.end[at:to] - low
        out[at:to] = (total[end] - total[start]) * inverse[start]
        at = to
    return mix(out)


def hash_runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each n consecutive words, by the position of the first one."""
    count = max(0, len(hashes) - n + 1)
    out = np.zeros(count, np.uint64)
    for i in range(n):
        out = mix(out * np.uint64(_BASE) + hashes[i : i + count])
    return out


def text_of(words: Words, n: int = 1) -> np.ndarray:
    """The number of the text of each word; with n > 1, of each run of n words, and -1 if it leaves its text."""
    owner = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    if n == 1:
        return owner
    count = max(0, len(owner) - n + 1)
    return np.where(owner[:count] == owner[n - 1 :][:count], owner[:count], -1)
