"""Words of Arrow text batches as NumPy arrays: bounds, 64-bit hashes and sliding windows.

A word's hash depends on its bytes alone, so it is the same in every task.
Null texts count as empty.  Texts are cut into slices of whole documents of
about ``SLICE_BYTES``, which bounds memory whatever the size of an Arrow batch;
one longer document makes a slice of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
LONG_WORD = 256
BASE, STEP = 0x9E3779B97F4A7C15 | 5, 0xD6E8FEB86659FD93 | 1


class Kept(dict):
    """What a process has worked out; it stays behind when functions are sent to executors."""

    def __reduce__(self):
        return Kept, ()


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = Kept()


def byte_table(chars: bytes) -> np.ndarray:
    """A lookup of 256 booleans, true at the given byte values."""
    table = np.zeros(256, bool)
    table[np.frombuffer(chars, np.uint8)] = True
    return table


#: Words between blanks, tabs, line breaks and the like (0x20, 0x09 to 0x0D).
BLANK_SPLIT = ~byte_table(b" \t\n\x0b\x0c\r")
#: Words of digits, lower-case ASCII letters and all characters beyond ASCII.
ALNUM = byte_table(bytes([*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]))
#: A to Z become a to z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing steps of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """base^i and base^-i modulo 2^64 for i below n at least."""
    found = _POWERS.get(base)
    if found is None or len(found[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        tables = []
        for b in (base, pow(base, -1, 1 << 64)):
            steps = np.full(size, b, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        found = tuple(tables)
        if n <= 16 * SLICE_BYTES:
            _POWERS[base] = found
    return found


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """A mixed polynomial hash of values[start:end] for each span."""
    up, down = _powers(base, len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    lengths = (ends - starts).astype(np.uint64)
    return mix((sums[ends] - sums[starts]) * down[starts] + lengths)


@dataclass
class Words:
    """The words of the documents ``rows`` (a slice of a batch), in text order."""

    rows: slice
    data: np.ndarray   # the slice's UTF-8 bytes
    start: np.ndarray  # first byte of each word
    end: np.ndarray    # byte after each word
    first: np.ndarray  # index of each document's first word, and the number of words at the end
    hash: np.ndarray   # uint64 per word

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def doc(self) -> np.ndarray:
        """The position within the slice of each word's document."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def windows(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of all runs of k words within one document."""
        last = np.repeat(self.first[1:], self.counts)
        starts = np.flatnonzero(np.arange(len(self.hash)) + k <= last)
        return starts, span_hashes(self.hash, starts, starts + k, STEP)


def slices(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Per slice: its documents, their bytes, and each document's byte offset (one more at the end)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + SLICE_BYTES, "right")) - 1)
        yield slice(i, j), data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
        i = j


def words(texts: pa.Array, inside: np.ndarray, fold: np.ndarray | None = None) -> Iterator[Words]:
    """Words are the longest runs of bytes that ``inside`` marks, after ``fold`` maps each byte."""
    for rows, data, offsets in slices(texts):
        if fold is not None:
            data = fold[data]
        n = len(data)
        mark = np.zeros(n + 2, bool)
        mark[1:-1] = inside[data]
        edge = np.zeros(n + 1, bool)
        edge[offsets] = True
        start = np.flatnonzero(mark[1:] & (~mark[:-1] | edge))
        end = np.flatnonzero(mark[:-1] & (~mark[1:] | edge))
        hashed = span_hashes(_BYTE_VALUES[data], start, end, BASE)
        for i in np.flatnonzero(end - start >= LONG_WORD):
            # the polynomial has known collisions for very long words
            hashed[i] = int.from_bytes(hashlib.blake2b(data[start[i]:end[i]].tobytes(), digest_size=8).digest(), "little")
        yield Words(rows, data, start, end, np.searchsorted(start, offsets), hashed)
