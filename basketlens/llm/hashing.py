"""Vectorised hashing of words and shingles in Arrow text columns.

A word's hash is the sum of a random 64-bit number for each byte times a
power of an odd constant, so all words of a block are hashed by a few NumPy
passes over its bytes.  Texts are processed in blocks of a few megabytes to
bound memory; a single text is never split.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
BLOCK_BYTES = 4 << 20
CHUNK_BYTES = 1 << 17
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) * U64(2) + U64(1)

# Bytes between words: space, and tab to carriage return.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

# Everything but ASCII letters, digits and bytes of non-ASCII characters.
NOT_ALPHANUMERIC = np.array([not (b >= 128 or chr(b).isalnum()) for b in range(256)])


def byte_codes(separators: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Numbers that stand for bytes in word hashes: 0 for separators and,
    with ``fold_case``, the same one for A-Z and a-z."""
    codes = _BYTE_CODES.copy()
    if fold_case:
        codes[65:91] = codes[97:123]
    codes[separators] = 0
    return codes


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits (one-to-one)."""
    h = h ^ (h >> U64(33))
    h *= U64(0xFF51AFD7ED558CCD)
    h ^= h >> U64(33)
    h *= U64(0xC4CEB9FE1A85EC53)
    h ^= h >> U64(33)
    return h


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base % (1 << 64), np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = [powers(_BASE, CHUNK_BYTES), powers(_INVERSE, CHUNK_BYTES)]


def _powers(n: int) -> list[np.ndarray]:
    if n > len(_POWERS[0]):
        _POWERS[:] = [powers(_BASE, 2 * n), powers(_INVERSE, 2 * n)]
    return _POWERS


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yields (first row, bytes, offsets) for runs of rows holding at most
    ``block_bytes`` bytes of text, or a single longer text.  Null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, n + 1 + column.offset)[column.offset :]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1)
        end = min(end, n)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_starts(
    data: np.ndarray, offsets: np.ndarray, separators: np.ndarray, also: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions at which words start, and each text's first word (one
    more entry than texts).  ``also`` marks bytes that start a word anyway."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    gap = separators[data]
    before = np.empty(len(data), bool)
    before[0] = True
    before[1:] = gap[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = True
    begin = before & ~gap
    if also is not None:
        begin |= also
    starts = np.flatnonzero(begin)
    return starts, np.searchsorted(starts, offsets)


def word_hashes(
    data: np.ndarray,
    offsets: np.ndarray,
    separators: np.ndarray,
    codes: np.ndarray,
    also: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, each text's first word and the positions at
    which words start."""
    starts, first = word_starts(data, offsets, separators, also)
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        end = max(at + 1, int(np.searchsorted(starts, base + CHUNK_BYTES, "right")) - 1)
        stop = starts[end] if end < len(starts) else len(data)
        power, inverse = _powers(int(stop - base))
        own = starts[at:end] - base
        out[at:end] = np.add.reduceat(codes[data[base:stop]] * power[: stop - base], own) * inverse[own]
        at = end
    return mix(out), first, starts


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` consecutive entries of ``words``."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    done, run, size = 0, words, 1
    left = width
    while left:  # runs of 1, 2, 4 ... words make up any width
        if left & 1:
            out = out * U64(pow(_BASE, size, 1 << 64)) + run[done : done + n]
            done += size
        left >>= 1
        if left:
            run = run[: len(run) - size] * U64(pow(_BASE, size, 1 << 64)) + run[size:]
            size *= 2
    return mix(out)
