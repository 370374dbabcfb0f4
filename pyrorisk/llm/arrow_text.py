"""UTF-8 text columns as flat byte arrays, and hashes of their words, in vectorised numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_RANDOM = np.random.default_rng(20240229)
#: One random 64-bit value per byte; upper-case ASCII letters share those of lower case.
BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[ord("A"):ord("Z") + 1] = BYTE_VALUES[ord("a"):ord("z") + 1]
BASE = np.uint64(0x9E3779B97F4A7C15)

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offsets of its rows (one more than rows); null counts as empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = pc.fill_null(column, "")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if len(offsets) == 0 or column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def row_slices(column: pa.Array, max_bytes: int) -> list[tuple[int, int]]:
    """Ranges of rows with at most ``max_bytes`` of text each; a longer text is a range of its own."""
    sizes = pc.fill_null(pc.binary_length(column.cast(pa.large_string())), 0).to_numpy(zero_copy_only=False)
    ranges, start, total = [], 0, 0
    for i, size in enumerate(sizes):
        if i > start and total + size > max_bytes:
            ranges.append((start, i))
            start, total = i, 0
        total += int(size)
    if len(sizes) > start:
        ranges.append((start, len(sizes)))
    return ranges


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_places(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end byte of every word, a run of non-space bytes within one row."""
    inside = ~IS_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    rows = offsets[:-1][offsets[:-1] < len(data)]
    first[rows] |= inside[rows]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end byte of every word, ASCII letters folded to lower case.

    The hash is a polynomial over the word's bytes, mixed to 64 bits.
    """
    starts, ends = word_places(data, offsets)
    if len(starts) == 0:
        return np.zeros(0, np.uint64), starts, starts
    letters = np.flatnonzero(~IS_SPACE[data])
    lengths = ends - starts
    run_at = np.cumsum(lengths) - lengths
    powers = np.cumprod(np.full(int(lengths.max()), BASE, np.uint64), dtype=np.uint64)
    place = np.arange(len(letters)) - np.repeat(run_at, lengths)
    sums = np.add.reduceat(FOLDED_VALUES[data[letters]] * powers[place], run_at)
    return mix(sums), starts, ends
