"""Vectorised text helpers for functions that run on Arrow batches.

Everything here works on the joined UTF-8 bytes of many texts at once, so a
batch costs a few NumPy passes instead of a Python loop over its words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Every byte that is no letter; bytes of characters beyond ASCII count as letters.
NOT_LETTERS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
AS_WRITTEN = np.arange(256, dtype=np.uint8)
_LOWER = AS_WRITTEN.copy()
_LOWER[ord("A"):ord("Z") + 1] += 32
_RANDOM = np.random.default_rng(20)
BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)


def sliced(batches: Iterable[pa.RecordBatch], column: str,
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice holds about ``limit`` text bytes, or one longer text.

    Working memory then depends on the slice size and the longest text, not
    on how many long texts happen to share a batch.
    """
    for batch in batches:
        if batch.num_rows:
            sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(False)
            part = np.cumsum(sizes, dtype=np.int64) // limit
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
            for start, end in zip(cuts, cuts[1:]):
                yield batch.slice(start, end - start)
    # Python workers are reused; what this task's batches took goes back to the system.
    pa.default_memory_pool().release_unused()


def joined(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(all bytes, offsets): text ``i`` is ``bytes[offsets[i]:offsets[i + 1]]``; null is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all bits depend on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(count: int, base: np.uint64 = BASE) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64."""
    steps = np.full(max(count, 1), base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def runs(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(inside, starts, first): runs of bytes that ``breaks`` does not mark, which end with their text.

    ``inside`` marks their bytes; text ``i`` has the runs ``first[i]:first[i + 1]``.
    """
    inside = ~breaks[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    return inside, starts, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray,
                breaks: np.ndarray = SPACE, fold: np.ndarray = _LOWER) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first): a 64-bit hash per word; text ``i`` has words ``first[i]:first[i + 1]``.

    Words are runs of bytes that ``breaks`` does not mark, by default ASCII
    white space. A-Z are lower-cased unless ``fold`` is :data:`AS_WRITTEN`.
    """
    inside, starts, first = runs(data, offsets, breaks)
    if not len(starts):
        return np.zeros(0, np.uint64), first
    number = np.zeros(len(data), np.int64)
    number[starts] = 1
    number = np.cumsum(number) - 1
    within = np.arange(len(data)) - starts[np.maximum(number, 0)]
    within[~inside] = 0
    codes = BYTE_CODES[fold[data]] * powers(int(within.max()) + 1)[within]
    codes[~inside] = 0
    return mixed(np.add.reduceat(codes, starts)), first


def shingle_hashes(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first): a hash per run of ``width`` words, repeats included.

    A text of fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    counts = np.diff(first)
    shingles = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    begin = np.concatenate([[0], np.cumsum(shingles)])
    at = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], shingles)
    left = np.repeat(first[1:], shingles) - at
    total = np.minimum(left, width).astype(np.uint64)
    for step, factor in enumerate(powers(width + 1)[1:]):
        here = np.where(left > step, words[np.minimum(at + step, max(len(words) - 1, 0))], 0) \
            if len(words) else np.zeros(0, np.uint64)
        total += here.astype(np.uint64) * factor
    return mixed(total), begin


def hashes_of(words: list[str], breaks: np.ndarray = SPACE) -> np.ndarray:
    """The hash that :func:`word_hashes` gives each of ``words``, which must be single words."""
    return word_hashes(*joined(pa.array(words, pa.string())), breaks)[0]
