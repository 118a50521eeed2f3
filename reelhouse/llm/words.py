"""Words and word shingles of whole Arrow columns of text.

A word is a run of bytes other than ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return).  The functions work on a column at a
time with Arrow and numpy, and every hash is the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from reelhouse.shipping import ship_with_tasks

ship_with_tasks(__name__)

# Odd multipliers for polynomial hashes modulo 2^64.
STEP = np.uint64(0x9E3779B97F4A7C15)
SPREAD = np.uint64(0xC2B2AE3D27D4EB4F)


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that ``column`` holds about ``max_bytes`` of text per piece (always one row at least)."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of a text column in order, and where each text's words start (one offset more than texts)."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = lists.flatten()
    offsets = lists.offsets.to_numpy().astype(np.int64)
    offsets -= offsets[0]
    real = pc.greater(pc.binary_length(words), 0)
    before = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False), dtype=np.int64)])
    return words.filter(real), before[offsets]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that sums and low bits of them behave like random numbers."""
    values = (values ^ (values >> np.uint64(32))) * SPREAD
    values = (values ^ (values >> np.uint64(29))) * STEP
    return values ^ (values >> np.uint64(32))


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash per word; each distinct word is hashed once."""
    coded = words.dictionary_encode()
    if not len(coded.dictionary):
        return np.zeros(0, np.uint64)
    hashes = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    return hashes[coded.indices.to_numpy()]


def shingle_windows(texts: pa.Array, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words in lower case (A-Z only), in text order, and offsets per text.

    A text of fewer words has one shingle, its whole word sequence; a text
    without words, or NULL, has none.
    """
    words, offsets = split_words(pc.ascii_lower(pc.fill_null(texts, "")))
    hashes = word_hashes(words)
    rolled = np.full(len(hashes), np.uint64(width))
    for k in range(min(width, len(hashes))):
        rolled[: len(hashes) - k] = rolled[: len(hashes) - k] * STEP + hashes[k:]
    lengths = np.diff(offsets)
    counts = np.where(lengths >= width, lengths - width + 1, np.minimum(lengths, 1))
    bounds = np.concatenate([[0], np.cumsum(counts)])
    at = np.repeat(offsets[:-1] - bounds[:-1], counts) + np.arange(bounds[-1])
    shingles = rolled[at]
    for length in range(1, width):
        rows = np.flatnonzero(lengths == length)
        value = np.full(len(rows), np.uint64(length))
        for k in range(length):
            value = value * STEP + hashes[offsets[rows] + k]
        shingles[bounds[rows]] = value
    return mix(shingles), bounds


def shingle_sets(texts: pa.Array, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text in ascending order, and offsets per text."""
    shingles, bounds = shingle_windows(texts, width)
    sets = [np.unique(shingles[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    return np.concatenate([*sets, np.zeros(0, np.uint64)]), np.concatenate([[0], np.cumsum(sizes)])


def list_array(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """An Arrow list column of 64-bit integers from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.view(np.int64)))
