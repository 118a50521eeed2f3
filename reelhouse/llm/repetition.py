"""Stretches of text that repeat themselves: maximal periodic runs of words.

A run is a stretch of words with a smallest period ``q`` (words ``q`` apart are the
same) that is at least ``2 * q`` and at least 12 words long and that no neighbouring word
extends.  Runs are found by block convolution.  At each dyadic scale the words are cut
into blocks, and the sum of squared differences between a block and every place
of the window behind it comes from one exact integer transform.  Where it is zero,
the block occurs again; the distance is a candidate period and is extended to both
sides, word by word.  A run of period ``q`` always holds a whole block of the scale
that looks for distances around ``q``, so none is missed.

Only blocks whose word pairs all occur again within the window are transformed.
That leaves out most of ordinary prose and no block that occurs again.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.words import slices, split_words
from reelhouse.shipping import ship_with_tasks

ship_with_tasks(__name__)

SHORTEST = 12  # words of the shortest run
PRIME, ROOT = np.uint64(15 * 2**27 + 1), 31  # transforms work modulo this prime and a primitive root of it
LONGEST_BLOCK = 1 << 14  # longer blocks are looked up by their first words
AT_ONCE = 1 << 19  # numbers transformed at a time

RUNS = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


# ---------------------------------------------------------------- exact convolution


@cache
def _twiddles(half: int, inverse: bool) -> np.ndarray:
    """Powers of the root of unity of order ``2 * half``."""
    base = pow(ROOT, (int(PRIME) - 1) // (2 * half), int(PRIME))
    if inverse:
        base = pow(base, -1, int(PRIME))
    powers = np.ones(half, np.uint64)
    filled = 1
    while filled < half:
        powers[filled : 2 * filled] = powers[:filled] * np.uint64(pow(base, filled, int(PRIME))) % PRIME
        filled *= 2
    return powers


def transform(values: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row; the row length is a power of two, the output order is bit-reversed."""
    rows, half = len(values), values.shape[1] // 2
    while half:
        pairs = values.reshape(rows, -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1]
        values = np.stack([(low + high) % PRIME, (low + PRIME - high) * _twiddles(half, False) % PRIME], axis=2).reshape(rows, -1)
        half //= 2
    return values


def untransform(values: np.ndarray) -> np.ndarray:
    """The rows whose :func:`transform` is ``values``."""
    rows, size = values.shape
    half = 1
    while half < size:
        pairs = values.reshape(rows, -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1] * _twiddles(half, True) % PRIME
        values = np.stack([(low + high) % PRIME, (low + PRIME - high) % PRIME], axis=2).reshape(rows, -1)
        half *= 2
    return values * np.uint64(pow(size, -1, int(PRIME))) % PRIME


def zero_mismatch(codes: np.ndarray, blocks: np.ndarray, size: int, nearest: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of ``size`` words that occur again ``nearest`` to ``nearest + 2 * size - 1`` words on, and how far on.

    Sums of squared differences are compared modulo a prime: none that is zero is
    missed, and one in billions may be zero without being so.
    """
    span = 4 * size
    at = blocks[:, None] + np.arange(size)
    pattern = np.zeros((len(blocks), span), np.uint64)
    pattern[:, -np.arange(size) % span] = codes[at]
    window = codes[np.minimum(blocks[:, None] + nearest + np.arange(span), len(codes) - 1)]
    products = untransform(transform(pattern) * transform(window) % PRIME)[:, : 2 * size]
    squares = np.cumsum(np.pad(window * window % PRIME, ((0, 0), (1, 0))), axis=1)
    theirs = (squares[:, size : 3 * size] - squares[:, : 2 * size]) % PRIME
    own = (codes[at] * codes[at] % PRIME).sum(axis=1)[:, None] % PRIME
    row, distance = np.nonzero((own + theirs) % PRIME == 2 * products % PRIME)
    return blocks[row], distance + nearest


# ---------------------------------------------------------------- runs


class Runs:
    """All runs of a sequence of codes in which every text ends with a code of its own."""

    def __init__(self, codes: np.ndarray, longest: int) -> None:
        self.codes = codes.astype(np.uint64)
        self.found: dict[tuple[int, int], int] = {}  # start and end of each run, and its period
        gaps = self._pair_gaps()
        size = 2
        while size == 2 or 2 * (2 * size - 1) <= longest:
            self._scale(size, gaps)
            size *= 2

    def _pair_gaps(self) -> np.ndarray:
        """How many words on each pair of neighbours occurs again."""
        pairs = self.codes[:-1] * np.uint64(len(self.codes) + 1) + self.codes[1:]
        order = np.argsort(pairs, kind="stable")
        again = pairs[order[1:]] == pairs[order[:-1]]
        gaps = np.full(len(pairs), len(self.codes))
        gaps[order[:-1][again]] = np.diff(order)[again]
        return gaps

    def _scale(self, size: int, gaps: np.ndarray) -> None:
        """Find the runs with periods ``2 * size - 1`` to ``4 * size - 2``; the first scale has all shorter ones too."""
        nearest, farthest = 1 if size == 2 else 2 * size - 1, 4 * size - 2
        looked_up = min(size, LONGEST_BLOCK)
        whole = len(gaps) // size
        last = gaps[: whole * size].reshape(whole, size)[:, : looked_up - 1].max(axis=1, initial=0)
        blocks = np.flatnonzero(last <= farthest) * size
        rows = max(AT_ONCE // (4 * looked_up), 1)
        for first in range(0, len(blocks), rows):
            for distance in range(nearest, farthest + 1, 2 * looked_up):
                at, period = zero_mismatch(self.codes, blocks[first : first + rows], looked_up, distance)
                keep = (period <= farthest) & ~self._covered(at, at + looked_up + period, period)
                self._extend(*self._long_enough(at[keep], period[keep], looked_up), looked_up)

    def _covered(self, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> np.ndarray:
        """Whether a stretch lies in a known run whose period divides its own: extending it would give that run again."""
        covered = np.zeros(len(start), bool)
        if len(start) and self.found:
            known = np.array([(*where, q) for where, q in self.found.items()])
            known = known[known[:, 1] - known[:, 0] >= (end - start).min()]
            known = known[np.argsort(known[:, 0], kind="stable")]
            behind = np.searchsorted(known[:, 0], start, side="right")
            for back in range(1, 5):  # long runs hardly overlap
                some = behind >= back
                run = known[behind[some] - back]
                covered[some] |= (run[:, 1] >= end[some]) & (period[some] % run[:, 2] == 0)
        return covered

    def _long_enough(self, at: np.ndarray, period: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Drop repeats that end after a few words on both sides and are too short for a run."""
        length, is_open = np.full(len(at), size), np.zeros(len(at), bool)
        for step, place in ((-1, at - 1), (1, at + size)):
            going = np.arange(len(at))
            for reach in range(SHORTEST):
                here = place[going] + reach * step
                inside = (here >= 0) & (here + period[going] < len(self.codes))
                going, here = going[inside], here[inside]
                going = going[self.codes[here] == self.codes[here + period[going]]]
                length[going] += 1
            is_open[going] = True
        keep = is_open | (length >= np.maximum(period, SHORTEST - period))
        order = np.lexsort((at[keep], period[keep]))
        return at[keep][order], period[keep][order]

    def _extend(self, at: np.ndarray, period: np.ndarray, size: int) -> None:
        """Extend repeats, in order of period and place, to whole runs."""
        for q in np.unique(period).tolist():
            places, i = at[period == q].tolist(), 0
            while i < len(places):
                start, end = self._before(places[i], q), self._after(places[i], q) + q
                if end - start >= max(SHORTEST, 2 * q):
                    self.found.setdefault((start, end), q)  # the smallest period of a stretch is found first
                i = max(bisect_left(places, end - q - size + 1), i + 1)

    def _after(self, at: int, q: int) -> int:
        """The first place from ``at`` on whose word differs from the one ``q`` words on."""
        step = 64
        while at + q < len(self.codes):
            other = self.codes[at + q : at + q + step]
            differs = np.flatnonzero(self.codes[at : at + len(other)] != other)
            if len(differs):
                return at + int(differs[0])
            at, step = at + len(other), min(2 * step, 1 << 20)
        return at

    def _before(self, at: int, q: int) -> int:
        """The place up to ``at`` from which on all words are the same as those ``q`` words on."""
        step = 64
        while at > 0:
            low = max(at - step, 0)
            differs = np.flatnonzero(self.codes[low:at] != self.codes[low + q : at + q])
            if len(differs):
                return low + int(differs[-1]) + 1
            at, step = low, min(2 * step, 1 << 20)
        return 0


def find_runs(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """``(text, start, length, period)`` of all runs, in this order; text ``i`` has the codes from ``offsets[i]`` on."""
    if not len(codes):
        return np.zeros((0, 4), np.int64)
    texts = len(offsets) - 1
    ended = np.insert(codes.astype(np.int64), offsets[1:], codes.max() + 1 + np.arange(texts))
    found = Runs(ended, int(np.diff(offsets).max())).found
    runs = np.array([(start, end - start, q) for (start, end), q in found.items()], np.int64).reshape(-1, 3)
    begins = offsets[:-1] + np.arange(texts)
    text = np.searchsorted(begins, runs[:, 0], side="right") - 1
    runs = np.column_stack([text, runs[:, 0] - begins[text], runs[:, 1:]])
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            words, offsets = split_words(part.column("text"))
            runs = find_runs(words.dictionary_encode().indices.to_numpy(), offsets)
            text, start, length, period = runs.T
            edges = np.zeros(len(words) + 1, np.int64)
            np.add.at(edges, offsets[text] + start + period, 1)
            np.add.at(edges, offsets[text] + start + length, -1)
            kept = np.cumsum(edges[:-1]) == 0
            kept_before = np.concatenate([[0], np.cumsum(kept)])
            lists = pa.ListArray.from_arrays(pa.array(kept_before[offsets], pa.int32()), words.filter(pa.array(kept)))
            found = pa.StructArray.from_arrays([pa.array(start), pa.array(length), pa.array(period)], ["start", "length", "period"])
            bounds = pa.array(np.searchsorted(text, np.arange(part.num_rows + 1)), pa.int32())
            columns = [part.column("doc_id"), pa.ListArray.from_arrays(bounds, found), pc.binary_join(lists, " ")]
            yield pa.record_batch(columns, names=["doc_id", "runs", "collapsed"])


def periodic_runs(documents: DataFrame) -> DataFrame:
    """``(doc_id, runs, collapsed)``: every text's runs and the text without what they repeat.

    ``runs`` has the first word (from 0), the words and the period of each run, by
    start and then period.  ``collapsed`` keeps the first period of every run and all words outside of runs, with
    single spaces between them.  Empty and NULL texts have no runs and an empty
    ``collapsed``; repeated rows and rows without an id are treated like all others, and
    columns other than ``doc_id`` and ``text`` are ignored.
    """
    return documents.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(_find, RUNS)


def run_summaries(documents: DataFrame) -> DataFrame:
    """Each document's number of runs, its longest run, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smaller period;
    without a run its columns are NULL.  ``exponent_milli`` says how often the longest run
    holds its period, in thousandths.  ``runs_sha256`` is taken over a line
    ``start,length,period`` for each run.
    """
    runs = periodic_runs(documents)
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    longest = runs.withColumn("best", best).withColumn("lines", F.array_join(lines, ""))
    return longest.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.col2")).alias("start"),
        F.col("best.length"),
        (-F.col("best.col3")).alias("period"),
        F.expr("1000 * best.length div -best.col3").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
