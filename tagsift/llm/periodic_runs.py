"""Runs of periodic text: stretches in which the same sequence of words comes three times or more.

A run of period ``q`` is a stretch in which words ``q`` apart are identical, of at least ``MIN_WORDS``
words and three periods, that reaches as far as it can.  Every word in it therefore occurs three times
in it.  A word that occurs less often in a segment can't be in a run, so it splits the segment; words
may then be too rare in the parts, which are split again until none is.  Prose falls apart this way at once.
What survives is compared with itself at every lag.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_WORDS = 24
MIN_PERIODS = 3

# Runs from this length on are looked up before a stretch inside them is followed again at a multiple of their period.
LONG_RUN = 4096


def segments(words: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and last (exclusive) position of each segment in which every word is frequent enough for a run."""
    todo = [(0, len(words))]
    while todo:
        first, last = todo.pop()
        if last - first < MIN_WORDS:
            continue
        _, which, often = np.unique(words[first:last], return_inverse=True, return_counts=True)
        rare = np.flatnonzero(often[which] < MIN_PERIODS)
        if not len(rare):
            yield first, last
            continue
        edges = np.concatenate([[first - 1], first + rare, [last]])
        wide = np.flatnonzero(np.diff(edges) > MIN_WORDS)
        todo += zip((edges[wide] + 1).tolist(), edges[wide + 1].tolist())


def _equal_ahead(a: np.ndarray, b: np.ndarray) -> int:
    """How many of the first elements of ``a`` and ``b`` are equal."""
    at, step = 0, 64
    while at < len(a):
        differs = a[at:at + step] != b[at:at + step]
        k = int(differs.argmax())
        if differs[k]:
            return at + k
        at, step = at + step, 4 * step
    return len(a)


def _scan(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and period of every run in a segment.

    At lag ``q`` a run shows as at least ``need`` equal pairs side by side, so
    looking at every ``need``-th pair finds them all, and the lags together take little more than linear time.
    """
    n = len(words)
    found: dict[tuple[int, int], int] = {}
    long_runs: list[tuple[int, int, int]] = []
    for q in range(1, n // MIN_PERIODS + 1):
        need = max(MIN_WORDS, MIN_PERIODS * q) - q
        at = np.flatnonzero(words[:n - q:need] == words[q::need]) * need
        for start, end, period in long_runs:
            if len(at) and q % period == 0:
                at = at[(at < start) | (at >= end - q)]
        done = 0
        for i in at.tolist():
            if i < done:
                continue
            done = i + _equal_ahead(words[i:n - q], words[i + q:])
            start = i - _equal_ahead(words[:i][::-1], words[q:i + q][::-1])
            # A run that was found at a smaller lag has that as its period.
            if done - start >= need and (start, done + q) not in found:
                found[start, done + q] = q
                if done + q - start >= LONG_RUN:
                    long_runs.append((start, done + q, q))
    return [(start, end - start, q) for (start, end), q in found.items()]


def runs_of(words: list[bytes]) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, by start and then period."""
    if len(words) < MIN_WORDS:
        return []
    codes = np.fromiter(map({}.setdefault, words, count()), np.int64, len(words))
    return sorted(((first + start, length, q) for first, last in segments(codes)
                   for start, length, q in _scan(codes[first:last])), key=lambda r: (r[0], r[2]))


_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _collapse(texts: pa.Array) -> pa.Array:
    found, kept = [], []
    for text in texts:
        words = (text.as_py() or b"").split()
        runs = runs_of(words)
        if runs:
            keep = np.ones(len(words), bool)
            for start, length, q in runs:
                keep[start + q:start + length] = False
            words = compress(words, keep.tolist())
        found.append([{"start": s, "length": n, "period": q} for s, n, q in runs])
        kept.append(b" ".join(words))
    return pa.StructArray.from_arrays([pa.array(found, _RUNS), pa.array(kept, pa.binary())], ["runs", "collapsed"])


def periodic_runs(text: Column) -> Column:
    """``runs`` (start, length, period, in words) of each text and ``collapsed``, its words with one period left of each run.

    Words lie between spaces, tabs and line breaks, and are joined by one space in ``collapsed`` (binary, UTF-8).
    A word goes if any run has it behind its first period.  Null and empty texts have no runs and collapse to nothing.
    Texts are taken as a whole, each on its own, so repeated rows get equal results.
    """
    def collapse(texts: pa.Array) -> pa.Array:
        return _collapse(texts)

    return F.arrow_udf(collapse, "runs array<struct<start:long,length:long,period:long>>, collapsed binary")(text.cast("binary"))


def strongest(runs: Column) -> Column:
    """The run with most periods to its length; of equal ones the first, then that of the smallest period.  Null without runs."""
    return F.array_max(F.transform(runs, lambda r: F.struct(
        (r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("s"), (-r["period"]).alias("p"), r.alias("run"))))["run"]
