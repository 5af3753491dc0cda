"""Finds periodic runs of words in texts, such as a sentence generated over and over.

A run is a stretch of words with a smallest period q, at least two periods and
``min_words`` long, that no neighbouring word extends.  All runs are found, of any
period, in about n log n steps:

* Periods below ``DIRECT`` are found by comparing the words with themselves at each lag.
* Longer periods are taken in scales, from L up to 2L.  Words are hashed in short grams,
  and each window of grams marks its smallest.  Inside a run these marks repeat at the
  period's distance, so pairs of equal marks L to 2L apart are the places to look at.
* Each such pair is extended word by word to the whole stretch that has this period.

Stretches of a much shorter period would fill every window with equal grams.  There only
the first and the last gram of the stretch can be marked.  Two such stretches that touch
are compared at every distance that fits both.

Defined results: null and empty texts have no words and no runs; words are compared
byte by byte; texts of any length are taken whole.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, compress, count, groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from ranklake.llm.texts import from_texts

#: Periods below this, a power of two, are looked for at each lag; longer ones by marks.
DIRECT = 32
#: Words of several texts that are searched together.
WORDS_AT_ONCE = 1 << 20

RUN = "start: bigint, length: bigint, period: bigint"


class Run(NamedTuple):
    start: int
    length: int
    period: int

    @property
    def end(self) -> int:
        return self.start + self.length


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One hash from two, each in its place."""
    mixed = a * np.uint64(0x9E3779B97F4A7C15) + b
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ mixed >> np.uint64(29)


def _double(grams: np.ndarray, width: int) -> np.ndarray:
    """Hashes of grams of twice the width."""
    return _mix(grams[:-width], grams[width:]) if len(grams) > width else grams[:0]


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of each window; ``width`` is a power of two."""
    step = 1
    while step < width:
        values = pick(values[:-step], values[step:])
        step *= 2
    return values


def _agreeing(words: np.ndarray, start: int, stop: int, lag: int) -> tuple[int, int]:
    """The stretch around a known one whose every word equals the one ``lag`` later."""
    step = 64
    while True:
        here = words[stop : min(stop + step, len(words) - lag)]
        differ = np.flatnonzero(here != words[stop + lag : stop + lag + len(here)])
        stop += int(differ[0]) if len(differ) else len(here)
        if len(differ) or len(here) < step:
            break
        step *= 2
    step = 64
    while start:
        low = max(start - step, 0)
        differ = np.flatnonzero(words[low:start] != words[low + lag : start + lag])
        if len(differ):
            return low + int(differ[-1]) + 1, stop
        start, step = low, step * 2
    return start, stop


def _smallest(words: np.ndarray, start: int, period: int) -> bool:
    """Whether a run with this period has no smaller one, which would divide it."""
    left, factor = period, 2
    while left > 1:
        if factor * factor > left:
            factor = left
        if left % factor == 0:
            part = period // factor
            if np.array_equal(words[start : start + period], words[start + part : start + part + period]):
                return False
            while left % factor == 0:
                left //= factor
        factor += 1
    return True


class _Search:
    """The runs in one sequence of word numbers, with periods of at most half of ``longest``."""

    def __init__(self, words: np.ndarray, longest: int, min_words: int, direct: int):
        self.words, self.longest = words, longest
        #: Width of the grams of the first scale.
        self.gram = direct // 4
        self.found: set[Run] = set()
        for lag in range(1, min(direct, longest // 2 + 1)):
            # Runs that hold more than one gram matter to the scales, also if they are too short to be reported.
            self.at_lag(lag, max(lag, min(self.gram, min_words - lag)))
        if longest >= 2 * direct:
            self.at_scales(direct)

    def add(self, start: int, stop: int, period: int) -> None:
        """Keeps the stretch where words equal those ``period`` later, if it is a run."""
        if stop - start >= period and _smallest(self.words, start, period):
            self.found.add(Run(start, stop - start + period, period))

    def at_lag(self, lag: int, least: int) -> None:
        """Runs with one period, where at least so many words equal those a period later."""
        equal = np.zeros(len(self.words) - lag + 2, np.int8)
        equal[1:-1] = self.words[lag:] == self.words[:-lag]
        edges = np.flatnonzero(np.diff(equal)).reshape(-1, 2)
        for start, stop in edges[edges[:, 1] - edges[:, 0] >= least].tolist():
            self.add(start, stop, lag)

    def at_scales(self, low: int) -> None:
        """Runs with periods from ``low`` up."""
        grams = _mix(self.words.astype(np.uint64), np.uint64(1))
        width = 1
        while width < low // 4:
            grams, width = _double(grams, width), 2 * width
        while 2 * low <= self.longest:
            twice = _double(grams, width)
            self.at_scale(low, grams, twice)
            grams, width, low = twice, 2 * width, 2 * low

    def at_scale(self, low: int, grams: np.ndarray, twice: np.ndarray) -> None:
        """Runs with periods from ``low`` to twice that, by grams of a quarter and of half of ``low``."""
        width = low // 4
        short = sorted(run for run in self.found if run.period <= width // 2 and run.length >= width + run.period)
        seeds = set(_equal_marks(grams, twice, _outside(short, width, len(grams), True), low))
        if short:
            seeds.update(_equal_marks(grams, twice, _outside(short, width, len(grams), False), low))
        reached: dict[int, int] = {}
        for lag, at in sorted(seeds):
            if at >= reached.get(lag, 0):
                start, stop = _agreeing(self.words, at, at, lag)
                reached[lag] = stop
                self.add(start, stop, lag)
        long = [run for run in short if run.length >= low]
        for one, two in zip(long, long[1:]):
            if one.period == two.period and two.start <= one.end:
                for lag in self.fitting(one, two, low):
                    start, stop = max(one.start, two.start - lag), min(one.end, two.end - lag)
                    if start < stop:
                        self.add(*_agreeing(self.words, start, stop, lag), lag)

    def fitting(self, one: Run, two: Run, low: int) -> range:
        """Distances of a scale at which two runs of one period have equal words."""
        period = one.period
        block = self.words[one.start : one.start + period]
        for at in range(two.start, two.start + period):
            if np.array_equal(block, self.words[at : at + period]):
                return range(low + (at - one.start - low) % period, 2 * low, period)
        return range(0)


def _outside(runs: list[Run], width: int, n: int, first: bool) -> np.ndarray:
    """Which of ``n`` grams can be marked: of those within a run, only the first or the last period's."""
    edges = np.zeros(n + 1, np.int32)
    for run in runs:
        edges[run.start + (run.period if first else 0)] += 1
        edges[run.end - width + 1 - (0 if first else run.period)] -= 1
    return np.cumsum(edges[:-1]) == 0


def _equal_marks(grams: np.ndarray, twice: np.ndarray, allowed: np.ndarray, low: int) -> Iterator[tuple[int, int]]:
    """Distance and place of equal marks that may lie in a run of the scale."""
    window = low // 2
    largest = np.uint64(2**64 - 1)
    values = np.where(allowed, grams, largest)
    edge = np.full(window - 1, largest)
    # A gram is marked if it is the smallest of some window around it.
    best = _sliding(_sliding(np.concatenate([edge, values, edge]), window, np.minimum), window, np.maximum)
    places = np.flatnonzero((best == values) & allowed)
    places = places[np.lexsort((places, grams[places]))]
    hashes = grams[places]
    for step in range(1, len(places)):
        lags = places[step:] - places[:-step]
        near = (hashes[step:] == hashes[:-step]) & (lags < 2 * low)
        if not near.any():
            return
        near &= lags >= low
        at, lag = places[:-step][near], lags[near]
        last = len(twice) - 1 - lag
        at, lag, last = at[last >= 0], lag[last >= 0], last[last >= 0]
        # Around a mark in a run, half of ``low`` words agree with those a period later: after it or before it.
        after, before = np.minimum(at, last), np.clip(at + 1 - window, 0, last)
        agree = (twice[after] == twice[after + lag]) | (twice[before] == twice[before + lag])
        yield from zip(lag[agree].tolist(), at[agree].tolist())


def runs_of(texts: list[list[bytes]], min_words: int = 12, direct: int = DIRECT) -> list[list[Run]]:
    """The runs of each text's words, by start, then period.

    Texts are searched together, as one sequence with an end mark after each.
    """
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    parts = [[*map(numbers.__getitem__, words), -1 - i] for i, words in enumerate(texts)]
    starts = np.cumsum([0, *map(len, parts)])
    longest = max(map(len, texts), default=0)
    search = _Search(np.array(list(chain.from_iterable(parts)), np.int64), longest, min_words, direct)
    found: list[list[Run]] = [[] for _ in texts]
    for run in sorted(search.found, key=lambda run: (run.start, run.period)):
        if run.length >= min_words:
            text = int(np.searchsorted(starts, run.start, "right")) - 1
            found[text].append(run._replace(start=run.start - int(starts[text])))
    return found


def collapse(words: list[bytes], runs: list[Run]) -> bytes:
    """The words, joined by blanks, without those after the first period of a run."""
    if runs:
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, [run.start + run.period for run in runs], 1)
        np.add.at(edges, [run.end for run in runs], -1)
        words = list(compress(words, np.cumsum(edges[:-1]) == 0))
    return b" ".join(words)


def find_runs(docs: DataFrame, keep: Sequence[str], text_col: str = "text", min_words: int = 12) -> DataFrame:
    """The ``keep`` columns of every row, its text's ``runs``, and the text ``collapsed`` to one period of each."""

    def compute(texts: list[bytes]) -> tuple[list, list[bytes]]:
        words = [text.split() for text in texts]
        found: list[list[Run]] = [[] for _ in texts]
        # Texts of about one length go together, so short ones aren't searched for long periods.
        by_length = sorted(range(len(texts)), key=lambda i: len(words[i]))
        for _, alike in groupby(by_length, key=lambda i: len(words[i]).bit_length()):
            group, size = [], 0
            for i in chain(alike, [None]):
                if group and (i is None or size + len(words[i]) > WORDS_AT_ONCE):
                    for j, runs in zip(group, runs_of([words[j] for j in group], min_words)):
                        found[j] = runs
                    group, size = [], 0
                if i is not None:
                    group.append(i)
                    size += len(words[i])
        return [[run._asdict() for run in runs] for runs in found], list(map(collapse, words, found))

    return from_texts(docs, keep, text_col, f"runs array<struct<{RUN}>>, collapsed string", compute)
