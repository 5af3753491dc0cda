"""Document fingerprints of improbable features, which tell how much of their text two documents share.

Every ``WINDOW`` bytes of a text are a feature, and its entropy tells how common it is: ``rarity``
ranks the entropies by how few windows of the whole corpus have them.  A feature is selected
if it is the rarest in many of the windows around it.  The selected features go into Bloom
filters, one after another as each is full, and the chain of filters is the fingerprint.
Two fingerprints are alike as far as their filters share more bits than chance would have it.

Defined results: null and empty texts have the empty fingerprint, which is alike only to
itself; a text shorter than a window is one feature; every other text has at least one;
equal texts have equal fingerprints, which are alike by exactly 1.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranklake.llm.texts import column, from_texts, texts_of

#: Bytes of a feature, and features that it competes with on either side.
WINDOW = 32
#: A selected feature is the rarest of at least so many stretches of ``WINDOW`` features.
LEAST_WINS = 8
#: Steps in which entropies are told apart.
STEPS = 1000
#: Windows of less entropy, in steps, are filling such as ruled lines, and rank last.
LEAST_ENTROPY = 300

FILTER_BITS = 2048
FILTER_FEATURES = 160
#: Part of the overlap beyond chance that still counts as none.
DOUBT = 0.3

#: Texts are handled together up to so many bytes, which fit a core's cache.
GROUP_BYTES = 1 << 18

# n log2 n for n equal bytes in a window, in whole numbers, so that sums are exact.
_WEIGHTS = np.rint(np.arange(WINDOW + 1) * np.log2(np.maximum(np.arange(WINDOW + 1), 1)) * (1 << 16)).astype(np.int64)


def _entropies(data: np.ndarray) -> np.ndarray:
    """The entropy of each window, in steps; ``data`` has at least one window."""
    before, after = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for lag in range(1, WINDOW):
        equal = (data[lag:] == data[:-lag]).view(np.uint8)
        before[lag:] += equal
        after[:-lag] += equal
    first = int(_WEIGHTS[np.bincount(data[:WINDOW])].sum())
    gain = np.diff(_WEIGHTS)
    sums = np.cumsum(np.concatenate([[first], gain[before[WINDOW:]] - gain[after[:-WINDOW]]]))
    return (_WEIGHTS[-1] - sums) * (STEPS - 1) // _WEIGHTS[-1]


def _groups(texts: Sequence[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Texts one after another, each as long as a window at least, and where each starts and the last ends."""
    parts: list[bytes] = []
    size = 0
    for text in texts:
        if parts and size + len(text) > GROUP_BYTES:
            yield np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)])
            parts, size = [], 0
        parts.append(text.ljust(WINDOW, b"\0"))
        size += len(parts[-1])
    if parts:
        yield np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)])


def _within(starts: np.ndarray) -> np.ndarray:
    """Which windows lie in one text."""
    inside = np.ones(starts[-1] - WINDOW + 1, bool)
    for end in starts[1:-1].tolist():
        inside[end - WINDOW + 1 : end] = False
    return inside


def rarity(docs: DataFrame, text_col: str = "text") -> list[int]:
    """The rank of each entropy, rarest first, by the windows of all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(STEPS, np.int64)
        for batch in batches:
            for data, starts in _groups([text for text in texts_of(batch.column(0)) if text]):
                total += np.bincount(_entropies(data)[_within(starts)], minlength=STEPS)
        yield pa.RecordBatch.from_arrays([pa.array(range(STEPS), pa.int32()), pa.array(total)], ["step", "n"])

    counts = docs.select(column(text_col).cast("string")).mapInArrow(count, "step int, n bigint")
    found = dict(counts.groupBy("step").agg(F.sum("n")).collect())
    order = sorted(range(STEPS), key=lambda step: (step < LEAST_ENTROPY, found.get(step, 0), step))
    ranks = [0] * STEPS
    for rank, step in enumerate(order):
        ranks[step] = rank
    return ranks


def _selected(data: np.ndarray, starts: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Where the selected features of a group of texts start."""
    place = np.arange(len(data) - WINDOW + 1)
    inside = _within(starts)
    keys = np.where(inside, ranks[_entropies(data)], STEPS) << 40 | place
    edge = np.full(WINDOW - 1, STEPS << 40)
    best = np.concatenate([edge, keys, edge])
    step = 1
    while step < WINDOW:
        best = np.minimum(best[:-step], best[step:])
        step *= 2
    # The rarest feature stays the same over neighbouring stretches, then changes for good.
    turns = np.concatenate([[0], np.flatnonzero(np.diff(best)) + 1, [len(best)]])
    winners, wins = best[turns[:-1]], np.diff(turns)
    chosen = (winners[(wins >= LEAST_WINS) & (winners < STEPS << 40)]) & ((1 << 40) - 1)
    has = np.zeros(len(starts) - 1, bool)
    has[np.searchsorted(starts, chosen, "right") - 1] = True
    rarest = [int(keys[starts[i] : starts[i + 1] - WINDOW + 1].min()) & ((1 << 40) - 1) for i in np.flatnonzero(~has)]
    return np.sort(np.concatenate([chosen, np.array(rarest, np.int64)]))


def _filters(features: np.ndarray) -> np.ndarray:
    """The Bloom filters of features, given as hashes in the order of the text; a row of bytes each."""
    _, first = np.unique(features, return_index=True)
    features = features[np.sort(first)]
    bits = np.zeros((-(-len(features) // FILTER_FEATURES), FILTER_BITS), bool)
    row = np.arange(len(features)) // FILTER_FEATURES
    for part in range(5):
        bits[row, (features >> np.uint64(11 * part)).astype(np.int64) % FILTER_BITS] = True
    return np.packbits(bits, axis=1)


def fingerprints_of(texts: Sequence[bytes], ranks: np.ndarray) -> list[str]:
    """The fingerprint of each text."""
    found: list[str] = []
    for data, starts in _groups([text for text in texts if text]):
        places = _selected(data, starts, ranks)
        words = data[places[:, None] + np.arange(WINDOW)].view(np.uint64)
        hashes = np.zeros(len(places), np.uint64)
        for i in range(words.shape[1]):
            hashes = (hashes ^ words[:, i]) * np.uint64(0x9E3779B97F4A7C15)
            hashes ^= hashes >> np.uint64(31)
        for own in np.split(hashes, np.searchsorted(places, starts[1:-1])):
            found.append(base64.b64encode(_filters(own).tobytes()).decode())
    rest = iter(found)
    return [next(rest) if text else "" for text in texts]


def fingerprint(docs: DataFrame, keep: Sequence[str], ranks: list[int], **names: str) -> DataFrame:
    """The ``keep`` columns of every row, and a fingerprint of each whole text.

    ``names`` are the fingerprints' names for the columns of texts, by default ``text="fingerprint"``.
    """
    first, *others = names = names or {"text": "fingerprint"}

    def compute(*columns: Sequence[bytes | str | None]) -> list[list[str]]:
        texts = [[text.encode() if isinstance(text, str) else text or b"" for text in column] for column in columns]
        return [fingerprints_of(column, np.array(ranks, np.int64)) for column in texts]

    return from_texts(docs, keep, first, ", ".join(f"`{name}` string" for name in names.values()), compute, others)


def alike(one: str, other: str) -> float:
    """How alike two fingerprints are, from 0 to 1."""
    if one == other:
        return 1.0
    if not one or not other:
        return 0.0
    sides = [np.frombuffer(base64.b64decode(side), np.uint8).reshape(-1, FILTER_BITS // 8) for side in (one, other)]
    few, many = sorted(sides, key=lambda side: (len(side), int(np.bitwise_count(side).sum()), side.tobytes()))
    many_bits = np.bitwise_count(many).sum(axis=1).astype(np.float32)
    score = weight = 0.0
    for start in range(0, len(few), 256):
        own = np.unpackbits(few[start : start + 256], axis=1).astype(np.float32)
        own_bits = own.sum(axis=1)
        best = np.zeros(len(own), np.float32)
        for at in range(0, len(many), 256):
            shared = own @ np.unpackbits(many[at : at + 256], axis=1).astype(np.float32).T
            bits = many_bits[at : at + 256]
            chance = own_bits[:, None] * bits / FILTER_BITS
            most = np.minimum(own_bits[:, None], bits)
            none = chance + DOUBT * (most - chance)
            best = np.maximum(best, ((shared - none) / (most - none)).max(axis=1))
        score += float((best * own_bits).sum())
        weight += float(own_bits.sum())
    return min(score / weight, 1.0)


def likeness(one: Column, other: Column) -> Column:
    """How alike two columns of fingerprints are, from 0 to 1; null counts as empty."""

    @F.pandas_udf("double")
    def compare(left, right):
        import pandas as pd

        return pd.Series([alike(a or "", b or "") for a, b in zip(left, right)], dtype="float64")

    return compare(one, other)
