"""Quality rules: a few counts, then how far a text's make-up diverges from its language.

Two histograms describe a text: its classes of characters and its common words.
Known languages have fixed references of both, with limits for the Jensen-Shannon distance
to them.  A table's own documents refine these: those that pass the base rules and are long
enough for a histogram to mean much.  Their part is the mean histogram of their nearer half,
so that junk among them does not shift it, and limits from the spread of their distances.
It weighs more the more documents there are, so no verdict turns on a certain number of them.
A document is dropped when either of its histograms lies beyond its language's limit,
unless it is too short.

Defined results: null and empty texts have no words and fail the base rules.  A language
without a fixed reference starts without limits, so in a small table only the base rules
count for it.  Documents without a language are compared with the known language whose
common words are nearest.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranklake.llm.texts import column, from_texts
from ranklake.session import stash

SYMBOLS = "#*$%&|<>"
WINDOW = 5

#: Frequent function words of English, French, German and Spanish.
COMMON_WORDS = """
a and are as at be by for from in is it of on that the this to was with
au avec dans de des du elle en est et la le les ne pas par pour que qui sur un une
aus das dem den der des die ein eine für im ist mit nicht sich und von zu
con del el los no por se una y las lo su
""".split()

#: Usual percentages of common words in each language.
USUAL_WORDS = {
    "en": "the 6 of 3 and 2.7 to 2.5 in 2 a 2.2 is 1.1 that 1.1 it 0.9 for 0.9 was 0.9 as 0.7 with 0.7 on 0.7 be 0.6 "
    "at 0.5 by 0.5 this 0.5 are 0.5 from 0.4 an 0.3",
    "fr": "de 5 la 3 le 2.5 les 2 et 2 des 1.6 en 1.3 un 1.2 du 1.2 une 1 est 1 que 1 dans 0.9 pour 0.8 qui 0.8 "
    "par 0.6 au 0.6 sur 0.6 pas 0.5 ne 0.5 a 0.5 avec 0.5 elle 0.3",
    "de": "der 3.8 die 3.7 und 2.9 in 1.9 den 1.3 von 1.1 zu 1 das 1 mit 0.9 sich 0.8 des 0.8 nicht 0.7 ist 0.7 "
    "für 0.7 im 0.7 dem 0.7 ein 0.6 eine 0.6 aus 0.4 an 0.4",
    "es": "de 6 la 3.7 que 3 el 2.8 en 2.6 y 2.6 a 2 los 1.6 se 1.2 del 1.2 las 1.1 un 1.1 por 0.9 con 0.9 no 0.8 "
    "una 0.8 su 0.7 lo 0.5 es 0.5",
}
#: Usual percentages of letters beyond ASCII, and of the other classes of characters in any known language.
USUAL_BEYOND = {"en": 0, "fr": 4, "de": 2, "es": 3}
USUAL_CLASSES = {"lower": 78, "upper": 2.5, "digit": 0.5, "blank": 16.5, "stop": 2.5}

#: Classes of bytes: the first byte of a character beyond ASCII stands for the character, later bytes for none.
CLASSES = {
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "blank": b" \t\n\r\x0b\x0c",
    "stop": b".,;:?'\"()-",
    "shout": b"!",
    "symbol": SYMBOLS.encode() + b"@[]{}\\/^_`~+=",
    "beyond": bytes(range(0xC0, 0x100)),
    "control": bytes([*range(0x09), *range(0x0E, 0x20), 0x7F]),
}
CLASS_OF = np.zeros(256, np.uint8)
for _number, _members in enumerate(CLASSES.values(), start=1):
    CLASS_OF[list(_members)] = _number


class Limits(NamedTuple):
    """When a document is dropped."""

    min_words: int = 10
    max_repeated_percent: int = 20
    #: Least length for each histogram to count.
    guard_words: int = 100
    guard_chars: int = 200
    #: Interquartile ranges above the upper quartile of a language's distances.  Characters get
    #: more, as figures, addresses and names spread good texts far.
    word_ranges: float = 1.5
    char_ranges: float = 9
    #: Least limits, for languages whose texts are all alike.
    least_word_distance: float = 0.2
    least_char_distance: float = 0.1
    #: Limits of the fixed references, and how many documents each of these weighs as much as.
    usual_word_distance: float = 0.3
    usual_char_distance: float = 0.2
    usual_docs: int = 200


class Reference(NamedTuple):
    """The usual shares of a language's common words and character classes, and how far texts may lie from them."""

    common: np.ndarray
    classes: np.ndarray
    word_limit: float
    char_limit: float


def usual(lang: str, limits: Limits) -> Reference:
    """The fixed reference of a known language; of any other, one without limits."""
    parts = USUAL_WORDS.get(lang, "").split()
    shares = dict(zip(parts[::2], map(float, parts[1::2])))
    common = np.array([*[shares.get(word, 0) for word in COMMON_WORDS], 0]) / 100
    common[-1] = 1 - common.sum()
    classes = USUAL_CLASSES | {"beyond": USUAL_BEYOND.get(lang, 0)}
    counts = np.array([classes.get(name, 0) for name in CLASSES], float)
    known = lang in USUAL_WORDS
    bounds = (limits.usual_word_distance, limits.usual_char_distance) if known else (1.0, 1.0)
    return Reference(common, counts / counts.sum(), *bounds)


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a window of words found twice or more in the text."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n, np.uint64)
    for offset in range(window):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[offset : offset + n]
    order = np.sort(windows)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(windows, twice))
    edges = np.zeros(len(words) + 1, np.int64)
    edges[starts] += 1
    edges[starts + window] -= 1
    return int((np.cumsum(edges) > 0).sum())


def measure(text: bytes) -> tuple:
    """The counts of one text, then its two histograms."""
    words = text.split()
    classes = np.bincount(CLASS_OF[np.frombuffer(text, np.uint8)], minlength=len(CLASSES) + 1)[1:]
    lines = [line for line in text.split(b"\n") if line.strip()]
    count_of = Counter(text.lower().split()).get
    common = [count_of(word.encode(), 0) for word in COMMON_WORDS]
    word_chars = int(classes.sum() - classes[3])  # all but the blanks
    symbols = sum(text.count(symbol.encode()) for symbol in SYMBOLS)
    histograms = classes.tolist(), [*common, len(words) - sum(common)]
    return len(words), word_chars, symbols, len(lines) - len(set(lines)), repeated_words(words), *histograms


FIELDS = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "classes array<bigint>, common array<bigint>"
)


#: Cells of the histograms of common words and of character classes.
WIDTHS = len(COMMON_WORDS) + 1, len(CLASSES)
#: Distances are counted in steps of this part.
STEPS = 2000


def _steps(distances: np.ndarray) -> np.ndarray:
    return np.rint(distances * STEPS).astype(np.int64)


def distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each row of counts to one distribution."""
    share = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    middle = (share + reference) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        own = np.where(share > 0, share * np.log2(share / middle), 0).sum(axis=1)
        other = np.where(reference > 0, reference * np.log2(reference / middle), 0).sum(axis=1)
    return np.sqrt(np.clip((own + other) / 2, 0, 1))


def _histograms(counts: pa.Array, width: int) -> np.ndarray:
    return counts.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _sums(good: DataFrame, summed: Callable[..., np.ndarray]) -> dict[str, np.ndarray]:
    """The sum of what ``summed(lang, common, classes)`` gives for each language's documents."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column(0).to_numpy(zero_copy_only=False)
            sides = [_histograms(batch.column(i), width) for i, width in enumerate(WIDTHS, start=1)]
            for lang in set(langs):
                totals[lang] = totals.get(lang, 0) + summed(lang, *[side[langs == lang] for side in sides])
        for lang, total in totals.items():
            arrays = [pa.array([lang] * len(total)), pa.array(range(len(total)), pa.int32()), pa.array(total, pa.float64())]
            yield pa.RecordBatch.from_arrays(arrays, ["lang", "cell", "total"])

    parts = good.select("lang", "common", "classes").mapInArrow(add_up, "lang string, cell int, total double")
    found: dict[str, list[float]] = {}
    for lang, _, total in sorted(parts.groupBy("lang", "cell").agg(F.sum("total")).collect()):
        found.setdefault(lang, []).append(total)
    return {lang: np.array(total) for lang, total in found.items()}


def references(good: DataFrame, limits: Limits) -> dict[str, Reference]:
    """The reference of every known language and of those in ``good``, refined by all rows of these."""
    centres: dict[str, list[np.ndarray]] = {}
    quartiles: dict[str, np.ndarray] = {}

    def near_sums(lang: str, *sides: np.ndarray) -> np.ndarray:
        """The shares and number of documents within the median distance; at first, of all."""
        found = []
        for i, side in enumerate(sides):
            if lang in centres:
                side = side[_steps(distance(side, centres[lang][i])) <= quartiles[lang][i][1]]
            found += [(side / np.maximum(side.sum(axis=1, keepdims=True), 1)).sum(axis=0), [len(side)]]
        return np.concatenate(found)

    def distances(lang: str, *sides: np.ndarray) -> np.ndarray:
        steps = [_steps(distance(side, centre)) for side, centre in zip(sides, centres[lang])]
        return np.concatenate([np.bincount(side, minlength=STEPS + 1) for side in steps])

    for _ in range(2):
        halves = {lang: np.split(total, [WIDTHS[0] + 1]) for lang, total in _sums(good, near_sums).items()}
        centres = {lang: [half[:-1] / half[-1] for half in own] for lang, own in halves.items()}
        spreads = {lang: total.reshape(2, -1).cumsum(axis=1) for lang, total in _sums(good, distances).items()}
        quartiles = {
            lang: np.array([np.searchsorted(side, side[-1] * np.array([0.25, 0.5, 0.75])) for side in own])
            for lang, own in spreads.items()
        }
    ranges, least = (limits.word_ranges, limits.char_ranges), (limits.least_word_distance, limits.least_char_distance)
    found = {lang: usual(lang, limits) for lang in [*USUAL_WORDS, *(quartiles.keys() - USUAL_WORDS.keys())]}
    for lang, own in quartiles.items():
        weight = spreads[lang][0, -1] / (spreads[lang][0, -1] + limits.usual_docs)
        bounds = np.maximum((own[:, 2] + ranges * (own[:, 2] - own[:, 0])) / STEPS, least)
        parts = zip(found[lang], [*centres[lang], *bounds])
        found[lang] = Reference(*[fixed + weight * (measured - fixed) for fixed, measured in parts])
    return found


def check_quality(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    limits: Limits = Limits(),
) -> DataFrame:
    """Every row's counts, ``base_failed``, ``word_distance``, ``char_distance`` and ``kept``."""

    def compute(texts: list[bytes]) -> list:
        return list(zip(*[measure(text) for text in texts])) if texts else [[]] * 7

    docs = docs.select(column(id_col).alias("doc_id"), column(text_col).alias("text"), column(lang_col).alias("lang"))
    docs = docs.withColumn("lang", F.col("lang").cast("string"))
    measured = from_texts(docs, ["doc_id", "lang"], "text", FIELDS, compute)
    repeats = F.col("n_repeat_words") * 100 > F.col("n_words") * limits.max_repeated_percent
    measured = measured.withColumn("base_failed", (F.col("n_words") < limits.min_words) | repeats)
    measured = stash(measured, "quality-counts")
    n_chars = F.aggregate("classes", F.lit(0).cast("bigint"), lambda total, n: total + n)
    long_words, long_chars = F.col("n_words") >= limits.guard_words, n_chars >= limits.guard_chars
    good = measured.where(~F.col("base_failed") & F.col("lang").isNotNull() & long_words & long_chars)
    known = references(good, limits)
    place_of = {lang: place for place, lang in enumerate(known)}
    fields = "word_distance double, char_distance double, word_limit double, char_limit double"

    @F.pandas_udf(fields)
    def compare(lang, common, classes):
        import pandas as pd

        sides = [np.array(side.tolist(), float).reshape(-1, width) for side, width in zip((common, classes), WIDTHS)]
        # One row for each reference, then one for each document.
        far = np.array([[distance(side, ref[i]) for i, side in enumerate(sides)] for ref in known.values()])
        own = np.array([place_of.get(name, -1) for name in lang])
        chosen = np.where(own < 0, far[: len(USUAL_WORDS), 0].argmin(axis=0), own)
        found = far[chosen, :, np.arange(len(common))]
        bounds = np.array([ref[2:] for ref in known.values()])[chosen]
        return pd.DataFrame(np.hstack([found, bounds]), columns=["word_distance", "char_distance", "word_limit", "char_limit"])

    judged = measured.withColumn("far", compare("lang", "common", "classes")).select("*", "far.word_distance", "far.char_distance")
    odd_words = long_words & (F.col("word_distance") > F.col("far.word_limit"))
    odd_chars = long_chars & (F.col("char_distance") > F.col("far.char_limit"))
    kept = ~(F.col("base_failed") | F.coalesce(odd_words | odd_chars, F.lit(False)))
    return judged.withColumn("kept", kept).drop("far", "classes", "common", "lang")
