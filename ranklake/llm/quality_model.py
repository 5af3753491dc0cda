"""A learned quality score: random-indexing word vectors and a small neural network.

Random indexing gives each word a fixed sparse vector of a few +1 and -1, and sums
up its neighbours' vectors over the whole corpus; words that occur in like
company get like vectors.  Words share ``BUCKETS`` rows by hash, so the table is
as large for any corpus.  A document is the mean and the spread of its words'
vectors, and a two-layer network turns that into a probability, whose temperature
is set on labelled documents that training left out.

Defined results: null and empty texts have a score as well, that of a document
without words; labels that are null, or of no document, are ignored; with fewer
than two classes of labels every score is their mean, or 0.5 without labels.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranklake.llm.texts import column, from_texts, texts_of

BUCKETS = 4096
SIZE = 64
NONZEROS = 2
NEAR = (1, 2)
#: Buckets whose sums travel together.
BLOCK = 64
#: Words whose neighbours are summed at once.
WORDS_AT_ONCE = 1 << 20
#: Runs of letters, of digits and of other characters count as words.
WORD = re.compile(rb"[A-Za-z\x80-\xff]+|[0-9]+|[^\sA-Za-z0-9\x80-\xff]+")


def buckets(text: bytes) -> np.ndarray:
    """The bucket of each word of a text."""
    crc = zlib.crc32
    return np.array([crc(word) % BUCKETS for word in WORD.findall(text)], np.int32)


def index_vectors(seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the nonzero entries of each bucket's fixed vector."""
    rng = np.random.default_rng(seed)
    return rng.integers(0, SIZE, (BUCKETS, NONZEROS)), rng.choice([-1.0, 1.0], (BUCKETS, NONZEROS))


def neighbour_sums(words: np.ndarray, document: np.ndarray) -> np.ndarray:
    """For each bucket, the sum of its words' neighbours' vectors; ``document`` tells whose each word is."""
    places, signs = index_vectors()
    total = np.zeros(BUCKETS * SIZE)
    for step in NEAR:
        inside = document[step:] == document[:-step]
        left, right = words[:-step][inside].astype(np.int64), words[step:][inside].astype(np.int64)
        for word, other in ((left, right), (right, left)):
            for k in range(NONZEROS):
                cells = word * SIZE + places[other, k]
                total += np.bincount(cells, signs[other, k], minlength=total.size)
    return total


def word_vectors(docs: DataFrame, text_col: str) -> np.ndarray:
    """The unit vector of each bucket, learned from all texts."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, waiting = np.zeros(BUCKETS * SIZE), []
        for batch in batches:
            for text in texts_of(batch.column(0)):
                words = buckets(text)
                for start in range(0, len(words), WORDS_AT_ONCE):
                    waiting.append(words[start : start + WORDS_AT_ONCE])
                    if sum(map(len, waiting)) >= WORDS_AT_ONCE:
                        total += _joined(waiting)
                        waiting = []
        total += _joined(waiting)
        parts = [part.astype(np.int64).tobytes() for part in total.reshape(-1, BLOCK * SIZE)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts)], ["block", "sums"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, sums in zip(batch.column(0).to_pylist(), batch.column(1)):
                totals[block] = totals.get(block, 0) + np.frombuffer(sums.as_py(), np.int64)
        parts = [pa.array(totals, pa.int32()), pa.array([total.tobytes() for total in totals.values()], pa.binary())]
        yield pa.RecordBatch.from_arrays(parts, ["block", "sums"])

    schema = "block int, sums binary"
    sums = docs.select(column(text_col).cast("string")).mapInArrow(add_up, schema)
    merged = sums.repartition("block").mapInArrow(merge, schema).collect()  # one row for each block
    vectors = np.zeros((BUCKETS // BLOCK, BLOCK * SIZE))
    for block, data in merged:
        vectors[block] = np.frombuffer(data, np.int64)
    vectors = vectors.reshape(BUCKETS, SIZE)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def _joined(waiting: list[np.ndarray]) -> np.ndarray:
    lengths = [len(words) for words in waiting]
    if not sum(lengths):
        return np.zeros(BUCKETS * SIZE)
    return neighbour_sums(np.concatenate(waiting), np.repeat(np.arange(len(waiting)), lengths))


def pool(text: bytes, vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of a text's word vectors, and the logarithm of its length."""
    words = buckets(text)
    total, squares = np.zeros(SIZE), np.zeros(SIZE)
    for start in range(0, len(words), WORDS_AT_ONCE // 16):
        own = vectors[words[start : start + WORDS_AT_ONCE // 16]]
        total += own.sum(axis=0)
        squares += np.einsum("ij,ij->j", own, own)
    n = max(len(words), 1)
    mean = total / n
    return np.concatenate([mean, np.sqrt(np.maximum(squares / n - mean * mean, 0)), [np.log1p(len(words))]])


class Network:
    """One hidden layer and a sigmoid, trained by Adam on the logistic loss."""

    def __init__(self, hidden: int = 32, epochs: int = 60, rate: float = 0.003, decay: float = 1e-4, seed: int = 0):
        self.hidden, self.epochs, self.rate, self.decay, self.seed = hidden, epochs, rate, decay, seed
        self.temperature = 1.0

    def fit(self, x: np.ndarray, y: np.ndarray, x_left: np.ndarray, y_left: np.ndarray) -> Network:
        """Trains on ``x`` and ``y``, then sets the temperature on the rows left out."""
        rng = np.random.default_rng(self.seed)
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-6
        x = (x - self.mean) / self.scale
        first = rng.normal(0, np.sqrt(2 / x.shape[1]), (x.shape[1], self.hidden))
        self.weights = [first, np.zeros(self.hidden), rng.normal(0, 0.1, self.hidden), np.zeros(1)]
        moments = [[np.zeros_like(w), np.zeros_like(w)] for w in self.weights]
        step = 0
        for _ in range(self.epochs):
            order = rng.permutation(len(x))
            for start in range(0, len(x), 256):
                rows, step = order[start : start + 256], step + 1
                w1, b1, w2, b2 = self.weights
                hidden = np.maximum(x[rows] @ w1 + b1, 0)
                error = (_sigmoid(hidden @ w2 + b2) - y[rows]) / len(rows)
                back = np.outer(error, w2) * (hidden > 0)
                slopes = [x[rows].T @ back, back.sum(axis=0), hidden.T @ error, error.sum(keepdims=True)]
                for w, slope, (m, v) in zip(self.weights, slopes, moments):
                    slope = slope + self.decay * w
                    m += 0.1 * (slope - m)
                    v += 0.001 * (slope * slope - v)
                    w -= self.rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        if len(x_left):
            logits = self.logits(x_left)
            losses = [(_log_loss(logits / t, y_left), t) for t in np.geomspace(0.25, 8, 60)]
            self.temperature = min(losses)[1]
        return self

    def logits(self, x: np.ndarray) -> np.ndarray:
        """Log odds before the temperature."""
        w1, b1, w2, b2 = self.weights
        return np.maximum((x - self.mean) / self.scale @ w1 + b1, 0) @ w2 + b2

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Calibrated probabilities of label 1."""
        return _sigmoid(self.logits(x) / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def _log_loss(logits: np.ndarray, y: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, logits) - y * logits))


class QualityModel:
    """Word vectors of a corpus with a network trained on some labelled documents of it."""

    def __init__(self, vectors: np.ndarray, network: Network | None, base_rate: float):
        self.vectors, self.network, self.base_rate = vectors, network, base_rate

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """The probability of label 1 of each text."""
        if self.network is None or not texts:
            return np.full(len(texts), self.base_rate)
        return self.network.predict(np.stack([pool(text, self.vectors) for text in texts]))

    def probability(self, text: Column) -> Column:
        """The score as a column, for use in a filter."""

        @F.arrow_udf("double")
        def scored(texts: pa.Array) -> pa.Array:
            return pa.array(self.scores(texts_of(texts)), pa.float64())

        return scored(text.cast("string"))

    def score(self, docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
        """The ``keep`` columns of every row, and its ``score``."""
        return from_texts(docs, keep, text_col, "score double", lambda texts: (self.scores(texts),))


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_labelled: int = 20_000,
) -> QualityModel:
    """A model from all texts and at most ``max_labelled`` labelled ones, drawn by a hash of the id."""
    vectors = word_vectors(docs, text_col)
    named = labels.select(column(id_col).alias("label_id"), column(label_col).cast("double").alias("label"))
    drawn = named.dropna().distinct().orderBy(F.xxhash64("label_id"), "label_id", "label").limit(max_labelled)
    texts = docs.select(column(id_col).alias("doc_id"), column(text_col).alias("text"))
    # The drawn labels are at most max_labelled pairs of numbers.
    labelled = texts.join(F.broadcast(drawn), F.col("doc_id") == F.col("label_id"))
    pooled = from_texts(
        labelled,
        ["doc_id", "label"],
        "text",
        "pooled array<float>",
        lambda batch: ([pool(text, vectors).astype(np.float32) for text in batch],),
    )
    # Rows that repeat an id count once, so the driver gets no more rows than labels were drawn.
    pooled = pooled.groupBy("doc_id", "label").agg(F.min("pooled").alias("pooled"))
    rows = pooled.toPandas().sort_values(["doc_id", "label"])
    y = rows["label"].to_numpy(float)
    if len(set(y)) < 2:
        return QualityModel(vectors, None, float(y.mean()) if len(y) else 0.5)
    x = np.stack(rows["pooled"]).astype(float)
    left_out = np.array([zlib.crc32(b"calibrate %d" % i) % 6 == 0 for i in range(len(y))])
    return QualityModel(vectors, Network().fit(x[~left_out], y[~left_out], x[left_out], y[left_out]), float(y.mean()))
