"""Groups of documents whose texts are equal but for the case of A-Z.

A text's fingerprint is a polynomial of its bytes modulo a prime.  Such
fingerprints compose: that of two joined pieces is the first's plus the
second's shifted by the first's length.  A long text is therefore hashed as a
matrix of chunks, all at once, and the chunk hashes are combined.

Equal fingerprints only nominate a group.  Its members are then compared chunk
by chunk, so no task holds two whole texts side by side; should a group's texts
differ after all, their SHA-256 tells them apart.

Defined results: null is an empty text, and empty texts are equal; a row without
an id ranks below every id, so it stays only where no equal text has one; rows
that repeat an id and its text count in the group's size and share its fate.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranklake.llm.texts import column, from_texts, texts_of
from ranklake.session import stash

PRIME = (1 << 31) - 1
BASES = (1_000_003, 48_271_733)
CHUNK = 1 << 16
#: Chunks hashed at once: 64 of them take 32 MB as 64-bit numbers.
CHUNKS_AT_ONCE = 64


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the power of 0 up to n - 1, modulo the prime."""
    out = np.ones(1, np.int64)
    while len(out) < n:
        out = np.concatenate([out, out * pow(base, len(out), PRIME) % PRIME])
    return out[:n]


POWERS = [powers(base, CHUNK) for base in BASES]


class Fingerprint(NamedTuple):
    """A text's length in bytes and its polynomial's value at each base."""

    length: int
    values: tuple[int, ...]

    def then(self, other: Fingerprint) -> Fingerprint:
        """The fingerprint of this text followed by ``other``'s."""
        shifted = zip(BASES, self.values, other.values)
        values = tuple((a + b * pow(base, self.length, PRIME)) % PRIME for base, a, b in shifted)
        return Fingerprint(self.length + other.length, values)

    def packed(self) -> int:
        """Both values in one non-negative 64-bit integer."""
        return self.values[0] << 31 | self.values[1]


def fingerprint(text: bytes) -> Fingerprint:
    """The fingerprint of ``text``, from hashes of its chunks."""
    data = np.frombuffer(text, np.uint8)
    total = Fingerprint(0, (0,) * len(BASES))
    whole = len(data) // CHUNK * CHUNK
    for start in range(0, whole, CHUNK * CHUNKS_AT_ONCE):
        chunks = data[start : min(whole, start + CHUNK * CHUNKS_AT_ONCE)].reshape(-1, CHUNK).astype(np.int64)
        for values in zip(*[(chunks @ power % PRIME).tolist() for power in POWERS]):
            total = total.then(Fingerprint(CHUNK, values))
    rest = data[whole:].astype(np.int64)
    return total.then(Fingerprint(len(rest), tuple(int(rest @ power[: len(rest)]) % PRIME for power in POWERS)))


def _prints(texts: list[bytes]) -> tuple[list, list, list]:
    lowered = [text.lower() for text in texts]
    found = [fingerprint(text) for text in lowered]
    digests = [hashlib.sha256(text).hexdigest() for text in lowered]
    return [f.length for f in found], [f.packed() for f in found], digests


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each chunk of each text, under the text's length and fingerprint."""
    for batch in batches:
        for text in texts_of(batch.column(0)):
            lowered = text.lower()
            own = fingerprint(lowered)
            parts = [lowered[i : i + CHUNK] for i in range(0, len(lowered), CHUNK)]
            keys = [pa.array([value] * len(parts), pa.int64()) for value in (own.length, own.packed())]
            arrays = [*keys, pa.array(range(len(parts)), pa.int64()), pa.array(parts, pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, ["n_bytes", "hash", "chunk_no", "chunk"])


def colliding(docs: DataFrame, prints: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``n_bytes``, ``hash`` of fingerprints under which different texts were found."""
    shared = prints.groupBy("n_bytes", "hash").agg(F.count("*").alias("n")).where("n > 1 and n_bytes > 0")
    # A stored table joins by an exchange of its own, so a group of very many copies can be split over tasks.
    shared = stash(shared, "exact-shared")
    members = prints.join(shared, ["n_bytes", "hash"], "left_semi").select(F.col("doc_id").alias("member"))
    texts = docs.select(column(id_col).alias("doc_id"), column(text_col).cast("string").alias("text"))
    texts = texts.join(members, F.col("doc_id").eqNullSafe(F.col("member")), "left_semi").select("text")
    chunks = texts.mapInArrow(_chunks, "n_bytes bigint, hash bigint, chunk_no bigint, chunk binary")
    versions = chunks.groupBy("n_bytes", "hash", "chunk_no").agg(F.count_distinct("chunk").alias("versions"))
    return versions.where("versions > 1").select("n_bytes", "hash").distinct()


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts the one with the largest id stays.
    """
    prints = from_texts(docs, [id_col], text_col, "n_bytes bigint, hash bigint, text_sha256 string", _prints)
    prints = stash(prints.withColumnRenamed(id_col, "doc_id"), "exact-prints")
    unequal = stash(colliding(docs, prints, id_col, text_col), "exact-collisions").withColumn("unequal", F.lit(True))
    told_apart = F.when(F.col("unequal"), F.col("text_sha256")).otherwise("").alias("version")
    keyed = prints.join(unequal, ["n_bytes", "hash"], "left").select(*prints.columns, told_apart)
    key = ["n_bytes", "hash", "version"]
    groups = keyed.groupBy(*key).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    joined = keyed.join(stash(groups, "exact-groups"), key)
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return joined.select("doc_id", "keep_id", "group_size", kept, "text_sha256")
