"""Removes lines that many documents share, with an index that can be extended and reversed.

``LineIndex`` keeps two tables in a folder:

* ``references``: exact counts.  Adding documents appends +1 for each line and
  document, deleting them appends -1; a line's holders are those with a positive sum.
* ``filters``: for each shard of the keys, a cuckoo filter of the lines that enough
  documents hold.  It screens a document's lines, so only those that may be shared
  are looked up exactly.  Lines that become shared are inserted into their shard's
  filter, lines that no longer are get deleted.  As shared lines grow in number, so
  does that of the shards.

A change counts once its filters, which are written last, are complete.  If it was
stopped before, repeat it: it takes the place of what the stopped one left.

Two lines are the same when equal without the blanks at both ends and without
regard to the case of A-Z; a line's key is the 128-bit hash of that form.

Defined results: null or empty texts are one empty line; a row without an id
ranks below every id; rows that repeat an id count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklake.llm.cuckoo import CuckooFilter
from ranklake.llm.texts import column, from_texts
from ranklake.session import delete_on_exit, scratch_root
from ranklake.sources import fs

#: Shared lines of a shard, on average at most.
SHARD_LINES = 50_000
#: A shard's lines are dealt over at least so many tasks, so a line held by very many documents doesn't meet in one.
SALTS = 16
#: Lines that such a task screens, on average at most.
TASK_LINES = 1_000_000


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """The key of a line, or None if it is too short to be shared."""
    line = line.strip()
    if len(line) < min_chars or not line.isascii() and len(line.decode("utf-8", "replace")) < min_chars:
        return None
    return xxhash.xxh3_128_digest(line.lower())


class LineIndex:
    """The shared lines of a growing and shrinking set of documents, kept under ``path``.

    ``shards`` is the least number of filters.
    """

    def __init__(self, spark: SparkSession, path: str, min_docs: int = 3, min_chars: int = 20, shards: int = 64):
        self.spark, self.path = spark, path
        self.min_docs, self.min_chars, self.shards = min_docs, min_chars, shards

    def insert(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> None:
        """Counts the lines of ``docs``, which are new to the index."""
        self._change(docs, id_col, text_col, 1)

    def delete(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> None:
        """Takes back the lines of ``docs``, given as they were inserted."""
        self._change(docs, id_col, text_col, -1)

    def clean(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """``doc_id``, ``kept_text``, ``n_lines`` and ``n_dropped`` of every row of ``docs``.

        A shared line stays only in the document with the largest id that holds it.
        """
        shared = self._shared().select(F.col("key").alias("shared_key"), "last_id")
        held = self._screen(self._lines(docs, id_col, text_col).select("doc_id", "key"))
        gone = held.join(shared, (F.col("key") == F.col("shared_key")) & ~F.col("doc_id").eqNullSafe(F.col("last_id")))
        gone = gone.groupBy("doc_id").agg(F.collect_set("key").alias("gone")).withColumnRenamed("doc_id", "of_id")
        texts = docs.select(column(id_col).alias("doc_id"), column(text_col).alias("text"))
        marked = texts.join(gone, F.col("doc_id").eqNullSafe(F.col("of_id")), "left")
        min_chars = self.min_chars

        def rewrite(batch: list[bytes], keys: list[list[bytes] | None]) -> tuple[list, list, list]:
            kept, n_lines, n_dropped = [], [], []
            for text, gone in zip(batch, keys):
                lines = text.split(b"\n")
                drop = set(gone or ())
                stay = [line for line in lines if line_key(line, min_chars) not in drop] if drop else lines
                kept.append(b"\n".join(stay).decode("utf-8", "replace"))
                n_lines.append(len(lines))
                n_dropped.append(len(lines) - len(stay))
            return kept, n_lines, n_dropped

        fields = "kept_text string, n_lines bigint, n_dropped bigint"
        return from_texts(marked, ["doc_id"], "text", fields, rewrite, beside=["gone"])

    def _lines(self, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
        """``doc_id``, ``key``: each document's distinct lines that are long enough."""
        min_chars = self.min_chars

        def keys(texts: list[bytes]) -> tuple[list[list[bytes]]]:
            found = [{line_key(line, min_chars) for line in text.split(b"\n")} - {None} for text in texts]
            return ([list(keys) for keys in found],)

        listed = from_texts(docs, [id_col], text_col, "keys array<binary>", keys)
        return listed.toDF("doc_id", "keys").select("doc_id", F.explode("keys").alias("key"))

    def _holders(self, references: DataFrame) -> DataFrame:
        """``key``, ``n_docs``, ``last_id`` of lines that enough documents hold."""
        held = references.groupBy("key", "doc_id").agg(F.sum("change").alias("n")).where("n > 0")
        counted = held.groupBy("key").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_id"))
        return counted.where(F.col("n_docs") >= self.min_docs)

    def _table(self, name: str, version: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}/{version}")

    def _shared(self) -> DataFrame:
        return self._table("shared", self._version())

    def _references(self, version: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/references").where(F.col("version") <= version)

    def _version(self) -> int | None:
        """The last complete change."""
        names = [n for n in fs.list_names(self.spark, f"{self.path}/filters") if n.isdigit()]
        done = [int(n) for n in names if fs.exists(self.spark, f"{self.path}/filters/{n}/_SUCCESS")]
        return max(done, default=None)

    def _change(self, docs: DataFrame, id_col: str, text_col: str, change: int) -> None:
        """Appends the references, then brings the shared lines and the filters up to date."""
        old = self._version()
        version = 0 if old is None else old + 1
        lines = self._lines(docs, id_col, text_col).withColumn("change", F.lit(change))
        lines.write.mode("overwrite").parquet(f"{self.path}/references/version={version}")
        references = self._references(version)
        if old is None:
            holders = self._holders(references)
        else:
            # Lines that the change does not touch keep their holders.
            touched = references.where(F.col("version") == version).select("key")
            holders = self._holders(references.join(touched, "key", "left_semi"))
            holders = holders.unionByName(self._table("shared", old).join(touched, "key", "left_anti"))
        holders.write.mode("overwrite").parquet(f"{self.path}/shared/{version}")

        shards = self._shards(version)
        moved = self._table("shared", version).select("key", F.lit(1).alias("change"))
        extend = old is not None and self._shards(old) == shards
        if extend:
            moved = moved.unionByName(self._table("shared", old).select("key", F.lit(-1).alias("change")))
            moved = moved.groupBy("key").agg(F.sum("change").alias("change")).where("change != 0")
        rows = moved.select(_shard("key", shards), "key", F.col("change").cast("bigint"), F.lit(None).cast("binary").alias("cells"))
        if extend:
            none = [F.lit(None).cast("binary").alias("key"), F.lit(None).cast("bigint").alias("change")]
            rows = rows.unionByName(self._table("filters", old).select("shard", *none, "cells"))
        updated = rows.repartition("shard").sortWithinPartitions("shard", F.col("cells").desc_nulls_last())
        updated = updated.mapInArrow(_update_filters, "shard int, cells binary")
        updated.write.mode("overwrite").parquet(f"{self.path}/filters/{version}")

    def _shards(self, version: int) -> int:
        """The number of filters of a version, doubled until its shared lines fit."""
        shards, lines = self.shards, self._table("shared", version).count()
        while lines > shards * SHARD_LINES:
            shards *= 2
        return shards

    def _screen(self, lines: DataFrame) -> DataFrame:
        """The lines that their shard's filter knows."""
        version = self._version()
        filters, shards = self._table("filters", version), self._shards(version)
        n_salts = max(SALTS, self._references(version).count() // (shards * TASK_LINES))
        salts = F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1))).alias("salt")
        own = [F.lit(None).cast(lines.schema["doc_id"].dataType).alias("doc_id"), F.lit(None).cast("binary").alias("key")]
        salt = F.pmod(F.xxhash64("doc_id"), n_salts).cast("int").alias("salt")
        rows = lines.select(_shard("key", shards), salt, "doc_id", "key", F.lit(None).cast("binary").alias("cells"))
        rows = rows.unionByName(filters.select("shard", salts, *own, "cells"))
        order = ["shard", "salt", F.col("cells").desc_nulls_last()]
        return rows.repartition("shard", "salt").sortWithinPartitions(*order).mapInArrow(_probe_filters, lines.schema)


def _shard(key: str, shards: int) -> Column:
    return F.pmod(F.xxhash64(key), shards).cast("int").alias("shard")


def _by_shard(batches: Iterator[pa.RecordBatch], group: int) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Runs of rows that agree in the first ``group`` columns; a group may come in several runs."""
    for batch in batches:
        ids = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(group)])
        cuts = np.flatnonzero((ids[:, 1:] != ids[:, :-1]).any(axis=0)) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            if end > start:
                yield tuple(ids[:, start].tolist()), batch.slice(start, end - start)


def _update_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Applies each shard's changed keys to its filter, which comes first if there is one."""
    now, current = None, CuckooFilter()

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([now[0]], pa.int32()), pa.array([current.to_bytes()])], ["shard", "cells"]
        )

    for shard, rows in _by_shard(batches, 1):
        if shard != now:
            if now is not None:
                yield done()
            now, current = shard, CuckooFilter()
        keys, changes, cells = (rows.column(i).to_pylist() for i in (1, 2, 3))
        if cells[0] is not None:
            current = CuckooFilter(cells[0])
        current.insert([key for key, change in zip(keys, changes) if change and change > 0])
        current.delete([key for key, change in zip(keys, changes) if change and change < 0])
    if now is not None:
        yield done()


def _probe_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose key their shard's filter may hold; the filter comes first in its shard."""
    now, current = None, CuckooFilter()
    for shard, rows in _by_shard(batches, 2):
        if shard != now:
            cells = rows.column(4)[0].as_py()
            now, current = shard, CuckooFilter(cells or b"")
            rows = rows.slice(1 if cells is not None else 0)
        known = pa.array(current.contains(rows.column(3).to_pylist()))
        yield rows.select([2, 3]).filter(known)


def drop_shared_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20) -> DataFrame:
    """Cleans ``docs`` of the lines they share: one index of them all, used once."""
    spark = docs.sparkSession
    index = LineIndex(spark, scratch_root(spark, "line-index"), min_docs, min_chars)
    index.insert(docs)
    delete_on_exit(spark, index.path)
    return index.clean(docs)
