"""Running vectorised Python over whole texts, one Arrow batch at a time.

Spark partitions the rows; a task sees its texts as UTF-8 bytes, where
``bytes.lower`` changes A-Z only and ``bytes.split`` cuts at exactly the blank
characters ``[\\x20\\x09-\\x0D]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Texts handed to one call of ``compute``: bounds what a task holds besides its Arrow batch.
SLICE_ROWS = 2000


def column(name: str):
    """The column called exactly ``name``, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def texts_of(values: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8 bytes; null is an empty text."""
    return [value or b"" for value in values.cast(pa.binary()).to_pylist()]


def from_texts(
    docs: DataFrame,
    keep: Sequence[str],
    text: str,
    fields: str,
    compute: Callable[..., Sequence],
    beside: Sequence[str] = (),
) -> DataFrame:
    """The ``keep`` columns of ``docs`` beside new columns computed from each whole text.

    ``fields`` is the DDL of the new columns; ``compute`` gets a list of texts,
    then a list of values of each column in ``beside``, and returns one sequence
    of values for each new column.  Other columns of ``docs`` are not read.
    """
    kept = docs.select(*[column(name) for name in keep])
    read = [*[column(name) for name in keep], column(text).cast("string"), *[column(name) for name in beside]]
    source = docs.select(*[value.alias(f"c{i}") for i, value in enumerate(read)])  # a column may be read twice
    schema = T.StructType([*kept.schema.fields, *T.StructType.fromDDL(fields).fields])
    width = len(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                others = [part.column(width + 1 + i).to_pylist() for i in range(len(beside))]
                new = compute(texts_of(part.column(width)), *others)
                columns = [part.column(i).cast(arrow.field(i).type) for i in range(width)]
                columns += [pa.array(values, arrow.field(width + i).type) for i, values in enumerate(new)]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return source.mapInArrow(run, schema)
