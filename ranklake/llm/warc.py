"""Writes pages to WARC archives with an index, and reads chosen records back by byte range.

Every task writes an archive of its own, each record a gzip member, and returns an
index row per record: file, offset, length, URL and digest.  The index is stored when
all archives are complete, and names only those of successful attempts; what a lost
executor left behind is never read.  Reading starts from the index: the wanted
records of a file are sorted by offset, near ones join to one range, and each range
is one read.

Of records with equal payloads of some size, one is stored in full and the others
refer to it as revisits.

Defined results: null is an empty payload; a row without an id is stored, and refers
to an equal payload that has an id; rows that repeat an id and its payload are all
stored in full.

Archives lie where ``pyarrow.fs`` and Spark both reach: a shared folder or an object store.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ranklake.llm.texts import column
from ranklake.session import stash

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "record_id string, url string, digest string, record_type string, file string, offset bigint, length bigint"
RECORD = (
    "record_id string, url string, record_type string, refers_to string, payload binary, payload_bytes bigint, "
    "payload_digest string"
)
#: Records closer than this are read together, in ranges that start within this many bytes.
MAX_GAP = 1 << 16
RANGE_BYTES = 1 << 23
#: Bytes of archives that a task reads.
TASK_BYTES = 1 << 25
#: A task starts a new archive beyond this size.
ARCHIVE_BYTES = 1 << 30


def _urn(record_id: str | None) -> str:
    return f"<urn:record:{quote(record_id, safe='') if record_id is not None else ''}>"


def _from_urn(urn: str | None) -> str | None:
    return unquote(urn[len("<urn:record:") : -1]) or None if urn else None


def record_bytes(record_id: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC record; with ``refers_to`` a revisit, which leaves the payload out."""
    revisit = refers_to is not None
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _urn(record_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="".join(map(chr, range(0x21, 0x7F)))),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": PROFILE if revisit else None,
        "WARC-Refers-To": _urn(refers_to) if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The columns of ``RECORD`` from the bytes of one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    told = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    return {
        "record_id": _from_urn(fields["WARC-Record-ID"]),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": _from_urn(fields.get("WARC-Refers-To")),
        "payload": None if revisit else payload,
        "payload_bytes": int(told["Content-Length"]) if revisit else len(payload),
        "payload_digest": digest if revisit else hashlib.sha1(payload).hexdigest(),
    }


class Archives:
    """The archives in one new folder, ``root``, with their index."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def write(
        self,
        pages: DataFrame,
        id_col: str = "page_id",
        url_col: str = "url",
        payload_col: str = "html",
        date: str = "1970-01-01T00:00:00Z",
        min_revisit: int = 1000,
    ) -> DataFrame:
        """Writes a record for every row and returns the index.

        Payloads of at least ``min_revisit`` bytes are stored once, under the largest id.
        """
        root = self.root

        def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            store, folder = fs.FileSystem.from_uri(root)
            store.create_dir(folder, recursive=True)
            name, out, at = "", None, 0
            for batch in batches:
                rows = []
                for record_id, url, payload, digest, refers_to in zip(*[values.to_pylist() for values in batch.columns]):
                    if out is None or at >= ARCHIVE_BYTES:
                        if out is not None:
                            out.close()
                        name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                        out = store.open_output_stream(f"{folder}/{name}", compression=None)
                    record = gzip.compress(record_bytes(record_id, url, payload, refers_to, date), 6, mtime=0)
                    out.write(record)
                    kind = "response" if refers_to is None else "revisit"
                    rows.append((record_id, url, digest, kind, name, at, len(record)))
                    at += len(record)
                yield _batch(rows, INDEX)
            if out is not None:
                out.close()

        payload = F.coalesce(column(payload_col).cast("string"), F.lit("")).cast("binary")
        rows = pages.select(column(id_col).alias("id"), column(url_col).cast("string").alias("url"), payload.alias("payload"))
        rows = rows.withColumn("digest", F.sha1("payload"))
        copies = rows.where(F.length("payload") >= min_revisit).groupBy("digest")
        copies = copies.agg(F.max("id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
        # A stored table joins by an exchange of its own, so a payload with very many copies can be split over tasks.
        rows = rows.join(stash(copies, "warc-copies"), "digest", "left")
        other = F.when(~F.col("id").eqNullSafe(F.col("first_id")), F.col("first_id").cast("string"))
        rows = rows.select(F.col("id").cast("string"), "url", "payload", "digest", other.alias("refers_to"))
        rows.mapInArrow(write, INDEX).write.parquet(f"{self.root}/index")
        return self.index()

    def index(self) -> DataFrame:
        """A row for each record of the archives."""
        return self.spark.read.schema(INDEX).parquet(f"{self.root}/index")

    def read(self, selected: DataFrame) -> DataFrame:
        """The records that rows of the index select."""
        root = self.root
        by_place = Window.partitionBy("file").orderBy("offset")
        ends = F.lag(F.col("offset") + F.col("length")).over(by_place)
        part = F.floor(F.col("offset") / RANGE_BYTES)
        starts = F.coalesce((F.col("offset") - ends > MAX_GAP) | (part != F.lag(part).over(by_place)), F.lit(True))
        numbered = selected.select("file", "offset", "length", starts.cast("int").alias("starts"))
        numbered = numbered.withColumn("range", F.sum("starts").over(by_place))
        places = F.sort_array(F.collect_list(F.struct("offset", "length"))).alias("places")
        # The tasks follow from the bytes to read, as the index itself is small.
        total = selected.agg(F.sum("length")).first()[0] or 0
        tasks = max(self.spark.sparkContext.defaultParallelism, -(-total // TASK_BYTES))
        ranges = numbered.groupBy("file", "range").agg(places).repartition(tasks, "file", "range").select("file", "places")

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            store, folder = fs.FileSystem.from_uri(root)
            for batch in batches:
                for name, places in zip(batch.column(0).to_pylist(), batch.column(1)):
                    places = places.as_py()
                    first, last = places[0]["offset"], places[-1]["offset"] + places[-1]["length"]
                    with store.open_input_file(f"{folder}/{name}") as file:
                        data = file.read_at(last - first, first)
                    rows, size = [], 0
                    for place in places:
                        start = place["offset"] - first
                        record = parse_record(zlib.decompress(data[start : start + place["length"]], wbits=31))
                        rows.append(tuple(record.values()))
                        size += record["payload_bytes"]
                        if size >= RANGE_BYTES:
                            yield _batch(rows, RECORD)
                            rows, size = [], 0
                    yield _batch(rows, RECORD)

        return ranges.mapInArrow(read, RECORD)


def _batch(rows: list[tuple], fields: str) -> pa.RecordBatch:
    """Rows as a batch with the columns of a DDL string."""
    kinds = {"string": pa.string(), "binary": pa.binary(), "bigint": pa.int64()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in map(str.split, fields.split(", "))])
    columns = list(zip(*rows)) or [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
