"""Stream of raw-zone files to formatted rows.

Files arrive in any order, some late, some listed twice.  A path is
processed once (streaming ``dropDuplicates`` on ``path``, state kept in the
checkpoint), each file is parsed row-locally, and records and quarantined
files go to one exactly-once Parquet file sink, told apart by ``kind``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklake import schemas
from ranklake.operators import rawzone as rz

OUT_COLUMNS = ["kind", "path", "reason"] + rz.RAW_COLUMNS


def read_raw_stream(spark: SparkSession, folder: str, glob: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    """Raw-zone file rows arriving as Parquet files in ``folder``."""
    reader = spark.readStream.schema(schemas.RAW_FILES).option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def formatted_stream(files: DataFrame) -> DataFrame:
    """Formatted records and quarantined files of a stream of raw files, once per path."""
    parsed = rz.parse_content(files.dropDuplicates(["path"]))
    records = rz.formatted_rows(parsed.withColumn("_path", F.col("path"))).select(
        F.lit("record").alias("kind"), F.lit(None).cast("string").alias("path"),
        F.lit(None).cast("string").alias("reason"), *rz.RAW_COLUMNS
    )
    bad = rz.quarantine(parsed).select(
        F.lit("quarantine").alias("kind"), "path", "reason", "source", "list", "day",
        *[F.lit(None).cast(t).alias(c) for c, t in [
            ("id", "bigint"), ("title", "struct<romaji:string,english:string,native:string>"),
            ("averageScore", "double"), ("genres", "array<string>"), ("ranking", "bigint")]]
    )
    return records.unionByName(bad)


def run_raw_to_formatted(spark: SparkSession, folder: str, root: str, glob: str = "*.parquet") -> str:
    """Streams raw files into the formatted sink at ``root``; returns the sink folder."""
    out = os.path.join(root, "formatted", "raw_files")
    q = (
        formatted_stream(read_raw_stream(spark, folder, glob))
        .writeStream.format("parquet")
        .partitionBy("source", "list", "day")
        .option("checkpointLocation", os.path.join(root, "_checkpoints", "raw_files"))
        .trigger(availableNow=True)
        .start(out)
    )
    q.awaitTermination()
    return out


def read_formatted(spark: SparkSession, out: str) -> DataFrame:
    """Formatted records written by the stream."""
    t = spark.read.parquet(out).withColumn("day", F.col("day").cast("string"))
    return t.where(F.col("kind") == "record").select(*rz.RAW_COLUMNS)
