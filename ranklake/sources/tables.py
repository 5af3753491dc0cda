"""Readers of the landed input tables.

Each table is one Parquet dataset ``<root>/<name>.parquet`` (a file or a
folder of files).  Schemas are declared, never inferred, so a day that
drifts in type fails loudly instead of changing a column's type.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ranklake import schemas


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return os.path.join(root, f"{name}.parquet")


def _read(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(root, name))


def read_feed_pages(spark: SparkSession, root: str) -> DataFrame:
    """Landed API page responses of both feeds."""
    return _read(spark, root, "feed_pages", schemas.FEED_PAGES)


def read_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """The GraphQL service's media catalogue export, one row per media version."""
    return _read(spark, root, "media_catalogue", schemas.MEDIA_CATALOGUE)


def read_raw_files(spark: SparkSession, root: str) -> DataFrame:
    """The legacy raw zone, one row per JSON file."""
    return _read(spark, root, "raw_files", schemas.RAW_FILES)


def read_index_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Export of the search index, one row per stored document."""
    return _read(spark, root, "index_snapshot", schemas.INDEX_SNAPSHOT)


def read_index_refusals(spark: SparkSession, root: str) -> DataFrame:
    """The search index's refusals of documents sent in bulk, one row per refusal."""
    return _read(spark, root, "index_refusals", schemas.INDEX_REFUSALS)
