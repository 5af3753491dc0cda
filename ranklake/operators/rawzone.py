"""The legacy raw zone: JSON snapshot files to typed formatted rows.

A file is one list-day of one feed, named
``raw/<source>/<list>/day=<yyyyMMdd>/<file>``.  Its content is one JSON array
or JSON Lines (one record per non-blank line).  Content that parses as
neither gives no rows and is quarantined; ``[]`` or blank content is an
empty feed.  Every file is handled inside one task; nothing is grouped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranklake.functions.json import field, field_number

PATH_PATTERN = r"^raw/([^/]+)/([^/]+)/day=([0-9]{8})/[^/]+$"

RAW_COLUMNS = ["source", "list", "day", "id", "title", "averageScore", "genres", "ranking"]


def _records(content: Column) -> tuple[Column, Column]:
    """``(records, parsed_ok)`` of a file's content as ``array<variant>``."""
    whole = F.try_parse_json(content)
    as_array = F.try_variant_get(whole, "$", "array<variant>")
    lines = F.filter(F.split(content, "\n"), lambda ln: F.trim(ln) != F.lit(""))
    parsed_lines = F.transform(lines, lambda ln: F.try_parse_json(ln))
    lines_ok = F.forall(parsed_lines, lambda v: v.isNotNull() & F.try_variant_get(v, "$", "array<variant>").isNull())
    blank = F.size(lines) == 0
    records = (
        F.when(as_array.isNotNull(), as_array)
        .when(blank, F.array().cast("array<variant>"))
        .when(lines_ok, parsed_lines)
    )
    return records, records.isNotNull()


def parse_files(raw_files: DataFrame) -> DataFrame:
    """One row per file (path once): ``source``, ``list``, ``day``, ``records``, ``ok``."""
    return parse_content(raw_files.dropDuplicates(["path"]))


def parse_content(files: DataFrame) -> DataFrame:
    """``parse_files`` for rows already unique by path (a row-local step, usable on streams)."""
    records, ok = _records(F.col("content"))
    return files.select(
        "path",
        F.regexp_extract("path", PATH_PATTERN, 1).alias("source"),
        F.regexp_extract("path", PATH_PATTERN, 2).alias("list"),
        F.regexp_extract("path", PATH_PATTERN, 3).alias("day"),
        records.alias("records"),
        ok.alias("ok"),
    )


def formatted_rows(parsed: DataFrame) -> DataFrame:
    """One canonical row per record of every parsed file; records are not deduplicated."""
    rec = F.col("rec")
    exploded = parsed.where(F.col("ok")).select("source", "list", "day", F.explode("records").alias("rec"))
    return exploded.select(
        "source",
        "list",
        "day",
        field(rec, "$.id", "bigint").alias("id"),
        field(rec, "$.title", "struct<romaji:string,english:string,native:string>").alias("title"),
        field_number(rec, "$.averageScore").alias("averageScore"),
        field(rec, "$.genres", "array<string>").alias("genres"),
        field(rec, "$.ranking", "bigint").alias("ranking"),
    )


def quarantine(parsed: DataFrame) -> DataFrame:
    """Files whose content is neither a JSON array nor JSON Lines, with their path."""
    return parsed.where(~F.col("ok")).select(
        "path", "source", "list", "day", F.lit("content is neither a JSON array nor JSON Lines").alias("reason")
    )
