"""Jobs over the legacy raw zone of JSON snapshot files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklake.operators import rawzone as rz
from ranklake.operators.combine import combine
from ranklake.plans.feeds import feed_rows
from ranklake.plans.params import resolve_run_ts
from ranklake.session import stash
from ranklake.sources import lake
from ranklake.sources.tables import read_raw_files


def raw_to_formatted(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Typed formatted rows of every legacy raw file, one per record.

    With a lake ``root`` each file's formatted snapshot is also replaced there, and files
    that can't be parsed are put in quarantine.
    """
    parsed = rz.parse_files(read_raw_files(spark, data_dir))
    rows = rz.formatted_rows(parsed)
    if root is not None:
        covered = parsed.select(*lake.FEED_PARTS)
        lake.write_partitions(rows, lake.zone_path(root, "formatted", "feeds"), lake.FEED_PARTS, covered=covered)
        lake.write_quarantined_files(rz.quarantine(parsed), root, covered)
    return rows.select(*rz.RAW_COLUMNS)


def legacy_history_combine(
    spark: SparkSession, data_dir: str, run_ts: str | None = None, root: str | None = None
) -> DataFrame:
    """The combined table of the legacy list-days that have a parsed file of both feeds.

    With a lake ``root`` the usage snapshot of every legacy list-day is also replaced there.
    """
    parsed = rz.parse_files(read_raw_files(spark, data_dir))
    ok = parsed.where(F.col("ok"))
    both = (
        ok.groupBy("list", "day")
        .agg(
            F.count_if(F.col("source") == "MAL").alias("_m"),
            F.count_if(F.col("source") == "ANI").alias("_a"),
        )
        .where((F.col("_m") > 0) & (F.col("_a") > 0))
        .select("list", "day")
    )
    rows = rz.formatted_rows(ok.join(both, ["list", "day"], "left_semi"))
    combined = combine(
        rows.where(F.col("source") == "MAL"), rows.where(F.col("source") == "ANI"), resolve_run_ts(spark, run_ts)
    )
    if root is not None:
        lake.write_usage(combined, root, parsed.select(*lake.USAGE_PARTS))
    return combined


def full_rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One rank history over legacy files and captured pages; pages win a shared list-day."""
    ranked = feed_rows(spark, data_dir).select("source", "list", "day", "id", "ranking", "averageScore")
    pages = stash(ranked, "ranked-rows").withColumn("origin", F.lit("pages"))
    legacy = raw_to_formatted(spark, data_dir).withColumn("origin", F.lit("legacy"))
    held = pages.select("source", "list", "day").distinct()
    legacy = legacy.join(held, ["source", "list", "day"], "left_anti")
    cols = ["source", "list", "day", "id", "ranking", "averageScore", "origin"]
    both = pages.select(*cols).unionByName(legacy.select(*cols)).where(F.col("id").isNotNull())
    best = F.min_by(F.struct("ranking", "averageScore", "origin"), F.col("ranking"))
    return both.groupBy("source", "list", "day", "id").agg(best.alias("_b")).select(
        "source",
        "list",
        "day",
        "id",
        F.col("_b.ranking").alias("ranking"),
        F.col("_b.averageScore").alias("averageScore"),
        F.col("_b.origin").alias("origin"),
    )


def convert_raw_zone(spark: SparkSession, data_dir: str, root: str, run_ts: str | None = None) -> None:
    """Writes the legacy raw zone into the lake: formatted Parquet per source, list and day,
    the quarantine of unparseable files, and the usage snapshot of every legacy list-day."""
    raw_to_formatted(spark, data_dir, root)
    legacy_history_combine(spark, data_dir, run_ts, root)
