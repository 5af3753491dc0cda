"""The lake: raw, formatted and usage zones, the index state and run records.

Layout under a lake root::

    raw/feeds/source=<S>/list=<L>/day=<D>/        JSON Lines, canonical records
    formatted/feeds/source=<S>/list=<L>/day=<D>/  Parquet, canonical records
    formatted/status/day=<D>/                     Parquet, one row per list-day run
    usage/combined/list=<L>/day=<D>/              Parquet, combined rows
    index/state/v=<n>/                            Parquet, one row per document key
    index/changes/v=<n>/                          Parquet, the keys that one load changed
    index/rejects/day=<D>/                        JSON Lines, rejected documents
    runs/load_counts/day=<D>/                     Parquet, documents accepted and rejected
    runs/completed/day=<D>                        marker of a finished day

Snapshot writes use dynamic partition overwrite: a rerun replaces exactly the
partitions it covers and leaves other days alone.  A covered partition without
rows gets a marker row, null in all but the partition columns, which readers
drop; so an empty result replaces an older one, too.  The index state is never
overwritten in place: each load writes the next version, which holds only the keys
that changed.  When these outgrow the last whole state, a new one is written, so the
work of a load follows its own size and reading stays about as cheap as one scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ranklake import schemas
from ranklake.sources import fs

FEED_PARTS = ["source", "list", "day"]
USAGE_PARTS = ["list", "day"]
INDEX_KEY = ["index_name", "doc_id"]
#: The changes since the last whole index state may grow to this share of its bytes.
CHANGED_SHARE = 0.5


def zone_path(root: str, zone: str, dataset: str) -> str:
    """Folder of one dataset of a zone."""
    return os.path.join(root, zone, dataset)


def _with_parts(schema: StructType, parts: list[str]) -> StructType:
    named = {f.name for f in schema.fields}
    return StructType(list(schema.fields) + [StructField(p, StringType()) for p in parts if p not in named])


def write_partitions(
    df: DataFrame, path: str, parts: list[str], fmt: str = "parquet", covered: DataFrame | None = None
) -> None:
    """Writes ``df`` partitioned by ``parts``, replacing the partitions it holds and those ``covered`` lists.

    The number of tasks is fixed: creating the many small files takes longer than their few bytes
    suggest, by which adaptive execution would leave them all to one task.
    """
    if covered is not None:
        df = df.unionByName(covered.select(*parts).distinct(), allowMissingColumns=True)
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    writer = (
        df.repartition(tasks, *parts)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
    )
    if fmt == "json":
        writer.option("ignoreNullFields", "false").json(path)
    else:
        writer.parquet(path)


def drop_markers(df: DataFrame, parts: list[str]) -> DataFrame:
    """The rows of a partitioned table without those that only mark an empty partition."""
    return df.dropna("all", subset=[c for c in df.columns if c not in parts])


def write_raw_feeds(rows: DataFrame, root: str, covered: DataFrame | None = None) -> None:
    """Raw zone: each feed list-day as JSON Lines of canonical records (nulls kept)."""
    cols = FEED_PARTS + [f.name for f in schemas.CANONICAL.fields]
    write_partitions(rows.select(*cols), zone_path(root, "raw", "feeds"), FEED_PARTS, "json", covered)


def read_raw_feeds(spark: SparkSession, root: str, days: list[str] | None = None) -> DataFrame:
    """Raw zone records with the declared canonical schema (JSON Lines)."""
    df = spark.read.schema(_with_parts(schemas.CANONICAL, FEED_PARTS)).json(zone_path(root, "raw", "feeds"))
    df = drop_markers(df, FEED_PARTS)
    return df if days is None else df.where(F.col("day").isin(days))


def raw_to_formatted_zone(spark: SparkSession, root: str, days: list[str], covered: DataFrame | None = None) -> None:
    """Formatted zone: the raw records of ``days`` as Parquet, same rows and columns."""
    rows = read_raw_feeds(spark, root, days)
    write_partitions(rows, zone_path(root, "formatted", "feeds"), FEED_PARTS, covered=covered)


def read_formatted_feeds(spark: SparkSession, root: str, days: list[str] | None = None) -> DataFrame:
    """Formatted feed records; a ``day`` filter prunes partitions."""
    path = zone_path(root, "formatted", "feeds")
    df = drop_markers(spark.read.schema(_with_parts(schemas.CANONICAL, FEED_PARTS)).parquet(path), FEED_PARTS)
    return df if days is None else df.where(F.col("day").isin(days))


def write_status(status: DataFrame, root: str) -> None:
    """Run records of each list-day (stop report, failures, kept rows), by day."""
    write_partitions(status, zone_path(root, "formatted", "status"), ["day"])


def read_status(spark: SparkSession, root: str, days: list[str] | None = None) -> DataFrame:
    """Run records of the written days."""
    df = spark.read.option("basePath", zone_path(root, "formatted", "status")).parquet(
        zone_path(root, "formatted", "status")
    )
    df = df.withColumn("day", F.col("day").cast("string"))
    return df if days is None else df.where(F.col("day").isin(days))


def write_usage(combined: DataFrame, root: str, covered: DataFrame | None = None) -> None:
    """Usage zone: combined rows, one partition per list-day."""
    write_partitions(combined, zone_path(root, "usage", "combined"), USAGE_PARTS, covered=covered)


def read_usage(spark: SparkSession, root: str, days: list[str] | None = None) -> DataFrame:
    """Combined rows of the usage zone in their declared column order."""
    df = spark.read.schema(schemas.COMBINED).parquet(zone_path(root, "usage", "combined"))
    df = drop_markers(df, USAGE_PARTS).select(*[f.name for f in schemas.COMBINED.fields])
    return df if days is None else df.where(F.col("day").isin(days))


def _version_path(root: str, dataset: str, version: int) -> str:
    return os.path.join(zone_path(root, "index", dataset), f"v={version:06d}")


def _versions(spark: SparkSession, root: str, dataset: str, complete: bool = True) -> list[int]:
    names = fs.list_names(spark, zone_path(root, "index", dataset))
    found = sorted(int(name[2:]) for name in names if name.startswith("v="))
    return [v for v in found if not complete or fs.exists(spark, f"{_version_path(root, dataset, v)}/_SUCCESS")]


def index_versions(spark: SparkSession, root: str) -> list[int]:
    """Complete versions of the index state, whole or as changes, oldest first."""
    return sorted({*_versions(spark, root, "state"), *_versions(spark, root, "changes")})


def _next_version(spark: SparkSession, root: str) -> int:
    """A number that no version has, not even one whose write was stopped."""
    taken = _versions(spark, root, "state", complete=False) + _versions(spark, root, "changes", complete=False)
    return max(taken, default=0) + 1


def _last_whole(spark: SparkSession, root: str) -> tuple[str | None, list[str]]:
    """Folders of the last whole index state and of the changes written since."""
    whole = _versions(spark, root, "state")
    if not whole:
        return None, []
    newer = [v for v in _versions(spark, root, "changes") if v > whole[-1]]
    return _version_path(root, "state", whole[-1]), [_version_path(root, "changes", v) for v in newer]


def read_index_state(spark: SparkSession, root: str) -> DataFrame | None:
    """The latest complete index state, or None before the first load."""
    whole, newer = _last_whole(spark, root)
    if whole is None:
        return None
    state = spark.read.parquet(whole)
    if not newer:
        return state
    changes = spark.read.option("basePath", zone_path(root, "index", "changes")).parquet(*newer)
    values = [c for c in state.columns if c not in INDEX_KEY]
    latest = changes.groupBy(*INDEX_KEY).agg(F.max_by(F.struct(*values, "gone"), "v").alias("last"))
    stay = latest.where(~F.col("last.gone")).select(*INDEX_KEY, *[F.col(f"last.{c}").alias(c) for c in values])
    return state.join(latest, INDEX_KEY, "left_anti").select(*state.columns).unionByName(stay)


def write_index_state(spark: SparkSession, state: DataFrame, root: str) -> int:
    """Writes ``state`` as the next index version and returns its number."""
    version = _next_version(spark, root)
    state.write.mode("errorifexists").parquet(_version_path(root, "state", version))
    return version


def write_index_changes(spark: SparkSession, before: DataFrame, after: DataFrame, root: str) -> int:
    """Writes the next index version, in which the documents ``after`` replace those of ``before``.

    Both hold the documents of the same keys; all other keys keep theirs.
    """
    gone = before.join(after, INDEX_KEY, "left_anti").select(*after.columns, F.lit(True).alias("gone"))
    changes = after.withColumn("gone", F.lit(False)).unionByName(gone)
    version = _next_version(spark, root)
    changes.write.mode("errorifexists").parquet(_version_path(root, "changes", version))
    whole, newer = _last_whole(spark, root)
    if sum(fs.size(spark, path) for path in newer) > CHANGED_SHARE * fs.size(spark, whole):
        # The same version once more, as a whole.
        read_index_state(spark, root).write.mode("errorifexists").parquet(_version_path(root, "state", version))
    return version


def write_rejects(outcomes: DataFrame, root: str, covered: DataFrame | None = None) -> None:
    """Rejected documents with their reason, as JSON Lines per day, rewritten on each run."""
    rejects = outcomes.where(~F.col("ok")).select("index_name", "doc_id", "day", "doc", "status", "error")
    write_partitions(rejects, zone_path(root, "index", "rejects"), ["day"], "json", covered)


def read_refusals(spark: SparkSession, root: str) -> DataFrame:
    """The rejected documents that have a key, as replies of the search index."""
    rejects = spark.read.schema("index_name string, doc_id string, day string, status int, error string")
    refused = rejects.json(zone_path(root, "index", "rejects")).where(F.col("doc_id").isNotNull())
    return refused.withColumn("accepted", F.lit(False))


def write_load_counts(outcomes: DataFrame, root: str, covered: DataFrame | None = None) -> None:
    """Documents accepted and rejected by each day's load."""
    counts = outcomes.groupBy("day").agg(
        F.count_if("ok").alias("accepted"), F.count_if(~F.col("ok")).alias("rejected")
    )
    write_partitions(counts, zone_path(root, "runs", "load_counts"), ["day"], covered=covered)


def write_sync(outcomes: DataFrame, root: str) -> None:
    """The refused writes of the latest alignment of the search index, and counts by action."""
    refused = outcomes.where(~F.col("ok")).select("index_name", "doc_id", "day", "action", "doc", "status", "error")
    refused.write.mode("overwrite").option("ignoreNullFields", "false").json(zone_path(root, "index", "sync_rejects"))
    counts = outcomes.groupBy("action").agg(
        F.count_if("ok").alias("accepted"), F.count_if(~F.col("ok")).alias("rejected")
    )
    counts.write.mode("overwrite").parquet(zone_path(root, "runs", "sync_counts"))


def completed_days(spark: SparkSession, root: str) -> set[str]:
    """Days whose daily flow finished."""
    names = fs.list_names(spark, zone_path(root, "runs", "completed"))
    return {n[4:] for n in names if n.startswith("day=")}


def mark_completed(spark: SparkSession, root: str, day: str) -> None:
    """Records that the daily flow of ``day`` finished; days may be marked side by side."""
    fs.touch(spark, os.path.join(zone_path(root, "runs", "completed"), f"day={day}"))


def write_invalid_items(invalid: DataFrame, root: str, covered: DataFrame | None = None) -> None:
    """Quarantine of kept items lacking a required field: raw JSON and reason, per day."""
    cols = ["source", "list", "day", "run_id", "ranking", "item_id", "field", "item"]
    write_partitions(invalid.select(*cols), zone_path(root, "quarantine", "items"), ["day"], "json", covered)


def write_recovered(recovered: DataFrame, root: str, covered: DataFrame | None = None) -> None:
    """What is left of failed list-days, apart from the regular feeds."""
    write_partitions(recovered, zone_path(root, "formatted", "recovered"), FEED_PARTS, covered=covered)


def write_usage_counts(usage: DataFrame, root: str, covered: DataFrame | None = None) -> None:
    """Row count of every written usage list-day."""
    counts = usage.groupBy("list", "day").agg(F.count(F.lit(1)).alias("rows"))
    write_partitions(counts, zone_path(root, "usage", "combined_counts"), ["day"], covered=covered)


def write_quarantined_files(quarantined: DataFrame, root: str, covered: DataFrame | None = None) -> None:
    """Raw files that could not be parsed, with their path and reason."""
    write_partitions(quarantined, zone_path(root, "quarantine", "raw_files"), ["day"], "json", covered)
