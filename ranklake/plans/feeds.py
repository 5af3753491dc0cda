"""Feed jobs: landed pages to capped, ranked, normalised feeds, and their reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklake.operators.combine import combine_feeds
from ranklake.operators.feeds import FEED_COLUMNS, Feeds, item_id, source_pages
from ranklake.operators.pages import RUN_KEYS, counted_runs, with_items
from ranklake.plans.params import resolve_run_ts
from ranklake.session import stash
from ranklake.sources import lake
from ranklake.sources.tables import read_feed_pages


def feeds(
    spark: SparkSession, data_dir: str, source: str | None = None, day: str | None = None, stored: bool = False
) -> Feeds:
    """Feeds of the landed pages, optionally of one source or one day.

    ``stored`` materialises the read plan once, for jobs that use it more than once.
    """
    pages = read_feed_pages(spark, data_dir)
    if source is not None:
        pages = source_pages(pages, source)
    if day is not None:
        pages = pages.where(F.col("day") == F.lit(day))
    f = Feeds(pages)
    return f.materialize() if stored else f


def _ingest(spark: SparkSession, data_dir: str, source: str, root: str | None) -> DataFrame:
    rows = feeds(spark, data_dir, source).rows()
    if root is not None:
        rows = stash(rows, "feed-rows")
        landed = source_pages(read_feed_pages(spark, data_dir), source).select(*RUN_KEYS).distinct()
        lake.write_raw_feeds(rows, root, landed)
    return rows.select(*FEED_COLUMNS)


def ingest_rest_feed(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The capped (300), ranked, normalised REST feed of every list and day.

    With a lake ``root`` each landed list-day's raw snapshot is also replaced there.
    """
    return _ingest(spark, data_dir, "MAL", root)


def ingest_graphql_feed(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The capped (300), ranked, normalised GraphQL feed of every list and day.

    With a lake ``root`` each landed list-day's raw snapshot is also replaced there.
    """
    return _ingest(spark, data_dir, "ANI", root)


def feed_rows(spark: SparkSession, data_dir: str, stored: bool = False) -> DataFrame:
    """Rows of both feeds, with ``source`` (materialised once when ``stored``)."""
    return feeds(spark, data_dir, stored=stored).rows()


def feed_stop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where reading of each counted run stopped, and why."""
    report = feeds(spark, data_dir).reading.report
    return report.select(
        *RUN_KEYS,
        "run_id",
        "pages_used",
        "items_kept",
        "stop_page",
        "reason",
        F.col("page_failed").alias("failed"),
    )


def selected_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counted run of each feed, list and day, with how many runs were seen."""
    pages = read_feed_pages(spark, data_dir).select(*RUN_KEYS, "run_id", "run_started_at", "fetch_id")
    runs = counted_runs(pages)
    counted_fetches = (
        pages.join(runs.select(*RUN_KEYS, "run_id"), RUN_KEYS + ["run_id"], "left_semi")
        .groupBy(*RUN_KEYS)
        .agg(F.countDistinct("fetch_id").alias("pages"))
    )
    return runs.join(counted_fetches, RUN_KEYS).select(
        *RUN_KEYS, "n_runs", "run_id", "run_started_at", "pages"
    )


def feed_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per feed, list and day: the counted run, where reading stopped, failures and kept rows.

    This is the run record the daily flow writes beside each day's snapshots.
    """
    return feeds(spark, data_dir).status().select(
        *RUN_KEYS,
        "run_id",
        "pages_used",
        "items_seen",
        "items_kept",
        "stop_page",
        "reason",
        "page_failed",
        "item_failed",
        "failed",
        "eligible",
        "rows",
    )


def _quarantined(spark: SparkSession, data_dir: str, root: str | None) -> DataFrame:
    invalid = feeds(spark, data_dir).invalid_items()
    if root is not None:
        invalid = stash(invalid, "invalid-items")
        lake.write_invalid_items(invalid, root, read_feed_pages(spark, data_dir).select(*RUN_KEYS).distinct())
    return invalid


def invalid_items(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Kept feed items that lack a required field and so fail their list-day.

    With a lake ``root`` they are also written there with their raw JSON, in place of
    each landed list-day's earlier quarantine.
    """
    return _quarantined(spark, data_dir, root).drop("run_id", "item")


def feed_items_quarantine(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Kept feed items that fail validation, each with its raw JSON and run, for inspection and replay.

    With a lake ``root`` they are also written there, like those of ``invalid_items``.
    """
    return _quarantined(spark, data_dir, root).select(*RUN_KEYS, "ranking", "run_id", "field", "item")


def recover_failed_feeds(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """What is left of the list-days that a page fault or faulty items made fail, every item in its place.

    With a lake ``root`` each landed list-day's earlier recovery is also replaced there,
    apart from the regular snapshots.
    """
    recovered = feeds(spark, data_dir).recovered()
    if root is not None:
        recovered = stash(recovered, "recovered-items")
        lake.write_recovered(recovered, root, read_feed_pages(spark, data_dir).select(*RUN_KEYS).distinct())
    return recovered


def eligible_rows(spark: SparkSession, data_dir: str, last_day: str | None = None) -> DataFrame:
    """Rows of both feeds for list-days usable in both (up to ``last_day``), materialised once.

    Both sides of the combine read this table; storing it once in the
    session's shared checkpoint folder keeps the ingest from running twice
    and cuts the lineage.
    """
    pages = read_feed_pages(spark, data_dir)
    if last_day is not None:
        pages = pages.where(F.col("day") <= last_day)
    return stash(Feeds(pages).rows(eligible_only=True), "eligible-rows")


def combine_ratings(
    spark: SparkSession,
    data_dir: str,
    run_ts: str | None = None,
    last_day: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """The side-by-side usage table of every list and day (up to ``last_day``) with both feeds usable.

    With a lake ``root`` each landed list-day's usage snapshot and row count are also replaced there.
    """
    combined = combine_feeds(eligible_rows(spark, data_dir, last_day), resolve_run_ts(spark, run_ts))
    if root is not None:
        combined = stash(combined, "combined-rows")
        landed = read_feed_pages(spark, data_dir).select(*lake.USAGE_PARTS).distinct()
        landed = landed if last_day is None else landed.where(F.col("day") <= last_day)
        lake.write_usage(combined, root, landed)
        lake.write_usage_counts(combined, root, landed)
    return combined


def without_copies(pages: DataFrame) -> DataFrame:
    """Pages read from files, one row per ``fetch_id``, without moving their bodies.

    The few extra copies are found from ids and file positions alone, and then left out.
    """
    place = F.struct("_metadata.file_path", "_metadata.row_index").alias("place")
    places = pages.select("fetch_id", place)
    first = places.groupBy("fetch_id").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    repeated = first.select(F.col("fetch_id").alias("repeated_id"), "first")
    extra = places.join(repeated, F.col("fetch_id").eqNullSafe(F.col("repeated_id"))).where("place != first")
    return pages.select("*", place).join(stash(extra.select("place"), "page-copies"), "place", "left_anti").drop("place")


def page_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item of every usable landed page, all runs, no cap."""
    landed = read_feed_pages(spark, data_dir)
    pages = without_copies(landed)
    cores = spark.sparkContext.defaultParallelism
    if landed.rdd.getNumPartitions() < cores:
        pages = pages.repartition(cores)  # few files would leave most cores idle while bodies are parsed
    # An outer explode infers no filter on the items, which would parse every body a second time at the scan.
    exploded = with_items(pages).select(
        "fetch_id", "run_id", "source", "list", "day", "page", F.posexplode_outer("items").alias("pos", "item")
    ).where(F.col("pos").isNotNull())
    return exploded.select(
        "fetch_id",
        "run_id",
        "source",
        "list",
        "day",
        "page",
        F.col("pos").cast("int").alias("pos"),
        item_id(F.col("item")).alias("item_id"),
        F.to_json(F.col("item")).alias("item"),
    )
