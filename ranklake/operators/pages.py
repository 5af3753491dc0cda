"""Landed pages: copies, counted runs, page outcomes and where reading stops.

A crawl (``run_id``) requests the pages of one ranked list for one day.  The
run that counts for a ``(source, list, day)`` is the one that started last
(ties: larger ``run_id``).  Its pages are read from page 1 up; reading ends
once ``cap`` items are held, or before the first page that is missing or
unusable.

Plan shape.  Counted runs are picked with a partial aggregate over a few
small columns and applied as a semi-join, so other crawls (a hot list may be
crawled many times a day) never reach a shuffle.  The counted pages are then
hash-partitioned once by ``(list, day)``: removing copies, the per-run read
window, run-level flags and the list-day eligibility of both feeds all
cluster on supersets of those keys and reuse that one exchange.  A list-day
holds at most a few counted pages per feed, so no task receives more than
its own list-day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ranklake.functions.json import items_array, parse_body

RUN_KEYS = ["source", "list", "day"]
DEFAULT_CAP = 300

# Page size of each feed.
PAGE_SIZE = {"MAL": 25, "ANI": 100}


def dedup_pages(pages: DataFrame) -> DataFrame:
    """One row per ``fetch_id``; repeated rows of a fetch are exact copies."""
    return pages.dropDuplicates(["fetch_id"])


def page_state(status: Column, parsed: Column, items: Column) -> Column:
    """Outcome of one page: ``ok`` or the first matching fault reason."""
    return (
        F.when(status.isNull() | (status != F.lit(200)), F.lit("status"))
        .when(parsed.isNull(), F.lit("not_json"))
        .when(items.isNull(), F.lit("no_array"))
        .when(F.size(items) == F.lit(0), F.lit("empty"))
        .otherwise(F.lit("ok"))
    )


def with_items(pages: DataFrame) -> DataFrame:
    """Adds the parsed item array (``items``), its length and the page outcome.

    Only answered pages (status 200) are parsed; ``body`` is dropped.
    """
    parsed = F.when(F.col("status") == F.lit(200), parse_body(F.col("body")))
    with_array = pages.withColumn("_v", parsed).withColumn("items", items_array(F.col("_v"), F.col("source")))
    return with_array.withColumns(
        {
            "state": page_state(F.col("status"), F.col("_v"), F.col("items")),
            "n_items": F.coalesce(F.size(F.col("items")), F.lit(0)).cast("long"),
        }
    ).drop("_v", "body")


def counted_runs(pages: DataFrame) -> DataFrame:
    """The counted run of every ``(source, list, day)``, with the number of runs seen."""
    latest = F.max(F.struct("run_started_at", "run_id"))
    return pages.groupBy(*RUN_KEYS).agg(
        latest["run_id"].alias("run_id"),
        latest["run_started_at"].alias("run_started_at"),
        F.countDistinct("run_id").alias("n_runs"),
    )


def counted_run_ids(pages: DataFrame) -> DataFrame:
    """``(source, list, day, run_id)`` of every counted run (a partial aggregate)."""
    latest = F.max(F.struct("run_started_at", "run_id"))
    return pages.groupBy(*RUN_KEYS).agg(latest["run_id"].alias("run_id"))


def counted_pages(pages: DataFrame) -> DataFrame:
    """Rows of counted runs, one per fetch, hash-partitioned by ``(list, day)``.

    The partition count is the session's shuffle partition count, fixed so
    that adaptive execution does not merge the partitions: parsing bodies
    is CPU-bound, and a few megabytes per task already keep every core busy.
    """
    runs = counted_run_ids(pages.select(*RUN_KEYS, "run_id", "run_started_at"))
    n = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = pages.join(runs, RUN_KEYS + ["run_id"], "left_semi").repartition(n, "list", "day")
    return counted.dropDuplicates(["list", "day", "source", "run_id", "fetch_id"])


def _run_window() -> Window:
    return Window.partitionBy("list", "day", "source", "run_id")


def read_plan(pages: DataFrame, cap: int | None = DEFAULT_CAP) -> DataFrame:
    """Marks which pages of each counted run are read, with run-level results.

    ``pages`` holds one row per page of a counted run with ``state``,
    ``n_items`` and ``items``.  Adds per page: ``offset`` (items held before
    it), ``ends`` (reading ends at this row), ``read`` and ``kept`` (its
    items within the cap); per run: ``pages_used``, ``items_seen``,
    ``items_kept``, ``reason``, ``stop_page``, ``stop_status`` and
    ``page_failed``.  ``cap=None`` reads without an item cap.
    """
    run = _run_window()
    by_page = run.orderBy("page", "fetch_id")
    before = by_page.rowsBetween(Window.unboundedPreceding, -1)
    upto = by_page.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ok_items = F.when(F.col("state") == "ok", F.col("n_items"))
    plan = pages.where(F.col("page") >= 1).withColumns(
        {
            "page_no": F.row_number().over(by_page),
            "offset": F.coalesce(F.sum(ok_items).over(before), F.lit(0)).cast("long"),
        }
    )
    capped = (F.col("offset") >= F.lit(cap)) if cap is not None else F.lit(False)
    gap = F.col("page") != F.col("page_no")
    ends = capped | gap | (F.col("state") != F.lit("ok"))
    plan = plan.withColumns(
        {
            "ends": ends,
            "end_reason": F.when(capped, F.lit("cap")).when(gap, F.lit("missing")).when(ends, F.col("state")),
            "end_page": F.when(capped, F.lit(None).cast("int"))
            .when(gap, F.col("page_no").cast("int"))
            .when(ends, F.col("page")),
        }
    ).withColumn("read", F.sum(F.col("ends").cast("int")).over(upto) == 0)
    keep = F.col("n_items") if cap is None else F.least(F.col("n_items"), F.lit(cap) - F.col("offset"))
    first_end = F.min_by(F.struct("end_reason", "end_page", "status"), F.when(F.col("ends"), F.col("page")))
    plan = plan.withColumns(
        {
            "kept": F.when(F.col("read"), F.slice(F.col("items"), 1, F.greatest(keep, F.lit(0)).cast("int"))),
            "pages_used": F.sum(F.col("read").cast("long")).over(run),
            "items_seen": F.coalesce(F.sum(F.when(F.col("read"), F.col("n_items"))).over(run), F.lit(0)).cast("long"),
            "_end": first_end.over(run),
        }
    )
    reached = (F.col("items_seen") >= F.lit(cap)) if cap is not None else F.lit(False)
    has_end = F.col("_end.end_reason").isNotNull()
    reason = F.when(reached, F.lit("cap")).when(has_end, F.col("_end.end_reason")).otherwise(F.lit("missing"))
    stop_status = F.when(has_end & ~reached, F.col("_end.status"))
    page_failed = (F.col("source") == F.lit("ANI")) & (
        ((reason == "status") & stop_status.isNull()) | reason.isin("not_json", "no_array")
    )
    kept_total = F.least(F.col("items_seen"), F.lit(cap)) if cap is not None else F.col("items_seen")
    return plan.withColumns(
        {
            "items_kept": kept_total.cast("long"),
            "reason": reason,
            "stop_page": F.when(reached, F.lit(None).cast("int"))
            .when(has_end, F.col("_end.end_page"))
            .otherwise((F.col("pages_used") + 1).cast("int")),
            "stop_status": stop_status,
            "page_failed": page_failed,
        }
    ).drop("_end")


REPORT_COLUMNS = [
    "run_id",
    "pages_used",
    "items_seen",
    "items_kept",
    "stop_page",
    "reason",
    "stop_status",
    "page_failed",
]


class PageReading:
    """Reading of the counted runs of a set of landed pages (one or both feeds).

    ``plan`` is the per-page read plan; ``report`` has one row per counted run.
    """

    def __init__(self, pages: DataFrame, cap: int | None = DEFAULT_CAP):
        self.cap = cap
        self.plan = read_plan(with_items(counted_pages(pages)), cap)

    @property
    def report(self) -> DataFrame:
        """One row per ``(source, list, day)``: where and why reading of its counted run stopped."""
        return self.plan.where(F.col("page_no") == 1).select(*RUN_KEYS, *REPORT_COLUMNS)
