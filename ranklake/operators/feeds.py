"""Normalised feeds: kept items mapped to the canonical record, validated.

The REST feed (``MAL``) and the GraphQL feed (``ANI``) share one reading
pipeline (``PageReading``); only the item mapping and the required fields
differ.  A list-day fails, and yields no rows, when one of its kept items
lacks a required field, or (GraphQL only) when a page within the read range
is unanswered or malformed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ranklake.functions.arrays import array_pluck, first_match
from ranklake.functions.json import (
    field,
    field_number,
    sql_absent,
    sql_field,
    sql_missing,
    sql_number,
)
from ranklake.session import stash
from ranklake.operators.pages import DEFAULT_CAP, REPORT_COLUMNS, RUN_KEYS, PageReading

FEED_COLUMNS = ["list", "day", "id", "title", "averageScore", "genres", "ranking"]

# Required fields, in the order in which a failing item is reported.
REQUIRED = {
    "MAL": ["mal_id", "title", "titles", "genres"],
    "ANI": ["id", "title", "genres"],
}

# Score field of each feed's item.
SCORE_FIELD = {"MAL": "score", "ANI": "averageScore"}


def _is_rest() -> Column:
    return F.col("source") == F.lit("MAL")


def item_id(item: Column) -> Column:
    """Feed-native id of an item of either feed."""
    return F.when(_is_rest(), field(item, "$.mal_id", "bigint")).otherwise(field(item, "$.id", "bigint"))


def normalize_rest(item: Column) -> list[Column]:
    """Canonical columns of a REST item (first ``English``/``Japanese`` titles win)."""
    titles = field(item, "$.titles", "array<struct<type:string,title:string>>")
    title = F.struct(
        field(item, "$.title", "string").alias("romaji"),
        first_match(titles, "type", "English", "title").alias("english"),
        first_match(titles, "type", "Japanese", "title").alias("native"),
    )
    genres = array_pluck(field(item, "$.genres", "array<struct<name:string>>"), "name")
    return [
        field(item, "$.mal_id", "bigint").alias("id"),
        title.alias("title"),
        field_number(item, "$.score").alias("averageScore"),
        genres.alias("genres"),
    ]


def normalize_graphql(item: Column) -> list[Column]:
    """Canonical columns of a GraphQL item (fields copied as given)."""
    return [
        field(item, "$.id", "bigint").alias("id"),
        field(item, "$.title", "struct<romaji:string,english:string,native:string>").alias("title"),
        field_number(item, "$.averageScore").alias("averageScore"),
        field(item, "$.genres", "array<string>").alias("genres"),
    ]


def normalize_sql(item: str = "item") -> dict[str, str]:
    """SQL text of the canonical columns of an item of either feed, chosen by ``source``.

    The mapping of ``normalize_rest`` and ``normalize_graphql``, written as
    SQL so that it is parsed in the JVM in one call per column.
    """
    titles = sql_field(item, "$.titles", "array<struct<type:string,title:string>>")
    rest_title = (
        f"named_struct('romaji', {sql_field(item, '$.title', 'string')}, "
        f"'english', get(filter({titles}, t -> t.type = 'English'), 0).title, "
        f"'native', get(filter({titles}, t -> t.type = 'Japanese'), 0).title)"
    )
    graphql_title = sql_field(item, "$.title", "struct<romaji:string,english:string,native:string>")
    rest_genres = f"transform({sql_field(item, '$.genres', 'array<struct<name:string>>')}, g -> g.name)"
    both = {
        "id": (sql_field(item, "$.mal_id", "bigint"), sql_field(item, "$.id", "bigint")),
        "title": (rest_title, graphql_title),
        "averageScore": (sql_number(item, "$.score"), sql_number(item, "$.averageScore")),
        "genres": (rest_genres, sql_field(item, "$.genres", "array<string>")),
    }
    return {name: f"CASE WHEN source = 'MAL' THEN {r} ELSE {g} END" for name, (r, g) in both.items()}


def first_invalid_field_sql(item: str = "item") -> str:
    """SQL text naming the first required field an item lacks, or null when valid.

    REST: ``mal_id``, ``title``, ``titles``, ``genres`` fail when absent or
    null.  GraphQL: ``id`` and ``title`` fail when absent or null, ``genres``
    only when absent.
    """
    rest = " ".join(f"WHEN {sql_missing(item, '$.' + n)} THEN '{n}'" for n in REQUIRED["MAL"])
    graphql = (
        f"WHEN {sql_missing(item, '$.id')} THEN 'id' WHEN {sql_missing(item, '$.title')} THEN 'title' "
        f"WHEN {sql_absent(item, '$.genres')} THEN 'genres'"
    )
    return f"CASE WHEN source = 'MAL' THEN (CASE {rest} END) ELSE (CASE {graphql} END) END"


class Feeds:
    """Capped, ranked, normalised feeds of landed pages, with per-list-day status.

    ``pages`` may hold one or both sources; filters on ``source`` or ``day``
    applied before construction reach the Parquet scan.  Run failure and
    list-day eligibility are window flags on the read plan, so every output
    derives from one partitioning of the counted pages.
    """

    def __init__(self, pages: DataFrame, cap: int | None = DEFAULT_CAP):
        self.reading = PageReading(pages, cap)
        plan = self.reading.plan
        invalid_here = F.expr(f"CASE WHEN read THEN exists(kept, item -> ({first_invalid_field_sql()}) IS NOT NULL) END")
        run = Window.partitionBy("list", "day", "source", "run_id")
        list_day = Window.partitionBy("list", "day")
        item_failed = F.coalesce(F.max(invalid_here).over(run), F.lit(False))
        failed = F.col("page_failed") | F.col("item_failed")
        self.plan = plan.withColumns({"item_failed": item_failed}).withColumns(
            {
                "failed": failed,
                "eligible": F.max((F.col("source") == "MAL") & ~failed).over(list_day)
                & F.max((F.col("source") == "ANI") & ~failed).over(list_day),
            }
        )

    def materialize(self) -> "Feeds":
        """Writes the read plan once (reliable checkpoint) for jobs that read it several times.

        Rows, status and invalid items then all read the stored plan instead
        of each parsing the bodies again.
        """
        self.plan = stash(self.plan.drop("items", "ends", "end_reason", "end_page"), "read-plan")
        return self

    def _kept(self) -> DataFrame:
        exploded = self.plan.where(F.col("read")).select(
            *RUN_KEYS,
            "run_id",
            "page",
            "offset",
            "failed",
            "eligible",
            F.posexplode("kept").alias("pos", "item"),
        )
        return exploded.withColumn("ranking", (F.col("offset") + F.col("pos") + 1).cast("long")).drop("offset")

    @property
    def kept(self) -> DataFrame:
        """Kept items before validation, with ``invalid_field``, ``failed`` and ``eligible``."""
        return self._kept().withColumn("invalid_field", F.expr(first_invalid_field_sql()))

    def invalid_items(self) -> DataFrame:
        """Kept items that lack a required field, with their raw JSON text."""
        bad = self.kept.where(F.col("invalid_field").isNotNull())
        return bad.select(
            *RUN_KEYS,
            "run_id",
            "ranking",
            F.when(F.col("invalid_field").isin("mal_id", "id"), F.lit(None).cast("bigint"))
            .otherwise(item_id(F.col("item")))
            .alias("item_id"),
            F.col("invalid_field").alias("field"),
            F.to_json(F.col("item")).alias("item"),
        )

    def status(self) -> DataFrame:
        """One row per ``(source, list, day)`` with a counted run.

        The stop report plus ``item_failed``, ``failed``, ``eligible`` (both
        feeds of the list-day usable) and ``rows`` (kept items of a
        non-failed list-day).
        """
        first = self.plan.where(F.col("page_no") == 1)
        return first.select(
            *RUN_KEYS,
            *REPORT_COLUMNS,
            "item_failed",
            "failed",
            "eligible",
            F.when(F.col("failed"), F.lit(0)).otherwise(F.col("items_kept")).cast("long").alias("rows"),
        )

    def recovered(self) -> DataFrame:
        """Kept items of failed list-days, normalised as far as they go, with ``fault``, the field that an item lacks."""
        mapped = normalize_sql()
        no_title = "named_struct('romaji', string(null), 'english', string(null), 'native', string(null))"
        mapped["title"] = f"coalesce({mapped['title']}, {no_title})"
        failed = self.kept.where(F.col("failed"))
        columns = [F.expr(mapped[name]).alias(name) for name in ("id", "title", "averageScore", "genres")]
        return failed.select(*RUN_KEYS, "ranking", *columns, F.col("invalid_field").alias("fault"))

    def rows(self, with_source: bool = True, eligible_only: bool = False) -> DataFrame:
        """Normalised rows of non-failed list-days (of list-days usable in both feeds, if asked)."""
        good = self._kept().where(~F.col("failed"))
        if eligible_only:
            good = good.where(F.col("eligible"))
        cols = (["source"] if with_source else []) + ["list", "day"]
        mapped = [F.expr(e).alias(n) for n, e in normalize_sql().items()]
        return good.select(*cols, *mapped, "ranking")


def source_pages(pages: DataFrame, source: str) -> DataFrame:
    """Landed pages of one feed."""
    return pages.where(F.col("source") == F.lit(source))
