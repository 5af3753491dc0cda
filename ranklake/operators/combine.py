"""Side-by-side usage table of the two feeds.

Each side keeps ``id`` and lifts ``title.english``, ``averageScore``,
``ranking`` and ``genres`` under its source suffix; the sides are full outer
joined on ``(list, day, id)``.  Afterwards null titles become ``''``, null or
NaN scores and null ranks ``-1``, and null genre arrays ``[]``.  Only
``ranking_* = -1`` proves that a title is absent from a feed, since ranks
start at 1.  Equal ids are joined even when the titles differ; repeated ids
multiply and null ids never match.

The join keys include the list-day, so one list-day's rows (at most ``cap``
per side) never concentrate more than their own product in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranklake.functions.time import load_timestamp

SIDES = ("MAL", "ANI")
JOIN_KEYS = ["list", "day"]

TITLE_FILL = ""
NUMBER_FILL = -1


def project_suffix(feed: DataFrame, suffix: str, keys: list[str] | None = None, key: str = "id") -> DataFrame:
    """``keys``, ``id`` and the four value columns renamed with ``_<suffix>``."""
    keys = JOIN_KEYS if keys is None else keys
    return feed.select(
        *keys,
        F.col(key).alias("id"),
        F.col("title.english").alias(f"english_title_{suffix}"),
        F.col("averageScore").alias(f"averageScore_{suffix}"),
        F.col("ranking").alias(f"ranking_{suffix}"),
        F.col("genres").alias(f"genres_{suffix}"),
    )


def fill_sentinels(df: DataFrame, suffixes=SIDES) -> DataFrame:
    """Null titles to ``''``, null or NaN scores and null ranks to ``-1``, null genres to ``[]``."""
    replaced: dict[str, Column] = {}
    for s in suffixes:
        score = F.col(f"averageScore_{s}")
        replaced[f"english_title_{s}"] = F.coalesce(F.col(f"english_title_{s}"), F.lit(TITLE_FILL))
        replaced[f"averageScore_{s}"] = F.when(score.isNull() | F.isnan(score), F.lit(float(NUMBER_FILL))).otherwise(
            score
        )
        replaced[f"ranking_{s}"] = F.coalesce(F.col(f"ranking_{s}"), F.lit(NUMBER_FILL).cast("long"))
        replaced[f"genres_{s}"] = F.coalesce(F.col(f"genres_{s}"), F.array().cast("array<string>"))
    return df.withColumns(replaced)


def full_outer_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Full outer equi-join on ``keys`` with one merged copy of each key column."""
    return left.join(right, keys, "full_outer")


def combine(
    rest: DataFrame,
    graphql: DataFrame,
    run_ts: str | None,
    keys: list[str] | None = None,
) -> DataFrame:
    """The usage table of two canonical feeds that share the ``keys`` columns."""
    keys = JOIN_KEYS if keys is None else keys
    joined = full_outer_join(project_suffix(rest, "MAL", keys), project_suffix(graphql, "ANI", keys), keys + ["id"])
    filled = fill_sentinels(joined)
    ordered = keys + ["id"] + [
        f"{c}_{s}" for s in SIDES for c in ("english_title", "averageScore", "ranking", "genres")
    ]
    return filled.select(*ordered, load_timestamp(run_ts).alias("timestamp"))


def combine_feeds(rows: DataFrame, run_ts: str | None) -> DataFrame:
    """Combined rows from feed rows already restricted to eligible list-days."""
    rest = rows.where(F.col("source") == "MAL")
    graphql = rows.where(F.col("source") == "ANI")
    return combine(rest, graphql, run_ts)
