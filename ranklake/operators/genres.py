"""Genre statistics over feed rows.

Each row counts once per distinct genre name it carries; names compare
exactly (case and blanks matter).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAY_KEYS = ["source", "list", "day"]


def distinct_genres(genres: Column) -> Column:
    """Distinct genre names of a row, sorted in binary order; empty for null."""
    return F.array_sort(F.array_distinct(F.coalesce(genres, F.array().cast("array<string>"))))


def genre_share(rows: DataFrame) -> DataFrame:
    """Rows carrying each genre per feed, list and day, and their share of the list-day's rows."""
    items = rows.groupBy(*DAY_KEYS).agg(F.count(F.lit(1)).alias("items"))
    per_genre = (
        rows.select(*DAY_KEYS, F.explode(distinct_genres(F.col("genres"))).alias("genre"))
        .groupBy(*DAY_KEYS, "genre")
        .agg(F.count(F.lit(1)).alias("titles"))
    )
    return per_genre.join(items, DAY_KEYS).withColumn("share", F.col("titles") / F.col("items"))


def genre_pairs(rows: DataFrame) -> DataFrame:
    """Rows holding both genres of each pair ``genre_a < genre_b``, per feed.

    Pairs are formed inside one row's own genre array (a handful of names),
    never across rows.
    """
    g = distinct_genres(F.col("genres"))
    pairs = F.flatten(
        F.transform(
            g,
            lambda a, i: F.transform(
                F.slice(g, i + 2, F.greatest(F.size(g) - i - 1, F.lit(0))),
                lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b")),
            ),
        )
    )
    exploded = rows.select("source", F.explode(pairs).alias("p"))
    return exploded.groupBy("source", F.col("p.genre_a").alias("genre_a"), F.col("p.genre_b").alias("genre_b")).agg(
        F.count(F.lit(1)).alias("items")
    )


def genre_counts(rows: DataFrame) -> DataFrame:
    """Rows carrying each genre, per feed."""
    return (
        rows.select("source", F.explode(distinct_genres(F.col("genres"))).alias("genre"))
        .groupBy("source", "genre")
        .agg(F.count(F.lit(1)).alias("items"))
    )


def genre_vocab_diff(rows: DataFrame) -> DataFrame:
    """Genre names used by exactly one feed, with that feed's row count."""
    counts = genre_counts(rows)
    return (
        counts.groupBy("genre")
        .agg(F.count(F.lit(1)).alias("_sources"), F.first("source").alias("source"), F.first("items").alias("items"))
        .where(F.col("_sources") == 1)
        .select("source", "genre", "items")
    )


def median_score_by_genre(rows: DataFrame) -> DataFrame:
    """Exact median score per feed and genre; nulls ignored.

    ``percentile`` keeps a count per distinct value, so a large genre costs
    memory in its number of distinct scores, not its rows.
    """
    scored = rows.where(F.col("averageScore").isNotNull()).select(
        "source", "averageScore", F.explode(distinct_genres(F.col("genres"))).alias("genre")
    )
    return scored.groupBy("source", "genre").agg(
        F.count(F.lit(1)).alias("n"), F.percentile(F.col("averageScore"), F.lit(0.5)).alias("median")
    )


def top_genres(rows: DataFrame, threshold: float = 0.10) -> DataFrame:
    """Genres whose share of a feed's rows is at least ``threshold``, with that share."""
    totals = rows.groupBy("source").agg(F.count(F.lit(1)).alias("_total"))
    shares = genre_counts(rows).join(totals, "source").withColumn("share", F.col("items") / F.col("_total"))
    return shares.where(F.col("share") >= threshold).select("source", "genre", "share")
