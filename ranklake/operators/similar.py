"""The most similar titles by shared genres, without comparing title with title.

Similarity depends on two sets of genres only: shared genres over all genres
of either.  Titles are therefore held in short ranked lists, one per set of
genres asked for and number of genres, and each distinct set of genres looks up
the lists of its own subsets.  A title that shares exactly the genres S stands
in the list of S, or enough titles before it do that are at least as similar.
A hot genre costs each task one short list, however many titles carry it.

Subsets double with every genre.  Titles with more than ``SUBSET_GENRES`` of
them, which are rare, are met through their single genres instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ranklake.session import stash

SUBSET_GENRES = 8


def _subsets(genres: str) -> Column:
    """Every non-empty subset of a sorted array of genres."""
    picks = f"sequence(1L, shiftleft(1L, size({genres})) - 1)"
    return F.expr(f"transform({picks}, pick -> filter({genres}, (g, i) -> (shiftright(pick, i) & 1) = 1))")


def _best(rows: DataFrame, keys: list[str], order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows of every key; each task drops the rest before the shuffle."""
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", place).where(F.col("place") <= n).drop("place")


def similar_titles(current: DataFrame, k: int = 10, subset_genres: int = SUBSET_GENRES) -> DataFrame:
    """The ``k`` most similar titles of the same kind for every title, ranked from 1.

    ``current`` has one row per ``media_id`` with ``kind``, ``genres`` and ``popularity``.
    Equally similar titles are ordered by popularity, then by ``media_id``.  A title
    without genres, or without a kind, neither has nor is a similar title.
    """
    genres = F.array_sort(F.array_distinct(F.array_compact("genres")))
    titles = current.select("media_id", "kind", "popularity", genres.alias("genres")).where("size(genres) > 0")
    titles = stash(titles, "title-genres")
    popular = [F.desc("popularity"), F.asc("media_id")]
    # One more than asked for, as a title meets itself.
    n = k + 1
    liked = _best(titles, ["kind", "genres"], popular, n).select(
        "kind", F.col("genres").alias("other_genres"), "popularity", F.col("media_id").alias("similar_id")
    )
    liked = stash(liked, "liked-titles")
    sets = titles.select("kind", "genres").distinct()
    few, other_few = F.size("genres") <= subset_genres, F.size("other_genres") <= subset_genres

    by_subset = liked.where(other_few).withColumn("shared", F.explode(_subsets("other_genres")))
    by_subset = by_subset.withColumn("n_genres", F.size("other_genres"))
    lists = _best(by_subset, ["kind", "shared", "n_genres"], [F.desc("popularity"), F.asc("similar_id")], n)
    asked = sets.where(few).withColumn("shared", F.explode(_subsets("genres")))
    met = asked.join(lists, ["kind", "shared"]).drop("n_genres")

    def by_genre(left: DataFrame, right: DataFrame) -> DataFrame:
        one = left.withColumn("genre", F.explode("genres"))
        other = right.withColumn("genre", F.explode("other_genres"))
        pairs = one.join(other, ["kind", "genre"]).withColumn("shared", F.array_intersect("genres", "other_genres"))
        return pairs.where(F.col("genre") == F.col("shared")[0]).drop("genre")

    met = met.unionByName(by_genre(sets.where(~few), liked))
    met = met.unionByName(by_genre(sets.where(few), liked.where(~other_few)))
    # A title is in the lists of several subsets; the one of all shared genres counts.
    met = met.where(F.size("shared") == F.size(F.array_intersect("genres", "other_genres")))
    similarity = F.size("shared") / F.size(F.array_union("genres", "other_genres"))
    met = met.select("kind", "genres", "similar_id", "popularity", similarity.alias("similarity"))
    order = [F.desc("similarity"), F.desc("popularity"), F.asc("similar_id")]
    sortable = F.struct(
        (-F.col("similarity")).alias("minus_similarity"), (-F.col("popularity")).alias("minus_popularity"), "similar_id"
    )
    nearest = _best(met, ["kind", "genres"], order, n).groupBy("kind", "genres").agg(
        F.sort_array(F.collect_list(sortable)).alias("nearest")
    )
    others = F.slice(F.filter("nearest", lambda t: t["similar_id"] != F.col("media_id")), 1, k)
    found = titles.join(nearest, ["kind", "genres"]).select("media_id", F.posexplode(others).alias("pos", "other"))
    return found.select(
        "media_id",
        (F.col("pos") + 1).cast("long").alias("rank"),
        F.col("other.similar_id").alias("similar_id"),
        (-F.col("other.minus_similarity")).alias("similarity"),
    )
