"""Genre, title and score reports over the kept feed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ranklake.functions.text import blank_anomaly
from ranklake.operators import genres as g
from ranklake.plans.feeds import feed_rows

DAY_KEYS = ["source", "list", "day"]


def genre_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many kept titles of each feed, list and day carry each genre, and their share."""
    return g.genre_share(feed_rows(spark, data_dir, stored=True)).select(*DAY_KEYS, "genre", "titles", "items", "share")


def genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often two genres occur together on kept titles, per feed."""
    return g.genre_pairs(feed_rows(spark, data_dir))


def genre_vocab_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre names used by one feed but never by the other."""
    return g.genre_vocab_diff(feed_rows(spark, data_dir))


def median_score_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median score of kept titles per feed and genre."""
    return g.median_score_by_genre(feed_rows(spark, data_dir))


def english_title_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of kept titles with an English title, per feed and day."""
    rows = feed_rows(spark, data_dir)
    agg = rows.groupBy("source", "day").agg(
        F.count(F.lit(1)).alias("items"), F.count_if(F.col("title.english").isNotNull()).alias("with_english")
    )
    return agg.withColumn("share", F.col("with_english") / F.col("items"))


def title_text_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept titles that are empty or have leading, trailing or doubled blanks, per field."""
    rows = feed_rows(spark, data_dir)
    fields = F.array(
        *[F.struct(F.lit(n).alias("field"), F.col(f"title.{n}").alias("value")) for n in ("romaji", "english", "native")]
    )
    exploded = rows.select(*DAY_KEYS, "ranking", "id", F.explode(fields).alias("f"))
    return exploded.where(blank_anomaly(F.col("f.value"))).select(
        *DAY_KEYS, "ranking", F.col("f.field").alias("field"), "id", F.col("f.value").alias("value")
    )


def rank_score_inversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacent ranks where the higher-ranked title has the strictly lower score."""
    rows = feed_rows(spark, data_dir)
    w = Window.partitionBy(*DAY_KEYS).orderBy("ranking")
    nxt = rows.select(
        *DAY_KEYS,
        "ranking",
        "id",
        "averageScore",
        F.lead("ranking").over(w).alias("_next_rank"),
        F.lead("id").over(w).alias("next_id"),
        F.lead("averageScore").over(w).alias("next_score"),
    )
    inverted = (
        (F.col("_next_rank") == F.col("ranking") + 1)
        & F.col("averageScore").isNotNull()
        & F.col("next_score").isNotNull()
        & (F.col("averageScore") < F.col("next_score"))
    )
    return nxt.where(inverted).select(*DAY_KEYS, "ranking", "id", "averageScore", "next_id", "next_score")


def approx_distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct ids per feed and day over all lists (HyperLogLog++, 1% error)."""
    rows = feed_rows(spark, data_dir)
    return rows.groupBy("source", "day").agg(
        F.approx_count_distinct("id", rsd=0.01).cast("double").alias("distinct_ids")
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median and 90th percentile score per feed, list and day."""
    rows = feed_rows(spark, data_dir).where(F.col("averageScore").isNotNull())
    q = F.percentile_approx("averageScore", [0.5, 0.9], 10000)
    return rows.groupBy(*DAY_KEYS).agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        *DAY_KEYS, "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def approx_top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genres carrying a large share (at least 10%) of each feed's kept titles."""
    return g.top_genres(feed_rows(spark, data_dir, stored=True), threshold=0.10)
