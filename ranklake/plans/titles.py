"""Jobs that help to find titles: all their names, likely counterparts, and similar titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklake.operators import catalogue as cat
from ranklake.operators import names, similar
from ranklake.plans.analytics import clusters_of, title_clusters
from ranklake.plans.feeds import feed_rows
from ranklake.session import stash
from ranklake.sources.tables import read_catalogue, read_feed_pages


def title_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every name under which the feeds and the catalogue know a title, for searching by any of them.

    ``titles`` above 1 marks an alias that several titles share.
    """
    known = names.page_names(read_feed_pages(spark, data_dir)).unionByName(
        names.catalogue_names(read_catalogue(spark, data_dir))
    )
    return names.aliases(known, title_clusters(spark, data_dir))


def fuzzy_title_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likely counterparts of titles known in one feed only, by names that are spelled almost alike."""
    rows = feed_rows(spark, data_dir).where(F.col("id").isNotNull())
    rows = stash(rows.select("source", "id", "title").distinct(), "feed-titles")
    clusters = clusters_of(rows, read_catalogue(spark, data_dir))
    one_feed = clusters.groupBy("cluster_source", "cluster_id").agg(F.countDistinct("source").alias("n")).where("n = 1")
    lone = clusters.join(one_feed, ["cluster_source", "cluster_id"], "left_semi")
    return names.fuzzy_links(rows, lone)


def similar_titles(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` titles of the catalogue most similar to each one by genres, the popular ones first."""
    columns = ["kind", "genres", "popularity"]
    return similar.similar_titles(cat.latest(read_catalogue(spark, data_dir), columns, with_versions=False), k)
