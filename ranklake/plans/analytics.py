"""Cross-feed analytics: title clusters, consensus ranks and score mapping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ranklake.operators.graph import connected_components
from ranklake.plans.feeds import combine_ratings, feed_rows
from ranklake.session import stash
from ranklake.sources.tables import read_catalogue

# Reciprocal rank fusion constant: a title's consensus score is the sum over
# feeds of 1 / (RRF_K + rank).
RRF_K = 60


def _real(source: Column, id_col: Column) -> Column:
    return F.struct(F.lit(0).alias("kind"), source.alias("source"), id_col.alias("id"), F.lit("").alias("text"))


def title_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups ids of both feeds that name the same title.

    Links: an exact romaji title shared by a REST and a GraphQL id, and a
    catalogue row mapping a GraphQL id to a REST id.  A title shared by many
    ids becomes one hub node joined to each of them, so links grow with ids,
    not with pairs; hubs count only when both feeds use the title.
    """
    return clusters_of(feed_rows(spark, data_dir).where(F.col("id").isNotNull()), read_catalogue(spark, data_dir))


def clusters_of(rows: DataFrame, catalogue: DataFrame) -> DataFrame:
    """``title_clusters`` of feed rows with ids."""
    names = stash(rows.select("source", "id", F.col("title.romaji").alias("romaji")).distinct(), "title-names")
    nodes = names.select("source", "id").distinct()
    titled = names.where(F.col("romaji").isNotNull())
    shared = (
        titled.groupBy("romaji")
        .agg(F.count_if(F.col("source") == "MAL").alias("_m"), F.count_if(F.col("source") == "ANI").alias("_a"))
        .where((F.col("_m") > 0) & (F.col("_a") > 0))
        .select("romaji")
    )
    hub = F.struct(F.lit(1).alias("kind"), F.lit("").alias("source"), F.lit(0).cast("bigint").alias("id"), F.col("romaji").alias("text"))
    title_edges = titled.join(shared, "romaji").select(_real(F.col("source"), F.col("id")).alias("src"), hub.alias("dst"))
    cat = catalogue.where(F.col("id_mal").isNotNull()).select(
        F.col("media_id").alias("ani"), F.col("id_mal").alias("mal")
    ).distinct()
    ani_nodes = nodes.where(F.col("source") == "ANI").select(F.col("id").alias("ani"))
    mal_nodes = nodes.where(F.col("source") == "MAL").select(F.col("id").alias("mal"))
    cat_edges = cat.join(ani_nodes, "ani", "left_semi").join(mal_nodes, "mal", "left_semi").select(
        _real(F.lit("ANI"), F.col("ani")).alias("src"), _real(F.lit("MAL"), F.col("mal")).alias("dst")
    )
    hubs = title_edges.select(F.col("dst").alias("node")).distinct()
    graph_nodes = nodes.select(_real(F.col("source"), F.col("id")).alias("node")).unionByName(hubs)
    labels = connected_components(graph_nodes, title_edges.unionByName(cat_edges))
    real = labels.where(F.col("node.kind") == 0)
    sizes = real.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return real.join(sizes, "label").select(
        F.col("node.source").alias("source"),
        F.col("node.id").alias("id"),
        F.col("label.source").alias("cluster_source"),
        F.col("label.id").alias("cluster_id"),
        "size",
    )


def title_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per title of both feeds: its ids, names, latest scores, and first and last day.

    Each name and score is the first known one of the title's rows, newest day first,
    then by source, list and ranking.
    """
    rows = feed_rows(spark, data_dir).where(F.col("id").isNotNull())
    rows = stash(rows.select("source", "id", "day", "list", "ranking", "title", "averageScore"), "title-rows")
    clusters = clusters_of(rows, read_catalogue(spark, data_dir)).drop("size")
    order = F.struct(-F.unix_date(F.to_date("day", "yyyyMMdd")), "source", "list", "ranking")

    def first_known(value: Column) -> Column:
        return F.min_by(value, F.when(value.isNotNull(), order))

    def ids(source: str) -> Column:
        return F.sort_array(F.collect_set(F.when(F.col("source") == source, F.col("id"))))

    def score(source: str) -> Column:
        return first_known(F.when(F.col("source") == source, F.col("averageScore")))

    return rows.join(clusters, ["source", "id"]).groupBy("cluster_source", "cluster_id").agg(
        ids("MAL").alias("mal_ids"),
        ids("ANI").alias("ani_ids"),
        *[first_known(F.col(f"title.{name}")).alias(name) for name in ("romaji", "english", "native")],
        score("MAL").alias("score_MAL"),
        score("ANI").alias("score_ANI"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )


def consensus_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """One consensus ranking per list-day, fusing both feeds' ranks.

    Each id's score is the sum over the feeds that list it of
    ``1 / (60 + rank)`` (reciprocal rank fusion); ties go to the better
    single rank, then the smaller id.  Ranks are the id's best in each feed.
    """
    c = combine_ratings(spark, data_dir).where(F.col("id").isNotNull())
    best = c.groupBy("list", "day", "id").agg(
        F.min(F.when(F.col("ranking_MAL") != -1, F.col("ranking_MAL"))).alias("ranking_MAL"),
        F.min(F.when(F.col("ranking_ANI") != -1, F.col("ranking_ANI"))).alias("ranking_ANI"),
    )
    score = F.coalesce(1.0 / (RRF_K + F.col("ranking_MAL")), F.lit(0.0)) + F.coalesce(
        1.0 / (RRF_K + F.col("ranking_ANI")), F.lit(0.0)
    )
    scored = best.withColumn("rrf_score", score)
    w = Window.partitionBy("list", "day").orderBy(
        F.desc("rrf_score"), F.least("ranking_MAL", "ranking_ANI").asc_nulls_last(), F.asc("id")
    )
    return scored.withColumn("consensus_rank", F.row_number().over(w).cast("long")).select(
        "list", "day", "consensus_rank", "id", "ranking_MAL", "ranking_ANI", "rrf_score"
    )


class ScoreMapping:
    """A straight line ``a + b * x`` from the REST score to the GraphQL score.

    Fitted by least squares in one aggregate.  Equal REST scores throughout give
    a flat line at the mean GraphQL score.
    """

    def __init__(self, intercept: float | None, slope: float | None):
        self.intercept = intercept
        self.slope = slope

    @classmethod
    def fit(cls, pairs: DataFrame, x: str = "x", y: str = "y") -> "ScoreMapping":
        slope, intercept, mean = pairs.agg(F.regr_slope(y, x), F.regr_intercept(y, x), F.avg(y)).first()
        if mean is None:
            return cls(None, None)
        return cls(mean, 0.0) if slope is None else cls(intercept, slope)

    def predict(self, x: Column) -> Column:
        if self.slope is None:
            return F.lit(None).cast("double")
        return F.lit(self.intercept) + F.lit(self.slope) * x


def score_mapping_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted GraphQL score of every combined row with a REST score."""
    c = combine_ratings(spark, data_dir)
    train = c.where(
        (F.col("ranking_MAL") != -1)
        & (F.col("ranking_ANI") != -1)
        & (F.col("averageScore_MAL") != -1)
        & (F.col("averageScore_ANI") != -1)
    ).select(F.col("averageScore_MAL").alias("x"), F.col("averageScore_ANI").alias("y"))
    model = ScoreMapping.fit(train)
    return c.where(F.col("averageScore_MAL") != -1).select(
        "list", "day", "id", "ranking_MAL", model.predict(F.col("averageScore_MAL")).alias("predicted_ANI")
    )
