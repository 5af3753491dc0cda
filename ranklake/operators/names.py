"""Names of titles: aliases, and pairs of names that are spelled almost alike."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ranklake.functions.json import field
from ranklake.functions.text import search_form
from ranklake.operators.feeds import item_id
from ranklake.operators.pages import with_items
from ranklake.session import stash

NAME_FIELDS = ["romaji", "english", "native"]

# Two names are alike when at most one in ALIKE code points of the longer one differs.
ALIKE = 5
GRAM = 3


def page_names(pages: DataFrame) -> DataFrame:
    """Every name of every item on landed pages, as ``source, id, name``, copies left out."""
    items = with_items(pages).select("source", F.explode_outer("items").alias("item"))
    rest = F.concat(
        F.array(field(F.col("item"), "$.title", "string")),
        F.coalesce(field(F.col("item"), "$.titles", "array<struct<title:string>>")["title"], F.array()),
    )
    graphql = F.array(*[field(F.col("item"), f"$.title.{name}", "string") for name in NAME_FIELDS])
    names = F.when(F.col("source") == "MAL", rest).otherwise(graphql)
    return items.select("source", item_id(F.col("item")).alias("id"), F.explode(names).alias("name")).distinct()


def catalogue_names(catalogue: DataFrame) -> DataFrame:
    """Every name of every catalogue version, under its id in each feed."""
    ids = F.explode(F.create_map(F.lit("ANI"), F.col("media_id"), F.lit("MAL"), F.col("id_mal")))
    names = F.array(*[F.col(f"title.{name}") for name in NAME_FIELDS])
    return catalogue.select(ids.alias("source", "id"), names.alias("names")).select(
        "source", "id", F.explode("names").alias("name")
    ).distinct()


def aliases(names: DataFrame, clusters: DataFrame) -> DataFrame:
    """One row per cluster of ids and alias, with its spelling and the number of clusters that share it.

    An alias is a name's ``search_form``; of several spellings the smallest stays.
    Missing and blank names are left out, as are those of ids without a cluster.
    """
    formed = names.withColumn("alias", search_form(F.col("name"))).where("alias != ''")
    key = ["cluster_source", "cluster_id", "alias"]
    found = stash(formed.join(clusters, ["source", "id"]).groupBy(*key).agg(F.min("name").alias("name")), "aliases")
    shared = found.groupBy("alias").agg(F.count("*").alias("titles"))
    return found.join(shared, "alias").select(*key, "name", "titles")


def _rare_grams(names: DataFrame) -> DataFrame:
    """The rarest grams of each name, enough that any two names which are alike share one of them.

    A name of n code points has n + GRAM - 1 grams, and each edit changes at most GRAM of them.  With
    all grams in one fixed order, names that share enough grams also share one among their first few.
    Any order serves; rare grams first leaves few names to compare.  A repeated gram counts as
    different grams, numbered from 1.
    """
    edge = "\u0000" * (GRAM - 1)
    padded = F.concat(F.lit(edge), F.col("alias"), F.lit(edge))
    named = names.select("source", "field", "alias", padded.alias("padded"))
    cut = F.expr(f"transform(sequence(1, length(padded) - {GRAM - 1}), i -> substring(padded, i, {GRAM}))")
    counted = named.withColumn("gram", F.explode(cut)).groupBy("source", "field", "alias", "gram").agg(
        F.count("*").alias("n")
    )
    grams = stash(counted.withColumn("no", F.explode(F.sequence(F.lit(1), F.col("n").cast("int")))).drop("n"), "grams")
    use = grams.groupBy("field", "gram", "no").agg(F.count("*").alias("used"))
    by_rarity = Window.partitionBy("source", "field", "alias").orderBy("used", "gram", "no")
    placed = grams.join(use, ["field", "gram", "no"]).withColumn("place", F.row_number().over(by_rarity))
    needed = GRAM * F.ceil(F.length("alias") / ALIKE) + 1
    return placed.where(F.col("place") <= needed).select("source", "field", "alias", "gram", "no")


def alike_names(names: DataFrame) -> DataFrame:
    """Pairs of a REST and a GraphQL name of the same field that are alike, as ``field, mal, ani, similarity``.

    ``names`` holds ``source``, ``field`` and ``alias``.  Similarity is 1 less the edit distance over the
    longer name's length; pairs of at least 1 - 1 / ALIKE are found, all of them.
    """
    grams = _rare_grams(names.select("source", "field", "alias").distinct())

    def side(source: str, name: str) -> DataFrame:
        return grams.where(F.col("source") == source).select("field", "gram", "no", F.col("alias").alias(name))

    longer = F.greatest(F.length("mal"), F.length("ani"))
    close = ALIKE * F.abs(F.length("mal") - F.length("ani")) <= longer
    met = side("MAL", "mal").join(side("ANI", "ani"), ["field", "gram", "no"]).where(close)
    pairs = met.select("field", "mal", "ani").distinct().withColumns(
        {"longer": longer, "distance": F.levenshtein("mal", "ani")}
    )
    alike = pairs.where(ALIKE * F.col("distance") <= F.col("longer"))
    return alike.select("field", "mal", "ani", (1 - F.col("distance") / F.col("longer")).alias("similarity"))


def fuzzy_links(rows: DataFrame, lone: DataFrame) -> DataFrame:
    """Pairs of a REST and a GraphQL id in ``lone`` with names that are alike, each with its closest names.

    ``rows`` are feed rows; names count in each of their three fields apart.
    """
    named = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"title.{f}").alias("name")) for f in NAME_FIELDS]))
    names = rows.select("source", "id", named.alias("n")).select("source", "id", "n.*").distinct()
    formed = names.join(lone, ["source", "id"], "left_semi").withColumn("alias", search_form(F.col("name")))
    formed = formed.where("alias != ''").groupBy("source", "id", "field", "alias").agg(F.min("name").alias("name"))
    formed = stash(formed, "lone-names")

    def side(source: str, alias: str, id_name: str) -> DataFrame:
        return formed.where(F.col("source") == source).select(
            "field", F.col("alias").alias(alias), F.col("id").alias(id_name), F.col("name").alias(f"name_{source}")
        )

    linked = alike_names(formed).join(side("MAL", "mal", "mal_id"), ["field", "mal"])
    linked = linked.join(side("ANI", "ani", "ani_id"), ["field", "ani"])
    best = F.max(F.struct("similarity", "name_MAL", "name_ANI")).alias("best")
    return linked.groupBy("mal_id", "ani_id").agg(best).select(
        "mal_id", "ani_id", "best.name_MAL", "best.name_ANI", "best.similarity"
    )
