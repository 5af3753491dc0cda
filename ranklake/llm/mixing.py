"""Mixes sources to target weights, by words.

Each source gets its weight's share of all words, at most ``max_epochs`` times
its own size; what that leaves over is shared again by weight.  A source's
documents are drawn in the order of a hash of their ids: blocks of equal hash
ranges are summed first, then each block adds up its own documents, so a prefix
sum over a source of any size needs no task that sees the whole source.  The cut
falls exactly on the source's budget; a budget beyond the source's size repeats
all documents as often as needed.

Defined results: null or empty texts have size 0 and nothing is taken of them; a
null source is a source of its own; rows that repeat an id are drawn together, one
after the other.  Reruns draw the same documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ranklake.llm.texts import column, from_texts
from ranklake.session import stash

#: Mean number of documents in a block of the prefix sum.
BLOCK_ROWS = 5_000


def word_counts(texts: list[bytes]) -> tuple[list[int]]:
    """The number of words of each text."""
    return ([len(text.split()) for text in texts],)


def share_by_weight(sources: DataFrame, max_epochs: int = 3) -> DataFrame:
    """Adds ``target`` to rows of ``source_size`` and ``weight``: shares of all sizes, none above its limit."""
    limit = F.col("source_size") * max_epochs
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, limited = 0.0, -1
    while True:
        above = F.col("weight") * F.lit(level) > limit
        row = sources.agg(
            F.count_if(above), F.sum(F.when(above, limit)), F.sum(F.when(~above, F.col("weight")))
        ).first()
        if row[0] == limited:
            break
        limited, level = row[0], (total - (row[1] or 0)) / (row[2] or 1)
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), limit.cast("double")))


def cyclic_weights(sources: DataFrame, weights: list[float]) -> DataFrame:
    """Adds ``weight`` to one row per ``source``: the given weights in turn, by code point, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights) + 1
    return sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")))


def mix(
    docs: DataFrame,
    weights: list[float],
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    max_epochs: int = 3,
    seed: int = 0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Every row's ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``taken`` and ``copies``.

    ``taken`` counts the words drawn, repeats included, and ends exactly on the
    budget; ``copies`` is the nearest number of whole documents.
    """
    sizes = from_texts(docs, [id_col, source_col], text_col, "size bigint", word_counts)
    sizes = sizes.toDF("doc_id", "source", "size")
    named = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 1)
    sizes = stash(sizes.withColumns({"name": named, "draw": draw}), "mix-sizes")

    totals = sizes.groupBy("name", "source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    totals = stash(cyclic_weights(totals, weights), "mix-sources")
    n_blocks = 1 + (totals.agg(F.sum("n")).first()[0] or 0) // block_rows
    block = F.floor(F.shiftrightunsigned("draw", 32) * F.lit(float(n_blocks)) / float(1 << 31)).alias("block")
    dealt = sizes.select("*", block)
    earlier = Window.partitionBy("name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = dealt.groupBy("name", "block").agg(F.sum("size").alias("words"))
    blocks = blocks.withColumn("block_start", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    targets = share_by_weight(totals, max_epochs).select("name", "source_size", "target")
    blocks = stash(blocks.join(targets, "name").drop("words"), "mix-blocks")

    before = Window.partitionBy("name", "block").orderBy("draw", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1
    )
    start = F.col("block_start") + F.coalesce(F.sum("size").over(before), F.lit(0))
    budget = F.round("target").cast("bigint")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    placed = dealt.join(blocks, ["name", "block"]).withColumns({"start": start, "epochs": epochs.cast("bigint")})
    left = budget - F.col("epochs") * F.col("source_size") - F.col("start")
    last = F.greatest(F.lit(0), F.least(F.col("size"), left))
    return placed.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        (F.col("epochs") * F.col("size") + last).alias("taken"),
        (F.col("epochs") + F.when(left * 2 > F.col("size"), 1).otherwise(0)).alias("copies"),
    )
