"""Shows how filters of a corpus interact: what each removes after any others, in every order.

Each document fails some of the filters, which makes a mask of bits.  Documents are counted
once by part and mask, and all that follows works on these few counts.  A recursive query
then extends each order of filters by one that it lacks, together with the bits applied so
far, and meets every mask: at each step a mask is still kept, removed now, or was removed
before.  Orders that begin alike share these steps.

Defined results: null texts are empty; a null part is the empty one; a document without a
label counts as neither good nor toxic, repeated labels as one; of equal texts that with the
smallest id is the first, one without an id comes last, and rows that repeat the first one's
id are copies too; an empty table has no parts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ranklake.llm.texts import column
from ranklake.session import stash

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: What is counted in each cell.
COUNTS = ["documents", "good", "toxic"]

STEPS = """
WITH RECURSIVE steps (prefix, step, bit, before, mask) AS (
    SELECT '', 0, 0, 0, mask FROM {masks}
    UNION ALL
    SELECT /*+ BROADCAST(filters) */ concat(prefix, filters.name), step + 1, filters.bit, before | steps.bit, mask
    FROM steps JOIN {filters} AS filters ON ((before | steps.bit) & filters.bit) = 0
)
SELECT prefix, step, bit, mask,
    (mask & (before | bit)) = 0 AS kept,
    (mask & before) = 0 AND (mask & bit) != 0 AS removed,
    (mask & before) != 0 AND (mask & bit) != 0 AS redundant,
    mask = bit AS only_here
FROM steps WHERE step > 0
"""

ORDERS = """
WITH RECURSIVE orders (filter_order, applied, step) AS (
    SELECT '', 0, 0
    UNION ALL
    SELECT /*+ BROADCAST(filters) */ concat(filter_order, filters.name), applied | filters.bit, step + 1
    FROM orders JOIN {filters} AS filters ON (applied & filters.bit) = 0
)
SELECT filter_order, cast(position AS int) AS step, left(filter_order, position) AS prefix
FROM orders LATERAL VIEW explode(sequence(1, {n})) AS position
WHERE step = {n}
"""


def text_filters(text: Column) -> dict[str, Column]:
    """Which texts fail: A too short, B repetitive words, C many capitals, D with symbols of markup or tables."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    n_words, n_distinct = F.size(words), F.size(F.array_distinct(words))
    capitals = F.length(text) - F.length(F.translate(text, UPPER, ""))
    return {
        "A": n_words < 50,
        "B": n_distinct * 100 < n_words * 65,
        "C": capitals * 100 > F.length(text) * 5,
        "D": text.rlike(r"[#$%&*|]"),
    }


def mask_cells(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    part_col: str = "source",
) -> DataFrame:
    """Documents counted by ``part`` and ``mask`` of the filters A to D, and E: a copy of an earlier text."""
    text = F.coalesce(column(text_col).cast("string"), F.lit(""))
    bits = [F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(text_filters(text).values())]
    masked = docs.select(
        column(id_col).alias("doc_id"),
        F.coalesce(column(part_col).cast("string"), F.lit("")).alias("part"),
        reduce(Column.bitwiseOR, bits).alias("mask"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    marks = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    marked = masked.join(marks, "doc_id", "left").select(
        "doc_id",
        "part",
        "mask",
        "digest",
        F.coalesce((F.col("quality") == 1).cast("bigint"), F.lit(0)).alias("good"),
        F.coalesce((F.col("toxic") == 1).cast("bigint"), F.lit(0)).alias("toxic"),
    )
    marked = stash(marked, "filter-masks")
    cell = ["part", "mask"]

    def counted(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*cell).agg(F.count("*").alias("documents"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))

    # All but the first of equal texts are copies, so two counts tell both kinds apart without a join.
    order = F.struct(F.col("doc_id").isNull(), "doc_id", *cell, "good", "toxic")
    first = marked.groupBy("digest").agg(F.min(order).alias("first")).select("first.*")
    firsts, every = counted(first), counted(marked)
    less = firsts.select(*cell, *[(-F.col(name)).alias(name) for name in COUNTS])
    copies = every.unionByName(less).withColumn("mask", F.col("mask").bitwiseOR(F.lit(16)))
    cells = firsts.unionByName(copies).groupBy(*cell).agg(*[F.sum(name).alias(name) for name in COUNTS])
    return cells.where("documents > 0")


def audit(cells: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """What each filter does at each step of each order, for every part.

    ``cells`` counts ``documents``, ``good`` and ``toxic`` ones by ``part`` and ``mask``; bit i
    of a mask stands for the i-th of the ``filters``, named by one letter each.
    """
    spark = cells.sparkSession
    n = len(filters)
    names = spark.range(0, n, 1, 1).select(
        F.substring(F.lit(filters), F.col("id").cast("int") + 1, F.lit(1)).alias("name"),
        F.expr("shiftleft(1, int(id))").alias("bit"),
    )
    masks = spark.range(0, 1 << n, 1, 1).select(F.col("id").cast("int").alias("mask"))
    # Steps and orders are as many for any corpus, so they can be sent to all tasks.
    steps = stash(spark.sql(STEPS, masks=masks, filters=names), "filter-steps")
    orders = stash(spark.sql(ORDERS, filters=names, n=n), "filter-orders")

    def total(name: str, where: str) -> Column:
        return F.sum(F.when(F.col(where), F.col(name)).otherwise(0))

    metrics = cells.join(F.broadcast(steps), "mask").groupBy("part", "prefix", "bit").agg(
        total("documents", "kept").alias("kept"),
        total("documents", "removed").alias("removed"),
        total("documents", "redundant").alias("redundant"),
        total("documents", "only_here").alias("unique_fails"),
        total("good", "removed").alias("good_lost"),
        total("toxic", "removed").alias("toxic_lost"),
    )
    found = metrics.join(F.broadcast(orders), "prefix")
    shapley = F.sum("removed").over(Window.partitionBy("part", "bit")).alias("shapley")
    figures = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
    return found.select("part", "filter_order", "step", *figures, shapley)


#: The same figures for single documents, order by order.
AUDIT_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
        list_filter(regexp_split_to_array(coalesce(text, ''), '[\x20\x09-\x0D]+'), lambda w: w != '') AS words
    FROM documents
), failed AS (
    SELECT part, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic, {
        'A': len(words) < 50,
        'B': 100 * len(list_distinct(words)) < 65 * len(words),
        'C': 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 5 * length(text),
        'D': regexp_matches(text, '[#$%&*|]'),
        'E': doc_id > min(doc_id) OVER (PARTITION BY text)
    } AS f
    FROM texts LEFT JOIN labels USING (doc_id)
), documents_by_letters AS (
    SELECT part, good, toxic,
        concat(if(f.A, 'A', ''), if(f.B, 'B', ''), if(f.C, 'C', ''), if(f.D, 'D', ''), if(f.E, 'E', '')) AS fails
    FROM failed
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS c
), orders AS (
    SELECT a.c || b.c || d.c || e.c || g.c AS filter_order
    FROM letters a, letters b, letters d, letters e, letters g
    WHERE len(list_distinct([a.c, b.c, d.c, e.c, g.c])) = 5
), steps AS (
    SELECT filter_order, unnest(range(1, 6))::INT AS step FROM orders
), placed AS (
    SELECT part, filter_order, step, filter_order[step] AS letter, good, toxic, fails,
        contains(fails, filter_order[step]) AS fails_here,
        len(list_filter(string_split(fails, ''), lambda x: x != '' AND contains(filter_order[:step - 1], x))) > 0 AS gone
    FROM documents_by_letters, steps
), figures AS (
    SELECT part, filter_order, step, letter,
        count_if(NOT gone AND NOT fails_here)::BIGINT AS kept,
        count_if(NOT gone AND fails_here)::BIGINT AS removed,
        count_if(gone AND fails_here)::BIGINT AS redundant,
        count_if(fails = letter)::BIGINT AS unique_fails,
        count_if(NOT gone AND fails_here AND good)::BIGINT AS good_lost,
        count_if(NOT gone AND fails_here AND toxic)::BIGINT AS toxic_lost
    FROM placed GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley FROM figures
"""
