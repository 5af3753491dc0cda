"""Days on which a title's score moved to a new lasting level.

A title's scores in one list are cut into stretches of at least ``SHORTEST`` days,
so that the squared distances from each stretch's mean, plus a penalty per
stretch, are smallest.  The penalty is what a move must explain to count.

Spark gathers each series, which has at most one score per day, and works out
the levels.  Python only looks for the cuts, and only in series whose scores vary
by more than one penalty: in all others no cut can pay.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

SHORTEST = 3
SAME_COST = 1e-9

# Penalty of each feed; GraphQL scores are whole points on a scale ten times as wide.
PENALTY = {"MAL": 0.003, "ANI": 3.0}


def best_cuts(scores: np.ndarray, penalty: float) -> list[int]:
    """Positions at which the cheapest stretches begin, without the first.

    Of equally cheap ways the one with the fewest stretches counts, then the one with the earliest cuts.
    """
    n = len(scores)
    centred = scores - scores.mean() if n else scores
    sums = np.concatenate([[0.0], np.cumsum(centred)])
    squares = np.concatenate([[0.0], np.cumsum(centred**2)])
    # What the scores from each position on cost at least, in how many stretches, and where the first one ends.
    cost = np.full(n + 1, np.inf)
    cost[n] = 0.0
    stretches = np.zeros(n + 1, dtype=int)
    ends_at = np.full(n + 1, n)
    for start in range(n - SHORTEST, -1, -1):
        ends = np.arange(start + SHORTEST, n + 1)
        spread = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        total = spread + penalty + cost[ends]
        cost[start] = total.min()
        cheap = ends[total <= cost[start] + SAME_COST]
        ends_at[start] = cheap[np.argmin(stretches[cheap])]
        stretches[start] = stretches[ends_at[start]] + 1
    cuts = []
    at = ends_at[0]
    while at < n:
        cuts.append(int(at))
        at = ends_at[at]
    return cuts


@F.pandas_udf(ArrayType(IntegerType()))
def _cuts(scores: pd.Series, penalty: pd.Series) -> pd.Series:
    return pd.Series([best_cuts(np.asarray(s, dtype=float), p) for s, p in zip(scores, penalty)], dtype=object)


def score_change_points(history: DataFrame, penalty: dict[str, float] = PENALTY) -> DataFrame:
    """One row per move of a title's score in a list: its day, and the mean scores before and after.

    ``history`` has one row per ``source, list, id, day``.  Days without a score are skipped, and
    feeds without a penalty have no rows.
    """
    by_feed = F.create_map(*[F.lit(v) for pair in penalty.items() for v in pair])
    scored = history.where(F.col("averageScore").isNotNull()).withColumn("penalty", by_feed[F.col("source")])
    series = scored.groupBy("source", "list", "id", "penalty").agg(
        F.sort_array(F.collect_list(F.struct("day", F.col("averageScore").alias("score")))).alias("series"),
        (F.var_pop("averageScore") * F.count("*")).alias("spread"),
    )
    cut = series.where(F.col("spread") > F.col("penalty")).withColumn("cuts", _cuts("series.score", "penalty"))
    bounds = F.concat(F.array(F.lit(0)), "cuts", F.array(F.size("series")))
    moves = cut.withColumn("bounds", bounds).select("*", F.posexplode("cuts").alias("no", "start"))
    before = F.slice("series", F.col("bounds")[F.col("no")] + 1, F.col("start") - F.col("bounds")[F.col("no")])
    after = F.slice("series", F.col("start") + 1, F.col("bounds")[F.col("no") + 2] - F.col("start"))
    moves = moves.withColumns({"before": before, "after": after})

    def mean(stretch: str):
        return F.aggregate(f"{stretch}.score", F.lit(0.0), lambda total, score: total + score) / F.size(stretch)

    return moves.select(
        "source",
        "list",
        "id",
        F.col("after")[0]["day"].alias("day"),
        F.element_at("before", -1)["day"].alias("prev_day"),
        mean("before").alias("level_before"),
        mean("after").alias("level"),
        F.size("after").cast("long").alias("days"),
    )
