"""Cross-feed analytics against brute-force versions on the small shared tables."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ranklake.plans import analytics, feeds, quality
from ranklake.sources.tables import read_catalogue


@pytest.fixture(scope="module")
def small(tables_root):
    return os.path.join(tables_root, "sf0.001")


def _find(parent, x):
    while parent[x] != x:
        parent[x] = parent[parent[x]]
        x = parent[x]
    return x


def test_title_clusters_match_union_find(spark, small):
    rows = feeds.feed_rows(spark, small).where(F.col("id").isNotNull()).select("source", "id", "title.romaji").collect()
    nodes = {(r["source"], r["id"]) for r in rows}
    parent = {n: n for n in nodes}

    def union(a, b):
        ra, rb = _find(parent, a), _find(parent, b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_title = {}
    for r in rows:
        if r["romaji"] is not None:
            by_title.setdefault(r["romaji"], set()).add((r["source"], r["id"]))
    for members in by_title.values():
        mal = [m for m in members if m[0] == "MAL"]
        ani = [m for m in members if m[0] == "ANI"]
        for a in ani:
            for m in mal:
                union(a, m)
    for c in read_catalogue(spark, small).select("media_id", "id_mal").collect():
        a, m = ("ANI", c["media_id"]), ("MAL", c["id_mal"])
        if a in nodes and m in nodes:
            union(a, m)
    groups = {}
    for n in nodes:
        groups.setdefault(_find(parent, n), []).append(n)
    expected = {}
    for members in groups.values():
        label = min(members)
        for n in members:
            expected[n] = (label, len(members))
    got = {
        (r["source"], r["id"]): ((r["cluster_source"], r["cluster_id"]), r["size"])
        for r in analytics.title_clusters(spark, small).collect()
    }
    assert got == expected


def test_score_mapping_is_as_good_as_least_squares(spark, small):
    c = feeds.combine_ratings(spark, small)
    train = c.where(
        (F.col("ranking_MAL") != -1) & (F.col("ranking_ANI") != -1)
        & (F.col("averageScore_MAL") != -1) & (F.col("averageScore_ANI") != -1)
    ).select("list", "day", "id", "ranking_MAL", "averageScore_MAL", "averageScore_ANI").collect()
    x = np.array([r["averageScore_MAL"] for r in train])
    y = np.array([r["averageScore_ANI"] for r in train])
    slope, intercept = np.polyfit(x, y, 1)
    ols_mae = float(np.mean(np.abs(intercept + slope * x - y)))
    pred = analytics.score_mapping_model(spark, small).collect()
    lookup = {}
    for r in pred:
        lookup.setdefault((r["list"], r["day"], r["id"], r["ranking_MAL"]), r["predicted_ANI"])
    mae = float(np.mean([abs(lookup[(r["list"], r["day"], r["id"], r["ranking_MAL"])] - r["averageScore_ANI"]) for r in train]))
    assert mae <= 1.1 * ols_mae + 1e-9


def test_consensus_ranks_are_a_permutation_per_list_day(spark, small):
    rows = analytics.consensus_ranking(spark, small).collect()
    by = {}
    for r in rows:
        by.setdefault((r["list"], r["day"]), []).append(r["consensus_rank"])
    for ranks in by.values():
        assert sorted(ranks) == list(range(1, len(ranks) + 1))


def test_approx_jobs_are_within_bounds(spark, sf001):
    rows = feeds.feed_rows(spark, sf001)
    exact = {
        (r["source"], r["day"]): r["n"]
        for r in rows.where(F.col("id").isNotNull()).groupBy("source", "day").agg(F.countDistinct("id").alias("n")).collect()
    }
    for r in quality.approx_distinct_titles(spark, sf001).collect():
        assert abs(r["distinct_ids"] - exact[(r["source"], r["day"])]) <= 0.05 * exact[(r["source"], r["day"])]
    scores = {}
    for r in rows.where(F.col("averageScore").isNotNull()).select("source", "list", "day", "averageScore").collect():
        scores.setdefault((r["source"], r["list"], r["day"]), []).append(r["averageScore"])
    for r in quality.approx_score_quantiles(spark, sf001).collect():
        values = sorted(scores[(r["source"], r["list"], r["day"])])
        assert r["n"] == len(values)
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            want = values[max(0, math.ceil(q * len(values)) - 1)]
            assert abs(got - want) <= 0.02 * abs(want)
