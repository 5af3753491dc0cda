"""Title search jobs against brute-force versions, on shared tables and on rows made up for the tests."""

import collections
import json
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from ranklake.operators import names, similar
from ranklake.plans import analytics, titles
from ranklake.sources.tables import read_catalogue, read_feed_pages


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _alike(a, b):
    distance, longer = _distance(a, b), max(len(a), len(b))
    return 1 - distance / longer if 5 * distance <= longer else None


def _made_up_names(seed):
    """Short, long, repetitive and Japanese names, each with slightly changed ones."""
    rng = random.Random(seed)
    made = ["a", "ab", "aaaa", "aaaaa", "aaaaaaaaaa", "aaaaaaaaab", "鋼の錬金術師", "鋼の錬金術士", "😀 story", "😀 storm", "x" * 300]
    for _ in range(60):
        name = [rng.choice("abc 鋼の") for _ in range(rng.randint(1, 32))]
        made.append("".join(name))
        for _ in range(rng.randint(0, 1 + len(name) // 4)):
            at = rng.randrange(len(name) + 1)
            name[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "z"])
        made.append("".join(name))
    return sorted({n for n in made if n})


def test_alike_names_finds_every_pair_and_no_other(spark):
    rest, graphql = _made_up_names(1), _made_up_names(1)[::2] + _made_up_names(2)
    rows = [("MAL", "romaji", n) for n in rest] + [("ANI", "romaji", n) for n in graphql] + [("ANI", "native", rest[0])]
    found = names.alike_names(spark.createDataFrame(rows, "source string, field string, alias string")).collect()
    expected = {(a, b): _alike(a, b) for a in rest for b in set(graphql) if _alike(a, b) is not None}
    assert len(found) == len(expected) > len(rest) / 2
    assert {(r["mal"], r["ani"]): r["similarity"] for r in found} == pytest.approx(expected)


def test_fuzzy_links_take_the_closest_names_of_ids_without_a_counterpart(spark):
    title = "struct<romaji:string,english:string,native:string>"
    rows = spark.createDataFrame(
        [
            ("MAL", 1, ("Garden  of the Witch", "The Witch", None)),
            ("MAL", 1, ("garden of the witch", None, "")),
            ("ANI", 7, ("Garden of the Witches", "The Witch", None)),
            ("ANI", 8, ("The Witch", None, None)),  # the same words, but in another field
            ("ANI", 9, ("Garden of the Witch", None, None)),  # has a counterpart already
        ],
        f"source string, id bigint, title {title}",
    )
    lone = spark.createDataFrame([("MAL", 1), ("ANI", 7), ("ANI", 8)], "source string, id bigint")
    assert [tuple(r) for r in names.fuzzy_links(rows, lone).collect()] == [(1, 7, "The Witch", "The Witch", 1.0)]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_aliases_hold_every_name_of_a_cluster(spark, request, which):
    data_dir = request.getfixturevalue(which)
    clusters = {
        (r["source"], r["id"]): (r["cluster_source"], r["cluster_id"])
        for r in analytics.title_clusters(spark, data_dir).collect()
    }
    known = []
    for page in read_feed_pages(spark, data_dir).where("status = 200").select("source", "body").collect():
        try:
            data = json.loads(page["body"] or "")
        except ValueError:
            continue
        if page["source"] == "MAL":
            for item in data.get("data") or []:
                known += [("MAL", item["mal_id"], n) for n in [item.get("title")] + [t["title"] for t in item.get("titles") or []]]
        else:
            for item in ((data.get("data") or {}).get("Page") or {}).get("media") or []:
                known += [("ANI", item["id"], n) for n in (item.get("title") or {}).values()]
    for media in read_catalogue(spark, data_dir).collect():
        for name in media["title"]:
            known += [("ANI", media["media_id"], name), ("MAL", media["id_mal"], name)]
    expected = {}
    for source, id_, name in known:
        alias = re.sub("[ 　]+", " ", (name or "").lower()).strip(" ")
        if alias and (source, id_) in clusters:
            key = (*clusters[source, id_], alias)
            expected[key] = min(name, expected.get(key, name), key=lambda n: n.encode())
    shared = collections.Counter(alias for _, _, alias in expected)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in titles.title_aliases(spark, data_dir).collect()}
    assert got == {key: (name, shared[key[2]]) for key, name in expected.items()}


def _nearest(rows, k):
    found = set()
    for id_, kind, _, genres in rows:
        mine, near = {g for g in genres if g}, []
        for other, other_kind, popularity, other_genres in rows:
            theirs = {g for g in other_genres if g}
            if other != id_ and kind == other_kind and mine & theirs:
                near.append((-len(mine & theirs) / len(mine | theirs), -popularity, other))
        found |= {(id_, rank, other, -minus) for rank, (minus, _, other) in enumerate(sorted(near)[:k], 1)}
    return found


@pytest.mark.parametrize("subset_genres", [0, 2, 8])
def test_similar_titles_by_subsets_and_by_single_genres(spark, subset_genres):
    rng = random.Random(subset_genres)
    genres = ["Action", "Comedy", "Drama", "Horror", "Music", "Sports", None]
    rows = [
        # Few popularity values give ties; one genre is on most titles, and genres repeat.
        (i, rng.choice(["ANIME", "ANIME", "MANGA"]), rng.randint(1, 4), rng.choices(genres, k=rng.randint(0, 5)) + ["Action"] * (i % 3))
        for i in range(150)
    ]
    table = spark.createDataFrame(rows, "media_id bigint, kind string, popularity bigint, genres array<string>")
    got = {tuple(r) for r in similar.similar_titles(table, 4, subset_genres).collect()}
    assert got == _nearest(rows, 4)


def test_similar_titles_of_an_empty_catalogue(spark, sf001):
    assert similar.similar_titles(read_catalogue(spark, sf001).where(F.lit(False))).count() == 0
