"""Documents sent to a search index in bulk, their outcomes, and what failed validation before."""

import glob
import json
import os

import pytest
from pyspark.sql import functions as F
from ranklake.operators.index import nan_to_null
from ranklake.operators.pages import dedup_pages
from ranklake.plans import analytics, feeds
from ranklake.sources import lake
from ranklake.sources.tables import read_feed_pages
from tests.pagebuilder import graphql_body, graphql_item, page, rest_body, rest_item, write_tables


def _pages(*rest_ids):
    rest = page("MAL", 1, rest_body([rest_item(i, f"T{i}", score=8.0) for i in rest_ids]))
    return [rest, page("ANI", 1, graphql_body([graphql_item(1, "T1", score=80)]))]


def test_quarantined_items_keep_their_whole_json(spark, tmp_path):
    root = str(tmp_path / "lake")
    # Made up: the item lacks its genres and has fields that the feeds don't use.
    odd = {"mal_id": 7, "title": " Umi 海 ", "titles": [], "score": None, "aired": {"from": "2024", "to": None}}
    tables = write_tables(spark, str(tmp_path), [page("MAL", 1, rest_body([rest_item(1, "A"), odd]), run_id=5)])
    rows = feeds.feed_items_quarantine(spark, tables, root).collect()
    assert [(r["ranking"], r["run_id"], r["field"], json.loads(r["item"])) for r in rows] == [(2, 5, "genres", odd)]
    write_tables(spark, str(tmp_path), [page("MAL", 1, rest_body([rest_item(1, "A")]), run_id=6)])
    assert feeds.feed_items_quarantine(spark, tables, root).count() == 0
    left = spark.read.schema("field string").json(lake.zone_path(root, "quarantine", "items"))
    assert left.where("field is not null").count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_copies_of_pages_are_left_out_by_position(spark, request, which):
    pages = read_feed_pages(spark, request.getfixturevalue(which))
    left = feeds.without_copies(pages)
    assert pages.count() > left.count() == dedup_pages(pages).count()
    assert left.exceptAll(dedup_pages(pages)).isEmpty()


def test_missing_markers_become_nulls(spark):
    rows = spark.createDataFrame([(float("nan"), 1), (2.5, 2), (None, 3)], "score double, id int")
    assert [tuple(r) for r in nan_to_null(rows).orderBy("id").collect()] == [(None, 1), (2.5, 2), (None, 3)]


def test_title_records_take_the_first_known_values(spark, tables_root):
    small = os.path.join(tables_root, "sf0.001")
    cluster = {(r["source"], r["id"]): (r["cluster_source"], r["cluster_id"]) for r in analytics.title_clusters(spark, small).collect()}
    groups = {}
    for r in feeds.feed_rows(spark, small).where(F.col("id").isNotNull()).collect():
        groups.setdefault(cluster[r["source"], r["id"]], []).append(r)
    expected = {}
    for key, rows in groups.items():
        rows.sort(key=lambda r: (-int(r["day"]), r["source"], r["list"].encode(), r["ranking"]))
        first = [next((r["title"][n] for r in rows if r["title"][n] is not None), None) for n in ("romaji", "english", "native")]
        ids, scores = [], []
        for source in ("MAL", "ANI"):
            own = [r for r in rows if r["source"] == source]
            ids.append(sorted({r["id"] for r in own}))
            scores.append(next((r["averageScore"] for r in own if r["averageScore"] is not None), None))
        days = [r["day"] for r in rows]
        expected[key] = (*ids, *first, *scores, min(days), max(days))
    got = {(r[0], r[1]): tuple(r[2:]) for r in analytics.title_master(spark, small).collect()}
    assert got == expected
