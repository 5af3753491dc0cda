"""The paged-API source over recorded responses: pages are read on executors, failures kept."""

import json
import os

from ranklake.operators.feeds import Feeds
from ranklake.sources.paged_api import register
from tests.pagebuilder import rest_body, rest_item


def _record(folder, page, status, body, error=None):
    with open(os.path.join(folder, f"page-{page}.json"), "w", encoding="utf-8") as fh:
        json.dump({"status": status, "body": body, "error": error}, fh)


def _read(spark, folder):
    options = {"source": "MAL", "list": "top", "day": "20240614", "run_id": "5", "transport": "file", "path": folder}
    return spark.read.format("paged_api").options(**options).load()


def test_reads_on_until_enough_items_are_held(spark, tmp_path):
    register(spark)
    for page in range(1, 18):  # made-up pages of 20 items, two more than needed
        items = [rest_item(page * 100 + i, f"T{page}-{i}") for i in range(20)]
        _record(str(tmp_path), page, 200, json.dumps(rest_body(items)))
    pages = _read(spark, str(tmp_path))
    assert pages.count() == 15
    assert Feeds(pages).rows().count() == 300


def test_recorded_pages_feed_the_reading_rules(spark, tmp_path):
    register(spark)
    folder = str(tmp_path)
    # Made-up recorded responses: two good pages, a rate-limited page, then a page never read.
    _record(folder, 1, 200, json.dumps(rest_body([rest_item(1, "A"), rest_item(2, "B")])))
    _record(folder, 2, 200, json.dumps(rest_body([rest_item(3, "C")])))
    _record(folder, 3, 429, '{"message": "Too many requests"}', "HTTP 429 for page 3")
    _record(folder, 4, 200, json.dumps(rest_body([rest_item(9, "Late")])))
    pages = _read(spark, folder)
    assert sorted(r["page"] for r in pages.collect()) == [1, 2, 3]
    f = Feeds(pages)
    assert sorted(r["id"] for r in f.rows().collect()) == [1, 2, 3]
    report = f.reading.report.first()
    assert (report["reason"], report["stop_page"]) == ("status", 3)
