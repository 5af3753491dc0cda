"""Builds small landed-page tables for tests (all values are made up for the tests)."""

import datetime
import itertools
import json
import os

from ranklake import schemas

_fetch_ids = itertools.count(1)


def page(source, page_no, body, status=200, run_id=1, list_name="top", day="20240614", started=None, fetch_id=None):
    """One landed page row; ``body`` may be a dict (encoded as JSON) or text."""
    text = body if body is None or isinstance(body, str) else json.dumps(body, ensure_ascii=False)
    started = started or datetime.datetime(2024, 6, 14, 1, 0, 0)
    return (
        fetch_id if fetch_id is not None else next(_fetch_ids),
        run_id,
        started,
        source,
        list_name,
        day,
        page_no,
        status,
        started + datetime.timedelta(seconds=page_no),
        text,
        None if status == 200 else f"HTTP {status}",
    )


def rest_body(items):
    return {"pagination": {"current_page": 1}, "data": items}


def graphql_body(items):
    return {"data": {"Page": {"media": items}}}


def rest_item(mal_id, title, english=None, japanese=None, score=None, genres=(), **extra):
    titles = [{"type": "Default", "title": title}]
    if english is not None:
        titles.append({"type": "English", "title": english})
    if japanese is not None:
        titles.append({"type": "Japanese", "title": japanese})
    item = {"mal_id": mal_id, "title": title, "titles": titles, "score": score, "genres": [{"name": g} for g in genres]}
    item.update(extra)
    return item


def graphql_item(media_id, romaji, english=None, native=None, score=None, genres=()):
    return {
        "id": media_id,
        "title": {"romaji": romaji, "english": english, "native": native},
        "averageScore": score,
        "genres": list(genres),
    }


def write_tables(spark, folder, pages, snapshot=()):
    """Writes ``feed_pages`` and ``index_snapshot`` under ``folder`` and returns it."""
    spark.createDataFrame(list(pages), schemas.FEED_PAGES).write.mode("overwrite").parquet(
        os.path.join(folder, "feed_pages.parquet")
    )
    spark.createDataFrame(list(snapshot), schemas.INDEX_SNAPSHOT).write.mode("overwrite").parquet(
        os.path.join(folder, "index_snapshot.parquet")
    )
    return folder
