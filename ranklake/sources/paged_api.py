"""A Spark data source that reads numbered API pages into ``feed_pages`` rows.

``spark.read.format("paged_api")`` fetches the pages of one ranked list in turn,
until ``max_items`` items are held or a page is unusable: without an answer, with
an error status, cut off, or without items.  Failures become rows (status, error),
never exceptions, so the reading rules downstream decide what a failure means.

Options: ``source`` (``MAL`` or ``ANI``), ``list``, ``day``, ``run_id``,
``run_started_at`` (ISO text), ``max_items`` (300),
``transport`` (``file`` or ``http``), ``path`` (folder of recorded
responses for ``file``), ``url``, ``query`` and ``variables`` (GraphQL,
passed through unparsed; ``page`` and ``perPage`` are added), ``per_page``
and ``pause_seconds``.

``lists`` (JSON text) reads many lists at once: an array of objects with
``source``, ``list``, ``day``, ``run_id``, ``run_started_at``, ``path`` or
``url``; other options apply to all of them.  Each list is a partition of
its own, so lists are read side by side.

A recorded response is ``<path>/page-<n>.json`` holding
``{"status": <int or null>, "body": <text or null>, "error": <text or null>}``;
a missing file is a page that never landed.
"""

from __future__ import annotations

import datetime
import itertools
import json
import os
import time
import urllib.error
import urllib.request

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from ranklake import schemas


# Held as a value so the source can be shipped to workers without this package.
FEED_PAGES_SCHEMA = schemas.FEED_PAGES


class RankedList(InputPartition):
    """One list to read, with the options that are its own."""

    def __init__(self, target: dict):
        self.target = target


def _file_fetch(options: dict, page: int):
    path = os.path.join(options["path"], f"page-{page}.json")
    if not os.path.exists(path):
        return None
    with open(path, encoding="utf-8") as fh:
        rec = json.load(fh)
    return rec.get("status"), rec.get("body"), rec.get("error")


def _http_fetch(options: dict, page: int):
    source = options["source"]
    if source == "ANI":
        variables = json.loads(options.get("variables", "{}"))
        variables.update({"page": page, "perPage": int(options.get("per_page", "100"))})
        data = json.dumps({"query": options["query"], "variables": variables}).encode()
        req = urllib.request.Request(options["url"], data=data, headers={"Content-Type": "application/json"})
    else:
        sep = "&" if "?" in options["url"] else "?"
        req = urllib.request.Request(f"{options['url']}{sep}page={page}")
    try:
        with urllib.request.urlopen(req, timeout=float(options.get("timeout_seconds", "30"))) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace"), None
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace"), f"HTTP {err.code} for page {page}"
    except Exception as err:
        return None, None, f"{type(err).__name__}: {err} (page {page})"


TRANSPORTS = {"file": _file_fetch, "http": _http_fetch}


def count_items(source: str, status: int | None, body: str | None) -> int:
    """The number of items on a page; 0 if it is unusable."""
    if status != 200 or not body:
        return 0
    try:
        found = json.loads(body)
        items = found["data"]["Page"]["media"] if source == "ANI" else found["data"]
        return len(items)
    except (ValueError, KeyError, TypeError):
        return 0


class PagedApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def partitions(self):
        return [RankedList(target) for target in json.loads(self.options.get("lists", "[{}]"))]

    def read(self, partition: RankedList):
        opts = {**self.options, **{k: str(v) for k, v in partition.target.items()}}
        opts.pop("lists", None)
        fetch = TRANSPORTS[opts.get("transport", "file")]
        run_id = int(opts.get("run_id", "0"))
        started = datetime.datetime.fromisoformat(opts.get("run_started_at", "1970-01-01T00:00:00"))
        pause = float(opts.get("pause_seconds", "0"))
        most, held = int(opts.get("max_items", "300")), 0
        for page in itertools.count(1):
            got = fetch(opts, page)
            if got is None:
                return
            status, body, error = got
            yield (
                run_id * 100000 + page,
                run_id,
                started,
                opts["source"],
                opts["list"],
                opts["day"],
                page,
                status,
                datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None),
                body,
                error,
            )
            items = count_items(opts["source"], status, body)
            held += items
            if not items or held >= most:
                return
            if pause:
                time.sleep(pause)


class PagedApiDataSource(DataSource):
    """``feed_pages`` rows of one ranked list, fetched page by page."""

    @classmethod
    def name(cls):
        return "paged_api"

    def schema(self):
        return FEED_PAGES_SCHEMA

    def reader(self, schema):
        return PagedApiReader(dict(self.options))


def register(spark) -> None:
    """Makes ``format("paged_api")`` available in ``spark``."""
    spark.dataSource.register(PagedApiDataSource)
