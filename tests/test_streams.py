"""Stream jobs: files arriving in shuffled order, repeated, across a restart, equal the batch jobs."""

import collections
import datetime
import os
import random

import pytest

from ranklake import schemas
from ranklake.plans import feeds, legacy
from ranklake.streaming import rawfiles as sr
from tests.compare import normalise
from tests.pagebuilder import graphql_body, graphql_item, page, rest_body, rest_item

LATER = datetime.datetime(2024, 6, 15)


def _bag(df, cols):
    return collections.Counter(tuple(normalise(r[c]) for c in cols) for r in df.select(*cols).collect())


def _split(spark, rows, schema, folder, parts, seed):
    random.Random(seed).shuffle(rows)
    chunks = [rows[i::parts] for i in range(parts)]
    # Re-land a few rows in a later file, as crawlers do.
    chunks[-1] = chunks[-1] + rows[:3]
    paths = []
    for i, chunk in enumerate(chunks):
        path = os.path.join(folder, f"part-{i:02d}")
        spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _arrive(paths, landing, upto):
    for p in paths[:upto]:
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                target = os.path.join(landing, os.path.basename(p) + ".parquet")
                if not os.path.exists(target):
                    os.link(os.path.join(p, name), target)


@pytest.fixture(scope="module")
def split_pages(spark, sf001, tmp_path_factory):
    rows = feeds.read_feed_pages(spark, sf001).collect()
    return _split(spark, rows, schemas.FEED_PAGES, str(tmp_path_factory.mktemp("page-parts")), 4, seed=7)


def test_raw_file_stream_equals_batch(spark, sf001, tmp_path):
    rows = legacy.read_raw_files(spark, sf001).collect()
    paths = _split(spark, rows, schemas.RAW_FILES, str(tmp_path / "parts"), 3, seed=3)
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    root = str(tmp_path / "lake")
    _arrive(paths, landing, 1)
    sr.run_raw_to_formatted(spark, landing, root)
    _arrive(paths, landing, 3)
    out = sr.run_raw_to_formatted(spark, landing, root)
    expected = legacy.raw_to_formatted(spark, sf001)
    assert _bag(sr.read_formatted(spark, out), expected.columns) == _bag(expected, expected.columns)


def _page_per_day(spark):
    """Two made-up days of one list, an id leaving the list in between, as one file each."""
    first = [page("MAL", 1, rest_body([rest_item(i, f"T{i}", score=8.0) for i in (1, 2)]), day="20240601")]
    first += [page("ANI", 1, graphql_body([graphql_item(1, "T1", score=80)]), day="20240601")]
    second = [page("MAL", 1, rest_body([rest_item(i, f"T{i}", score=8.0) for i in (3, 4)]), day="20240602", run_id=2)]
    second += [page("ANI", 1, graphql_body([graphql_item(3, "T3", score=80)]), day="20240602", run_id=2)]
    return [spark.createDataFrame(rows, schemas.FEED_PAGES) for rows in (first, second)]


def _ids(state):
    return sorted((r["doc_id"], r["day"]) for r in state.collect())


def _folder_of_pages(spark, folder):
    """A landed table that is a folder with a file for each of two days."""
    for rows in _page_per_day(spark):
        rows.coalesce(1).write.mode("append").parquet(os.path.join(folder, "feed_pages.parquet"))
    return folder
