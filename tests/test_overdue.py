"""Warnings about late feeds while pages arrive late, repeated and in any order (made-up pages)."""

import datetime

from ranklake import schemas
from ranklake.streaming.overdue import OverdueFeeds
from tests.pagebuilder import graphql_body, graphql_item, page, rest_body, rest_item

START = datetime.datetime(2024, 6, 14)
USABLE = {"MAL": rest_body([rest_item(1, "A")]), "ANI": graphql_body([graphql_item(1, "A")])}


def _page(source, hour, list_name="top", body=None, **more):
    # A page is fetched one second after its run starts.
    started = START + datetime.timedelta(hours=hour, seconds=-1)
    return page(source, 1, USABLE[source] if body is None else body, list_name=list_name, started=started, **more)


def _land(spark, folder, number, rows):
    spark.createDataFrame(rows, schemas.FEED_PAGES).coalesce(1).write.parquet(f"{folder}/part-{number}")


def test_a_batch_run_twice_changes_nothing(spark, tmp_path):
    feeds = OverdueFeeds(spark, str(tmp_path))
    batch = spark.createDataFrame([_page("ANI", 0), _page("MAL", 30)], schemas.FEED_PAGES)
    feeds.process(batch, 0)
    once = feeds.warnings().collect()
    feeds.process(batch, 0)
    assert feeds.warnings().collect() == once and len(once) == 1
