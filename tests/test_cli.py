"""The command line runs a job and the daily flow."""

from pyspark.sql import functions as F

from ranklake.__main__ import main
from ranklake.plans import feeds
from ranklake.sources import lake


def test_daily_command_writes_the_lake(spark, sf001, tmp_path):
    root = str(tmp_path / "lake")
    day = feeds.read_feed_pages(spark, sf001).agg({"day": "max"}).first()[0]
    main(["daily", "--tables", sf001, "--root", root, "--day", day, "--run-ts", "2024-07-01 00:00:00"])
    written = lake.read_usage(spark, root, [day]).count()
    assert written == feeds.combine_ratings(spark, sf001).where(F.col("day") == day).count()


def test_backfill_command_completes_every_landed_day(spark, tables_root, tmp_path):
    tables, root = f"{tables_root}/sf0.001", str(tmp_path / "lake")
    main(["backfill", "--tables", tables, "--root", root])
    landed = feeds.read_feed_pages(spark, tables).select("day").distinct().collect()
    assert lake.completed_days(spark, root) == {r["day"] for r in landed}
