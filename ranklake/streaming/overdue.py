"""Warns while pages stream in that one feed of a list-day has landed and the other is late.

The combined table of a list-day waits for both feeds.  Each micro-batch keeps, per
list-day, when each feed's first usable page arrived, and the latest arrival
of any page, which serves as the clock.  These are smallest and largest values: pages may
arrive late, repeated and in any order, and a batch that is run again after a stop
changes nothing.  No watermark is needed, so no late page is lost.

After every batch the warnings are written anew.  A feed appears in them with the first
batch that shows it is overdue, and leaves them when a late page proves that it was in time.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklake.operators.pages import with_items
from ranklake.session import stash
from ranklake.sources import fs, lake

LANDINGS = "list string, day string, MAL timestamp, ANI timestamp, seen timestamp"
WARNINGS = "list string, day string, source string, waiting_since timestamp, due_at timestamp, landed_at timestamp"


def landings(pages: DataFrame) -> DataFrame:
    """When the first usable page of each feed arrived, and the last page of any kind, per list-day."""
    usable = with_items(pages).withColumn("usable", F.col("state") == "ok")

    def first(source: str):
        return F.min(F.when(F.col("usable") & (F.col("source") == source), F.col("fetched_at"))).alias(source)

    return usable.groupBy("list", "day").agg(first("MAL"), first("ANI"), F.max("fetched_at").alias("seen"))


def overdue(landed: DataFrame, hours: int) -> DataFrame:
    """Feeds that came, or are still missing, more than ``hours`` after the other feed of their list-day."""
    clock = landed.agg(F.max("seen")).first()[0]
    since = F.least("MAL", "ANI")
    waiting = landed.where(since.isNotNull()).select(
        "list",
        "day",
        F.when(F.col("MAL") == since, "ANI").otherwise("MAL").alias("source"),
        since.alias("waiting_since"),
        F.timestamp_add("HOUR", F.lit(hours), since).alias("due_at"),
        F.when(F.col("MAL").isNotNull() & F.col("ANI").isNotNull(), F.greatest("MAL", "ANI")).alias("landed_at"),
    )
    return waiting.where(F.coalesce("landed_at", F.lit(clock)) > F.col("due_at"))


class OverdueFeeds:
    """Keeps the warnings under ``root`` current as pages land."""

    def __init__(self, spark: SparkSession, root: str, hours: int = 24):
        self.spark = spark
        self.hours = hours
        self.landed = os.path.join(root, "landings")
        self.warned = os.path.join(root, "overdue")
        self.checkpoint = os.path.join(root, "_checkpoints", "overdue")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """foreachBatch handler: adds the batch's arrivals, rewriting only the days it touches."""
        new = stash(landings(batch), "new-landings")
        days = [r["day"] for r in new.select("day").distinct().collect()]
        if fs.exists(self.spark, self.landed):
            new = new.unionByName(self._landings().where(F.col("day").isin(days)))
        merged = new.groupBy("list", "day").agg(
            F.min("MAL").alias("MAL"), F.min("ANI").alias("ANI"), F.max("seen").alias("seen")
        )
        lake.write_partitions(stash(merged, "landings"), self.landed, ["day"])
        warnings = overdue(self._landings(), self.hours)
        warnings.write.mode("overwrite").parquet(os.path.join(self.warned, f"{batch_id:09d}"))

    def _landings(self) -> DataFrame:
        return self.spark.read.schema(LANDINGS).parquet(self.landed)

    def run(self, pages: DataFrame) -> None:
        """Runs over everything available, then stops; the next run goes on from there."""
        query = (
            pages.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def warnings(self) -> DataFrame:
        """The warnings as of the last finished batch."""
        done = [b for b in fs.list_names(self.spark, self.warned) if fs.exists(self.spark, f"{self.warned}/{b}/_SUCCESS")]
        if not done:
            return self.spark.createDataFrame([], WARNINGS)
        return self.spark.read.schema(WARNINGS).parquet(os.path.join(self.warned, done[-1]))
