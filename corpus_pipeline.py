"""Turns raw documents into token ids for training.

The stages in turn: drop documents of low quality, keep one of equal texts, keep one
of each group of near-duplicates, mix the sources to their weights, and encode.
``run`` stores each stage's result as Parquet in the shared checkpoint folder and
reads it again for the next, so a lost executor costs no earlier stage.

A stage takes ``(spark, docs, data_dir)``; all but the last return the columns of
``docs``, whatever further columns there are.  Documents without an id stay in every
stage that finds no equal text with one; rows that repeat an id stay or go together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklake.llm import exact_dedup, mixing, simhash
from ranklake.llm.byte_bpe import ByteBPE
from ranklake.llm.queries import MIN_QUALITY, SOURCE_WEIGHTS, quality_model_for
from ranklake.session import stash


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality_model_for(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.where(model.probability(docs["text"]) >= MIN_QUALITY)


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts: that with the largest id."""
    return _with_ids(docs, exact_dedup.exact_duplicates(docs).where("kept"))


def keep_one_of_near(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest id."""
    groups = simhash.near_duplicate_groups(docs, words=4, distance=4)
    return _with_ids(docs, groups.where("doc_id is null or doc_id = component_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Whole documents drawn to the sources' weights; a document drawn again is repeated."""
    drawn = mixing.mix(docs, SOURCE_WEIGHTS).groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0")
    repeated = drawn.select("doc_id", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies")).alias("copy"))
    return docs.alias("own").join(repeated, docs["doc_id"].eqNullSafe(repeated["doc_id"])).select("own.*")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's id, token ids and their number."""
    ids = ByteBPE.from_folder().encode(docs, ["doc_id"])
    return ids.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), "ids")


def _with_ids(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    ids = chosen.select(F.col("doc_id").alias("chosen_id"))
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["chosen_id"]), "left_semi")


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", keep_distinct),
    ("near-duplicate removal", keep_one_of_near),
    ("source mixing", mix_sources),
    ("token encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stash(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
