"""The corpus operators applied to whole tables of a data folder.

Each function takes ``(spark, data_dir)`` and derives report columns, such as digests
and counts, from what its operator returns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklake.llm import (
    exact_dedup,
    filter_audit,
    html_text,
    line_dedup,
    mixing,
    quality_model,
    quality_rules,
    simhash,
    url_filter,
)
from ranklake.llm.byte_bpe import ByteBPE
from ranklake.llm.warc import Archives
from ranklake.session import scratch_root

#: Sources take these weights in turn.
SOURCE_WEIGHTS = [5, 2, 1]

URL_RULES = [
    url_filter.Rule.parse("allow", "org/"),
    url_filter.Rule.parse("block", "example.org/es/"),
    url_filter.Rule.parse("block", "example.org/en/1"),
    url_filter.Rule.parse("allow", "com/fr/"),
    url_filter.Rule.parse("block", "com/de/"),
]

#: Documents that score less are of low quality.
MIN_QUALITY = 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training, to measure the classifier."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups documents whose SimHash fingerprints chains of at most 4 bits connect."""
    return simhash.near_duplicate_groups(_table(spark, data_dir, "documents"), words=4, distance=4)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracts the main text of every page."""
    return html_text.extract(_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups documents with equal texts and names the one that stays."""
    return exact_dedup.exact_duplicates(_table(spark, data_dir, "documents"))


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes every text, decodes it again, and reports lengths and digests of both."""
    coded = ByteBPE.from_folder().encode(_table(spark, data_dir, "documents"), ["doc_id"], decoded=True)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return coded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def unshared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drops lines of at least 20 characters that 3 or more documents share, but in the last of them."""
    cleaned = line_dedup.drop_shared_lines(_table(spark, data_dir, "documents"), min_docs=3, min_chars=20)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mixes the sources by weight and reports the words taken of each document."""
    mixed = mixing.mix(_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return mixed.select("doc_id", "source", "size", "source_size", "target", "taken")


def rule_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies the quality rules to every document."""
    return quality_rules.check_quality(_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives every page, reads all records back and reports them."""
    pages = _table(spark, data_dir, "pages")
    archives = Archives(spark, scratch_root(spark, "warc"))
    kind = pages.schema["page_id"].dataType
    return archives.read(archives.write(pages)).select(
        F.col("record_id").cast(kind).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allows or blocks every page's URL."""
    return url_filter.judge(_table(spark, data_dir, "pages"), URL_RULES)


def quality_model_for(docs: DataFrame, labels: DataFrame) -> quality_model.QualityModel:
    """A quality model of ``docs`` that has not seen the held-out labels."""
    return quality_model.train(docs, labels.where(~held_out(F.col("doc_id"))))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every document's quality with a model trained on the labels that are not held out."""
    docs = _table(spark, data_dir, "documents")
    scored = quality_model_for(docs, _table(spark, data_dir, "labels")).score(docs, ["doc_id"])
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five text filters removes from each source, at each step of every order of the filters."""
    cells = filter_audit.mask_cells(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    return filter_audit.audit(cells)
