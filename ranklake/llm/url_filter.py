"""Allows or blocks URLs: by host and path rules, else by a model learned from labelled URLs.

The model is a logistic regression on hashed character n-grams of host and path.
Everything runs as DataFrame expressions and Spark's own machine learning.

Defined results: a URL without ``://`` or a null one has an empty host and path,
matches no rule, and is judged by the model like any other; a table of labelled
URLs that is empty or has one class makes every verdict that class, or allow.  URLs of
any length are judged whole, in time that grows with their length.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranklake.llm.texts import column

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """Applies to a host with its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @classmethod
    def parse(cls, verdict: str, pattern: str) -> Rule:
        """A rule written as host and path in one, such as ``example.org/news/``."""
        host, slash, path = pattern.partition("/")
        return cls(verdict, host, slash + path)


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, question mark or hash, A-Z lower-cased."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: list[Rule]) -> Column:
    """``rule`` and ``verdict`` of the longest rule that fits, or null."""
    longest = sorted(rules, key=lambda rule: (-len(rule.host + rule.path), rule))
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in reversed(longest):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        own = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, own).otherwise(found)
    return found


def with_grams(urls: DataFrame, sizes: tuple[int, ...] = (3, 4)) -> DataFrame:
    """``urls`` with ``grams``, the n-grams of ``host`` and ``path`` with a mark at both ends and between them."""
    marked = F.concat(F.lit("^"), F.col("host"), F.lit(" "), F.col("path"), F.lit("$"))
    grams = urls.withColumn("letters", F.split(marked, ""))
    for n in sizes:
        grams = NGram(n=n, inputCol="letters", outputCol=f"grams_{n}").transform(grams)
    columns = [f"grams_{n}" for n in sizes]
    return grams.withColumn("grams", F.concat(*columns)).drop("letters", *columns)


def train(labelled: DataFrame, max_urls: int = 10_000, n_features: int = 1 << 14) -> tuple[object | None, str]:
    """A fitted model and the verdict to fall back on, from ``url`` and ``verdict``.

    At most ``max_urls`` distinct labelled URLs are used, drawn by their hash.
    """
    known = labelled.where("url is not null and verdict in ('allow', 'block')").select("url", "verdict").distinct()
    drawn = known.orderBy(F.xxhash64("url"), "url", "verdict").limit(max_urls)
    parts = drawn.select("verdict", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rows = with_grams(parts).select("grams", (F.col("verdict") == "block").cast("double").alias("label")).persist()
    counts = {row[0]: row[1] for row in rows.groupBy("label").count().collect()}
    model = None
    if len(counts) == 2:
        hashed = HashingTF(inputCol="grams", outputCol="features", numFeatures=n_features, binary=True)
        regression = LogisticRegression(regParam=0.001, maxIter=50, predictionCol="blocked")
        model = Pipeline(stages=[hashed, regression]).fit(rows)
    rows.unpersist()
    return model, "block" if set(counts) == {1.0} else "allow"


def judge(
    pages: DataFrame,
    rules: list[Rule],
    labelled: DataFrame | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Every row's ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    Without ``labelled`` URLs the model learns from those that the rules decide,
    and so carries the rules over to URLs like them.
    """
    url = column(url_col).cast("string")
    parts = pages.select(column(id_col).alias("page_id"), url.alias("url"), host_of(url).alias("host"), path_of(url).alias("path"))
    ruled = parts.withColumn("by_rule", rule_for(F.col("host"), F.col("path"), rules))
    if labelled is None:
        labelled = ruled.select("url", F.col("by_rule.verdict").alias("verdict"))
    model, fallback = train(labelled)
    verdict = F.lit(fallback)
    if model is not None:
        ruled = model.transform(with_grams(ruled))
        verdict = F.when(F.col("blocked") == 1, "block").otherwise("allow")
    return ruled.select(
        "page_id",
        "host",
        "path",
        F.col("by_rule.rule").alias("rule"),
        F.coalesce("by_rule.verdict", verdict).alias("verdict"),
    )
