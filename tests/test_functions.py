"""Column functions on small rows built here, including odd ones."""

import datetime
import json

from pyspark.sql import functions as F

from ranklake.functions import (
    array_pluck,
    blank_anomaly,
    day_key,
    field,
    field_absent,
    field_null,
    field_number,
    first_match,
    json_encode,
    score_or_default,
    week_start,
)


def test_first_match_is_exact_and_takes_the_first(spark):
    df = spark.createDataFrame(
        [([("English", "A"), ("English", "B"), ("english", "C")],), ([],), (None,)],
        "t array<struct<type:string,title:string>>",
    )
    got = [r[0] for r in df.select(first_match(F.col("t"), "type", "English", "title")).collect()]
    assert got == ["A", None, None]


def test_array_pluck_keeps_order_and_repeats(spark):
    df = spark.createDataFrame([([("b",), ("a",), ("b",)],)], "g array<struct<name:string>>")
    assert df.select(array_pluck(F.col("g"), "name")).first()[0] == ["b", "a", "b"]


def test_absent_null_and_number_stay_apart(spark):
    df = spark.createDataFrame([('{"s": 9.1}',), ('{"s": null}',), ("{}",), ('{"s": "N/A"}',)], "j string")
    v = F.parse_json("j")
    rows = df.select(
        field_number(v, "$.s").alias("n"),
        field_null(v, "$.s").alias("isnull"),
        field_absent(v, "$.s").alias("absent"),
        F.to_json(score_or_default(v, "$.s")).alias("three_way"),
        field(v, "$.s", "string").alias("text"),
    ).collect()
    assert [(r["n"], r["isnull"], r["absent"]) for r in rows] == [
        (9.1, False, False), (None, True, False), (None, False, True), (None, False, False)
    ]
    assert [json.loads(r["three_way"]) for r in rows] == [9.1, None, "N/A", "N/A"]


def test_blank_anomalies(spark):
    values = ["ok", "", " lead", "trail ", "two  blanks", "tab\tinside", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert [r[0] for r in df.select(blank_anomaly(F.col("v"))).collect()] == [
        False, True, True, True, True, False, False
    ]


def test_day_and_week_keys(spark):
    df = spark.createDataFrame([(datetime.datetime(2024, 6, 16, 23, 59), "20240616")], "ts timestamp, d string")
    row = df.select(day_key(F.col("ts")).alias("k"), week_start(F.col("d")).alias("w")).first()
    assert (row["k"], row["w"]) == ("20240616", "20240610")


def test_json_encode_keeps_nulls_and_unicode(spark):
    df = spark.createDataFrame([("星の旅", None, ["a"])], "t string, s double, g array<string>")
    text = df.select(json_encode(F.struct("t", "s", "g"))).first()[0]
    assert "星の旅" in text and json.loads(text) == {"t": "星の旅", "s": None, "g": ["a"]}
