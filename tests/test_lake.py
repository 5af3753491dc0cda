"""Sinks read back: daily snapshots, reruns, the index versions, rejects and the legacy zone."""

import collections
import datetime
import os

from pyspark.sql import functions as F
from ranklake.plans import feeds, legacy
from ranklake.sources import lake
from tests.compare import normalise


def _bag(df):
    return collections.Counter(tuple(normalise(r[c]) for c in df.columns) for r in df.collect())


def test_legacy_zone_conversion_round_trips(spark, sf001, tmp_path):
    root = str(tmp_path / "lake")
    legacy.convert_raw_zone(spark, sf001, root)
    expected = legacy.raw_to_formatted(spark, sf001)
    written = lake.read_formatted_feeds(spark, root).select(*expected.columns)
    assert _bag(written) == _bag(expected)
    assert _bag(lake.read_usage(spark, root)) == _bag(legacy.legacy_history_combine(spark, sf001))
    assert os.path.isdir(lake.zone_path(root, "quarantine", "raw_files"))


def test_raw_zone_reads_arrays_and_lines_alike(spark, tmp_path):
    from ranklake.operators import rawzone as rz

    # Made-up records, written once as an indented array and once as JSON Lines.
    records = '[\n  {"id": 1, "title": {"romaji": "Umi", "english": "Sea", "native": "海"}, "averageScore": "N/A",' \
        ' "genres": null, "ranking": 1},\n  {"id": 2, "title": {"romaji": "Mori", "english": null, "native": null},' \
        ' "averageScore": 8.5, "genres": ["A"], "ranking": 2}\n]'
    lines = '{"id": 1, "title": {"romaji": "Umi", "english": "Sea", "native": "海"}, "averageScore": "N/A", "genres": null, "ranking": 1}\n\n' \
        '{"id": 2, "title": {"romaji": "Mori", "english": null, "native": null}, "averageScore": 8.5, "genres": ["A"], "ranking": 2}\n'
    files = spark.createDataFrame(
        [
            ("raw/MAL/top/day=20240101/MAL_top.json", records),
            ("raw/ANI/top/day=20240101/ANI_top.json", lines),
            ("raw/MAL/s1/day=20240101/MAL_s1.json", "[]"),
            ("raw/ANI/s1/day=20240101/ANI_s1.json", '[{"id": 1, "title": '),
        ],
        "path string, content string",
    )
    parsed = rz.parse_files(files)
    rows = rz.formatted_rows(parsed)
    by_source = {s: sorted((r["id"], r["averageScore"], r["title"]["native"]) for r in rows.where(F.col("source") == s).collect()) for s in ("MAL", "ANI")}
    assert by_source["MAL"] == by_source["ANI"] == [(1, None, "海"), (2, 8.5, None)]
    assert rows.where(F.col("list") == "s1").count() == 0
    assert [r["path"] for r in rz.quarantine(parsed).collect()] == ["raw/ANI/s1/day=20240101/ANI_s1.json"]


LATER = datetime.datetime(2024, 6, 15)


def _index(spark, root):
    return {r["doc_id"]: r["ranking_MAL"] for r in lake.read_index_state(spark, root).collect()}


def test_partitions_are_written_by_more_than_one_task(spark, tmp_path):
    lake.write_partitions(spark.range(40).withColumn("part", F.col("id") % 20), str(tmp_path / "table"), ["part"])
    files = [f.name for f in (tmp_path / "table").glob("part=*/part-*.parquet")]
    assert len(files) == 20
    assert len({name.split("-")[1] for name in files}) > 1
