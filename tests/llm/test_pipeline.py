"""The corpus pipeline, stage by stage, and the labels and thresholds of the corpus queries."""

from collections import Counter

import corpus_pipeline
from pyspark.sql import functions as F

from ranklake.llm import queries
from ranklake.llm.byte_bpe import ByteBPE
from tests.llm.conftest import prose


def _write(docs, labels, folder):
    docs.write.parquet(f"{folder}/documents.parquet")
    labels.write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_stages_keep_what_they_should(spark, odd_docs, tmp_path):
    base = {i: prose(i, 2000 if i == 5 else 80 + i) for i in range(20)}
    copies = {100: base[3].upper(), 101: base[3], 102: base[4]}
    near = {200: base[5] + " end"}
    texts = base | copies | near
    rows = [(i, text, None, "ab"[i % 2], None, "x", None) for i, text in texts.items()]
    docs = spark.createDataFrame(rows, odd_docs.schema)
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    folder = _write(docs, labels, tmp_path)
    ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        docs = kept.checkpoint()
        ids[name] = Counter(row.doc_id for row in docs.collect())
    assert ids["quality classifier"] == Counter(list(texts))  # without labels nothing is known to be poor
    assert ids["exact dedup"] == Counter(texts.keys() - {3, 100, 4})
    assert ids["near-duplicate removal"] == ids["exact dedup"] - Counter([200])
    assert ids["source mixing"].keys() <= ids["near-duplicate removal"].keys()
    assert 1 <= max(ids["source mixing"].values()) <= 3
    tokens, codec = corpus_pipeline.run(spark, folder).collect(), ByteBPE.from_folder()
    assert Counter(row.doc_id for row in tokens) == ids["source mixing"]
    assert all(codec.decode_ids(row.ids) == texts[row.doc_id].encode() and row.n_tokens == len(row.ids) for row in tokens)


def test_pipeline_takes_odd_rows_and_empty_tables(spark, odd_docs, no_docs, tmp_path):
    labels = spark.createDataFrame([(1, 1, 0), (7, 0, 0)], "doc_id bigint, quality int, toxic int")
    known = {row.doc_id for row in odd_docs.collect()}
    assert {row.doc_id for row in corpus_pipeline.run(spark, _write(odd_docs, labels, tmp_path / "odd")).collect()} <= known
    assert corpus_pipeline.run(spark, _write(no_docs, labels, tmp_path / "none")).count() == 0


def test_held_out_labels(spark):
    import zlib

    ids = spark.range(200).select("id", queries.held_out(F.col("id")).alias("out")).collect()
    assert [row.out for row in ids] == [zlib.crc32(str(row.id).encode()) % 5 == 0 for row in ids]
    assert (queries.MIN_QUALITY, queries.SOURCE_WEIGHTS) == (0.3, [5, 2, 1])
