"""Periodic runs, fingerprints of rare features and the filter audit against brute force over small rows."""

import random

import duckdb
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ranklake.llm import filter_audit, periodic_runs, rare_features
from tests.llm.conftest import prose


def _runs(words, min_words):
    """All runs, by comparing every word with every later one."""
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start < len(words) - period:
            stop = start
            while stop < len(words) - period and words[stop] == words[stop + period]:
                stop += 1
            if stop - start >= period and stop - start + period >= min_words:
                run = words[start : stop + period]
                if not any(run[d:] == run[:-d] for d in range(1, period)):
                    found.append((start, len(run), period))
            start = stop + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


_few_words = st.lists(st.sampled_from([b"a", b"b"]), min_size=1, max_size=5)
_nested = st.recursive(
    _few_words,
    lambda inner: st.tuples(inner, st.integers(1, 6), inner).map(lambda t: (t[0] * t[1] + t[2])[:150]),
    max_leaves=8,
)


@settings(max_examples=400, deadline=None)
@given(st.lists(_nested, max_size=4), st.sampled_from([4, 12]), st.sampled_from([8, 16]))
def test_all_runs_are_found(texts, min_words, direct):
    # Few direct lags, so that short texts also reach the scales.
    assert periodic_runs.runs_of(texts, min_words, direct) == [_runs(words, min_words) for words in texts]


def test_runs_in_long_texts():
    rng = random.Random(4)
    words = prose(3, 900).encode().split()
    for period, times in ((1, 40), (47, 3), (300, 2), (133, 4)):
        at = rng.randrange(len(words))
        words[at:at] = prose(period, period).encode().split() * times
    assert periodic_runs.runs_of([words, words[:100]]) == [_runs(words, 12), _runs(words[:100], 12)]
    ends = [b"a", b"b"] * 150 + [b"b"] + [b"a", b"b"] * 150  # two touching runs make one of every odd period
    assert periodic_runs.runs_of([ends]) == [_runs(ends, 12)]


def test_runs_of_rows(spark, odd_docs, no_docs):
    found = periodic_runs.find_runs(odd_docs, ["doc_id", "text", "id"]).collect()
    assert len(found) == odd_docs.count()
    for row in found:
        words = (row.text or "").encode().split()
        runs = _runs(words, 12) if len(words) < 5000 else []
        assert [tuple(run) for run in row.runs] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed.encode() == b" ".join(word for i, word in enumerate(words) if i not in dropped)
    assert {row.collapsed for row in found if row.doc_id == 12} == {"la"}
    assert periodic_runs.find_runs(no_docs, ["doc_id"]).count() == 0


def _entropy_step(window):
    counts = [window.count(byte) for byte in set(window)]
    sums = sum(int(rare_features._WEIGHTS[n]) for n in counts)
    whole = int(rare_features._WEIGHTS[rare_features.WINDOW])
    return (whole - sums) * (rare_features.STEPS - 1) // whole


@settings(deadline=None)
@given(st.binary(min_size=32, max_size=200) | st.text("ab ", min_size=32, max_size=200).map(str.encode))
def test_entropy_of_each_window(data):
    size = rare_features.WINDOW
    found = rare_features._entropies(rare_features.np.frombuffer(data, "u1")).tolist()
    assert found == [_entropy_step(data[i : i + size]) for i in range(len(data) - size + 1)]


def test_fingerprints_tell_shared_text(spark, odd_docs, no_docs):
    texts = [prose(i, 300 + 40 * i) for i in range(20)]
    rows = [(i, text) for i, text in enumerate(texts)] + [(100 + i, text[: len(text) * 3 // 4] + prose(i + 50, 90)) for i, text in enumerate(texts)]
    docs = odd_docs.unionByName(spark.createDataFrame([(i, text, *[None] * 5) for i, text in rows], odd_docs.schema))
    ranks = rare_features.rarity(docs)
    assert sorted(ranks) == list(range(rare_features.STEPS))
    found = rare_features.fingerprint(docs, ["doc_id", "text"], ranks).collect()
    of_text = {row.text or "": row.fingerprint for row in found}
    assert all(of_text[row.text or ""] == row.fingerprint for row in found)
    assert [text for text, own in of_text.items() if not own] == [""]
    # The same texts among others, and thus at other places in a batch.
    assert rare_features.fingerprints_of([rows[3][1].encode()], rare_features.np.array(ranks)) == [of_text[rows[3][1]]]
    prints = [of_text[text] for _, text in rows]
    pairs = spark.createDataFrame([(a, b, i % 20 == j % 20) for i, a in enumerate(prints) for j, b in enumerate(prints)], "a string, b string, near boolean")
    for row in pairs.select("*", rare_features.likeness(pairs.a, pairs.b).alias("likeness")).collect():
        assert row.likeness == 1 if row.a == row.b else row.likeness > 0.4 if row.near else row.likeness < 0.1
    assert rare_features.alike("", prints[0]) == 0 and rare_features.alike("", "") == 1
    assert rare_features.rarity(no_docs) and rare_features.fingerprint(no_docs, ["doc_id"], ranks).count() == 0


@pytest.fixture
def audited(spark, odd_docs):
    rng = random.Random(1)
    texts = [" ".join(rng.choices(["Ab", "c", "d|", "e", *prose(5, 60).split()], k=rng.randrange(30, 90))) for _ in range(60)]
    rows = [(1000 + i, rng.choice(texts), None, rng.choice(["x", "y", None]), None, None, None) for i in range(150)]
    docs = odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"]).unionByName(spark.createDataFrame(rows, odd_docs.schema))
    labels = spark.createDataFrame([(1000 + i, i % 2, int(i % 7 == 0)) for i in range(100)], "doc_id bigint, quality int, toxic int")
    return docs, labels


def test_audit_equals_its_sql(audited):
    documents, labels = [table.toPandas() for table in audited]
    con = duckdb.connect()
    con.register("documents", documents.astype({"text": object}).where(documents.notna(), None))
    con.register("labels", labels)
    expected = con.sql(filter_audit.AUDIT_SQL).df()
    found = filter_audit.audit(filter_audit.mask_cells(*audited)).toPandas()
    key = ["part", "filter_order", "step"]
    assert len(found) == 120 * 5 * found.part.nunique()
    pd.testing.assert_frame_equal(
        found.sort_values(key, ignore_index=True), expected[found.columns].sort_values(key, ignore_index=True), check_dtype=False
    )


def test_audit_of_odd_rows(spark, odd_docs, no_docs, audited):
    labels = audited[1]
    cells = filter_audit.mask_cells(odd_docs, labels.unionAll(labels))
    first = {row.filter_order: row for row in filter_audit.audit(cells).where("step = 1").groupBy("filter_order").sum().collect()}
    assert all(row["sum(kept)"] + row["sum(removed)"] == odd_docs.count() for row in first.values())
    # Two rows without a text or id, one repeated row, and an empty text beside a null one.
    copies = odd_docs.count() - odd_docs.fillna({"text": ""}).select("text").distinct().count()
    assert first["EABCD"]["sum(removed)"] == copies
    assert filter_audit.audit(filter_audit.mask_cells(no_docs, labels)).count() == 0
