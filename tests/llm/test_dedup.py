"""Exact, near and line dedup against brute force over small rows."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from ranklake.llm import exact_dedup, line_dedup, simhash
from ranklake.llm.cuckoo import CuckooFilter
from tests.llm.conftest import prose

BLANKS = " \t\n\r\x0b\x0c"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@given(st.binary(max_size=300), st.binary(max_size=300))
def test_fingerprints_compose(a, b):
    assert exact_dedup.fingerprint(a).then(exact_dedup.fingerprint(b)) == exact_dedup.fingerprint(a + b)


def test_fingerprint_of_many_chunks():
    text = prose(1, 60_000).encode()
    cut = exact_dedup.CHUNK + 17
    assert len(text) > 4 * exact_dedup.CHUNK
    assert exact_dedup.fingerprint(text[:cut]).then(exact_dedup.fingerprint(text[cut:])) == exact_dedup.fingerprint(text)


def test_exact_duplicates(odd_docs):
    groups = defaultdict(list)
    rows = [(r.doc_id, (r.text or "").translate(LOWER)) for r in odd_docs.collect()]
    for doc_id, text in rows:
        groups[text].append(doc_id)
    expected = []
    for doc_id, text in rows:
        keep = max((i for i in groups[text] if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected.append((doc_id, keep, len(groups[text]), doc_id == keep, digest))
    found = [tuple(r) for r in exact_dedup.exact_duplicates(odd_docs).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_texts_under_one_fingerprint_are_told_apart(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "aaa"), (2, "bbb"), (3, "AAA"), (4, "ccc")], "doc_id bigint, text string")
    # A hash that is the same for all texts makes every text of three letters a collision.
    monkeypatch.setattr(exact_dedup.Fingerprint, "packed", lambda self: 7)
    found = {r.doc_id: (r.keep_id, r.group_size) for r in exact_dedup.exact_duplicates(docs).collect()}
    assert found == {1: (3, 2), 2: (2, 1), 3: (3, 2), 4: (4, 1)}


def _simhash(text, words):
    tokens = [w for w in _split(text.translate(LOWER)) if w]
    if not tokens:
        return 0
    shingles = [" ".join(tokens[i : i + words]) for i in range(max(1, len(tokens) - words + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _split(text):
    for blank in BLANKS[1:]:
        text = text.replace(blank, " ")
    return text.split(" ")


def _components(prints, distance):
    """Smallest id in reach of each id, by comparing all pairs."""
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if bin(prints[a] ^ prints[b]).count("1") <= distance and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_near_duplicate_groups(spark, odd_docs):
    near = [(100 + i, prose(7, 400) + " " + prose(200 + i, i), None, None, None, None, None) for i in range(12)]
    docs = odd_docs.unionByName(spark.createDataFrame(near, odd_docs.schema))
    prints = {r.doc_id: _simhash(r.text or "", 4) for r in docs.collect() if r.doc_id is not None}
    label = _components(prints, 4)
    assert len({label[i] for i in range(100, 112)}) < 12
    for row in simhash.near_duplicate_groups(docs).collect():
        assert row.component_id == label.get(row.doc_id)
        if row.doc_id is not None:
            assert row.fingerprint == f"{prints[row.doc_id]:016x}"


def test_links_of_crowded_buckets(spark):
    rng = np.random.default_rng(5)
    centres = rng.integers(-(2**63), 2**63 - 1, 3)
    values = sorted({int(c) ^ int(sum(1 << int(b) for b in rng.choice(63, 3))) for c in centres for _ in range(60)})
    prints = spark.createDataFrame(list(enumerate(values)), "id bigint, simhash bigint")
    label = _components({i: v % 2**64 for i, v in enumerate(values)}, 4)
    for bucket_rows in (simhash.BUCKET_ROWS, 5):  # the second cuts buckets into blocks
        found = {i: i for i in label}
        edges = [(r.src, r.dst) for r in simhash.links(prints, 4, bucket_rows).collect()]
        for _ in label:
            for a, b in edges:
                found[a] = found[b] = min(found[a], found[b])
        assert found == label


def test_thresholds_add_up_and_every_close_pair_is_probed():
    rng = np.random.default_rng(3)
    bits = rng.integers(0, 2, (500, 64)).astype(float)
    bits[:, 1] = bits[:, 0]  # two correlated bits
    for n in (500, 10**6, 10**10):
        masks = simhash.plan_probes(n, bits.T @ bits * n / 500, 4)
        for _ in range(300):
            flips = sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 5), replace=False))
            assert any(mask & flips == 0 for mask in masks)


def _lines_expected(rows, min_docs=3, min_chars=20):
    key = lambda line: line.strip(BLANKS).translate(LOWER)
    held = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_chars:
                held[key(line)].add(-1 if doc_id is None else doc_id)
    out = []
    for doc_id, text in rows:
        own = -1 if doc_id is None else doc_id
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(held[key(x)]) < min_docs or max(held[key(x)]) == own]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def test_lines_are_dropped_and_come_back_when_documents_go(spark, odd_docs, tmp_path):
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()]
    index = line_dedup.LineIndex(spark, str(tmp_path / "index"), shards=4)
    first, rest = odd_docs.where("doc_id <= 4 or doc_id is null"), odd_docs.where("doc_id > 4")
    index.insert(first.distinct())
    index.insert(rest)
    found = [tuple(r) for r in index.clean(odd_docs).collect()]
    assert sorted(found, key=str) == _lines_expected(rows)
    assert sum(r[3] for r in found) > 0

    index.delete(odd_docs.where("doc_id in (5, 6)"))
    left = odd_docs.where("doc_id is null or doc_id not in (5, 6)")
    found = [tuple(r) for r in index.clean(left).collect()]
    assert sorted(found, key=str) == _lines_expected([r for r in rows if r[0] not in (5, 6)])


def test_line_index_grows_its_shards_and_repeats_a_stopped_change(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_LINES", 4)
    rows = [(i, "\n".join(f"line number {n} of many documents" for n in range(i % 4, 12, 1 + i % 2))) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    index = line_dedup.LineIndex(spark, str(tmp_path / "index"), min_docs=4, shards=1)
    index.insert(docs.where("doc_id < 5"))

    def stop(version):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(index, "_shards", stop)
        index.insert(docs.where("doc_id >= 5"))
    index.insert(docs.where("doc_id >= 5"))
    assert index._shards(0) < index._shards(1)
    found = [tuple(r) for r in index.clean(docs).collect()]
    assert sorted(found, key=str) == _lines_expected(rows, min_docs=4)


def test_cuckoo_filter_takes_and_returns_keys():
    keys = [hashlib.md5(b"%d" % i).digest() for i in range(6000)]
    table = CuckooFilter()
    table.insert(keys[:4000])
    table = CuckooFilter(table.to_bytes())
    assert table.contains(keys[:4000]).all()
    assert table.contains(keys[4000:]).mean() < 0.01
    table.delete(keys[:2000])
    assert table.contains(keys[2000:4000]).all()
    assert table.contains(keys[:2000]).mean() < 0.01


def test_empty_tables(no_docs):
    assert exact_dedup.exact_duplicates(no_docs).count() == 0
    assert simhash.near_duplicate_groups(no_docs).count() == 0
    assert line_dedup.drop_shared_lines(no_docs).count() == 0
