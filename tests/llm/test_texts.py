"""Tokens, mixing and quality over small rows."""

import re

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ranklake.llm import byte_bpe, mixing, quality_model, quality_rules
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def codec():
    return byte_bpe.ByteBPE.from_folder()


@pytest.fixture(scope="module")
def library(codec):
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=codec.ranks, special_tokens={})


def test_perfect_hash_is_minimal(codec):
    assert sorted(codec.whole.slots) == list(range(len(codec.tokens)))
    assert all(codec.whole.number(token) == rank for rank, token in enumerate(codec.tokens))
    assert codec.whole.number(b"not a token at all") is None


def test_ids_equal_the_library_s(codec, library):
    @settings(max_examples=300, deadline=None)
    @given(st.text(st.characters(exclude_categories=["Cs"]) | st.sampled_from(" \t\n'sd\x1c\x85\xa0\u3000"), max_size=60))
    def equal(text):
        assert codec.encode_text(text).tolist() == library.encode_ordinary(text)

    equal()
    for text in ("ab" * 20_000, " " * 3000 + "x", "<|endoftext|>"):
        assert codec.encode_text(text).tolist() == library.encode_ordinary(text)


def test_round_trip(codec, library, odd_docs):
    coded = codec.decode(codec.encode(odd_docs, ["doc_id", "text", "id"]))
    rows = coded.collect()
    assert len(rows) == odd_docs.count()
    assert sorted(map(str, codec.encode(odd_docs, ["doc_id", "text", "id"], decoded=True).collect())) == sorted(map(str, rows))
    for row in rows:
        assert row.ids == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def test_mix_meets_targets(spark, odd_docs):
    rows = [(i, prose(i, 5 + i % 40), None, "abcd"[i % 11 % 4], None, None, None) for i in range(1000, 1600)]
    docs = spark.createDataFrame(rows, odd_docs.schema).unionByName(odd_docs)
    mixed = mixing.mix(docs, [5, 2, 1], block_rows=50).toPandas()
    assert len(mixed) == docs.count()
    sizes = {r.doc_id: len(WORD.findall(r.text or "")) for r in docs.collect() if r.doc_id is not None}
    assert all(sizes[int(i)] == n for i, n in zip(mixed.doc_id, mixed["size"]) if i == i)
    per = mixed.fillna({"source": "~"}).groupby("source").agg(
        size=("size", "sum"), target=("target", "max"), taken=("taken", "sum"), told=("source_size", "max")
    )
    assert (per["size"] == per.told).all()
    assert ((per.taken - per.target).abs() <= 1).all()
    assert per.target.sum() == pytest.approx(per["size"].sum())
    assert (mixed.taken <= 3 * mixed["size"]).all()
    again = mixing.mix(docs.repartition(7), [5, 2, 1], block_rows=50).toPandas()
    columns = ["doc_id", "size", "taken"]
    assert mixed[columns].sort_values(columns).values.tolist()[:600] == again[columns].sort_values(columns).values.tolist()[:600]


def test_shares_stop_at_their_limits(spark):
    sources = spark.createDataFrame([(10, 5.0), (100, 2.0), (1000, 1.0), (0, 5.0)], "source_size bigint, weight double")
    found = {r.source_size: r.target for r in mixing.share_by_weight(sources).collect()}
    assert found == {10: 30.0, 100: 300.0, 1000: 780.0, 0: 0.0}


def _counts(text):
    words = WORD.findall(text)
    places = {}
    for i in range(len(words) - 4):
        places.setdefault(tuple(words[i : i + 5]), []).append(i)
    covered = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    symbols = sum(text.count(s) for s in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


@settings(deadline=None)
@given(st.text(st.sampled_from("aab é\x01\n #|") | st.characters(exclude_categories=["Cs"]), max_size=200))
def test_rule_counts(text):
    assert quality_rules.measure(text.encode())[:5] == _counts(text)


def test_rules_drop_what_diverges(spark, odd_docs):
    common = "the of and to in is that it was for on are as with be by at this from a".split()
    clean = [" ".join(w for pair in zip(prose(i, 150).split(), common * 8) for w in pair) for i in range(30)]
    # Made-up text whose words carry symbols stands for a page that was not decoded.
    texts = clean + [" ".join(f"{word}***" for word in prose(500, 200).split())]
    rows = [(i, text, "en", None, None, None, None) for i, text in enumerate(texts, start=1000)]
    docs = spark.createDataFrame(rows, odd_docs.schema).unionByName(odd_docs)
    kept = {r.doc_id: r.kept for r in quality_rules.check_quality(docs).collect()}
    assert all(kept[i] for i in range(1000, 1030))
    assert not any(kept[i] for i in (1030, 7, 8, 9, 12))


#: Common words about as often as French has them, with its accents.
FRENCH = "de la à le de les été et de la même des en de un déjà du une le la où est que de après pour qui très et au été sur la"


def _sentences(seed: int, n: int, common: str = "the of and to in is that it was for on are as with be by at this from a") -> str:
    """Made-up words, with a common one after every five."""
    words, common = prose(seed, n).split(), common.split()
    return " ".join(" ".join([*words[i : i + 5], common[i // 5 % len(common)]]) for i in range(0, n, 5))


def test_rules_drop_long_word_lists(spark, odd_docs):
    # Made-up menus and keyword lists stand for pages without sentences.
    texts = [_sentences(i, 300 + i) for i in range(60)]
    texts += [" | ".join(prose(i, 130).split()) for i in range(100, 104)] + [prose(i, 150) for i in range(104, 108)]
    docs = spark.createDataFrame([(i, text, "en", *[None] * 4) for i, text in enumerate(texts)], odd_docs.schema)
    kept = {r.doc_id: r.kept for r in quality_rules.check_quality(docs).collect()}
    assert [i for i in range(len(texts)) if kept[i]] == list(range(60))


def test_rules_compare_with_the_own_language(spark, odd_docs):
    # Made-up word lists stand for junk.  Nothing is known of "xx" and "yy", so only counts matter there.
    texts = [("en", _sentences(i, 300 + i)) for i in range(40)] + [("fr", _sentences(i, 300 + i, FRENCH)) for i in range(40, 80)]
    texts += [("xx", " | ".join(prose(i, 130).split())) for i in (100, 101)] + [("en", " | ".join(prose(102, 130).split()))]
    texts += [(None, _sentences(103, 300, FRENCH)), ("yy", _sentences(104, 300)), ("en", _sentences(105, 300, FRENCH))]
    docs = spark.createDataFrame([(i, text, lang, *[None] * 4) for i, (lang, text) in enumerate(texts)], odd_docs.schema)
    kept = {r.doc_id: r.kept for r in quality_rules.check_quality(docs).collect()}
    assert [i for i in range(len(texts)) if not kept[i]] == [82, 85]


def test_rules_judge_alike_in_small_and_large_tables(spark, odd_docs):
    # Made-up texts: two with sentences, a keyword list, and one whose words carry symbols.
    judged = [("en", _sentences(1, 300)), ("fr", _sentences(2, 300, FRENCH)), ("fr", " | ".join(prose(3, 130).split()))]
    judged.append(("en", " ".join(f"{word}***" for word in prose(4, 200).split())))
    for others in (0, 15, 25, 400):
        texts = judged + [("fr", _sentences(i, 200 + i, FRENCH)) for i in range(10, 10 + others)]
        docs = spark.createDataFrame([(i, text, lang, *[None] * 4) for i, (lang, text) in enumerate(texts)], odd_docs.schema)
        kept = {r.doc_id: r.kept for r in quality_rules.check_quality(docs).collect()}
        assert [kept[i] for i in range(4)] == [True, True, False, False]
        assert all(kept[i] for i in range(4, len(texts)))


def test_quality_model_generalises(spark, odd_docs, no_docs):
    good = [(i, prose(i, 60), 1) for i in range(1000, 1300)]
    poor = [(i, " ".join(f"{word} !!" for word in prose(i, 40).split()), 0) for i in range(2000, 2200)]
    docs = spark.createDataFrame(good + poor, "doc_id bigint, text string, quality int")
    model = quality_model.train(docs.unionByName(odd_docs, True), docs.where("doc_id % 4 != 0").select("doc_id", "quality"))
    left = model.score(docs.where("doc_id % 4 = 0"), ["doc_id", "quality"]).collect()
    assert sum((row.score >= 0.5) == (row.quality == 1) for row in left) > 0.95 * len(left)
    scores = [row.score for row in model.score(odd_docs, ["doc_id"]).collect()]
    assert len(scores) == odd_docs.count() and all(0 <= score <= 1 for score in scores)
    repeated = docs.unionByName(odd_docs, True)
    again = quality_model.train(repeated.unionAll(repeated), docs.where("doc_id % 4 != 0").select("doc_id", "quality"))
    assert [row.score for row in again.score(odd_docs, ["doc_id"]).collect()] == pytest.approx(scores, abs=1e-4)
    unlabelled = quality_model.train(no_docs, docs.limit(0).select("doc_id", "quality"))
    assert {row.score for row in unlabelled.score(odd_docs, ["doc_id"]).collect()} == {0.5}


def test_empty_tables(codec, no_docs):
    assert codec.decode(codec.encode(no_docs, ["doc_id"])).count() == 0
    assert mixing.mix(no_docs, [1]).count() == 0
    assert quality_rules.check_quality(no_docs).count() == 0
