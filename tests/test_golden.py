"""The hand-worked example and the edge cases of paging, ranking, joining and loading."""

import datetime

import pytest
from pyspark.sql import functions as F

from ranklake.operators import index as ix
from ranklake.operators.combine import combine, fill_sentinels
from ranklake.operators.feeds import Feeds
from ranklake.plans import feeds
from tests.pagebuilder import graphql_body, graphql_item, page, rest_body, rest_item, write_tables

# Made-up titles and scores, worked out by hand.
REST_PAGE_1 = rest_body(
    [
        {
            "mal_id": 1,
            "title": "Hoshi no Tabi",
            "score": 9.1,
            "titles": [
                {"type": "Default", "title": "Hoshi no Tabi"},
                {"type": "English", "title": "Star Voyage"},
                {"type": "English", "title": "Second Name"},
                {"type": "Japanese", "title": "星の旅"},
            ],
            "genres": [{"name": "Space"}, {"name": "Drama"}],
        },
        {"mal_id": 2, "title": "Kawa", "score": None, "titles": [{"type": "english", "title": "River"}], "genres": []},
    ]
)
REST_PAGE_2 = rest_body(
    [{"mal_id": 3, "title": "Yama", "score": 9.5, "titles": [{"type": "English", "title": "Mountain"}], "genres": [{"name": "Travel"}]}]
)
REST_PAGE_4 = rest_body([rest_item(9, "Never Read", "Never")])
GRAPHQL_PAGE_1 = graphql_body(
    [
        {"id": 4, "title": {"romaji": "Umi", "english": "Sea", "native": "海"}, "averageScore": 92, "genres": ["Action"]},
        {"id": 1, "title": {"romaji": "Hoshi no Tabi", "english": "Star Voyage", "native": "星の旅"}, "averageScore": 90, "genres": ["Drama"]},
        {"id": 2, "title": {"romaji": "Mori", "english": None, "native": None}, "averageScore": None, "genres": None},
    ]
)

GOLDEN_PAGES = [
    page("MAL", 1, REST_PAGE_1),
    page("MAL", 2, REST_PAGE_2),
    page("MAL", 3, '{"status": 429, "message": "Too many requests"}', status=429),
    page("MAL", 4, REST_PAGE_4),
    page("ANI", 1, GRAPHQL_PAGE_1),
    page("ANI", 2, graphql_body([])),
]

EXPECTED = {
    1: ("Star Voyage", 9.1, 1, ["Space", "Drama"], "Star Voyage", 90.0, 2, ["Drama"]),
    2: ("", -1.0, 2, [], "", -1.0, 3, []),
    3: ("Mountain", 9.5, 3, ["Travel"], "", -1.0, -1, []),
    4: ("", -1.0, -1, [], "Sea", 92.0, 1, ["Action"]),
}


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("golden")), GOLDEN_PAGES)


def values(row):
    return tuple(row[c] for c in ix.VALUE_COLUMNS)


def test_golden_combined(spark, golden):
    rows = feeds.combine_ratings(spark, golden, run_ts="2024-06-14 00:00:00").collect()
    assert {r["id"]: values(r) for r in rows} == EXPECTED
    assert {r["timestamp"] for r in rows} == {datetime.datetime(2024, 6, 14)}
    assert len(rows) == 4


def test_golden_rest_feed_titles(spark, golden):
    rows = {r["id"]: r for r in feeds.ingest_rest_feed(spark, golden).collect()}
    assert sorted(rows) == [1, 2, 3]
    assert rows[1]["title"].asDict() == {"romaji": "Hoshi no Tabi", "english": "Star Voyage", "native": "星の旅"}
    assert rows[2]["title"]["english"] is None
    assert [rows[i]["ranking"] for i in (1, 2, 3)] == [1, 2, 3]


def test_golden_stop_report(spark, golden):
    report = {r["source"]: r for r in feeds.feed_stop_report(spark, golden).collect()}
    assert (report["MAL"]["reason"], report["MAL"]["stop_page"], report["MAL"]["pages_used"]) == ("status", 3, 2)
    assert (report["ANI"]["reason"], report["ANI"]["stop_page"], report["ANI"]["failed"]) == ("empty", 2, False)


def test_ranks_follow_position_across_short_pages(spark, tmp_path):
    sizes = [2, 1, 3]
    pages, k = [], 0
    for p, n in enumerate(sizes, start=1):
        items = [graphql_item(100 + k + i, f"T{k + i}", score=99 - (k + i)) for i in range(n)]
        k += n
        pages.append(page("ANI", p, graphql_body(items)))
    data = write_tables(spark, str(tmp_path), pages)
    f = Feeds(feeds.read_feed_pages(spark, data), cap=5)
    ranks = sorted(r["ranking"] for r in f.rows().collect())
    assert ranks == [1, 2, 3, 4, 5]
    assert f.reading.report.first()["reason"] == "cap"


def test_failed_page_ends_feed_but_missing_pages_count_too(spark, tmp_path):
    pages = [
        page("MAL", 1, rest_body([rest_item(1, "A")])),
        page("MAL", 3, rest_body([rest_item(3, "C")])),
    ]
    data = write_tables(spark, str(tmp_path), pages)
    report = feeds.feed_stop_report(spark, data).first()
    assert (report["reason"], report["stop_page"], report["items_kept"]) == ("missing", 2, 1)


def test_rest_item_without_titles_fails_its_list_day(spark, tmp_path):
    bad = {"mal_id": 7, "title": "No Titles", "score": 5.0, "genres": []}
    pages = [page("MAL", 1, rest_body([rest_item(1, "A"), bad]))]
    data = write_tables(spark, str(tmp_path), pages)
    assert feeds.ingest_rest_feed(spark, data).count() == 0
    invalid = feeds.invalid_items(spark, data).collect()
    assert [(r["ranking"], r["item_id"], r["field"]) for r in invalid] == [(2, 7, "titles")]


def test_graphql_unanswered_page_fails_unless_cap_was_met(spark, tmp_path):
    pages = [
        page("ANI", 1, graphql_body([graphql_item(1, "A"), graphql_item(2, "B")])),
        page("ANI", 2, None, status=None),
    ]
    data = write_tables(spark, str(tmp_path), pages)
    assert feeds.ingest_graphql_feed(spark, data).count() == 0
    capped = Feeds(feeds.read_feed_pages(spark, data), cap=2)
    assert capped.rows().count() == 2
    assert capped.status().first()["failed"] is False


def test_later_run_replaces_earlier(spark, tmp_path):
    early = datetime.datetime(2024, 6, 14, 1)
    late = datetime.datetime(2024, 6, 14, 5)
    pages = [
        page("MAL", 1, rest_body([rest_item(1, "Old")]), run_id=10, started=early),
        page("MAL", 1, rest_body([rest_item(2, "New")]), run_id=11, started=late),
    ]
    data = write_tables(spark, str(tmp_path), pages)
    assert [r["id"] for r in feeds.ingest_rest_feed(spark, data).collect()] == [2]


def test_repeated_ids_multiply(spark, tmp_path):
    rest = [rest_item(5, "X"), rest_item(5, "X"), rest_item(6, "Z")]
    graphql = [graphql_item(5, "X"), graphql_item(5, "X")]
    pages = [page("MAL", 1, rest_body(rest)), page("ANI", 1, graphql_body(graphql))]
    data = write_tables(spark, str(tmp_path), pages)
    rows = feeds.combine_ratings(spark, data).collect()
    assert sorted((r["ranking_MAL"], r["ranking_ANI"]) for r in rows if r["id"] == 5) == [(1, 1), (1, 2), (2, 1), (2, 2)]
    assert [(r["ranking_MAL"], r["ranking_ANI"]) for r in rows if r["id"] == 6] == [(3, -1)]


def test_null_ids_never_match(spark):
    feed = "list string, day string, id bigint, title struct<romaji:string,english:string,native:string>, " \
        "averageScore double, genres array<string>, ranking bigint"
    rest = spark.createDataFrame([("top", "d", None, ("a", "A", None), 1.0, ["g"], 1)], feed)
    graphql = spark.createDataFrame([("top", "d", None, ("a", "A", None), 50.0, None, 1)], feed)
    rows = combine(rest, graphql, "2024-06-14 00:00:00").collect()
    assert sorted((r["ranking_MAL"], r["ranking_ANI"]) for r in rows) == [(-1, 1), (1, -1)]


def test_empty_feed_leaves_other_side_unmatched(spark, tmp_path):
    pages = [page("MAL", 1, rest_body([rest_item(1, "A")])), page("ANI", 1, graphql_body([]))]
    data = write_tables(spark, str(tmp_path), pages)
    rows = feeds.combine_ratings(spark, data).collect()
    assert [(r["id"], r["ranking_MAL"], r["ranking_ANI"], r["genres_ANI"]) for r in rows] == [(1, 1, -1, [])]


def test_fill_turns_nan_and_null_into_sentinels(spark):
    df = spark.createDataFrame(
        [(float("nan"), None, None, None)],
        "averageScore_MAL double, ranking_MAL bigint, english_title_MAL string, genres_MAL array<string>",
    )
    row = fill_sentinels(df, suffixes=("MAL",)).first()
    assert (row["averageScore_MAL"], row["ranking_MAL"], row["english_title_MAL"], row["genres_MAL"]) == (-1.0, -1, "", [])


@pytest.mark.parametrize("order", [("20240614", "20240615"), ("20240615", "20240614")])
def test_index_upsert_keeps_latest_day_in_any_load_order(spark, tmp_path, order):
    def day_pages(day, ids):
        return [
            page("MAL", 1, rest_body([rest_item(i, f"T{i}") for i in ids]), day=day),
            page("ANI", 1, graphql_body([graphql_item(i, f"T{i}") for i in ids]), day=day),
        ]

    by_day = {"20240614": day_pages("20240614", [1, 2]), "20240615": day_pages("20240615", [2, 3])}
    data = write_tables(spark, str(tmp_path), by_day["20240614"] + by_day["20240615"])
    combined = feeds.combine_ratings(spark, data)
    state = ix.snapshot_state(spark.createDataFrame([], "doc_id string, index_name string, seq_no bigint, indexed_at timestamp, doc string"))
    for day in order:
        state, results = ix.load(state, combined.where(F.col("day") == day))
        state = spark.createDataFrame(state.collect(), state.schema)
    got = {r["doc_id"]: r["day"] for r in state.collect()}
    assert got == {"1": "20240614", "2": "20240615", "3": "20240615"}


def test_rejected_documents_are_counted(spark):
    combined = spark.createDataFrame(
        [("top", "20240614", None, "", -1.0, 1, [], "", -1.0, -1, [], datetime.datetime(2024, 6, 14))],
        "list string, day string, id bigint, english_title_MAL string, averageScore_MAL double, ranking_MAL bigint, "
        "genres_MAL array<string>, english_title_ANI string, averageScore_ANI double, ranking_ANI bigint, "
        "genres_ANI array<string>, timestamp timestamp",
    )
    results = ix.outcomes(ix.bulk_actions(combined)).collect()
    assert [(r["ok"], r["error"]) for r in results] == [(False, "missing document key")]


def test_column_mappings_equal_the_sql_mapping(spark, sf001):
    from ranklake.operators.feeds import normalize_graphql, normalize_rest, normalize_sql

    kept = Feeds(feeds.read_feed_pages(spark, sf001)).kept.where(F.col("invalid_field").isNull())
    sql = kept.select("source", *[F.expr(e).alias(n) for n, e in normalize_sql().items()])
    for source, mapping in (("MAL", normalize_rest), ("ANI", normalize_graphql)):
        one = kept.where(F.col("source") == source)
        by_column = sorted(map(str, one.select(*mapping(F.col("item"))).collect()))
        by_sql = sorted(map(str, sql.where(F.col("source") == source).drop("source").collect()))
        assert by_column == by_sql


def test_snapshot_fields_of_the_wrong_type_read_as_null(spark):
    # Made-up stored documents with a text score, a fractional rank, a number as a title and
    # a text genre list, plus one document missing most fields.
    docs = [
        ("1", "anime_stats", 1, datetime.datetime(2024, 1, 1),
         '{"id": 1, "english_title_MAL": 123, "averageScore_MAL": "N/A", "ranking_MAL": 3.0, '
         '"genres_MAL": "Drama", "english_title_ANI": "Sea", "averageScore_ANI": 87, "ranking_ANI": 4, '
         '"genres_ANI": ["Action"], "timestamp": "2024-01-01T00:00:00"}'),
        ("2", "anime_stats", 2, datetime.datetime(2024, 1, 1), '{"id": 2, "ranking_MAL": 7}'),
    ]
    snap = spark.createDataFrame(docs, "doc_id string, index_name string, seq_no bigint, indexed_at timestamp, doc string")
    rows = {r["doc_id"]: r for r in ix.snapshot_state(snap).collect()}
    one = rows["1"]
    assert (one["english_title_MAL"], one["averageScore_MAL"], one["ranking_MAL"], one["genres_MAL"]) == (None, None, None, None)
    assert (one["english_title_ANI"], one["averageScore_ANI"], one["ranking_ANI"], one["genres_ANI"]) == ("Sea", 87.0, 4, ["Action"])
    assert rows["2"]["ranking_MAL"] == 7 and rows["2"]["english_title_ANI"] is None
