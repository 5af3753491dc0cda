"""Declared schemas of every table the jobs read and write."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TITLE = StructType(
    [
        StructField("romaji", StringType()),
        StructField("english", StringType()),
        StructField("native", StringType()),
    ]
)

# Landed page responses, one row per fetch.
FEED_PAGES = StructType(
    [
        StructField("fetch_id", LongType()),
        StructField("run_id", LongType()),
        StructField("run_started_at", TimestampType()),
        StructField("source", StringType()),
        StructField("list", StringType()),
        StructField("day", StringType()),
        StructField("page", IntegerType()),
        StructField("status", IntegerType()),
        StructField("fetched_at", TimestampType()),
        StructField("body", StringType()),
        StructField("error", StringType()),
    ]
)

# Item layouts inside the two page envelopes.  Fields not listed are ignored.
REST_ITEM = StructType(
    [
        StructField("mal_id", LongType()),
        StructField("title", StringType()),
        StructField(
            "titles",
            ArrayType(StructType([StructField("type", StringType()), StructField("title", StringType())])),
        ),
        StructField("score", DoubleType()),
        StructField("genres", ArrayType(StructType([StructField("name", StringType())]))),
    ]
)
GRAPHQL_ITEM = StructType(
    [
        StructField("id", LongType()),
        StructField("title", TITLE),
        StructField("averageScore", DoubleType()),
        StructField("genres", ArrayType(StringType())),
    ]
)

# One normalised record of either feed (raw and formatted zones).
CANONICAL = StructType(
    [
        StructField("id", LongType()),
        StructField("title", TITLE),
        StructField("averageScore", DoubleType()),
        StructField("genres", ArrayType(StringType())),
        StructField("ranking", LongType()),
    ]
)

FEED_ROW = StructType(
    [StructField("source", StringType()), StructField("list", StringType()), StructField("day", StringType())]
    + CANONICAL.fields
)

COMBINED_VALUE_FIELDS = [
    StructField("english_title_MAL", StringType()),
    StructField("averageScore_MAL", DoubleType()),
    StructField("ranking_MAL", LongType()),
    StructField("genres_MAL", ArrayType(StringType())),
    StructField("english_title_ANI", StringType()),
    StructField("averageScore_ANI", DoubleType()),
    StructField("ranking_ANI", LongType()),
    StructField("genres_ANI", ArrayType(StringType())),
]

COMBINED = StructType(
    [StructField("list", StringType()), StructField("day", StringType()), StructField("id", LongType())]
    + COMBINED_VALUE_FIELDS
    + [StructField("timestamp", TimestampType())]
)

# A document as stored in the index (the snapshot export's ``doc`` text).
INDEX_DOC = StructType([StructField("id", LongType())] + COMBINED_VALUE_FIELDS + [StructField("timestamp", StringType())])

INDEX_STATE = StructType(
    [
        StructField("index_name", StringType()),
        StructField("doc_id", StringType()),
        StructField("day", StringType()),
    ]
    + COMBINED_VALUE_FIELDS
)

MEDIA_CATALOGUE = StructType(
    [
        StructField("media_id", LongType()),
        StructField("id_mal", LongType()),
        StructField("kind", StringType()),
        StructField("format", StringType()),
        StructField("season", StringType()),
        StructField("season_year", IntegerType()),
        StructField("title", TITLE),
        StructField("average_score", IntegerType()),
        StructField("popularity", LongType()),
        StructField("genres", ArrayType(StringType())),
        StructField("is_adult", BooleanType()),
        StructField("updated_at", TimestampType()),
    ]
)

RAW_FILES = StructType(
    [
        StructField("path", StringType()),
        StructField("size_bytes", LongType()),
        StructField("modified_at", TimestampType()),
        StructField("content", StringType()),
    ]
)

INDEX_SNAPSHOT = StructType(
    [
        StructField("doc_id", StringType()),
        StructField("index_name", StringType()),
        StructField("seq_no", LongType()),
        StructField("indexed_at", TimestampType()),
        StructField("doc", StringType()),
    ]
)

INDEX_REFUSALS = StructType(
    [
        StructField("refusal_id", LongType()),
        StructField("index_name", StringType()),
        StructField("day", StringType()),
        StructField("doc_id", StringType()),
        StructField("refused_at", TimestampType()),
        StructField("status", IntegerType()),
        StructField("error", StringType()),
    ]
)
