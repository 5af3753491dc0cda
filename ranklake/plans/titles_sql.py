"""Reference SQL (DuckDB dialect) for the title jobs."""

SIMILAR_TITLES = """
WITH current AS (
    SELECT media_id, arg_max(kind, updated_at) AS kind, arg_max(popularity, updated_at) AS popularity,
           list_distinct(arg_max(genres, updated_at)) AS genres
    FROM media_catalogue GROUP BY media_id
),
pairs AS (
    SELECT a.media_id, b.media_id AS similar_id, b.popularity, len(list_intersect(a.genres, b.genres)) AS shared,
           len(a.genres) + len(b.genres) AS listed
    FROM current a JOIN current b ON a.kind = b.kind AND a.media_id <> b.media_id
),
ranked AS (
    SELECT media_id, similar_id, shared / (listed - shared)::DOUBLE AS similarity, popularity
    FROM pairs WHERE shared > 0
)
SELECT media_id, row_number() OVER (
           PARTITION BY media_id ORDER BY similarity DESC, popularity DESC, similar_id) AS rank, similar_id, similarity
FROM ranked QUALIFY rank <= 10
"""
