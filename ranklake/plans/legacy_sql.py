"""Reference SQL (DuckDB dialect) for the legacy raw-zone jobs, used to test them."""

from ranklake.plans.feeds_sql import KEPT_ITEMS_CTE

# A file is a JSON array, or JSON Lines when every non-blank line parses;
# anything else is quarantined.
RAW_RECORDS_CTE = """
WITH f AS (SELECT DISTINCT ON (path) path, content FROM raw_files ORDER BY path),
parts AS (
    SELECT path,
           regexp_extract(path, '^raw/([^/]+)/([^/]+)/day=([0-9]{8})/[^/]+$', 1) AS source,
           regexp_extract(path, '^raw/([^/]+)/([^/]+)/day=([0-9]{8})/[^/]+$', 2) AS list,
           regexp_extract(path, '^raw/([^/]+)/([^/]+)/day=([0-9]{8})/[^/]+$', 3) AS day,
           content,
           coalesce(CASE WHEN json_valid(content) THEN json_type(content) = 'ARRAY' END, false) AS is_array,
           list_filter(string_split(content, chr(10)), lambda l: trim(l) <> '') AS lines
    FROM f
),
files AS (
    SELECT *, is_array OR len(lines) = 0
              OR list_bool_and(list_transform(lines, lambda l: coalesce(CASE WHEN json_valid(l) THEN json_type(l) <> 'ARRAY' END, false))) AS ok
    FROM parts
),
recs AS (
    SELECT source, list, day,
           unnest(CASE WHEN is_array THEN from_json(content, '["JSON"]')
                       WHEN ok THEN list_transform(lines, lambda l: json(l)) END) AS rec
    FROM files
),
raw_rows AS (
    SELECT source, list, day, (rec ->> '$.id')::BIGINT AS id,
           from_json(rec -> '$.title', '{"romaji":"VARCHAR","english":"VARCHAR","native":"VARCHAR"}') AS title,
           CASE WHEN json_type(rec, '$.averageScore') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                THEN (rec ->> '$.averageScore')::DOUBLE END AS averageScore,
           from_json(rec -> '$.genres', '["VARCHAR"]') AS genres,
           (rec ->> '$.ranking')::BIGINT AS ranking
    FROM recs
)
"""

RAW_TO_FORMATTED = RAW_RECORDS_CTE + "SELECT * FROM raw_rows"

LEGACY_HISTORY_COMBINE = RAW_RECORDS_CTE + """
, both_ok AS (
    SELECT list, day FROM files WHERE ok GROUP BY list, day
    HAVING bool_or(source = 'MAL') AND bool_or(source = 'ANI')
),
m AS (SELECT r.* FROM raw_rows r JOIN both_ok USING (list, day) WHERE source = 'MAL'),
a AS (SELECT r.* FROM raw_rows r JOIN both_ok USING (list, day) WHERE source = 'ANI')
SELECT coalesce(m.list, a.list) AS list, coalesce(m.day, a.day) AS day, coalesce(m.id, a.id) AS id,
       coalesce(m.title.english, '') AS english_title_MAL,
       CASE WHEN m.averageScore IS NULL OR isnan(m.averageScore) THEN -1.0 ELSE m.averageScore END AS averageScore_MAL,
       coalesce(m.ranking, -1) AS ranking_MAL,
       coalesce(m.genres, []::VARCHAR[]) AS genres_MAL,
       coalesce(a.title.english, '') AS english_title_ANI,
       CASE WHEN a.averageScore IS NULL OR isnan(a.averageScore) THEN -1.0 ELSE a.averageScore END AS averageScore_ANI,
       coalesce(a.ranking, -1) AS ranking_ANI,
       coalesce(a.genres, []::VARCHAR[]) AS genres_ANI,
       TIMESTAMP '2024-07-01 00:00:00' AS "timestamp"
FROM m FULL OUTER JOIN a ON m.list = a.list AND m.day = a.day AND m.id = a.id
"""

FULL_RANK_HISTORY = KEPT_ITEMS_CTE.replace("WITH p AS", "WITH " + RAW_RECORDS_CTE.strip()[5:] + ",\np AS", 1) + """
, held_days AS (SELECT DISTINCT source, list, day FROM feed),
unioned AS (
    SELECT source, list, day, id, ranking, averageScore, 'pages' AS origin FROM feed
    UNION ALL
    SELECT r.source, r.list, r.day, r.id, r.ranking, r.averageScore, 'legacy' FROM raw_rows r
    WHERE NOT EXISTS (SELECT 1 FROM held_days h WHERE h.source = r.source AND h.list = r.list AND h.day = r.day)
)
SELECT source, list, day, id, min(ranking) AS ranking, first(averageScore ORDER BY ranking) AS averageScore,
       first(origin ORDER BY ranking) AS origin
FROM unioned WHERE id IS NOT NULL GROUP BY source, list, day, id
"""
