"""Reference SQL (DuckDB dialect) for the usage-table and index jobs, used to test them."""

from ranklake.plans.feeds_sql import COMBINED_CTE, KEPT_ITEMS_CTE

COMBINED_COUNTS = COMBINED_CTE + """
SELECT list, day, count(*) AS rows,
       count(*) FILTER (WHERE ranking_MAL <> -1 AND ranking_ANI <> -1) AS in_both,
       count(*) FILTER (WHERE ranking_ANI = -1) AS mal_only,
       count(*) FILTER (WHERE ranking_MAL = -1) AS ani_only
FROM combined GROUP BY list, day
"""

CROSS_FEED_RANK_GAP = COMBINED_CTE + """
SELECT list, day, id, ranking_MAL, ranking_ANI, ranking_MAL - ranking_ANI AS gap
FROM combined WHERE ranking_MAL <> -1 AND ranking_ANI <> -1
"""

SCORE_CORRELATION = COMBINED_CTE + """
, used AS (
    SELECT list, day,
           CASE WHEN ranking_MAL <> -1 AND ranking_ANI <> -1 AND averageScore_MAL <> -1 AND averageScore_ANI <> -1
                THEN averageScore_MAL END AS x,
           CASE WHEN ranking_MAL <> -1 AND ranking_ANI <> -1 AND averageScore_MAL <> -1 AND averageScore_ANI <> -1
                THEN averageScore_ANI END AS y
    FROM combined
)
SELECT list, day, count(x) AS n,
       CASE WHEN count(x) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS pearson
FROM used GROUP BY list, day
"""

TITLE_EXISTS = COMBINED_CTE + """
, v AS (SELECT min(english_title_MAL COLLATE "binary") AS value FROM combined WHERE english_title_MAL <> '')
SELECT list, day, coalesce(bool_or(english_title_MAL = (SELECT value FROM v)), false) AS found
FROM combined GROUP BY list, day
"""

PREVIEW_COMBINED = COMBINED_CTE + """
, pick AS (
    SELECT list, day FROM combined GROUP BY list, day ORDER BY count(*) DESC, list, day LIMIT 1
)
SELECT c.* FROM combined c JOIN pick USING (list, day)
ORDER BY c.id NULLS LAST, c.ranking_MAL, c.ranking_ANI LIMIT 20
"""

INDEX_OUTCOME_COUNTS = COMBINED_CTE + """
SELECT day, count(*) AS submitted, count(id) AS accepted, count(*) - count(id) AS rejected
FROM combined GROUP BY day
"""

# Index state: snapshot documents (day null) lose to loaded ones; among loaded
# documents the latest day, then the smallest ranks win.
INDEX_STATE_CTE = COMBINED_CTE + """
, load_days AS (SELECT DISTINCT day FROM combined),
snap AS (
    SELECT DISTINCT ON (index_name, doc_id) index_name, doc_id, doc FROM index_snapshot ORDER BY index_name, doc_id
),
snap_state AS (
    SELECT index_name, doc_id, NULL::VARCHAR AS day,
           CASE WHEN json_type(doc, '$.english_title_MAL') = 'VARCHAR' THEN doc ->> '$.english_title_MAL' END AS english_title_MAL,
           CASE WHEN json_type(doc, '$.averageScore_MAL') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN (doc ->> '$.averageScore_MAL')::DOUBLE END AS averageScore_MAL,
           CASE WHEN json_type(doc, '$.ranking_MAL') IN ('UBIGINT', 'BIGINT') THEN (doc ->> '$.ranking_MAL')::BIGINT END AS ranking_MAL,
           CASE WHEN json_type(doc, '$.genres_MAL') = 'ARRAY' THEN from_json(doc -> '$.genres_MAL', '["VARCHAR"]') END AS genres_MAL,
           CASE WHEN json_type(doc, '$.english_title_ANI') = 'VARCHAR' THEN doc ->> '$.english_title_ANI' END AS english_title_ANI,
           CASE WHEN json_type(doc, '$.averageScore_ANI') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN (doc ->> '$.averageScore_ANI')::DOUBLE END AS averageScore_ANI,
           CASE WHEN json_type(doc, '$.ranking_ANI') IN ('UBIGINT', 'BIGINT') THEN (doc ->> '$.ranking_ANI')::BIGINT END AS ranking_ANI,
           CASE WHEN json_type(doc, '$.genres_ANI') = 'ARRAY' THEN from_json(doc -> '$.genres_ANI', '["VARCHAR"]') END AS genres_ANI,
           0 AS loaded
    FROM snap
),
docs AS (
    SELECT CASE WHEN list = 'top' THEN 'anime_stats' ELSE 'anime_stats-' || list END AS index_name,
           id::VARCHAR AS doc_id, day, english_title_MAL, averageScore_MAL, ranking_MAL, genres_MAL,
           english_title_ANI, averageScore_ANI, ranking_ANI, genres_ANI, 1 AS loaded
    FROM combined WHERE id IS NOT NULL AND day IN (SELECT day FROM load_days)
),
both_docs AS (SELECT * FROM snap_state UNION ALL SELECT * FROM docs),
final_state AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY index_name, doc_id
                                     ORDER BY loaded DESC, day DESC NULLS LAST, ranking_MAL, ranking_ANI) AS rn
        FROM both_docs
    ) WHERE rn = 1
)
"""

INDEX_LOAD = INDEX_STATE_CTE + """
SELECT index_name, doc_id, day, english_title_MAL, averageScore_MAL, ranking_MAL, genres_MAL,
       english_title_ANI, averageScore_ANI, ranking_ANI, genres_ANI
FROM final_state
"""

INDEX_CHANGES = INDEX_STATE_CTE + """
SELECT f.index_name, f.doc_id,
       CASE WHEN s.doc_id IS NULL THEN 'added' WHEN f.loaded = 0 THEN 'kept' ELSE 'replaced' END AS change,
       s.ranking_MAL AS old_ranking_MAL, s.ranking_ANI AS old_ranking_ANI,
       f.ranking_MAL AS new_ranking_MAL, f.ranking_ANI AS new_ranking_ANI
FROM final_state f LEFT JOIN snap_state s USING (index_name, doc_id)
"""

STALE_INDEX_DOCS = INDEX_STATE_CTE + """
, latest AS (
    SELECT CASE WHEN list = 'top' THEN 'anime_stats' ELSE 'anime_stats-' || list END AS index_name,
           max(day) AS latest_day
    FROM combined GROUP BY list
)
SELECT f.index_name, f.doc_id, f.day AS doc_day, l.latest_day
FROM final_state f JOIN latest l USING (index_name)
WHERE f.day IS NULL OR f.day < l.latest_day
"""

ID_COLLISIONS = KEPT_ITEMS_CTE + """
SELECT m.list, m.day, m.id, m.title.romaji AS romaji_MAL, a.title.romaji AS romaji_ANI,
       m.ranking AS ranking_MAL, a.ranking AS ranking_ANI
FROM feed m JOIN feed a ON a.source = 'ANI' AND a.list = m.list AND a.day = m.day AND a.id = m.id
WHERE m.source = 'MAL' AND m.id IS NOT NULL
  AND (m.title.romaji IS NULL OR a.title.romaji IS NULL OR m.title.romaji <> a.title.romaji)
"""

# The index after the load of the median captured day (the lower one when even).
INDEX_STATE_AS_OF = INDEX_STATE_CTE.replace(
    "load_days AS (SELECT DISTINCT day FROM combined)",
    """load_days AS (
    SELECT day FROM (SELECT DISTINCT day FROM combined)
    WHERE day <= (
        SELECT day FROM (
            SELECT day, row_number() OVER (ORDER BY day) AS rn, count(*) OVER () AS n
            FROM (SELECT DISTINCT day FROM feed_pages)
        ) WHERE rn = (n + 1) // 2
    )
)""",
) + """
SELECT index_name, doc_id, day, english_title_MAL, averageScore_MAL, ranking_MAL, genres_MAL,
       english_title_ANI, averageScore_ANI, ranking_ANI, genres_ANI
FROM final_state
"""
