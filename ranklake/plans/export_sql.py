"""Reference SQL (DuckDB dialect) for the jobs over the index export, used to test them."""

from ranklake.plans.feeds_sql import COMBINED_CTE
from ranklake.plans.usage_sql import INDEX_STATE_CTE

EXPORTED_CTE = COMBINED_CTE + """
, refusals AS (
    SELECT DISTINCT ON (index_name, day, doc_id) index_name, day, doc_id, status, error, true AS refused
    FROM index_refusals ORDER BY index_name, day, doc_id, refused_at DESC, refusal_id DESC
),
documents AS (
    SELECT *, CASE WHEN list = 'top' THEN 'anime_stats' ELSE 'anime_stats-' || list END AS index_name,
           id::VARCHAR AS doc_id
    FROM combined
),
exported AS (
    SELECT d.*, d.doc_id IS NOT NULL AND r.refused IS NULL AS accepted, r.status, r.error
    FROM documents d
    LEFT JOIN refusals r ON r.index_name = d.index_name AND r.day = d.day AND r.doc_id = d.doc_id
)
"""

INDEX_EXPORT = EXPORTED_CTE + """
SELECT index_name, day, doc_id, ranking_MAL, ranking_ANI, accepted, status, error FROM exported
"""

INDEX_REJECTS = EXPORTED_CTE + """
SELECT index_name, day, doc_id,
       english_title_MAL, averageScore_MAL, ranking_MAL, genres_MAL,
       english_title_ANI, averageScore_ANI, ranking_ANI, genres_ANI,
       status, CASE WHEN doc_id IS NULL THEN 'no_id' ELSE error END AS reason
FROM exported WHERE NOT accepted
"""

INDEX_RESEND = EXPORTED_CTE + """
, newest AS (
    SELECT DISTINCT ON (index_name, doc_id) * FROM exported WHERE doc_id IS NOT NULL
    ORDER BY index_name, doc_id, day DESC, ranking_MAL, ranking_ANI
),
taken AS (SELECT index_name, doc_id, max(day) AS held_day FROM exported WHERE accepted GROUP BY ALL)
SELECT n.index_name, n.doc_id, n.day, h.held_day,
       english_title_MAL, averageScore_MAL, ranking_MAL, genres_MAL,
       english_title_ANI, averageScore_ANI, ranking_ANI, genres_ANI
FROM newest n LEFT JOIN taken h ON h.index_name = n.index_name AND h.doc_id = n.doc_id
WHERE NOT n.accepted
"""

RUN_OUTCOMES = EXPORTED_CTE + """
, landed AS (SELECT day, count(DISTINCT list) AS lists FROM feed_pages GROUP BY day),
failures AS (
    SELECT day, count(*) FILTER (WHERE failed AND source = 'MAL') AS failed_MAL,
           count(*) FILTER (WHERE failed AND source = 'ANI') AS failed_ANI
    FROM status GROUP BY day
),
usable AS (SELECT day, count(*) AS combined_lists FROM (SELECT DISTINCT list, day FROM eligible) GROUP BY day),
sent AS (
    SELECT day, count(*) AS combined_rows, count(*) FILTER (WHERE accepted) AS accepted,
           count(*) FILTER (WHERE NOT accepted) AS refused
    FROM exported GROUP BY day
)
SELECT day, lists, coalesce(failed_MAL, 0) AS failed_MAL, coalesce(failed_ANI, 0) AS failed_ANI,
       coalesce(combined_lists, 0) AS combined_lists, coalesce(combined_rows, 0) AS combined_rows,
       coalesce(accepted, 0) AS accepted, coalesce(refused, 0) AS refused
FROM landed LEFT JOIN failures USING (day) LEFT JOIN usable USING (day) LEFT JOIN sent USING (day)
"""

INDEX_SYNC = INDEX_STATE_CTE + """
, newest AS (
    SELECT CASE WHEN list = 'top' THEN 'anime_stats' ELSE 'anime_stats-' || list END AS index_name, max(day) AS day
    FROM combined GROUP BY list
),
wanted AS (
    SELECT DISTINCT ON (index_name, doc_id) docs.* EXCLUDE (loaded) FROM docs JOIN newest USING (index_name, day)
    ORDER BY index_name, doc_id, ranking_MAL, ranking_ANI
),
stored AS (
    SELECT snap_state.* EXCLUDE (day, ranking_MAL, ranking_ANI),
           CASE WHEN json_type(doc, '$.ranking_MAL') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN (doc ->> '$.ranking_MAL')::DOUBLE END AS ranking_MAL,
           CASE WHEN json_type(doc, '$.ranking_ANI') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN (doc ->> '$.ranking_ANI')::DOUBLE END AS ranking_ANI
    FROM snap_state JOIN snap USING (index_name, doc_id)
    WHERE index_name IN (SELECT index_name FROM newest)
),
writes AS (
    SELECT coalesce(w.index_name, h.index_name) AS index_name, coalesce(w.doc_id, h.doc_id) AS doc_id,
           CASE WHEN h.doc_id IS NULL THEN 'create' WHEN w.doc_id IS NULL THEN 'delete'
                WHEN (w.english_title_MAL, w.averageScore_MAL, w.ranking_MAL, w.genres_MAL,
                      w.english_title_ANI, w.averageScore_ANI, w.ranking_ANI, w.genres_ANI)
                     IS DISTINCT FROM
                     (h.english_title_MAL, h.averageScore_MAL, h.ranking_MAL, h.genres_MAL,
                      h.english_title_ANI, h.averageScore_ANI, h.ranking_ANI, h.genres_ANI) THEN 'update' END AS action,
           w.* EXCLUDE (index_name, doc_id, day)
    FROM wanted w FULL JOIN stored h ON w.index_name = h.index_name AND w.doc_id = h.doc_id
)
SELECT index_name, doc_id, action, day, writes.* EXCLUDE (index_name, doc_id, action)
FROM writes JOIN newest USING (index_name) WHERE action IS NOT NULL
"""
