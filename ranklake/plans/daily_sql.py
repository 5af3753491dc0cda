"""Reference SQL (DuckDB dialect) for the daily flow, the backfill and the stream jobs."""

from ranklake.plans.feeds_sql import COMBINED_CTE, KEPT_ITEMS_CTE
from ranklake.plans.legacy_sql import RAW_TO_FORMATTED
from ranklake.plans.usage_sql import INDEX_LOAD

DAILY_RUN = COMBINED_CTE + """
SELECT * FROM combined WHERE day = (SELECT max(day) FROM feed_pages)
"""

BACKFILL_DAYS = COMBINED_CTE + """
, present AS (SELECT DISTINCT list, day FROM feed_pages),
st AS (SELECT list, day, source, failed, CASE WHEN failed THEN 0 ELSE items_kept END AS rows FROM status),
cc AS (SELECT list, day, count(*) AS n FROM combined GROUP BY list, day)
SELECT p.list, p.day,
       coalesce(m.rows, 0)::BIGINT AS rows_MAL, coalesce(a.rows, 0)::BIGINT AS rows_ANI,
       coalesce(m.failed, false) AS failed_MAL, coalesce(a.failed, false) AS failed_ANI,
       coalesce(cc.n, 0)::BIGINT AS combined_rows
FROM present p
LEFT JOIN st m ON m.list = p.list AND m.day = p.day AND m.source = 'MAL'
LEFT JOIN st a ON a.list = p.list AND a.day = p.day AND a.source = 'ANI'
LEFT JOIN cc ON cc.list = p.list AND cc.day = p.day
"""

STREAM_INGEST = KEPT_ITEMS_CTE + """
SELECT source, list, day, id, title, averageScore, genres, ranking FROM feed
"""

STREAM_COMBINE = COMBINED_CTE + "SELECT * FROM combined"

STREAM_INDEX_UPSERT = INDEX_LOAD

STREAM_DEDUP_PAGES = """
SELECT DISTINCT fetch_id, run_id, run_started_at, source, list, day, page, status, fetched_at, body, error
FROM feed_pages
"""

STREAM_FETCH_FAILURES = """
WITH p AS (SELECT DISTINCT fetch_id, source, status, body, fetched_at FROM feed_pages)
SELECT source, date_trunc('hour', fetched_at) AS hour, count(*) AS pages,
       count(*) FILTER (WHERE CASE WHEN status IS NULL OR status <> 200 OR NOT json_valid(body) THEN true
                                   ELSE json_type(body, CASE WHEN source = 'MAL' THEN '$.data' ELSE '$.data.Page.media' END)
                                        IS DISTINCT FROM 'ARRAY' END) AS failed
FROM p GROUP BY ALL
"""

STREAM_RAW_TO_FORMATTED = RAW_TO_FORMATTED

OVERDUE_FEEDS_STREAM = """
WITH p AS (
    SELECT *, CASE WHEN source = 'MAL' THEN '$.data' ELSE '$.data.Page.media' END AS item_path FROM feed_pages
),
landed AS (
    SELECT list, day, source, min(fetched_at) AS landed_at FROM p
    WHERE status = 200 AND CASE WHEN json_valid(body) THEN coalesce(json_array_length(body, item_path), 0) > 0 END
    GROUP BY ALL
),
due AS (
    SELECT a.list, a.day, b.source, a.landed_at AS waiting_since, a.landed_at + INTERVAL 24 HOUR AS due_at, l.landed_at
    FROM landed a JOIN (VALUES ('MAL'), ('ANI')) b(source) ON a.source <> b.source
    LEFT JOIN landed l ON l.list = a.list AND l.day = a.day AND l.source = b.source
)
SELECT * FROM due
WHERE coalesce(landed_at, (SELECT max(fetched_at) FROM feed_pages)) > due_at
"""
