"""Reference SQL (DuckDB dialect) for the crawl and feed health reports, used to test them."""

from ranklake.plans.feeds_sql import KEPT_ITEMS_CTE

PAGE_FETCH_HEALTH = """
WITH per_fetch AS (
    SELECT source, day, fetch_id, count(*) AS copies, any_value(status) AS status, any_value(body) AS body
    FROM feed_pages GROUP BY source, day, fetch_id
),
classified AS (
    SELECT *,
           CASE WHEN status IS NULL THEN 'no_answer'
                WHEN status <> 200 THEN 'http_error'
                WHEN NOT json_valid(body) THEN 'bad_body'
                WHEN json_type(body, CASE WHEN source = 'MAL' THEN '$.data' ELSE '$.data.Page.media' END) = 'ARRAY'
                     THEN 'ok'
                ELSE 'bad_body' END AS outcome
    FROM per_fetch
)
SELECT source, day, count(*) AS pages,
       count(*) FILTER (WHERE outcome = 'ok') AS ok_pages,
       count(*) FILTER (WHERE outcome = 'http_error') AS http_errors,
       count(*) FILTER (WHERE outcome = 'no_answer') AS no_answer,
       count(*) FILTER (WHERE outcome = 'bad_body') AS bad_bodies,
       (sum(copies) - count(*))::BIGINT AS repeated_rows
FROM classified GROUP BY source, day
"""

SHORT_PAGES = KEPT_ITEMS_CTE + """
, last_read AS (SELECT source, list, day, run_id, max(page) AS last_page FROM read_pages GROUP BY ALL)
SELECT r.source, r.list, r.day, r.page, r.n_items::BIGINT AS items
FROM read_pages r JOIN last_read l USING (source, list, day, run_id)
WHERE r.page < l.last_page AND r.n_items < CASE WHEN r.source = 'MAL' THEN 25 ELSE 100 END
"""

LIST_LENGTHS = KEPT_ITEMS_CTE + """
, seen AS (
    SELECT b.source, b.list, b.day, coalesce(sum(h.n_items), 0)::BIGINT AS items_seen
    FROM first_bad b LEFT JOIN held h USING (source, list, day, run_id)
    GROUP BY b.source, b.list, b.day
)
SELECT source, list, day, items_seen, least(items_seen, 300)::BIGINT AS items_kept, items_seen >= 300 AS reached_cap
FROM seen
"""

SCORE_NA_REPORT = KEPT_ITEMS_CTE + """
, kinds AS (
    SELECT source, list, day,
           json_type(item, CASE WHEN source = 'MAL' THEN '$.score' ELSE '$.averageScore' END) AS t
    FROM kept
)
SELECT s.source, s.list, s.day,
       count(k.source) AS items,
       count(*) FILTER (WHERE k.t = 'NULL') AS null_scores,
       count(*) FILTER (WHERE k.source IS NOT NULL AND k.t IS NULL) AS absent_scores,
       count(*) FILTER (WHERE k.t IS NOT NULL AND k.t <> 'NULL') AS numeric_scores
FROM stop_report s LEFT JOIN kinds k USING (source, list, day)
GROUP BY s.source, s.list, s.day
"""

LATE_RUNS = """
WITH runs AS (SELECT DISTINCT source, list, day, run_id, run_started_at FROM feed_pages),
counted AS (
    SELECT source, list, day, first(run_id ORDER BY run_started_at DESC, run_id DESC) AS run_id
    FROM runs GROUP BY source, list, day
)
SELECT r.source, r.list, r.day, r.run_id, r.run_started_at,
       date_diff('day', strptime(r.day, '%Y%m%d')::DATE, r.run_started_at::DATE) AS days_late,
       c.run_id IS NOT NULL AS counted
FROM runs r LEFT JOIN counted c USING (source, list, day, run_id)
WHERE r.run_started_at::DATE > strptime(r.day, '%Y%m%d')::DATE
"""

MISSING_LIST_DAYS = KEPT_ITEMS_CTE + """
, span AS (SELECT source, list, min(day) AS first, max(day) AS last FROM feed_pages GROUP BY source, list),
days AS (
    SELECT source, list,
           strftime(unnest(generate_series(strptime(first, '%Y%m%d'), strptime(last, '%Y%m%d'), INTERVAL 1 DAY)), '%Y%m%d') AS day
    FROM span
)
SELECT d.source, d.list, d.day, CASE WHEN s.source IS NULL THEN 'no_run' ELSE 'failed' END AS reason
FROM days d LEFT JOIN status s USING (source, list, day)
WHERE s.source IS NULL OR s.failed
"""

DUPLICATE_IDS = KEPT_ITEMS_CTE + """
SELECT source, list, day, id, count(*) AS occurrences, min(ranking) AS first_ranking
FROM feed WHERE id IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
"""
