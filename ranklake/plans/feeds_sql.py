"""Reference SQL (DuckDB dialect) for the feed jobs, used to test them.

Each constant is one query over the landed tables registered as views under
their names (``feed_pages``, ...).  The SQL states the rules directly:
counted runs by ordering, the first unusable page by an anti-join on the next
page number, and ranks by ``row_number`` over page and position, so it shares
no logic with the Spark jobs.
"""

# Pages of counted runs, classified; then the first unusable page per run,
# the pages read under the 300-item cap, and the kept items with their rank.
KEPT_ITEMS_CTE = """
WITH p AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY fetch_id ORDER BY fetch_id) AS copy_no FROM feed_pages
    ) WHERE copy_no = 1
),
runs AS (
    SELECT source, list, day,
           first(run_id ORDER BY run_started_at DESC, run_id DESC) AS run_id,
           count(DISTINCT run_id) AS n_runs
    FROM p GROUP BY source, list, day
),
cp AS (
    SELECT p.*,
           CASE WHEN p.source = 'MAL' THEN '$.data' ELSE '$.data.Page.media' END AS item_path
    FROM p JOIN runs USING (source, list, day, run_id)
    WHERE p.page >= 1
),
pg AS (
    SELECT source, list, day, run_id, page, fetch_id, status, body, item_path,
           CASE WHEN status IS NULL OR status <> 200 THEN 'status'
                WHEN NOT json_valid(body) THEN 'not_json'
                WHEN json_type(body, item_path) IS DISTINCT FROM 'ARRAY' THEN 'no_array'
                WHEN json_array_length(body, item_path) = 0 THEN 'empty'
                ELSE 'ok' END AS state
    FROM cp
),
pg2 AS (
    SELECT *, CASE WHEN state = 'ok' THEN json_array_length(body, item_path) ELSE 0 END AS n_items FROM pg
),
first_missing AS (
    SELECT r.source, r.list, r.day, r.run_id,
           CASE WHEN NOT bool_or(a.page = 1) THEN 1
                ELSE min(a.page + 1) FILTER (WHERE b.page IS NULL) END AS k_missing
    FROM runs r
    JOIN pg2 a USING (source, list, day, run_id)
    LEFT JOIN pg2 b ON b.source = a.source AND b.list = a.list AND b.day = a.day
                    AND b.run_id = a.run_id AND b.page = a.page + 1
    GROUP BY r.source, r.list, r.day, r.run_id
),
first_bad AS (
    SELECT f.source, f.list, f.day, f.run_id,
           least(f.k_missing, coalesce(min(g.page) FILTER (WHERE g.state <> 'ok'), f.k_missing)) AS k_bad
    FROM first_missing f JOIN pg2 g USING (source, list, day, run_id)
    GROUP BY f.source, f.list, f.day, f.run_id, f.k_missing
),
held AS (
    SELECT g.*, b.k_bad,
           coalesce(sum(g.n_items) OVER (PARTITION BY g.source, g.list, g.day, g.run_id ORDER BY g.page
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS held_before
    FROM pg2 g JOIN first_bad b USING (source, list, day, run_id)
    WHERE g.page < b.k_bad
),
read_pages AS (SELECT * FROM held WHERE held_before < 300),
stops AS (
    SELECT b.source, b.list, b.day, b.run_id,
           count(r.page) AS pages_used,
           coalesce(sum(r.n_items), 0) AS items_seen,
           b.k_bad
    FROM first_bad b LEFT JOIN read_pages r USING (source, list, day, run_id)
    GROUP BY b.source, b.list, b.day, b.run_id, b.k_bad
),
stop_report AS (
    SELECT s.source, s.list, s.day, s.run_id, s.pages_used,
           least(s.items_seen, 300) AS items_kept,
           CASE WHEN s.items_seen >= 300 THEN NULL ELSE s.k_bad END AS stop_page,
           CASE WHEN s.items_seen >= 300 THEN 'cap'
                WHEN g.page IS NULL THEN 'missing'
                ELSE g.state END AS reason,
           s.source = 'ANI' AND s.items_seen < 300 AND g.page IS NOT NULL
               AND ((g.state = 'status' AND g.status IS NULL) OR g.state IN ('not_json', 'no_array')) AS page_failed
    FROM stops s
    LEFT JOIN pg2 g ON g.source = s.source AND g.list = s.list AND g.day = s.day
                   AND g.run_id = s.run_id AND g.page = s.k_bad
),
elems AS (
    SELECT r.source, r.list, r.day, r.run_id, r.page,
           unnest(range(json_array_length(r.body, r.item_path)::BIGINT)) AS pos,
           r.body, r.item_path
    FROM read_pages r
),
ranked AS (
    SELECT source, list, day, run_id, page, pos,
           json_extract(body, item_path || '[' || pos || ']') AS item,
           row_number() OVER (PARTITION BY source, list, day, run_id ORDER BY page, pos) AS ranking
    FROM elems
),
kept AS (SELECT * FROM ranked WHERE ranking <= 300),
checked AS (
    SELECT *,
           CASE WHEN source = 'MAL' THEN
                CASE WHEN coalesce(json_type(item, '$.mal_id'), 'NULL') = 'NULL' THEN 'mal_id'
                     WHEN coalesce(json_type(item, '$.title'), 'NULL') = 'NULL' THEN 'title'
                     WHEN coalesce(json_type(item, '$.titles'), 'NULL') = 'NULL' THEN 'titles'
                     WHEN coalesce(json_type(item, '$.genres'), 'NULL') = 'NULL' THEN 'genres' END
           ELSE
                CASE WHEN coalesce(json_type(item, '$.id'), 'NULL') = 'NULL' THEN 'id'
                     WHEN coalesce(json_type(item, '$.title'), 'NULL') = 'NULL' THEN 'title'
                     WHEN json_type(item, '$.genres') IS NULL THEN 'genres' END
           END AS invalid_field
    FROM kept
),
bad_runs AS (
    SELECT DISTINCT source, list, day, run_id FROM checked WHERE invalid_field IS NOT NULL
),
status AS (
    SELECT s.*, b.run_id IS NOT NULL AS item_failed, s.page_failed OR b.run_id IS NOT NULL AS failed
    FROM stop_report s
    LEFT JOIN bad_runs b USING (source, list, day, run_id)
),
mapped AS (
    SELECT c.source, c.list, c.day, s.failed, c.invalid_field AS fault,
           CASE WHEN c.source = 'MAL' THEN (c.item ->> '$.mal_id')::BIGINT ELSE (c.item ->> '$.id')::BIGINT END AS id,
           CASE WHEN c.source = 'MAL' THEN
                {'romaji': c.item ->> '$.title',
                 'english': list_filter(from_json(c.item -> '$.titles', '[{"type":"VARCHAR","title":"VARCHAR"}]'),
                                        lambda x: x.type = 'English')[1].title,
                 'native': list_filter(from_json(c.item -> '$.titles', '[{"type":"VARCHAR","title":"VARCHAR"}]'),
                                       lambda x: x.type = 'Japanese')[1].title}
           ELSE from_json(c.item -> '$.title', '{"romaji":"VARCHAR","english":"VARCHAR","native":"VARCHAR"}') END AS title,
           CASE WHEN json_type(c.item, CASE WHEN c.source = 'MAL' THEN '$.score' ELSE '$.averageScore' END)
                     IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                THEN (c.item ->> CASE WHEN c.source = 'MAL' THEN '$.score' ELSE '$.averageScore' END)::DOUBLE END
               AS averageScore,
           CASE WHEN c.source = 'MAL' THEN
                list_transform(from_json(c.item -> '$.genres', '[{"name":"VARCHAR"}]'), lambda g: g.name)
           ELSE from_json(c.item -> '$.genres', '["VARCHAR"]') END AS genres,
           c.ranking::BIGINT AS ranking
    FROM checked c
    JOIN status s USING (source, list, day, run_id)
),
feed AS (SELECT * EXCLUDE (failed, fault) FROM mapped WHERE NOT failed)
"""

INGEST_REST_FEED = KEPT_ITEMS_CTE + """
SELECT list, day, id, title, averageScore, genres, ranking FROM feed WHERE source = 'MAL'
"""

INGEST_GRAPHQL_FEED = KEPT_ITEMS_CTE + """
SELECT list, day, id, title, averageScore, genres, ranking FROM feed WHERE source = 'ANI'
"""

FEED_STOP_REPORT = KEPT_ITEMS_CTE + """
SELECT source, list, day, run_id, pages_used::BIGINT AS pages_used, items_kept::BIGINT AS items_kept,
       stop_page::INTEGER AS stop_page, reason, page_failed AS failed
FROM stop_report
"""

SELECTED_RUNS = """
WITH p AS (SELECT DISTINCT fetch_id, run_id, run_started_at, source, list, day FROM feed_pages),
runs AS (
    SELECT source, list, day, count(DISTINCT run_id) AS n_runs,
           first(run_id ORDER BY run_started_at DESC, run_id DESC) AS run_id,
           max(run_started_at) AS run_started_at
    FROM p GROUP BY source, list, day
)
SELECT r.source, r.list, r.day, r.n_runs::BIGINT AS n_runs, r.run_id, r.run_started_at,
       count(DISTINCT p.fetch_id)::BIGINT AS pages
FROM runs r JOIN p USING (source, list, day, run_id)
GROUP BY ALL
"""

INVALID_ITEMS = KEPT_ITEMS_CTE + """
SELECT source, list, day, ranking::BIGINT AS ranking,
       CASE WHEN invalid_field IN ('mal_id', 'id') THEN NULL
            WHEN source = 'MAL' THEN (item ->> '$.mal_id')::BIGINT ELSE (item ->> '$.id')::BIGINT END AS item_id,
       invalid_field AS field
FROM checked WHERE invalid_field IS NOT NULL
"""

RECOVER_FAILED_FEEDS = KEPT_ITEMS_CTE + """
SELECT source, list, day, ranking, id,
       coalesce(title, {'romaji': NULL::VARCHAR, 'english': NULL::VARCHAR, 'native': NULL::VARCHAR}) AS title,
       averageScore, genres, fault
FROM mapped WHERE failed
"""

# The usage table: full outer join per eligible list-day, then the fills.
COMBINED_CTE = KEPT_ITEMS_CTE + """
, eligible AS (
    SELECT list, day FROM status GROUP BY list, day
    HAVING bool_or(source = 'MAL' AND NOT failed) AND bool_or(source = 'ANI' AND NOT failed)
),
m AS (SELECT f.* FROM feed f JOIN eligible USING (list, day) WHERE source = 'MAL'),
a AS (SELECT f.* FROM feed f JOIN eligible USING (list, day) WHERE source = 'ANI'),
combined AS (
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
)
"""

COMBINE_RATINGS = COMBINED_CTE + """
SELECT * FROM combined
"""

FEED_STATUS = COMBINED_CTE + """
, elig AS (SELECT list, day, true AS eligible FROM eligible)
SELECT s.source, s.list, s.day, s.run_id, s.pages_used::BIGINT AS pages_used, s.items_seen::BIGINT AS items_seen,
       s.items_kept::BIGINT AS items_kept, s.stop_page::INTEGER AS stop_page, s.reason, s.page_failed, s.item_failed,
       s.failed, coalesce(e.eligible, false) AS eligible,
       CASE WHEN s.failed THEN 0 ELSE s.items_kept END::BIGINT AS rows
FROM (SELECT st.*, x.items_seen FROM status st JOIN stops x USING (source, list, day, run_id)) s
LEFT JOIN elig e USING (list, day)
"""
