"""Reference SQL (DuckDB dialect) for the history jobs, used to test them."""

from ranklake.plans.feeds_sql import KEPT_ITEMS_CTE

RANK_HISTORY_CTE = KEPT_ITEMS_CTE + """
, rh AS (
    SELECT source, list, day, id, min(ranking) AS ranking, first(averageScore ORDER BY ranking) AS averageScore
    FROM feed WHERE id IS NOT NULL GROUP BY source, list, day, id
),
usable AS (SELECT source, list, day FROM status WHERE NOT failed),
usable_prev AS (
    SELECT source, list, day, lag(day) OVER (PARTITION BY source, list ORDER BY day) AS prev_day FROM usable
)
"""

RANK_HISTORY = RANK_HISTORY_CTE + "SELECT * FROM rh"

BEST_RANK = RANK_HISTORY_CTE + """
SELECT source, list, id, min(ranking) AS best_ranking, first(day ORDER BY ranking, day) AS first_best_day,
       count(*) AS days_present, min(day) AS first_day, max(day) AS last_day
FROM rh GROUP BY source, list, id
"""

RANK_VOLATILITY = RANK_HISTORY_CTE + """
SELECT source, list, id, count(*) AS days, avg(ranking) AS mean_ranking,
       coalesce(stddev_pop(ranking), 0) AS stddev_ranking, max(ranking) - min(ranking) AS range_ranking
FROM rh GROUP BY source, list, id
"""

WEEKLY_RANK_SUMMARY = RANK_HISTORY_CTE + """
SELECT source, list, id, strftime(date_trunc('week', strptime(day, '%Y%m%d')), '%Y%m%d') AS week_start,
       count(*) AS days, avg(ranking) AS avg_ranking, min(ranking) AS best_ranking, max(ranking) AS worst_ranking
FROM rh GROUP BY ALL
"""

TOP_LIST_OVERLAP = RANK_HISTORY_CTE + """
SELECT s.source, s.list, s.day, s.id, s.ranking, t.ranking AS top_ranking
FROM rh s JOIN rh t ON t.source = s.source AND t.day = s.day AND t.id = s.id AND t.list = 'top'
WHERE s.list <> 'top'
"""

LIST_STREAKS = RANK_HISTORY_CTE + """
, numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY source, list ORDER BY day) AS day_no FROM rh
),
grouped AS (
    SELECT *, day_no - row_number() OVER (PARTITION BY source, list, id ORDER BY day) AS grp FROM numbered
)
SELECT source, list, id, min(day) AS start_day, max(day) AS end_day, count(*) AS days, min(ranking) AS best_ranking
FROM grouped GROUP BY source, list, id, grp
"""

RANK_MOVES = RANK_HISTORY_CTE + """
SELECT c.source, c.list, c.day, c.id, c.ranking, u.prev_day, p.ranking AS prev_ranking, p.ranking - c.ranking AS change
FROM rh c
JOIN usable_prev u ON u.source = c.source AND u.list = c.list AND u.day = c.day AND u.prev_day IS NOT NULL
LEFT JOIN rh p ON p.source = c.source AND p.list = c.list AND p.day = u.prev_day AND p.id = c.id
"""

SCORE_MOVES = RANK_HISTORY_CTE + """
, hist_days AS (
    SELECT source, list, day, lag(day) OVER (PARTITION BY source, list ORDER BY day) AS prev_day
    FROM (SELECT DISTINCT source, list, day FROM rh)
)
SELECT c.source, c.list, c.day, c.id, h.prev_day, c.averageScore, p.averageScore AS prev_score,
       c.averageScore - p.averageScore AS delta
FROM rh c
JOIN hist_days h ON h.source = c.source AND h.list = c.list AND h.day = c.day AND h.prev_day IS NOT NULL
JOIN rh p ON p.source = c.source AND p.list = c.list AND p.day = h.prev_day AND p.id = c.id
"""

ENTRIES_EXITS = RANK_HISTORY_CTE + """
SELECT c.source, c.list, c.day, c.id, 'entered' AS event, c.ranking, u.prev_day
FROM rh c
JOIN usable_prev u ON u.source = c.source AND u.list = c.list AND u.day = c.day AND u.prev_day IS NOT NULL
WHERE NOT EXISTS (SELECT 1 FROM rh p WHERE p.source = c.source AND p.list = c.list AND p.day = u.prev_day AND p.id = c.id)
UNION ALL
SELECT p.source, p.list, u.day, p.id, 'exited' AS event, p.ranking, u.prev_day
FROM usable_prev u
JOIN rh p ON p.source = u.source AND p.list = u.list AND p.day = u.prev_day
WHERE NOT EXISTS (SELECT 1 FROM rh c WHERE c.source = u.source AND c.list = u.list AND c.day = u.day AND c.id = p.id)
"""

FEED_TITLE_HISTORY = KEPT_ITEMS_CTE + """
, per_day AS (
    SELECT source, id, day, first(title.english ORDER BY list, ranking) AS english
    FROM feed WHERE id IS NOT NULL GROUP BY source, id, day
),
marked AS (
    SELECT *, CASE WHEN lag(day) OVER w IS NULL OR lag(english) OVER w IS DISTINCT FROM english THEN 1 ELSE 0 END AS new_stretch
    FROM per_day WINDOW w AS (PARTITION BY source, id ORDER BY day)
),
grouped AS (
    SELECT *, sum(new_stretch) OVER (PARTITION BY source, id ORDER BY day ROWS UNBOUNDED PRECEDING) AS grp FROM marked
)
SELECT source, id, min(day) AS from_day, max(day) AS to_day, first(english) AS english, count(*) AS days
FROM grouped GROUP BY source, id, grp
"""
