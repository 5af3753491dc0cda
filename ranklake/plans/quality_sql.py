"""Reference SQL (DuckDB dialect) for the genre, title and score reports, used to test them."""

from ranklake.plans.feeds_sql import KEPT_ITEMS_CTE

GENRES_CTE = KEPT_ITEMS_CTE + """
, rg AS (
    SELECT f.*, list_distinct(coalesce(f.genres, []::VARCHAR[])) AS dg FROM feed f
),
exploded AS (SELECT source, list, day, ranking, averageScore, unnest(dg) AS genre FROM rg)
"""

GENRE_SHARE = GENRES_CTE + """
, items AS (SELECT source, list, day, count(*) AS items FROM feed GROUP BY ALL)
SELECT e.source, e.list, e.day, e.genre, count(*) AS titles, i.items, count(*) / i.items AS share
FROM exploded e JOIN items i USING (source, list, day)
GROUP BY e.source, e.list, e.day, e.genre, i.items
"""

GENRE_PAIRS = GENRES_CTE + """
, pairs AS (
    SELECT a.source, a.list, a.day, a.ranking, a.genre AS genre_a, b.genre AS genre_b
    FROM exploded a JOIN exploded b
      ON a.source = b.source AND a.list = b.list AND a.day = b.day AND a.ranking = b.ranking
     AND a.genre COLLATE "binary" < b.genre COLLATE "binary"
)
SELECT source, genre_a, genre_b, count(*) AS items FROM pairs GROUP BY ALL
"""

GENRE_VOCAB_DIFF = GENRES_CTE + """
, counts AS (SELECT source, genre, count(*) AS items FROM exploded GROUP BY ALL)
SELECT c.source, c.genre, c.items FROM counts c
WHERE NOT EXISTS (SELECT 1 FROM counts o WHERE o.genre = c.genre AND o.source <> c.source)
"""

MEDIAN_SCORE_BY_GENRE = GENRES_CTE + """
SELECT source, genre, count(*) AS n, quantile_cont(averageScore, 0.5) AS median
FROM exploded WHERE averageScore IS NOT NULL GROUP BY ALL
"""

ENGLISH_TITLE_COVERAGE = KEPT_ITEMS_CTE + """
SELECT source, day, count(*) AS items, count(title.english) AS with_english, count(title.english) / count(*) AS share
FROM feed GROUP BY source, day
"""

TITLE_TEXT_ANOMALIES = KEPT_ITEMS_CTE + """
, fields AS (
    SELECT source, list, day, ranking, id, 'romaji' AS field, title.romaji AS value FROM feed
    UNION ALL SELECT source, list, day, ranking, id, 'english', title.english FROM feed
    UNION ALL SELECT source, list, day, ranking, id, 'native', title.native FROM feed
)
SELECT source, list, day, ranking, field, id, value FROM fields
WHERE value IS NOT NULL AND (value = '' OR starts_with(value, ' ') OR ends_with(value, ' ') OR contains(value, '  '))
"""

RANK_SCORE_INVERSIONS = KEPT_ITEMS_CTE + """
SELECT a.source, a.list, a.day, a.ranking, a.id, a.averageScore, b.id AS next_id, b.averageScore AS next_score
FROM feed a JOIN feed b ON b.source = a.source AND b.list = a.list AND b.day = a.day AND b.ranking = a.ranking + 1
WHERE a.averageScore IS NOT NULL AND b.averageScore IS NOT NULL AND a.averageScore < b.averageScore
"""
