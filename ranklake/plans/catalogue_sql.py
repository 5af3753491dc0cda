"""Reference SQL (DuckDB dialect) for the catalogue jobs, used to test them."""

from ranklake.plans.feeds_sql import KEPT_ITEMS_CTE

CURRENT_CTE = """
WITH v AS (SELECT DISTINCT ON (media_id, updated_at) * FROM media_catalogue ORDER BY media_id, updated_at),
current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY media_id ORDER BY updated_at DESC) AS rn FROM v
    ) WHERE rn = 1
)
"""

CATALOGUE_LATEST = CURRENT_CTE + """
SELECT c.*, n.versions FROM current c
JOIN (SELECT media_id, count(*) AS versions FROM v GROUP BY media_id) n USING (media_id)
"""

CATALOGUE_HISTORY = CURRENT_CTE + """
SELECT media_id, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY media_id ORDER BY updated_at) AS valid_to,
       lead(updated_at) OVER (PARTITION BY media_id ORDER BY updated_at) IS NULL AS is_current,
       average_score, popularity, title.english AS english
FROM v
"""

CATALOGUE_TOP_BY_SEASON = CURRENT_CTE + """
SELECT * FROM (
    SELECT season_year, season,
           row_number() OVER (PARTITION BY season_year, season ORDER BY average_score DESC, media_id) AS rank,
           media_id, title.romaji AS romaji, average_score
    FROM current
    WHERE kind = 'ANIME' AND season IS NOT NULL AND season_year IS NOT NULL AND average_score IS NOT NULL
) WHERE rank <= 10
"""

TOP_BY_SCORE = CURRENT_CTE + """
SELECT row_number() OVER (ORDER BY average_score DESC NULLS LAST, media_id) AS rank,
       media_id, title, average_score, popularity
FROM current WHERE kind = 'ANIME'
ORDER BY average_score DESC NULLS LAST, media_id LIMIT 300
"""

CATALOGUE_COVERAGE = KEPT_ITEMS_CTE + """
, cv AS (SELECT DISTINCT ON (media_id, updated_at) * FROM media_catalogue ORDER BY media_id, updated_at),
cur AS (
    SELECT media_id, id_mal FROM (
        SELECT *, row_number() OVER (PARTITION BY media_id ORDER BY updated_at DESC) AS rn FROM cv
    ) WHERE rn = 1
)
SELECT f.day, count(*) AS items, count(c.media_id) AS known, count(c.id_mal) AS mapped
FROM feed f LEFT JOIN cur c ON c.media_id = f.id
WHERE f.source = 'ANI' AND f.id IS NOT NULL
GROUP BY f.day
"""

CROSSWALK_COMBINE = KEPT_ITEMS_CTE + """
, cv AS (SELECT DISTINCT ON (media_id, updated_at) * FROM media_catalogue ORDER BY media_id, updated_at),
cur AS (
    SELECT media_id, id_mal FROM (
        SELECT *, row_number() OVER (PARTITION BY media_id ORDER BY updated_at DESC) AS rn FROM cv
    ) WHERE rn = 1
),
eligible AS (
    SELECT list, day FROM status GROUP BY list, day
    HAVING bool_or(source = 'MAL' AND NOT failed) AND bool_or(source = 'ANI' AND NOT failed)
),
m AS (SELECT f.* FROM feed f JOIN eligible USING (list, day) WHERE source = 'MAL'),
a AS (
    SELECT f.*, c.id_mal AS mal_key FROM feed f JOIN eligible USING (list, day)
    LEFT JOIN cur c ON c.media_id = f.id WHERE source = 'ANI'
)
SELECT coalesce(m.list, a.list) AS list, coalesce(m.day, a.day) AS day, m.id AS mal_id, a.id AS ani_id,
       m.ranking AS ranking_MAL, a.ranking AS ranking_ANI, m.averageScore AS averageScore_MAL,
       a.averageScore AS averageScore_ANI
FROM m FULL OUTER JOIN a ON m.list = a.list AND m.day = a.day AND m.id = a.mal_key
"""

CATALOGUE_AS_OF = KEPT_ITEMS_CTE + """
, cv AS (SELECT DISTINCT ON (media_id, updated_at) * FROM media_catalogue ORDER BY media_id, updated_at),
days AS (SELECT DISTINCT day, strptime(day, '%Y%m%d') AS began FROM feed),
as_of AS (
    SELECT d.day, cv.*, row_number() OVER (PARTITION BY d.day, media_id ORDER BY updated_at DESC) AS rn
    FROM days d JOIN cv ON cv.updated_at <= d.began
),
by_feed AS (
    SELECT 'ANI' AS source, media_id AS id, * EXCLUDE (rn) FROM as_of WHERE rn = 1
    UNION ALL
    SELECT 'MAL', id_mal, * EXCLUDE (rn) FROM as_of WHERE rn = 1 AND id_mal IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY day, id_mal ORDER BY media_id) = 1
)
SELECT f.source, f.list, f.day, f.ranking, f.id, c.media_id, c.format, c.season, c.season_year, c.average_score,
       c.popularity, c.updated_at
FROM feed f LEFT JOIN by_feed c ON c.source = f.source AND c.day = f.day AND c.id = f.id
"""
