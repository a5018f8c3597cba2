-- Movie records whose trimmed tag set holds both Drama and Romantic.
WITH recs AS (
    SELECT CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ','), ',') END AS f
    FROM raw_movies WHERE line IS NOT NULL
), tagged AS (
    SELECT [regexp_replace(g, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FOR g IN string_split(f[3], '|')] AS tags
    FROM recs WHERE len(f) >= 3
)
SELECT 'Count of movies belonging to both Drama and Romantic genres' AS label, count(*) AS n
FROM tagged WHERE list_contains(tags, 'Drama') AND list_contains(tags, 'Romantic') HAVING count(*) > 0
