-- Movie records whose trimmed tag set holds both Comedy and Drama.
WITH recs AS (
    SELECT CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ','), ',') END AS f
    FROM raw_movies WHERE line IS NOT NULL
), tagged AS (
    SELECT f, [regexp_replace(g, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FOR g IN string_split(f[3], '|')] AS tags
    FROM recs WHERE len(f) >= 3
)
SELECT f[1] AS title, array_to_string(f, ',') AS record FROM tagged
WHERE list_contains(tags, 'Comedy') AND list_contains(tags, 'Drama')
