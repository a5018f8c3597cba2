-- Distinct title fields containing Gold.
WITH recs AS (
    SELECT CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ','), ',') END AS f
    FROM raw_movies WHERE line IS NOT NULL
)
SELECT DISTINCT f[1] AS title FROM recs WHERE len(f) >= 1 AND contains(f[1], 'Gold')
