-- Titles seen under at least two distinct movie id fields.
WITH recs AS (
    SELECT CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ','), ',') END AS f
    FROM raw_movies WHERE line IS NOT NULL
)
SELECT f[1] AS title, count(DISTINCT f[2]) AS n_ids FROM recs WHERE len(f) >= 2 GROUP BY 1 HAVING count(DISTINCT f[2]) >= 2
