-- Movie records of at least three fields whose genres field is empty.
WITH recs AS (
    SELECT CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ','), ',') END AS f
    FROM raw_movies WHERE line IS NOT NULL
)
SELECT 'Missing genres count' AS label, count(*) AS n FROM recs WHERE len(f) >= 3 AND f[3] = '' HAVING count(*) > 0
