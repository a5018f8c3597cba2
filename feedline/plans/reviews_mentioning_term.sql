-- Per user, well-formed reviews whose text contains 'guitar'.
WITH recs AS (
    SELECT CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ','), ',') END AS f
    FROM raw_reviews WHERE line IS NOT NULL
)
SELECT f[2] AS user_id, count(*) AS n FROM recs WHERE len(f) = 3 AND contains(f[3], 'guitar') GROUP BY 1
