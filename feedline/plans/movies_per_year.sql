-- Records per year field, for records with at least four fields.
WITH recs AS (
    SELECT CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ','), ',') END AS f
    FROM raw_movies WHERE line IS NOT NULL
)
SELECT f[4] AS year, count(*) AS n FROM recs WHERE len(f) >= 4 GROUP BY 1
