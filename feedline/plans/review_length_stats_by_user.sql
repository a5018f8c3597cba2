-- Per user: well-formed reviews, longest and mean review length in code points.
WITH recs AS (
    SELECT CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ','), ',') END AS f
    FROM raw_reviews WHERE line IS NOT NULL
)
SELECT f[2] AS user_id, count(*) AS n, CAST(max(length(f[3])) AS INTEGER) AS max_chars,
       avg(CAST(length(f[3]) AS DOUBLE)) AS mean_chars
FROM recs WHERE len(f) = 3 GROUP BY 1
