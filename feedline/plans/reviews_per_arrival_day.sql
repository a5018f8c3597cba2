-- Well-formed reviews per user and arrival day; rows without an arrival are skipped.
WITH recs AS (
    SELECT arrived_at,
           CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ','), ',') END AS f
    FROM raw_reviews WHERE line IS NOT NULL AND arrived_at IS NOT NULL
)
SELECT date_trunc('day', arrived_at) AS window_start, f[2] AS user_id, count(*) AS n
FROM recs WHERE len(f) = 3 GROUP BY 1, 2
