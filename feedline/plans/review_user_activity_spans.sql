-- Per reviewer: first and last arrival date, distinct arrival dates and well-formed reviews.
WITH recs AS (
    SELECT CAST(arrived_at AS DATE) AS day,
           CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ','), ',') END AS f
    FROM raw_reviews WHERE line IS NOT NULL AND arrived_at IS NOT NULL
)
SELECT f[2] AS user_id, min(day) AS first_day, max(day) AS last_day,
       count(DISTINCT day) AS active_days, count(*) AS n
FROM recs WHERE len(f) = 3 GROUP BY 1
