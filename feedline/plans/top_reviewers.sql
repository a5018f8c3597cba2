-- The ten users with the most well-formed reviews, ties by user id.
WITH recs AS (
    SELECT CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ','), ',') END AS f
    FROM raw_reviews WHERE line IS NOT NULL
), counts AS (SELECT f[2] AS user_id, count(*) AS n FROM recs WHERE len(f) = 3 GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, user_id) AS INTEGER) AS rank, user_id, n
FROM counts ORDER BY n DESC, user_id LIMIT 10
