-- Total reviews, users and whole-number mean reviews per user.
WITH recs AS (
    SELECT CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ','), ',') END AS f
    FROM raw_reviews WHERE line IS NOT NULL
)
SELECT CAST(count(*) AS BIGINT) AS total, count(DISTINCT f[2]) AS n_keys,
       CAST(count(*) // count(DISTINCT f[2]) AS BIGINT) AS mean_count
FROM recs WHERE len(f) = 3 HAVING count(*) > 0
