-- Per-user review counts as 'user_id TAB n' lines in user id byte order.
WITH recs AS (
    SELECT CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ','), ',') END AS f
    FROM raw_reviews WHERE line IS NOT NULL
), counts AS (SELECT f[2] AS user_id, count(*) AS n FROM recs WHERE len(f) = 3 GROUP BY 1)
SELECT row_number() OVER (ORDER BY user_id) AS pos, user_id || chr(9) || CAST(n AS VARCHAR) AS line FROM counts
