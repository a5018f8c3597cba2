-- Records in (title, record) byte order with their 1-based position.
WITH recs AS (
    SELECT CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ','), ',') END AS f
    FROM raw_movies WHERE line IS NOT NULL
), r AS (SELECT f[1] AS title, array_to_string(f, ',') AS record FROM recs WHERE len(f) >= 1)
SELECT row_number() OVER (ORDER BY title, record) AS pos, title, record FROM r
