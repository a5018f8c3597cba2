-- Rejoined movie records occurring in at least two rows.
WITH recs AS (
    SELECT CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ','), ',') END AS f
    FROM raw_movies WHERE line IS NOT NULL
)
SELECT array_to_string(f, ',') AS record, count(*) AS n FROM recs GROUP BY 1 HAVING count(*) >= 2
