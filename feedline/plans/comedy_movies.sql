-- Movie records (at least three fields) whose genres field contains Comedy.
WITH recs AS (
    SELECT CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ','), ',') END AS f
    FROM raw_movies WHERE line IS NOT NULL
)
SELECT f[1] AS title, array_to_string(f, ',') AS record FROM recs WHERE len(f) >= 3 AND contains(f[3], 'Comedy')
