-- Four-field-or-longer movie records of genre Documentary (substring) and year text 1995.
WITH recs AS (
    SELECT CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ','), ',') END AS f
    FROM raw_movies WHERE line IS NOT NULL
)
SELECT 'Documentary movies count in 1995' AS label, count(*) AS n FROM recs
WHERE len(f) >= 4 AND contains(f[3], 'Documentary') AND f[4] = '1995' HAVING count(*) > 0
