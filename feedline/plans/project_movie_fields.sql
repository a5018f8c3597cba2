-- Named movie fields of records with at least four fields.
WITH recs AS (
    SELECT CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ','), ',') END AS f
    FROM raw_movies WHERE line IS NOT NULL
)
SELECT f[1] AS title, f[2] AS movie_id, f[3] AS genres, f[4] AS year FROM recs WHERE len(f) >= 4
