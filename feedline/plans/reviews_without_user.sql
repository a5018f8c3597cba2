-- Well-formed review rows whose user id field is empty.
WITH recs AS (
    SELECT path, "offset",
           CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ','), ',') END AS f
    FROM raw_reviews WHERE line IS NOT NULL
)
SELECT path, "offset", f[1] AS review_id, f[3] AS review FROM recs WHERE len(f) = 3 AND f[2] = ''
