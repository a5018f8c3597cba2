-- Every non-NULL movie line with its fields and field count.
WITH recs AS (
    SELECT path, "offset", line,
           CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ','), ',') END AS f
    FROM raw_movies WHERE line IS NOT NULL
)
SELECT path, "offset", line, f AS fields, CAST(len(f) AS INTEGER) AS n_fields FROM recs
