-- Movie rows on which a positional report would abort, with the report names.
WITH recs AS (
    SELECT path, "offset", line,
           CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ','), ',') END AS f
    FROM raw_movies WHERE line IS NOT NULL
)
SELECT path, "offset", line, CAST(len(f) AS INTEGER) AS n_fields,
       CASE len(f) WHEN 2 THEN 'comedy_movies,drama_romantic_count' ELSE 'documentary_count_1995' END AS jobs
FROM recs WHERE len(f) IN (2, 3)
