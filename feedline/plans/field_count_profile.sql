-- Rows per field count in each delimited feed; NULL lines have a NULL count.
WITH d AS (
    SELECT 'raw_temperatures' AS table_name, line FROM raw_temperatures
    UNION ALL SELECT 'raw_voters', line FROM raw_voters
    UNION ALL SELECT 'raw_reviews', line FROM raw_reviews
    UNION ALL SELECT 'raw_movies', line FROM raw_movies
)
SELECT table_name,
       CAST(CASE WHEN line IS NULL THEN NULL
                 WHEN line <> '' AND rtrim(line, ',') = '' THEN 0
                 ELSE len(string_split(rtrim(line, ','), ',')) END AS INTEGER) AS n_fields,
       count(*) AS n
FROM d GROUP BY 1, 2
