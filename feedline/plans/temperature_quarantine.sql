-- Temperature rows the yearly minimum cannot use, with the first failing reason.
WITH recs AS (
    SELECT path, "offset", line, arrived_at,
           CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ','), ',') END AS f
    FROM raw_temperatures
)
SELECT path, "offset", line, arrived_at,
       CASE WHEN line IS NULL THEN 'null_line'
            WHEN len(f) <> 3 THEN 'field_count'
            WHEN length(f[1]) < 4 THEN 'short_date'
            ELSE 'bad_temperature' END AS reason
FROM recs
WHERE line IS NULL OR len(f) <> 3 OR length(f[1]) < 4
   OR NOT regexp_full_match(f[3], '[+-]?[0-9]+') OR TRY_CAST(f[3] AS INTEGER) IS NULL
