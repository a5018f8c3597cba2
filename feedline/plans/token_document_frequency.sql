-- Per token: distinct paths holding it and total occurrences.
WITH t AS (
    SELECT path, line, regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') AS body
    FROM raw_text WHERE line IS NOT NULL
), tok AS (
    SELECT path, unnest(CASE WHEN line <> '' AND body = '' THEN []::VARCHAR[]
                             ELSE regexp_split_to_array(body, '[ \t\n\x0B\f\r]+') END) AS token
    FROM t
)
SELECT token, count(DISTINCT path) AS n_files, count(*) AS n FROM tok GROUP BY token
