-- Token occurrences of at least four code points, under one label; no row when zero.
WITH t AS (
    SELECT line, regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') AS body
    FROM raw_text WHERE line IS NOT NULL
), tok AS (
    SELECT unnest(CASE WHEN line <> '' AND body = '' THEN []::VARCHAR[]
                       ELSE regexp_split_to_array(body, '[ \t\n\x0B\f\r]+') END) AS token
    FROM t
)
SELECT 'Total count for token' AS label, count(*) AS n FROM tok WHERE length(token) >= 4 HAVING count(*) > 0
