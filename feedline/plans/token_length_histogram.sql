-- Token occurrences and distinct tokens per code-point length.
WITH t AS (
    SELECT line, regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') AS body
    FROM raw_text WHERE line IS NOT NULL
), tok AS (
    SELECT unnest(CASE WHEN line <> '' AND body = '' THEN []::VARCHAR[]
                       ELSE regexp_split_to_array(body, '[ \t\n\x0B\f\r]+') END) AS token
    FROM t
)
SELECT CAST(length(token) AS INTEGER) AS length, count(*) AS n, count(DISTINCT token) AS n_distinct
FROM tok GROUP BY 1
