-- Token counts plus one AverageCount summary row: total // distinct tokens.
WITH t AS (
    SELECT line, regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') AS body
    FROM raw_text WHERE line IS NOT NULL
), tok AS (
    SELECT unnest(CASE WHEN line <> '' AND body = '' THEN []::VARCHAR[]
                       ELSE regexp_split_to_array(body, '[ \t\n\x0B\f\r]+') END) AS token
    FROM t
), counts AS (SELECT token, count(*) AS n FROM tok GROUP BY token)
SELECT token, n, false AS is_summary FROM counts
UNION ALL
SELECT 'AverageCount', CAST(sum(n) // count(*) AS BIGINT), true FROM counts HAVING count(*) > 0
