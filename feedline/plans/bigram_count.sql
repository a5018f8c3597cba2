-- Adjacent token pairs within one line.
WITH t AS (
    SELECT line, regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') AS body
    FROM raw_text WHERE line IS NOT NULL
), arr AS (
    SELECT CASE WHEN line <> '' AND body = '' THEN []::VARCHAR[]
                ELSE regexp_split_to_array(body, '[ \t\n\x0B\f\r]+') END AS toks
    FROM t
)
SELECT toks[i] AS first, toks[i + 1] AS second, count(*) AS n
FROM arr, range(1, len(toks)) r(i)
GROUP BY 1, 2
