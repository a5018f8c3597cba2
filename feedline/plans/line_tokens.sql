-- Every token occurrence with its line's path, offset, arrival and 0-based position.
WITH t AS (
    SELECT path, "offset", arrived_at, line, regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') AS body
    FROM raw_text WHERE line IS NOT NULL
), arr AS (
    SELECT path, "offset", arrived_at,
           CASE WHEN line <> '' AND body = '' THEN []::VARCHAR[]
                ELSE regexp_split_to_array(body, '[ \t\n\x0B\f\r]+') END AS toks
    FROM t
)
SELECT path, "offset", arrived_at, CAST(i - 1 AS INTEGER) AS position, toks[i] AS token
FROM arr, range(1, len(toks) + 1) r(i)
