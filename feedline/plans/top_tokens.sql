-- The hundred most frequent tokens, ties broken by token in byte order.
WITH t AS (
    SELECT line, regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') AS body
    FROM raw_text WHERE line IS NOT NULL
), tok AS (
    SELECT unnest(CASE WHEN line <> '' AND body = '' THEN []::VARCHAR[]
                       ELSE regexp_split_to_array(body, '[ \t\n\x0B\f\r]+') END) AS token
    FROM t
), counts AS (SELECT token, count(*) AS n FROM tok GROUP BY token)
SELECT CAST(row_number() OVER (ORDER BY n DESC, token) AS INTEGER) AS rank, token, n
FROM counts ORDER BY n DESC, token LIMIT 100
