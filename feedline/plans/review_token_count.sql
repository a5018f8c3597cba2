-- Token counts over the review text of well-formed review lines.
WITH recs AS (
    SELECT CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ','), ',') END AS f
    FROM raw_reviews WHERE line IS NOT NULL
), t AS (
    SELECT f[3] AS review, regexp_replace(f[3], '[ \t\n\x0B\f\r]+$', '') AS body FROM recs WHERE len(f) = 3
), tok AS (
    SELECT unnest(CASE WHEN review <> '' AND body = '' THEN []::VARCHAR[]
                       ELSE regexp_split_to_array(body, '[ \t\n\x0B\f\r]+') END) AS token
    FROM t
)
SELECT token, count(*) AS n FROM tok GROUP BY token
