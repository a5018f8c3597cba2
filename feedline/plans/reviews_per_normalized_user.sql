-- Well-formed reviews per user id trimmed of spaces and upper-cased, with the spellings merged.
WITH recs AS (
    SELECT CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ','), ',') END AS f
    FROM raw_reviews WHERE line IS NOT NULL
), per_spelling AS (SELECT f[2] AS user_id, count(*) AS n FROM recs WHERE len(f) = 3 GROUP BY 1)
SELECT upper(trim(user_id, ' ')) AS user_id, CAST(sum(n) AS BIGINT) AS n, count(*) AS n_variants
FROM per_spelling GROUP BY 1
