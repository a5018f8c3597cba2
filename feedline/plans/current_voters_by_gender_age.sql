-- Current roll per exact gender and age decade (NULL decade for non-digit ages).
WITH recs AS (
    SELECT path, "offset", arrived_at,
           CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ','), ',') END AS f
    FROM raw_voters WHERE line IS NOT NULL
), ok AS (
    SELECT f[3] AS gender, f[4] AS age,
           row_number() OVER (PARTITION BY f[1] ORDER BY arrived_at DESC NULLS LAST, path DESC, "offset" DESC) AS rn
    FROM recs WHERE len(f) = 4 AND regexp_full_match(f[1], '[0-9]+')
)
SELECT gender,
       CASE WHEN regexp_full_match(age, '[0-9]+') THEN CAST(TRY_CAST(age AS HUGEINT) // 10 * 10 AS INTEGER) END AS decade,
       count(*) AS n
FROM ok WHERE rn = 1 GROUP BY 1, 2
