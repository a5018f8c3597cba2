-- Newest well-formed record per voter id: last by arrival (NULL first), path, offset.
WITH recs AS (
    SELECT path, "offset", arrived_at,
           CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ','), ',') END AS f
    FROM raw_voters WHERE line IS NOT NULL
), ok AS (
    SELECT f[1] AS voter_id, f[2] AS name, f[3] AS gender, f[4] AS age, arrived_at, path, "offset",
           row_number() OVER (PARTITION BY f[1] ORDER BY arrived_at DESC NULLS LAST, path DESC, "offset" DESC) AS rn
    FROM recs WHERE len(f) = 4 AND regexp_full_match(f[1], '[0-9]+')
)
SELECT voter_id, name, gender, age, arrived_at FROM ok WHERE rn = 1
