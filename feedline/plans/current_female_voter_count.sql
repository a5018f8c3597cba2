-- Voters on the current roll, and those whose gender is exactly F.
WITH recs AS (
    SELECT path, "offset", arrived_at,
           CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ','), ',') END AS f
    FROM raw_voters WHERE line IS NOT NULL
), ok AS (
    SELECT f[3] AS gender,
           row_number() OVER (PARTITION BY f[1] ORDER BY arrived_at DESC NULLS LAST, path DESC, "offset" DESC) AS rn
    FROM recs WHERE len(f) = 4 AND regexp_full_match(f[1], '[0-9]+')
)
SELECT count(*) AS n_voters, count(*) FILTER (WHERE gender = 'F') AS n_female FROM ok WHERE rn = 1
