-- Reviews per user over the newest delivery of each file, each offset once.
WITH newest AS (SELECT path, max(arrived_at) AS a FROM raw_reviews GROUP BY path),
snap AS (
    SELECT DISTINCT r.path, r."offset", r.line
    FROM raw_reviews r JOIN newest m ON r.path = m.path AND r.arrived_at IS NOT DISTINCT FROM m.a
), recs AS (
    SELECT CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ','), ',') END AS f
    FROM snap WHERE line IS NOT NULL
)
SELECT f[2] AS user_id, count(*) AS n FROM recs WHERE len(f) = 3 GROUP BY 1
