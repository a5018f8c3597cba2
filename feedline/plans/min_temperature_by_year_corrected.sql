-- Yearly minimum over the newest delivery of each temperature file.
WITH newest AS (SELECT path, max(arrived_at) AS a FROM raw_temperatures GROUP BY path),
snap AS (
    SELECT DISTINCT r.path, r."offset", r.line
    FROM raw_temperatures r JOIN newest m ON r.path = m.path AND r.arrived_at IS NOT DISTINCT FROM m.a
), recs AS (
    SELECT CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ','), ',') END AS f
    FROM snap WHERE line IS NOT NULL
)
SELECT left(f[1], 4) AS year, min(TRY_CAST(f[3] AS INTEGER)) AS min_temperature
FROM recs
WHERE len(f) = 3 AND length(f[1]) >= 4 AND regexp_full_match(f[3], '[+-]?[0-9]+')
  AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
GROUP BY 1
