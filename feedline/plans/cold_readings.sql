-- Usable readings at or below minus twenty degrees.
WITH recs AS (
    SELECT path, "offset", arrived_at,
           CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ','), ',') END AS f
    FROM raw_temperatures WHERE line IS NOT NULL
)
SELECT path, "offset", arrived_at, f[1] AS date, f[2] AS station, TRY_CAST(f[3] AS INTEGER) AS temperature
FROM recs
WHERE len(f) = 3 AND length(f[1]) >= 4 AND regexp_full_match(f[3], '[+-]?[0-9]+')
  AND TRY_CAST(f[3] AS INTEGER) <= -20
