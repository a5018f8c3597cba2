-- Lowest usable temperature and usable readings per station.
WITH recs AS (
    SELECT CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ','), ',') END AS f
    FROM raw_temperatures WHERE line IS NOT NULL
)
SELECT f[2] AS station, min(TRY_CAST(f[3] AS INTEGER)) AS min_temperature, count(*) AS n
FROM recs
WHERE len(f) = 3 AND length(f[1]) >= 4 AND regexp_full_match(f[3], '[+-]?[0-9]+')
  AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
GROUP BY 1
