-- Lowest usable temperature per month, from dddd-dd-dd dates only.
WITH recs AS (
    SELECT CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ','), ',') END AS f
    FROM raw_temperatures WHERE line IS NOT NULL
)
SELECT left(f[1], 7) AS month, min(TRY_CAST(f[3] AS INTEGER)) AS min_temperature, count(*) AS n
FROM recs
WHERE len(f) = 3 AND regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
GROUP BY 1
