-- Distinct readings that reach their year's minimum.
WITH recs AS (
    SELECT CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ','), ',') END AS f
    FROM raw_temperatures WHERE line IS NOT NULL
), usable AS (
    SELECT left(f[1], 4) AS year, f[1] AS date, f[2] AS station, TRY_CAST(f[3] AS INTEGER) AS temperature
    FROM recs
    WHERE len(f) = 3 AND length(f[1]) >= 4 AND regexp_full_match(f[3], '[+-]?[0-9]+')
      AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
)
SELECT DISTINCT u.year, u.date, u.station, u.temperature
FROM usable u JOIN (SELECT year, min(temperature) AS m FROM usable GROUP BY year) y
  ON u.year = y.year AND u.temperature = y.m
