-- Usable readings per year with their minimum, maximum and mean.
WITH recs AS (
    SELECT CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ','), ',') END AS f
    FROM raw_temperatures WHERE line IS NOT NULL
), usable AS (
    SELECT left(f[1], 4) AS year, TRY_CAST(f[3] AS INTEGER) AS t
    FROM recs
    WHERE len(f) = 3 AND length(f[1]) >= 4 AND regexp_full_match(f[3], '[+-]?[0-9]+')
      AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
)
SELECT year, count(*) AS n, min(t) AS min_temperature, max(t) AS max_temperature,
       avg(CAST(t AS DOUBLE)) AS mean_temperature
FROM usable GROUP BY year
