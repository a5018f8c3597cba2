-- Slope over the years of each station's readings, each calendar month with a level of its own.
WITH newest AS (SELECT path, max(arrived_at) AS a FROM raw_temperatures GROUP BY path),
recs AS (
    SELECT DISTINCT r.path, r."offset", string_split(rtrim(r.line, ','), ',') AS f
    FROM raw_temperatures r JOIN newest m ON r.path = m.path AND r.arrived_at IS NOT DISTINCT FROM m.a
    WHERE r.line IS NOT NULL
), readings AS (
    SELECT path, "offset", TRY_CAST(f[1] AS DATE) AS day, f[2] AS station, TRY_CAST(f[3] AS INTEGER) AS temperature
    FROM recs
    WHERE len(f) = 3 AND regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(f[1] AS DATE) IS NOT NULL
      AND f[2] <> '' AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
), centred AS (
    SELECT *, year(day) - avg(year(day)) OVER month AS x, temperature - avg(temperature) OVER month AS y
    FROM readings WHERE temperature <> 9999
    WINDOW month AS (PARTITION BY station, month(day))
), sums AS (
    SELECT station, count(*) AS n, min(day) AS first_day, max(day) AS last_day, sum(x * y) AS xy, sum(x * x) AS xx
    FROM centred GROUP BY station
)
SELECT station, n, first_day, last_day, CASE WHEN xx > 1e-9 THEN round(xy / xx, 6) END AS degrees_per_year FROM sums
