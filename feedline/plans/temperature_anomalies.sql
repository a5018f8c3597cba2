-- Readings that differ from the median of their station and month by more than five median differences.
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
), usual AS (
    SELECT *, median(temperature) OVER (PARTITION BY station, month(day)) AS usual FROM readings
), spread AS (
    SELECT *, median(abs(temperature - usual)) OVER (PARTITION BY station, month(day)) AS spread FROM usual
)
SELECT path, "offset", day AS date, station, temperature, usual, spread
FROM spread WHERE abs(temperature - usual) > 5 * spread
