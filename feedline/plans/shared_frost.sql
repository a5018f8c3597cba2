-- Runs of days on which more than half of the stations that reported had frost.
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
), daily AS (
    SELECT station, day, min(temperature) AS lowest FROM readings GROUP BY station, day
), shared AS (
    SELECT day FROM daily GROUP BY day HAVING 2 * count(*) FILTER (lowest < 0) > count(*)
), runs AS (
    SELECT day, day - CAST(row_number() OVER (ORDER BY day) AS INTEGER) AS run FROM shared
)
SELECT min(day) AS first_day, max(day) AS last_day, CAST(count(DISTINCT day) AS INTEGER) AS n_days,
       count(DISTINCT station) AS n_stations, min(lowest) AS min_temperature
FROM runs JOIN daily USING (day) WHERE lowest < 0 GROUP BY run
