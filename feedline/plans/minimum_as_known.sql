-- The yearly minimum worked out anew for the files that had landed by each arrival time.
WITH times AS (
    SELECT DISTINCT coalesce(arrived_at, TIMESTAMP '0001-01-01') AS t FROM raw_temperatures
), deliveries AS (
    SELECT path, since, lead(since) OVER (PARTITION BY path ORDER BY since) AS until
    FROM (SELECT DISTINCT path, coalesce(arrived_at, TIMESTAMP '0001-01-01') AS since FROM raw_temperatures)
), recs AS (
    SELECT path, coalesce(arrived_at, TIMESTAMP '0001-01-01') AS since, string_split(rtrim(line, ','), ',') AS f
    FROM raw_temperatures WHERE line IS NOT NULL
), coldest AS (
    SELECT path, since, left(f[1], 4) AS year, min(TRY_CAST(f[3] AS INTEGER)) AS m
    FROM recs
    WHERE len(f) = 3 AND length(f[1]) >= 4 AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
    GROUP BY ALL
), known AS (
    SELECT year, t, min(m) FILTER (since <= t AND (until IS NULL OR until > t)) AS m
    FROM times, coldest JOIN deliveries USING (path, since) GROUP BY year, t
), changes AS (
    SELECT *, lag(m) OVER (PARTITION BY year ORDER BY t) IS DISTINCT FROM m AS changed FROM known
), spans AS (
    SELECT year, m, t, lead(t) OVER (PARTITION BY year ORDER BY t) AS until FROM changes WHERE changed
)
SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY t) AS INTEGER) AS version, m AS min_temperature,
       CASE WHEN t > TIMESTAMP '0001-01-01' THEN t END AS known_from, until AS known_until
FROM spans WHERE m IS NOT NULL
