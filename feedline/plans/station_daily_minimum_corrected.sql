-- Daily minimum per station over the newest delivery of each file, with the day's corrected readings.
WITH rows AS (SELECT DISTINCT path, "offset", line, arrived_at FROM raw_temperatures),
newest AS (SELECT path, max(arrived_at) AS a FROM raw_temperatures GROUP BY path),
numbered AS (
    SELECT r.*, row_number() OVER (PARTITION BY r.path, r.arrived_at ORDER BY r."offset") - 1 AS ordinal,
           (r.arrived_at IS NOT DISTINCT FROM m.a) AS is_newest
    FROM rows r JOIN newest m ON r.path = m.path
), corrected AS (
    SELECT DISTINCT w.path, w.ordinal, w.line
    FROM numbered o JOIN numbered w ON o.path = w.path AND o.ordinal = w.ordinal AND w.is_newest AND NOT o.is_newest
    WHERE o.line IS DISTINCT FROM w.line
), usable_new AS (
    SELECT f[1] AS date, f[2] AS station, TRY_CAST(f[3] AS INTEGER) AS t
    FROM (SELECT CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[]
                      ELSE string_split(rtrim(line, ','), ',') END AS f
          FROM numbered WHERE is_newest AND line IS NOT NULL)
    WHERE len(f) = 3 AND length(f[1]) >= 4 AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
), fixes AS (
    SELECT f[1] AS date, f[2] AS station, count(*) AS n_corrected
    FROM (SELECT CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[]
                      ELSE string_split(rtrim(line, ','), ',') END AS f
          FROM corrected WHERE line IS NOT NULL)
    WHERE len(f) = 3 AND length(f[1]) >= 4 AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
    GROUP BY 1, 2
), daily AS (SELECT station, date, min(t) AS min_temperature, count(*) AS n FROM usable_new GROUP BY 1, 2)
SELECT d.station, d.date, d.min_temperature, d.n, CAST(coalesce(x.n_corrected, 0) AS BIGINT) AS n_corrected
FROM daily d LEFT JOIN fixes x ON d.station = x.station AND d.date = x.date
