-- Sizes of the clean tables.
WITH newest AS (SELECT path, max(arrived_at) AS a FROM raw_temperatures GROUP BY path),
readings AS (
    SELECT DISTINCT r.path, r."offset", string_split(rtrim(r.line, ','), ',') AS f
    FROM raw_temperatures r JOIN newest m ON r.path = m.path AND r.arrived_at IS NOT DISTINCT FROM m.a
    WHERE r.line IS NOT NULL
)
SELECT 'readings' AS table_name, count(*) AS n_rows FROM readings
WHERE len(f) = 3 AND length(f[1]) >= 4 AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
UNION ALL
SELECT 'voters', count(DISTINCT split_part(line, ',', 1)) FROM raw_voters
WHERE regexp_matches(line, '^[0-9]+,') AND len(string_split(rtrim(line, ','), ',')) = 4
UNION ALL
SELECT 'reviews', count(DISTINCT split_part(line, ',', 1)) FROM raw_reviews WHERE regexp_matches(line, '^[0-9]+,[^,]*,')
UNION ALL
SELECT 'movies', count(DISTINCT regexp_extract(line, ',([0-9]+)(,|$)', 1)) FROM raw_movies WHERE regexp_matches(line, ',[0-9]+(,|$)')
