-- Rows of the newest delivery of each temperature file, each offset once.
WITH newest AS (SELECT path, max(arrived_at) AS a FROM raw_temperatures GROUP BY path)
SELECT DISTINCT r.path, r."offset", r.line, r.arrived_at
FROM raw_temperatures r JOIN newest m ON r.path = m.path AND r.arrived_at IS NOT DISTINCT FROM m.a
