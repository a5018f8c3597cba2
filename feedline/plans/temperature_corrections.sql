-- Lines that the newest delivery of a temperature file changed, matched by line number within each delivery.
WITH rows AS (SELECT DISTINCT path, "offset", line, arrived_at FROM raw_temperatures),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY path, arrived_at ORDER BY "offset") - 1 AS ordinal FROM rows
), newest AS (SELECT path, max(arrived_at) AS a FROM raw_temperatures GROUP BY path),
flagged AS (
    SELECT n.*, (n.arrived_at IS NOT DISTINCT FROM m.a) AS is_newest FROM numbered n JOIN newest m ON n.path = m.path
)
SELECT o.path, o.ordinal, o.line AS old_line, o.arrived_at AS old_arrived_at, w.line AS new_line, w.arrived_at AS new_arrived_at
FROM flagged o JOIN flagged w ON o.path = w.path AND o.ordinal = w.ordinal AND w.is_newest AND NOT o.is_newest
WHERE o.line IS DISTINCT FROM w.line
