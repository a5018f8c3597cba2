-- Lines of the newest delivery of each prose file, NULL lines left out.
WITH newest AS (SELECT path, max(arrived_at) AS a FROM raw_text GROUP BY path),
snap AS (
    SELECT DISTINCT r.path, r."offset", r.line
    FROM raw_text r JOIN newest m ON r.path = m.path AND r.arrived_at IS NOT DISTINCT FROM m.a
)
SELECT path, line FROM snap WHERE line IS NOT NULL
