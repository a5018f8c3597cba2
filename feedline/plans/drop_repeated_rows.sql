-- One review row per distinct (path, offset, line, arrived_at).
SELECT DISTINCT path, "offset", line, arrived_at FROM raw_reviews
